"""Queries that run a streaming job over all available raw data and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopclock.plans.marts import read_marts
from stopclock.plans.schedule import read_timetable
from stopclock.sources.warehouse import HISTORY, Warehouse
from stopclock.streaming import ingest, punctuality, tracking
from stopclock.streaming.runner import UNTIL_CAUGHT_UP


def _run_until_caught_up(
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame,
    *extra_inputs: DataFrame
) -> Warehouse:
    target = Warehouse.scratch(stream.sparkSession)
    start_query(stream, *extra_inputs, target, UNTIL_CAUGHT_UP).awaitTermination()
    return target


def _run_scoring_stream(
    start_query: Callable[..., StreamingQuery], spark: SparkSession, folder: str
) -> Warehouse:
    source = Warehouse(spark, folder)
    return _run_until_caught_up(
        start_query, source.stream("trip_updates"), source.stop_times
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the snapshots and return the resulting history."""
    target = _run_until_caught_up(
        ingest.start_snapshot_ingest, Warehouse(spark, folder).stream("feed_snapshots")
    )
    return target.table(HISTORY).read().drop("load_id")


def stream_load_landing_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing files, loading each exactly once, and return the resulting history."""
    target = _run_until_caught_up(
        ingest.start_landing_load, Warehouse(spark, folder).stream("landing_files")
    )
    return (
        target.table(ingest.HISTORY_WITH_LINEAGE).read().drop("ingested_at", "load_id")
    )


def stream_schedule_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the timetable archives and return the resulting trips table."""
    target = _run_until_caught_up(
        ingest.start_schedule_refresh,
        Warehouse(spark, folder).stream("schedule_archives"),
    )
    return read_timetable(
        target,
        "trips",
        ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id"],
    )


def stream_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history and return the incrementally appended delay model."""
    source = Warehouse(spark, folder)
    history_stream = source.in_small_splits(
        lambda warehouse: warehouse.stream("trip_updates")
    )
    target = _run_until_caught_up(
        punctuality.start_delays, history_stream, source.stop_times
    )
    return target.table(punctuality.DELAYS).read().drop("load_id")


def stream_on_time_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history and return the incrementally updated route and hour marts."""
    return read_marts(_run_scoring_stream(punctuality.start_marts, spark, folder))


def stream_marts_across_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both the history and the timetable archives and return the updated route and hour marts."""
    input_streams = map(
        Warehouse(spark, folder).stream, ("trip_updates", "schedule_archives")
    )
    return read_marts(
        _run_until_caught_up(punctuality.start_marts_across_refresh, *input_streams)
    )


def stream_visit_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of early, on-time and late visits per route, updated as newer predictions arrive."""
    return (
        _run_scoring_stream(punctuality.start_visit_punctuality, spark, folder)
        .table(punctuality.VISIT_PUNCTUALITY)
        .read()
    )


def stream_disruption_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history and return the final disruption alerts over sliding one-hour windows."""
    return (
        _run_scoring_stream(punctuality.start_disruption_alerts, spark, folder)
        .table(punctuality.ALERTS)
        .read()
        .drop("day")
    )


def stream_trip_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history and return the latest status of each trip."""
    target = _run_until_caught_up(
        tracking.start_trip_board, Warehouse(spark, folder).stream("trip_updates")
    )
    return target.table(tracking.TRIP_BOARD).read()


def stream_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history and return each vehicle's reporting sessions."""
    target = _run_until_caught_up(
        tracking.start_vehicle_sessions, Warehouse(spark, folder).stream("trip_updates")
    )
    return target.table(tracking.VEHICLE_SESSIONS).read().drop("end_day")
