"""Streaming queries that maintain the trip board and vehicle session tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions import ColumnOrName
from stopclock.functions.parsing import number_is_set, text_is_set
from stopclock.functions.times import midnight_seconds, utc_date
from stopclock.operators.skew import with_session_start
from stopclock.operators.visits import (
    RUN_KEY,
    filter_valid_visit_keys,
    drop_skipped_stops,
)
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming.runner import POLL_INTERVAL, start_foreach_batch

TRIP_BOARD = TableSpec(
    "trip_board",
    {
        "start_date": "string",
        "trip_id": "string",
        "route_id": "string",
        "vehicle_id": "string",
        "first_seen": "bigint",
        "last_seen": "bigint",
        "next_stop_id": "string",
        "next_stop_sequence": "bigint",
        "next_arrival_time": "bigint",
    },
    ("start_date",),
)
VEHICLE_REPORTS = TableSpec(
    "vehicle_reports",
    {
        "vehicle_id": "string",
        "feed_timestamp": "bigint",
        "trip_id": "string",
        "day": "string",
    },
    ("day",),
)
VEHICLE_SESSIONS = TableSpec(
    "vehicle_sessions",
    {
        "vehicle_id": "string",
        "session_start": "bigint",
        "session_end": "bigint",
        "report_count": "bigint",
        "trip_count": "bigint",
        "end_day": "string",
    },
    ("end_day",),
)


def _to_board_entries(trip_updates: DataFrame) -> DataFrame:
    """Map each valid prediction to one row in the trip board schema."""
    return (
        drop_skipped_stops(filter_valid_visit_keys(trip_updates))
        .filter(number_is_set("feed_timestamp"))
        .withColumns(
            {
                "first_seen": F.col("feed_timestamp"),
                "last_seen": F.col("feed_timestamp"),
            }
        )
        .withColumnsRenamed(
            {
                name: f"next_{name}"
                for name in ("stop_id", "stop_sequence", "arrival_time")
            }
        )
        .select(*TRIP_BOARD.columns)
    )


def _deduplicate_board_entries(entries: DataFrame) -> DataFrame:
    """Keep the lowest stop sequence of each run's latest report. Break ties by ascending value, nulls last."""
    value_columns = [
        "next_stop_sequence",
        "next_stop_id",
        "next_arrival_time",
        "vehicle_id",
        "route_id",
    ]
    nulls_last_keys = (
        key for name in value_columns for key in (F.col(name).isNull(), name)
    )
    latest_entry = F.min(F.struct(F.bitwise_not("last_seen"), *nulls_last_keys))
    return entries.groupBy(RUN_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(latest_entry[name].alias(name) for name in value_columns),
    )


def start_trip_board(
    trip_updates: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Start a stream that upserts each run's first and last report times, vehicle and next stop."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(TRIP_BOARD).upsert(
            batch_df, RUN_KEY, _deduplicate_board_entries
        )

    return start_foreach_batch(
        _to_board_entries(trip_updates),
        warehouse,
        "trip_board",
        poll_interval,
        upsert_batch,
    )


def _day_partition(epoch: ColumnOrName) -> Column:
    """Return the UTC date partition value for an epoch timestamp."""
    return utc_date(epoch).cast("string")


def _sessionize(reports_df: DataFrame, gap_seconds: int) -> DataFrame:
    return (
        with_session_start(
            reports_df, ["vehicle_id"], "feed_timestamp", gap_seconds, "session_start"
        )
        .groupBy("vehicle_id", "session_start")
        .agg(
            F.max("feed_timestamp").alias("session_end"),
            F.count_distinct("feed_timestamp").alias("report_count"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
        .withColumn("end_day", _day_partition("session_end"))
    )


def _find_affected_spans(
    new_reports_df: DataFrame, sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the ``since``/``until`` span in which sessions may change, per vehicle and day with new reports.

    The span covers the new reports and is extended to include stored sessions within ``gap_seconds`` of it.
    """
    spans_df = new_reports_df.groupBy("vehicle_id", "day").agg(
        F.min("feed_timestamp").alias("since"), F.max("feed_timestamp").alias("until")
    )
    within_gap = (F.try_subtract("since", "session_end") <= gap_seconds) & (
        F.try_subtract("session_start", "until") <= gap_seconds
    )
    return (
        spans_df.join(sessions_df, "vehicle_id", "left")
        .groupBy("vehicle_id", "day")
        .agg(
            F.min(F.least("since", F.when(within_gap, F.col("session_start")))).alias(
                "since"
            ),
            F.max(F.greatest("until", F.when(within_gap, F.col("session_end")))).alias(
                "until"
            ),
        )
    )


def _filter_by_spans(
    df: DataFrame, time_column: str, spans_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose ``time_column`` is inside (semi join) or outside (anti join) their vehicle's spans."""
    in_span = df[time_column].between(spans_df["since"], spans_df["until"])
    return df.join(
        spans_df, (df["vehicle_id"] == spans_df["vehicle_id"]) & in_span, how
    )


def start_vehicle_sessions(
    trip_updates: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Start a stream that sessionizes each vehicle's reports, splitting on gaps longer than ``gap_seconds``.

    A late report can merge two sessions, and distinct counts are not additive, so the deduplicated reports are
    stored as well. Each micro-batch recomputes sessions only for the vehicles and time spans it affects.
    """
    reports = warehouse.table(VEHICLE_REPORTS)
    sessions = warehouse.table(VEHICLE_SESSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sessions.recover()
        with Scratch(warehouse.spark) as scratch:
            new_reports_df = scratch.keep(batch_df.distinct())
            updated_days = reports.upsert(
                new_reports_df,
                ["vehicle_id", "feed_timestamp"],
                lambda df: df.distinct(),
            )
            if not updated_days:
                return
            min_end_day = _day_partition(
                midnight_seconds(F.lit(updated_days[0]).cast("date")) - gap_seconds
            )
            recent_sessions_df = sessions.read().filter(F.col("end_day") >= min_end_day)
            spans_df = scratch.keep(
                _find_affected_spans(new_reports_df, recent_sessions_df, gap_seconds)
            )
            day_ranges = (
                spans_df.groupBy("day")
                .agg(_day_partition(F.min("since")), _day_partition(F.max("until")))
                .collect()
            )
            days = [
                day
                for day in reports.partitions()
                if any(first <= day <= last for _, first, last in day_ranges)
            ]
            affected_df = _filter_by_spans(
                reports.read_partitions(days), "feed_timestamp", spans_df, "left_semi"
            )
            recomputed_df = _sessionize(affected_df, gap_seconds)
            sessions.rewrite(
                days,
                lambda df: _filter_by_spans(
                    df, "session_start", spans_df, "left_anti"
                ).unionByName(recomputed_df),
            )

    valid_reports_df = trip_updates.filter(
        text_is_set("vehicle_id") & number_is_set("feed_timestamp")
    ).select(
        "vehicle_id",
        "feed_timestamp",
        F.nullif("trip_id", F.lit("")).alias("trip_id"),
        _day_partition("feed_timestamp").alias("day"),
    )
    return start_foreach_batch(
        valid_reports_df, warehouse, "vehicle_sessions", poll_interval, process_batch
    )
