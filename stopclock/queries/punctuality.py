"""Punctuality breakdowns by time of day, location, trend and on-time threshold."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import marts, reports
from stopclock.operators.events import arrival_events
from stopclock.operators.visits import drop_skipped_stops
from stopclock.queries._inputs import QueryInputs


def on_time_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range of hourly on-time rate and mean delay per period: overnight, morning, afternoon and late."""
    return reports.summarize_by_period(
        marts.summarise(QueryInputs(spark, folder).events, ["scheduled_hour"])
    )


def worst_hours(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Return the ``k`` scheduled hours with the lowest on-time rate."""
    return reports.worst_hours(
        marts.summarise(QueryInputs(spark, folder).events, ["scheduled_hour"]), k
    )


def route_disruptions(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2026, 10, 23),
    max_pct: float = 50.0,
) -> DataFrame:
    """Return the routes that are at most ``max_pct`` percent on time, using the history up to ``as_of`` (UTC)."""
    inputs = QueryInputs(spark, folder)
    events = arrival_events(
        reports.history_as_of(inputs.history_until(as_of.date()), as_of),
        inputs.stop_times,
    )
    return reports.disrupted_routes(marts.summarise(events, ["route_id"]), max_pct)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's on-time rate and rank under twelve on-time definitions."""
    return reports.threshold_sensitivity(QueryInputs(spark, folder).events)


def on_time_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95 percent confidence interval for the on-time rate of visits, per route and hour."""
    return reports.on_time_confidence(QueryInputs(spark, folder).scored_visits)


def on_time_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mart measures for every combination of route, hour and day type."""
    return marts.dashboard_cube(QueryInputs(spark, folder).events)


def on_time_by_route_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Build the route mart counting each visit once, against its own scheduled stop time, excluding skipped stops."""
    return marts.summarise(
        drop_skipped_stops(QueryInputs(spark, folder).scored_visits), ["route_id"]
    )


def on_time_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mart measures per stop, with the stop's name and coordinates."""
    inputs = QueryInputs(spark, folder)
    return marts.build_stop_mart(inputs.events, inputs.stops)


def on_time_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mart measures per municipality, split by stop accessibility."""
    inputs = QueryInputs(spark, folder)
    return marts.build_municipality_mart(
        inputs.trip_updates, inputs.stop_times, inputs.stops
    )


def departure_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize early, on-time and late departures per route, direction and destination."""
    inputs = QueryInputs(spark, folder)
    return marts.departure_punctuality(
        inputs.trip_updates, inputs.stop_times, inputs.trips
    )


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of arrival delays per route in one-minute bins, with the cumulative distribution."""
    return reports.delay_histogram(QueryInputs(spark, folder).events)


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of arrival delay, per route and network-wide."""
    return reports.delay_quantiles(QueryInputs(spark, folder).events)


def route_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's punctuality per day, over the trailing week, and one week earlier."""
    return reports.daily_trend(QueryInputs(spark, folder).events)
