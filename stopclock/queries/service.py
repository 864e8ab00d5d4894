"""Queries for scheduled service levels and how actual service compares with them."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import service_calendar
from stopclock.queries._inputs import QueryInputs


def scheduled_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scheduled trips, service time and peak concurrent trips per route and date."""
    inputs = QueryInputs(spark, folder)
    return service_calendar.service_levels(
        inputs.trips, inputs.stop_times, inputs.service_days
    )


def cancelled_service_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the scheduled trips that were cancelled in the feed or never ran, per date and route."""
    inputs = QueryInputs(spark, folder)
    statuses = inputs.read("trip_statuses")
    return service_calendar.cancelled_service(
        inputs.trips, inputs.service_days, statuses, inputs.trip_updates
    )


def excess_wait_time(
    spark: SparkSession, folder: str, max_headway_seconds: int = 900
) -> DataFrame:
    """Compute excess wait time (actual minus scheduled wait) on high-frequency routes, per route and stop."""
    inputs = QueryInputs(spark, folder)
    timetable_dfs = inputs.stop_times, inputs.trips, inputs.service_days
    return service_calendar.excess_wait(
        inputs.visits, *timetable_dfs, max_headway_seconds
    )
