"""Expand the service calendar into daily scheduled service and compare it with the service delivered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import percent
from stopclock.functions.parsing import (
    number_is_set,
    parse_clock,
    parse_integer,
    parse_service_date,
)
from stopclock.operators.skew import fan_out_join, join_aggregate
from stopclock.operators.staging import stage_trips
from stopclock.operators.visits import (
    RUN_KEY,
    VISIT_KEY,
    deduplicate_stop_times,
    drop_skipped_stops,
)
from stopclock.schemas import WEEKDAYS
from stopclock.session import get_shuffle_partitions
from stopclock.sources.storage import materialize


def active_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return the active ``(service_id, service_date)`` pairs after applying calendar exceptions.

    A removal takes precedence over both the regular calendar and an addition.
    """
    start_date = parse_service_date("start_date")
    end_date = parse_service_date("end_date")
    weekday_flags = F.array(*map(parse_integer, WEEKDAYS)).alias("flags")
    dates = F.explode(
        F.when(start_date <= end_date, F.sequence(start_date, end_date))
    ).alias("service_date")
    regular_days = (
        calendar.select("service_id", weekday_flags, dates)
        .filter(F.col("flags")[F.weekday("service_date")] == 1)
        .select("service_id", "service_date", F.lit(1).alias("exception"))
    )
    exceptions = calendar_dates.select(
        "service_id", parse_service_date("date"), parse_integer("exception_type")
    )
    return (
        regular_days.union(exceptions)
        .dropna()
        .filter(F.col("exception").isin(1, 2))
        .groupBy("service_id", "service_date")
        .agg(F.max("exception").alias("exception"))
        .filter(F.col("exception") == 1)
        .drop("exception")
    )


def _expand_to_service_days(df: DataFrame, service_days: DataFrame) -> DataFrame:
    return fan_out_join(df, materialize(service_days), "service_id")


def _filter_reported_days(service_days: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``service_id`` and ``start_date`` for the service days that appear as a start date in ``feed``."""
    feed_dates = (
        feed.select("start_date")
        .distinct()
        .withColumn("service_date", parse_service_date("start_date"))
    )
    return join_aggregate(service_days, feed_dates, ["service_date"]).drop(
        "service_date"
    )


def cancelled_service(
    trips: DataFrame,
    service_days: DataFrame,
    trip_statuses: DataFrame,
    trip_updates: DataFrame,
) -> DataFrame:
    """Count the scheduled trips that were cancelled, ran or are missing from the feed, per feed date and route.

    A trip's latest status determines whether it was cancelled, regardless of any predictions for it.
    """
    reported_days = _filter_reported_days(
        service_days,
        trip_updates.select("start_date").union(trip_statuses.select("start_date")),
    )
    scheduled_runs = _expand_to_service_days(
        trips.select("route_id", "trip_id", "service_id").dropna(), reported_days
    ).drop("service_id")
    latest_status = F.max(
        F.struct("feed_timestamp", "ingested_at", "trip_relationship")
    )["trip_relationship"]
    statuses = trip_statuses.groupBy(RUN_KEY).agg(latest_status.alias("status"))
    observed_runs = trip_updates.groupBy(RUN_KEY).agg(F.lit(True).alias("was_seen"))
    is_cancelled = F.col("status").eqNullSafe("CANCELED")
    was_seen = F.col("was_seen").isNotNull()
    return (
        scheduled_runs.distinct()
        .join(statuses.hint("merge"), RUN_KEY, "left")
        .join(observed_runs.hint("merge"), RUN_KEY, "left")
        .groupBy("start_date", "route_id")
        .agg(
            F.count("*").alias("scheduled_trips"),
            F.count_if(is_cancelled).alias("cancelled_trips"),
            F.count_if(~is_cancelled & was_seen).alias("ran_trips"),
            F.count_if(~is_cancelled & ~was_seen).alias("missing_trips"),
        )
        .withColumn(
            "pct_not_run",
            percent(F.col("scheduled_trips") - F.col("ran_trips"), "scheduled_trips"),
        )
    )


def service_levels(
    trips: DataFrame, stop_times: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Compute the trip count, time in service and peak concurrent trips per service date and route.

    A route has few distinct daily schedules in a year, so metrics are computed once per *pattern* (a set of active
    services) rather than once per date. A pattern is identified by the sum of its services' 64-bit hashes.
    """
    route_trips = trips.select("route_id", "service_id", "trip_id").dropna()
    active_services = materialize(
        _expand_to_service_days(route_trips.drop("trip_id").distinct(), service_days)
    )
    pattern_hash = F.sum(F.xxhash64("service_id").cast("decimal(20, 0)")).alias(
        "pattern"
    )
    date_patterns = materialize(
        active_services.groupBy("route_id", "service_date").agg(pattern_hash)
    )
    pattern_key = ["route_id", "pattern"]
    representative_dates = date_patterns.groupBy(pattern_key).agg(
        F.min("service_date").alias("service_date")
    )
    pattern_services = active_services.join(
        representative_dates, ["route_id", "service_date"]
    ).drop("service_date")

    scheduled_times = parse_clock("arrival_time"), parse_clock("departure_time")
    trip_spans = stop_times.groupBy("trip_id").agg(
        F.min(F.least(*scheduled_times)).alias("start"),
        F.max(F.greatest(*scheduled_times)).alias("end"),
    )
    boundary_events = (
        F.struct(F.col(time_col).alias("second"), F.lit(delta).alias("step"))
        for time_col, delta in (("start", 1), ("end", -1))
    )
    deltas_by_second = (
        join_aggregate(
            route_trips.join(trip_spans.dropna(), "trip_id"),
            pattern_services,
            ["route_id", "service_id"],
        )
        .drop("service_id")
        .distinct()
        .select(*pattern_key, F.inline(F.array(*boundary_events)))
        .groupBy(*pattern_key, "second")
        .agg(
            F.count_if(F.col("step") == 1).alias("starting"),
            F.sum("step").alias("change"),
        )
    )
    pattern_stats = (
        deltas_by_second.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(pattern_key).orderBy("second")),
        )
        .groupBy(pattern_key)
        .agg(
            F.sum("starting").alias("trip_count"),
            F.sum(-F.col("change") * F.col("second")).alias("service_seconds"),
            F.min("second").alias("first_start_seconds"),
            F.max("second").alias("last_end_seconds"),
            F.max("under_way").alias("peak_trips"),
        )
    )
    return date_patterns.join(pattern_stats, pattern_key).select(
        "service_date", *pattern_stats.drop("pattern").columns
    )


def _headway_seconds(partition_cols: list[str], time_col: str) -> Column:
    """Return the seconds since the previous time in the partition, or null for the first time and for null times."""
    current_time = F.col(time_col).cast("decimal(20, 0)")
    return (
        current_time
        - F.lag(time_col).over(Window.partitionBy(partition_cols).orderBy(time_col))
    ).cast("double")


def excess_wait(
    visits: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    service_days: DataFrame,
    max_headway_seconds: int = 900,
) -> DataFrame:
    """Compare the actual and scheduled mean wait of a randomly arriving rider, per route and stop.

    Departures are sessionized into periods (the ``spell`` column) with scheduled headways of at most
    ``max_headway_seconds``. Only sessions with at least two observed departures are included. A missing departure
    lengthens the actual headway around it.
    """
    visits = materialize(
        visits.select(*VISIT_KEY, "departure_time", "schedule_relationship")
    )
    route_trips = (
        stage_trips(trips).drop("trip_headsign").dropna(subset=["route_id", "trip_id"])
    )
    runs = (
        _expand_to_service_days(
            route_trips, _filter_reported_days(service_days, visits)
        )
        .drop("service_id")
        .distinct()
    )
    scheduled_departures = runs.join(
        deduplicate_stop_times(stop_times).drop("arrival_clock").dropna().hint("merge"),
        "trip_id",
    )
    actual_departures = drop_skipped_stops(visits).filter(
        number_is_set("departure_time")
    )

    # All windows and the per-session aggregation include these columns in their keys, so they share one shuffle.
    partition_cols = ["stop_id", "route_id", "direction_id", "start_date"]
    session_key = [*partition_cols, "spell"]
    headway_types = ("scheduled", "actual")
    session_start = F.when(F.col("scheduled").isNull(), F.col("departure_clock"))
    headways = (
        scheduled_departures.join(actual_departures.hint("merge"), VISIT_KEY, "left")
        .repartition(get_shuffle_partitions(visits.sparkSession), *partition_cols)
        .withColumn("gap", _headway_seconds(partition_cols, "departure_clock"))
        .withColumn(
            "scheduled", F.when(F.col("gap") <= max_headway_seconds, F.col("gap"))
        )
        .withColumn(
            "spell",
            F.max(session_start).over(
                Window.partitionBy(partition_cols).orderBy("departure_clock")
            ),
        )
        .withColumn("actual", _headway_seconds(session_key, "departure_time"))
    )
    mean_waits = {
        kind: F.try_divide(F.sum(f"{kind}_squares"), 2 * F.sum(f"{kind}_sum"))
        for kind in headway_types
    }
    return (
        headways.groupBy(session_key)
        .agg(
            *(F.count(kind).alias(f"{kind}_count") for kind in headway_types),
            *(F.sum(kind).alias(f"{kind}_sum") for kind in headway_types),
            *(
                F.sum(F.col(kind) ** 2).alias(f"{kind}_squares")
                for kind in headway_types
            ),
        )
        .filter(F.col("actual_count") > 0)
        .groupBy("route_id", "stop_id")
        .agg(
            *(
                F.sum(f"{kind}_count").alias(f"{kind}_headway_count")
                for kind in headway_types
            ),
            *(wait.alias(f"{kind}_wait_seconds") for kind, wait in mean_waits.items()),
        )
        .dropna()
        .withColumn(
            "excess_wait_seconds",
            F.col("actual_wait_seconds") - F.col("scheduled_wait_seconds"),
        )
    )
