"""Run-level metrics: segment running times, skipped stops, frequently late trips and delay propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance, weighted_count_if
from stopclock.functions.parsing import text_is_set
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators.distributions import (
    group_distribution,
    histogram,
    median,
    quantile,
)
from stopclock.operators.ordered import OrderedScan, count, nearest_non_null
from stopclock.operators.visits import (
    VISIT_ORDER_COLUMNS,
    RUN_KEY,
    latest_visits,
    select_run_keys,
    aggregate_run_endpoints,
    compute_visit_delays,
)
from stopclock.sources.storage import materialize


def segment_running_times(
    trip_updates: DataFrame, stop_times: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute running time percentiles and the mean added delay for each pair of consecutive stops."""
    visits = compute_visit_delays(latest_visits(trip_updates), stop_times, zone)
    traversals = (
        OrderedScan(RUN_KEY, VISIT_ORDER_COLUMNS, bound=stop_times)
        .preceding(
            visits,
            previous=nearest_non_null(
                F.struct("stop_id", "arrival_time", "delay_seconds")
            ),
        )
        .filter(F.col("previous").isNotNull())
        .select(
            F.col("previous.stop_id").alias("from_stop_id"),
            F.col("stop_id").alias("to_stop_id"),
            (F.col("arrival_time") - F.col("previous.arrival_time")).alias("seconds"),
            (F.col("delay_seconds") - F.col("previous.delay_seconds")).alias("gain"),
        )
    )
    segment_key = ["from_stop_id", "to_stop_id"]
    counts = traversals.groupBy(*segment_key, "seconds").agg(
        F.count("*").alias("weight"), F.sum("gain").alias("gain")
    )
    return group_distribution(counts, segment_key, "seconds").agg(
        F.sum("weight").alias("traversal_count"),
        (F.sum("gain") / F.sum("weight")).alias("mean_gain_seconds"),
        quantile("seconds", 50).alias("p50_seconds"),
        quantile("seconds", 90).alias("p90_seconds"),
    )


def skipped_stretches(trip_updates: DataFrame) -> DataFrame:
    """Find each sequence of consecutive stops that a run skipped (e.g. a detour) and the stop where it resumed.

    This is a gaps-and-islands grouping: the skipped visits and the next served visit all have the same number of
    preceding served visits.
    """
    is_skipped = F.col("schedule_relationship").eqNullSafe("SKIPPED")
    visits = OrderedScan(
        RUN_KEY, VISIT_ORDER_COLUMNS, bound=select_run_keys(trip_updates)
    ).preceding(
        latest_visits(trip_updates),
        served_before=count(~is_skipped),
        follows_skip=nearest_non_null(is_skipped),
    )
    skipped_visit = F.when(is_skipped, F.struct(*VISIT_ORDER_COLUMNS, "route_id"))
    first_skipped = F.min(skipped_visit)
    last_skipped = F.max(skipped_visit)
    return (
        visits.filter(is_skipped | F.col("follows_skip"))
        .groupBy("start_date", "trip_id", "served_before")
        .agg(
            first_skipped["stop_sequence"].alias("first_sequence"),
            first_skipped["stop_id"].alias("first_stop_id"),
            last_skipped["stop_sequence"].alias("last_sequence"),
            last_skipped["stop_id"].alias("last_stop_id"),
            first_skipped["route_id"].alias("route_id"),
            F.count_if(is_skipped).alias("stop_count"),
            F.max(F.when(~is_skipped, F.col("stop_id"))).alias("resumed_at_stop_id"),
        )
        .drop("served_before")
    )


def worst_trips(
    scored_visits: DataFrame,
    k: int = 3,
    min_days: int = 3,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the ``k`` most frequently late scheduled trips per route, as candidates for retiming.

    Spark applies the rank limit within each task before the shuffle, so a large route is not shuffled in full.
    """
    trip_key = ["route_id", "trip_id"]
    counts = histogram(
        scored_visits.filter(text_is_set("route_id")),
        [*trip_key, "start_date"],
        "delay_seconds",
    )
    trip_stats = group_distribution(counts, trip_key, "delay_seconds").agg(
        F.count_distinct("start_date").alias("day_count"),
        F.sum("weight").alias("visit_count"),
        weighted_count_if(tolerance.late()).alias("late_count"),
        median("delay_seconds").alias("median_delay_seconds"),
    )
    rank_window = Window.partitionBy("route_id").orderBy(
        (F.col("late_count") / F.col("visit_count")).desc(),
        F.desc("median_delay_seconds"),
        "trip_id",
    )
    return (
        trip_stats.filter(F.col("day_count") >= min_days)
        .select(
            "route_id",
            F.row_number().over(rank_window).alias("trip_rank"),
            *trip_stats.columns[1:],
        )
        .filter(F.col("trip_rank") <= k)
    )


def knock_on_chains(
    scored_visits: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Find runs that start late after their vehicle's previous run ended late, and trace each to its root trip."""
    endpoints = aggregate_run_endpoints(
        scored_visits, "arrival_time", "delay_seconds", "vehicle_id"
    )
    runs = materialize(
        endpoints.select(
            *RUN_KEY,
            "last.vehicle_id",
            F.col("first.arrival_time").alias("started_at"),
            F.col("first.delay_seconds").alias("start_delay_seconds"),
            F.col("last.delay_seconds").alias("end_delay"),
        ).filter(text_is_set("vehicle_id"))
    )
    vehicle_scan = OrderedScan(
        ["vehicle_id", "start_date"], ["started_at", "trip_id"], bound=runs
    )
    inherits_delay = (
        tolerance.late("start_delay_seconds") & tolerance.late("previous_end_delay")
    ).eqNullSafe(True)
    indexed_runs = vehicle_scan.preceding(
        runs, place=count(), previous_end_delay=nearest_non_null("end_delay")
    )
    return (
        vehicle_scan.preceding(
            indexed_runs,
            root=nearest_non_null(
                F.when(~inherits_delay, F.struct("place", "trip_id"))
            ),
        )
        .filter(inherits_delay)
        .select(
            "start_date",
            "trip_id",
            "vehicle_id",
            "start_delay_seconds",
            F.col("root.trip_id").alias("root_trip_id"),
            (F.col("place") - F.col("root.place")).cast("int").alias("chain_depth"),
        )
    )
