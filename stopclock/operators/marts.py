"""On-time performance marts: five delay metrics aggregated by route, hour, stop and other dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import (
    DEFAULT_TOLERANCE,
    Tolerance,
    percent,
    rounded_ratio,
    weighted_count_if,
)
from stopclock.functions.parsing import number_is_set
from stopclock.functions.times import DEFAULT_ZONE, is_weekend
from stopclock.operators.distributions import group_distribution, histogram, median
from stopclock.operators.events import (
    CALL_KEY,
    compute_delays,
    prepare_calls,
    prepare_predictions,
)
from stopclock.operators.skew import choose_join_strategy, join_aggregate
from stopclock.operators.staging import stage_stops
from stopclock.session import get_shuffle_partitions

MEASURES = {
    "total_stop_events": "bigint",
    "avg_delay_seconds": "double",
    "median_delay_seconds": "double",
    "on_time_count": "bigint",
    "pct_on_time": "double",
}
COMBINED_MART_KEY = {"mart": "string", "route_id": "string", "scheduled_hour": "int"}


def aggregate_measures(
    delay_counts: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute ``MEASURES`` per group from a delay histogram. The mean is signed, so early events offset late ones."""
    event_count = F.sum("weight")
    on_time_count = weighted_count_if(tolerance.on_time())
    # Sum as decimal: an unset arrival time is decades early, and a few billion of those would overflow a 64-bit sum.
    total_delay = F.sum(F.col("delay_seconds").cast("decimal(13, 0)") * F.col("weight"))
    return group_distribution(delay_counts, keys, "delay_seconds").agg(
        event_count.alias("total_stop_events"),
        rounded_ratio(total_delay, event_count).alias("avg_delay_seconds"),
        median("delay_seconds").alias("median_delay_seconds"),
        on_time_count.alias("on_time_count"),
        percent(on_time_count, event_count).alias("pct_on_time"),
    )


def summarise(
    events: DataFrame, keys: Sequence[str], tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute ``MEASURES`` for events or scored visits, grouped by ``keys``."""
    return aggregate_measures(histogram(events, keys, "delay_seconds"), keys, tolerance)


def _sort_mart(mart: DataFrame, *columns: str) -> DataFrame:
    # A global sort reads its input twice, first to sample it. Shuffling the small result first avoids recomputing it.
    return mart.hint("rebalance").orderBy(*columns)


def build_route_mart(
    events: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Build the route mart, sorted by ascending on-time percentage."""
    return _sort_mart(
        summarise(events, ["route_id"], tolerance), "pct_on_time", "route_id"
    )


def by_hour(events: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Build the hour mart. Events are grouped by scheduled hour, so a delay cannot move one to another hour."""
    return _sort_mart(
        summarise(events, ["scheduled_hour"], tolerance), "scheduled_hour"
    )


def combined_mart_histogram(events: DataFrame) -> DataFrame:
    """Compute the delay histograms for the route and hour marts in one pass, keyed by ``COMBINED_MART_KEY``.

    Histograms are additive and medians are not, so this is also the state stored for incremental mart updates.
    """
    grouping_sets = [["route_id", "delay_seconds"], ["scheduled_hour", "delay_seconds"]]
    return events.groupingSets(
        grouping_sets, "route_id", "scheduled_hour", "delay_seconds"
    ).agg(
        F.when(F.grouping("route_id") == 0, "route").otherwise("hour").alias("mart"),
        F.sum("weight").alias("weight"),
    )


def dashboard_cube(
    events: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute ``MEASURES`` for every combination of route, hour and day type, including subtotals.

    ``rollup_level`` is a bitmask of rolled-up dimensions (route 4, hour 2, day type 1) that distinguishes a subtotal
    from a null value.

    Counts are partitioned by delay, so each task computes its subtotals locally. These are many times larger in
    memory than in a shuffle, so an explicit partition count stops adaptive execution from coalescing the partitions.
    """
    dimensions = ["route_id", "scheduled_hour", "day_type"]
    with_day_type = events.withColumn(
        "day_type", F.when(is_weekend("service_date"), "weekend").otherwise("weekday")
    )
    keys = ["rollup_level", *dimensions]
    num_partitions = get_shuffle_partitions(events.sparkSession)
    base_counts = histogram(with_day_type, dimensions, "delay_seconds").repartition(
        num_partitions, "delay_seconds"
    )
    exploded = base_counts.withColumn("rollup_level", F.explode(F.lit(list(range(8)))))
    rolled_up = exploded.withColumns(
        {
            name: F.when(F.col("rollup_level").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in zip(dimensions, (4, 2, 1))
        }
    )
    return aggregate_measures(
        histogram(rolled_up, keys, "delay_seconds").repartition(num_partitions, *keys),
        keys,
        tolerance,
    )


def build_stop_mart(
    events: DataFrame, stops: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute ``MEASURES`` per stop, with its name and coordinates for mapping.

    Stops are deduplicated by keeping the minimum row, with nulls ordered last.
    """
    detail_columns = ["stop_name", "stop_lat", "stop_lon"]
    nulls_last = F.struct(
        *(field for name in detail_columns for field in (F.col(name).isNull(), name))
    )
    stop_details = (
        stage_stops(stops).groupBy("stop_id").agg(F.min(nulls_last).alias("place"))
    )
    return (
        summarise(events, ["stop_id"], tolerance)
        .join(stop_details, "stop_id", "left")
        .select("stop_id", *(f"place.{name}" for name in detail_columns), *MEASURES)
    )


def build_municipality_mart(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute ``MEASURES`` by municipality and wheelchair accessibility of the stop.

    Municipalities are joined to the timetable rather than to the events, so the history is joined only once.
    """
    stop_attributes = stops.groupBy("stop_id").agg(
        F.min(F.nullif(F.lower(F.trim("municipality")), F.lit(""))).alias(
            "municipality"
        ),
        F.bool_or(F.col("wheelchair_boarding") == "1").alias("accessible"),
    )
    calls = join_aggregate(
        prepare_calls(stop_times), stop_attributes, ["stop_id"], "left"
    ).fillna({"accessible": False})
    strategy = choose_join_strategy(calls, [*CALL_KEY, "municipality"])
    events = compute_delays(
        prepare_predictions(trip_updates, zone=zone), calls, strategy
    )
    return summarise(events, ["municipality", "accessible"], tolerance)


def departure_punctuality(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count early, on-time and late departures per route, direction and headsign.

    Early departures are counted separately because they cause riders to miss the trip.
    """
    headsigns = trips.groupBy("trip_id").agg(
        F.min("trip_headsign").alias("trip_headsign")
    )
    calls = join_aggregate(
        prepare_calls(stop_times, "departure"), headsigns, ["trip_id"], "left"
    )
    departures = prepare_predictions(
        trip_updates.filter(number_is_set("departure_time")), "departure", zone
    )
    events = compute_delays(
        departures, calls, choose_join_strategy(calls, [*CALL_KEY, "trip_headsign"])
    )
    keys = ["route_id", "direction_id", "trip_headsign"]
    return group_distribution(
        histogram(events, keys, "delay_seconds"), keys, "delay_seconds"
    ).agg(
        weighted_count_if(tolerance.early()).alias("early_count"),
        weighted_count_if(tolerance.on_time()).alias("on_time_count"),
        weighted_count_if(tolerance.late()).alias("late_count"),
        median("delay_seconds").alias("median_delay_seconds"),
    )
