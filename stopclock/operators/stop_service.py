"""Stop-level service metrics: dwell times, headway regularity and transfer reliability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.parsing import number_is_set, text_is_set
from stopclock.functions.times import (
    DEFAULT_ZONE,
    floor_to,
    hour_of_day,
    to_wall_clock_seconds,
)
from stopclock.operators.distributions import group_distribution, histogram, quantile
from stopclock.operators.skew import join_aggregate
from stopclock.operators.visits import drop_skipped_stops, join_scheduled_times
from stopclock.session import get_shuffle_partitions
from stopclock.sources.storage import materialize

# Width of the range of actual times in one slot, which bounds the size of its ``times`` array.
_SLOT_SECONDS = 1024
# Arrivals at a stop are salted into buckets (lanes) of about this many routes. Departures are replicated to each.
ROUTES_PER_LANE = 16


def dwell_times(visits: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute dwell time statistics per stop and local arrival hour."""
    dwells = (
        drop_skipped_stops(visits)
        .filter(number_is_set("arrival_time") & number_is_set("departure_time"))
        .select(
            "stop_id",
            hour_of_day(to_wall_clock_seconds("arrival_time", zone)).alias(
                "arrival_hour"
            ),
            F.try_subtract("departure_time", "arrival_time").alias("dwell"),
        )
        .filter(F.col("dwell") >= 0)
    )
    keys = ["stop_id", "arrival_hour"]
    return group_distribution(histogram(dwells, keys, "dwell"), keys, "dwell").agg(
        F.sum("weight").alias("visit_count"),
        (
            F.sum(F.col("dwell").cast("double") * F.col("weight")) / F.sum("weight")
        ).alias("mean_dwell_seconds"),
        quantile("dwell", 90).alias("p90_dwell_seconds"),
    )


def headway_regularity(
    scored_visits: DataFrame, max_headway_seconds: int = 1800
) -> DataFrame:
    """Measure bunching and long gaps between consecutive vehicles, per route, direction and stop.

    Vehicles scheduled for the same second are not paired, so only the first and last of them are needed.
    Pre-aggregating to those limits the window to one row per second of the day, even for a busy route at a hub.
    """
    group_cols = ["route_id", "direction_id", "stop_id"]
    visit = F.struct("trip_id", "stop_sequence", "arrival_time")
    arrivals_by_second = (
        scored_visits.filter(text_is_set("route_id"))
        .groupBy(*group_cols, "start_date", "arrival_clock")
        .agg(
            F.min(visit)["arrival_time"].alias("first"),
            F.max(visit)["arrival_time"].alias("last"),
        )
    )
    daily_window = Window.partitionBy(*group_cols, "start_date").orderBy(
        "arrival_clock"
    )
    headways = arrivals_by_second.withColumns(
        {
            "planned": F.col("arrival_clock")
            - F.lag("arrival_clock").over(daily_window),
            "actual": F.col("first") - F.lag("last").over(daily_window),
        }
    )
    planned = F.col("planned")
    actual = F.col("actual")
    return (
        headways.filter(planned <= max_headway_seconds)
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(actual * 4 < planned).alias("bunched_count"),
            F.count_if(actual > planned * 2).alias("gapped_count"),
            F.avg(F.abs(actual - planned)).alias("mean_deviation_seconds"),
        )
    )


def _group_into_slots(visits: DataFrame) -> DataFrame:
    """Aggregate a route's arrivals or departures scheduled at the same stop and second into slots.

    Each slot holds a histogram of actual times, stored as an ``offset`` from the slot's ``base``.
    """
    event_structs = (
        F.struct(
            F.lit(event_type == "departure").alias("departs"),
            F.col(f"{event_type}_clock").alias("clock"),
            F.col(f"{event_type}_time").alias("time"),
        )
        for event_type in ("arrival", "departure")
    )
    events = (
        visits.select(
            "start_date",
            "stop_id",
            "lanes",
            "route_id",
            F.inline(F.array(*event_structs)),
        )
        .filter(number_is_set("time") & F.col("clock").isNotNull())
        .withColumns(
            {
                "base": floor_to("time", _SLOT_SECONDS),
                "offset": F.pmod("time", F.lit(_SLOT_SECONDS)),
            }
        )
    )
    slot_key = [
        "stop_id",
        "lanes",
        "start_date",
        "route_id",
        "departs",
        "clock",
        "base",
    ]
    return (
        histogram(events, slot_key, "offset")
        .groupBy(slot_key)
        .agg(
            F.sum("weight").alias("vehicles"),
            F.sum(F.col("offset") * F.col("weight")).cast("double").alias("offset_sum"),
            F.sort_array(F.collect_list(F.struct("offset", "weight"))).alias("times"),
        )
    )


def join_transfer_slots(slots: DataFrame, planned_wait: tuple[int, int]) -> DataFrame:
    """Range join arrival slots ``a`` to other routes' departure slots ``d`` whose wait is within ``planned_wait``."""
    min_wait, max_wait = planned_wait
    bin_size = max_wait - min_wait + 1
    reachable_bins = F.array_distinct(
        F.array(*(floor_to(F.col("clock") + wait, bin_size) for wait in planned_wait))
    )
    arrivals = slots.filter(~F.col("departs")).withColumns(
        {
            "lane": F.pmod(F.xxhash64("route_id"), "lanes"),
            "bin": F.explode(reachable_bins),
        }
    )
    departures = slots.filter("departs").withColumns(
        {
            "lane": F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)),
            "bin": floor_to("clock", bin_size),
        }
    )
    # The join has a high fan-out, so adaptive query execution must not coalesce these partitions by input size.
    join_keys = ["stop_id", "start_date", "bin", "lane"]
    num_partitions = get_shuffle_partitions(slots.sparkSession)
    return (
        arrivals.repartition(num_partitions, *join_keys)
        .alias("a")
        .join(
            departures.repartition(num_partitions, *join_keys).hint("merge").alias("d"),
            join_keys,
        )
        .filter(F.col("a.route_id") != F.col("d.route_id"))
        .filter((F.col("d.clock") - F.col("a.clock")).between(min_wait, max_wait))
    )


def _count_feasible_pairs(
    arrivals: Column, departures: Column, departure_shift: Column
) -> Column:
    """Count the pairs across two slots where ``arrival offset <= departure offset + departure_shift``.

    Makes a single pass over both arrays in time order, adding the running count of arrivals for each departure.
    """

    def to_events(times: Column, shift: Column, is_departure: bool) -> Column:
        return F.transform(
            times,
            lambda time: F.struct(
                (time["offset"] + shift).alias("at"),
                F.lit(is_departure).alias("departs"),
                time["weight"].alias("count"),
            ),
        )

    def build_state(arrival_count: Column, pair_count: Column) -> Column:
        return F.struct(
            arrival_count.cast("bigint").alias("waiting"),
            pair_count.cast("bigint").alias("made"),
        )

    def update_state(acc: Column, event: Column) -> Column:
        arrival_count = acc["waiting"]
        pair_count = acc["made"]
        return F.when(
            event["departs"],
            build_state(arrival_count, pair_count + arrival_count * event["count"]),
        ).otherwise(build_state(arrival_count + event["count"], pair_count))

    sorted_events = F.sort_array(
        F.concat(
            to_events(arrivals, F.lit(0.0), False),
            to_events(departures, departure_shift, True),
        )
    )
    return F.aggregate(sorted_events, build_state(F.lit(0), F.lit(0)), update_state)[
        "made"
    ]


def transfer_reliability(
    visits: DataFrame,
    stop_times: DataFrame,
    planned_wait: tuple[int, int] = (120, 900),
    walk_seconds: int = 60,
) -> DataFrame:
    """Measure how often scheduled connections between two routes at a stop leave riders enough time to transfer.

    A connection pairs an arrival with a departure of another route whose scheduled wait is within ``planned_wait``
    seconds. Connections grow quadratically with a hub's traffic, so they are counted without being enumerated:
    vehicles are pre-aggregated into slots, of which a route has a bounded number per day, and slots are joined only
    within a bin of scheduled time. Arrivals are also salted by route to spread a hub's work over many tasks.
    """
    columns = ["start_date", "stop_id", "route_id", "arrival_clock", "departure_clock"]
    scheduled_visits = materialize(
        join_scheduled_times(visits.filter(text_is_set("route_id")), stop_times).select(
            *columns, "arrival_time", "departure_time"
        )
    )
    routes_per_stop = (
        scheduled_visits.select("stop_id", "route_id")
        .distinct()
        .groupBy("stop_id")
        .count()
        .filter("count > 1")
    )
    salt_counts = routes_per_stop.select(
        "stop_id", F.ceil(F.col("count") / ROUTES_PER_LANE).alias("lanes")
    )
    slot_pairs = join_transfer_slots(
        materialize(
            _group_into_slots(
                join_aggregate(scheduled_visits, salt_counts, ["stop_id"])
            )
        ),
        planned_wait,
    )

    pair_count = F.col("a.vehicles") * F.col("d.vehicles")
    base_slack = F.col("d.base").cast("double") - F.col("a.base")
    total_slack = (
        pair_count * base_slack
        + F.col("a.vehicles") * F.col("d.offset_sum")
        - F.col("d.vehicles") * F.col("a.offset_sum")
    )
    departure_shift = base_slack - walk_seconds

    def get_offset(slot_alias: str, position: int) -> Column:
        return F.element_at(f"{slot_alias}.times", position)["offset"]

    feasible_count = (
        F.when(get_offset("a", -1) <= get_offset("d", 1) + departure_shift, pair_count)
        .when(get_offset("a", 1) > get_offset("d", -1) + departure_shift, 0)
        .otherwise(
            _count_feasible_pairs(F.col("a.times"), F.col("d.times"), departure_shift)
        )
    )
    return slot_pairs.groupBy(
        "stop_id",
        F.col("a.route_id").alias("from_route_id"),
        F.col("d.route_id").alias("to_route_id"),
    ).agg(
        F.sum(pair_count).alias("connection_count"),
        F.sum(feasible_count).alias("made_count"),
        (F.sum(total_slack) / F.sum(pair_count)).alias("mean_slack_seconds"),
    )
