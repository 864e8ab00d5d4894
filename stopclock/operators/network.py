"""Network analysis: connected components of stops, earliest arrivals and journey time reliability."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.parsing import number_is_set, parse_service_date
from stopclock.functions.times import DEFAULT_ZONE, HOUR, service_day_epoch
from stopclock.operators.components import LINKS_PER_TASK, with_component
from stopclock.operators.events import with_non_null_column
from stopclock.operators.ordered import OrderedScan, running_min
from stopclock.operators.skew import (
    filter_hot_keys,
    selective_broadcast_join,
    choose_join_strategy,
    join_aggregate,
    prefilter_by_keys,
)
from stopclock.operators.visits import (
    RUN_KEY,
    VISIT_KEY,
    deduplicate_stop_times,
    drop_skipped_stops,
)
from stopclock.sources.storage import Scratch, materialize
from stopclock.sources.tables import distinct_values

_MIN_TIME = -(2**62)
# A stop with more daily departures than this is salted into buckets (lanes) of about this size, joined in parallel.
DEPARTURES_PER_LANE = 100_000


def stop_networks(
    stop_times: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each stop with its connected component in the stop-trip graph, identified by its minimum stop id."""
    calls = stop_times.select("trip_id", "stop_id").dropna()
    labelled = with_component(calls, "stop_id", "trip_id", links_per_task)
    stops = labelled.select("component", "stop_id").distinct()
    networks = stops.groupBy("component").agg(
        F.min("stop_id").alias("network_id"), F.count("*").alias("stop_count")
    )
    trip_counts = labelled.groupBy("component").agg(
        F.count_distinct("trip_id").alias("trip_count")
    )
    return join_aggregate(
        stops, networks.join(trip_counts, "component"), ["component"]
    ).drop("component")


def _find_boardings(
    departures: DataFrame,
    riders: DataFrame,
    get_hot_stops: Callable[[], DataFrame],
    stop_key: list[str],
) -> DataFrame:
    """Return each departure that ``riders`` can catch, with the latest ``leave_hour`` that is ``ready`` in time."""
    riders_by_stop = riders.groupBy(*stop_key, "origin_stop_id").agg(
        F.collect_list(F.struct("leave_hour", "ready")).alias("riders")
    )
    if choose_join_strategy(riders, ["stop_id", "origin_stop_id"]) == "broadcast":
        joined = selective_broadcast_join(departures, riders_by_stop, stop_key)
    else:
        num_salts = F.coalesce("lanes", F.lit(1))
        departures, riders_by_stop = (
            df.join(get_hot_stops(), stop_key, "left")
            for df in (prefilter_by_keys(departures, riders, stop_key), riders_by_stop)
        )
        departures = departures.withColumn(
            "lane", F.pmod(F.xxhash64("trip_id"), num_salts)
        )
        riders_by_stop = riders_by_stop.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = departures.drop("lanes").join(
            riders_by_stop.drop("lanes").hint("merge"), [*stop_key, "lane"]
        )
    ready_riders = F.filter(
        "riders", lambda rider: rider["ready"] <= F.col("departure_time")
    )
    return with_non_null_column(
        joined, "leave_hour", F.array_max(ready_riders["leave_hour"])
    ).drop("riders", "lane")


def _prune_redundant_boardings(
    boardings: DataFrame, run_scan: OrderedScan
) -> DataFrame:
    """Drop boardings where the rider could already have boarded the same run at an earlier stop.

    Keeps the first boarding per run, origin and leave hour. A later one is kept only if the run's times are out of
    order and it departs before all preceding boardings.
    """
    return (
        run_scan.preceding(boardings, aboard_since=running_min("departure_time"))
        .filter(~(F.col("aboard_since") <= F.col("departure_time")).eqNullSafe(True))
        .drop("stop_id", "aboard_since")
        .withColumnRenamed("stop_sequence", "boarded_at")
    )


def _find_reachable_arrivals(
    arrivals: DataFrame, boardings: DataFrame, run_key: list[str]
) -> DataFrame:
    """Return the arrivals that follow one of the materialized ``boardings`` on the same run."""
    if choose_join_strategy(boardings, ["trip_id", "origin_stop_id"]) == "broadcast":
        joined = selective_broadcast_join(arrivals, boardings, run_key)
    else:
        joined = prefilter_by_keys(arrivals, boardings, run_key).join(
            boardings.hint("merge"), run_key
        )
    return joined.filter(
        (F.col("stop_sequence") > F.col("boarded_at"))
        & (F.col("arrival_time") > F.col("departure_time"))
    )


def _filter_improved_arrivals(
    candidates: DataFrame,
    previous_rounds: list[DataFrame],
    place: list[str],
    num_rides: int,
) -> DataFrame:
    """Keep the ``candidates`` that arrive earlier than every other journey leaving in the same hour or later."""
    earliest = candidates.groupBy(*place, "leave_hour").agg(
        F.min("arrival_time").alias("arrival_time")
    )
    combined = reduce(
        DataFrame.unionByName,
        previous_rounds,
        earliest.withColumn("rides", F.lit(num_rides)),
    )
    window = (
        Window.partitionBy(place)
        .orderBy(F.desc("leave_hour"), "rides")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = (
        F.min("arrival_time").over(window) <= F.col("arrival_time")
    ).eqNullSafe(True)
    return (
        combined.withColumn("beaten", is_dominated)
        .filter(~F.col("beaten") & (F.col("rides") == num_rides))
        .drop("beaten")
    )


def _search_journeys(
    calls: DataFrame, starts: DataFrame, day: list[str], change_seconds: int
) -> DataFrame:
    """Find the Pareto-optimal journeys from ``starts``, with their stop, ``leave_hour``, ``arrival_time`` and ``rides``.

    ``day`` lists the key columns, ``start_date`` first, that identify one day in the materialized ``calls``.
    ``starts`` has those columns, a ``stop_id``, a ``leave_hour`` and the earliest boarding time, ``ready``. A rider can
    always wait, so each journey is tracked only for its latest feasible hour, and all hours cost little more than one.

    Round k finds the journeys with k rides. It starts from the arrivals improved in round k - 1 and materializes only
    its own improvements. Returns to the origin are excluded, since the rider could have waited there. At most the
    calls matching the riders' stops and runs are shuffled. See Delling, Pajor and Werneck's range RAPTOR algorithm (2012).
    """
    scratch = Scratch(calls.sparkSession)
    stop_key = [*day, "stop_id"]
    run_key = [*day, "trip_id"]
    search_key = ["origin_stop_id", "leave_hour"]
    run_scan = OrderedScan(
        [*run_key, *search_key],
        ["stop_sequence", "departure_time", "stop_id"],
        bound=calls,
    )
    departures = calls.filter(number_is_set("departure_time")).drop("arrival_time")
    arrivals = calls.drop("departure_time")

    @cache
    def get_hot_stops() -> DataFrame:
        num_salts = F.ceil(F.count("*") / DEPARTURES_PER_LANE).alias("lanes")
        # Counting across all days first uses far less memory and leaves few stops to count per day.
        candidate_stops = scratch.keep(
            calls.groupBy("stop_id").agg(num_salts).filter("lanes > 1")
        )
        salt_counts = (
            prefilter_by_keys(departures, candidate_stops, ["stop_id"])
            .groupBy(stop_key)
            .agg(num_salts)
        )
        return F.broadcast(
            filter_hot_keys(scratch.keep(salt_counts.filter("lanes > 1")), "lanes")
        )

    riders, rounds, is_active_date = (
        starts.withColumn("origin_stop_id", F.col("stop_id")),
        [],
        F.lit(True),
    )
    for num_rides in count(1):
        boardings = scratch.keep(
            _prune_redundant_boardings(
                _find_boardings(departures, riders, get_hot_stops, stop_key), run_scan
            )
        )
        reachable = _find_reachable_arrivals(arrivals, boardings, run_key).filter(
            F.col("stop_id") != F.col("origin_stop_id")
        )
        previous_rounds = [df.filter(is_active_date) for df in rounds]
        rounds.append(
            scratch.keep(
                _filter_improved_arrivals(
                    reachable, previous_rounds, [*stop_key, "origin_stop_id"], num_rides
                )
            )
        )
        scratch.release(boardings)
        if not (active_dates := distinct_values(rounds[-1], "start_date")):
            return reduce(DataFrame.union, rounds)
        is_active_date = F.col("start_date").isin(active_dates)
        riders = rounds[-1].withColumn(
            "ready", F.try_add("arrival_time", F.lit(change_seconds))
        )


def earliest_arrivals(
    visits: DataFrame, origin: str, change_seconds: int = 120
) -> DataFrame:
    """Compute the earliest arrival and fewest rides from ``origin`` to each stop per service day, using actual times."""
    with Scratch(visits.sparkSession) as scratch:
        calls = scratch.keep(
            drop_skipped_stops(visits).select(
                *VISIT_KEY, "arrival_time", "departure_time"
            )
        )
        starts = (
            calls.filter(F.col("stop_id") == origin)
            .select("start_date", "stop_id")
            .distinct()
        )
        starts = scratch.keep(starts).withColumns(
            {"leave_hour": F.lit(0), "ready": F.lit(_MIN_TIME)}
        )
        journeys = _search_journeys(calls, starts, ["start_date"], change_seconds)
    return journeys.groupBy("start_date", "stop_id").agg(
        F.min("arrival_time").alias("earliest_arrival_time"),
        F.min("rides").alias("fewest_rides"),
    )


def journey_reliability(
    visits: DataFrame,
    stop_times: DataFrame,
    origins: Sequence[str],
    change_seconds: int = 120,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compare planned and actual journey times from ``origins`` to every stop, per departure hour.

    Journeys begin at the start of each hour of the service day in which the origin has a planned departure. Each day
    is searched twice: over all scheduled calls of the observed runs, and over the visits actually served. The second
    search models a rider who replans after a missed connection or a skipped stop. A day counts as ``stranded`` if it
    has a planned journey but no actual one, and as ``late`` if the extra journey time exceeds the tolerance.
    """
    day_start = service_day_epoch(parse_service_date("start_date"), zone)
    leave_time = day_start + F.col("leave_hour") * HOUR
    day_key = ["start_date", "as_planned"]
    with Scratch(visits.sparkSession) as scratch:
        visits = scratch.keep(
            visits.select(
                *VISIT_KEY, "arrival_time", "departure_time", "schedule_relationship"
            )
        )
        scheduled_calls = deduplicate_stop_times(stop_times).dropna(
            subset=["stop_id", "stop_sequence"]
        )
        runs = visits.select(RUN_KEY).distinct().withColumn("day_start", day_start)
        planned = scheduled_calls.join(runs.hint("merge"), "trip_id").select(
            *VISIT_KEY,
            *(
                (F.col("day_start") + F.col(f"{side}_clock")).alias(f"{side}_time")
                for side in ("arrival", "departure")
            ),
            F.lit(True).alias("as_planned"),
        )
        actual = (
            drop_skipped_stops(visits)
            .withColumn("as_planned", F.lit(False))
            .select(planned.columns)
        )
        calls = scratch.keep(planned.union(actual))
        leave_hour = (
            F.floor((F.col("departure_time") - day_start) / HOUR)
            .cast("int")
            .alias("leave_hour")
        )
        starts = materialize(
            calls.filter(
                F.col("as_planned")
                & F.col("stop_id").isin(*origins)
                & F.col("departure_time").isNotNull()
            )
            .select("start_date", "stop_id", leave_hour)
            .distinct()
            .withColumn("as_planned", F.explode(F.lit([True, False])))
        )
        journeys = _search_journeys(
            calls, starts.withColumn("ready", leave_time), day_key, change_seconds
        )

    # Both collected arrays stay small: a day has few hours, and a stop has few Pareto-optimal journeys per hour.
    hours_by_origin = starts.groupBy(
        "start_date", F.col("stop_id").alias("origin_stop_id")
    ).agg(
        F.collect_set(F.struct("leave_hour", leave_time.alias("leaves_at"))).alias(
            "hours"
        )
    )
    journeys_by_stop = journeys.groupBy("start_date", "origin_stop_id", "stop_id").agg(
        F.collect_list(F.struct("as_planned", "leave_hour", "arrival_time")).alias(
            "journeys"
        )
    )

    def min_journey_seconds(as_planned: bool) -> Column:
        feasible_journeys = F.filter(
            "journeys",
            lambda journey: (journey["as_planned"] == as_planned)
            & (journey["leave_hour"] >= F.col("leave_hour")),
        )
        return F.array_min(feasible_journeys["arrival_time"]) - F.col("leaves_at")

    journey_key = ["origin_stop_id", "stop_id", "leave_hour"]
    # The generator blocks predicate pushdown, so the filter below does not scan the array a second time.
    durations = F.inline(
        F.array(
            F.struct(
                min_journey_seconds(True).alias("planned"),
                min_journey_seconds(False).alias("actual"),
            )
        )
    )
    daily_durations = (
        join_aggregate(
            journeys_by_stop, hours_by_origin, ["start_date", "origin_stop_id"]
        )
        .select("*", F.inline("hours"))
        .select(*journey_key, durations)
        .filter(F.col("planned").isNotNull())
        .withColumn("excess", F.col("actual") - F.col("planned"))
    )
    return daily_durations.groupBy(journey_key).agg(
        F.count("*").alias("day_count"),
        F.count_if(F.col("actual").isNull()).alias("stranded_count"),
        F.count_if(tolerance.late("excess")).alias("late_count"),
        F.avg("planned").alias("mean_planned_seconds"),
        F.avg("excess").alias("mean_excess_seconds"),
        F.max("excess").alias("max_excess_seconds"),
    )
