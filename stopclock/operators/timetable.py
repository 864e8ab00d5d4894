"""Timetable integrity checks, interpolation, change detection and trip matching."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import weighted_count_if
from stopclock.functions.parsing import parse_clock, parse_integer
from stopclock.operators.ordered import (
    OrderedScan,
    count,
    running_max,
    nearest_non_null,
)
from stopclock.operators.skew import choose_join_strategy
from stopclock.operators.staging import stage_trips
from stopclock.operators.visits import (
    VISIT_ORDER_COLUMNS,
    RECENCY_ORDER_COLUMNS,
    RUN_KEY,
    filter_valid_visit_keys,
)

# The ``stop_times`` columns that define where and when a trip stops.
STOP_TIME_COLUMNS = [
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "departure_time",
]


def _parse_stop_times(stop_times: DataFrame) -> DataFrame:
    return stop_times.filter(F.col("trip_id").isNotNull()).select(
        "trip_id",
        "stop_id",
        parse_integer("stop_sequence").alias("stop_sequence"),
        parse_clock("arrival_time").alias("arrival"),
        parse_clock("departure_time").alias("departure"),
    )


def find_integrity_issues(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count rows with orphaned foreign keys, duplicate stop sequences or out-of-order times, per trip and issue."""
    parsed_stop_times = _parse_stop_times(stop_times)

    def count_orphans(issue: str, reference_df: DataFrame, join_key: str) -> DataFrame:
        reference_ids = reference_df.select(join_key).hint(
            choose_join_strategy(reference_df, [join_key])
        )
        counts = (
            parsed_stop_times.join(reference_ids, join_key, "left_anti")
            .groupBy("trip_id")
            .count()
        )
        return counts.select(
            "trip_id", F.lit(issue).alias("issue"), F.col("count").alias("row_count")
        )

    sequence_key = ["trip_id", "stop_sequence"]
    sequence_stats = OrderedScan(
        ["trip_id"], ["stop_sequence"], bound=stop_times
    ).preceding(
        parsed_stop_times.dropna(subset=sequence_key)
        .groupBy(sequence_key)
        .agg(F.count("*").alias("rows"), F.max("departure").alias("leaves")),
        left_earlier_stop=running_max("leaves"),
    )
    issue_conditions = {
        "repeated_sequence": F.col("rows") > 1,
        "departs_before_arrival": F.col("departure") < F.col("arrival"),
        "runs_backwards": F.col("arrival") < F.col("left_earlier_stop"),
    }
    ordering_issues = (
        parsed_stop_times.groupBy(*sequence_key, "arrival", "departure")
        .agg(F.count("*").alias("weight"))
        .join(sequence_stats.hint("merge"), sequence_key, "left")
        .groupBy("trip_id")
        .agg(
            *(
                weighted_count_if(condition).alias(issue)
                for issue, condition in issue_conditions.items()
            )
        )
        .unpivot("trip_id", list(issue_conditions), "issue", "row_count")
        .filter(F.col("row_count") > 0)
    )
    issue_dfs = [
        ordering_issues,
        count_orphans("unknown_trip", trips, "trip_id"),
        count_orphans("unknown_stop", stops, "stop_id"),
    ]
    return reduce(DataFrame.unionByName, issue_dfs)


def interpolate_calls(stop_times: DataFrame) -> DataFrame:
    """Return stop times in seconds, linearly interpolating missing times between the surrounding timed stops."""
    arrival = F.min("arrival")
    departure = F.min("departure")
    unique_stop_times = (
        _parse_stop_times(stop_times)
        .filter(F.col("stop_sequence").isNotNull())
        .groupBy("trip_id", "stop_sequence")
        .agg(
            F.min("stop_id").alias("stop_id"),
            F.coalesce(arrival, departure).alias("arrival"),
            F.coalesce(departure, arrival).alias("departure"),
        )
    )
    trip_scan = OrderedScan(["trip_id"], ["stop_sequence"], bound=stop_times)
    nearest_timed_stop = nearest_non_null(
        F.when(F.col("arrival").isNotNull(), F.struct("place", "arrival", "departure"))
    )
    numbered_df = trip_scan.preceding(unique_stop_times, place=count())
    neighbours_df = trip_scan.following(
        trip_scan.preceding(numbered_df, before=nearest_timed_stop),
        after=nearest_timed_stop,
    )
    gap_seconds = F.col("after.arrival") - F.col("before.departure")
    steps_taken = F.col("place") - F.col("before.place")
    total_steps = F.col("after.place") - F.col("before.place")
    interpolated_time = F.col("before.departure") + F.floor(
        F.try_divide(gap_seconds * steps_taken, total_steps)
    )
    return neighbours_df.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        F.coalesce("arrival", interpolated_time).alias("arrival_seconds"),
        F.coalesce("departure", interpolated_time).alias("departure_seconds"),
        (F.col("arrival").isNull() & interpolated_time.isNotNull()).alias(
            "interpolated"
        ),
    )


def find_changed_trips(
    old_stop_times: DataFrame, new_stop_times: DataFrame
) -> DataFrame:
    """Return the trips a new timetable adds, removes or changes, ignoring row order, duplicates and padding."""
    old_df = _parse_stop_times(old_stop_times)
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        _parse_stop_times(new_stop_times).withColumn("is_new", F.lit(True))
    )
    presence_df = combined_df.groupBy(old_df.columns).agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )
    old_count = F.count_if("in_old")
    new_count = F.count_if("in_new")
    return (
        presence_df.groupBy("trip_id")
        .agg(
            F.when(old_count == 0, "added")
            .when(new_count == 0, "removed")
            .otherwise("changed")
            .alias("change"),
            old_count.alias("old_call_count"),
            new_count.alias("new_call_count"),
            F.count_if(F.col("in_old") & F.col("in_new")).alias("common_call_count"),
        )
        .filter(
            F.col("common_call_count") < F.greatest("old_call_count", "new_call_count")
        )
    )


def match_extra_trips(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    max_offset_seconds: int = 600,
) -> DataFrame:
    """Match each run that is missing from the timetable to the scheduled trip it most likely replaces.

    The match is the trip with the same route and direction that serves the run's final stop and has the nearest
    start time. Runs and trips are unioned into distinct start times, and each run is compared only with the
    previous and next candidate. This avoids a many-to-many join, and a window partition holds at most one row per
    second of the day.
    """
    match_key = ["route_id", "direction_id", "stop_id"]
    unscheduled_runs = (
        filter_valid_visit_keys(trip_updates)
        .join(stop_times.select("trip_id"), "trip_id", "left_anti")
        .groupBy(RUN_KEY)
        .agg(
            F.max(F.struct(*VISIT_ORDER_COLUMNS, *RECENCY_ORDER_COLUMNS)).alias("last")
        )
        .select(
            *RUN_KEY,
            *(f"last.{name}" for name in match_key),
            parse_clock("last.start_time").alias("clock"),
        )
    )

    parsed_stop_times = _parse_stop_times(stop_times)
    trip_starts = parsed_stop_times.groupBy("trip_id").agg(
        F.min("departure").alias("clock")
    )
    trip_routes = (
        stage_trips(trips).select("trip_id", "route_id", "direction_id").distinct()
    )
    candidates = (
        parsed_stop_times.select("trip_id", "stop_id")
        .distinct()
        .join(trip_routes.join(trip_starts, "trip_id"), "trip_id")
    )

    start_times = (
        candidates.unionByName(
            unscheduled_runs.select(*match_key, "clock"), allowMissingColumns=True
        )
        .dropna(subset=[*match_key, "clock"])
        .groupBy(*match_key, "clock")
        .agg(F.min("trip_id").alias("trip_id"))
    )
    candidate = F.when(F.col("trip_id").isNotNull(), F.struct("trip_id", "clock"))

    def find_nearest_candidate(sort_order: Column) -> Column:
        return F.last(candidate, ignorenulls=True).over(
            Window.partitionBy(match_key).orderBy(sort_order)
        )

    def score_candidate(neighbour_column: str) -> Column:
        offset = F.col("clock") - F.col(f"{neighbour_column}.clock")
        scored_candidate = F.struct(
            F.abs(offset).alias("distance"),
            f"{neighbour_column}.trip_id",
            offset.alias("offset"),
        )
        return F.when(F.abs(offset) <= max_offset_seconds, scored_candidate)

    neighbours_df = start_times.withColumns(
        {
            "before": find_nearest_candidate(F.asc("clock")),
            "after": find_nearest_candidate(F.desc("clock")),
        }
    )
    matches = neighbours_df.select(
        *match_key,
        "clock",
        F.least(score_candidate("before"), score_candidate("after")).alias("best"),
    )
    return unscheduled_runs.join(matches, [*match_key, "clock"], "left").select(
        "start_date",
        "trip_id",
        "route_id",
        F.col("best.trip_id").alias("matched_trip_id"),
        F.col("best.offset").alias("offset_seconds"),
    )
