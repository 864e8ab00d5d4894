"""Reports on the marts and events: time-of-day summaries, worst hours, trends and delay distributions."""

import itertools
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import (
    DEFAULT_TOLERANCE,
    Tolerance,
    percent,
    weighted_count_if,
    wilson_interval,
)
from stopclock.functions.parsing import text_is_set
from stopclock.operators.distributions import (
    with_cumulative_weight,
    group_distribution,
    histogram,
    quantile,
    with_rank,
)

# The scheduled hours that make up each named period of the day.
PERIODS = {
    "overnight": (0, 3, 4, 5),
    "morning": (7, 8, 9),
    "afternoon": (14, 15, 16, 17, 18, 19),
    "late": (21, 22, 23),
}
ALTERNATIVE_TOLERANCES = tuple(
    itertools.starmap(Tolerance, itertools.product((0, 60, 120), (60, 180, 300, 600)))
)


def summarize_by_period(
    hour_mart: DataFrame, periods: Mapping[str, Sequence[int]] = PERIODS
) -> DataFrame:
    """Compute the min and max hourly metrics for each period of the day. Unlisted hours are grouped as ``other``."""
    period_labels = (
        F.when(F.col("scheduled_hour").isin(*hours), name)
        for name, hours in periods.items()
    )
    return hour_mart.groupBy(
        F.coalesce(*period_labels, F.lit("other")).alias("period_name")
    ).agg(
        F.count("*").cast("int").alias("hour_count"),
        F.sum("total_stop_events").alias("total_stop_events"),
        F.min("pct_on_time").alias("min_pct_on_time"),
        F.max("pct_on_time").alias("max_pct_on_time"),
        F.min("avg_delay_seconds").alias("min_avg_delay_seconds"),
        F.max("avg_delay_seconds").alias("max_avg_delay_seconds"),
    )


def worst_hours(hour_mart: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` hours with the lowest on-time percentage, breaking ties by earlier hour."""
    return hour_mart.orderBy("pct_on_time", "scheduled_hour").limit(k)


def history_as_of(trip_updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows ingested at or before ``as_of`` (UTC), regardless of when they were predicted."""
    return trip_updates.filter(
        F.col("ingested_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )


def disrupted_routes(route_mart: DataFrame, max_pct: float) -> DataFrame:
    """Return the routes whose on-time percentage is at most ``max_pct``."""
    return route_mart.filter(F.col("pct_on_time") <= max_pct)


def threshold_sensitivity(
    events: DataFrame, tolerances: Sequence[Tolerance] = ALTERNATIVE_TOLERANCES
) -> DataFrame:
    """Compute each route's on-time percentage and rank, best first, under each of ``tolerances``.

    All tolerances are aggregated in a single pass; only the aggregated counts are exploded into rows.
    """
    counts_per_tolerance = (
        F.struct(
            F.lit(tolerance.early_seconds).alias("early_seconds"),
            F.lit(tolerance.late_seconds).alias("late_seconds"),
            F.sum("weight").alias("total_stop_events"),
            weighted_count_if(tolerance.on_time()).alias("on_time_count"),
        )
        for tolerance in tolerances
    )
    route_metrics = (
        events.groupBy("route_id")
        .agg(F.array(*counts_per_tolerance).alias("outcomes"))
        .select("route_id", F.inline("outcomes"))
        .withColumn("pct_on_time", percent("on_time_count", "total_stop_events"))
    )
    ranked = with_rank(
        route_metrics,
        ["early_seconds", "late_seconds"],
        "pct_on_time",
        "route_rank",
        descending=True,
    )
    return ranked.select(*route_metrics.columns, "route_rank")


def on_time_confidence(
    scored_visits: DataFrame, z: float = 1.96, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute a Wilson confidence interval for the on-time rate per route and hour, to highlight small samples."""
    lower_bound, upper_bound = wilson_interval("on_time_count", "visit_count", z)
    return (
        scored_visits.groupBy("route_id", "scheduled_hour")
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if(tolerance.on_time()).alias("on_time_count"),
        )
        .withColumns({"share_low": lower_bound, "share_high": upper_bound})
    )


def delay_histogram(
    events: DataFrame, first_minute: int = -10, last_minute: int = 60
) -> DataFrame:
    """Count events per route and minute of delay, with cumulative shares. Outliers are clamped to the first and last bins."""
    clamped_minute = F.least(
        F.greatest(F.floor(F.col("delay_seconds") / 60), F.lit(first_minute)),
        F.lit(last_minute),
    )
    counts = histogram(
        events, ["route_id"], clamped_minute.cast("int").alias("delay_minute")
    )
    return with_cumulative_weight(counts, ["route_id"], "delay_minute").select(
        "route_id",
        "delay_minute",
        F.col("weight").alias("event_count"),
        (F.col("reached") / F.col("total")).alias("cumulative_share"),
    )


def delay_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute delay percentiles per route and for the whole network in one pass over the events.

    Delays are whole seconds, so a histogram serves as the quantile sketch: it is mergeable across tasks, supports
    whole-stage codegen (unlike ``percentile_approx``), and gives exact results.
    """
    grouping_sets = [["route_id", "delay_seconds"], ["delay_seconds"]]
    counts = events.groupingSets(grouping_sets, "route_id", "delay_seconds").agg(
        F.when(F.grouping("route_id") == 0, "route")
        .otherwise("network")
        .alias("scope"),
        F.sum("weight").alias("weight"),
    )
    return group_distribution(counts, ["scope", "route_id"], "delay_seconds").agg(
        F.sum("weight").alias("event_count"),
        *(
            quantile("delay_seconds", percentile)
            .cast("double")
            .alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ),
    )


def daily_trend(
    events: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute each route's on-time percentage per day, over a rolling 7-day window, and for the same day a week earlier."""
    daily_counts = (
        events.filter(text_is_set("route_id"))
        .groupBy("route_id", "service_date")
        .agg(
            F.sum("weight").alias("total_stop_events"),
            weighted_count_if(tolerance.on_time()).alias("on_time"),
        )
        .withColumn("day_number", F.unix_date("service_date"))
    )

    def windowed_pct_on_time(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("route_id")
            .orderBy("day_number")
            .rangeBetween(start_offset, end_offset)
        )
        return percent(
            F.sum("on_time").over(window), F.sum("total_stop_events").over(window)
        )

    return daily_counts.select(
        "route_id",
        "service_date",
        "total_stop_events",
        percent("on_time", "total_stop_events").alias("pct_on_time"),
        windowed_pct_on_time(-6, 0).alias("pct_on_time_7d"),
        windowed_pct_on_time(-7, -7).alias("pct_on_time_week_before"),
    )
