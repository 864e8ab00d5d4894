"""Data collection health metrics: ingestion gaps, staleness, trip coverage, volume and prediction accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import weighted_count_if
from stopclock.functions.parsing import number_is_set, parse_service_date, text_is_set
from stopclock.functions.times import POLL_SECONDS, floor_to, to_seconds, to_timestamp
from stopclock.operators.distributions import group_distribution, histogram, median
from stopclock.operators.ordered import OrderedScan, running_max
from stopclock.operators.visits import (
    RECENCY_ORDER_COLUMNS,
    VISIT_KEY,
    filter_valid_visit_keys,
    select_run_keys,
)
from stopclock.operators.skew import fan_out_join, repartition_by_key_range
from stopclock.sources.storage import materialize

# 2**14 registers give a standard error of 0.8 percent in at most 16 KiB per sketch.
_SKETCH_BITS = 14


def collection_gaps(
    trip_updates: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Find ingestion gaps longer than two poll intervals.

    Such a gap cannot fit inside a time bucket of two poll intervals, so the history is aggregated to the first and
    last ingestion time per bucket before the global sort. That leaves 48 rows per day, regardless of network size.
    """
    gap_threshold = 2 * poll_seconds
    ingested = to_seconds("ingested_at")
    buckets = trip_updates.groupBy(floor_to(ingested, gap_threshold)).agg(
        F.min(ingested).alias("opens"), F.max(ingested).alias("closes")
    )
    return (
        buckets.withColumn("previous", F.lag("closes").over(Window.orderBy("opens")))
        .select(
            to_timestamp("previous").alias("gap_start"),
            to_timestamp("opens").alias("gap_end"),
            (F.col("opens") - F.col("previous")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > gap_threshold)
        .withColumn(
            "missed_polls",
            F.round(F.col("gap_seconds") / poll_seconds).cast("bigint") - 1,
        )
    )


def feed_staleness(
    trip_updates: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Summarize prediction age at ingestion, per day and route. Stale means older than one poll interval."""
    ages = trip_updates.select(
        F.col("ingested_at").cast("date").alias("ingest_date"),
        "route_id",
        F.try_subtract(to_seconds("ingested_at"), F.nullifzero("feed_timestamp")).alias(
            "age"
        ),
    )
    keys = ["ingest_date", "route_id"]
    age = F.col("age")
    return group_distribution(histogram(ages, keys, "age"), keys, "age").agg(
        F.sum("weight").alias("row_count"),
        weighted_count_if(age.isNull()).alias("undated_count"),
        weighted_count_if(age < 0).alias("future_count"),
        weighted_count_if(age > poll_seconds).alias("stale_count"),
        median("age").alias("median_age_seconds"),
        F.max(age).alias("max_age_seconds"),
    )


def realtime_coverage(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the scheduled trips that are present in and missing from the feed, per date and route.

    No calendar is required: a service is considered active on a date if any of its trips appears in the feed.
    """
    valid_updates = trip_updates.filter(
        parse_service_date("start_date").isNotNull() & F.col("trip_id").isNotNull()
    )
    observed = materialize(valid_updates.select("start_date", "trip_id").distinct())
    scheduled = trips.select("trip_id", "route_id", "service_id").dropna().distinct()
    active_services = (
        scheduled.join(observed, "trip_id")
        .select("start_date", "service_id")
        .distinct()
    )
    expected = (
        fan_out_join(scheduled, materialize(active_services), "service_id")
        .drop("service_id")
        .distinct()
    )
    return (
        expected.join(
            observed.withColumn("was_seen", F.lit(True)),
            ["start_date", "trip_id"],
            "left",
        )
        .groupBy("start_date", "route_id")
        .agg(
            F.count("*").alias("expected_trips"),
            F.count("was_seen").alias("seen_trips"),
        )
        .withColumn("missing_trips", F.col("expected_trips") - F.col("seen_trips"))
    )


def service_volume(trip_updates: DataFrame) -> DataFrame:
    """Estimate distinct visits and vehicles per service date, and distinct vehicles over the trailing 7 days.

    Only HyperLogLog sketches are shuffled. The 7-day count unions the daily sketches to avoid a second scan.
    """
    has_visit_key = (
        text_is_set("trip_id") & text_is_set("stop_id") & number_is_set("stop_sequence")
    )
    visit_hash = F.when(
        has_visit_key, F.xxhash64("trip_id", "stop_id", "stop_sequence")
    )
    vehicle_hash = F.when(text_is_set("vehicle_id"), F.xxhash64("vehicle_id"))
    daily_stats = (
        trip_updates.select(
            parse_service_date("start_date").alias("day"),
            visit_hash.alias("visit"),
            vehicle_hash.alias("vehicle"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("visit", _SKETCH_BITS)).alias(
                "visits"
            ),
            F.hll_sketch_agg("vehicle", _SKETCH_BITS).alias("vehicles"),
        )
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("service_date"), value))

    return (
        daily_stats.withColumn(
            "service_date",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("service_date")
        .agg(
            get_same_day_value(F.col("rows")).alias("row_count"),
            get_same_day_value(F.col("visits")).alias("approx_visits"),
            get_same_day_value(F.hll_sketch_estimate("vehicles")).alias(
                "approx_vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias(
                "approx_vehicles_7d"
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )


def prediction_accuracy(
    trip_updates: DataFrame, horizons: Sequence[int] = (0, 5, 10, 20, 30, 60)
) -> DataFrame:
    """Measure the error of earlier predictions against each visit's final one, per route and horizon in minutes."""
    predictions = (
        filter_valid_visit_keys(repartition_by_key_range(trip_updates, VISIT_KEY))
        .groupBy(*VISIT_KEY, "feed_timestamp", "arrival_time")
        .agg(F.max(F.struct(*RECENCY_ORDER_COLUMNS)).alias("row"))
    )
    visit_scan = OrderedScan(
        VISIT_KEY,
        ["feed_timestamp", "arrival_time"],
        bound=select_run_keys(trip_updates),
    )
    with_final = visit_scan.following(predictions, final=running_max("row")).filter(
        number_is_set("final.arrival_time")
        & number_is_set("arrival_time")
        & number_is_set("feed_timestamp")
        & (F.col("feed_timestamp") < F.col("final.feed_timestamp"))
    )
    lead_time = F.try_subtract("arrival_time", "feed_timestamp")
    horizon = F.coalesce(
        *(
            F.when(lead_time >= minutes * 60, minutes)
            for minutes in sorted(horizons, reverse=True)
        )
    )
    error = F.try_subtract("arrival_time", "final.arrival_time")
    return (
        with_final.select(
            "final.route_id", horizon.alias("horizon_minutes"), error.alias("error")
        )
        .filter(F.col("horizon_minutes").isNotNull())
        .groupBy("route_id", "horizon_minutes")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("error").alias("mean_error_seconds"),
            F.avg(F.abs("error")).alias("mean_abs_error_seconds"),
            F.count_if(F.abs("error") <= 60).alias("within_minute_count"),
        )
    )
