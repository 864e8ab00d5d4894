"""Audits of the delay model: rows dropped or duplicated by its join, and delays distorted by time zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance, weighted_count_if
from stopclock.functions.parsing import number_is_set, parse_integer, text_is_set
from stopclock.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    midnight_seconds,
    service_day_epoch,
)
from stopclock.operators.distributions import group_distribution, histogram, median
from stopclock.operators.events import (
    CALL_KEY,
    compute_delays,
    prepare_calls,
    prepare_predictions,
)
from stopclock.operators.skew import choose_join_strategy, join_aggregate


def unmatched_predictions(trip_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count predictions that match no scheduled call, by trip and reason. The marts silently drop these rows."""
    prediction_counts = trip_updates.groupBy("route_id", *CALL_KEY).agg(
        F.count("*").alias("rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    calls = stop_times.select(CALL_KEY).distinct().withColumn("is_call", F.lit(True))
    # Avoid an anti join: Spark would push it below the aggregate and shuffle every row of the history.
    unmatched = prediction_counts.join(calls.hint("merge"), CALL_KEY, "left").filter(
        F.col("is_call").isNull()
    )
    scheduled_trips = (
        stop_times.select("trip_id").distinct().withColumn("is_scheduled", F.lit(True))
    )
    reason = (
        F.when(~text_is_set("trip_id"), "no_trip")
        .when(F.col("is_scheduled").isNull(), "unknown_trip")
        .when(~text_is_set("stop_id"), "no_stop")
        .otherwise("stop_not_on_trip")
    )
    return (
        join_aggregate(unmatched, scheduled_trips.hint("merge"), ["trip_id"], "left")
        .groupBy("route_id", "trip_id", reason.alias("reason"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
    )


def loop_fanout(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Measure the join fan-out caused by loop trips and duplicate timetable rows, per affected route.

    Grouping sets add one subtotal row with a null ``scheduled_clock`` per trip and stop. Every prediction that
    produces an event matches exactly one subtotal row, so the same join counts predictions without a unique ID.
    """
    with_sequence = stop_times.withColumn(
        "call_sequence", parse_integer("stop_sequence")
    )
    call_columns = [*CALL_KEY, "scheduled_clock", "call_sequence"]
    calls_with_subtotals = (
        prepare_calls(with_sequence, keep=["call_sequence"])
        .groupingSets([call_columns, CALL_KEY], *call_columns)
        .agg(
            F.when(F.grouping("scheduled_clock") == 0, F.sum("weight"))
            .otherwise(0)
            .alias("weight")
        )
    )
    is_wrong_call = number_is_set("stop_sequence") & (
        F.col("stop_sequence") != F.col("call_sequence")
    )
    return (
        compute_delays(
            prepare_predictions(trip_updates, zone=zone),
            calls_with_subtotals,
            choose_join_strategy(stop_times),
        )
        .groupBy("route_id")
        .agg(
            F.sum("weight").alias("event_count"),
            weighted_count_if(tolerance.on_time()).alias("on_time_count"),
            F.count_if(F.col("scheduled_clock").isNull()).alias("prediction_count"),
            weighted_count_if(is_wrong_call).alias("wrong_call_count"),
            weighted_count_if(is_wrong_call & tolerance.on_time()).alias(
                "wrong_call_on_time_count"
            ),
        )
        .filter(F.col("event_count") > F.col("prediction_count"))
    )


def timezone_skew(events: DataFrame) -> DataFrame:
    """Return one row comparing the median delay with feed times interpreted in the local zone and in UTC.

    A median delay of whole hours is implausible, so it indicates the wrong time zone.
    """
    utc_delay = (
        F.col("arrival_time")
        - midnight_seconds("service_date")
        - F.col("scheduled_clock")
    )
    delays_by_zone = events.select(
        "weight", F.col("delay_seconds").alias("local"), utc_delay.alias("utc")
    ).unpivot("weight", ["local", "utc"], "reading", "delay")
    medians = group_distribution(
        histogram(delays_by_zone, ["reading"], "delay"), ["reading"], "delay"
    ).agg(F.sum("weight").alias("events"), median("delay").alias("median"))

    def get_median(zone_label: str) -> Column:
        return F.max(F.when(F.col("reading") == zone_label, F.col("median")))

    return medians.agg(
        F.zeroifnull(F.max("events")).alias("event_count"),
        get_median("local").alias("local_median_seconds"),
        get_median("utc").alias("utc_median_seconds"),
        F.round(get_median("local") / HOUR).cast("bigint").alias("local_skew_hours"),
        F.round(get_median("utc") / HOUR).cast("bigint").alias("utc_skew_hours"),
    )


def clock_changes(
    events: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compare wall-clock and elapsed-time punctuality for the dates and routes affected by a DST transition."""
    scheduled_epoch = service_day_epoch("service_date", zone) + F.col("scheduled_clock")
    return (
        events.filter(number_is_set("arrival_time"))
        .withColumn("elapsed_delay", F.col("arrival_time") - scheduled_epoch)
        .groupBy("start_date", "route_id")
        .agg(
            F.sum("weight").alias("event_count"),
            weighted_count_if(F.col("elapsed_delay") != F.col("delay_seconds")).alias(
                "shifted_count"
            ),
            weighted_count_if(tolerance.on_time()).alias("wall_on_time_count"),
            weighted_count_if(tolerance.on_time("elapsed_delay")).alias(
                "elapsed_on_time_count"
            ),
        )
        .filter(F.col("shifted_count") > 0)
    )
