"""Operators for visits. A visit is one stop on a trip, and its latest prediction is the best record of what happened.

Every poll predicts a trip's remaining stops again, so the history contains multiple rows per visit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.parsing import (
    number_is_set,
    parse_clock,
    parse_integer,
    parse_service_date,
    text_is_set,
)
from stopclock.functions.times import DEFAULT_ZONE, hour_of_day
from stopclock.operators.events import prepare_predictions
from stopclock.operators.skew import repartition_by_keys, choose_join_strategy
from stopclock.schemas import TRIP_UPDATES

# A run is one trip on one service date.
RUN_KEY = ["trip_id", "start_date"]
VISIT_KEY = [*RUN_KEY, "stop_id", "stop_sequence"]
VISIT_ORDER_COLUMNS = ["stop_sequence", "stop_id"]

# Order by prediction time, then ingestion time. The remaining columns break ties so the result is deterministic.
_TIMESTAMP_COLUMNS = ["feed_timestamp", "ingested_at"]
RECENCY_ORDER_COLUMNS = [
    *_TIMESTAMP_COLUMNS,
    *(name for name in TRIP_UPDATES if name not in VISIT_KEY + _TIMESTAMP_COLUMNS),
]


def _has_stop_time_key() -> Column:
    return (
        text_is_set("trip_id") & text_is_set("stop_id") & number_is_set("stop_sequence")
    )


def filter_valid_visit_keys(trip_updates: DataFrame) -> DataFrame:
    """Return the predictions that have a complete visit key with a valid service date."""
    return trip_updates.filter(
        _has_stop_time_key() & parse_service_date("start_date").isNotNull()
    )


def select_run_keys(trip_updates: DataFrame) -> DataFrame:
    """Select the run key of each prediction that has a trip ID, as a cheap upper bound on the visits per run."""
    return trip_updates.filter(text_is_set("trip_id")).select(RUN_KEY)


def latest_visits(trip_updates: DataFrame) -> DataFrame:
    """Return the latest history row for each visit, with all columns.

    Deduplication requires a sort, and an input split of the history is too large for that, so rows are first
    repartitioned by trip into fixed-size partitions. Sizing the partitions triggers an eager count.
    """
    repartitioned_df = repartition_by_keys(
        trip_updates.filter(_has_stop_time_key()),
        ["trip_id"],
        ["start_date", *VISIT_ORDER_COLUMNS],
    )
    recency_window = Window.partitionBy(*RUN_KEY, *VISIT_ORDER_COLUMNS).orderBy(
        *map(F.desc, RECENCY_ORDER_COLUMNS)
    )
    latest_df = repartitioned_df.withColumn(
        "place", F.row_number().over(recency_window)
    ).filter("place = 1")
    # Filter with explode to parse the date once per visit. A predicate would be pushed down to every history row.
    valid_date_array = F.when(
        parse_service_date("start_date").isNotNull(), F.array("place")
    )
    return latest_df.withColumn("place", F.explode(valid_date_array)).select(
        *TRIP_UPDATES
    )


def deduplicate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Deduplicate stop times by trip, stop and numeric sequence, keeping the earliest arrival and departure."""
    stop_sequence = parse_integer("stop_sequence").alias("stop_sequence")
    return stop_times.groupBy("trip_id", "stop_id", stop_sequence).agg(
        F.min(parse_clock("arrival_time")).alias("arrival_clock"),
        F.min(parse_clock("departure_time")).alias("departure_clock"),
    )


def join_scheduled_times(visits: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add ``arrival_clock`` and ``departure_clock`` by joining to the stop times on trip, stop and sequence.

    Unlike an event, a visit matches at most one stop time. Each join key has at most one visit per date, so the join
    cannot be skewed.
    """
    unique_stop_times = deduplicate_stop_times(stop_times).hint(
        choose_join_strategy(stop_times)
    )
    return visits.join(unique_stop_times, ["trip_id", "stop_id", "stop_sequence"])


def compute_visit_delays(
    visits: DataFrame, stop_times: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the visits that have an arrival delay, with ``delay_seconds``, ``scheduled_hour`` and a weight of 1."""
    arrivals = prepare_predictions(
        visits.filter(number_is_set("arrival_time")), zone=zone
    )
    return (
        join_scheduled_times(arrivals, stop_times)
        .filter(F.col("arrival_clock").isNotNull())
        .withColumns(
            {
                "delay_seconds": F.col("predicted_clock") - F.col("arrival_clock"),
                "scheduled_hour": hour_of_day("arrival_clock"),
                "weight": F.lit(1).cast("bigint"),
            }
        )
    )


def drop_skipped_stops(predictions: DataFrame) -> DataFrame:
    """Filter out rows whose ``schedule_relationship`` is ``SKIPPED``."""
    return predictions.filter(~F.col("schedule_relationship").eqNullSafe("SKIPPED"))


def aggregate_run_endpoints(visits: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run with its ``visit_count`` and the ``columns`` of its ``first`` and ``last`` visit as structs."""
    visit_struct = F.struct(*VISIT_ORDER_COLUMNS, *columns)
    return visits.groupBy(RUN_KEY).agg(
        F.count("*").alias("visit_count"),
        F.min(visit_struct).alias("first"),
        F.max(visit_struct).alias("last"),
    )
