"""Row-level delay model: one row per prediction and matching scheduled call.

All transformations are stateless, so the predictions can also be a streaming DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.parsing import clock_seconds, parse_service_date
from stopclock.functions.times import DEFAULT_ZONE, midnight_seconds, to_timestamp
from stopclock.operators.skew import join_calls, choose_join_strategy
from stopclock.operators.staging import stage_stop_times, stage_trip_updates

TRIP_PERFORMANCE = {
    "trip_id": "string",
    "route_id": "string",
    "direction_id": "bigint",
    "stop_id": "string",
    "stop_sequence": "bigint",
    "vehicle_id": "string",
    "schedule_relationship": "string",
    "scheduled_arrival_timestamp": "timestamp_ntz",
    "actual_arrival_timestamp": "timestamp_ntz",
    "arrival_delay_seconds": "bigint",
    "scheduled_departure_timestamp": "timestamp_ntz",
    "actual_departure_timestamp": "timestamp_ntz",
    "departure_delay_seconds": "bigint",
}
_SIDES = ("arrival", "departure")
# Per column: the number of low bits that vary between stops, and their offset in the packed ``low_bits`` column.
_LOW_BITS = {"arrives": (16, 32), "dwell": (8, 48), "stop_sequence": (8, 56)}


def _mask_low_bits(value: Column, num_bits: int) -> Column:
    return value.cast("bigint").bitwiseAND((1 << num_bits) - 1)


def _pack_predictions(predictions: DataFrame) -> DataFrame:
    """Bit-pack staged predictions to minimize shuffle size. Their timestamps must be whole seconds.

    Rows compress best when they differ from the previous row in few places. The frequently changing low bits are
    therefore packed into one column, adjacent to the stop id's bytes, and the remaining high bits rarely change.
    """
    arrival_seconds, departure_seconds = (
        (F.col(f"actual_{side}_timestamp") - to_timestamp(F.lit(0))).cast("bigint")
        for side in _SIDES
    )
    other_columns = predictions.drop(
        "stop_sequence", "stop_id", *(f"actual_{side}_timestamp" for side in _SIDES)
    ).columns
    with_seconds = predictions.withColumns(
        {
            "dwell": departure_seconds - F.zeroifnull(arrival_seconds),
            "arrives": arrival_seconds,
        }
    )
    high_bits = [
        F.shiftright(name, width).alias(name) for name, (width, _) in _LOW_BITS.items()
    ]
    low_bits = [
        F.shiftleft(_mask_low_bits(F.zeroifnull(name), width), offset)
        for name, (width, offset) in _LOW_BITS.items()
    ]
    return with_seconds.select(
        "stop_id", *other_columns, *high_bits, sum(low_bits).alias("low_bits")
    )


def _unpack_predictions(packed: DataFrame) -> DataFrame:
    unpacked = packed.withColumns(
        {
            name: F.shiftleft(name, width)
            + _mask_low_bits(F.shiftright("low_bits", offset), width)
            for name, (width, offset) in _LOW_BITS.items()
        }
    )
    seconds = {
        "arrival": F.col("arrives"),
        "departure": F.zeroifnull("arrives") + F.col("dwell"),
    }
    return unpacked.withColumns(
        {f"actual_{side}_timestamp": to_timestamp(seconds[side]) for side in _SIDES}
    )


def match_schedule(
    staged_updates: DataFrame, staged_stop_times: DataFrame
) -> DataFrame:
    """Join predictions to scheduled calls on trip and stop, dropping unmatched predictions.

    ``stop_sequence`` is not part of the join key, so a prediction on a loop route matches both calls at that stop.
    """
    predictions = staged_updates.drop(
        "start_time", "feed_timestamp", "ingested_at"
    ).withColumnsRenamed(
        {f"{side}_timestamp": f"actual_{side}_timestamp" for side in _SIDES}
    )
    calls = staged_stop_times.drop("stop_sequence")
    strategy = choose_join_strategy(staged_stop_times)
    if strategy == "broadcast":
        return join_calls(predictions, calls, strategy)
    matched = _unpack_predictions(
        join_calls(_pack_predictions(predictions), calls, strategy, bound=predictions)
    )
    stop_sequence = F.col("stop_sequence").cast(
        predictions.schema["stop_sequence"].dataType
    )
    matched = matched.withColumn("stop_sequence", stop_sequence)
    return matched.select(
        *dict.fromkeys(["trip_id", "stop_id", *predictions.columns, *calls.columns])
    )


def with_scheduled_timestamps(matched: DataFrame) -> DataFrame:
    """Add scheduled timestamps as offsets from midnight of the service date: 25:30:00 becomes 01:30 the next day."""
    midnight = midnight_seconds(parse_service_date("start_date"))

    def scheduled_timestamp(side: str) -> Column:
        return to_timestamp(
            midnight + clock_seconds(f"{side}_hour", f"{side}_minute", f"{side}_second")
        )

    return matched.withColumns(
        {f"scheduled_{side}_timestamp": scheduled_timestamp(side) for side in _SIDES}
    )


def with_delays(scheduled: DataFrame) -> DataFrame:
    """Add delays as predicted minus scheduled time in wall-clock seconds: positive if late, null if either is null."""

    def delay_seconds(side: str) -> Column:
        return (
            F.col(f"actual_{side}_timestamp") - F.col(f"scheduled_{side}_timestamp")
        ).cast("bigint")

    return scheduled.withColumns(
        {f"{side}_delay_seconds": delay_seconds(side) for side in _SIDES}
    )


def trip_performance(
    trip_updates: DataFrame, stop_times: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build the delay model from the two raw tables, with the ``TRIP_PERFORMANCE`` schema."""
    matched = match_schedule(
        stage_trip_updates(trip_updates, zone), stage_stop_times(stop_times)
    )
    return with_delays(with_scheduled_timestamps(matched)).select(*TRIP_PERFORMANCE)


def filter_measurable_arrivals(performance: DataFrame) -> DataFrame:
    """Keep rows with a non-null arrival delay, which are the rows counted in the marts."""
    return performance.filter(F.col("arrival_delay_seconds").isNotNull())


def flag_on_time(
    performance: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add ``is_on_time`` as 1 or 0 so that it can be summed."""
    is_on_time = tolerance.on_time("arrival_delay_seconds")
    return performance.withColumn("is_on_time", F.when(is_on_time, 1).otherwise(0))
