"""Delay events: the measurable rows of the delay model, in the form that is cheapest to aggregate.

An event is a prediction paired with a timetable row of the same trip and stop. Equal timetable rows are folded
into one with a ``weight`` before the join, so copies on both sides never multiply into pairs, and both sides
are reduced to integer clocks first. Every aggregate over events sums ``weight`` instead of counting rows.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.parsing import parse_clock, parse_service_date
from stopclock.functions.times import (
    DEFAULT_ZONE,
    hour_of_day,
    midnight_seconds,
    to_wall_clock_seconds,
)
from stopclock.operators.skew import join_calls, choose_join_strategy

Side = Literal["arrival", "departure"]
CALL_KEY = ["trip_id", "stop_id"]


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and keep the rows in which it is not null.

    A plain filter would be pushed below the projection and parse every row twice. It cannot pass a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )


def prepare_calls(
    stop_times: DataFrame, side: Side = "arrival", keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct scheduled calls with a ``scheduled_clock`` in seconds, and their copies as ``weight``."""
    calls = with_non_null_column(
        stop_times.dropna(subset=CALL_KEY),
        "scheduled_clock",
        parse_clock(f"{side}_time"),
    )
    return calls.groupBy(*CALL_KEY, "scheduled_clock", *keep).agg(
        F.count("*").alias("weight")
    )


def prepare_predictions(
    trip_updates: DataFrame, side: Side = "arrival", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Predictions with a ``service_date``, and a ``predicted_clock`` in seconds after its midnight."""
    epoch = f"{side}_time"
    dated = trip_updates.filter(F.col(epoch).isNotNull()).withColumn(
        "service_date", parse_service_date("start_date")
    )
    return with_non_null_column(
        dated,
        "predicted_clock",
        to_wall_clock_seconds(epoch, zone) - midnight_seconds("service_date"),
    )


def compute_delays(
    predictions: DataFrame,
    calls: DataFrame,
    strategy: str = "merge",
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join timed predictions to timed calls with ``join_calls``, adding ``delay_seconds`` and ``scheduled_hour``.

    Neither side arrives partitioned by the join's key, so adaptive execution is free to split a hot trip and stop.
    """
    return join_calls(predictions, calls, strategy, bound).withColumns(
        {
            "delay_seconds": F.col("predicted_clock") - F.col("scheduled_clock"),
            "scheduled_hour": hour_of_day("scheduled_clock"),
        }
    )


def arrival_events(
    trip_updates: DataFrame, stop_times: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """The events under both marts. They keep every column of the prediction."""
    predictions = prepare_predictions(trip_updates, zone=zone)
    return compute_delays(
        predictions,
        prepare_calls(stop_times),
        choose_join_strategy(stop_times),
        bound=trip_updates,
    )
