"""Data quality checks: not-null and uniqueness tests on the staging models, plus checks for invalid raw values."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.parsing import (
    parse_clock,
    parse_decimal,
    parse_integer,
    parse_service_date,
    text_is_set,
)
from stopclock.functions.times import valid_epoch
from stopclock.operators.events import CALL_KEY


class KeyColumn(NamedTuple):
    """A model column with a not-null constraint and an optional uniqueness constraint."""

    model: str
    column: str
    unique: bool = False

    def labels(self) -> list[Column]:
        return [
            F.lit(self.model).alias("model_name"),
            F.lit(self.column).alias("column_name"),
        ]


# Each poll repeats predictions for the same stops, so ids in the trip update history are not expected to be unique.
KEY_COLUMNS = (
    KeyColumn("stg_stops", "stop_id", unique=True),
    KeyColumn("stg_trips", "trip_id", unique=True),
    KeyColumn("stg_trip_updates", "trip_id"),
    KeyColumn("stg_trip_updates", "stop_id"),
)

_CONTEXT_COLUMNS = {
    "trip_id": "string",
    "route_id": "string",
    "stop_id": "string",
    "stop_name": "string",
    "ingested_at": "timestamp_ntz",
}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_null_failures(
    models: Mapping[str, DataFrame], keys: Sequence[KeyColumn] = KEY_COLUMNS
) -> DataFrame:
    """Return rows with a null key column, along with any context columns that help identify them."""

    def find_null_rows(key: KeyColumn) -> DataFrame:
        model = models[key.model]
        context_columns = (
            (
                F.col(name)
                if name in model.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in _CONTEXT_COLUMNS.items()
        )
        return model.filter(F.col(key.column).isNull()).select(
            *key.labels(), *context_columns
        )

    return _union(map(find_null_rows, keys))


def find_uniqueness_failures(
    models: Mapping[str, DataFrame], keys: Sequence[KeyColumn] = KEY_COLUMNS
) -> DataFrame:
    """Return duplicate values in columns declared unique. Nulls are reported by the not-null check instead."""

    def find_duplicates(key: KeyColumn) -> DataFrame:
        values = models[key.model].select(F.col(key.column).alias("id_value"))
        counts = (
            values.filter(F.col("id_value").isNotNull()).groupBy("id_value").count()
        )
        duplicates = counts.filter(F.col("count") > 1)
        return duplicates.select(
            *key.labels(), "id_value", F.col("count").alias("row_count")
        )

    return _union(find_duplicates(key) for key in keys if key.unique)


def quality_report(
    models: Mapping[str, DataFrame], keys: Sequence[KeyColumn] = KEY_COLUMNS
) -> DataFrame:
    """Return one row per declared check with its failure count. A failing check does not stop the others."""

    def summarize_check(
        key: KeyColumn, check_name: str, failures: DataFrame
    ) -> DataFrame:
        return failures.agg(F.count("*").alias("failures")).select(
            *key.labels(),
            F.lit(check_name).alias("check_name"),
            "failures",
            (F.col("failures") == 0).alias("passed")
        )

    not_null_results = [
        summarize_check(key, "not_null", find_null_failures(models, [key]))
        for key in keys
    ]
    unique_results = [
        summarize_check(key, "unique", find_uniqueness_failures(models, [key]))
        for key in keys
        if key.unique
    ]
    return _union(not_null_results + unique_results)


def _find_unparseable_values(
    df: DataFrame, table_name: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return one row per value that fails to parse, adding ``table_name``, ``column_name`` and ``raw_value``."""
    candidates = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.when(parse(name).isNull(), F.col(name).cast("string")).alias("raw_value"),
        )
        for name, parse in parsers.items()
    )
    has_parse_error = reduce(
        or_,
        (
            F.col(name).isNotNull() & parse(name).isNull()
            for name, parse in parsers.items()
        ),
    )
    return (
        df.filter(has_parse_error)
        .select("*", F.inline(F.array(*candidates)))
        .filter(F.col("raw_value").isNotNull())
    )


_FINDING_COLUMNS = ["table_name", "column_name", "raw_value"]


def find_malformed_values(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame, trip_updates: DataFrame
) -> DataFrame:
    """Return the distinct raw strings that the models cannot parse, with a row count for each.

    Service dates are parsed only for predictions that match the timetable, so only those are reported.
    """
    stop_time_parsers = {
        "stop_sequence": parse_integer,
        "arrival_time": parse_clock,
        "departure_time": parse_clock,
    }
    invalid_dates = _find_unparseable_values(
        trip_updates, "trip_updates", {"start_date": parse_service_date}
    )
    findings = [
        _find_unparseable_values(
            stops, "stops", {"stop_lat": parse_decimal, "stop_lon": parse_decimal}
        ),
        _find_unparseable_values(trips, "trips", {"direction_id": parse_integer}),
        _find_unparseable_values(stop_times, "stop_times", stop_time_parsers),
        invalid_dates.join(stop_times.hint("merge"), CALL_KEY, "left_semi"),
    ]
    return (
        _union(df.select(_FINDING_COLUMNS) for df in findings)
        .groupBy(_FINDING_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )


def find_malformed_epochs(trip_updates: DataFrame) -> DataFrame:
    """Like ``find_malformed_values``, but for out-of-range epoch seconds, such as values given in milliseconds."""
    parsers = dict.fromkeys(
        ("arrival_time", "departure_time", "feed_timestamp"), valid_epoch
    )
    return (
        _find_unparseable_values(trip_updates, "trip_updates", parsers)
        .groupBy(_FINDING_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )


def with_outcome(trip_updates: DataFrame) -> DataFrame:
    """Add ``outcome``: the first validation rule that a prediction fails, or ``clean``.

    Feeds default omitted fields to 0 or the empty string, which a not-null check does not catch.
    """
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    outcome = (
        F.when(~text_is_set("trip_id"), "no_trip")
        .when(~text_is_set("stop_id"), "no_stop")
        .when(parse_service_date("start_date").isNull(), "bad_date")
        .when((arrival == 0) | (departure == 0), "zero_time")
        .when(departure < arrival, "departs_before_arrival")
        .otherwise("clean")
    )
    return trip_updates.withColumn("outcome", outcome)
