"""Skew-tolerant joins, repartitioning and sessionization."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 100_000_000
# Estimated size of a broadcast row excluding strings: a few numeric columns plus hash table overhead.
_ROW_BYTES = 100
# About 50 MB for rows with one or two numeric columns.
MAX_BROADCAST_IDS = 1_000_000
# A key is hot if it holds more than 1 / MAX_HOT_KEYS of all rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 20_000
_NUM_SALTS = 32
# Sorting or grouping this many full prediction rows takes about 100 MB.
ROWS_PER_TASK = 500_000
# No real trip has more stop times than this, but a placeholder trip ID may.
MAX_CALLS_PER_TRIP = 500


def choose_join_strategy(
    df: DataFrame, string_cols: Sequence[str] = ("trip_id", "stop_id")
) -> str:
    """Return the hint for joining the prediction history to ``df`` (e.g. stop times), keeping its ``string_cols``.

    Both sides compress so well that Spark's file-based size estimates would broadcast millions of stop times, or
    even the history, so the uncompressed size is computed instead. Above the limit a sort-merge join is used, which
    can spill and lets adaptive query execution (AQE) split skewed partitions.
    """
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols),
        F.lit(_ROW_BYTES).cast("bigint"),
    )
    return (
        "broadcast"
        if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        else "merge"
    )


def _get_num_partitions(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


def _key_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(MAX_HOT_KEYS))


def _find_oversized_buckets(
    df: DataFrame, keys: Sequence[str]
) -> tuple[list[int], int]:
    """Return the ``_key_bucket`` values that exceed ``ROWS_PER_TASK`` and the total row count, in bounded memory."""
    bucket_sizes = dict(df.groupBy(_key_bucket(keys)).count().collect())
    return [
        bucket for bucket, size in bucket_sizes.items() if size > ROWS_PER_TASK
    ], sum(bucket_sizes.values())


def _non_equi_equals(left_col: str, right_col: str) -> Column:
    # Use BETWEEN because Spark would add a plain equality to the join key.
    return F.col(left_col).between(F.col(right_col), F.col(right_col))


def _join_by_trip(predictions: DataFrame, stop_times: DataFrame) -> DataFrame:
    joined = predictions.join(
        stop_times.withColumnRenamed("stop_id", "called_at").hint("merge"), "trip_id"
    )
    matched = joined.filter(_non_equi_equals("stop_id", "called_at"))
    return matched.select(
        "trip_id", "stop_id", *matched.drop("trip_id", "stop_id", "called_at").columns
    )


def join_calls(
    predictions: DataFrame,
    stop_times: DataFrame,
    strategy: str,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Inner join predictions to stop times on ``trip_id`` and ``stop_id``, using a ``choose_join_strategy`` hint.

    Feeds list a trip's stops together, and these rows compress much better while adjacent. The sort-merge join
    therefore uses only ``trip_id`` as its key and filters on the stop, unless a trip exceeds ``MAX_CALLS_PER_TRIP``.

    AQE sizes partitions by compressed bytes, which can put millions of predictions in one task. If ``bound`` is given
    (e.g. the source history), its row count is used to target ``ROWS_PER_TASK``, and only hot trips are left to AQE.
    """
    keys = ["trip_id", "stop_id"]
    sides = (predictions, stop_times)
    oversized_trips = (
        stop_times.dropna(subset=keys)
        .groupBy("trip_id")
        .count()
        .filter(F.col("count") > MAX_CALLS_PER_TRIP)
    )
    if strategy == "broadcast" or not oversized_trips.isEmpty():
        return predictions.join(stop_times.hint(strategy), keys)
    oversized_buckets, row_count = (
        ([], 0)
        if bound is None or bound.isStreaming
        else _find_oversized_buckets(bound, ["trip_id"])
    )
    if row_count <= ROWS_PER_TASK:
        return _join_by_trip(*sides)
    is_hot = _key_bucket(["trip_id"]).isin(oversized_buckets)
    num_partitions = _get_num_partitions(stop_times, max(row_count, stop_times.count()))
    matched = _join_by_trip(
        *(side.filter(~is_hot).repartition(num_partitions, "trip_id") for side in sides)
    )
    return (
        matched.union(_join_by_trip(*(side.filter(is_hot) for side in sides)))
        if oversized_buckets
        else matched
    )


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition. Scans ``df`` three times.

    One input split of a highly compressed table holds millions of rows, too many to sort or group without spilling.
    Range partitioning also keeps similar rows adjacent, so they compress far better than with hash partitioning.
    """
    return df.repartitionByRange(_get_num_partitions(df, df.count()), *keys)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], secondary_keys: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition. Adds one scan of the keys.

    Rows with the same key stay adjacent and compress well. If a key may be too large for one task, this falls back to
    range partitioning on ``keys`` and ``secondary_keys``. AQE, which uses compressed sizes, does not coalesce these
    partitions.
    """
    oversized_buckets, row_count = _find_oversized_buckets(df, keys)
    num_partitions = _get_num_partitions(df, row_count)
    return (
        df.repartitionByRange(num_partitions, *keys, *secondary_keys)
        if oversized_buckets
        else df.repartition(num_partitions, *keys)
    )


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the result of an aggregation on the same keys.

    Spark would run this join in the aggregation's stage, where it cannot split a hot key. Rebalancing ``aggregated``
    adds a shuffle, so AQE can measure it and either broadcast it if it is small or split the skewed partitions.
    """
    return df.join(aggregated.hint("rebalance"), list(keys), how)


def fan_out_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join each row to all ``lookup`` rows with its string ``key``, even under heavy skew (a third of rows on one key).

    ``lookup`` is scanned twice. If it is too large to broadcast, every key is salted.
    """
    if (
        choose_join_strategy(
            lookup, [name for name, dtype in lookup.dtypes if dtype == "string"]
        )
        == "broadcast"
    ):
        return df.join(F.broadcast(lookup), key)
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted = df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS)))
    return salted.join(replicated_lookup.hint("merge"), [key, "salt"]).drop("salt")


def broadcast_if_small(ids: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Count a table of numeric IDs and hint a broadcast join up to ``max_rows`` rows, or a sort-merge join above."""
    return ids.hint("broadcast" if ids.count() <= max_rows else "merge")


def filter_files_by_id(
    files: DataFrame, file_ids: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the delivered files whose numeric ID is in ``file_ids``, or exclude them with ``how="anti"``.

    A small set of IDs is broadcast, so file contents are not shuffled.
    """
    return files.join(broadcast_if_small(file_ids.select(key)), key, how)


def selective_broadcast_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a broadcast ``lookup``, optimized for the case where most rows of ``df`` have no match.

    Probing one numeric key is much faster than probing several strings, so keys are compared only if hashes match.
    """
    key_aliases = {key: f"their_{key}" for key in keys}
    conditions = [
        F.xxhash64(*keys) == F.xxhash64(*key_aliases.values()),
        *(_non_equi_equals(*pair) for pair in key_aliases.items()),
    ]
    return df.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), conditions
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``lookup``, plus some false positives, to shrink ``df`` before a sort-merge join.

    The lookup keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so ``df`` is not shuffled.
    The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(MAX_BROADCAST_IDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )


def filter_hot_keys(
    key_stats: DataFrame, weight: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return the rows with more than ``1 / hot_keys`` of the total ``weight``, always few enough to broadcast."""
    total_weight = key_stats.agg(F.sum(weight)).first()[0] or 0
    return key_stats.filter(F.col(weight) > total_weight / hot_keys)


def skew_join(
    df: DataFrame,
    key_stats: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner or left join ``df`` to ``key_stats`` without shuffling the rows of hot keys.

    ``key_stats`` has one bounded-width row per key, with the key's row count in the ``weight`` column. Hot keys use a
    broadcast join and the rest use a sort-merge join. Both inputs are scanned more than once.
    """
    keys = list(keys)
    if key_stats.count() <= hot_keys:
        return df.join(F.broadcast(key_stats), keys, how)
    hot_key_stats = F.broadcast(filter_hot_keys(key_stats, weight, hot_keys))
    return df.join(hot_key_stats, keys).unionByName(
        df.join(hot_key_stats, keys, "anti").join(key_stats.hint("merge"), keys, how)
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], time: str, gap: int, name: str
) -> DataFrame:
    """Add each row's session start time as column ``name``. More than ``gap`` seconds of inactivity ends a session.

    A session cannot end inside a time bucket of ``gap`` seconds, so the window only sorts each bucket's minimum and
    maximum time. That is a few rows per hour, even for a hot key.
    """
    bucketed = df.withColumn("slot", F.floor(F.col(time) / gap))
    bucket_bounds = bucketed.groupBy(*keys, "slot").agg(
        F.min(time).alias("opens"), F.max(time).alias("closes")
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    is_same_session = F.try_subtract("opens", F.lag("closes").over(window)) <= gap
    session_start = F.max(
        F.when(~is_same_session.eqNullSafe(True), F.col("opens"))
    ).over(window)
    return bucketed.join(
        bucket_bounds.select(*keys, "slot", session_start.alias(name)), [*keys, "slot"]
    ).drop("slot")
