"""Interleave sources into a single training order using weights that vary over the course of training.

A source's *schedule* lists its weights at evenly spaced knots from the start to the end of training, with linear
interpolation in between. Its total integral determines the source's share of all tokens, and its integral up to a
given time determines the cumulative token demand. Each source's documents are shuffled, concatenated and repeated
per epoch. A document is scheduled when its source's demand reaches the document's midpoint, and its *position* is
the cumulative demand of all sources at that time.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.llm.texts import bind
from stopclock.sources.storage import materialize

Schedule = Sequence[float]
# Takes source names sorted by code point (null last) and returns their schedules in the same order.
Curriculum = Callable[[list[str | None]], Sequence[Schedule]]

# The plan has one row per source and is broadcast, so source columns with higher cardinality are rejected.
MAX_SOURCES = 100_000
_PLAN_SCHEMA = pa.schema(
    {"source_key": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    | dict.fromkeys(("rates", "demand"), pa.list_(pa.float64()))
)


def allocate_capped_targets(
    weights: Sequence[float], limits: Sequence[float], budget: float
) -> list[float]:
    """Allocate ``budget`` by weight, capping each target at its limit and redistributing the excess by weight."""
    targets = [0.0] * len(weights)
    allocation_order = sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    )
    remaining_weights = list(accumulate(weights[i] for i in reversed(allocation_order)))
    for i in allocation_order:
        targets[i] = float(
            min(limits[i], budget * weights[i] / remaining_weights.pop())
        )
        budget -= targets[i]
    return targets


def _integrate_schedule(rates: Schedule) -> list[float]:
    """Return the cumulative integral of a schedule at each knot, using the trapezoidal rule."""
    return [0.0, *accumulate((left + right) / 2 for left, right in pairwise(rates))]


def _position(token_offset: Column, overall_rates: Schedule) -> Column:
    """Return the cumulative demand of all sources at the time the row's source reaches ``token_offset``."""
    rates, demand = F.col("rates"), F.col("demand")
    total_rates = F.lit(list(overall_rates))
    total_demand = F.lit(_integrate_schedule(overall_rates))

    def interpolate_position(segment: Column) -> Column:
        # Demand is quadratic within a segment. This form of the quadratic formula also handles a constant rate.
        remaining = token_offset - demand[segment]
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        sqrt_discriminant = F.sqrt(
            F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))
        )
        t = F.coalesce(
            F.try_divide(2 * remaining, rate + sqrt_discriminant), F.lit(0.0)
        )
        return total_demand[segment] + t * (
            total_rates[segment]
            + t * (total_rates[segment + 1] - total_rates[segment]) / 2
        )

    interior_demand = F.slice(demand, 2, len(overall_rates) - 2)
    return bind(
        F.size(
            F.filter(interior_demand, lambda knot_demand: knot_demand < token_offset)
        ),
        interpolate_position,
    )


def _collect_source_sizes(
    bucket_sizes_df: DataFrame,
) -> list[tuple[str, str | None, int]]:
    totals = (
        bucket_sizes_df.groupBy("source_key", "source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return sorted(totals, key=lambda row: (row.source is None, row.source))


def _validate_schedules(
    schedules: Sequence[Schedule], num_sources: int
) -> Sequence[Schedule]:
    lengths = {len(schedule) for schedule in schedules}
    if len(schedules) != num_sources or len(lengths) > 1 or min(lengths, default=2) < 2:
        raise ValueError(
            "Every source needs a schedule, all with the same number of weights and at least two"
        )
    if not all(0 <= weight < math.inf for schedule in schedules for weight in schedule):
        raise ValueError("Weights must be finite and not negative")
    return schedules


def assign_positions(
    documents: DataFrame,
    size_col: Column,
    curriculum: Curriculum,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``document`` (the input row as a struct), ``size``, ``source_size``, ``target`` and ``positions`` per row.

    The token budget is ``budget_share`` times the total of ``size_col``, and no source contributes more than
    ``max_epochs`` times its size. ``positions`` holds one token offset from the start of training for each time the
    document is sampled. Documents are never split, so each source ends within half a document of its target.

    A null source is treated as its own source. Documents with a null or zero size are never sampled. Duplicate rows
    and rows without an ID each count as separate documents. The order is deterministic given the IDs and ``seed``.
    """
    # Split the shuffled order into about sqrt(n) buckets so that no task computes a whole source's running total.
    bucket_bits = documents.count().bit_length() // 2 + 1
    source_col = F.col("source").cast("string")
    bucketed_df = documents.select(
        F.struct("*").alias("document"),
        source_col.alias("source"),
        # Unlike the source column, this is never null, so it works as both the join key and the window partition key.
        F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("source_key"),
        F.greatest(size_col.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(
            F.lit(seed),
            F.coalesce(F.col("doc_id").cast("bigint"), size_col.cast("bigint")),
        ).alias("lot"),
    ).withColumn("stretch", F.shiftright("lot", 64 - bucket_bits))
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("source_key", "source", "stretch").agg(
            F.sum("size").alias("size")
        )
    )

    sources = _collect_source_sizes(bucket_sizes_df)
    sizes = [total for _, _, total in sources]
    schedules = _validate_schedules(
        curriculum([name for _, name, _ in sources]), len(sources)
    )
    areas = [_integrate_schedule(schedule)[-1] for schedule in schedules]
    targets = allocate_capped_targets(
        areas, [max_epochs * total for total in sizes], budget_share * sum(sizes)
    )
    rates = [
        [target * w / (area or 1) for w in weights]
        for weights, area, target in zip(schedules, areas, targets)
    ]
    plan = pa.table(
        [
            [key for key, _, _ in sources],
            sizes,
            targets,
            rates,
            list(map(_integrate_schedule, rates)),
        ],
        schema=_PLAN_SCHEMA,
    )
    overall_rates = [math.fsum(knot_rates) for knot_rates in zip(*rates)] or [0.0, 0.0]

    def sum_preceding_tokens(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_offsets_df = bucket_sizes_df.select(
        "source_key",
        "stretch",
        sum_preceding_tokens(Window.partitionBy("source_key").orderBy("stretch")).alias(
            "start"
        ),
    )
    bucket_window = Window.partitionBy("source_key", "stretch").orderBy(
        "lot", "document.doc_id", "size"
    )
    midpoints_df = (
        bucketed_df.join(
            bucket_offsets_df.hint("shuffle_hash"), ["source_key", "stretch"]
        )
        .withColumn(
            "middle",
            F.col("start") + sum_preceding_tokens(bucket_window) + F.col("size") / 2,
        )
        .join(F.broadcast(documents.sparkSession.createDataFrame(plan)), "source_key")
    )
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints, lambda midpoint: _position(midpoint, overall_rates)
    )
    return midpoints_df.select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def sort_for_training(positions_df: DataFrame) -> DataFrame:
    """Explode ``assign_positions`` output to one row per position, sort by it and restore the original columns."""
    exploded_df = positions_df.select(
        "document", F.explode("positions").alias("position")
    )
    return exploded_df.orderBy("position", "document.doc_id").select("document.*")


def stored_order_key() -> Column:
    """Return a sort key that restores the write order of stored ``sort_for_training`` output.

    A sorted table is written as numbered part files, which Spark reads back in a different order.
    """
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("bigint")
    return F.array(
        F.zeroifnull(part_number),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
