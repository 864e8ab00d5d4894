"""Skew-tolerant running aggregates over ordered groups, such as a trip or a vehicle's day.

A window function processes each group in one task. Real trips are short, but a placeholder id can cover a third of a
table, so group sizes are checked first. If any group is too large, all rows are range-partitioned into balanced
blocks. Blocks are scanned in parallel, and only one partial aggregate per block is carried over to later blocks.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopclock.functions import ColumnOrName, as_column
from stopclock.sources.storage import materialize

MAX_ROWS_PER_WINDOW = 1_000_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An input ``value``, its ``aggregate`` function, and a ``combine`` function for partial results (nearer rows first)."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(
        as_column(value), partial(F.last, ignorenulls=True), F.coalesce
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def count(condition: Column | bool = True) -> RunningAggregate:
    return RunningAggregate(
        F.lit(condition).cast("bigint"),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


class OrderedScan:
    """Adds running aggregates to rows partitioned by ``keys``, which must be non-null, and sorted by ``order``.

    Group sizes are estimated from ``bound`` to avoid computing the input twice. It can be any DataFrame whose groups
    are at least as large as the input's, such as the raw rows or a subset of their key columns.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], bound: DataFrame):
        self._keys, self._order = list(keys), list(order)
        available_keys = [key for key in keys if key in bound.columns]
        group_sizes = (
            bound.dropna(subset=available_keys).groupBy(available_keys).count()
        )
        max_group_size, total_rows = group_sizes.agg(
            F.zeroifnull(F.max("count")), F.sum("count")
        ).first()
        self._blocks = (
            math.ceil(total_rows / MAX_ROWS_PER_WINDOW)
            if max_group_size > MAX_ROWS_PER_WINDOW
            else None
        )

    def preceding(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows before each row."""
        return self._scan(df, aggregates, F.asc)

    def following(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows after each row, by scanning in reverse order.

        Spark would recompute an unbounded-following frame for every row.
        """
        return self._scan(df, aggregates, F.desc)

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_window(*extra_keys: str) -> WindowSpec:
            return Window.partitionBy(*self._keys, *extra_keys).orderBy(
                *map(direction, self._order)
            )

        def build_running_columns(
            window: WindowSpec, get_carry: Callable[[str], Column]
        ) -> dict[str, Column]:
            return {
                name: combine(
                    aggregate(value).over(window.rowsBetween(*_PRECEDING_ROWS)),
                    get_carry(name),
                )
                for name, (value, aggregate, combine) in aggregates.items()
            }

        if not self._blocks:
            return df.withColumns(
                build_running_columns(build_window(), lambda _: F.lit(None))
            )

        # Range boundaries are sampled, so materialize the result: both reads below must see the same blocks.
        range_partitioned = df.repartitionByRange(
            self._blocks, *self._keys, *self._order
        )
        with_block_id = materialize(
            range_partitioned.withColumn("block", F.spark_partition_id())
        )
        block_window = build_window("block").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_aggregates = with_block_id.select(
            *self._keys,
            "block",
            *(
                aggregate(value).over(block_window).alias(name)
                for name, (value, aggregate, _) in aggregates.items()
            ),
        ).distinct()
        preceding_blocks = (
            Window.partitionBy(self._keys)
            .orderBy(direction("block"))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        prefix_aggregates = block_aggregates.withColumns(
            {
                name: spec.aggregate(F.col(name)).over(preceding_blocks)
                for name, spec in aggregates.items()
            }
        )
        joined = with_block_id.join(prefix_aggregates, [*self._keys, "block"])
        return joined.withColumns(
            build_running_columns(build_window("block"), F.col)
        ).drop("block")
