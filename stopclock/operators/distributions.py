"""Exact medians, quantiles and ranks that remain efficient on skewed groups.

Rows are first counted per group and value. The counts are partially aggregated in each task and shuffled by group
*and* value, so a hot group is spread across the cluster. Only its distinct values are then sorted in one partition.
These are whole seconds or tenths of a percent, so their cardinality does not grow with the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stopclock.functions import ColumnOrName
from stopclock.operators.skew import join_aggregate


def histogram(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: ColumnOrName
) -> DataFrame:
    """Sum ``weight`` by keys and value. If there is no ``weight`` column, each row counts as 1."""
    weight = F.sum("weight") if "weight" in df.columns else F.count("*")
    return df.groupBy(*keys, value_col).agg(weight.alias("weight"))


def with_cumulative_weight(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative weight (``reached``) and the group's ``total`` to a histogram, ignoring null values."""
    weight = F.sum(F.when(F.col(value_col).isNotNull(), F.col("weight")))
    window = Window.partitionBy(*keys).orderBy(value_col)
    return counts.withColumns(
        {
            "reached": weight.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": weight.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def group_distribution(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> GroupedData:
    """Group a histogram by ``keys`` for aggregation with ``median`` and ``quantile``."""
    return with_cumulative_weight(counts, keys, value_col).groupBy(*keys)


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight is at least ``percent`` percent of the group's total."""
    return F.min(
        F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the weighted median: the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("reached") * 2 > F.col("total"), F.col(value_col))
    )
    return (quantile(value_col, 50).cast("double") + upper_median) / 2


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Rank rows within ``keys`` by a low-cardinality column. Ties share a rank, as with SQL's ``rank``."""
    window = Window.partitionBy(*keys).orderBy(
        F.desc(value_col) if descending else F.asc(value_col)
    )
    preceding_count = F.sum("count").over(window) - F.col("count")
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, (preceding_count + 1).cast("int").alias(output_col))
    )
    return join_aggregate(df, ranks, [*keys, value_col])
