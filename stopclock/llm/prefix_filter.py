"""Candidate generation by prefix filtering, with no false negatives regardless of how many sets are similar.

Shingles are ordered globally by ascending frequency. The overlap of two sets is bounded by the number of shingles
either has from their first common shingle onward, so for similar sets that shingle must be in the *prefix* of both.
Sets that share a prefix shingle are linked to one anchor set, which gives the same connectivity as linking all pairs.
See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.operators.skew import skew_join
from stopclock.sources.storage import Scratch


def find_prefix_candidates(
    sets_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return unverified links (``a``, ``b``) connecting all pairs with a Jaccard similarity of at least ``threshold``.

    ``sets_df`` has columns ``node`` and ``shingles`` (an array of distinct numbers). A node may have multiple sets.
    """
    # ``weight`` is the set size scaled by the threshold's numerator, which keeps all bounds in integer arithmetic.
    scaled_size = F.size("shingles").cast("bigint") * threshold.numerator
    indexed_sets_df = scratch.keep(
        sets_df.withColumns(
            {"member": F.monotonically_increasing_id(), "weight": scaled_size}
        )
    )
    postings_df = indexed_sets_df.select(
        "member", "node", "weight", F.explode("shingles").alias("shingle")
    )
    shared_shingles_df = scratch.keep(
        postings_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    # ``reach`` is the maximum weight of a set that can be similar to this one if they share no earlier shingle.
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("member").orderBy(F.desc("holders"), "shingle"))
        .cast("bigint")
    )
    max_match_weight = F.col("rest") * (
        threshold.numerator + threshold.denominator
    ) - F.col("weight")
    prefixes_df = scratch.keep(
        skew_join(postings_df, shared_shingles_df, ["shingle"], "holders")
        .withColumn("rest", suffix_length)
        .filter(F.col("rest") * threshold.denominator >= F.col("weight"))
        .select("shingle", "node", "weight", max_match_weight.alias("reach"))
    )
    scratch.release(indexed_sets_df, shared_shingles_df)

    # In a similar pair, the smaller set's ``reach`` is at least the larger set's weight, and hence at least its own.
    can_be_smaller = F.col("weight") <= F.col("reach")
    anchors_df = scratch.keep(
        prefixes_df.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.when(can_be_smaller, F.col("node"))).alias("anchor"),
            F.min(F.when(can_be_smaller, F.col("weight"))).alias("least_weight"),
            F.max(F.when(can_be_smaller, F.col("reach"))).alias("most_reach"),
        )
        .filter((F.col("holders") > 1) & F.col("anchor").isNotNull())
    )
    return (
        skew_join(prefixes_df, anchors_df, ["shingle"], "holders")
        .filter(
            (F.col("least_weight") <= F.col("reach"))
            & (F.col("weight") <= F.col("most_reach"))
        )
        .select(F.col("anchor").alias("a"), F.col("node").alias("b"))
    )
