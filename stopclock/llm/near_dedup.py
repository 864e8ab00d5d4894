"""Near-duplicate detection on word shingles.

1. Compute a MinHash signature and a shingle set digest for each text in a single pass.
2. Collapse documents with identical sets into one node, so exact duplicates add no further work.
3. Link nodes with similar signatures using an LSH forest. In buckets too large to compare exhaustively, a prefix
   filter on the shingles connects all potentially similar pairs. Each resulting candidate group is a ``family``.
4. Recompute shingles for candidate group members only, and verify their links against the full sets.
5. Compute the connected components of the verified links to get the near-duplicate clusters.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.lsh_forest import LSHForest, signature
from stopclock.llm.prefix_filter import find_prefix_candidates
from stopclock.llm.set_links import BlockLimits, verify_candidate_links
from stopclock.llm.tasks import ngram_hashes, arrow_row_udf, word_hashes
from stopclock.llm.texts import sanitize_text
from stopclock.operators.components import component_labels
from stopclock.operators.skew import broadcast_if_small, skew_join
from stopclock.sources.storage import Scratch, materialize

_SKETCH_SCHEMA = "struct<n_shingles: bigint, set_digest: binary, signature: binary>"


def _shingle_set(width: int, text: bytes) -> np.ndarray:
    shingles = np.sort(ngram_hashes(word_hashes(text.lower().split()), width)).view(
        np.int64
    )
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _compute_sketch(width: int, text: bytes) -> tuple[int, bytes | None, bytes | None]:
    shingles = _shingle_set(width, text)
    if not len(shingles):
        return 0, None, None
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles.tobytes()),
        signature(shingles),
    )


def _assign_component_ids(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node ID in its connected component."""
    labels_df = scratch.keep(component_labels(links, scratch))
    component_ids_df = scratch.keep(
        labels_df.groupBy("component").agg(
            F.min("node").alias("component_id"), F.count("*").alias("nodes")
        )
    )
    return skew_join(labels_df, component_ids_df, ["component"], "nodes").select(
        "node", "component_id"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_size: int = LSHForest.region_size,
    block: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A document's shingles are the distinct 64-bit hashes of its ASCII-lowercased ``shingle_words``-word n-grams; a
    shorter text yields a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ID in the connected component, and that document is kept. Every
    link is verified against the full sets. See ``LSHForest`` for the false negative rate, which does not increase in
    oversized buckets. ``region_size`` and ``block`` limit how much data is compared at once.

    Rows with a null, empty or blank text, or without an ID, are never linked and always kept. Rows with the same ID
    each produce an output row but count as one document in the link graph. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    text_bytes = sanitize_text().cast("binary")
    sketch_col = arrow_row_udf(
        lambda: partial(_compute_sketch, shingle_words), _SKETCH_SCHEMA, text_bytes
    )
    shingles_col = arrow_row_udf(
        lambda: partial(_shingle_set, shingle_words), "array<bigint>", text_bytes
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)

    def with_shingles(nodes_df: DataFrame) -> DataFrame:
        node_texts_df = texts_df.withColumnRenamed("doc_id", "node").join(
            broadcast_if_small(nodes_df), "node"
        )
        return node_texts_df.select(
            *nodes_df.columns, shingles_col.alias("shingles")
        ).filter(F.size("shingles") > 0)

    with Scratch(documents.sparkSession) as scratch:
        sketches_df = scratch.keep(
            texts_df.select("doc_id", sketch_col.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        distinct_sets_df = scratch.keep(
            sketches_df.filter(is_linkable)
            .groupBy("set_digest", "signature")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        candidates_df = LSHForest(threshold, region_size=region_size).candidates(
            distinct_sets_df,
            scratch,
            lambda nodes_df: find_prefix_candidates(
                with_shingles(nodes_df), threshold_fraction, scratch
            ),
        )
        candidate_groups_df = scratch.keep(
            component_labels(candidates_df, scratch).toDF("node", "family")
        )
        links = verify_candidate_links(
            with_shingles(candidate_groups_df), threshold_fraction, scratch, block
        )

        clusters_df = scratch.keep(
            distinct_sets_df.join(
                _assign_component_ids(links, scratch), "node", "left"
            ).select(
                "set_digest",
                "copies",
                F.coalesce("component_id", "node").alias("component_id"),
            )
        )
        clustered_df = skew_join(
            sketches_df.filter(is_linkable), clusters_df, ["set_digest"], "copies"
        )
        unlinkable_df = sketches_df.filter(~is_linkable).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        result_df = clustered_df.select(unlinkable_df.columns).union(unlinkable_df)
        return materialize(
            result_df.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )
