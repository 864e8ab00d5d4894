"""LSH forest over MinHash signatures, used to generate candidate pairs for exact comparison.

Each tree is the list of signatures, rotated by a different offset and sorted. Similar sets share long prefixes, so
candidates sort close together. A *region* is the group of entries sharing a prefix. It uses the shortest prefix the
threshold allows where entries are sparse, and is split by longer prefixes where they are dense until it is small.
Each entry is compared with its whole region and with its two sorted neighbors, which share its longest prefixes.
Splitting an oversized bucket would separate pairs that share little beyond what the whole bucket shares. Each such
bucket therefore gets a synthetic node for its consensus signature, and every entry similar to it is linked to it.
Other pairs can still be separated, more often in larger buckets, so these entries also go through an exact search.
See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search" (2005).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.tasks import word_hashes
from stopclock.operators.components import label_components
from stopclock.operators.skew import filter_hot_keys, filter_files_by_id
from stopclock.sources.storage import Scratch

NUM_TREES = 32
# Signatures store one byte per MinHash value. Trees are offset by this many bytes, so their top levels are independent.
_BYTES_PER_TREE = 8
SIGNATURE_BYTES = NUM_TREES * _BYTES_PER_TREE
_HASH_MULTIPLIERS = word_hashes(
    [b"%d" % seed for seed in range(SIGNATURE_BYTES)]
).astype(np.uint32) | np.uint32(1)
_SHINGLE_BATCH_SIZE = 512
# An oversized bucket is identified by this many trailing bytes of its consensus key, which sorting does not bias.
_HOT_BUCKET_ID_BYTES = 16


def signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a non-empty set of well-mixed 64-bit hashes."""
    values = shingles.astype(np.uint32)
    min_hashes = np.full(SIGNATURE_BYTES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * _HASH_MULTIPLIERS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.astype(np.uint8).tobytes()


@dataclass(frozen=True)
class LSHForest:
    """Candidate search for pairs with a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the accepted false negative rate for a pair exactly at the threshold. It applies separately to
    sharing no minimum-depth region and to having too few matching signature bytes. Regions with more than
    ``region_size`` entries are split, and there the bound holds only if ``candidates`` is given an exact search.
    """

    threshold: float
    miss_rate: float = 5e-6
    region_size: int = 256

    @cached_property
    def min_depth(self) -> int:
        valid_depths = [
            depth
            for depth in range(1, _BYTES_PER_TREE + 1)
            if (1 - self.threshold**depth) ** NUM_TREES <= self.miss_rate
        ]
        return max(valid_depths, default=1)

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature bytes for a pair to remain a candidate."""
        num_bytes = SIGNATURE_BYTES
        match_prob = self.threshold
        binomial_pmf = (
            math.comb(num_bytes, k)
            * match_prob**k
            * (1 - match_prob) ** (num_bytes - k)
            for k in range(num_bytes)
        )
        return sum(
            tail_prob <= self.miss_rate for tail_prob in accumulate(binomial_pmf)
        )

    def region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the region depth for each adjacent pair of sorted entries, given their common prefix lengths."""
        size = self.region_size
        if len(prefix_lengths) < size:
            return np.full(len(prefix_lengths), self.min_depth)
        # A bucket is oversized if its prefix spans ``size`` consecutive pairs. Regions are one level below the deepest one.
        window_prefix_lengths = sliding_window_view(prefix_lengths, size).min(axis=1)
        oversized_depths = sliding_window_view(
            np.pad(window_prefix_lengths, size - 1), size
        ).max(axis=1)
        return np.maximum(oversized_depths + 1, self.min_depth)

    def _typical_of_crowds(
        self, keys: np.ndarray, prefix_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of an oversized root bucket, yield its consensus node and the indices of similar entries."""
        bounds = np.flatnonzero(np.r_[True, prefix_lengths < self.min_depth, True])
        for bucket_idx in np.flatnonzero(np.diff(bounds) > self.region_size):
            entry_indices = np.arange(bounds[bucket_idx], bounds[bucket_idx + 1])
            for chunk in np.array_split(
                entry_indices, len(entry_indices) // self.region_size
            ):
                bins = keys[chunk] + 256 * np.arange(SIGNATURE_BYTES)
                consensus_key = (
                    np.bincount(bins.ravel(), minlength=256 * SIGNATURE_BYTES)
                    .reshape(-1, 256)
                    .argmax(axis=1)
                )
                (node,) = word_hashes(
                    [consensus_key[-_HOT_BUCKET_ID_BYTES:].tobytes()]
                ).view(np.int64)
                yield node, chunk[
                    np.count_nonzero(keys[chunk] == consensus_key, axis=1)
                    >= self.min_agreement
                ]

    def _link(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Return links that connect all candidates in a sorted batch, with at most two links per entry."""
        roots = entries["root"].to_numpy()
        nodes = entries["node"].to_numpy()
        keys = np.frombuffer(b"".join(entries["key"].to_pylist()), np.uint8).reshape(
            -1, SIGNATURE_BYTES
        )
        mismatches = keys[1:] != keys[:-1]
        prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), SIGNATURE_BYTES
        ) * (roots[1:] == roots[:-1])
        region_ids = np.cumsum(
            np.r_[0, prefix_lengths < self.region_depths(prefix_lengths)]
        )

        def find_similar_pairs(left: np.ndarray, offset: int) -> np.ndarray:
            left = left[
                np.count_nonzero(keys[left] == keys[left + offset], axis=1)
                >= self.min_agreement
            ]
            return np.stack([left, left + offset])

        pairs = [
            find_similar_pairs(np.flatnonzero(prefix_lengths >= self.min_depth), 1)
        ]
        component_ids = label_components(len(nodes), *pairs[0])
        for offset in range(2, np.bincount(region_ids).max()):
            needs_comparison = (region_ids[offset:] == region_ids[:-offset]) & (
                component_ids[offset:] != component_ids[:-offset]
            )
            pairs.append(find_similar_pairs(np.flatnonzero(needs_comparison), offset))
        representatives = nodes[
            label_components(len(nodes), *np.concatenate(pairs, axis=1))
        ]
        links = [np.stack([representatives, nodes])[:, representatives != nodes]]
        links += [
            np.stack([np.full(len(indices), consensus_node), nodes[indices]])
            for consensus_node, indices in self._typical_of_crowds(keys, prefix_lengths)
        ]
        return pa.record_batch(list(np.concatenate(links, axis=1)), ["a", "b"])

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            entries = pa.concat_batches([*overlap, batch])
            yield self._link(entries)
            # Carry over the tail so that a region spanning a batch boundary is processed in full with the next batch.
            overlap = [entries[-self.region_size :]]

    def candidates(
        self,
        sets_df: DataFrame,
        scratch: Scratch,
        exact_search: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return links (``a``, ``b``) connecting candidates among the distinct sets (``node``, ``signature``).

        Consensus node IDs are pseudorandom. At worst, a collision merges two candidate groups unnecessarily.

        Most entries are singletons in their *root* bucket (their minimum-depth prefix). An aggregation over narrow
        rows finds them, so only the rest are sorted with their signatures. Hot roots are range-partitioned by sort
        key to spread them across tasks.

        ``exact_search`` receives every ``node`` in a root bucket with more than ``region_size`` entries, and must
        return links that connect all similar pairs among them.
        """
        sets_df = sets_df.select(
            "node", "signature", F.xxhash64("node", "signature").alias("entry")
        )
        start = F.col("tree") * _BYTES_PER_TREE + 1
        tree_bit = F.expr("shiftleft(1L, tree)")
        root_hash = F.xxhash64(
            "tree", F.substring("signature", start, self.min_depth)
        ).alias("root")
        sort_key = F.substring(
            F.concat("signature", "signature"), start, SIGNATURE_BYTES
        ).alias("key")

        roots_df = scratch.keep(
            sets_df.withColumn("tree", _explode_tree_ids())
            .groupBy(root_hash)
            .agg(
                F.count("*").alias("entries"),
                F.min("entry").alias("entry"),
                F.min("tree").alias("tree"),
            )
            .withColumn(
                "root", F.when(F.col("entries") > self.region_size, F.col("root"))
            )
            .filter((F.col("entries") == 1) | F.col("root").isNotNull())
        )
        singletons_df = (
            roots_df.filter(F.col("entries") == 1)
            .groupBy("entry")
            .agg(F.bit_or(tree_bit).alias("alone_in"))
        )
        oversized_roots_df = roots_df.filter(F.col("root").isNotNull())
        hot_roots_df = filter_hot_keys(oversized_roots_df, "entries").select(
            "root", F.lit(True).alias("hot")
        )
        entries_df = (
            sets_df.join(singletons_df.hint("merge"), "entry", "left")
            .fillna({"alone_in": 0})
            .filter(F.bit_count("alone_in") < NUM_TREES)
            .withColumn("tree", _explode_tree_ids())
            .filter(F.col("alone_in").bitwiseAND(tree_bit) == 0)
            .select(root_hash, sort_key, "node")
            .join(F.broadcast(hot_roots_df), "root", "left")
        )
        partitioned_df = entries_df.repartitionByRange(
            "root", F.when(F.col("hot"), F.struct("key", "node"))
        )
        links_df = (
            partitioned_df.drop("hot")
            .sortWithinPartitions("root", "key", "node")
            .mapInArrow(self._scan, "a long, b long")
        )
        if exact_search is None or oversized_roots_df.isEmpty():
            return links_df
        oversized_members_df = filter_files_by_id(
            sets_df.withColumn("tree", _explode_tree_ids()).select(root_hash, "node"),
            oversized_roots_df,
            "root",
        )
        return links_df.unionByName(
            exact_search(scratch.keep(oversized_members_df.select("node").distinct()))
        )


def _explode_tree_ids() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1)))
