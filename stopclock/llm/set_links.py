"""Verify near-duplicate candidates on their full shingle sets, preserving connectivity within each candidate family.

Tasks process *tiles* of bounded size and return a spanning forest of each tile's verified links, not every similar
pair. A small family is a single tile. A large one is first hash-partitioned into overlapping tiles, which connects
most of it in linear time. Members that provably cannot link outside their component are then pruned. Finally, those
still outside the largest component are compared with every block of the family, so the components are exact.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.operators.components import component_labels, join_component_labels
from stopclock.operators.skew import skew_join
from stopclock.sources.storage import Scratch

# Up to this many blocks outside the largest component, exhaustive comparison costs no more than overlapping tiles.
_SMALL_FAMILY_BLOCKS = 3
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockLimits:
    """Target capacity of a block, in members and in shingles. A tile consists of one or two blocks."""

    members: int = 512
    shingles: int = 500_000

    def share(self, n_shingles: Column) -> Column:
        """Return the fraction of a block's capacity that one shingle set uses."""
        return F.least(
            F.lit(1.0), F.greatest(F.lit(1 / self.members), n_shingles / self.shingles)
        )


def find_spanning_links(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that form a spanning forest of the graph of sets with Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Only shingles shared by several sets can be in an intersection, so only those are assigned a bit.
    is_shared = doc_freq > 1
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_idx, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )

    unvisited, frontier = np.arange(len(shingle_sets)), []
    while len(unvisited):
        current, unvisited = (
            (frontier.pop(), unvisited) if frontier else (unvisited[0], unvisited[1:])
        )
        overlap = np.bitwise_count(bitsets[unvisited] & bitsets[current]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[unvisited] + sizes[current] - overlap) * threshold.numerator
        )
        yield from ((current, neighbour) for neighbour in unvisited[is_similar])
        frontier.extend(unvisited[is_similar])
        unvisited = unvisited[~is_similar]


def _link_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(field.to_numpy(zero_copy_only=False) for field in batch))
    )
    links = []
    for _, tile_rows in groupby(rows, itemgetter(0)):
        _, nodes, shingle_sets = zip(*tile_rows)
        links.extend(
            (nodes[i], nodes[j])
            for i, j in find_spanning_links(shingle_sets, threshold)
        )
        if len(links) >= _LINKS_PER_BATCH:
            yield to_record_batch(links)
            links = []
    yield to_record_batch(links)


def _find_unresolved_families(
    members: DataFrame, block_limits: BlockLimits
) -> DataFrame:
    """Return multi-component families with their largest component (``core``) and block counts in and outside it."""
    components = members.groupBy("family", "component").agg(
        F.count("*").alias("members"),
        F.sum(block_limits.share(F.col("n_shingles"))).alias("blocks"),
        F.min_by("member", "private").alias("centre"),
        F.min("private").alias("private"),
    )
    families = components.groupBy("family").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("members"),
        F.max_by("component", "blocks").alias("core"),
        F.ceil(F.max("blocks")).alias("core_blocks"),
        F.ceil(F.sum("blocks") - F.max("blocks")).alias("loose_blocks"),
        F.min_by("centre", "private").alias("centre"),
    )
    return families.filter(F.col("components") > 1)


def _overlapping_tiles(iteration: int) -> Column:
    """Assign a member one tile in each of two independent hash partitionings.

    The family's most representative member (``centre``) is instead replicated to every tile of the first one.
    """
    num_blocks = F.col("loose_blocks") + F.col("core_blocks")

    def tile_id(seed: int, block: Column) -> Column:
        return F.xxhash64("family", F.lit(seed), block)

    hashed_tiles = F.array(
        *(
            tile_id(
                seed,
                F.pmod(F.xxhash64("member", F.lit(2 * iteration + seed)), num_blocks),
            )
            for seed in (0, 1)
        )
    )
    centre_tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1), lambda block: tile_id(0, block)
    )
    return F.when(F.col("member") == F.col("centre"), centre_tiles).otherwise(
        hashed_tiles
    )


def _covering_tiles() -> Column:
    """Assign a member's tiles so that every block outside the core is paired with every other block."""
    non_core_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    member_hash = F.xxhash64("member")
    in_core = F.col("component") == F.col("core")
    block = F.when(
        in_core, non_core_blocks + F.pmod(member_hash, core_blocks)
    ).otherwise(F.pmod(member_hash, non_core_blocks))
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
            - 1,
        ),
        block,
    )
    return F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "family", F.least(block, other), F.greatest(block, other)
        ),
    )


def _filter_linkable_members(
    members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Materialize and return the members that could still be similar to a member of another component.

    A shingle is *private* if it occurs in only one component of the family. This gives an upper bound on the Jaccard
    similarity of two sets in different components: their intersection is at most the non-private shingles of the
    first, and their union is at least the first set plus the private shingles of the second.
    """
    member_shingles = members.select(
        "family", "component", "member", F.explode("shingles").alias("shingle")
    )
    shingle_stats = scratch.keep(
        member_shingles.groupBy("family", "shingle").agg(
            F.count("*").alias("holders"),
            (F.min("component") == F.max("component")).alias("is_private"),
        )
    )
    member_stats = scratch.keep(
        skew_join(member_shingles, shingle_stats, ["family", "shingle"], "holders")
        .groupBy("family", "member")
        .agg(F.count("*").alias("size"), F.count_if("is_private").alias("private"))
    )
    family_stats = scratch.keep(
        member_stats.groupBy("family").agg(
            F.count("*").alias("members"), F.min("private").alias("floor")
        )
    )
    linkable = skew_join(member_stats, family_stats, ["family"], "members").filter(
        (F.col("size") - F.col("private")) * threshold.denominator
        >= (F.col("size") + F.col("floor")) * threshold.numerator
    )
    remaining = scratch.keep(
        members.drop("private").join(linkable.select("member", "private"), "member")
    )
    scratch.release(shingle_stats, member_stats, family_stats)
    return remaining


def verify_candidate_links(
    candidates: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
    block_limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return verified links (``a``, ``b``) that span the connected components of each family's similarity graph.

    ``candidates`` has ``family``, ``node`` and ``shingles``, a non-empty array of distinct numbers.
    """
    checkpoint = scratch.keep(
        candidates.withColumns(
            {
                "member": F.monotonically_increasing_id(),
                "n_shingles": F.size("shingles"),
            }
        )
    )
    members = checkpoint.withColumns({"component": F.col("node"), "private": F.lit(0)})
    link_dfs, prev_non_core_blocks = [], math.inf
    for iteration in count():
        families = scratch.keep(_find_unresolved_families(members, block_limits))
        is_large = F.col("loose_blocks") > _SMALL_FAMILY_BLOCKS
        non_core_blocks = (
            families.filter(is_large).agg(F.sum("loose_blocks")).first()[0] or 0
        )
        # Use overlapping tiles while each iteration halves the non-core blocks. The first is exempt: it has no representative member yet.
        use_overlapping = 0 < non_core_blocks <= prev_non_core_blocks / 2
        prev_non_core_blocks = non_core_blocks if iteration else math.inf

        members = skew_join(members, families, ["family"], "members")
        tiles = (
            F.when(is_large, _overlapping_tiles(iteration)).otherwise(_covering_tiles())
            if use_overlapping
            else _covering_tiles()
        )
        tiled = members.select(
            F.explode(tiles).alias("tile"), "node", "shingles"
        ).repartition("tile")
        links = tiled.sortWithinPartitions("tile").mapInArrow(
            partial(_link_tiles, threshold), "a long, b long"
        )
        link_dfs.append(scratch.keep(links))
        links = reduce(DataFrame.union, link_dfs)
        if not use_overlapping:
            scratch.release(checkpoint, families)
            return links

        unresolved = members.filter(is_large).select(
            "family", "node", "member", "n_shingles", "shingles"
        )
        members = _filter_linkable_members(
            join_component_labels(unresolved, "node", component_labels(links, scratch)),
            threshold,
            scratch,
        )
        scratch.release(checkpoint, families)
        checkpoint = members
