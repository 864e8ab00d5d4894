"""Connected components by iterative graph contraction.

Each iteration hashes the links (edges) into buckets of bounded size, so high-degree nodes do not cause skew.
Each task computes the components of its own bucket, every node is assigned the lowest-ranked leader proposed by
any task, and link endpoints are replaced with their leaders. Ranks are reseeded on each iteration, which shrinks
every component by a constant factor in expectation: the number of iterations is logarithmic even on a long chain.
See Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions" (2018).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.operators.skew import join_aggregate
from stopclock.sources.storage import Scratch

LINKS_PER_TASK = 200_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component, given the links' endpoints."""
    leader = np.arange(num_nodes)
    while not np.array_equal(left := leader[left], right := leader[right]):
        np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return leader


def _propose_leaders(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        links.select([f"{side}_rank", side]).rename_columns(["rank", "node"])
        for side in "ab"
    )
    nodes = (
        endpoints.group_by(["rank", "node"])
        .aggregate([])
        .sort_by([("rank", "ascending"), ("node", "ascending")])
    )
    left, right = (
        pc.index_in(links[side], nodes["node"].combine_chunks()).to_numpy()
        for side in "ab"
    )
    leaders = nodes.take(label_components(len(nodes), left, right))
    return pa.table(
        {"node": nodes["node"], "rank": leaders["rank"], "leader": leaders["node"]}
    )


def _elect_leaders(links: DataFrame, num_buckets: int, iteration: int) -> DataFrame:
    seed = F.lit(iteration)
    ranked = links.withColumns(
        {
            "share": F.pmod(F.xxhash64(seed, "a", "b"), F.lit(num_buckets)),
            "a_rank": F.xxhash64(seed, "a"),
            "b_rank": F.xxhash64(seed, "b"),
        }
    )
    node_type = links.schema["a"].dataType.simpleString()
    proposals = ranked.groupBy("share").applyInArrow(
        _propose_leaders, f"node {node_type}, rank bigint, leader {node_type}"
    )
    return proposals.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("component")
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(column), F.col("component").alias("leader")
    )
    return (
        df.join(leader_lookup, column, "left")
        .withColumn(column, F.coalesce("leader", column))
        .drop("leader")
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    without_self_loops = links.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def component_labels(
    links: DataFrame, scratch: Scratch, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that ``links`` (columns ``a`` and ``b``) connect to another.

    The label is one of the component's nodes. The result is backed by data in ``scratch``.
    """
    links = scratch.keep(_deduplicate_links(links))
    leader_mappings = []
    while num_buckets := math.ceil(links.count() / links_per_task):
        leaders = scratch.keep(_elect_leaders(links, num_buckets, len(leader_mappings)))
        leader_mappings.append(leaders)
        if num_buckets == 1:
            scratch.release(links)
            break
        contracted = scratch.keep(
            _deduplicate_links(
                _replace_with_leader(
                    _replace_with_leader(links, "a", leaders), "b", leaders
                )
            )
        )
        scratch.release(links)
        links = contracted

    # Propagate labels backwards from the last (smallest) mapping, so the largest table is joined only once.
    labels = (
        leader_mappings.pop() if leader_mappings else links.toDF("node", "component")
    )
    while leader_mappings:
        labels = _replace_with_leader(leader_mappings.pop(), "component", labels)
    return labels.select("node", "component")


def join_component_labels(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. A node without links is its own component."""
    return _replace_with_leader(
        df.withColumn("component", F.col(node_col)), "component", labels
    )


def with_component(
    df: DataFrame, node_col: str, link_col: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add a ``component`` label that is equal for two rows if and only if their nodes are connected.

    Nodes are linked when they share a value of ``link_col``. Each is linked only to the minimum node for that
    value, which gives the same components as linking all pairs. ``df`` is scanned three times.
    """
    min_nodes = df.groupBy(link_col).agg(F.min(node_col).alias("b"))
    links = join_aggregate(
        df.select(link_col, F.col(node_col).alias("a")), min_nodes, [link_col]
    )
    return join_component_labels(
        df, node_col, component_labels(links, Scratch(df.sparkSession), links_per_task)
    )
