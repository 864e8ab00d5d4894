"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from stopclock.llm import near_dedup, queries
from stopclock.llm.lsh_forest import SIGNATURE_BYTES, LSHForest, signature
from stopclock.llm.near_dedup import near_duplicates
from stopclock.llm.prefix_filter import find_prefix_candidates
from stopclock.llm.set_links import BlockLimits, verify_candidate_links
from stopclock.operators.components import component_labels
from stopclock.sources.storage import Scratch
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    run_duckdb_query,
    prose,
    make_prose_words,
    with_clashing_columns,
)


def brute_force_near_dedup(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def replace_words(words: list[str], positions, tag: object) -> str:
    return " ".join(
        f"edit{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def test_matches_brute_force_on_pairs_chains_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "ONE two", "one  Two", "É", "é"]
    for seed in range(60):
        words = make_prose_words(seed, rng.randint(20, 150))
        texts += [
            replace_words(words, rng.sample(range(len(words)), num_edits), num_edits)
            for num_edits in (0, 1, 3, 5)
        ]
    chain_words = make_prose_words(100, 400)
    long_words = make_prose_words(101, 60_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        " ".join(make_prose_words(seed, size))
        for seed, size in ((102, 22), (102, 19), (103, 21), (103, 18))
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:55_000]),
        " ".join(long_words[:30_000] + make_prose_words(104, 30_000)),
    ]
    assert_same_rows(
        near_duplicates(documents(spark, texts), 3, 0.85),
        brute_force_near_dedup(texts, 3, 85),
    )


def test_large_clusters_with_dense_regions_and_small_blocks(spark):
    rng, texts = random.Random(2), []
    # Star-shaped cluster: each variant matches only the unedited text, and those with three edits match nothing.
    hub_words = make_prose_words(1, 110)
    texts += [
        replace_words(
            hub_words, rng.sample(range(5, 105, 5), 2 + (variant % 9 == 0)), variant
        )
        for variant in range(150)
    ]
    texts.append(" ".join(hub_words))
    # Two tight clusters that overlap heavily but stay below the similarity threshold.
    base_words = make_prose_words(2, 300)
    for words in (base_words, base_words[:255] + make_prose_words(3, 45)):
        texts += [
            replace_words(words, [rng.randrange(300)], variant) for variant in range(60)
        ]
    texts += [prose(4)] * 100
    result_df = near_duplicates(
        documents(spark, texts), region_size=8, block=BlockLimits(members=8)
    )
    assert_same_rows(result_df, brute_force_near_dedup(texts, 5, 80))


def test_clusters_stay_connected_when_candidate_links_span_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup, "component_labels", partial(component_labels, links_per_task=100)
    )
    texts = [
        replace_words(make_prose_words(seed, 200), [3 * variant], variant)
        for seed in range(3)
        for variant in range(60)
    ]
    assert_same_rows(
        near_duplicates(documents(spark, texts), 3, 0.85),
        brute_force_near_dedup(texts, 3, 85),
    )


def test_lsh_finds_pairs_that_share_only_high_frequency_shingles(spark):
    rng = np.random.default_rng(1)
    shared_shingles = rng.integers(-(2**63), 2**63, 900)

    def make_signature(num_unique: int) -> bytes:
        return signature(
            np.concatenate([shared_shingles, rng.integers(-(2**63), 2**63, num_unique)])
        )

    # Any two of the first five are exactly at the threshold. The rest are too dissimilar to them to be candidates.
    signatures = [make_signature(50) for _ in range(5)] + [
        make_signature(450) for _ in range(5000)
    ]
    with Scratch(spark) as scratch:
        signatures_df = make_df(
            spark, enumerate(signatures), "node bigint, signature binary"
        )
        labels = dict(
            component_labels(
                LSHForest(0.9, region_size=16).candidates(signatures_df, scratch),
                scratch,
            ).collect()
        )
    component = {node for node, label in labels.items() if label == labels[0]}
    assert (
        component >= set(range(5))
        and component - set(range(5005))
        and len(component) < 500
    )


def test_finds_near_threshold_pairs_among_templated_documents(spark):
    # Synthetic template: a fixed prefix and 200 slots with two wordings each. Any two texts overlap by about half,
    # but each text and its near duplicate differ in only 33 slots, so they share 1,335 of 1,665 shingles.
    rng = random.Random(3)
    texts = []
    prefix = " ".join(f"opening{i}" for i in range(504))
    for _ in range(300):
        choices = rng.choices((0, 1), k=200)
        for flipped_slots in ((), rng.sample(range(200), 33)):
            slots = (
                f"s{i}x{choice ^ (i in flipped_slots)} a{i} b{i} c{i} d{i}"
                for i, choice in enumerate(choices)
            )
            texts.append(" ".join([prefix, *slots]))
    result_df = near_duplicates(documents(spark, texts), region_size=1)
    assert_same_rows(
        result_df,
        [
            (doc_id, 1500, doc_id - doc_id % 2, doc_id % 2 == 0)
            for doc_id in range(len(texts))
        ],
    )


def test_prefix_filter_connects_similar_pairs_and_ignores_shared_boilerplate(spark):
    rng, shingle_sets = random.Random(4), []
    for start in range(0, 6000, 20):
        shingle_sets += [
            set(rng.sample(range(start, start + 10), rng.randint(7, 10)))
            for _ in range(2)
        ]
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    shingle_sets += [
        {*range(-85, 0), *range(start, start + 15)} for start in range(6000, 8000, 20)
    ]
    with Scratch(spark) as scratch:
        shingles_df = make_df(
            spark,
            enumerate(map(list, shingle_sets)),
            "node bigint, shingles array<bigint>",
        )
        labels = dict(
            component_labels(
                find_prefix_candidates(shingles_df, Fraction(4, 5), scratch), scratch
            ).collect()
        )
    assert similar_pairs and all(labels[a] == labels[b] for a, b in similar_pairs)
    assert max(labels) < 600


def test_verified_link_count_is_linear_in_cluster_size(spark):
    members = [(0, node, [*range(100), 1000 + node]) for node in range(400)]
    with Scratch(spark) as scratch:
        candidates_df = make_df(
            spark, members, "family bigint, node bigint, shingles array<bigint>"
        )
        links_df = verify_candidate_links(
            candidates_df, Fraction(4, 5), scratch, BlockLimits(members=20)
        )
        assert 399 <= links_df.count() <= 2 * 400


def test_region_depth_increases_only_in_dense_regions():
    forest = LSHForest(0.8, region_size=3)
    common_prefix_lengths = np.array([6, 0, 7, 9, 9, 9, 12, 7, 0, 5])
    assert forest.min_depth == 5
    assert forest.region_depths(common_prefix_lengths).tolist() == [
        5,
        5,
        8,
        10,
        10,
        10,
        10,
        8,
        5,
        5,
    ]


def test_signature_match_rate_has_binomial_mean_and_variance():
    rng = np.random.default_rng(1)
    match_rates = []
    for _ in range(300):
        shingles = rng.integers(-(2**63), 2**63, 1000)
        first, second = (
            np.frombuffer(signature(subset), np.uint8)
            for subset in (shingles[:900], shingles[100:])
        )
        match_rates.append(np.mean(first == second))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx(
        (0.8 * 0.2 / SIGNATURE_BYTES) ** 0.5, rel=0.2
    )


def test_handles_edge_case_rows(spark):
    df = make_df(
        spark, [(1, prose(1)), (1, prose(1)), (2, prose(1) + " more"), (None, prose(1))]
    )
    result_df = near_duplicates(
        with_clashing_columns(df, "family", "node", "kept", "shingles", "sketch")
    )
    assert_same_rows(
        result_df,
        [(1, 76, 1, True), (1, 76, 1, True), (2, 77, 1, False), (None, 76, None, True)],
    )
    assert near_duplicates(make_df(spark, [])).collect() == []


def test_sample_corpus_matches_duckdb(spark, corpus):
    assert_same_rows(
        queries.near_copies(spark, str(corpus)),
        run_duckdb_query(corpus, queries.get_duckdb_sql("near_copies")),
    )
