"""Tests that source mixing meets each source's target size and follows its curriculum schedule."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopclock.llm import queries
from stopclock.llm.mixing import (
    assign_positions,
    allocate_capped_targets,
    stored_order_key,
    sort_for_training,
)
from stopclock.llm.texts import sanitize_text, word_count
from stopclock.sources.storage import materialize
from tests.compare import assert_same_rows, settings
from tests.llm.samples import (
    collect_by_id,
    make_df,
    prose,
    split_words,
    read_parquet_rows,
    with_clashing_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def level(sources):
    return [(1, 1)] * len(sources)


def reference_capped_allocation(weights, limits, budget) -> list[float]:
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        remaining_budget = budget - sum(limits[n] for n in capped)
        targets = [
            (
                limits[n]
                if n in capped
                else remaining_budget * weight / (uncapped_weight or 1)
            )
            for n, weight in enumerate(weights)
        ]
        if not (
            over_limit := {n for n, target in enumerate(targets) if target > limits[n]}
        ):
            return targets
        capped |= over_limit


def test_capped_targets_match_iterative_redistribution():
    rng = np.random.default_rng(1)
    for _ in range(300):
        weights = rng.integers(0, 6, 7).tolist()
        limits = (rng.integers(0, 9, 7) ** 3).tolist()
        assert allocate_capped_targets(weights, limits, 600) == pytest.approx(
            reference_capped_allocation(weights, limits, 600)
        )


def test_training_order_follows_schedules(spark):
    schedules = {"early": (2, 0, 0), "late": (0, 0, 2), "middle": (0, 2, 0)}
    df = make_df(
        spark,
        [(n, list(schedules)[n % 3], 10) for n in range(3000)],
        SIZED_DOCUMENT_SCHEMA,
    )
    positioned_df = assign_positions(
        df, F.col("size"), lambda sources: [schedules[name] for name in sources]
    )
    source_order = [row.source for row in sort_for_training(positioned_df).collect()]
    assert Counter(source_order) == {"early": 750, "middle": 1500, "late": 750}
    for decile in range(10):
        source_counts = Counter(source_order[300 * decile : 300 * decile + 300])
        for name, weights in schedules.items():
            assert source_counts[name] == pytest.approx(
                150 * np.interp(decile + 0.5, (0, 5, 10), weights), abs=2
            )
    positions = sorted(
        position for row in positioned_df.collect() for position in row.positions
    )
    assert np.abs(np.array(positions) - np.arange(5, 30_000, 10)).max() <= 15


def test_training_order_is_recoverable_from_output_files(spark):
    df = make_df(spark, [(n, "a", 1) for n in range(500)], SIZED_DOCUMENT_SCHEMA)
    positioned_df = assign_positions(df, F.col("size"), level)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_df = materialize(sort_for_training(positioned_df))
    read_back = sorted(written_df.select(stored_order_key(), "doc_id").collect())
    by_position = sorted(positioned_df.select("positions", "document.doc_id").collect())
    assert len(written_df.inputFiles()) > 1 and [row[1] for row in read_back] == [
        row[1] for row in by_position
    ]


def test_positions_are_deterministic_regardless_of_partitioning(spark):
    df = make_df(
        spark,
        [(n, "ab"[n % 5 == 0], n % 17) for n in range(500)],
        SIZED_DOCUMENT_SCHEMA,
    )
    baseline_df, repartitioned_df = (
        assign_positions(input_df, F.col("size"), level)
        for input_df in (df, df.repartition(7))
    )
    assert_same_rows(baseline_df, repartitioned_df)
    assert collect_by_id(baseline_df) != collect_by_id(
        assign_positions(df, F.col("size"), level, seed=1)
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", None, ""),
        (2, None, None, "blank"),
    ]
    docs += [(3, "", None, "long"), (4, prose(1, 100_000), None, "long")]
    docs = with_clashing_columns(
        make_df(spark, docs), "size", "position", "document", "target", "lot"
    )
    positioned_df = assign_positions(docs, word_count(sanitize_text()), level)
    assert sorted(
        (row.size, len(row.positions)) for row in positioned_df.collect()
    ) == [
        *[(0, 0)] * 2,
        (1, 3),
        *[(2, 3)] * 2,
        (100_000, 1),
    ]
    assert sort_for_training(positioned_df).dtypes == docs.dtypes
    assert (
        sort_for_training(
            assign_positions(
                make_df(spark, [], SIZED_DOCUMENT_SCHEMA), F.col("size"), level
            )
        ).collect()
        == []
    )


def test_rejects_negative_curriculum_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        assign_positions(
            make_df(spark, [(1, "a", 1)], SIZED_DOCUMENT_SCHEMA),
            F.col("size"),
            lambda _: [(1, -1)],
        )


def test_sample_corpus_mix_meets_targets(spark, corpus):
    results = collect_by_id(queries.source_mix(spark, str(corpus)))
    rows_by_source = defaultdict(list)
    for row in read_parquet_rows(corpus, "documents"):
        assert results[row["doc_id"]].size == len(split_words(row["text"]))
        rows_by_source[row["source"]].append(results[row["doc_id"]])
    groups = [rows_by_source[name] for name in sorted(rows_by_source)]
    sizes = [sum(row.size for row in rows) for rows in groups]
    targets = reference_capped_allocation(
        [(5, 2, 1)[n % 3] for n in range(len(sizes))],
        [3 * size for size in sizes],
        sum(sizes),
    )
    for rows, size, target in zip(groups, sizes, targets):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
