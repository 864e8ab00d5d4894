"""Tests for exact deduplication within a batch and against all previous batches."""

import hashlib

import pyarrow.parquet as pq

from stopclock.llm import queries
from stopclock.llm.exact_dedup import DigestIndex, exact_duplicates, text_digest
from stopclock.llm.texts import sanitize_text
from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_df,
    run_duckdb_query,
    get_executed_plan,
    prose,
    uses_python_udf,
    with_clashing_columns,
)


def collect_dedup_results(df) -> list[tuple]:
    return sorted(
        (tuple(row[:4]) for row in df.collect()),
        key=lambda row: (row[0] is None, row[0]),
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    long_text = prose(1, 100_000)
    texts = [
        "a b",
        "a\t\r\n b",
        "a\x0bb",
        " a b",
        "A b",
        "a\u00a0b",
        None,
        "",
        " ",
        "\n\n",
        long_text,
        long_text + "x",
    ]
    result_df = exact_duplicates(documents(spark, texts))
    assert [row[1] for row in collect_dedup_results(result_df)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
        10,
        11,
    ]
    assert result_df.filter("doc_id = 1").first()[2:] == (
        3,
        False,
        hashlib.sha256(b"a b").hexdigest(),
    )
    assert not uses_python_udf(result_df)


def test_deduplicates_later_batches_after_catalog_entry_is_dropped(spark, tmp_path):
    folder = str(tmp_path / "the index's folder")
    exact_duplicates(make_df(spark, [(10, "old"), (11, "other")]), folder)
    assert spark.sql("SHOW TABLES LIKE 'digest_index_*'").isEmpty()

    index = DigestIndex(spark, folder, expected_texts=10**9)
    batch_df = make_df(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert collect_dedup_results(index.add(batch_df)) == [
            (1, 10, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert index.entries().count() == 3
    assert index.buckets == 16


def test_bucketed_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    batch_df = documents(spark, map(str, range(100)))
    index.add(batch_df)
    plan = get_executed_plan(
        index.unseen(batch_df.select(text_digest(sanitize_text()).alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert len(list((tmp_path / "index").glob("*.parquet"))) <= index.buckets


def test_compaction_rebuckets_to_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path
):
    with DigestIndex(spark, str(tmp_path / "grown")) as source_index:
        for start in (0, 100):
            source_index.add(
                make_df(
                    spark,
                    [(doc_id, str(doc_id)) for doc_id in range(start, start + 100)],
                )
            )
        for _ in range(2):
            source_index.compact_into(
                str(tmp_path / "compact"), expected_texts=80_000_000
            )
        assert source_index.entries().count() == 200

    files = list((tmp_path / "compact").glob("*_*.parquet"))
    digests = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert (
        len(files) == 20
        and sum(map(len, digests)) == 200
        and all(bucket == sorted(bucket) for bucket in digests)
    )
    result_df = exact_duplicates(
        make_df(spark, [(500, "7"), (501, "150"), (502, "new")]),
        str(tmp_path / "compact"),
    )
    assert collect_dedup_results(result_df) == [
        (500, 7, 1, False),
        (501, 150, 1, False),
        (502, 502, 1, True),
    ]


def test_handles_edge_case_rows(spark):
    df = make_df(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "b")])
    result_df = exact_duplicates(
        with_clashing_columns(df, "digest", "keep_id", "kept", "group_size")
    )
    assert collect_dedup_results(result_df) == [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (None, 1, 3, False),
    ]
    assert collect_dedup_results(exact_duplicates(make_df(spark, [(None, "a")]))) == [
        (None, None, 1, True)
    ]
    assert exact_duplicates(make_df(spark, [])).collect() == []


def test_sample_corpus_matches_duckdb(spark, corpus):
    expected = run_duckdb_query(corpus, queries.get_duckdb_sql("exact_copies"))
    assert_same_rows(queries.exact_copies(spark, str(corpus)), expected)
