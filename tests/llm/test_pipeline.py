"""Tests that each corpus pipeline stage is applied to the output and handles edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from stopclock.llm.corpus import filter_kept_documents
from stopclock.sources.storage import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import make_df, make_junk_text, prose, with_clashing_columns


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory.

    Documents 0 to 59 are clean, followed by junk, two exact duplicates, two near duplicates and a null text.
    """
    texts = [prose(seed) for seed in range(60)] + [
        make_junk_text(seed) for seed in range(60, 80)
    ]
    texts += [
        prose(0),
        prose(1).replace(" ", "  ", 3),
        prose(2) + " Added.",
        prose(3).lower(),
        None,
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    make_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(30, 72)]
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_only_clean_documents_are_mixed_and_encoded(spark, planted):
    encoded = corpus_pipeline.run(spark, planted).collect()
    assert {row.doc_id for row in encoded} <= set(range(60))
    assert Counter(row.source for row in encoded) == pytest.approx(
        {"a": 37.5, "b": 15, "c": 7.5}, abs=0.5
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 80 for row in encoded
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_classifier", [1, 2, 3, 6, None]),
        ("exact_dedup", [1, 3, 4, 6, 7, None]),
        ("near_dedup", [1, 4, 5, 6, 7, None]),
        ("mix_sources", [1, 1, 2, 3, 6, 7, None]),
        ("bpe", [1, 1, 2, 3, 4, 5, 6, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, planted, stage, expected):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (3, prose(1) + " Added."),
        (4, None),
        (5, ""),
    ]
    rows += [(6, prose(2, 50_000)), (7, make_junk_text(4)), (None, prose(3))]
    docs_df = materialize(
        with_clashing_columns(
            make_df(spark, rows), "kept", "rows", "size", "document", "token_ids"
        )
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result_df = run_stage(spark, docs_df, planted)
    output_rows = result_df.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(expected)
    assert stage == "bpe" or (
        result_df.dtypes == docs_df.dtypes
        and set(output_rows) <= set(docs_df.collect())
    )
    assert run_stage(spark, docs_df.limit(0), planted).collect() == []


def test_rows_with_same_doc_id_are_kept_or_dropped_together(spark):
    docs_df = make_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "d"), (None, "e"), (3, "f")]
    )
    keep_flags = [
        (1, True),
        (1, True),
        (1, False),
        (2, False),
        (2, False),
        (None, False),
        (3, True),
    ]
    filtered_df = filter_kept_documents(
        docs_df, make_df(spark, keep_flags, "doc_id bigint, kept boolean")
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [(1, "a"), (1, "b"), (3, "f")]
    )
