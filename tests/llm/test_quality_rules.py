"""Tests that quality metrics match a Python reference and the likelihood ratio separates junk from unseen prose."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stopclock.llm import queries
from stopclock.llm.corpus import read_table
from stopclock.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_junk_text,
    prose,
    split_words,
    read_parquet_rows,
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n", "é\r\n"], k=rng.randint(1, 70)))
        for _ in range(300)
    ]
    boundary_texts = [f"v w x y z {prose(1, count)} v w x y z" for count in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        f"{prose(2, 60_000)} {prose(2, 5_000)}",
        "la " * 50_000,
    ]
    results = collect_by_id(apply_quality_rules(documents(spark, texts), [0]))
    for doc_id, text in enumerate(texts):
        assert results[doc_id][1:7] == reference_metrics(text), repr(text)[:200]
        assert results[doc_id].kept is not results[doc_id].base_failed


def test_log_ratio_matches_hand_computed_values(spark):
    raw_df = documents(spark, ["a", "a", "b", "b"])
    trusted_df = documents(spark, ["a", "a"])
    log_ratios = fit_log_ratios(raw_df, trusted_df, smoothing=1)
    results = collect_by_id(
        apply_quality_rules(documents(spark, ["a", "b", "c", "a b"]), log_ratios)
    )
    # Each word is expected once in the trusted set; "a" occurs twice and "b" never, giving ln(3/2) and ln(1/2).
    # The unseen bigram contributes zero.
    expected = [0.4055, -0.6931, 0, (0.4055 - 0.6931) / 3]
    assert [results[doc_id].log_ratio for doc_id in range(4)] == pytest.approx(expected)


def test_drops_junk_and_keeps_unseen_prose(spark):
    raw_df = documents(
        spark,
        [prose(seed) for seed in range(300)]
        + [make_junk_text(seed) for seed in range(300, 360)],
    )
    results = collect_by_id(
        apply_quality_rules(
            raw_df, fit_log_ratios(raw_df, raw_df.filter("doc_id < 100"))
        )
    )
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(range(300))


def test_keeps_all_documents_in_clean_corpus(spark):
    raw_df = documents(spark, [prose(seed) for seed in range(200)])
    assert all(
        row.kept
        for row in apply_quality_rules(
            raw_df, fit_log_ratios(raw_df, raw_df.filter("doc_id < 80"))
        ).collect()
    )


def test_handles_edge_case_rows(spark):
    df = make_df(spark, [(1, prose(1)), (1, prose(1)), (None, prose(2))])
    df = samples.with_clashing_columns(df, "kept", "n_words", "bucket", "log_ratio")
    empty_df = make_df(spark, [])
    assert not any(fit_log_ratios(df, empty_df)) and not any(
        fit_log_ratios(empty_df, df)
    )
    result_df = apply_quality_rules(df, fit_log_ratios(df, df))
    assert [row.kept for row in result_df.collect()] == [True] * 3
    assert not samples.uses_python_udf(
        result_df
    ) and "Exchange" not in samples.get_executed_plan(result_df)
    assert apply_quality_rules(empty_df, [0]).collect() == []


def test_metrics_match_reference_on_sample_corpus(spark, corpus):
    results = collect_by_id(queries.quality_rule_verdicts(spark, str(corpus)))
    assert all(
        results[row["doc_id"]][1:7] == reference_metrics(row["text"])
        for row in read_parquet_rows(corpus, "documents")
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    raw_df, labels_df = (
        read_table(spark, str(corpus), name) for name in ("documents", "labels")
    )
    trusted_df = raw_df.join(
        labels_df.filter("quality = 1 and doc_id % 2 = 0"), "doc_id", "semi"
    )
    scored_df = apply_quality_rules(raw_df, fit_log_ratios(raw_df, trusted_df)).filter(
        ~F.col("base_failed")
    )
    held_out = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in held_out) >= 0.97 * len(
        held_out
    )
