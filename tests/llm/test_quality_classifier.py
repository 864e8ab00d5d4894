"""Tests for the quality classifier's held-out accuracy and its empirical Bayes site priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopclock.llm.corpus import read_table
from stopclock.llm.quality_classifier import classify_quality, estimate_prior_strength
from stopclock.llm.text_model import TextModel, train_text_model
from stopclock.llm.texts import url_host, url_section
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_junk_text,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def classify_by_source(df, model):
    return classify_quality(df, model, F.col("source"), F.col("lang"))


def test_held_out_recall_per_class_on_sample_corpus(spark, corpus):
    docs_df, labels_df = (
        read_table(spark, str(corpus), name) for name in ("documents", "labels")
    )
    model = train_text_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out = (
        classify_by_source(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            row.kept == bool(quality) for row in held_out if row.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_site_prior_decides_only_ambiguous_texts(spark):
    class StubTextModel(TextModel):
        """Stub model that parses the text as its evidence score."""

        def evidence(self, text: bytes) -> float:
            return float(text)

    site_scores = {
        "good.example/a": [8] * 60,
        "bad.example/a": [-8] * 60,
        "good.example/spam": [-8] * 20,
    }
    site_scores |= {
        "good.example/b": [8] * 60,
        "bad.example/b": [-8] * 60,
        "small.example/a": [-8],
    }
    site_scores |= {"good.example/new": [], "bad.example/new": [], "new.example/a": []}
    rows = [(site, "0", f"https://{site}/page") for site in site_scores] + [
        ("clear", "8", "https://bad.example/a/page")
    ]
    rows += [
        ("other", str(score), f"https://{site}/page")
        for site, scores in site_scores.items()
        for score in scores
    ]
    pages_df = make_df(spark, rows, "doc_id string, text string, url string")
    results = collect_by_id(
        classify_quality(
            pages_df,
            StubTextModel(0.5),
            url_host(F.col("url")),
            url_section(F.col("url")),
        )
    )

    expected_order = [
        "bad.example/a",
        "good.example/spam",
        "small.example/a",
        "new.example/a",
        "good.example/new",
    ]
    priors = [results[site].site_prior for site in [*expected_order, "good.example/a"]]
    assert priors == sorted(priors)
    assert results["new.example/a"].site_prior == pytest.approx(126.5 / 273, abs=0.01)
    assert (
        results["good.example/new"].kept
        and not results["bad.example/new"].kept
        and results["clear"].kept
    )


def test_recovers_prior_strength_from_simulated_counts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3000)
    for rates, low, high in (
        (rng.beta(14, 6, 3000), 18, 22),
        (np.full(3000, 0.7), 1000, 1e9),
    ):
        groups_df = make_df(
            spark,
            zip(sizes.tolist(), rng.binomial(sizes, rates).tolist()),
            "documents long, good long",
        )
        assert low <= estimate_prior_strength(groups_df, F.lit(0.7)) <= high


def test_training_ignores_invalid_labels_and_respects_max_examples(spark):
    docs_df = documents(
        spark,
        [prose(seed) for seed in range(20)]
        + [make_junk_text(seed) for seed in range(20, 40)]
        + [None],
    )
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(2, 40)]
    invalid_labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (1, 7),
        (None, 1),
        (40, 1),
        (99, 1),
        labels[0],
    ]
    clean_model, noisy_model = (
        train_text_model(docs_df, make_df(spark, rows, LABEL_SCHEMA))
        for rows in (labels, labels + invalid_labels)
    )
    assert (
        clean_model.prior == noisy_model.prior == 19 / 40
        and clean_model.weights.tolist() == noisy_model.weights.tolist()
    )
    assert (
        clean_model.evidence(prose(50, 100_000).encode())
        > 0
        > clean_model.evidence(make_junk_text(50, 100_000).encode())
    )
    assert train_text_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), max_examples=1
    ).prior in (1 / 3, 2 / 3)


def test_handles_edge_case_rows_without_labels(spark):
    df = make_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id", "en", "a")]
    )
    df = with_clashing_columns(df, "host", "path", "evidence", "good", "kept", "values")
    model = train_text_model(df, make_df(spark, [], LABEL_SCHEMA))
    results = classify_by_source(df, model).collect()
    assert (
        sorted(row.doc_id for row in results if not row.kept) == [0, 1, 2]
        and len(results) == len(EDGE_CASE_TEXTS) + 2
    )
    assert classify_by_source(make_df(spark, []), model).collect() == []
