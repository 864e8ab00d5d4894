"""Tests that license scanning detects exact and edited license texts without false positives."""

import random
from pathlib import Path

import numpy as np

from stopclock.llm import licenses, queries
from stopclock.llm.license_templates import Template, standard_templates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    get_executed_plan,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

MIT = standard_templates()[0].text
LICENSE_TEXTS_DIR = Path(licenses.__file__).with_name("license_texts")


def collect_license_matches(spark, texts, **options) -> list[list]:
    results = collect_by_id(licenses.scan_licenses(documents(spark, texts), **options))
    return [results[doc_id].matches for doc_id in range(len(texts))]


def test_every_template_matches_itself_with_correct_span(spark):
    templates = standard_templates()
    prefix = "Größe 😀 " + prose(1) + "\n"
    for template, (match,) in zip(
        templates,
        collect_license_matches(
            spark, [f"{prefix}{t.text}\n{prose(2)}" for t in templates]
        ),
    ):
        expected_end = len(prefix) + len(template.text.rstrip("./"))
        assert tuple(match) == (template.license, 1.0, len(prefix), expected_end)


def test_edited_license_in_code_comment_matches_with_lower_coverage(spark):
    words = MIT.upper().split()
    words[20:23], words[50:50] = [], ["WITH", "FIVE", "WORDS", "PUT", "IN"]
    words[35] = "CHANGED"
    edited, fragment = collect_license_matches(
        spark, ["/*\n * " + "\n * ".join(words), " ".join(words[:25])]
    )
    assert [match.license for match in edited] == ["MIT"] and 0.9 < edited[
        0
    ].coverage < 0.97
    assert fragment == []


def test_reports_all_occurrences_in_long_text_in_order(spark):
    text = f"{MIT} {MIT} All rights reserved. All rights reserved. {prose(3, 100_000)} Licenced under CC BY-SA 3.0"
    (matches,) = collect_license_matches(spark, [text])
    assert [match.license for match in matches] == ["MIT"] * 2 + [
        "LicenseRef-All-Rights-Reserved"
    ] * 2 + ["CC-BY-SA-3.0"]
    assert matches[-1].end == len(text)


def test_full_license_text_yields_single_full_span_match(spark):
    disclaimer = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
    texts = {"MIT": f"{MIT}\n\n{disclaimer}"}
    for name in ("LGPL-3.0", "CC0-1.0", "Apache-2.0", "GPL-3.0"):
        texts[name] = (LICENSE_TEXTS_DIR / f"{name}.txt").read_text().strip()
    actual = [
        list(map(tuple, matches))
        for matches in collect_license_matches(spark, list(texts.values()))
    ]
    assert actual == [
        [(name, 1.0, 0, len(text.rstrip(">.")))] for name, text in texts.items()
    ]


def test_long_license_match_tolerates_insertions_but_not_a_different_license_name(
    spark,
):
    # Both inputs are synthetic GPL variants: one has remarks inserted, the other uses the AGPL's name.
    words = (LICENSE_TEXTS_DIR / "GPL-3.0.txt").read_text().split()
    annotated = (" remark " * 10).join(
        " ".join(words[start : start + 600]) for start in range(0, len(words), 600)
    )
    renamed = " ".join(words).upper().replace("GNU GENERAL", "GNU AFFERO GENERAL")
    (annotated_match,), renamed_matches = collect_license_matches(
        spark, [annotated, renamed]
    )
    assert tuple(annotated_match) == ("GPL-3.0", 1.0, 0, len(annotated.rstrip(">.")))
    assert {match.license for match in renamed_matches} == {"AGPL-3.0"}


def test_unknown_license_version_does_not_match(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "The shop is licensed under the law of the land.",
    ]
    assert collect_license_matches(spark, texts) == [[], []]


def test_custom_templates_replace_defaults(spark):
    custom_template = Template("LicenseRef-House", "for use inside the house only")
    (matches,) = collect_license_matches(
        spark, [f"{MIT} For use inside the house only."], templates=[custom_template]
    )
    assert [match.license for match in matches] == [custom_template.license]


def test_wide_band_alignment_score_matches_full_smith_waterman():
    rng = random.Random(1)
    for _ in range(200):
        template = rng.choices(range(4), k=12)
        document = rng.choices(range(4), k=25)
        scores = np.zeros((13, 26), int)
        for row, column in np.ndindex(12, 25):
            diagonal_score = scores[row, column] + (
                2 if template[row] == document[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
        assert licenses.align(template, document, -12, 25)[0] == scores.max()


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = licenses.winnow(np.random.default_rng(1).integers(0, 1000, 500))
    assert (
        np.diff([-1, *positions, 500]).max() <= licenses.WINDOW and len(positions) < 250
    )


def test_handles_edge_case_rows(spark):
    assert collect_license_matches(spark, EDGE_CASE_TEXTS) == [[]] * len(
        EDGE_CASE_TEXTS
    )
    df = with_clashing_columns(
        make_df(spark, [(1, MIT), (1, MIT), (None, MIT)]), "matches", "licenses"
    )
    scanned_df = licenses.scan_licenses(df)
    assert [row.licenses for row in scanned_df.collect()] == [
        ["MIT"]
    ] * 3 and "Exchange" not in get_executed_plan(scanned_df)
    assert licenses.scan_licenses(make_df(spark, [])).collect() == []


def test_detects_license_notices_in_sample_corpus(spark, corpus):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    results = collect_by_id(queries.license_matches(spark, str(corpus)))
    for row in read_parquet_rows(corpus, "documents"):
        text, detected = row["text"].lower(), set(
            filter(None, results[row["doc_id"]].licenses.split(","))
        )
        assert detected >= {name for name, notice in notices.items() if notice in text}
        assert not detected or "under" in text or "reserved" in text
    assert any(row.n_matches for row in results.values())
