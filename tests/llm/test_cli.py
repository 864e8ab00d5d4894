"""Tests for the CLI commands, which each read one table and write another. The page and password are synthetic."""

import json
import os
from collections import Counter
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from stopclock.llm.cli import main
from stopclock.llm.queries import VOCABULARY_FILE
from tests.llm.samples import collect_by_id, documents, make_df, make_junk_text, prose


@pytest.fixture
def table(tmp_path):
    table_ids = count()

    def write_table(df) -> str:
        df.coalesce(1).write.parquet(path := str(tmp_path / f"table{next(table_ids)}"))
        return path

    return write_table


@pytest.fixture
def run(spark, table):
    def run_command(command, df, *options):
        main([command, input_path := table(df), f"{input_path}-out", *options], spark)
        return spark.read.parquet(f"{input_path}-out")

    return run_command


def test_deduplicates_batches_against_shared_index(spark, run, tmp_path):
    index_args = ["--index-folder", str(tmp_path / "index")]
    assert (
        run("exact-dedup", documents(spark, ["a", "b", "a"]), *index_args)
        .filter("kept")
        .count()
        == 2
    )
    next_batch_df = make_df(spark, [(7, "b"), (8, "c", "en", "web")])
    assert run("exact-dedup", next_batch_df, *index_args, "--filter").collect() == [
        (8, "c", "en", "web")
    ]


def test_rules_and_classifier_filter_low_quality_text(spark, run, table):
    df = documents(
        spark,
        [prose(seed) for seed in range(20)]
        + [make_junk_text(seed) for seed in range(20, 40)],
    )
    labels_path = table(
        make_df(
            spark,
            [(doc_id, int(doc_id < 20)) for doc_id in range(5, 35)],
            "doc_id long, quality int",
        )
    )
    for command, *options in (
        ("classify", "--labels", labels_path),
        ("rules", "--trusted", table(df.limit(20))),
    ):
        assert sorted(collect_by_id(run(command, df, *options, "--filter"))) == list(
            range(20)
        )


def test_mix_applies_schedules_file(spark, run, tmp_path):
    df = make_df(
        spark,
        [(doc_id, "one two", "en", ["web", None][doc_id % 2]) for doc_id in range(40)],
    )
    (schedules_path := tmp_path / "schedules.json").write_text(
        json.dumps({"web": [5, 1], "*": [1, 1]})
    )
    assert Counter(
        row.source
        for row in run("mix", df, "--schedules", str(schedules_path)).collect()
    ) == {"web": 30, None: 10}
    schedules_path.write_text(json.dumps({"web": [5, 1]}))
    with pytest.raises(ValueError, match="no schedule for None"):
        run("mix", df, "--schedules", str(schedules_path))


def test_extracts_encodes_and_decodes_page(spark, run):
    vocabulary_args = [
        "--vocabulary",
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    ]
    pages_df = make_df(
        spark,
        [(1, None, "<nav>Home</nav><p>Tea &amp; cake")],
        "page_id long, url string, html string",
    )
    assert (
        run(
            "decode",
            run("encode", run("extract", pages_df), *vocabulary_args),
            *vocabulary_args,
        )
        .first()
        .decoded
        == "Tea & cake"
    )


def test_does_not_overwrite_existing_output(spark, table):
    input_path = table(documents(spark, ["password=made-up-value"]))
    with pytest.raises(AnalysisException, match="already exists"):
        main(["secrets", input_path, input_path], spark)
    assert spark.read.parquet(input_path).first().text == "password=made-up-value"
