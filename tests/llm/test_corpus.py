"""Tests that corpus reads use all cores and repartition only when the file layout requires it."""

import pytest
from pyspark.sql import functions as F

from stopclock.llm.corpus import read_texts
from tests.compare import assert_same_rows
from tests.llm.samples import make_df, get_executed_plan, prose

CORES = 8


@pytest.fixture(autouse=True)
def eight_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", CORES)
    spark.conf.set("spark.sql.files.minPartitionNum", CORES)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (CORES, False)])
def test_reads_one_partition_per_core(spark, tmp_path, files, shuffled):
    rows = [(doc_id, prose(doc_id), "en", "a") for doc_id in range(100)] + [
        (None, None, None, None)
    ] * 2
    make_df(spark, rows).repartition(files).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    texts_df = read_texts(spark, str(tmp_path))
    assert ("Exchange" in get_executed_plan(texts_df)) == shuffled
    assert texts_df.select(F.spark_partition_id()).distinct().count() == CORES
    assert_same_rows(texts_df, rows)


def test_reads_empty_corpus(spark, tmp_path):
    make_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert read_texts(spark, str(tmp_path)).collect() == []
