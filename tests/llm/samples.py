"""Sample corpora and helpers for the tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "a\u00a0b \u2003 c\x1cd"]
EDGE_CASE_TEXTS += ["Größe 𝒳 😀 日本語", "tab\tand\r\nbreak\n\n", "\x00"]
_SYLLABLES = "an be ci do el fu ga hi jo ka lu me no or pa qui re so tu vi".split()


def make_prose_words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def prose(seed: int, word_count: int = 80) -> str:
    words = make_prose_words(seed, word_count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def make_junk_text(seed: int, word_count: int = 80) -> str:
    """Generate low-quality text: symbol-heavy, uppercase, pipe-delimited or repetitive, depending on the seed."""
    words = make_prose_words(seed, word_count)
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * word_count),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples. Omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in names})


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def read_parquet_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def run_duckdb_query(folder: Path, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    return connection.sql(query).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
