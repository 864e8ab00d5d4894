"""Entry points that run each corpus operator as a function of ``(spark, folder)`` with its production parameters.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages`` (page_id,
url, html). If an operator's output is as large as the corpus, the query returns digests of it instead.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm import bpe, mixing, quality_rules
from stopclock.llm.corpus import read_table, read_texts
from stopclock.llm.exact_dedup import exact_duplicates
from stopclock.llm.html_extraction import extract_main_text
from stopclock.llm.licenses import scan_licenses
from stopclock.llm.near_dedup import near_duplicates
from stopclock.llm.quality_classifier import classify_quality
from stopclock.llm.text_model import train_text_model
from stopclock.llm.texts import sanitize_text, word_count
from stopclock.operators.skew import broadcast_if_small
from stopclock.sources.storage import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
# Mean mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def get_duckdb_sql(name: str) -> str:
    """Return the equivalent plain SQL over ``documents`` for the ``exact_copies`` or ``near_copies`` query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.BytePairCodec:
    """Load the codec for the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.BytePairCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def sharpening_curriculum(sources: list[str | None]) -> list[mixing.Schedule]:
    """Return schedules that start uniform, ramp to per-source weights over the first half of training, then hold."""
    final_weights = [
        (4 * SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] - 1) / 3
        for i in range(len(sources))
    ]
    return [(1, weight, weight) for weight in final_weights]


def train_and_classify_quality(documents: DataFrame, folder: str) -> DataFrame:
    """Train on the folder's labelled documents and classify ``documents``, with source as host and language as path."""
    spark = documents.sparkSession
    model = train_text_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return classify_quality(documents, model, host=F.col("source"), path=F.col("lang"))


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = load_default_codec(spark, tokenizer_dir)
    return bpe.encode_documents(
        read_texts(spark, folder), codec, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, highest coverage, and matches formatted as ``license:start:end:coverage``."""
    return scan_licenses(read_texts(spark, folder)).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        _format_spans(F.col("matches"), "license", "start", "end", "coverage").alias(
            "spans"
        ),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules, using all documents labelled good as the trusted corpus."""
    documents = read_texts(spark, folder)
    good_ids = (
        read_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    trusted = documents.join(broadcast_if_small(good_ids), "doc_id", "semi")
    return quality_rules.apply_quality_rules(
        documents, quality_rules.fit_log_ratios(documents, trusted)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, along with its location in the page."""
    return extract_main_text(read_texts(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
        "by_consensus",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document for its text by adding the whole corpus to a new digest index."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(
    spark: SparkSession, folder: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its cluster of near-duplicates."""
    return near_duplicates(read_texts(spark, folder), shingle_words, threshold)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by its first position in the training mix."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(sanitize_text()).alias("size")
    )
    return (
        mixing.assign_positions(
            materialize(sizes), F.col("size"), sharpening_curriculum
        )
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            F.array_min("positions").alias("first_position"),
            F.array_max("positions").alias("last_position"),
        )
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality classifier on every document."""
    return train_and_classify_quality(read_texts(spark, folder), folder)
