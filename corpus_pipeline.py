"""Pipeline from raw documents to token ids in training order.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. All stages
but the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stopclock.llm import bpe, mixing
from stopclock.llm.corpus import read_texts, filter_kept_documents
from stopclock.llm.exact_dedup import exact_duplicates
from stopclock.llm.near_dedup import near_duplicates
from stopclock.llm.queries import (
    train_and_classify_quality,
    sharpening_curriculum,
    load_default_codec,
)
from stopclock.llm.texts import sanitize_text, word_count
from stopclock.sources.storage import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects, including null and blank texts. Duplicate rows are kept once."""
    return filter_kept_documents(docs, train_and_classify_quality(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Null and empty texts count as equal."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words are kept; duplicate rows are kept once."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times. Texts without words are excluded."""
    return mixing.sort_for_training(
        mixing.assign_positions(
            docs, word_count(sanitize_text()), sharpening_curriculum
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text), whether they decode losslessly, and its sort key."""
    keyed_df = docs.select(
        "doc_id", "source", "text", mixing.stored_order_key().alias("place")
    )
    decoded_df = bpe.encode_documents(
        keyed_df, load_default_codec(spark), decode_again=True
    )
    lossless = (decoded_df["decoded"] == sanitize_text()).alias("lossless")
    return decoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", lossless, "place"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder for the next stage."""
    scratch = Scratch(spark)
    docs = read_texts(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        result = scratch.keep(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(docs)
        docs = result
    return docs
