"""CLI for ``python -m stopclock.llm``: run a corpus operator on a Parquet table and write the result to a new one."""

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm import bpe, mixing
from stopclock.llm.chat import format_chats
from stopclock.llm.corpus import filter_kept_documents
from stopclock.llm.exact_dedup import exact_duplicates
from stopclock.llm.html_extraction import extract_main_text
from stopclock.llm.licenses import scan_licenses
from stopclock.llm.near_dedup import near_duplicates
from stopclock.llm.quality_classifier import classify_quality
from stopclock.llm.quality_rules import apply_quality_rules, fit_log_ratios
from stopclock.llm.secret_scan import scan_secrets
from stopclock.llm.text_model import train_text_model
from stopclock.llm.texts import url_host, url_section, sanitize_text, word_count
from stopclock.session import build_session


def _run_quality_rules(rows: DataFrame, trusted: str) -> DataFrame:
    return apply_quality_rules(
        rows, fit_log_ratios(rows, rows.sparkSession.read.parquet(trusted))
    )


def _classify(rows: DataFrame, labels: str, url_column: str | None = None) -> DataFrame:
    model = train_text_model(rows, rows.sparkSession.read.parquet(labels))
    if url_column is None:
        return classify_quality(rows, model, F.col("source"), F.col("lang"))
    return classify_quality(
        rows, model, url_host(F.col(url_column)), url_section(F.col(url_column))
    )


def _mix(rows: DataFrame, schedules: str, **budget: float) -> DataFrame:
    config = json.loads(Path(schedules).read_text(encoding="utf-8"))

    def resolve_schedules(sources: list[str | None]) -> list[mixing.Schedule]:
        if "*" not in config and (
            missing := [source for source in sources if source not in config]
        ):
            raise ValueError(
                f"{schedules} has no schedule for {missing[0]!r}, and none named '*' for all others"
            )
        return [config.get(source, config.get("*")) for source in sources]

    return mixing.sort_for_training(
        mixing.assign_positions(
            rows, word_count(sanitize_text()), resolve_schedules, **budget
        )
    )


def _encode(rows: DataFrame, vocabulary: str) -> DataFrame:
    return bpe.encode_documents(
        rows, bpe.BytePairCodec(rows.sparkSession, vocabulary)
    ).drop("text")


def _decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    return bpe.decode_documents(
        rows, bpe.BytePairCodec(rows.sparkSession, vocabulary)
    ).drop("token_ids")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m stopclock.llm", description="Prepare text for training."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--scratch", help="a folder for intermediate data that all executors share"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable[..., DataFrame],
        help_text: str,
        filterable: bool = False,
    ) -> Callable:
        """Register a subcommand. Options are passed to ``job`` as keyword arguments; omitted ones use its defaults."""
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        if filterable:
            subparser.add_argument(
                "--filter",
                action="store_true",
                help="write the documents that stay, not verdicts",
            )
        return subparser.add_argument

    add_command("extract", extract_main_text, "the main text of web pages")
    add_option = add_command(
        "rules",
        _run_quality_rules,
        "judge documents by rules and by their likeness to trusted text",
        filterable=True,
    )
    add_option("--trusted", required=True, help="a table of good texts")
    add_option = add_command(
        "classify",
        _classify,
        "judge documents by a classifier and by their sites",
        filterable=True,
    )
    add_option(
        "--labels",
        required=True,
        help="a table of doc_id and quality, 0 or 1, for some of the documents",
    )
    add_option(
        "--url-column",
        help="the column that tells host and path; by default source and lang stand for them",
    )
    add_option = add_command(
        "exact-dedup",
        exact_duplicates,
        "find copies, also of earlier batches",
        filterable=True,
    )
    add_option("--index-folder", help="the digest index to check against and to add to")
    add_option = add_command(
        "near-dedup", near_duplicates, "find near copies", filterable=True
    )
    add_option("--shingle-words", type=int)
    add_option("--threshold", type=float)
    add_command("licenses", scan_licenses, "find licence texts and notices")
    add_command("secrets", scan_secrets, "find credentials")
    add_option = add_command("mix", _mix, "put documents in training order")
    add_option(
        "--schedules",
        required=True,
        help='a JSON file of weights over time, such as {"web": [3, 1], "*": [1, 1]}',
    )
    add_option("--budget-share", type=float)
    add_option("--max-epochs", type=int)
    add_command("chat", format_chats, "format conversations, with a loss mask")
    for name, job, help_text in (
        ("encode", _encode, "texts to token ids"),
        ("decode", _decode, "token ids to texts"),
    ):
        add_command(name, job, help_text)(
            "--vocabulary", required=True, help="a byte-level BPE tokenizer.json"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given. Existing output is never overwritten."""
    options = vars(_build_parser().parse_args(argv))
    job, input_path, output_path, master, scratch_dir = map(
        options.pop, ("job", "input", "output", "master", "scratch")
    )
    apply_filter = options.pop("filter", False)
    spark = spark or build_session(
        master, {"spark.checkpoint.dir": scratch_dir} if scratch_dir else None
    )
    df = spark.read.parquet(input_path)
    result = job(df, **options)
    (filter_kept_documents(df, result) if apply_filter else result).write.parquet(
        output_path
    )
