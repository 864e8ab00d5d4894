"""Rule-based quality filtering in pure Spark SQL.

A document must pass two fixed rules on length and repetition, and must not be much less likely under trusted text
than under the raw corpus. Both are modelled as multinomials over hashed unigrams and bigrams.
See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023).

Counting shuffles one row per bucket and task. Scoring needs no shuffle: the ratios are a literal in the query plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.texts import WORD_PATTERN, bind, sanitize_text, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

MAX_BUCKETS = 1 << 18
# Tokenize ASCII punctuation separately, so that it is counted the same way whichever word it is attached to.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Log ratios are fixed-point integers at this scale, so that sums do not depend on the order of their terms.
_UNITS_PER_NAT = 10_000


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _hash_bucket(num_buckets: int, *tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(num_buckets))


def _bucket_counts(corpus: DataFrame, num_buckets: int, count_col: str) -> DataFrame:
    """Count n-grams per bucket. Tokens are exploded before hashing because higher-order functions lack codegen."""
    token = F.col("token")
    next_token = F.col("follower")
    pairs = corpus.select(_tokenize(sanitize_text()).alias("token")).select(
        F.inline(
            F.arrays_zip(
                "token", F.slice("token", 2, F.size("token")).alias("follower")
            )
        )
    )
    ngrams = F.array(
        _hash_bucket(num_buckets, token),
        F.when(next_token.isNotNull(), _hash_bucket(num_buckets, token, next_token)),
    )
    return (
        pairs.select(F.explode(ngrams).alias("bucket"))
        .dropna()
        .groupBy("bucket")
        .agg(F.count("*").alias(count_col))
    )


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 10.0,
) -> list[int]:
    """Return the log ratio of each bucket's probability in the ``trusted`` texts to that in the ``raw`` texts.

    Raw counts are scaled to the trusted total and ``smoothing`` is added to both counts, which shrinks the log ratios
    of rare buckets toward zero. If either table has no tokens, all log ratios are zero.
    """
    if not 0 < num_buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"There must be 1 to {MAX_BUCKETS} buckets, and smoothing must be positive"
        )
    counts = (
        raw.sparkSession.range(num_buckets, numPartitions=1)
        .toDF("bucket")
        .join(_bucket_counts(raw, num_buckets, "raw"), "bucket", "left")
        .join(_bucket_counts(trusted, num_buckets, "trusted"), "bucket", "left")
        .fillna(0)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias(
                "counts"
            ),
            F.try_divide(F.sum("trusted"), F.sum("raw")).alias("scale"),
        )
    )

    def log_ratio(count: Column) -> Column:
        ratio = (count["trusted"] + smoothing) / (
            count["raw"] * F.col("scale") + smoothing
        )
        return F.zeroifnull(F.round(F.log(ratio) * _UNITS_PER_NAT).cast("bigint"))

    return counts.select(F.transform("counts", log_ratio)).first()[0]


def mean_log_ratio(text: Column, log_ratios: Sequence[int]) -> Column:
    """Return the log-likelihood ratio of a text in nats per n-gram, or zero if it has no n-grams."""
    lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast("array<bigint>")
    num_buckets = len(log_ratios)

    def mean_score(tokens: Column) -> Column:
        def score_token(token: Column, i: Column) -> Column:
            bigram_score = F.when(
                i > 0, lookup[_hash_bucket(num_buckets, tokens[i - 1], token)]
            ).otherwise(0)
            return lookup[_hash_bucket(num_buckets, token)] + bigram_score

        total = F.aggregate(
            F.transform(tokens, score_token),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1)) / _UNITS_PER_NAT

    return bind(_tokenize(text), mean_score)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Windows are compared by a 64-bit hash."""

    def count_covered_words(starts: Column) -> Column:
        # Count each window only up to the start of the next repeated one, so overlaps are not counted twice.
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(sorted_windows, i - 1)["hash"]) | (
                window["hash"] == F.get(sorted_windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            bind(bind(sorted_windows, find_repeated_starts), count_covered_words),
        ).otherwise(0)

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    offsets = range(1, REPEAT_WINDOW)
    return bind(
        F.transform(
            start_tokens,
            lambda token, i: F.xxhash64(token, *(tokens[i + n] for n in offsets)),
        ),
        count_from_hashes,
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of five counts for a text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that
    duplicate an earlier line; and ``n_repeat_words``, the words in five-word windows that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": bind(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(words(text), compute_metrics)


def apply_quality_rules(
    documents: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = -0.1
) -> DataFrame:
    """Return ``doc_id``, the ``text_metrics`` fields, ``base_failed``, ``kept`` and ``log_ratio`` per row.

    ``base_failed`` means fewer than ten words, or more than 20% of them repeated. Any other document is kept if its
    ``log_ratio`` is at least ``min_log_ratio``. The default is slightly below zero, the score of typical text when
    the corpus is as good as the trusted subset, so that a clean corpus does not lose half its documents.

    A null or empty text has zero counts and fails. Rows are evaluated independently regardless of their id,
    including duplicates. Other columns are ignored.
    """
    metrics = documents.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        # A generator is evaluated once per row, even if a downstream filter references its columns.
        F.inline(F.array(text_metrics(F.col("text")))),
        mean_log_ratio(F.col("text"), log_ratios).alias("log_ratio"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    is_kept = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )
