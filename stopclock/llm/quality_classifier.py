"""Quality classification that combines a text model's score with a prior for the document's site.

The prior is a hierarchical Beta model: host rates vary around the corpus rate, and path rates around their host's.
The variance at each level is estimated from the corpus by the method of moments. A site with few documents is
therefore shrunk toward its parent level, and if sites do not differ at all, only the text score matters. Priors are
leave-one-out: they use the *other* documents of the same path and host, so a document is not counted twice.

Every level is a sum, which Spark partially aggregates, so even a heavily skewed host shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.tasks import arrow_row_udf
from stopclock.llm.text_model import TextModel
from stopclock.llm.texts import sanitize_text
from stopclock.operators.skew import skew_join
from stopclock.sources.storage import Scratch

# Lower and upper bounds on the prior strength of a level, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = 1.0, 1e9
# Cap the confidence of a site prior so that strong text evidence can always override it.
_MAX_CONFIDENCE = 0.99


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _smoothed_rate(
    good_count: Column, doc_count: Column, prior: Column, strength: float
) -> Column:
    return (good_count + strength * prior) / (doc_count + strength)


def estimate_prior_strength(groups: DataFrame, expected_rate: Column) -> float:
    """Estimate the prior's pseudo-count for ``groups`` (``documents``, ``good``) with mean ``expected_rate``.

    The variance of a group's rate is ``m (1 - m) (1 + (n - 1) / (strength + 1)) / n``, which is solved for strength.
    """
    doc_count = F.col("documents")
    bernoulli_variance = expected_rate * (1 - expected_rate)
    excess_variance, max_excess = (
        groups.filter(doc_count > 1)
        .agg(
            F.sum(
                (F.col("good") - doc_count * expected_rate) ** 2 / doc_count
                - bernoulli_variance
            ),
            F.sum((doc_count - 1) * bernoulli_variance),
        )
        .first()
    )
    lower, upper = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(max_excess / excess_variance - 1, lower), upper)
        if excess_variance and excess_variance > 0
        else upper
    )


def with_site_prior(scored: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``site_prior`` to a materialized DataFrame of ``host``, ``path`` and a nullable ``text_probability``."""
    path_stats = scratch.keep(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("rows"),
            F.count("text_probability").alias("documents"),
            # Sum as decimals so that the result does not depend on row order.
            F.coalesce(
                F.sum(F.col("text_probability").cast("decimal(8, 7)")), F.lit(0)
            ).alias("good"),
        )
    )
    host_stats = scratch.keep(
        path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            F.sum("documents").alias("documents"),
            F.sum("good").alias("good"),
        )
    )
    total_good, total_docs = host_stats.agg(
        F.sum("good").cast("double"), F.sum("documents")
    ).first()
    global_rate = F.lit(((total_good or 0) + 1) / ((total_docs or 0) + 2))
    host_strength = estimate_prior_strength(host_stats, global_rate)

    host_totals = host_stats.withColumnsRenamed(
        {"documents": "host_documents", "good": "host_good"}
    )
    site_stats = scratch.keep(
        skew_join(path_stats, host_totals, ["host"], "paths").drop("paths")
    )
    path_strength = estimate_prior_strength(
        site_stats,
        _smoothed_rate(
            F.col("host_good"), F.col("host_documents"), global_rate, host_strength
        ),
    )
    scratch.release(path_stats, host_stats)

    row_good = F.coalesce("text_probability", F.lit(0.0))
    row_count = F.col("text_probability").isNotNull().cast("int")
    host_rate = _smoothed_rate(
        F.col("host_good") - row_good,
        F.col("host_documents") - row_count,
        global_rate,
        host_strength,
    )
    path_rate = _smoothed_rate(
        F.col("good") - row_good,
        F.col("documents") - row_count,
        host_rate,
        path_strength,
    )
    prior = F.least(
        F.greatest(path_rate, F.lit(1 - _MAX_CONFIDENCE)), F.lit(_MAX_CONFIDENCE)
    ).alias("site_prior")
    return skew_join(scored, site_stats, ["host", "path"], "rows").select(
        *scored.columns, prior
    )


def classify_quality(
    documents: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_probability``, ``site_prior``, the combined ``probability`` and ``kept`` per row.

    ``host`` and ``path`` identify a document's origin, for example ``url_host`` and ``url_section`` of its URL.

    A null, empty or blank text has a null ``text_probability``, is rejected with probability 0, and does not affect
    its site's prior. A null host or path forms its own group. Every row is counted and classified regardless of its
    id, including duplicates. The ``min_probability`` threshold is inclusive. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    evidence = arrow_row_udf(
        lambda: model.evidence, "double", sanitize_text().cast("binary")
    )
    scored = scratch.keep(
        documents.select(
            "doc_id",
            F.xxhash64(host).alias("host"),
            F.xxhash64(path).alias("path"),
            evidence.alias("evidence"),
        ).withColumn(
            "text_probability", _sigmoid(F.col("evidence") + model.prior_log_odds)
        )
    )
    prior = F.col("site_prior")
    probability = F.coalesce(
        _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))), F.lit(0.0)
    )
    is_kept = F.col("evidence").isNotNull() & (probability >= min_probability)
    return with_site_prior(scored, scratch).select(
        "doc_id",
        "text_probability",
        "site_prior",
        probability.alias("probability"),
        is_kept.alias("kept"),
    )
