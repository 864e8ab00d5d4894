"""Route statistics: adjusted on-time performance, rank stability and reliability clustering.

The number of routes grows with the network, so route-level data stays in DataFrames. Only a 24x24 linear system
and a few cluster centroids are collected to the driver.
"""

import itertools
import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import (
    DEFAULT_TOLERANCE,
    Tolerance,
    percent,
    weighted_count_if,
)
from stopclock.functions.parsing import text_is_set
from stopclock.operators.distributions import with_rank
from stopclock.operators.visits import RUN_KEY
from stopclock.sources.storage import materialize

_HOURS = range(24)
_CLUSTERING_ATTEMPTS = 10


def route_hour_effects(
    events: DataFrame, penalty: float = 100.0, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Estimate the on-time percentage per route controlling for hour, and per hour controlling for route.

    Solves a two-factor ridge regression exactly. Given the hour effects, each route effect has a closed form.
    Substituting it leaves one equation per hour, whose coefficients are sums over the routes.
    """
    route_hour_totals = (
        events.filter(text_is_set("route_id"))
        .groupBy("route_id", "scheduled_hour")
        .agg(
            F.sum("weight").alias("events"),
            (weighted_count_if(tolerance.on_time()) * 100.0).alias("points"),
        )
    )
    route_totals = materialize(
        route_hour_totals.groupBy("route_id").agg(
            F.sum("events").alias("event_count"),
            F.sum("points").alias("route_points"),
            F.collect_list(F.struct("scheduled_hour", "events", "points")).alias(
                "cells"
            ),
            F.array(
                *(
                    F.zeroifnull(
                        F.sum(F.when(F.col("scheduled_hour") == h, F.col("events")))
                    )
                    for h in _HOURS
                )
            ).alias("by_hour"),
        )
    )

    regularized_count = F.col("event_count") + penalty
    event_share = F.col("events") / regularized_count
    hour_totals = (
        route_totals.select("*", F.inline("cells"))
        .groupBy("scheduled_hour")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("points").alias("points"),
            F.sum(event_share * F.col("route_points")).alias("points_of_routes"),
            F.array(
                *(F.sum(event_share * F.col("by_hour")[hour]) for hour in _HOURS)
            ).alias("overlap"),
        )
    )
    hour_rows = hour_totals.collect()
    global_mean = sum(row.points for row in hour_rows) / max(
        1, sum(row.event_count for row in hour_rows)
    )
    matrix = np.eye(len(_HOURS)) * penalty
    rhs = np.zeros(len(_HOURS))
    for hour, event_count, points, points_of_routes, overlap in hour_rows:
        matrix[hour] -= overlap
        matrix[hour, hour] += event_count
        rhs[hour] = (
            points - points_of_routes - global_mean * (event_count - sum(overlap))
        )
    hour_effects = F.lit(np.linalg.solve(matrix, rhs).tolist())

    hour_contribution = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["events"] * hour_effects[cell["scheduled_hour"]],
    )
    route_effect = (
        F.col("route_points") - global_mean * F.col("event_count") - hour_contribution
    ) / regularized_count
    route_estimates = route_totals.select(
        F.lit("route").alias("factor"),
        "route_id",
        F.lit(None).cast("int").alias("scheduled_hour"),
        "event_count",
        (global_mean + route_effect).alias("adjusted_pct"),
    )
    hour_estimates = hour_totals.select(
        F.lit("hour").alias("factor"),
        "scheduled_hour",
        "event_count",
        (global_mean + hour_effects[F.col("scheduled_hour")]).alias("adjusted_pct"),
    )
    return route_estimates.unionByName(hour_estimates, allowMissingColumns=True)


def _poisson_draw(*seed_cols: Column) -> Column:
    """Sample from Poisson(1) using a hash of ``seed_cols``, so the result is deterministic across task retries."""
    uniform = F.shiftrightunsigned(F.xxhash64(*seed_cols), 11) / 2**53
    cdf = itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)


def rank_stability(
    events: DataFrame,
    replicates: int = 200,
    seed: int = 0,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Estimate the stability of each route's rank (worst first) with a Poisson bootstrap over runs.

    Events within a run are correlated, so whole runs are resampled. Each replicate gives every run an independent
    Poisson weight, which needs no information about other runs. The ``low`` and ``high`` columns bound a 95%
    interval over the replicates that contain the route, and ``same_rank_share`` is the fraction of those replicates
    in which its rank is unchanged. Estimates are unreliable for routes with very few runs.
    """
    runs = events.groupBy("route_id", *RUN_KEY).agg(
        F.sum("weight").alias("events"),
        weighted_count_if(tolerance.on_time()).alias("on_time"),
    )
    is_observed = F.col("replicate") == 0
    weighted_runs = (
        runs.select(
            "route_id",
            "events",
            "on_time",
            F.xxhash64(F.lit(seed), *RUN_KEY).alias("run"),
        )
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .withColumn(
            "times",
            F.when(is_observed, 1).otherwise(
                _poisson_draw(F.col("run"), F.col("replicate"))
            ),
        )
    )
    replicate_stats = materialize(
        weighted_runs.groupBy("route_id", "replicate")
        .agg(
            F.sum("times").alias("runs"),
            F.sum(F.col("times") * F.col("events")).alias("events"),
            F.sum(F.col("times") * F.col("on_time")).alias("on_time"),
        )
        .filter(F.col("runs") > 0)
        .withColumn("pct", percent("on_time", "events"))
    )

    def get_observed(column: str) -> Column:
        return F.max(F.when(is_observed, F.col(column)))

    def collect_resampled(column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(~is_observed, F.col(column))))

    def get_quantile(array_col: str, probability: float) -> Column:
        return F.get(
            array_col, F.ceil(F.array_size(array_col) * probability).cast("int") - 1
        )

    route_stats = (
        with_rank(replicate_stats, ["replicate"], "pct", "rank")
        .groupBy("route_id")
        .agg(
            get_observed("rank").alias("route_rank"),
            get_observed("runs").alias("run_count"),
            get_observed("events").alias("total_stop_events"),
            get_observed("pct").alias("pct_on_time"),
            collect_resampled("pct").alias("pcts"),
            collect_resampled("rank").alias("ranks"),
        )
    )
    matching_ranks = F.filter("ranks", lambda rank: rank == F.col("route_rank"))
    return route_stats.select(
        *route_stats.drop("pcts", "ranks").columns,
        get_quantile("pcts", 0.025).alias("pct_low"),
        get_quantile("pcts", 0.975).alias("pct_high"),
        get_quantile("ranks", 0.025).alias("rank_low"),
        get_quantile("ranks", 0.5).alias("median_rank"),
        get_quantile("ranks", 0.975).alias("rank_high"),
        F.try_divide(F.array_size(matching_ranks), F.array_size("ranks")).alias(
            "same_rank_share"
        ),
        F.array_size("ranks").alias("replicate_count"),
    )


def reliability_clusters(
    events: DataFrame,
    k: int = 4,
    min_events: int = 30,
    very_late_seconds: int = 900,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Group routes into at most ``k`` clusters by their shares of early, on-time, late and very late arrivals."""
    is_very_late = F.col("delay_seconds") > very_late_seconds
    delay_bands = {
        "early_share": tolerance.early(),
        "on_time_share": tolerance.on_time(),
        "late_share": tolerance.late() & ~is_very_late,
        "very_late_share": is_very_late,
    }
    profiles = materialize(
        events.filter(text_is_set("route_id"))
        .groupBy("route_id")
        .agg(
            F.sum("weight").alias("events"),
            *(
                (weighted_count_if(condition) / F.sum("weight")).alias(name)
                for name, condition in delay_bands.items()
            ),
        )
        .filter(F.col("events") >= min_events)
        .drop("events")
    )
    num_clusters = profiles.select(*delay_bands).distinct().limit(k).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    features = VectorAssembler(
        inputCols=list(delay_bands), outputCol="features"
    ).transform(profiles)
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=200,
            tol=1e-5,
            predictionCol="cluster_id",
        ).fit(features)
        # A poor initialization can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features).drop("features")
