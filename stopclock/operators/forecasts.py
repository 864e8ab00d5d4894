"""Delay and punctuality forecasts, trained on the service dates before a cutoff.

Both use a hierarchical shrinkage model over increasingly fine groupings, such as hour, route and trip. Each level
moves the previous level's estimate towards its own group's statistic, weighted by the group's sample size. Unseen
groups leave the estimate unchanged, so new routes and trips fall back to coarser levels. Fitting is one aggregation
and prediction is one join per level, so the number of routes and trips is not limited by a single machine.

Model selection uses only dates before the cutoff: candidate hierarchies are fitted on the first three quarters of
those dates, and the one with the lowest validation error on the last quarter is refitted on all of them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import is_weekend
from stopclock.operators.distributions import group_distribution, histogram, median
from stopclock.operators.skew import choose_join_strategy
from stopclock.operators.visits import RUN_KEY, VISIT_KEY, aggregate_run_endpoints
from stopclock.sources.storage import materialize
from stopclock.sources.tables import distinct_values

Grouping = tuple[str, ...]

# Features of a run and of a visit that are known in advance, ordered from coarse to fine.
RUN_GROUPINGS = (("scheduled_hour",), ("route_id",), ("trip_id",))
VISIT_GROUPINGS = (
    *RUN_GROUPINGS[:2],
    ("route_id", "direction_id", "stop_id"),
    ("trip_id", "stop_sequence"),
)
PRIOR_WEIGHTS = (1, 4, 16, 64)


class ShrinkageHierarchy(NamedTuple):
    """Grouping levels from coarse to fine, and the pseudo-count given to the coarser estimate at each level."""

    rungs: Sequence[Grouping]
    prior_weight: float


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out dates, with their mean error and that of a naive baseline."""

    predictions: DataFrame
    ladder: ShrinkageHierarchy
    error: float | None
    baseline_error: float | None


def candidate_hierarchies(levels: Sequence[Grouping]) -> list[ShrinkageHierarchy]:
    """Return every combination of depth, optional weekend split and prior weight, most detailed first."""
    return [
        ShrinkageHierarchy([(*split, *level) for level in levels[:depth]], weight)
        for depth, split, weight in product(
            range(len(levels), 0, -1), [("weekend",), ()], PRIOR_WEIGHTS
        )
    ]


@dataclass(frozen=True)
class _ForecastTask:
    """The aggregation, loss function and initial estimate for a forecast.

    ``summarise`` aggregates each group's ``outcome`` into a sample size (``support``) and a central value (``typical``).
    """

    summarise: Callable[[DataFrame, list[str]], DataFrame]
    loss: Callable[[Column], Column]
    first_guess: Callable[[DataFrame], float]

    def estimates(
        self,
        training: DataFrame,
        rows: DataFrame,
        hierarchies: Sequence[ShrinkageHierarchy],
    ) -> DataFrame:
        """Fit on ``training`` and add an ``estimate<n>`` to ``rows`` per hierarchy. Shared levels are fitted once."""
        levels = list(
            dict.fromkeys(
                level for hierarchy in hierarchies for level in hierarchy.rungs
            )
        )
        keys = list(dict.fromkeys(key for level in levels for key in level))

        def mask_unused_key(key: str) -> Column:
            return F.when(
                F.col("rung").isin(
                    [n for n, level in enumerate(levels) if key in level]
                ),
                F.col(key),
            )

        exploded = training.withColumn(
            "rung", F.explode(F.lit(list(range(len(levels)))))
        )
        masked = exploded.withColumns({key: mask_unused_key(key) for key in keys})
        model = materialize(self.summarise(masked, ["rung", *keys]))
        strategy = choose_join_strategy(
            model, [key for key, dtype in model.dtypes if dtype == "string"]
        )

        initial_estimate = F.lit(self.first_guess(training))
        rows = rows.withColumns(
            {f"estimate{n}": initial_estimate for n in range(len(hierarchies))}
        )
        for level_index, level in enumerate(levels):
            group_stats = model.filter(F.col("rung") == level_index).select(
                *level, "support", "typical"
            )
            # Weekend and hour give only 48 distinct join keys, far too few for a shuffle join.
            hint = (
                "broadcast"
                if {"weekend", "scheduled_hour"}.issuperset(level)
                else strategy
            )
            updated_estimates = {
                f"estimate{n}": _shrink_estimate(
                    F.col(f"estimate{n}"), hierarchy.prior_weight
                )
                for n, hierarchy in enumerate(hierarchies)
                if level in hierarchy.rungs
            }
            rows = (
                rows.join(group_stats.hint(hint), list(level), "left")
                .withColumns(updated_estimates)
                .drop("support", "typical")
            )
        return rows

    def choose(
        self, training: DataFrame, hierarchies: Sequence[ShrinkageHierarchy]
    ) -> ShrinkageHierarchy:
        dates = distinct_values(training, "start_date")
        if len(dates) < 2 or len(hierarchies) < 2:
            return hierarchies[0]
        is_validation = F.col("start_date") >= dates[-math.ceil(len(dates) / 4)]
        validation = self.estimates(
            training.filter(~is_validation), training.filter(is_validation), hierarchies
        )
        errors = (
            F.avg(self.loss(F.col(f"estimate{n}") - F.col("outcome")))
            for n in range(len(hierarchies))
        )
        # Round the errors so that floating-point summation order cannot break a tie.
        return min(
            zip(validation.agg(*errors).first(), hierarchies),
            key=lambda candidate: float(f"{candidate[0]:.9g}"),
        )[1]

    def predict(
        self, rows: DataFrame, cutoff: str, hierarchies: Sequence[ShrinkageHierarchy]
    ) -> tuple[DataFrame, ShrinkageHierarchy]:
        """Return the rows on or after ``cutoff`` with their ``estimate``, and the selected hierarchy."""
        training = rows.filter(F.col("start_date") < cutoff)
        held_out = rows.filter(F.col("start_date") >= cutoff)
        hierarchy = self.choose(training, hierarchies)
        return (
            self.estimates(training, held_out, [hierarchy]).withColumnRenamed(
                "estimate0", "estimate"
            ),
            hierarchy,
        )


def _shrink_estimate(estimate: Column, prior_weight: float) -> Column:
    sample_size = F.zeroifnull("support")
    return (estimate * prior_weight + F.zeroifnull("typical") * sample_size) / (
        sample_size + prior_weight
    )


def _aggregate_medians(rows: DataFrame, groups: list[str]) -> DataFrame:
    return group_distribution(
        histogram(rows, groups, "outcome"), groups, "outcome"
    ).agg(F.sum("weight").alias("support"), median("outcome").alias("typical"))


def _aggregate_means(rows: DataFrame, groups: list[str]) -> DataFrame:
    return rows.groupBy(groups).agg(
        F.count("*").alias("support"), F.avg("outcome").alias("typical")
    )


def _base_rate(rows: DataFrame) -> float:
    return rows.agg(F.coalesce(F.avg("outcome"), F.lit(0.5))).first()[0]


def _evaluate_forecast(
    predictions: DataFrame,
    hierarchy: ShrinkageHierarchy,
    loss: Column,
    baseline_loss: Column,
) -> Forecast:
    materialized = materialize(predictions)
    return Forecast(
        materialized,
        hierarchy,
        *materialized.agg(F.avg(loss), F.avg(baseline_loss)).first(),
    )


def forecast_final_delays(
    scored_visits: DataFrame,
    cutoff: str,
    hierarchies: Sequence[ShrinkageHierarchy] = (),
) -> Forecast:
    """Forecast the final delay of each run on or after ``cutoff`` (YYYYMMDD), given its first visit.

    The model learns the median change in delay over a run, since medians minimize absolute error and are robust to
    outliers such as breakdowns. The baseline predicts that the final delay equals the first. Errors are in seconds.
    """
    endpoints = aggregate_run_endpoints(
        scored_visits, "delay_seconds", "route_id", "scheduled_hour", "service_date"
    )
    runs = materialize(
        endpoints.filter(F.col("visit_count") > 1).select(
            *RUN_KEY,
            "first.route_id",
            "first.scheduled_hour",
            is_weekend("first.service_date").alias("weekend"),
            F.col("first.delay_seconds").alias("first_delay_seconds"),
            F.col("last.delay_seconds").alias("final_delay_seconds"),
        )
    )
    first_delay = F.col("first_delay_seconds")
    final_delay = F.col("final_delay_seconds")
    runs = runs.withColumn("outcome", final_delay - first_delay)
    task = _ForecastTask(_aggregate_medians, F.abs, lambda _: 0.0)
    delay_changes, hierarchy = task.predict(
        runs, cutoff, hierarchies or candidate_hierarchies(RUN_GROUPINGS)
    )
    predicted_delay = (first_delay + F.col("estimate")).alias("predicted_delay_seconds")
    predictions = delay_changes.select(
        "start_date", "trip_id", first_delay, final_delay, predicted_delay
    )
    return _evaluate_forecast(
        predictions,
        hierarchy,
        F.abs(F.col("predicted_delay_seconds") - final_delay),
        F.abs(first_delay - final_delay),
    )


def forecast_on_time(
    scored_visits: DataFrame,
    cutoff: str,
    hierarchies: Sequence[ShrinkageHierarchy] = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> Forecast:
    """Forecast the probability that each visit on or after ``cutoff`` (YYYYMMDD) is on time.

    Only features known before the service day begins are used. The baseline always predicts the on-time rate of
    the training dates. Errors are squared (Brier scores).
    """
    visits = materialize(
        scored_visits.select(
            *VISIT_KEY,
            "route_id",
            "direction_id",
            "scheduled_hour",
            is_weekend("service_date").alias("weekend"),
            tolerance.on_time().alias("is_on_time"),
        )
    )
    outcome = F.col("is_on_time").cast("double")
    visits = visits.withColumn("outcome", outcome)
    task = _ForecastTask(_aggregate_means, lambda error: error**2, _base_rate)
    probabilities, hierarchy = task.predict(
        visits, cutoff, hierarchies or candidate_hierarchies(VISIT_GROUPINGS)
    )
    predictions = probabilities.select(
        "start_date",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "is_on_time",
        F.col("estimate").alias("probability"),
    )
    baseline_rate = _base_rate(visits.filter(F.col("start_date") < cutoff))
    return _evaluate_forecast(
        predictions,
        hierarchy,
        (F.col("probability") - outcome) ** 2,
        (baseline_rate - outcome) ** 2,
    )
