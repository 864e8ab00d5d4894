"""Queries for statistical models and forecasts of punctuality."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import forecasts, route_statistics
from stopclock.queries._inputs import QueryInputs

log = logging.getLogger(__name__)

_DEFAULT_HOLDOUT_START_DATE = "20261101"


def route_hour_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate route and hour effects on punctuality, each controlling for the other."""
    return route_statistics.route_hour_effects(QueryInputs(spark, folder).events)


def route_rank_stability(
    spark: SparkSession, folder: str, replicates: int = 200
) -> DataFrame:
    """Estimate the range of each route's worst-first rank by bootstrapping whole trips."""
    return route_statistics.rank_stability(
        QueryInputs(spark, folder).events, replicates
    )


def route_reliability_clusters(
    spark: SparkSession, folder: str, k: int = 4
) -> DataFrame:
    """Cluster routes by their arrival delay distributions."""
    return route_statistics.reliability_clusters(QueryInputs(spark, folder).events, k)


def final_delay_forecast(
    spark: SparkSession, folder: str, cutoff: str = _DEFAULT_HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the final delay of each trip on or after ``cutoff``, training on earlier dates."""
    forecast = forecasts.forecast_final_delays(
        QueryInputs(spark, folder).scored_visits, cutoff
    )
    log.info(
        "Mean absolute error %s s; by the first delay alone %s s",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.predictions


def on_time_probability(
    spark: SparkSession, folder: str, cutoff: str = _DEFAULT_HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the on-time probability of each visit on or after ``cutoff``, training on earlier dates."""
    forecast = forecasts.forecast_on_time(
        QueryInputs(spark, folder).scored_visits, cutoff
    )
    log.info(
        "Mean squared error %s; by the overall share alone %s",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.predictions
