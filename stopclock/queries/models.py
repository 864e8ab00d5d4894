"""Queries for the staging models, the delay model and the two marts."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.operators import marts, performance, staging
from stopclock.plans.history import import_history
from stopclock.plans.landing import land_feed, load_landing
from stopclock.plans.models import publish_models
from stopclock.plans.schedule import refresh_schedule
from stopclock.queries._inputs import QueryInputs
from stopclock.schemas import TIMETABLE_SCHEMAS
from stopclock.sources.files import read_landing_files
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import Warehouse


def stg_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return stops with their coordinates cast to numbers."""
    return staging.stage_stops(QueryInputs(spark, folder).stops)


def stg_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips with their direction cast to a number."""
    return staging.stage_trips(QueryInputs(spark, folder).trips)


def stg_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return scheduled stop times parsed into hour, minute and second."""
    return staging.stage_stop_times(QueryInputs(spark, folder).stop_times)


def stg_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions with their epoch times converted to local timestamps."""
    return staging.stage_trip_updates(QueryInputs(spark, folder).trip_updates)


def schedule_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each prediction to its parsed scheduled stop times, for debugging unexpected delays."""
    predictions = staging.stage_trip_updates(
        QueryInputs(spark, folder).trip_updates_to_shuffle
    )
    return performance.match_schedule(predictions, stg_stop_times(spark, folder))


def trip_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scheduled time, predicted time and delay of each matched prediction, for arrival and departure."""
    inputs = QueryInputs(spark, folder)
    return performance.trip_performance(
        inputs.trip_updates_to_shuffle, inputs.stop_times
    )


def on_time_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the marts aggregate, each with an on-time flag."""
    return performance.flag_on_time(
        performance.filter_measurable_arrivals(trip_performance(spark, folder))
    )


def on_time_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the on-time rate and the mean and median arrival delay per route, worst route first."""
    return marts.build_route_mart(QueryInputs(spark, folder).events)


def on_time_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the on-time rate and the mean and median arrival delay per scheduled hour of the day."""
    return marts.by_hour(QueryInputs(spark, folder).events)


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven models as views and query each by name for its row count."""
    view_names = publish_models(QueryInputs(spark, folder))
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS model_name, count(*) AS row_count FROM {name}"
            for name in view_names
        )
    )


def _summarize_models(
    spark: SparkSession, view_names: list[str], stage: str
) -> DataFrame:
    def summarize_model(name: str) -> DataFrame:
        model = spark.table(name)
        sums = (
            (
                F.zeroifnull(F.sum(column))
                if column in model.columns
                else F.lit(None).cast("bigint")
            ).alias(column)
            for column in ("total_stop_events", "on_time_count")
        )
        labels = F.lit(stage).alias("stage"), F.lit(name.rpartition(".")[2]).alias(
            "model_name"
        )
        return model.agg(*labels, F.count("*").alias("row_count"), *sums)

    return reduce(DataFrame.union, map(summarize_model, view_names))


def lasting_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish persistent views over a copy of the raw tables and query them from a second session.

    That session summarizes each model after publishing, after the snapshots are loaded, and after a schedule refresh.
    """
    source = QueryInputs(spark, folder)
    target = Warehouse.scratch(spark)
    reader_session = spark.newSession()
    import_history(source.trip_updates, target)
    for name, columns in TIMETABLE_SCHEMAS.items():
        target.table(TableSpec(name, columns)).overwrite(source.read(name))
    database = f"models_{uuid.uuid4().hex}"
    landing_dir = target.root / "landing"
    summary_dir = target.root / "observations"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{target.root.qualified}/catalog'")
    try:
        view_names = publish_models(target, database)
        _summarize_models(reader_session, view_names, "published").write.parquet(
            summary_dir.path
        )

        landing_dir.make_folder()
        land_feed(source.read("feed_snapshots"), landing_dir.path)
        load_landing(read_landing_files(spark, landing_dir.path), target)
        _summarize_models(reader_session, view_names, "loaded").write.parquet(
            summary_dir.path, mode="append"
        )

        refresh_schedule(source.read("schedule_archives"), target)
        _summarize_models(reader_session, view_names, "refreshed").write.parquet(
            summary_dir.path, mode="append"
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.read.parquet(summary_dir.path)
