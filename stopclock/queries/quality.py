"""Data quality checks, delay model audits and feed collection health metrics."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import audits, collection, quality
from stopclock.plans.models import get_models_with_checks
from stopclock.queries._inputs import QueryInputs


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six declared checks on the staging models and report their failures."""
    return quality.quality_report(get_models_with_checks(QueryInputs(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that fail a not-null check."""
    return quality.find_null_failures(
        get_models_with_checks(QueryInputs(spark, folder))
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate stop and trip IDs."""
    return quality.find_uniqueness_failures(
        get_models_with_checks(QueryInputs(spark, folder))
    )


def check_malformed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw strings that fail to parse and become null in the models."""
    inputs = QueryInputs(spark, folder)
    return quality.find_malformed_values(
        inputs.stops, inputs.trips, inputs.stop_times, inputs.trip_updates
    )


def unmatched_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the predictions that match no scheduled stop time, with the reason."""
    inputs = QueryInputs(spark, folder)
    return audits.unmatched_predictions(inputs.trip_updates, inputs.stop_times)


def loop_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much join fan-out from loops and duplicate timetable rows inflates each route's metrics."""
    inputs = QueryInputs(spark, folder)
    return audits.loop_fanout(inputs.trip_updates, inputs.stop_times)


def timezone_skew_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the median delay with and without time zone conversion. Whole-hour offsets indicate a mismatch."""
    return audits.timezone_skew(QueryInputs(spark, folder).events)


def clock_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates and routes whose delays are distorted by a daylight saving time transition."""
    return audits.clock_changes(QueryInputs(spark, folder).events)


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which no data was loaded."""
    return collection.collection_gaps(QueryInputs(spark, folder).trip_updates)


def feed_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the age of predictions at ingestion, per day and route."""
    return collection.feed_staleness(QueryInputs(spark, folder).trip_updates)


def realtime_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the scheduled trips missing from the feed, per date and route."""
    inputs = QueryInputs(spark, folder)
    return collection.realtime_coverage(inputs.trip_updates, inputs.trips)


def approx_service_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visits and vehicles per day, and distinct vehicles over the trailing week."""
    return collection.service_volume(QueryInputs(spark, folder).trip_updates)


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the error of earlier predictions against the final prediction, by lead time."""
    return collection.prediction_accuracy(QueryInputs(spark, folder).trip_updates)
