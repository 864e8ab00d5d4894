"""Queries for timetable archive ingestion, timetable refresh and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.times import to_seconds
from stopclock.operators import editions, timetable
from stopclock.plans import schedule
from stopclock.plans.marts import ROUTE_MART
from stopclock.plans.trip_versions import merge_archives, read_versions
from stopclock.schemas import STOP_TIMES, STOPS
from stopclock.sources.archives import inspect_archives
from stopclock.sources.storage import Scratch
from stopclock.sources.warehouse import Warehouse


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read("schedule_archives")


def schedule_zip_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three timetable files from every complete archive and return the manifest of all archives."""
    manifest = schedule.extract_archives(
        _read_archives(spark, folder), Scratch(spark).path
    )
    return manifest.select(
        "archive_id", "member_name", "operator_id", "status", "size_bytes", "sha256"
    )


def schedule_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stops of every timetable edition, with all GTFS fields as strings."""
    return editions.read_all_editions(_read_archives(spark, folder), "stops").select(
        "archive_id", *STOPS
    )


def schedule_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: the columns that each archive adds, removes or reorders."""
    return editions.detect_header_drift(inspect_archives(_read_archives(spark, folder)))


def refresh_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Load each operator's latest complete archive and return counts of the stored records and values."""
    return schedule.refresh_schedule(
        _read_archives(spark, folder), Warehouse.scratch(spark)
    )


def schedule_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Load each operator's latest complete archive and return the stored stop times with uppercase column names."""
    target = Warehouse.scratch(spark)
    schedule.refresh_schedule(_read_archives(spark, folder), target)
    return schedule.read_timetable(
        target, "stop_times", [name.upper() for name in STOP_TIMES]
    )


def refresh_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest timetable and return the route mart recomputed against it over the full history."""
    target = Warehouse.scratch(spark)
    schedule.refresh_and_rescore(
        _read_archives(spark, folder), Warehouse(spark, folder).trip_updates, target
    )
    return target.table(ROUTE_MART).read()


def schedule_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that a refresh would add, remove or reschedule."""
    latest_df = editions.read_latest_editions(
        _read_archives(spark, folder), "stop_times", timetable.STOP_TIME_COLUMNS
    )
    return timetable.find_changed_trips(Warehouse(spark, folder).stop_times, latest_df)


def trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip version history from the earlier archives, merge in the later ones, and return it."""
    archives = _read_archives(spark, folder)
    target = Warehouse.scratch(spark)
    fetch_time = to_seconds("fetched_at")
    median_fetch_time = archives.agg(F.percentile_approx(fetch_time, 0.5)).first()[0]
    merge_archives(archives.filter(fetch_time <= median_fetch_time), target)
    merge_archives(archives.filter(fetch_time > median_fetch_time), target)
    return read_versions(target)


def on_time_by_schedule_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-time performance per date and route against the timetable in effect at the time."""
    return editions.on_time_by_schedule_in_force(
        Warehouse(spark, folder).trip_updates, _read_archives(spark, folder)
    )


def schedule_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown trips and stops, duplicate sequence numbers and decreasing stop times in the timetable."""
    source = Warehouse(spark, folder)
    return timetable.find_integrity_issues(
        source.stop_times, source.trips, source.stops
    )


def interpolate_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return all scheduled stop times, interpolating missing times between timepoints."""
    return timetable.interpolate_calls(Warehouse(spark, folder).stop_times)


def match_extra_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Match each trip missing from the timetable to the scheduled trip it most likely replaces."""
    source = Warehouse(spark, folder)
    return timetable.match_extra_trips(
        source.trip_updates, source.stop_times, source.trips
    )
