"""Queries for snapshots, landing files, and the jobs that build and maintain the prediction history."""

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import feed
from stopclock.plans import history, landing
from stopclock.plans.cycle import run_cycle
from stopclock.plans.daily_mart import DailyMart, split_into_loads
from stopclock.plans.marts import read_marts
from stopclock.schemas import RECORD_SCHEMA
from stopclock.sources import jsonl
from stopclock.sources.feed_schema import decode_by_schema, entity_descriptors
from stopclock.sources.files import read_landing_files
from stopclock.sources.protobuf import decode_snapshots
from stopclock.sources.storage import Scratch, materialize
from stopclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_decoded_snapshots(
    spark: SparkSession, folder: str, key_col: str
) -> DataFrame:
    return decode_snapshots(
        Warehouse(spark, folder).read("feed_snapshots").select(key_col, "payload")
    )


def _copy_history_to_new_warehouse(source: Warehouse) -> Warehouse:
    target = Warehouse.scratch(source.spark)
    history.import_history(source.trip_updates, target)
    return target


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the entities of all parseable snapshots into nested rows, with null for missing fields."""
    return feed.entities(_read_decoded_snapshots(spark, folder, "snapshot_id"))


def feed_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten snapshots to one record per stop update, with its snapshot ID and position in the snapshot."""
    return feed.flatten(_read_decoded_snapshots(spark, folder, "snapshot_id"))


def feed_entities_by_schema(
    spark: SparkSession,
    folder: str,
    descriptor_file: str = "",
    root: str = "FeedMessage",
) -> DataFrame:
    """Decode trip statuses, vehicle reports and alerts using a local descriptor set file or the built-in set."""
    descriptors = (
        Path(descriptor_file).read_bytes() if descriptor_file else entity_descriptors()
    )
    snapshots = (
        Warehouse(spark, folder).read("feed_snapshots").select("snapshot_id", "payload")
    )
    decoded = materialize(decode_by_schema(snapshots, descriptors, root))
    corrupt_ids = decoded.filter("unreadable IS NOT NULL").select("snapshot_id")
    if corrupt_count := corrupt_ids.count():
        log.warning(
            "%d snapshots do not parse, such as %s",
            corrupt_count,
            [row[0] for row in corrupt_ids.take(10)],
        )
    return feed.entity_reports(decoded)


def feed_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each field is missing in each feed."""
    return feed.field_presence(_read_decoded_snapshots(spark, folder, "feed_id"))


def land_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land each snapshot as a JSON Lines batch and return its byte, entity and record counts."""
    return landing.land_feed(
        Warehouse(spark, folder).read("feed_snapshots"), Scratch(spark).path
    )


def jsonl_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land each snapshot and return the file name and full content of each batch."""
    landing_path = Scratch(spark).path
    landing.land_feed(Warehouse(spark, folder).read("feed_snapshots"), landing_path)
    return read_landing_files(spark, landing_path).select(
        "feed_id", "file_name", "content"
    )


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that a load would accept from the landing files, with their file IDs."""
    landing_files = Warehouse(spark, folder).read("landing_files")
    return landing.read_accepted_rows(landing_files).select("file_id", *RECORD_SCHEMA)


def landing_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line that would make a landing file fail to load, with the reason."""
    return jsonl.find_bad_lines(Warehouse(spark, folder).read("landing_files"))


def load_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files into a new history table and return it."""
    target = Warehouse.scratch(spark)
    landing.load_landing(Warehouse(spark, folder).read("landing_files"), target)
    return target.trip_updates


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landing files to a copy of the existing history and return all rows."""
    source = Warehouse(spark, folder)
    target = _copy_history_to_new_warehouse(source)
    landing.load_landing(source.read("landing_files"), target)
    return target.trip_updates


def ingest_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Land the snapshots, append them to a copy of the history, and return both rebuilt marts."""
    source = Warehouse(spark, folder)
    target = _copy_history_to_new_warehouse(source)
    run_cycle(source.read("feed_snapshots"), source.stop_times, target)
    return read_marts(target)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with duplicate loads and rows removed, as stored partitioned by service date."""
    return history.compact_history(
        Warehouse(spark, folder).trip_updates, Warehouse.scratch(spark)
    )


def quarantine_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history into valid and quarantined rows, and count both by load date and outcome."""
    return history.quarantine_predictions(
        Warehouse(spark, folder).trip_updates, Warehouse.scratch(spark)
    )


def merge_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest prediction per visit from the history, upsert the landing files, and return the table."""
    source = Warehouse(spark, folder)
    target = Warehouse.scratch(spark)
    history.merge_predictions(source.trip_updates_to_shuffle, target)
    history.merge_landing_files(source.read("landing_files"), target)
    return target.table(history.LATEST_PREDICTIONS).read()


def incremental_daily_mart(
    spark: SparkSession, folder: str, loads: int = 3
) -> DataFrame:
    """Build the mart per service date and route from the history in incremental loads, and return it."""
    source = Warehouse(spark, folder)
    mart = DailyMart(Warehouse.scratch(spark), source.stop_times)
    for load_id, batch_df in split_into_loads(source.trip_updates, loads):
        mart.apply(load_id, batch_df)
    return mart.read()
