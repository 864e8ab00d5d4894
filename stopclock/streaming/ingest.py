"""Streaming ingestion of snapshots, landing files and timetable archives into the raw tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopclock.operators.feed import flatten
from stopclock.operators.skew import broadcast_if_small, filter_files_by_id
from stopclock.plans.landing import validate_landing_files, parse_history_rows
from stopclock.plans.schedule import apply_archives
from stopclock.schemas import FEED_SNAPSHOTS, LANDING_FILES, TRIP_UPDATES
from stopclock.sources.files import (
    LISTING_SCHEMA,
    list_files,
    read_listed_landing_files,
)
from stopclock.sources.protobuf import decode_snapshots
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import HISTORY, Warehouse, spread
from stopclock.streaming.runner import (
    POLL_INTERVAL,
    batch_load_id,
    start_foreach_batch,
    create_poll_stream,
)

log = logging.getLogger(__name__)

UNREADABLE_SNAPSHOTS = TableSpec.by_load("unreadable_snapshots", FEED_SNAPSHOTS)

_FILE_KEY_SCHEMA = {"feed_id": "bigint", "file_name": "string", "sha256": "string"}
_VALIDATION_RESULT_SCHEMA = {
    "file_id": "bigint",
    "loaded": "boolean",
    "row_count": "bigint",
    "bad_line": "bigint",
    "reason": "string",
}
LANDING_LOG = TableSpec.by_load(
    "landing_log", _FILE_KEY_SCHEMA | _VALIDATION_RESULT_SCHEMA
)
REJECTED_FILES = TableSpec.by_load(
    "rejected_landing_files", LANDING_FILES | {"bad_line": "bigint", "reason": "string"}
)
# The history table as written by the landing stream, with lineage columns identifying each row's source file.
HISTORY_WITH_LINEAGE = TableSpec.by_load(
    HISTORY.name,
    {"feed_id": "bigint", "file_name": "string"} | TRIP_UPDATES,
    **HISTORY.subfolders,
)
# Every observed version of each file in the watched landing directory.
DELIVERY_LOG = TableSpec.by_load("landing_deliveries", LISTING_SCHEMA)


def start_snapshot_ingest(
    snapshots: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append each snapshot to the history exactly once, using its fetch time as the ingestion time.

    Unreadable snapshots are quarantined with their payload and do not fail the stream.
    """
    stream_name = "snapshots"
    history = warehouse.table(HISTORY)
    quarantine = warehouse.table(UNREADABLE_SNAPSHOTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_snapshots(spread(batch_df), keep_unreadable=True).persist()
        load_id = batch_load_id(stream_name, batch_id)
        try:
            history.append_load(
                flatten(decoded_df).withColumnRenamed("fetched_at", "ingested_at"),
                load_id,
            )
            quarantine.append_load(
                decoded_df.withColumnRenamed("unreadable", "payload").dropna(
                    subset="payload"
                ),
                load_id,
            )
        finally:
            decoded_df.unpersist()
        if unreadable_count := quarantine.read_load(load_id).count():
            log.warning(
                "%s: %d unreadable snapshots, see %s",
                load_id,
                unreadable_count,
                quarantine.location.path,
            )

    return start_foreach_batch(
        snapshots, warehouse, stream_name, poll_interval, process_batch
    )


def _load_files_idempotently(
    files: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    landing_log = warehouse.table(LANDING_LOG)
    new_files_df = (
        validate_landing_files(files.withColumn("sha256", F.sha2("content", 256)))
        .groupBy(*_FILE_KEY_SCHEMA)
        .agg(F.min(F.struct(*_VALIDATION_RESULT_SCHEMA)).alias("verdict"))
        .join(
            landing_log.read().filter(F.col("load_id") != load_id),
            list(_FILE_KEY_SCHEMA),
            "left_anti",
        )
    )
    landing_log.append_load(
        new_files_df.select(*_FILE_KEY_SCHEMA, "verdict.*"), load_id
    )
    validation_df = landing_log.read_load(load_id)
    warehouse.table(HISTORY_WITH_LINEAGE).append_load(
        parse_history_rows(
            filter_files_by_id(files, validation_df.filter("loaded"), "file_id")
        ),
        load_id,
    )
    rejected_df = validation_df.filter(~F.col("loaded")).select(
        "file_id", "bad_line", "reason"
    )
    warehouse.table(REJECTED_FILES).append_load(
        files.join(broadcast_if_small(rejected_df), "file_id"), load_id
    )


def start_landing_load(
    files: DataFrame, warehouse: Warehouse, poll_interval: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Load each valid landing file exactly once, regardless of duplicate or late deliveries.

    Files are deduplicated by feed, file name and content hash, which avoids grouping by the full content.
    An invalid file is quarantined in full, along with its first bad line.
    """
    stream_name = "landing"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_files_idempotently(
            spread(batch_df), warehouse, batch_load_id(stream_name, batch_id)
        )

    return start_foreach_batch(
        files, warehouse, stream_name, poll_interval, process_batch
    )


def watch_landing_folder(
    landing_dir: str, warehouse: Warehouse, poll_interval: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Like ``start_landing_load``, but for a directory whose files may be overwritten in place.

    Spark's file source reads each path only once, so each poll lists the directory and reads the files with
    a new combination of name, modification time and length.
    """
    stream_name = "landing_folder"
    delivery_log = warehouse.table(DELIVERY_LOG)

    def poll(_: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(stream_name, batch_id)
        listing_df = list_files(warehouse.spark, landing_dir, ".jsonl")
        delivery_log.append_load(
            listing_df.join(delivery_log.read(), list(LISTING_SCHEMA), "left_anti"),
            load_id,
        )
        with Scratch(warehouse.spark) as scratch:
            _load_files_idempotently(
                scratch.keep(
                    read_listed_landing_files(
                        delivery_log.read_load(load_id), landing_dir
                    )
                ),
                warehouse,
                load_id,
            )

    return start_foreach_batch(
        create_poll_stream(warehouse.spark), warehouse, stream_name, poll_interval, poll
    )


def start_schedule_refresh(
    archives: DataFrame, warehouse: Warehouse, poll_interval: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Refresh the three timetable tables from each operator's latest complete archive, regardless of arrival order."""
    stream_name = "archives"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_archives(
            spread(batch_df), warehouse, batch_load_id(stream_name, batch_id)
        )

    return start_foreach_batch(
        archives, warehouse, stream_name, poll_interval, process_batch
    )
