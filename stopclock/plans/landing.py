"""Live feed ingestion: land snapshots as JSON Lines files, then load those files into the history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.times import format_utc_timestamp
from stopclock.operators.feed import record
from stopclock.operators.skew import filter_files_by_id
from stopclock.session import with_settings
from stopclock.sources import jsonl
from stopclock.sources.protobuf import decode_snapshots
from stopclock.sources.storage import Scratch, materialize
from stopclock.sources.tables import TableSpec, new_load_id
from stopclock.sources.warehouse import HISTORY, Warehouse

log = logging.getLogger(__name__)

_ROWS_PER_FILE = 2_000_000
# Each row is a whole snapshot, and by default Spark sends a Python worker thousands of rows per Arrow batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_FILE_KEY = ["feed_id", "file_name", "content_hash"]

LANDING_REPORT_SCHEMA = {
    "snapshot_id": "bigint",
    "feed_id": "bigint",
    "batch_name": "string",
    "payload_bytes": "bigint",
    "landed": "boolean",
    "entity_count": "bigint",
    "record_count": "bigint",
}
# The validation result for every file of every load, with a content hash used to detect retries.
LOAD_LOG = TableSpec.by_load(
    "load_log",
    {
        "file_id": "bigint",
        "feed_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
    }
    | {
        "content_hash": "bigint",
        "loaded": "boolean",
        "row_count": "bigint",
        "bad_line": "bigint",
        "reason": "string",
    },
)


def landing_plan(snapshots: DataFrame, landing_folder: str) -> DataFrame:
    """Return a lazy report with ``LANDING_REPORT_SCHEMA``. Evaluating it writes the landing files as a side effect."""
    decoded_df = decode_snapshots(
        snapshots.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    )
    batch_name = F.concat(F.lit("trip_updates_"), format_utc_timestamp("fetched_at"))
    batches = decoded_df.select(
        F.format_string(
            "feed_id=%d/%s.%d.jsonl", "feed_id", batch_name, "snapshot_id"
        ).alias("file_path"),
        F.struct(
            "snapshot_id",
            "feed_id",
            batch_name.alias("batch_name"),
            "payload_bytes",
            F.col("feed").isNotNull().alias("landed"),
            F.array_size("feed.entities").cast("bigint").alias("entity_count"),
        ).alias("tag"),
        "feed.entities",
    )
    json_lines = F.transform(
        "entity.stop_updates",
        lambda update: jsonl.to_json_line(record(F.col("entity"), update)),
    )
    entity_chunks = batches.withColumn(
        "entity", F.explode_outer("entities")
    ).withColumn("text", F.when(F.col("tag.landed"), F.concat_ws("", json_lines)))
    report = jsonl.write_batches(entity_chunks, landing_folder).select(
        "tag.*", F.col("line_count").alias("record_count")
    )
    return with_settings(report, _SMALL_ARROW_BATCH_CONF)


def land_feed(snapshots: DataFrame, landing_folder: str) -> DataFrame:
    """Write one JSON Lines batch per readable snapshot and return a ``LANDING_REPORT_SCHEMA`` row for every snapshot.

    Batches are written to ``feed_id=<feed>/trip_updates_<UTC fetch time>.<snapshot id>.jsonl``. An unreadable
    snapshot produces no file and does not block the others. No shuffle is required.
    """
    report = Scratch(snapshots.sparkSession).keep(
        landing_plan(snapshots, landing_folder)
    )
    if unreadable_count := report.filter(~F.col("landed")).count():
        log.warning("%d unreadable snapshots landed nothing", unreadable_count)
    return report


def validate_landing_files(files: DataFrame) -> DataFrame:
    """Validate each landing file, returning its ``loaded`` flag, row count and any rejection reason."""
    is_valid = F.col("reason").isNull()
    return jsonl.validate_files(files).select(
        *files.drop("content").columns,
        is_valid.alias("loaded"),
        F.when(is_valid, F.col("line_count")).otherwise(0).alias("row_count"),
        "bad_line",
        "reason",
    )


def parse_history_rows(valid_files: DataFrame) -> DataFrame:
    """Parse already validated files into history rows, using the landing time as the ingestion time."""
    return jsonl.read_records(valid_files).withColumnRenamed("landed_at", "ingested_at")


def read_accepted_rows(
    files: DataFrame, validation_results: DataFrame | None = None
) -> DataFrame:
    """Return history rows from the valid files. Files are validated inline unless ``validation_results`` is given."""
    if validation_results is None:
        return parse_history_rows(files.filter(jsonl.is_valid_file()))
    return parse_history_rows(
        filter_files_by_id(
            files, validation_results.filter(~F.col("loaded")), "file_id", "anti"
        )
    )


def _log_validation_results(
    validation_results: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Record a load's validation results and return the stored rows. A retried load must have the same files."""
    load_log = warehouse.table(LOAD_LOG)
    if load_log.has_load(load_id):
        logged_files, current_files = (
            df.select(_FILE_KEY)
            for df in (load_log.read_load(load_id), validation_results)
        )
        has_conflict = (
            not logged_files.exceptAll(current_files)
            .union(current_files.exceptAll(logged_files))
            .isEmpty()
        )
    elif not (has_conflict := warehouse.table(HISTORY).has_load(load_id)):
        load_log.append_load(validation_results, load_id)
    if has_conflict:
        raise ValueError(f"The load id {load_id} was used for other files")
    return load_log.read_load(load_id)


def load_landing(
    files: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append landing files to the history, all-or-nothing per file, and return each file's validation result.

    The history table is created if it does not exist. Rows are not deduplicated, so a file loaded twice counts twice,
    but retrying with the same ``load_id`` is idempotent. Reusing that ID for different files is an error.
    ``loaded_at`` (UTC) overrides the files' landing times. With ``strict``, any invalid file fails the load before
    anything is appended.
    """
    load_id = load_id or new_load_id()
    validation_results = materialize(
        validate_landing_files(files.withColumn("content_hash", F.xxhash64("content")))
    )
    rejection = F.when(~F.col("loaded"), F.struct("file_name", "bad_line", "reason"))
    row_count, rejected_count, first_rejection = validation_results.agg(
        F.sum("row_count"), F.count(rejection), F.min(rejection)
    ).first()
    if rejected_count:
        error_message = f"Line {first_rejection.bad_line} of {first_rejection.file_name} cannot be loaded: {first_rejection.reason}"
        if strict:
            raise ValueError(error_message)
        log.warning("%d files are rejected. %s", rejected_count, error_message)
    report = _log_validation_results(validation_results, warehouse, load_id)

    # Coalesce so that many small landing files do not produce as many small files in the history.
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        (row_count or 0) // _ROWS_PER_FILE,
    )
    accepted_df = read_accepted_rows(files, validation_results).coalesce(num_partitions)
    if loaded_at:
        accepted_df = accepted_df.withColumn(
            "ingested_at", F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
        )
    warehouse.table(HISTORY).append_load(accepted_df, load_id)
    return report.drop("content_hash", "load_id")
