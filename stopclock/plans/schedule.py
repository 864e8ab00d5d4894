"""Load the timetable: three all-string tables that hold each operator's latest complete archive."""

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators.editions import list_editions, get_latest_editions
from stopclock.operators.events import arrival_events
from stopclock.operators.marts import combined_mart_histogram
from stopclock.operators.skew import filter_files_by_id
from stopclock.plans.marts import publish_marts
from stopclock.schemas import quoted
from stopclock.sources.archives import (
    MEMBER_METADATA_SCHEMA,
    MEMBER_FILE_NAMES,
    column_name,
    inspect_archives,
    read_member,
)
from stopclock.sources.storage import Scratch, materialize
from stopclock.sources.tables import Table, TableSpec, distinct_values, new_load_id
from stopclock.sources.timetable import LINEAGE_SCHEMA
from stopclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ARCHIVE_METADATA_SCHEMA = {
    "archive_id": "bigint",
    "operator_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
# Metadata for every inspected archive, including corrupt and incomplete ones.
ARCHIVE_LOG = TableSpec.by_load(
    "archive_log", _ARCHIVE_METADATA_SCHEMA | MEMBER_METADATA_SCHEMA
)

# Approximate maximum CSV size per bucket. The bucket count doubles as the timetable grows to stay under it.
BYTES_PER_BUCKET = 256 << 20


def _bucket_count(manifest: DataFrame) -> int:
    total_bytes = manifest.agg(F.sum("size_bytes")).first()[0] or 0
    return 1 << math.ceil(math.log2(max(1, total_bytes / BYTES_PER_BUCKET)))


def _bucket_id(operator: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(operator), F.lit(num_buckets))


def _get_or_create_manifest(
    archives: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Return the manifest for ``archives``, first inspecting and logging any that are not in the archive log."""
    archive_log = warehouse.table(ARCHIVE_LOG)
    archive_keys = archives.select(*_ARCHIVE_METADATA_SCHEMA)
    if archive_log.exists():
        archives = filter_files_by_id(
            archives,
            archive_keys.join(
                archive_log.read(), list(_ARCHIVE_METADATA_SCHEMA), "left_anti"
            ),
            "archive_id",
        )
    archive_log.append_load(inspect_archives(archives), load_id)
    if invalid_count := archive_log.read_load(load_id).filter(
        ~F.col("complete")
    ).count() // len(MEMBER_FILE_NAMES):
        log.warning(
            "%d damaged or incomplete archives, see %s",
            invalid_count,
            archive_log.location.path,
        )
    return archive_log.read().join(
        archive_keys, list(_ARCHIVE_METADATA_SCHEMA), "left_semi"
    )


def _filter_latest_editions(manifest: DataFrame) -> DataFrame:
    return manifest.join(get_latest_editions(manifest), "archive_id", "left_semi")


def _header_columns(manifest: DataFrame) -> dict[str, list[str]]:
    """Return the union of header columns in the manifest's files for each table, ordered by earliest position."""
    header_fields = manifest.select(
        "member_name", "header", F.posexplode("header").alias("position", "name")
    )
    occurrence_count = F.array_size(
        F.filter("header", lambda name: name == F.col("name"))
    )
    column_stats = (
        header_fields.groupBy("member_name", "name")
        .agg(F.min("position").alias("position"), F.max(occurrence_count))
        .collect()
    )
    return {
        table: [
            column_name(name, occurrence + 1)
            for member_name, name, _, occurrences in sorted(
                column_stats, key=lambda row: (row.position, row.name)
            )
            for occurrence in range(occurrences)
            if member_name == member
        ]
        for table, member in MEMBER_FILE_NAMES.items()
    }


def _read_table_rows(
    archives: DataFrame, name: str, columns: Sequence[str], num_buckets: int
) -> DataFrame:
    payloads = archives.select(
        F.col("operator_id").alias("source_operator_id"),
        F.col("archive_id").alias("source_archive_id"),
        _bucket_id("operator_id", num_buckets).alias("source_bucket"),
        "payload",
    )
    return read_member(payloads, name, columns)


def _count_loaded_records(manifest: DataFrame, table: Table) -> DataFrame:
    """Count the rows and non-null values stored in ``table`` for each archive in the manifest."""
    non_null_counts = [
        F.count(quoted(name))
        for name in table.spec.columns
        if name not in LINEAGE_SCHEMA
    ]
    counts = (
        table.read()
        .groupBy(F.col("source_archive_id").alias("archive_id"))
        .agg(
            F.count("*").alias("rows"),
            sum(non_null_counts, F.lit(0).cast("bigint")).alias("fields"),
        )
    )
    return (
        list_editions(manifest, table.spec.name)
        .join(counts, "archive_id", "left")
        .select(
            "operator_id",
            F.lit(table.spec.name).alias("table_name"),
            "archive_id",
            F.zeroifnull("rows").alias("row_count"),
            F.zeroifnull("fields").alias("value_count"),
        )
    )


def extract_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Extract the three members of each complete archive to ``<folder>/<archive_id>/`` and return the manifest."""
    return materialize(inspect_archives(archives, extract_to=folder))


def refresh_schedule(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``stops``, ``trips`` and ``stop_times`` with each operator's latest complete archive.

    ``archives`` should include all retained downloads, so that a corrupt archive can fall back to an older one.
    Each is validated once, before any write, and the tables are left unchanged if none is complete. The update is
    atomic: a failure leaves all three tables at either the old or the new edition. Returns the stored row and
    non-null value counts per operator and table.
    """
    timetable = warehouse.timetable
    timetable.finish()
    latest_manifest = materialize(
        _filter_latest_editions(
            _get_or_create_manifest(archives, warehouse, new_load_id())
        )
    )
    columns = _header_columns(latest_manifest)
    tables = [timetable.table(name, columns[name]) for name in MEMBER_FILE_NAMES]
    if latest_manifest.isEmpty():
        for table in tables:
            table.create()
    else:
        with Scratch(warehouse.spark) as scratch:
            latest_archives = scratch.keep(
                filter_files_by_id(archives, latest_manifest, "archive_id")
            )
            num_buckets = _bucket_count(latest_manifest)
            timetable.publish(
                {
                    name: _read_table_rows(
                        latest_archives, name, columns[name], num_buckets
                    )
                    for name in MEMBER_FILE_NAMES
                },
                num_buckets,
            )
    return reduce(
        DataFrame.unionByName,
        (_count_loaded_records(latest_manifest, table) for table in tables),
    )


def apply_archives(archives: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Replace the rows of each operator for which ``archives`` contains a newer edition than any seen so far.

    Other operators' rows are preserved, and unaffected buckets are only rewritten when the bucket count changes.
    The operation is idempotent and independent of the order in which archives arrive.
    """
    timetable = warehouse.timetable
    timetable.finish()
    batch_manifest = _get_or_create_manifest(archives, warehouse, load_id)
    with Scratch(warehouse.spark) as scratch:
        latest_manifest = scratch.keep(
            _filter_latest_editions(warehouse.table(ARCHIVE_LOG).read())
        )
        latest_archives = scratch.keep(
            filter_files_by_id(
                archives,
                list_editions(latest_manifest).join(
                    batch_manifest, "archive_id", "left_semi"
                ),
                "archive_id",
            )
        )
        num_buckets = _bucket_count(latest_manifest)
        changed_buckets = distinct_values(
            latest_archives.select(
                _bucket_id("operator_id", num_buckets).alias("bucket")
            ),
            "bucket",
        )
        if not changed_buckets:
            return
        changed_buckets = (
            changed_buckets if num_buckets == timetable.note().buckets else None
        )
        columns = _header_columns(latest_manifest)
        updated_operators = latest_archives.select(
            F.col("operator_id").alias("source_operator_id")
        )

        def build_updated_rows(name: str) -> DataFrame:
            table = timetable.table(name, columns[name])
            existing_rows = (
                table.read_partitions(changed_buckets)
                if changed_buckets
                else table.read()
            )
            retained_rows = filter_files_by_id(
                existing_rows, updated_operators, "source_operator_id", "anti"
            )
            retained_rows = retained_rows.withColumn(
                "source_bucket", _bucket_id("source_operator_id", num_buckets)
            )
            return retained_rows.unionByName(
                _read_table_rows(latest_archives, name, columns[name], num_buckets)
            )

        timetable.publish(
            {name: build_updated_rows(name) for name in MEMBER_FILE_NAMES},
            num_buckets,
            changed_buckets,
        )


def read_timetable(
    warehouse: Warehouse, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a timetable table, preceded by each row's source operator and archive IDs."""
    return warehouse.timetable.read(name, columns).select(
        F.col("source_operator_id").alias("operator_id"),
        F.col("source_archive_id").alias("archive_id"),
        *map(quoted, columns),
    )


def refresh_and_rescore(
    archives: DataFrame,
    trip_updates: DataFrame,
    warehouse: Warehouse,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run the daily job: load the latest timetable, then rebuild both marts against it from the full history.

    The history is not modified. Trips that are no longer scheduled are dropped from the marts for all dates.
    """
    counts = refresh_schedule(archives, warehouse)
    events = arrival_events(trip_updates, warehouse.stop_times, zone)
    publish_marts(combined_mart_histogram(events), warehouse, tolerance)
    return counts
