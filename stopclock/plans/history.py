"""Maintenance jobs for the prediction history: import, compaction, quarantine and latest-prediction upserts.

The history itself is append-only, and none of these jobs modifies its existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.parsing import parse_service_date
from stopclock.operators.quality import with_outcome
from stopclock.operators.skew import repartition_by_key_range
from stopclock.operators.visits import VISIT_KEY, latest_visits
from stopclock.plans.landing import read_accepted_rows, validate_landing_files
from stopclock.schemas import RECORD_SCHEMA, TRIP_UPDATES
from stopclock.session import run_jobs_concurrently, with_settings
from stopclock.sources.storage import Scratch, materialize
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import HISTORY, Warehouse

COMPACTED_HISTORY = TableSpec(
    "trip_updates_compacted",
    TRIP_UPDATES | {"copy_count": "bigint", "service_date": "date"},
    ("service_date",),
)
CLEAN_HISTORY = TableSpec("trip_updates_clean", TRIP_UPDATES)
QUARANTINED_HISTORY = TableSpec(
    "trip_updates_quarantine", TRIP_UPDATES | {"outcome": "string"}
)
LATEST_PREDICTIONS = TableSpec("latest_predictions", TRIP_UPDATES, ("start_date",))

# One open writer per load date saves a task from sorting its split. Past this limit it sorts only the remaining rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def import_history(
    trip_updates: DataFrame, warehouse: Warehouse, load_id: str = "imported"
) -> None:
    """Import externally collected predictions as a single load, preserving their ingestion times."""
    warehouse.table(HISTORY).append_load(
        with_settings(trip_updates, _UNSORTED_WRITE_CONF), load_id
    )


def compact_history(trip_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the history within and across loads, write it partitioned by service date and return the table.

    Each row keeps its earliest ingestion time and its ``copy_count``. The result is staged, and overwrites the
    existing table only if those counts reconcile with the input row count.
    """
    repartitioned_df = repartition_by_key_range(
        trip_updates, ["start_date", "trip_id", "feed_timestamp", "stop_id"]
    )
    deduplicated_df = repartitioned_df.groupBy(*RECORD_SCHEMA).agg(
        F.min("ingested_at").alias("ingested_at"), F.count("*").alias("copy_count")
    )
    table = warehouse.table(COMPACTED_HISTORY)
    with Scratch(warehouse.spark) as scratch:
        staged_df = scratch.keep(deduplicated_df)
        total_copies = staged_df.agg(F.zeroifnull(F.sum("copy_count"))).first()[0]
        input_count = trip_updates.count()
        if total_copies != input_count:
            raise RuntimeError(
                f"Compaction accounts for {total_copies} of {input_count} rows; nothing was published"
            )
        table.overwrite(
            staged_df.withColumn("service_date", parse_service_date("start_date"))
        )
    return table.read()


def quarantine_predictions(trip_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the history into clean and quarantine tables, and return row counts by ingestion date and outcome.

    Both tables are overwritten, so the job is idempotent.
    """
    classified_df = with_outcome(trip_updates)
    clean_table = warehouse.table(CLEAN_HISTORY)
    quarantine_table = warehouse.table(QUARANTINED_HISTORY)
    is_clean = F.col("outcome") == "clean"
    dfs_by_table = {
        clean_table: classified_df.filter(is_clean),
        quarantine_table: classified_df.filter(~is_clean),
    }
    run_jobs_concurrently(
        warehouse.spark,
        lambda table: table.overwrite(dfs_by_table[table]),
        dfs_by_table,
    )
    stored_df = (
        clean_table.read()
        .withColumn("outcome", F.lit("clean"))
        .unionByName(quarantine_table.read())
    )
    ingest_date = F.col("ingested_at").cast("date").alias("ingest_date")
    return stored_df.groupBy(ingest_date, "outcome").agg(
        F.count("*").alias("row_count")
    )


def merge_predictions(trip_updates: DataFrame, warehouse: Warehouse) -> list[str]:
    """Upsert history rows into the latest predictions table and return the affected service dates.

    The first call creates the table. Older predictions never overwrite newer ones, so late or duplicate rows are safe.
    """
    return warehouse.table(LATEST_PREDICTIONS).upsert(
        trip_updates, VISIT_KEY, latest_visits
    )


def merge_landing_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert valid landing files into the latest predictions table and return each file's validation result."""
    validation_results = materialize(validate_landing_files(files))
    merge_predictions(read_accepted_rows(files, validation_results), warehouse)
    return validation_results
