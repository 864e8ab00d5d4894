"""The warehouse: a directory that stores each table as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock import schemas
from stopclock.session import read_with_split_size
from stopclock.sources.storage import Location, Scratch
from stopclock.sources.tables import Table, TableSpec
from stopclock.sources.timetable import LINEAGE_SCHEMA, StoredTimetable

HISTORY = TableSpec.by_load(
    "trip_updates", schemas.TRIP_UPDATES, ingest_date="CAST(ingested_at AS DATE)"
)

# By default, a file stream ignores files a week older than the newest it has seen. Late files must still be processed.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

# About two million predictions, which expand to roughly 20 times this size in memory.
SMALL_SPLIT_BYTES = 16 << 20


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame of whole-file payloads across all cores.

    These rows are far more expensive to process than their size suggests. The shuffle is skipped if the scan
    already has enough partitions.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() * 2 > parallelism:
        return files_df
    return files_df.repartition(parallelism, files_df.columns[0])


class Warehouse:
    """Provides access to the raw input tables and the tables that jobs maintain."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self.timetable = StoredTimetable(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse on shared storage that is deleted when the application ends."""
        return cls(spark, Scratch(spark).path)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its documented schema. Raises if the table does not exist."""
        if name in schemas.TIMETABLE_SCHEMAS and self.timetable.note().staged:
            return self.timetable.read(
                name, list(schemas.TIMETABLE_SCHEMAS[name])
            ).drop(*LINEAGE_SCHEMA)
        reader = self.spark.read.schema(schemas.to_ddl(schemas.RAW_TABLES[name]))
        df = reader.option("recursiveFileLookup", "true").parquet(
            f"{self.root.path}/{name}.parquet"
        )
        return spread(df) if name in schemas.INGESTION_SCHEMAS else df

    def history_until(self, end_date: date) -> DataFrame:
        """Read the predictions ingested on or before ``end_date`` (UTC), pruning later partitions."""
        history_dir = self.table(HISTORY).location
        if history_dir.holds("load_id=*") and not history_dir.holds(
            "{*.parquet,*/*.parquet}"
        ):
            df = self.spark.read.schema(
                schemas.to_ddl(HISTORY.columns | {"ingest_date": "date"})
            ).parquet(history_dir.path)
        else:
            df = self.trip_updates.withColumn(
                "ingest_date", F.expr(HISTORY.subfolders["ingest_date"])
            )
        return df.filter(F.col("ingest_date") <= end_date).select(*schemas.TRIP_UPDATES)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a stream of its existing files, followed by new files as they arrive."""
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.RAW_TABLES[name]))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # Use a glob so the path can also be a single file or a directory that does not exist yet.
        return reader.options(**FILE_STREAM_OPTIONS).parquet(
            f"{self.root.path}/{{{name}.parquet}}"
        )

    def in_small_splits(self, read_fn: Callable[["Warehouse"], DataFrame]) -> DataFrame:
        """Read a table or stream using ``read_fn``, with input splits capped at ``SMALL_SPLIT_BYTES``.

        A map task that shuffles to hundreds of partitions buffers its whole split in memory or spills to disk.
        """
        return read_with_split_size(
            self.spark,
            lambda spark: read_fn(Warehouse(spark, self.root.path)),
            SMALL_SPLIT_BYTES,
        )

    @property
    def trip_updates(self) -> DataFrame:
        return self.read("trip_updates")

    @property
    def trip_updates_to_shuffle(self) -> DataFrame:
        """The history read in small splits, for jobs that shuffle it without pre-aggregation."""
        return self.in_small_splits(lambda warehouse: warehouse.trip_updates)

    @property
    def stop_times(self) -> DataFrame:
        return self.read("stop_times")

    @property
    def trips(self) -> DataFrame:
        return self.read("trips")

    @property
    def stops(self) -> DataFrame:
        return self.read("stops")
