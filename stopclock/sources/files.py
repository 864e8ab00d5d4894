"""Read input files as DataFrames with one row per file, and write raw files from Spark tasks.

The feed or operator ID is parsed from a ``feed_id=<n>`` or ``operator_id=<n>`` folder anywhere in the path and
defaults to 0. The timestamp is parsed from the UTC label in the file name, falling back to the modification time.
A snapshot's ID is a hash of its path. Archives and landing files may be redelivered under the same name, so their
ID hashes also include the modification time and length.

File listing runs on the executors, and content is read lazily: a file is opened only if its row remains after joins
on the other columns and its content is selected. Spark's ``binaryFile`` source does neither and skips empty files,
so it is only used for streaming reads.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.times import parse_utc_label, to_timestamp
from stopclock.schemas import to_ddl
from stopclock.sources.storage import Location, materialize
from stopclock.sources.warehouse import FILE_STREAM_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# One listing entry: path relative to the listed folder, modification time in epoch milliseconds, and size in bytes.
LISTING_SCHEMA = {"name": "string", "modified": "bigint", "length": "bigint"}


def _get_mtime_and_size(info: FileInfo) -> tuple[int | None, int | None]:
    return (info.mtime_ns // 1_000_000, info.size) if info.is_file else (None, None)


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List non-hidden files ending in ``suffix`` as ``LISTING_SCHEMA`` rows.

    ``folder`` may also point to a single file. Subfolders are listed in parallel.
    """
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(root.path)
    uri = root.uri
    num_partitions = spark.sparkContext.defaultParallelism
    schema = to_ddl(LISTING_SCHEMA)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(uri)
        for batch in batches:
            yield batch.filter(batch["length"].is_valid())
            for name in batch["name"].filter(batch["length"].is_null()).to_pylist():
                entries = [
                    dict(zip(LISTING_SCHEMA, entry))
                    for entry in source.entries(name, recursive)
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return (
        spark.sql("SELECT '' AS name, bigint(NULL) AS modified, bigint(NULL) AS length")
        .mapInArrow(partial(expand_folders, recursive=False), schema)
        .repartition(num_partitions, "name")
        .mapInArrow(partial(expand_folders, recursive=True), schema)
        .filter(
            F.col("length").isNotNull()
            & _qualified_path(root).endswith(suffix)
            & ~F.col("name").rlike("(^|/)[._]")
        )
    )


def _qualified_path(root: Location) -> Column:
    return F.concat_ws("/", F.lit(root.qualified), F.nullif("name", F.lit("")))


def _with_file_content(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``path`` and ``content`` columns. ``content`` is null if the file was modified or deleted after listing."""
    spark = listing.sparkSession
    root = Location(spark, folder)
    uri = root.uri

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source = TaskFolder(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                yield pa.array([source.read_unchanged(**entry)], pa.binary())

    repartitioned_df = listing.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned_df.withColumns(
        {
            "path": _qualified_path(root),
            "content": read_content(F.struct(*LISTING_SCHEMA)),
        }
    )


def _scan(
    spark: SparkSession, folder: str, suffix: str, streaming: bool = False
) -> DataFrame:
    if streaming:
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.options(**FILE_STREAM_OPTIONS, pathGlobFilter=f"*{suffix}").load(
            str(folder)
        )
        return files.withColumn("modified", F.unix_millis("modificationTime"))
    file_changed_error = F.raise_error(
        F.concat("path", F.lit(" changed while the job was reading it"))
    )
    # Materialize the listing so that every pass of a job sees the same files.
    listing = materialize(list_files(spark, folder, suffix))
    return _with_file_content(listing, folder).withColumn(
        "content", F.coalesce("content", file_changed_error)
    )


def _parse_owner_id(partition_key: str) -> Column:
    owner_id = F.regexp_extract("path", f"/{partition_key}=(-?[0-9]+)/", 1).try_cast(
        "bigint"
    )
    return F.coalesce(owner_id, F.lit(0)).alias(partition_key)


def _name() -> Column:
    return F.substring_index("path", "/", -1)


def _modified_timestamp() -> Column:
    return to_timestamp(F.floor(F.col("modified") / 1000))


def _file_version_id() -> Column:
    return F.xxhash64("path", "modified", "length")


def _to_download_rows(
    files: DataFrame, id_column: Column, owner_column: str
) -> DataFrame:
    return files.select(
        id_column,
        _parse_owner_id(owner_column),
        F.coalesce(parse_utc_label(_name()), _modified_timestamp()).alias("fetched_at"),
        F.col("content").alias("payload"),
    )


def _to_landing_file_rows(files: DataFrame) -> DataFrame:
    return files.select(
        _file_version_id().alias("file_id"),
        _parse_owner_id("feed_id"),
        _name().alias("file_name"),
        _modified_timestamp().alias("landed_at"),
        F.col("content").cast("string"),
    )


def read_snapshot_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the ``*.pb`` files under a folder as ``schemas.FEED_SNAPSHOTS`` rows."""
    return _to_download_rows(
        _scan(spark, folder, ".pb", streaming),
        F.xxhash64("path").alias("snapshot_id"),
        "feed_id",
    )


def read_archive_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the ``*.zip`` files under a folder as ``schemas.SCHEDULE_ARCHIVES`` rows."""
    return _to_download_rows(
        _scan(spark, folder, ".zip", streaming),
        _file_version_id().alias("archive_id"),
        "operator_id",
    )


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.jsonl`` files under a folder as ``schemas.LANDING_FILES`` rows.

    The timestamp in the file name is the fetch time, so ``landed_at`` always uses the modification time.
    """
    return _to_landing_file_rows(_scan(spark, folder, ".jsonl"))


def read_listed_landing_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the landing files in a ``list_files`` result, skipping any that were replaced or deleted after listing."""
    return _to_landing_file_rows(_with_file_content(listing, folder)).filter(
        F.col("content").isNotNull()
    )


class TaskFolder:
    """Executor-side access to a folder on shared storage, for files whose exact name and bytes matter.

    Spark's built-in writers generate their own file names and cannot write raw bytes.
    """

    def __init__(self, uri: str):
        self._file_system, self._root = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )

    def _at(self, name: str) -> str:
        return posixpath.join(self._root, name).rstrip("/")

    def entries(
        self, name: str, recursive: bool
    ) -> list[tuple[str, int | None, int | None]]:
        """List a subfolder or file as ``LISTING_SCHEMA`` tuples. Modification time and length are None for folders."""
        path_info = self._file_system.get_file_info(self._at(name))
        infos = (
            [path_info]
            if path_info.is_file
            else self._file_system.get_file_info(
                FileSelector(path_info.path, recursive=recursive)
            )
        )
        return [
            (info.path.removeprefix(self._root).lstrip("/"), *_get_mtime_and_size(info))
            for info in infos
        ]

    def read_unchanged(self, name: str, modified: int, length: int) -> bytes | None:
        """Return a file's content, or None if it was modified or deleted after listing."""
        try:
            with self._file_system.open_input_stream(
                self._at(name), compression=None
            ) as stream:
                content = stream.readall()
        except FileNotFoundError:
            return None
        return (
            content
            if _get_mtime_and_size(self._file_system.get_file_info(self._at(name)))
            == (modified, length)
            else None
        )

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` on success.

        This keeps readers from seeing a partial file if a task fails or runs twice.
        """
        target_path = posixpath.join(self._root, name)
        folder = posixpath.dirname(target_path)
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
        self._file_system.create_dir(folder)
        with self._file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self._file_system.move(temp_path, target_path)

    def count_lines(self, name: str) -> int:
        with self._file_system.open_input_stream(
            posixpath.join(self._root, name)
        ) as stream:
            return sum(
                block.count(b"\n") for block in iter(lambda: stream.read(1 << 20), b"")
            )
