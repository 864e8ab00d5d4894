"""Helpers for directories, small marker files and scratch space on the cluster's shared storage."""

import uuid
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path without percent-encoding, as Spark expects it."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self, holding: str | None = None) -> list[str]:
        """Return the sorted entry names, optionally only the subdirectories that contain the entry ``holding``."""
        pattern = self / (f"*/{holding}" if holding else "*")
        paths = [
            status.getPath()
            for status in self._file_system.globStatus(pattern._hadoop_path) or []
        ]
        return sorted(
            (path.getParent() if holding else path).getName() for path in paths
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._hadoop_path))

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. If an earlier attempt was interrupted, move the remaining entries."""
        if not target.exists():
            self._file_system.mkdirs(target._hadoop_path.getParent())
            if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
                raise OSError(f"Cannot move {self.path} to {target.path}")
        else:
            for name in self.names():
                (self / name).move_to(target / name)

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that must survive executor loss.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory, and falls back to a hidden directory
    under ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/_scratch"


class Scratch(Location):
    """A unique temporary directory on shared storage.

    As a context manager, it is deleted on exit. Otherwise it is kept until the application ends, so that
    lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/stopclock-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)
        self._tables: dict[DataFrame, Location] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and return a DataFrame that reads it back.

        This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
        """
        output_dir = self / uuid.uuid4().hex
        df.write.parquet(output_dir.path)
        materialized_df = self._spark.read.schema(df.schema).parquet(output_dir.path)
        self._tables[materialized_df] = output_dir
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``. They must not be read afterwards."""
        for df in dfs:
            self._file_system.delete(self._tables.pop(df)._hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``Scratch.keep``, retaining the files until the application ends."""
    return Scratch(df.sparkSession).keep(df)
