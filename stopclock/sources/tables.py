"""Plain Parquet tables with idempotent, recoverable writes.

Each table supports one writer at a time and can be read by any Parquet reader.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stopclock.schemas import Columns, to_ddl, quoted
from stopclock.sources.storage import Location, Scratch

log = logging.getLogger(__name__)

_LOADED = "_LOADED"


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and partition layout of a stored table.

    Partitions are replaced by the first ``partition_by`` column. Its values are collected to the driver, so it must
    be non-null and low-cardinality, like a date or bucket number. ``subfolders`` maps additional partition columns
    within a load to the SQL expressions that derive them. ``options`` are passed to the Parquet writer.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    subfolders: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def by_load(cls, name: str, columns: Columns, **subpartitions: str) -> "TableSpec":
        """Build the spec of an append-only table partitioned by load ID, for use with ``Table.append_load``."""
        return cls(name, {**columns, "load_id": "string"}, ("load_id",), subpartitions)


def new_load_id() -> str:
    """Generate a unique load ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def validate_load_id(load_id: str) -> str:
    """Validate and return a load ID. It is used as a directory name, so it must not allow path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id):
        raise ValueError(
            f"A load id may hold only letters, digits, '-' and '_': {load_id!r}"
        )
    return load_id


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _overwrite(writer: DataFrameWriter, target: Location, overwrite_mode: str) -> None:
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        target.path, mode="overwrite"
    )


class Table:
    """A Parquet table in a warehouse directory."""

    def __init__(self, spark: SparkSession, root: Location, spec: TableSpec):
        self._spark = spark
        self._root = root
        self.spec = spec
        self.location = root / f"{spec.name}.parquet"

    def exists(self) -> bool:
        return self.location.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.location.make_folder()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return self._scan(self.location) if self.exists() else self._empty()

    def read_partitions(self, partition_values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_values = sorted(
            set(map(str, partition_values)) & set(self.partitions())
        )
        return (
            self._scan(self.location, *map(self._partition, existing_values))
            if existing_values
            else self._empty()
        )

    def partitions(self, load_id: str | None = None) -> list[str]:
        """Return the partition values as strings, optionally only those with a subpartition for ``load_id``."""
        prefix = f"{self._partition_column}="
        names = self.location.names(holding=load_id and f"load_id={load_id}")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self._write(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not read from this table."""
        self._write(df, "dynamic")

    def overwrite_exactly(self, partition_values: Iterable, df: DataFrame) -> None:
        """Overwrite the partitions in a materialized ``df`` and truncate any ``partition_values`` missing from it."""
        self.overwrite_partitions(df)
        self._empty_out(
            set(map(str, partition_values))
            - set(map(str, distinct_values(df, self._partition_column)))
        )

    def append_load(self, df: DataFrame, load_id: str) -> None:
        """Idempotently append ``df`` as one load, leaving other loads untouched.

        The load is fully staged outside the table and then moved in, so files already seen by a reader or stream
        are never replaced. A retry skips a completed load and resumes an interrupted move.
        """
        if self.has_load(load_id):
            log.warning(
                "Load %s of %s was finished earlier; nothing is added",
                load_id,
                self.spec.name,
            )
            return
        load_dir = self._partition(load_id)
        staging_dir = self._root / f"staging/{self.spec.name}.loads/{load_id}"
        if not load_dir.exists():
            columns = [quoted(name) for name in self.spec.columns if name != "load_id"]
            partition_exprs = [
                f"{expr} AS {name}" for name, expr in self.spec.subfolders.items()
            ]
            writer = df.selectExpr(columns + partition_exprs).write.partitionBy(
                list(self.spec.subfolders)
            )
            _overwrite(writer.options(**self.spec.options), staging_dir, "static")
        staging_dir.move_to(load_dir)
        (load_dir / _LOADED).write_text("")

    def has_load(self, load_id: str) -> bool:
        return (self._partition(validate_load_id(load_id)) / _LOADED).exists()

    def finished_loads(self) -> list[str]:
        """Return the IDs of the loads completed by ``append_load``."""
        return [
            name.removeprefix("load_id=")
            for name in self.location.names(holding=_LOADED)
        ]

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self._scan(self.location, self._partition(load_id))

    def upsert(
        self,
        updates_df: DataFrame,
        keys: list[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Upsert ``updates_df`` and return the values of the affected partitions.

        ``merge_fn`` reduces rows with the same ``keys``, which must be non-null. It must be idempotent under
        duplicate updates, e.g. by keeping the latest record. Existing rows with unmatched keys bypass it.
        """
        if not self.exists():
            self._create_from(merge_fn(updates_df))
            return self.partitions()
        with Scratch(self._spark) as scratch:
            source_df = scratch.keep(merge_fn(updates_df))

            def apply_updates(target_df: DataFrame) -> DataFrame:
                merged_df = merge_fn(
                    target_df.join(source_df, keys, "left_semi").unionByName(source_df)
                )
                return target_df.join(source_df, keys, "left_anti").unionByName(
                    merged_df
                )

            affected_partitions = distinct_values(source_df, self._partition_column)
            self.rewrite(affected_partitions, apply_updates)
        return [str(value) for value in affected_partitions]

    def replace(self, partition_values: Iterable, df: DataFrame) -> None:
        """Replace the given partitions with ``df``, truncating those that receive no rows."""
        self.rewrite(partition_values, lambda _: df)

    def rewrite(
        self, partition_values: Iterable, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the given partitions with the result of applying ``transform_fn`` to their rows.

        Spark does not overwrite multiple partitions atomically, so a crash could lose data. The new rows are
        therefore fully staged first, and a pending marker tells ``recover`` to apply them.
        """
        self.recover()
        partition_values = set(partition_values)
        df = transform_fn(self.read_partitions(partition_values))
        if not self.exists():
            self._create_from(df)
        elif partition_values:
            df.write.parquet(self._staging.path, mode="overwrite")
            staged_values = set(
                distinct_values(self._scan(self._staging), self._partition_column)
            )
            if staged_values - partition_values:
                raise ValueError(
                    f"Rows for {self.spec.name} fall outside the partitions being rewritten"
                )
            self._note.write_text(
                json.dumps(
                    {
                        "emptied": [
                            str(value) for value in partition_values - staged_values
                        ]
                    }
                )
            )
            self.recover()

    def recover(self) -> None:
        """Complete a staged ``rewrite``, or roll back an interrupted initial write."""
        marker_json = self._note.read_text() if self._note.exists() else ""
        if not marker_json:
            return
        pending = json.loads(marker_json)
        if pending.get("creating"):
            self.overwrite(self._empty())
        else:
            self.overwrite_partitions(self._scan(self._staging))
            self._empty_out(pending["emptied"])
        self._note.write_text("")

    def _empty_out(self, partition_values: Iterable[str]) -> None:
        empty_writer = (
            self._empty()
            .drop(self._partition_column)
            .write.partitionBy(list(self.spec.partition_by[1:]))
        )
        for value in set(partition_values) & set(self.partitions()):
            _overwrite(empty_writer, self._partition(value), "static")

    @property
    def _partition_column(self) -> str:
        return self.spec.partition_by[0]

    @property
    def _staging(self) -> Location:
        return self._root / f"staging/{self.spec.name}"

    @property
    def _note(self) -> Location:
        return self._root / f"staging/{self.spec.name}.pending"

    def _create_from(self, df: DataFrame) -> None:
        self._note.write_text(json.dumps({"creating": True}))
        self.overwrite(df)
        self._note.write_text("")

    def _partition(self, value: str) -> Location:
        return self.location / f"{self._partition_column}={value}"

    def _scan(self, base_dir: Location, *partition_dirs: Location) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", base_dir.path
        )
        df = reader.parquet(
            *(location.path for location in partition_dirs or [base_dir])
        )
        return df.selectExpr([quoted(name) for name in self.spec.columns])

    def _empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.spec.columns.items()
        ]
        return self._spark.range(1).selectExpr(*null_exprs).limit(0)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        df = df.selectExpr([quoted(name) for name in self.spec.columns])
        if self.spec.partition_by:
            # Rebalance to avoid small files while still letting AQE split large partitions across tasks.
            df = df.hint("rebalance", *self.spec.partition_by)
        writer = df.write.partitionBy(list(self.spec.partition_by))
        _overwrite(writer.options(**self.spec.options), self.location, overwrite_mode)
