"""Storage for the three timetable tables, which are updated together atomically.

A new version is fully staged, then committed by writing the commit marker. Only then are the live tables replaced.
If that step is interrupted, readers use the staged data and the next writer completes the replacement.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.schemas import Columns, to_ddl
from stopclock.session import run_jobs_concurrently
from stopclock.sources.storage import Location
from stopclock.sources.tables import Table, TableSpec, new_load_id

# Lineage columns stored with each row. Operators are hash-bucketed so that replacing one rewrites little data.
LINEAGE_SCHEMA = {
    "source_operator_id": "bigint",
    "source_archive_id": "bigint",
    "source_bucket": "int",
}


@dataclass(frozen=True)
class CommitMarker:
    """Metadata of the committed timetable version.

    ``staged`` maps table names to columns while the staged data has yet to replace the ``changed`` buckets
    (all buckets if ``changed`` is None).
    """

    edition: str = ""
    buckets: int = 0
    staged: Mapping[str, Sequence[str]] | None = None
    changed: Sequence[int] | None = None


class StoredTimetable:
    def __init__(self, spark: SparkSession, root: Location):
        self._spark = spark
        self._root = root
        self._note = root / "progress/timetable"

    def note(self) -> CommitMarker:
        return CommitMarker(
            **json.loads(self._note.exists() and self._note.read_text() or "{}")
        )

    def table(self, name: str, columns: Sequence[str]) -> Table:
        spec = TableSpec(
            name, dict.fromkeys(columns, "string") | LINEAGE_SCHEMA, ("source_bucket",)
        )
        return Table(self._spark, self._root, spec)

    def read(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of the committed version, followed by the ``LINEAGE_SCHEMA`` columns.

        A concurrent refresh can cause actions on the result to fail, but never to return incomplete data.
        """
        while True:
            df = self._as_noted(marker := self.note(), name, columns)
            if self.note() == marker:
                return df

    def _as_noted(
        self, marker: CommitMarker, name: str, columns: Sequence[str]
    ) -> DataFrame:
        table = self.table(name, columns)
        if not marker.staged:
            return table.read()
        staged_df = self._staged(name, table.spec.columns)
        if marker.changed is None:
            return staged_df
        return staged_df.union(
            table.read().filter(~F.col("source_bucket").isin(marker.changed))
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        num_buckets: int,
        changed_buckets: Sequence[int] | None = None,
    ) -> None:
        """Commit ``tables``, bucketed into ``num_buckets``, replacing ``changed_buckets`` (all buckets if None)."""

        def stage_table(name: str) -> None:
            tables[name].write.parquet(self._staging(name), mode="overwrite")

        if self.note().staged:
            raise RuntimeError("The edition before this one must be finished first")
        run_jobs_concurrently(self._spark, stage_table, tables)
        columns_by_table = {
            name: [column for column in df.columns if column not in LINEAGE_SCHEMA]
            for name, df in tables.items()
        }
        self._write(
            CommitMarker(new_load_id(), num_buckets, columns_by_table, changed_buckets)
        )
        self.finish()

    def finish(self) -> None:
        """Promote the committed version from staging to the live tables, if it is still pending."""
        marker = self.note()

        def promote_table(name: str) -> None:
            table = self.table(name, marker.staged[name])
            staged_df = self._staged(name, table.spec.columns)
            if marker.changed is None:
                table.overwrite(staged_df)
            else:
                table.overwrite_exactly(marker.changed, staged_df)

        if marker.staged:
            run_jobs_concurrently(self._spark, promote_table, marker.staged)
            self._write(replace(marker, staged=None, changed=None))

    def _write(self, marker: CommitMarker) -> None:
        self._note.write_text(json.dumps(asdict(marker)))

    def _staging(self, name: str) -> str:
        return f"{self._root.path}/staging/timetable/{name}"

    def _staged(self, name: str, columns: Columns) -> DataFrame:
        return self._spark.read.schema(to_ddl(columns)).parquet(self._staging(name))
