"""Tests for table writes, crash recovery and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stopclock.sources.storage import Location, Scratch, get_shared_folder
from stopclock.sources.tables import Table, TableSpec
from tests.compare import assert_same_rows

SPEC = TableSpec("notes", {"day": "string", "value": "int"}, ("day",))
DISTINCT_MERGE_ARGS = (["day", "value"], lambda combined_df: combined_df.distinct())


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS notes (day, value)"
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(SPEC)
    table.upsert(rows(spark, ("01", 1), ("02", 2)), *DISTINCT_MERGE_ARGS)
    original_files = set(Path(table.location.path, "day=01").iterdir())
    assert table.upsert(
        rows(spark, ("02", 2), ("02", 3), ("03", 4)), *DISTINCT_MERGE_ARGS
    ) == ["02", "03"]
    assert_same_rows(table.read(), [("01", 1), ("02", 2), ("02", 3), ("03", 4)])
    assert set(Path(table.location.path, "day=01").iterdir()) == original_files


def test_replace_clears_target_partitions_without_new_rows(spark, warehouse):
    table = warehouse.table(SPEC)
    table.overwrite(rows(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.replace(["a", "b", "z"], rows(spark, ("a", 5)))
    assert_same_rows(table.read(), [("a", 5), ("c", 3)])


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.table(SPEC)
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))
    with pytest.raises(ValueError, match="outside"):
        table.replace(["a"], rows(spark, ("b", 5)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(SPEC)
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))

    def drop_partition_and_fail(self, _):
        self.overwrite(rows(spark, ("b", 2)))
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", drop_partition_and_fail)
        table.upsert(rows(spark, ("a", 3)), *DISTINCT_MERGE_ARGS)
    table.upsert(rows(spark, ("b", 4)), *DISTINCT_MERGE_ARGS)
    assert_same_rows(table.read(), [("a", 1), ("a", 3), ("b", 2), ("b", 4)])


def test_failed_initial_write_is_rolled_back(spark, warehouse, monkeypatch):
    table = warehouse.table(SPEC)

    def write_one_partition_and_fail(self, df):
        self.overwrite_partitions(df.filter("day = 'a'"))
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite", write_one_partition_and_fail)
        table.replace(["a", "b"], rows(spark, ("a", 1), ("b", 2)))
    table.replace(["c"], rows(spark, ("c", 3)))
    assert_same_rows(table.read(), [("c", 3)])


def test_append_load_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.table(TableSpec.by_load("notes", SPEC.columns)).append_load(
            rows(spark, ("a", 1)), "x/../.."
        )


def test_append_load_retry_completes_partial_move_with_same_files(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(
        TableSpec.by_load("notes", SPEC.columns, parity="value % 2")
    )

    def move_one_partition_and_fail(self, target, original_move=Location.move_to):
        original_move(self / "parity=0", target / "parity=0")
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_one_partition_and_fail)
        table.append_load(rows(spark, ("a", 1), ("a", 2)), "first")
    files_before_retry = set(Path(table.location.path).rglob("*.parquet"))
    table.append_load(rows(spark, ("a", 1), ("a", 2)), "first")
    assert_same_rows(table.read(), [("a", 1, "first"), ("a", 2, "first")])
    assert files_before_retry < set(
        Path(table.location.path).rglob("*.parquet")
    ) and table.finished_loads() == ["first"]


def test_release_deletes_scratch_table(spark):
    with Scratch(spark) as scratch:
        old_df = scratch.keep(spark.range(3))
        new_df = scratch.keep(spark.range(4))
        scratch.release(old_df)
        assert len(scratch.names()) == 1 and new_df.count() == 4


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_shared_folder(spark))
        assert scratch.keep(spark.range(3)).count() == 3
    assert not scratch.exists()


def test_get_shared_folder_raises_on_cluster_without_shared_storage():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/catalog"},
                sparkContext=spark_context,
            )
        )
