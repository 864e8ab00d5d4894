"""Tests that no task holds an entire file split or timetable in memory and that shuffles of large tables are minimized."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from stopclock.operators import skew
from stopclock.operators.events import arrival_events
from stopclock.operators.performance import (
    flag_on_time,
    filter_measurable_arrivals,
    trip_performance,
)
from stopclock.operators.visits import latest_visits
from stopclock.plans.history import compact_history
from stopclock.plans.landing import land_feed
from stopclock.queries import catalog, load_duckdb_statements
from stopclock.session import with_settings
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming.punctuality import DELAYS, start_delays
from stopclock.streaming.runner import UNTIL_CAUGHT_UP
from tests.builders import make_stop_time, make_prediction
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_scale import copies, get_executed_plan


@pytest.fixture
def written(monkeypatch) -> list[tuple[DataFrame, str]]:
    """Record each DataFrame written as Parquet during the test, along with its physical plan."""
    recorded_writes = []

    def record_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        recorded_writes.append((writer._df, get_executed_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def test_compaction_limits_rows_aggregated_per_task(
    spark, warehouse, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    history_df = copies(spark, "trip_updates", make_prediction(), 4000).withColumn(
        "feed_timestamp", F.col("id")
    )
    assert compact_history(history_df.localCheckpoint(), warehouse).count() == 4000
    deduplicated_df, plan = written[0]
    assert "Aggregate" not in plan.partition("Exchange")[2]
    assert (
        deduplicated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200
    )


def test_cube_subtotals_are_computed_and_sorted_without_coalescing_partitions(
    spark, odd_folder
):
    downstream, _, upstream = get_executed_plan(
        catalog()["on_time_dashboard_cube"](spark, odd_folder)
    ).partition("Generate explode")
    exchanges = (
        re.findall("Exchange .*", downstream) + re.findall("Exchange .*", upstream)[:1]
    )
    assert len(exchanges) == 2 and all(
        "REPARTITION_BY_NUM" in exchange for exchange in exchanges
    )


@pytest.mark.parametrize(
    "name", ["merge_latest_predictions", "delay_incidents", "earliest_arrivals"]
)
def test_visit_selection_does_not_sort_history_before_shuffle(
    spark, odd_folder, written, name
):
    catalog()[name](spark, odd_folder)
    plan_above_scan = re.split("FileScan .*feed_timestamp", written[0][1])[0]
    assert "Sort" not in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["check_malformed_values", "unmatched_predictions", "schedule_integrity"]
)
def test_quality_checks_do_not_broadcast_timetable_based_on_file_size(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    result_df = catalog()[name](spark, odd_folder)
    assert_matches_sql(result_df, odd_folder, load_duckdb_statements()[name])
    assert "Broadcast" not in get_executed_plan(result_df)


@pytest.mark.parametrize("name", ["history_append", "ingest_cycle"])
def test_history_import_uses_concurrent_writers_without_modifying_session(
    spark, odd_folder, written, name
):
    original_conf = spark.conf.getAll
    catalog()[name](spark, odd_folder)
    import_conf = written[0][0].sparkSession.conf
    assert int(import_conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert (
        import_conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "rows_*"
    )


@pytest.mark.parametrize(
    "name",
    [
        "schedule_join",
        "trip_performance",
        "stream_delays",
        "build_models",
        "on_time_flag",
    ],
)
def test_sort_merge_schedule_join_colocates_rows_by_trip(
    spark, odd_folder, written, monkeypatch, name
):
    broadcast_result_df = catalog()[name](spark, odd_folder)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    result_df = catalog()[name](spark, odd_folder)
    plans = "".join([get_executed_plan(result_df), *(plan for _, plan in written)])
    join_keys = re.findall(r"SortMergeJoin \[(.*?)\]", plans)
    assert join_keys and not any("stop_id" in keys for keys in join_keys)
    assert result_df.dtypes == broadcast_result_df.dtypes
    assert_same_rows(result_df, broadcast_result_df)


def test_join_key_includes_stop_id_for_oversized_placeholder_trip(spark):
    stop_times_df = spark.range(skew.MAX_CALLS_PER_TRIP + 1).selectExpr(
        "'?' AS trip_id", "string(id) AS stop_id"
    )
    joined_df = skew.join_calls(stop_times_df, stop_times_df, "merge")
    assert re.search(r"SortMergeJoin \[[^]]*stop_id", get_executed_plan(joined_df))
    assert_same_rows(joined_df, stop_times_df)


def test_both_headway_types_share_one_shuffle_of_departures(spark, odd_folder):
    plan = get_executed_plan(catalog()["excess_wait_time"](spark, odd_folder))
    assert (
        sum(
            "direction_id" in exchange and "stop_id" in exchange
            for exchange in re.findall("Exchange .*", plan)
        )
        == 1
    )


def test_prediction_accuracy_shuffles_history_once(spark, odd_folder):
    plan_below_window = get_executed_plan(
        catalog()["prediction_accuracy"](spark, odd_folder)
    ).partition("Window")[2]
    assert (
        plan_below_window.count("Exchange") == 1
        and "Sort" not in plan_below_window.partition("Exchange")[2]
    )


def test_land_feed_limits_arrow_batch_size(spark, tmp_path):
    def reject_oversized_batches(batches):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise ValueError("The batch is too large")
            yield batch

    # The payloads are synthetic and cannot be decoded.
    snapshots_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS snapshot_id",
        "1L AS feed_id",
        "TIMESTAMP_NTZ '2026-10-21 08:00:00' AS fetched_at",
        "unhex(repeat('ff', 100000)) AS payload",
    )
    assert (
        land_feed(
            snapshots_df.mapInArrow(reject_oversized_batches, snapshots_df.schema),
            str(tmp_path),
        ).count()
        == 100
    )


def test_with_settings_copies_session_with_core_config_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    session.conf.unset(reject_core_confs_key)
    assert with_settings(session.range(3), {}).count() == 3


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def assign_trip_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_id", (F.col("id") % 2000).cast("string"))


def test_arrival_events_limits_rows_per_task_with_skewed_trip(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    skewed_df = copies(spark, "trip_updates", make_prediction(7), 4000)
    stop_times_df = copies(spark, "stop_times", make_stop_time(), 2000)
    events_df = arrival_events(
        skewed_df.union(assign_trip_ids(skewed_df)),
        stop_times_df.filter("id = 0").union(assign_trip_ids(stop_times_df)),
    )
    assert_same_rows(events_df.groupBy("delay_seconds").sum("weight"), [(7, 8000)])
    assert get_max_partition_rows(events_df.filter("trip_id != 'T1'")) <= 200


@pytest.mark.parametrize(
    "name", ["schedule_join", "trip_performance", "stream_delays", "on_time_flag"]
)
def test_predicted_times_are_shuffled_losslessly_as_seconds(
    spark, odd_folder, written, monkeypatch, name
):
    broadcast_result_df = catalog()[name](spark, odd_folder)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    result_df = catalog()[name](spark, odd_folder)
    joined_df = written[-1][0] if written else result_df
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*vehicle_id.*", plan)
    assert exchange_inputs and not any(
        "timestamp" in columns for columns in exchange_inputs
    )
    assert result_df.dtypes == broadcast_result_df.dtypes
    assert_same_rows(result_df, broadcast_result_df)


@pytest.mark.parametrize("trips", [2000, 1])
def test_latest_visits_limits_rows_per_task(spark, monkeypatch, trips):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    row_id = F.col("id")
    history_df = copies(spark, "trip_updates", make_prediction(), 4000).withColumns(
        {
            "trip_id": (row_id % trips).cast("string"),
            "stop_sequence": row_id % 2000 + 1,
            "feed_timestamp": row_id,
        }
    )
    visits_df = latest_visits(history_df.localCheckpoint())
    assert_same_rows(visits_df, history_df.filter("id >= 2000").drop("id"))
    assert get_max_partition_rows(visits_df) <= 100


def test_earliest_arrivals_limits_visits_per_task_without_caching(
    spark, odd_folder, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    result_df = catalog()["earliest_arrivals"](spark, odd_folder)
    assert_matches_sql(
        result_df, odd_folder, load_duckdb_statements()["earliest_arrivals"]
    )
    assert get_max_partition_rows(written[0][0]) <= 200
    assert not any("InMemoryRelation" in plan for _, plan in written)


def build_predictions_and_calls(spark, num_trips: int) -> tuple[DataFrame, DataFrame]:
    """Build predictions and stop times for trips with 20 stops each and varying running and dwell times."""
    key_columns = {
        "trip_id": F.expr("string(id div 20)"),
        "stop_id": F.expr("string(id % 20)"),
    }
    arrival_time = (
        F.col("arrival_time") + F.col("id") * 90 + F.pmod(F.hash("id"), F.lit(90))
    )
    time_columns = {
        "arrival_time": arrival_time,
        "departure_time": arrival_time + F.pmod(F.xxhash64("id"), F.lit(60)),
    }
    history_df = copies(
        spark, "trip_updates", make_prediction(), 20 * num_trips
    ).withColumn("stop_sequence", F.col("id") % 20 + 1)
    stop_times_df = copies(spark, "stop_times", make_stop_time(), 20 * num_trips)
    return history_df.withColumns(
        key_columns | time_columns
    ).localCheckpoint(), stop_times_df.withColumns(key_columns)


def measure_max_input_split_rows(
    spark, data_dir: Path, monkeypatch, query_name: str
) -> int:
    """Run a query on 40 history files of 100 predictions each and return the maximum rows per partition before a repartition."""
    history_df, stop_times_df = build_predictions_and_calls(spark, 200)
    history_df.coalesce(1).write.option("maxRecordsPerFile", 100).parquet(
        str(data_dir / "trip_updates.parquet")
    )
    stop_times_df.write.parquet(str(data_dir / "stop_times.parquet"))
    max_row_counts = []
    original_repartition = type(history_df).repartition

    def record_and_repartition(df: DataFrame, *args) -> DataFrame:
        if "vehicle_id" in df.columns:
            max_row_counts.append(get_max_partition_rows(df))
        return original_repartition(df, *args)

    monkeypatch.setattr(type(history_df), "repartition", record_and_repartition)
    monkeypatch.setattr(
        "stopclock.sources.warehouse.SMALL_SPLIT_BYTES", 100_000, raising=False
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    catalog()[query_name](spark, str(data_dir))
    return max(max_row_counts)


@pytest.mark.parametrize(
    "name", ["earliest_arrivals", "skipped_stop_stretches", "knock_on_delay_chains"]
)
def test_visits_are_repartitioned_from_small_input_splits_without_modifying_session(
    spark, tmp_path, monkeypatch, name
):
    original_conf = spark.conf.getAll
    assert measure_max_input_split_rows(spark, tmp_path, monkeypatch, name) == 100
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "rows_*"
    )


@pytest.mark.parametrize("name", ["on_time_flag", "schedule_join"])
def test_schedule_join_repartitions_predictions_from_small_input_splits(
    spark, tmp_path, monkeypatch, name
):
    assert measure_max_input_split_rows(spark, tmp_path, monkeypatch, name) == 100


def sum_shuffle_bytes_written(node, column: str) -> int:
    """Sum the bytes written by shuffles containing ``column`` at or below ``node``. The plan must have been executed."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return sum_shuffle_bytes_written(node.executedPlan(), column)
    if node.nodeName().endswith("QueryStage"):
        return sum_shuffle_bytes_written(node.plan(), column)
    if node.nodeName() == "Exchange" and column in node.output().toString():
        return node.metrics().apply("shuffleBytesWritten").value()
    return sum(
        sum_shuffle_bytes_written(node.children().apply(i), column)
        for i in range(node.children().size())
    )


def test_schedule_join_limits_shuffle_bytes_per_prediction(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    flagged_df = flag_on_time(
        filter_measurable_arrivals(
            trip_performance(*build_predictions_and_calls(spark, 2500))
        )
    )
    assert len(flagged_df.collect()) == 50_000
    assert (
        0
        < sum_shuffle_bytes_written(
            flagged_df._jdf.queryExecution().executedPlan(), "vehicle_id"
        )
        / 50_000
        < 12
    )


def test_schedule_join_shuffle_preserves_integer_boundary_values(spark, monkeypatch):
    boundary_values = [
        None,
        0,
        1,
        -1,
        127,
        128,
        255,
        256,
        -257,
        65_535,
        65_536,
        2**31,
        -(2**31),
        2**37,
        2**63 - 1,
        -(2**63),
    ]
    history_df = copies(spark, "trip_updates", make_prediction(), 1)
    stop_times_df = copies(spark, "stop_times", make_stop_time(), 1)
    for column in ("stop_sequence", "arrival_time", "departure_time"):
        history_df = history_df.withColumn(column, F.explode(F.lit(boundary_values)))
    broadcast_result_df = trip_performance(history_df, stop_times_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1)
    assert broadcast_result_df.count() == len(boundary_values) ** 3
    assert_same_rows(trip_performance(history_df, stop_times_df), broadcast_result_df)


def test_streamed_delays_use_less_storage_than_default_parquet_encoding(
    spark, warehouse, tmp_path
):
    def get_size_bytes(directory) -> int:
        return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))

    history_df, stop_times_df = build_predictions_and_calls(spark, 2500)
    history_df.write.parquet(str(tmp_path / "trip_updates.parquet"))
    stream_df = Warehouse(spark, str(tmp_path)).stream("trip_updates")
    expected_df = trip_performance(history_df, stop_times_df)
    start_delays(
        stream_df, stop_times_df, warehouse, UNTIL_CAUGHT_UP
    ).awaitTermination()
    expected_df.write.parquet(str(tmp_path / "default"))
    assert_same_rows(warehouse.table(DELAYS).read().drop("load_id"), expected_df)
    assert get_size_bytes(warehouse.table(DELAYS).location.path) < 0.8 * get_size_bytes(
        tmp_path / "default"
    )


def test_streamed_delays_micro_batch_is_repartitioned_from_small_input_splits(
    spark, tmp_path, monkeypatch
):
    assert (
        measure_max_input_split_rows(spark, tmp_path, monkeypatch, "stream_delays")
        == 100
    )
