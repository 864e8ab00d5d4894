"""Tests for query plans and hot-key handling on large and skewed data."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from stopclock.operators import disruptions, marts, network, ordered, skew, stop_service
from stopclock.operators.events import arrival_events
from stopclock.operators.visits import latest_visits, compute_visit_delays
from stopclock.plans.history import import_history
from stopclock.queries import catalog, load_duckdb_statements
from stopclock.sources import warehouse as warehouse_module
from stopclock.sources.files import read_snapshot_files
from stopclock.sources.storage import materialize
from stopclock.sources.warehouse import Warehouse
from tests.builders import (
    EIGHT_AM_EPOCH,
    make_stop_time,
    append_raw_file,
    make_df,
    make_prediction,
    put,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, settings
from tests.odd_tables import make_edge_case_tables

# Make a few megabytes behave like a dataset that is too large to broadcast and has a skewed partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def copies(spark, table, row, count):
    """Return a DataFrame with ``count`` copies of a synthetic row and a sequential ``id`` column."""
    return spark.range(0, count, 1, 8).withColumns(
        {
            name: F.lit(row.get(name)).cast(dtype)
            for name, dtype in make_df(spark, table, []).dtypes
        }
    )


def test_route_mart_prunes_columns_and_uses_no_python_udfs(spark, odd_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(catalog()["on_time_by_route"](spark, odd_folder))
    assert (
        "struct<trip_id:string,route_id:string,start_date:string,stop_id:string,arrival_time:bigint>"
        in plan
    )
    assert "struct<trip_id:string,arrival_time:string,stop_id:string>" in plan
    assert "IsNotNull(arrival_time)" in plan and plan.count("from_utc_timestamp") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_duplicates_on_both_sides_are_counted_without_join_explosion(spark):
    history_df = copies(spark, "trip_updates", make_prediction(7), 1_000_000)
    events_df = arrival_events(
        history_df, copies(spark, "stop_times", make_stop_time(), 1_000_000)
    )
    assert collect_rows(marts.build_route_mart(events_df)) == [
        ("Red", 10**12, 7.0, 7.0, 10**12, 100.0)
    ]


def test_hot_trip_stop_key_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    history_df = copies(spark, "trip_updates", make_prediction(), 300_000).withColumns(
        {
            "trip_id": skewed_key,
            "stop_id": skewed_key,
            "arrival_time": EIGHT_AM_EPOCH + F.pmod(F.hash("id"), F.lit(9999)),
        }
    )
    unique_key = F.col("id").cast("string")
    stop_times_df = copies(spark, "stop_times", make_stop_time(), 1000).withColumns(
        {"trip_id": unique_key, "stop_id": unique_key}
    )
    with settings(spark, LARGE_SCALE_CONF):
        mart_df = marts.build_route_mart(arrival_events(history_df, stop_times_df))
        assert mart_df.collect()[0].total_stop_events == 300_000
        assert "skew=true" in get_executed_plan(mart_df)


def test_join_aggregate_splits_hot_key(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "xxhash64(id) AS noise", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = skew.join_aggregate(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("noise"), F.max("count")
        )
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_transfers_at_busy_hub_are_counted_without_enumerating_pairs(spark):
    trip_id = F.col("id").cast("string")
    is_outbound = F.col("id") % 2 == 1
    route_id = F.when(is_outbound, "out").otherwise("in")
    time = EIGHT_AM_EPOCH + F.expr("id div 2") % 100
    visits_df = copies(spark, "trip_updates", make_prediction(), 200_000).withColumns(
        {
            "trip_id": trip_id,
            "route_id": route_id,
            "arrival_time": time,
            "departure_time": time,
        }
    )
    scheduled_time = F.when(is_outbound, "08:05:00").otherwise("08:00:00")
    stop_times_df = copies(spark, "stop_times", make_stop_time(), 200_000).withColumns(
        {
            "trip_id": trip_id,
            "arrival_time": scheduled_time,
            "departure_time": scheduled_time,
        }
    )
    successful_transfers = (
        sum(
            departure - arrival >= 60
            for arrival in range(100)
            for departure in range(100)
        )
        * 1000**2
    )
    assert collect_rows(
        stop_service.transfer_reliability(visits_df, stop_times_df)
    ) == [("A", "in", "out", 10**10, successful_transfers, 0.0)]


def test_blockwise_scan_matches_single_window(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_WINDOW", 20)
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 0, id % 5) AS key",
        "hash(id) % 3 AS time",
        "id",
        "if(id % 41 = 0, hash(id, 1), NULL) AS value",
    )
    scan = ordered.OrderedScan(["key"], ["time", "id"], bound=df)
    result = scan.preceding(df, top=ordered.running_max("value"), place=ordered.count())
    result = scan.following(
        result, low=ordered.running_min("value"), next=ordered.nearest_non_null("value")
    )

    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(-500, -1)
    following_window = window.rowsBetween(1, 500)
    expected = df.select(
        "*",
        F.max("value").over(preceding_window),
        F.count("*").over(preceding_window),
        F.min("value").over(following_window),
        F.first("value", ignorenulls=True).over(following_window),
    )
    assert_same_rows(result, expected)
    assert "block" in get_executed_plan(result)


@pytest.mark.parametrize(
    "name",
    [
        "segment_running_times",
        "skipped_stop_stretches",
        "knock_on_delay_chains",
        "interpolate_stop_times",
        "schedule_integrity",
        "prediction_accuracy",
        "earliest_arrivals",
    ],
)
def test_splitting_skewed_placeholder_trip_into_blocks_preserves_result(
    spark, tmp_path, monkeypatch, name
):
    trip_ids_to_replace = {f"T{n}" for n in range(1, 60, 2)}
    for table, rows in make_edge_case_tables(seed=3).items():
        if table in ("trip_updates", "stop_times"):
            rows = [
                row | {"trip_id": "?"} if row["trip_id"] in trip_ids_to_replace else row
                for row in rows
            ]
        append_raw_file(tmp_path, table, rows)
    monkeypatch.setattr(
        ordered, "MAX_ROWS_PER_WINDOW", 5 if name == "knock_on_delay_chains" else 20
    )
    materialize_calls = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    assert (
        assert_matches_sql(
            catalog()[name](spark, str(tmp_path)),
            tmp_path,
            load_duckdb_statements()[name],
        )
        > 0
    )
    assert materialize_calls


def test_long_stop_chain_is_one_connected_component_when_edges_span_tasks(spark):
    chain = [f"s{n:04d}" for n in random.Random(0).sample(range(2000), 2000)]
    stop_times = [
        make_stop_time(f"t{i}", stop) for i in range(1999) for stop in chain[i : i + 2]
    ]
    result = network.stop_networks(
        make_df(spark, "stop_times", [*stop_times, make_stop_time("lonely", "z")]),
        links_per_task=300,
    )
    assert_same_rows(
        result, [(stop, "s0000", 2000, 1999) for stop in chain] + [("z", "z", 1, 1)]
    )


@pytest.mark.parametrize("links_per_task", [10, 40])
def test_incidents_are_independent_of_edge_partitioning(
    spark, odd_folder, links_per_task
):
    source = Warehouse(spark, odd_folder)
    visits_df = compute_visit_delays(
        latest_visits(source.trip_updates), source.stop_times
    )
    result = disruptions.find_incidents(visits_df, links_per_task=links_per_task)
    assert_matches_sql(result, odd_folder, load_duckdb_statements()["delay_incidents"])


def test_fastest_journey_may_use_more_than_minimum_number_of_legs(spark):
    def make_leg(trip_id, origin, destination, departure_time, arrival_time):
        return [
            make_prediction(
                trip_id=trip_id,
                stop_id=origin,
                stop_sequence=1,
                departure_time=departure_time,
            ),
            make_prediction(
                trip_id=trip_id,
                stop_id=destination,
                stop_sequence=2,
                arrival_time=arrival_time,
            ),
        ]

    hop_rows = [
        row
        for n in range(6)
        for row in make_leg(
            f"hop{n}", f"s{n}", f"s{n + 1}", 1000 + n * 130, 1010 + n * 130
        )
    ]
    other_rows = make_leg("slow", "s0", "s6", 1000, 9000) + make_leg(
        "missed", "s1", "x", 1129, 2000
    )
    result = network.earliest_arrivals(
        make_df(spark, "trip_updates", hop_rows + other_rows), "s0"
    )
    expected = [
        ("20261021", f"s{n}", 880 + n * 130, n if n < 6 else 1) for n in range(1, 7)
    ]
    assert_same_rows(result, expected)


def test_few_rows_with_large_strings_are_not_broadcast(spark):
    stop_times_df = spark.range(200).selectExpr(
        "repeat('x', 1000000) AS trip_id", "'A' AS stop_id"
    )
    assert (
        skew.choose_join_strategy(stop_times_df),
        skew.choose_join_strategy(stop_times_df, ["stop_id"]),
    ) == ("merge", "broadcast")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_does_not_shuffle_hot_key_rows(spark, how):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    key_counts_df = materialize(df.groupBy("key").count().filter("key != 7"))
    joined_df = skew.skew_join(df, key_counts_df, ["key"], "count", how, hot_keys=10)
    assert_same_rows(joined_df, df.join(key_counts_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == pytest.approx(
        [1000 / 6] * 6, abs=1
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_landing",
        "jsonl_scan",
        "ingest_cycle",
        "refresh_schedule",
        "schedule_diff",
        "schedule_csv_scan",
        "trip_versions",
        "on_time_by_schedule_in_force",
    ],
)
def test_file_content_is_never_shuffled_or_broadcast(
    spark, odd_folder, monkeypatch, name
):
    plans = []

    def record_plan(df) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    def record_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    # Simulate a table with many input splits, which is not repartitioned.
    monkeypatch.setattr(warehouse_module, "spread", lambda df: df)
    with settings(spark, LARGE_SCALE_CONF):
        record_plan(catalog()[name](spark, odd_folder))
    assert any(re.search("(content|payload)#", plan) for plan in plans)
    assert not any(
        re.search(r"Exchange\nInput .*\b(content|payload)#", plan) for plan in plans
    )


def test_filtered_out_file_is_never_opened(spark, tmp_path):
    for feed_id in (1, 2):
        put(tmp_path / f"feed_id={feed_id}/a.pb", b"listed")
    snapshots_df = read_snapshot_files(spark, tmp_path)
    put(tmp_path / "feed_id=1/a.pb", b"changed, so that opening it is an error")
    filtered_df = skew.filter_files_by_id(
        snapshots_df, snapshots_df.filter("feed_id = 2"), "snapshot_id"
    )
    assert [row.payload for row in filtered_df.collect()] == [b"listed"]
    with pytest.raises(Exception, match="changed while"):
        snapshots_df.collect()


@pytest.mark.parametrize("name", ["transfer_reliability", "earliest_arrivals"])
def test_salting_hub_stop_preserves_result(spark, odd_folder, monkeypatch, name):
    monkeypatch.setattr(stop_service, "ROUTES_PER_LANE", 1)
    monkeypatch.setattr(network, "DEPARTURES_PER_LANE", 2)
    assert_matches_sql(
        catalog()[name](spark, odd_folder), odd_folder, load_duckdb_statements()[name]
    )


def test_simultaneous_transfers_between_many_routes_are_spread_across_partitions(spark):
    slots_df = spark.range(1280).selectExpr(
        "'hub' AS stop_id",
        "'20261021' AS start_date",
        "40L AS lanes",
        "string(id div 2) AS route_id",
        "id % 2 = 1 AS departs",
        "id % 2 * 300 AS clock",
    )
    transfers_df = stop_service.join_transfer_slots(materialize(slots_df), (120, 900))
    partition_sizes = [
        row["count"]
        for row in transfers_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 640 * 639
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
