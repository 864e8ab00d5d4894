"""Tests that streams produce the same tables regardless of micro-batch boundaries and failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stopclock.plans.landing import load_landing
from stopclock.plans.marts import ROUTE_MART
from stopclock.plans.schedule import read_timetable, refresh_schedule
from stopclock.queries import streams
from stopclock.schemas import TIMETABLE_SCHEMAS, TRIP_UPDATES
from stopclock.sources.storage import Location
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming import ingest, punctuality, tracking
from stopclock.streaming.runner import UNTIL_CAUGHT_UP
from tests import brute_force
from tests.brute_force import select_columns
from tests.builders import (
    EIGHT_AM_EPOCH,
    make_archive,
    make_stop_time,
    append_raw_file,
    make_df,
    line,
    make_prediction,
    put,
)
from tests.compare import assert_same_rows


class StreamHarness:
    """Appends rows to a raw table and restarts a streaming query to process them."""

    def __init__(self, source: Warehouse, target: Warehouse, monkeypatch):
        self.source = source
        self.target = target
        self.monkeypatch = monkeypatch

    def run(self, start_stream, table, rows, *static_inputs, **options):
        if rows:
            path = append_raw_file(self.source.root.path, table, rows)
            # Backdate each file so that it appears a month older than the previous one.
            mtime = EIGHT_AM_EPOCH - len(list(path.parent.iterdir())) * 30 * 86400
            os.utime(path, (mtime, mtime))
        start_stream(
            self.source.stream(table),
            *static_inputs,
            self.target,
            UNTIL_CAUGHT_UP,
            **options,
        ).awaitTermination()

    def in_parts(self, start_stream, table, rows, *static_inputs):
        """Process rows in two micro-batches. The second fails after its writes, so that Spark replays it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            return original_foreach_batch(
                writer,
                lambda batch_df, batch_id: (process_batch(batch_df, batch_id), 1 / 0),
            )

        self.run(start_stream, table, rows[1::2], *static_inputs)
        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run(start_stream, table, rows[0::2], *static_inputs)
        self.run(start_stream, table, [], *static_inputs)


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(
        Warehouse(spark, str(tmp_path / "source")), warehouse, monkeypatch
    )


@pytest.fixture
def one_call(spark):
    return make_df(spark, "stop_times", [make_stop_time()])


def read_distinct_files(folder):
    files = brute_force.table(folder, "landing_files")
    return list(
        {
            (file["feed_id"], file["file_name"], file["content"]): file
            for file in files
        }.values()
    )


def make_table_reader(spec, *drop_columns):
    return lambda warehouse: warehouse.table(spec).read().drop(*drop_columns)


read_sessions = make_table_reader(tracking.VEHICLE_SESSIONS, "end_day")


def test_ingests_snapshots_exactly_once_and_quarantines_unreadable_ones(
    feed, odd_folder
):
    snapshots = brute_force.table(odd_folder, "feed_snapshots")
    feed.in_parts(ingest.start_snapshot_ingest, "feed_snapshots", snapshots)
    assert_same_rows(
        feed.target.trip_updates,
        select_columns(brute_force.snapshot_records(odd_folder), list(TRIP_UPDATES)),
    )
    unreadable_rows = [
        tuple(row.values())
        for row in snapshots
        if brute_force.entities(row["payload"]) is None
    ]
    assert_same_rows(
        make_table_reader(ingest.UNREADABLE_SNAPSHOTS, "load_id")(feed.target),
        unreadable_rows,
    )


def test_deduplicates_redelivered_files_and_quarantines_invalid_ones(feed, odd_folder):
    feed.in_parts(
        ingest.start_landing_load,
        "landing_files",
        brute_force.table(odd_folder, "landing_files"),
    )
    loaded_df = make_table_reader(
        ingest.HISTORY_WITH_LINEAGE, "ingested_at", "load_id"
    )(feed.target)
    assert_same_rows(
        loaded_df,
        select_columns(
            brute_force.parse_landing_records(read_distinct_files(odd_folder)),
            loaded_df.columns,
        ),
    )
    rejected_df = (
        feed.target.table(ingest.REJECTED_FILES).read().select("file_id", "reason")
    )
    assert_same_rows(rejected_df, [(7, "blank"), (8, "not_object"), (9, "wrong_type")])


def test_all_timetable_tables_converge_to_latest_versions(feed, odd_folder):
    archives = brute_force.table(odd_folder, "schedule_archives")
    feed.in_parts(ingest.start_schedule_refresh, "schedule_archives", archives)
    for name, columns in TIMETABLE_SCHEMAS.items():
        timetable_df = read_timetable(feed.target, name, [*columns, "extra.column"])
        assert_same_rows(
            timetable_df,
            select_columns(
                brute_force.newest_records(odd_folder, name), timetable_df.columns
            ),
        )


def test_archive_overwrites_only_its_operator_and_only_if_newer(feed):
    def make_archive_row(archive_id, operator, day, trips):
        return (
            archive_id,
            operator,
            datetime(2026, 10, day),
            make_archive(trips=f"trip_id\n{trips}"),
        )

    other_archives = [
        make_archive_row(100 + operator, operator, 1, "kept")
        for operator in range(3, 40)
    ]
    first_batch = [
        make_archive_row(1, 1, 5, "a"),
        make_archive_row(2, 2, 5, "b"),
        *other_archives,
    ]
    for archives in (
        first_batch,
        [make_archive_row(3, 1, 6, ""), make_archive_row(4, 2, 4, "older")],
    ):
        feed.run(ingest.start_schedule_refresh, "schedule_archives", archives)
    assert_same_rows(
        feed.target.trips.groupBy("trip_id").count(),
        [("b", 1), ("kept", len(other_archives))],
    )


def test_late_data_retracts_alerts_across_midnight(feed, one_call):
    after_midnight = EIGHT_AM_EPOCH + 12 * 3600 + 60
    delayed, on_time = (
        make_prediction(delay, feed_timestamp=after_midnight) for delay in (999, 0)
    )
    alerts = feed.target.table(punctuality.ALERTS)
    feed.run(
        punctuality.start_disruption_alerts, "trip_updates", [delayed] * 20, one_call
    )
    assert_same_rows(
        alerts.read().groupBy("day").count(),
        [(date(2026, 10, 21), 3), (date(2026, 10, 22), 1)],
    )
    feed.run(
        punctuality.start_disruption_alerts, "trip_updates", [on_time] * 7, one_call
    )
    assert alerts.read().isEmpty()


def test_newer_prediction_with_null_delay_retracts_visit(feed, one_call):
    counts_table = feed.target.table(punctuality.VISIT_PUNCTUALITY)
    feed.run(
        punctuality.start_visit_punctuality,
        "trip_updates",
        [make_prediction(301)],
        one_call,
    )
    assert_same_rows(counts_table.read(), [("20261021", "Red", 0, 0, 1)])
    retraction = make_prediction(arrival_time=None, feed_timestamp=EIGHT_AM_EPOCH)
    feed.run(
        punctuality.start_visit_punctuality, "trip_updates", [retraction], one_call
    )
    assert counts_table.read().isEmpty()


def test_late_report_merges_two_multi_day_sessions(feed):
    times = range(EIGHT_AM_EPOCH, EIGHT_AM_EPOCH + 4 * 86400, 1800)
    reports = [
        make_prediction(feed_timestamp=time) for time in [*times, times[-1] + 1801]
    ]
    late_report = reports.pop(72)
    for rows in (reports, [late_report | {"trip_id": "T2"}]):
        feed.run(tracking.start_vehicle_sessions, "trip_updates", rows)
    assert_same_rows(
        read_sessions(feed.target),
        [
            ("V1", times[0], times[-1], len(times), 2),
            ("V1", times[-1] + 1801, times[-1] + 1801, 1, 1),
        ],
    )


def test_rebuild_reprocesses_full_history_against_new_timetable(spark, feed, one_call):
    new_stop_times_df = make_df(spark, "stop_times", [make_stop_time(clock="07:50:00")])
    feed.run(punctuality.start_marts, "trip_updates", [make_prediction()], one_call)
    feed.run(
        punctuality.start_marts, "trip_updates", [], new_stop_times_df, rebuild=True
    )
    feed.run(
        punctuality.start_marts,
        "trip_updates",
        [make_prediction(10)],
        new_stop_times_df,
    )
    assert_same_rows(
        feed.target.table(ROUTE_MART).read(), [("Red", 2, 605.0, 605.0, 0, 0.0)]
    )


@pytest.mark.parametrize(
    ("query", "records"),
    [
        (streams.stream_ingest, brute_force.snapshot_records),
        (
            streams.stream_load_landing_once,
            lambda folder: brute_force.parse_landing_records(
                read_distinct_files(folder)
            ),
        ),
        (
            streams.stream_schedule_refresh,
            lambda folder: brute_force.newest_records(folder, "trips"),
        ),
    ],
)
def test_streaming_ingestion_matches_reference_readers(spark, folder, query, records):
    result = query(spark, folder)
    assert_same_rows(result, select_columns(records(folder), result.columns))


def list_parquet_files(warehouse, spec) -> set[Path]:
    return set(Path(warehouse.table(spec).location.path).rglob("*.parquet"))


def test_streams_process_load_exactly_once_after_loader_retry(
    spark, warehouse, one_call, monkeypatch
):
    def run_streams():
        for start_stream in (
            punctuality.start_delays,
            punctuality.start_marts,
            punctuality.start_disruption_alerts,
        ):
            start_stream(
                warehouse.stream("trip_updates"), one_call, warehouse, UNTIL_CAUGHT_UP
            ).awaitTermination()

    def fail_on_commit_marker(self, text, original_write=Location.write_text):
        if "trip_updates.parquet" in self.path:
            raise OSError("lost")
        original_write(self, text)

    content = f"{line(make_prediction(999))}\n" * 20
    files_df = make_df(
        spark, "landing_files", [(1, 1, "a.jsonl", datetime(2026, 10, 21), content)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_text", fail_on_commit_marker)
        load_landing(files_df, warehouse, "retried")
    run_streams()
    load_landing(files_df, warehouse, "retried")
    run_streams()
    assert (
        warehouse.trip_updates.count()
        == warehouse.table(punctuality.DELAYS).read().count()
        == 20
    )
    assert warehouse.table(ROUTE_MART).read().first().total_stop_events == 20
    assert {
        row.event_count for row in warehouse.table(punctuality.ALERTS).read().collect()
    } == {20}


def test_overwritten_landing_file_loads_only_if_content_is_new(warehouse, tmp_path):
    full_content = f"{line()}\n{line()}\n"
    path = tmp_path / "landing/feed_id=1/a.jsonl"
    # The first version of the file is deliberately truncated.
    for i, (content, expected_count) in enumerate(
        [(full_content[:-9], 0), (full_content, 2), (full_content, 2), (None, 2)]
    ):
        if content:
            put(path, content)
            os.utime(path, (EIGHT_AM_EPOCH + i, EIGHT_AM_EPOCH + i))
        ingest.watch_landing_folder(
            str(tmp_path / "landing"), warehouse, UNTIL_CAUGHT_UP
        ).awaitTermination()
        assert warehouse.trip_updates.count() == expected_count
    assert warehouse.table(ingest.DELIVERY_LOG).read().count() == 3


def refresh(warehouse, version: int, arrival_time: str) -> None:
    payload = make_archive(
        stop_times=f"trip_id,stop_id,arrival_time\nT1,A,{arrival_time}"
    )
    archives_df = make_df(
        warehouse.spark,
        "schedule_archives",
        [(version, 1, datetime(2026, 10, version), payload)],
    )
    refresh_schedule(archives_df, warehouse)


def test_batch_is_retried_after_concurrent_timetable_refresh(feed, monkeypatch):
    pending_arrival_times = ["07:50:00"]

    def read_then_refresh(timetable, original_read=punctuality._stop_times):
        stop_times_df = original_read(timetable)
        if pending_arrival_times:
            refresh(timetable, 2, pending_arrival_times.pop())
        return stop_times_df

    refresh(feed.target, 1, "08:00:00")
    monkeypatch.setattr(punctuality, "_stop_times", read_then_refresh)
    feed.run(punctuality.start_delays, "trip_updates", [make_prediction()], feed.target)
    assert_same_rows(
        feed.target.table(punctuality.DELAYS).read().select("arrival_delay_seconds"),
        [(600,)],
    )


def test_running_streams_pick_up_refreshed_timetable(spark, warehouse):
    start_functions = punctuality.start_marts, punctuality.start_delays
    active_queries = [
        start_stream(warehouse.stream("trip_updates"), warehouse, warehouse, "1 second")
        for start_stream in start_functions
    ]
    try:
        for version, arrival_time in ((1, "08:00:00"), (2, "07:50:00")):
            refresh(warehouse, version, arrival_time)
            load_landing(
                make_df(
                    spark,
                    "landing_files",
                    [(1, 1, "a", datetime(2026, 10, 21), line())],
                ),
                warehouse,
            )
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_same_rows(
        warehouse.table(ROUTE_MART).read(), [("Red", 2, 600.0, 600.0, 0, 0.0)]
    )
    assert_same_rows(
        warehouse.table(punctuality.DELAYS).read().select("arrival_delay_seconds"),
        [(0,), (600,)],
    )


def test_reports_days_apart_rewrite_only_affected_partitions(feed):
    daily_reports = [
        make_prediction(feed_timestamp=EIGHT_AM_EPOCH + n * 86400) for n in range(9)
    ]
    feed.run(tracking.start_vehicle_sessions, "trip_updates", daily_reports)
    files_before = list_parquet_files(feed.target, tracking.VEHICLE_SESSIONS)
    boundary_day_reports = [
        make_prediction(feed_timestamp=EIGHT_AM_EPOCH + n * 86400 + 60) for n in (0, 8)
    ]
    feed.run(tracking.start_vehicle_sessions, "trip_updates", boundary_day_reports)
    assert (
        len(
            {
                path.parent
                for path in files_before
                ^ list_parquet_files(feed.target, tracking.VEHICLE_SESSIONS)
            }
        )
        == 2
    )
    assert_same_rows(
        read_sessions(feed.target).groupBy("report_count").count(), [(1, 7), (2, 2)]
    )


def test_batch_appends_only_changed_visits_to_log(spark, feed):
    stop_times_df = make_df(
        spark, "stop_times", [make_stop_time(f"T{n}") for n in range(50)]
    )
    first_batch = [make_prediction(trip_id=f"T{n}") for n in range(50)]
    feed.run(
        punctuality.start_visit_punctuality, "trip_updates", first_batch, stop_times_df
    )
    files_before = list_parquet_files(feed.target, punctuality.VISIT_LOG)
    newer = make_prediction(400, route_id="Blue", feed_timestamp=EIGHT_AM_EPOCH)
    older = make_prediction(400, trip_id="T2", feed_timestamp=1)
    feed.run(
        punctuality.start_visit_punctuality,
        "trip_updates",
        [newer, older],
        stop_times_df,
    )
    assert files_before < list_parquet_files(feed.target, punctuality.VISIT_LOG)
    assert feed.target.table(punctuality.VISIT_LOG).read().count() == 51
    counts_df = feed.target.table(punctuality.VISIT_PUNCTUALITY).read()
    assert_same_rows(
        counts_df, [("20261021", "Red", 0, 49, 0), ("20261021", "Blue", 0, 0, 1)]
    )
