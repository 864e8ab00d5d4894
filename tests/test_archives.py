"""Tests for reading timetable archives, refreshing the stored tables, and comparing timetable versions."""

import hashlib
import itertools
import statistics
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from stopclock.plans import schedule
from stopclock.plans.marts import ROUTE_MART
from stopclock.plans.trip_versions import merge_archives, read_versions
from stopclock.queries import timetables
from stopclock.schemas import TIMETABLE_SCHEMAS
from stopclock.sources.archives import inspect_archives, read_member
from stopclock.sources.files import read_archive_files
from stopclock.sources.tables import Table
from tests import brute_force
from tests.brute_force import read_csv_records, newest_records, select_columns
from tests.builders import make_archive, append_raw_file, make_df, make_prediction, put
from tests.compare import assert_same_rows, select

TRACKED_COLUMNS = ["route_id", "service_id", "trip_headsign", "direction_id"]


def archives(spark, *payloads, first_id=1, operator=1):
    """Build a schedule_archives DataFrame for one operator, with the payloads fetched on consecutive days."""
    rows = [
        (n, operator, datetime(2026, 10, n), payload)
        for n, payload in enumerate(payloads, start=first_id)
    ]
    return make_df(spark, "schedule_archives", rows)


def read_stored_timetable(warehouse, table_name):
    df = warehouse.spark.read.parquet(f"{warehouse.root.path}/{table_name}.parquet")
    return df.drop("source_operator_id", "source_archive_id", "source_bucket")


def test_read_member_handles_csv_edge_cases(spark):
    csv_text = (
        '\ufeff"Stop_Name",ignored,STOP_ID\r\n'
        '"A ""B"", C",x,001\r\n'
        "\r\n"
        '"two\r\nlines",x, 2 \n'
        'back\\slash\\,x,"NA"\n'
        "Na,x,null,surplus\n"
        "short\n"
        f"{'long' * 100_000},x,\n"
        " "
    )
    payloads_df = archives(spark, make_archive(stops=csv_text)).select("payload")
    assert_same_rows(
        read_member(payloads_df, "stops", ["stop_id", "stop_name", "zone_id"]),
        [
            ("001", 'A "B", C', None),
            (" 2 ", "two\r\nlines", None),
            (None, "back\\slash\\", None),
            (None, "Na", None),
            (None, "short", None),
            (None, "long" * 100_000, None),
            (None, " ", None),
        ],
    )


def test_read_member_returns_all_rows_across_batches(spark):
    csv_text = "stop_id\n" + "".join(f"{stop_id}\n" for stop_id in range(25_000))
    assert (
        read_member(archives(spark, make_archive(stops=csv_text)), "stops")
        .select("stop_id")
        .distinct()
        .count()
        == 25_000
    )


def test_member_checksum_mismatch_marks_archive_unreadable(spark):
    # Deliberately corrupt one word of a stored member.
    manifest_df = inspect_archives(
        archives(spark, make_archive().replace(b"Alder", b"Elder"))
    )
    assert_same_rows(
        manifest_df.select("status", "complete"), [("unreadable", False)] * 3
    )


def test_manifest_matches_reference(spark, folder):
    expected = []
    for row, table in itertools.product(
        brute_force.table(folder, "schedule_archives"), TIMETABLE_SCHEMAS
    ):
        members = brute_force.members(row["payload"])
        data = (members or {}).get(f"{table}.txt")
        absent_metadata = ("unreadable" if members is None else "missing", None, None)
        metadata = (
            absent_metadata
            if data is None
            else ("found", len(data), hashlib.sha256(data).hexdigest())
        )
        expected.append(
            (row["archive_id"], f"{table}.txt", row["operator_id"], *metadata)
        )
    assert_same_rows(timetables.schedule_zip_extract(spark, folder), expected)


def test_extracts_only_required_members_of_complete_archives(spark, tmp_path):
    complete_archive = make_archive(stops="\ufeffstop_id\r\nA", agency="agency_id\n1\n")
    schedule.extract_archives(
        archives(spark, complete_archive, make_archive(trips=None), b"?"), str(tmp_path)
    )
    extracted = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert extracted == {
        f"1/{name}": data
        for name, data in brute_force.members(complete_archive).items()
    }


def test_stops_from_all_timetable_versions_match_reference(spark, folder):
    versions = itertools.chain.from_iterable(brute_force.load_editions(folder).values())
    expected = [
        version | record
        for version in versions
        for record in read_csv_records(version, "stops")
    ]
    result = timetables.schedule_csv_scan(spark, folder)
    assert_same_rows(result, select_columns(expected, result.columns))


def test_header_drift_matches_reference(spark, folder):
    expected = []
    for operator, versions in brute_force.load_editions(folder).items():
        for (previous, current), table in itertools.product(
            itertools.pairwise(versions), TIMETABLE_SCHEMAS
        ):
            headers = [
                brute_force.header(version, table) for version in (previous, current)
            ]
            for column in {*headers[0], *headers[1]}:
                old_pos, new_pos = (
                    header.index(column) + 1 if column in header else None
                    for header in headers
                )
                change = (
                    "added" if not old_pos else "removed" if not new_pos else "moved"
                )
                row = (
                    current["archive_id"],
                    f"{table}.txt",
                    column,
                    operator,
                    previous["archive_id"],
                    change,
                    old_pos,
                    new_pos,
                )
                expected += [row] if old_pos != new_pos else []
    assert_same_rows(timetables.schedule_header_drift(spark, folder), expected)


def test_refresh_counts_match_reference(spark, folder):
    expected = [
        (
            operator,
            table,
            versions[-1]["archive_id"],
            len(records),
            sum(map(len, records)),
        )
        for (operator, versions), table in itertools.product(
            brute_force.load_editions(folder).items(), TIMETABLE_SCHEMAS
        )
        for records in [read_csv_records(versions[-1], table)]
    ]
    assert_same_rows(timetables.refresh_schedule(spark, folder), expected)


def test_stored_stop_times_match_reference(spark, odd_folder):
    result = timetables.schedule_overwrite(spark, odd_folder)
    assert_same_rows(
        result,
        select_columns(
            newest_records(odd_folder, "stop_times"),
            [name.lower() for name in result.columns],
        ),
    )


def test_refresh_overwrites_data_and_schema_but_skips_corrupt_archives(
    spark, warehouse, tmp_path
):
    download_dir = tmp_path / "downloads/operator_id=5"
    put(download_dir / "20261001T030000Z.zip", make_archive())
    schedule.refresh_schedule(read_archive_files(spark, download_dir), warehouse)

    put(
        download_dir / "20261002T030000Z.zip",
        make_archive(stops="stop_id,a.b c,stop_id,\nB,x,y,z\n", trips=""),
    )
    put(download_dir / "20261003T030000Z.zip", make_archive()[:-20])
    counts_df = schedule.refresh_schedule(
        read_archive_files(spark, download_dir), warehouse
    ).drop("archive_id")
    assert_same_rows(
        counts_df, [(5, "stops", 1, 4), (5, "trips", 0, 0), (5, "stop_times", 1, 4)]
    )
    assert warehouse.trips.isEmpty()

    assert schedule.refresh_schedule(archives(spark, b"?"), warehouse).isEmpty()
    assert [
        row.asDict() for row in read_stored_timetable(warehouse, "stops").collect()
    ] == [{"STOP_ID": "B", "STOP_ID#2": "y", "A.B C": "x", "UNNAMED": "z"}]


def test_rescore_drops_metrics_for_removed_trips(spark, warehouse):
    history_df = make_df(
        spark,
        "trip_updates",
        [make_prediction(), make_prediction(trip_id="T2", route_id="Blue")],
    )
    updated_archive = make_archive(
        stop_times="trip_id,stop_id,arrival_time\nT2,A,07:50:00\n"
    )
    for archives_df in (
        archives(spark, make_archive()),
        archives(spark, make_archive(), updated_archive),
    ):
        schedule.refresh_and_rescore(archives_df, history_df, warehouse)
    assert_same_rows(
        warehouse.table(ROUTE_MART).read(), [("Blue", 1, 600.0, 600.0, 0, 0.0)]
    )


def test_schedule_diff_matches_set_comparison(spark, folder, tmp_path):
    append_raw_file(tmp_path, "stop_times", newest_records(folder, "stop_times"))
    old_by_trip = defaultdict(set)
    new_by_trip = defaultdict(set)
    query = "SELECT trip_id, stop_id, call_sequence, arrival_clock, departure_clock FROM calls"
    for stop_times_by_trip, source in ((old_by_trip, folder), (new_by_trip, tmp_path)):
        for trip_id, *values in select(source, query):
            stop_times_by_trip[trip_id].add(tuple(values))
    expected = [
        (
            trip_id,
            "added" if not old else "removed" if not new else "changed",
            len(old),
            len(new),
            len(old & new),
        )
        for trip_id in {*old_by_trip, *new_by_trip} - {None}
        for old, new in [(old_by_trip[trip_id], new_by_trip[trip_id])]
        if old != new
    ]
    assert_same_rows(timetables.schedule_diff(spark, folder), expected)


def test_on_time_by_effective_schedule_matches_per_date_reference(
    spark, folder, tmp_path
):
    history = brute_force.table(folder, "trip_updates")
    operator_versions = brute_force.load_editions(folder).values()
    expected = []
    dates = select(
        folder,
        "SELECT DISTINCT start_date, service_date FROM predictions WHERE service_date IS NOT NULL",
    )
    for start_date, service_date in dates:
        available = [
            [
                version
                for version in versions
                if version["fetched_at"].date() <= service_date
            ]
            for versions in operator_versions
        ]
        stop_times = [
            record
            for versions in available
            if versions
            for record in read_csv_records(versions[-1], "stop_times")
        ]
        append_raw_file(tmp_path / start_date, "stop_times", stop_times)
        append_raw_file(
            tmp_path / start_date,
            "trip_updates",
            [row for row in history if row["start_date"] == start_date],
        )
        query = "SELECT route_id, list(delay) FROM delay_events WHERE arrival_time <> 0 GROUP BY route_id"
        for route_id, delays in select(tmp_path / start_date, query):
            on_time_count = sum(-120 <= delay <= 300 for delay in delays)
            expected.append(
                (
                    start_date,
                    route_id,
                    len(delays),
                    on_time_count,
                    float(statistics.median(delays)),
                )
            )
    assert_same_rows(timetables.on_time_by_schedule_in_force(spark, folder), expected)


def test_trip_versions_match_sequential_reference(spark, folder):
    def nulls_first(state):
        return [value or "" for value in state]

    expected = []
    for operator, operator_archives in brute_force.load_editions(folder).items():
        open_versions = {}
        for archive in operator_archives:
            states_by_trip = defaultdict(list)
            for trip_id, *state in select_columns(
                read_csv_records(archive, "trips"), ["trip_id", *TRACKED_COLUMNS]
            ):
                states_by_trip[trip_id].append(tuple(state))
            states_by_trip.pop(None, None)
            current = {
                (trip_id, min(states, key=nulls_first))
                for trip_id, states in states_by_trip.items()
            }
            for trip_id, state in set(open_versions) - current:
                expected.append(
                    (*open_versions.pop((trip_id, state)), archive["fetched_at"])
                )
            for trip_id, state in current - set(open_versions):
                open_versions[trip_id, state] = (
                    operator,
                    trip_id,
                    archive["archive_id"],
                    *state,
                    archive["fetched_at"],
                )
        expected += [(*version, None) for version in open_versions.values()]
    assert_same_rows(timetables.trip_versions(spark, folder), expected)


def test_merge_closes_and_reopens_versions_and_is_idempotent(spark, warehouse):
    payloads = [
        make_archive(),
        make_archive(),
        b"?",
        make_archive(trips="trip_id\n"),
        make_archive(),
        make_archive(trips="trip_id\nT1\n"),
    ]
    merge_archives(archives(spark, make_archive(), first_id=9, operator=2), warehouse)
    for archive_count in (2, 4, 4, 6, 3):
        merge_archives(archives(spark, *payloads[:archive_count]), warehouse)
    versions_df = read_versions(warehouse)
    assert_same_rows(
        versions_df.selectExpr(
            "operator_id", "archive_id", "route_id", "day(valid_from)", "day(valid_to)"
        ),
        [
            (1, 1, "Red", 1, 4),
            (1, 5, "Red", 5, 6),
            (1, 6, None, 6, None),
            (2, 9, "Red", 9, None),
        ],
    )


def test_merge_handles_out_of_order_archives(spark, warehouse):
    monthly_trips = [
        "T1,Red\nT2,Red\nT3,Red",
        "T1,Blue\nT2,Red\nT4,Red",
        "T1,Red\nT2,Red\nT4,Red",
        "T1,Red\nT3,Red",
    ]
    payloads = [
        make_archive(trips=f"trip_id,route_id\n{trips}") for trips in monthly_trips
    ]
    rows_by_id = {
        n: (n, 1, datetime(2026, n, 1), payload)
        for n, payload in enumerate(payloads, start=1)
    }
    for batch_ids in ([3], [1], [2, 4]):
        merge_archives(
            make_df(spark, "schedule_archives", [rows_by_id[n] for n in batch_ids]),
            warehouse,
        )
    assert_same_rows(
        read_versions(warehouse).selectExpr(
            "trip_id", "route_id", "archive_id", "month(valid_to)"
        ),
        [
            ("T1", "Red", 1, 2),
            ("T1", "Blue", 2, 3),
            ("T1", "Red", 3, None),
            ("T2", "Red", 1, 4),
        ]
        + [("T3", "Red", 1, 2), ("T3", "Red", 4, None), ("T4", "Red", 2, 4)],
    )


def test_read_member_preserves_bare_carriage_returns(spark):
    payloads_df = archives(
        spark,
        make_archive(stops='stop_id,stop_name\r\nA,North\rGate\r\nB,"\r"\nC,end\r'),
    ).select("payload")
    result = read_member(payloads_df, "stops", ["stop_id", "stop_name"])
    assert_same_rows(result, [("A", "North\rGate"), ("B", "\r"), ("C", "end\r")])


def test_incremental_refresh_inspects_only_new_archives(spark, warehouse):
    for archives_df in (
        archives(spark, make_archive(), b"?"),
        archives(spark, make_archive(), b"?", make_archive()),
    ):
        counts_df = schedule.refresh_schedule(archives_df, warehouse)
    assert {row.archive_id for row in counts_df.collect()} == {3}
    archive_log_df = warehouse.table(schedule.ARCHIVE_LOG).read()
    assert_same_rows(
        archive_log_df.groupBy("archive_id").count(), [(1, 3), (2, 3), (3, 3)]
    )


def test_failed_refresh_leaves_all_tables_on_same_version(
    spark, warehouse, monkeypatch
):
    def make_labeled_archive(label: str) -> bytes:
        return make_archive(
            stops=f"stop_id\n{label}",
            trips=f"trip_id\n{label}",
            stop_times=f"trip_id\n{label}",
        )

    def read_labels() -> set[str]:
        return {
            warehouse.stops.first().stop_id,
            warehouse.trips.first().trip_id,
            warehouse.stop_times.first().trip_id,
        }

    def fail_on_read(df, name, columns):
        return read_member(df, name, columns).filter(
            f"'{name}' != 'stop_times' OR isnull(raise_error('lost'))"
        )

    def fail_on_overwrite(table, df, overwrite=Table.overwrite):
        overwrite(
            table,
            df.filter(
                f"'{table.spec.name}' != 'stop_times' OR isnull(raise_error('lost'))"
            ),
        )

    schedule.refresh_schedule(archives(spark, make_labeled_archive("old")), warehouse)
    archives_df = archives(
        spark, make_labeled_archive("old"), make_labeled_archive("new")
    )
    failures = {
        "old": (schedule, "read_member", fail_on_read),
        "new": (Table, "overwrite", fail_on_overwrite),
    }
    for expected, failure in failures.items():
        with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
            patch.setattr(*failure)
            schedule.refresh_schedule(archives_df, warehouse)
        assert read_labels() == {expected}
    warehouse.timetable.finish()
    assert (
        read_labels()
        == {read_stored_timetable(warehouse, "stop_times").first()[0]}
        == {"new"}
    )


def test_bucket_count_scales_with_data_and_update_rewrites_only_affected_bucket(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(schedule, "BYTES_PER_BUCKET", 400)
    schedule.apply_archives(archives(spark, make_archive()), warehouse, "one")
    assert warehouse.timetable.note().buckets == 1
    new_operator_rows = [
        (100 + operator, operator, datetime(2026, 10, 1), make_archive())
        for operator in range(2, 21)
    ]
    schedule.apply_archives(
        make_df(spark, "schedule_archives", new_operator_rows), warehouse, "many"
    )
    assert warehouse.timetable.note().buckets == 8

    trips_dir = Path(warehouse.root.path, "trips.parquet")
    files_before = set(trips_dir.rglob("*.parquet"))
    schedule.apply_archives(
        archives(spark, make_archive(trips="trip_id\nnew"), first_id=2),
        warehouse,
        "update",
    )
    assert (
        len({path.parent for path in files_before ^ set(trips_dir.rglob("*.parquet"))})
        == 1
    )
    assert_same_rows(
        warehouse.trips.groupBy("trip_id").count(), [("T1", 19), ("new", 1)]
    )
