"""End-to-end CLI tests, from input files to reports."""

import pytest

from stopclock import cli
from stopclock.plans.daily_mart import DAILY_MART
from stopclock.plans.history import (
    COMPACTED_HISTORY,
    LATEST_PREDICTIONS,
    QUARANTINED_HISTORY,
)
from stopclock.plans.marts import ROUTE_MART
from stopclock.plans.trip_versions import TRIP_VERSIONS
from stopclock.streaming import punctuality, tracking
from tests.builders import (
    make_archive,
    append_raw_file,
    line,
    make_prediction,
    put,
    make_snapshot,
)
from tests.compare import assert_same_rows

TWO_EVENT_ROUTE_MART = [("Red", 2, 230.0, 230.0, 1, 50.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory seeded with one archive and one snapshot."""
    put(tmp_path / "archives/20261020T030000Z.zip", make_archive())
    put(
        tmp_path / "snapshots/feed_id=1/20261021T115000Z.pb",
        make_snapshot(make_prediction(60), make_prediction(400)),
    )
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_batch_jobs_populate_warehouse_for_reports(spark, run, warehouse, tmp_path):
    assert run("refresh ~/archives ~/warehouse") == cli.OK
    assert run("cycle ~/snapshots ~/warehouse") == cli.OK
    assert_same_rows(warehouse.table(ROUTE_MART).read(), TWO_EVENT_ROUTE_MART)

    assert run("report on_time_by_route ~/warehouse --output ~/report") == cli.OK
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), TWO_EVENT_ROUTE_MART)

    assert run("refresh ~/archives ~/warehouse --rescore --late 400") == cli.OK
    assert warehouse.table(ROUTE_MART).read().first().pct_on_time == 100.0

    for job in (
        "check",
        "models",
        "compact",
        "quarantine",
        "merge-latest",
        "daily-mart",
        "versions ~/archives",
    ):
        assert run(f"{job} ~/warehouse") == cli.OK
    counts = [
        warehouse.table(spec).read().count()
        for spec in (
            COMPACTED_HISTORY,
            QUARANTINED_HISTORY,
            LATEST_PREDICTIONS,
            DAILY_MART,
            TRIP_VERSIONS,
        )
    ]
    assert counts == [2, 0, 1, 1, 1]


def test_streaming_jobs_load_input_files_into_live_tables(run, warehouse, tmp_path):
    for command in (
        "watch archives ~/archives",
        "follow marts",
        "watch snapshots ~/snapshots",
        "follow marts",
    ):
        assert run(f"{command} ~/warehouse --once") == cli.OK
    assert_same_rows(warehouse.table(ROUTE_MART).read(), TWO_EVENT_ROUTE_MART)

    put(tmp_path / "landing/a.jsonl", line())
    for command in ("watch landing ~/landing", "follow delays", "follow trips"):
        assert run(f"{command} ~/warehouse --once") == cli.OK
    assert [
        warehouse.table(spec).read().count()
        for spec in (punctuality.DELAYS, tracking.TRIP_BOARD)
    ] == [3, 1]


def test_report_accepts_query_parameters(spark, run, odd_folder, tmp_path):
    assert run(f"report worst_hours {odd_folder} --set k=3 --output ~/hours") == cli.OK
    assert (
        run(
            f"report route_disruptions {odd_folder} --set as_of=2026-01-01 --output ~/routes"
        )
        == cli.OK
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("hours", "routes")
    ] == [3, 0]
    assert run(f"report worst_hours {odd_folder} --set n=3") == cli.JOB_FAILED


def test_import_history_is_idempotent(run, warehouse, tmp_path):
    append_raw_file(tmp_path / "export", "trip_updates", [make_prediction()])
    for _ in range(2):
        assert run("import-history ~/export/trip_updates.parquet ~/warehouse") == cli.OK
    assert_same_rows(warehouse.trip_updates, [tuple(make_prediction().values())])


def test_exit_code_distinguishes_bad_data_from_job_failure(run, warehouse, tmp_path):
    assert run("check ~/warehouse") == cli.JOB_FAILED
    assert run("land ~/snapshots ~/landing") == cli.OK

    # Both files are deliberately corrupt.
    put(tmp_path / "landing/cut.jsonl", line()[:-5])
    put(tmp_path / "archives/20261021T030000Z.zip", b"")
    assert run("load ~/landing ~/warehouse") == cli.BAD_DATA
    assert warehouse.trip_updates.count() == 2
    assert run("extract ~/archives ~/members") == cli.BAD_DATA

    put(
        tmp_path / "archives/20261022T030000Z.zip",
        make_archive(stops="stop_id\nA\nA\n"),
    )
    assert run("refresh ~/archives ~/warehouse") == cli.OK
    assert run("check ~/warehouse") == cli.BAD_DATA
