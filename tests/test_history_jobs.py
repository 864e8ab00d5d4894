"""Tests for reruns and incremental runs of the jobs that derive tables from the history."""

from datetime import date, datetime
from pathlib import Path

import pytest

from stopclock.plans import history
from stopclock.plans.daily_mart import DAILY_MART, DailyMart
from stopclock.queries import load_duckdb_statements, ingestion
from stopclock.schemas import TRIP_UPDATES
from stopclock.sources.storage import Scratch
from stopclock.sources.warehouse import HISTORY
from tests import brute_force
from tests.builders import (
    EIGHT_AM_EPOCH,
    make_stop_time,
    append_raw_file,
    make_df,
    line,
    make_prediction,
)
from tests.compare import assert_matches_sql, assert_same_rows, select

FIRST_DAY = date(2026, 10, 21)
SECOND_DAY = date(2026, 10, 22)


def make_next_day_prediction(delay: int) -> dict:
    return make_prediction(86400 + delay, start_date="20261022")


def test_compaction_overwrites_output_only_if_row_counts_reconcile(
    spark, warehouse, monkeypatch
):
    updates_df = make_df(
        spark,
        "trip_updates",
        [make_prediction(), make_prediction(), make_prediction(start_date="?")],
    )
    history.compact_history(
        make_df(spark, "trip_updates", [make_next_day_prediction(0)]), warehouse
    )
    history.compact_history(updates_df, warehouse)

    monkeypatch.setattr(Scratch, "keep", lambda _, staged_df: staged_df.limit(1))
    with pytest.raises(RuntimeError, match="nothing was published"):
        history.compact_history(updates_df, warehouse)
    table = warehouse.table(history.COMPACTED_HISTORY)
    assert_same_rows(
        table.read().select("service_date", "copy_count"), [(FIRST_DAY, 2), (None, 1)]
    )
    assert "2026-10-21" in table.partitions()


def test_quarantine_is_idempotent(spark, warehouse):
    updates_df = make_df(
        spark, "trip_updates", [make_prediction(), make_prediction(arrival_time=0)]
    )
    for _ in range(2):
        counts_df = history.quarantine_predictions(updates_df, warehouse)
    assert_same_rows(counts_df, [(FIRST_DAY, "clean", 1), (FIRST_DAY, "zero_time", 1)])
    assert (
        warehouse.table(history.CLEAN_HISTORY).read().first().asDict()
        == make_prediction()
    )


def test_merged_predictions_match_latest_visits_across_history_and_landing_files(
    spark, folder, tmp_path
):
    landing_records = brute_force.parse_landing_records(
        brute_force.table(folder, "landing_files")
    )
    append_raw_file(
        tmp_path,
        "trip_updates",
        brute_force.table(folder, "trip_updates") + landing_records,
    )
    expected = select(tmp_path, f"SELECT {', '.join(TRIP_UPDATES)} FROM visits")
    assert_same_rows(ingestion.merge_latest_predictions(spark, folder), expected)


def test_upsert_replaces_entire_row_and_ignores_stale_predictions(spark, warehouse):
    history.merge_predictions(
        make_df(
            spark, "trip_updates", [make_prediction(), make_prediction(stop_id="B")]
        ),
        warehouse,
    )
    contents = [
        line(arrival_time=None, feed_timestamp=EIGHT_AM_EPOCH),
        line(stop_id="B", arrival_time=1, feed_timestamp=1),
        line(stop_id="C") + "\n\n",
    ]
    files_df = make_df(
        spark,
        "landing_files",
        [(n, 1, "f", datetime(2027, 1, 1), text) for n, text in enumerate(contents)],
    )
    for _ in range(2):
        history.merge_landing_files(files_df, warehouse)
    latest_df = warehouse.table(history.LATEST_PREDICTIONS).read()
    assert_same_rows(
        latest_df.select("stop_id", "arrival_time"),
        [("A", None), ("B", EIGHT_AM_EPOCH)],
    )


@pytest.mark.parametrize("loads", [1, 5])
def test_daily_mart_is_independent_of_load_boundaries(spark, odd_folder, loads):
    result = ingestion.incremental_daily_mart(spark, odd_folder, loads)
    assert_matches_sql(
        result, odd_folder, load_duckdb_statements()["incremental_daily_mart"]
    )


def test_daily_mart_rebuild_fails_if_applied_loads_are_missing_from_history(
    spark, warehouse
):
    mart = DailyMart(warehouse, make_df(spark, "stop_times", [make_stop_time()]))
    mart.apply("elsewhere", make_df(spark, "trip_updates", [make_prediction()]))
    with pytest.raises(ValueError, match="elsewhere"):
        mart.rebuild(FIRST_DAY, SECOND_DAY)
    assert mart.read().count() == 1


def test_daily_mart_resumes_after_failure_applies_late_data_and_rebuilds_date_range(
    spark, warehouse, monkeypatch
):
    def read_metrics():
        return mart.read().select(
            "service_date", "total_stop_events", "median_delay_seconds"
        )

    mart = DailyMart(warehouse, make_df(spark, "stop_times", [make_stop_time()]))
    warehouse.table(HISTORY).append_load(
        make_df(
            spark, "trip_updates", [make_prediction(10), make_next_day_prediction(50)]
        ),
        "first",
    )
    assert mart.catch_up() == ["first"]
    second_day_partition = Path(
        warehouse.table(DAILY_MART).location.path, f"service_date={SECOND_DAY}"
    )
    second_day_files = set(second_day_partition.iterdir())

    warehouse.table(HISTORY).append_load(
        make_df(spark, "trip_updates", [make_prediction(20)]), "late"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DailyMart, "_measures", lambda *_: 1 / 0)
        mart.catch_up()
    assert (mart.catch_up(), mart.catch_up()) == (["late"], [])
    assert_same_rows(read_metrics(), [(FIRST_DAY, 2, 15.0), (SECOND_DAY, 1, 50.0)])

    DailyMart(
        warehouse, make_df(spark, "stop_times", [make_stop_time(clock="07:59:00")])
    ).rebuild(FIRST_DAY, FIRST_DAY)
    assert_same_rows(read_metrics(), [(FIRST_DAY, 2, 75.0), (SECOND_DAY, 1, 50.0)])
    assert set(second_day_partition.iterdir()) == second_day_files

    DailyMart(warehouse, make_df(spark, "stop_times", [])).rebuild(FIRST_DAY, FIRST_DAY)
    assert_same_rows(read_metrics(), [(SECOND_DAY, 1, 50.0)])
    mart.apply(
        "both",
        make_df(
            spark, "trip_updates", [make_prediction(5), make_next_day_prediction(70)]
        ),
    )
    assert_same_rows(read_metrics(), [(FIRST_DAY, 1, 5.0), (SECOND_DAY, 2, 60.0)])
