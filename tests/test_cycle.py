"""Tests for the ingestion cycle, from feed snapshots to marts."""

from datetime import UTC, datetime, timedelta

import pytest

from stopclock.plans import cycle
from stopclock.plans.marts import ROUTE_MART, read_marts
from tests.builders import make_stop_time, make_df, make_prediction, make_snapshot
from tests.compare import assert_same_rows


def run(spark, warehouse, *payloads):
    rows = [
        (snapshot_id, 1, datetime(2026, 10, 21, 12), payload)
        for snapshot_id, payload in enumerate(payloads)
    ]
    return cycle.run_cycle(
        make_df(spark, "feed_snapshots", rows),
        make_df(spark, "stop_times", [make_stop_time()]),
        warehouse,
    )


def test_cycle_processes_only_new_snapshots_and_logs_unreadable_ones(
    spark, warehouse, caplog
):
    # The second payload is deliberately corrupt.
    payloads = [
        make_snapshot(make_prediction(0)),
        b"\xff",
        make_snapshot(make_prediction(400)),
    ]
    assert run(spark, warehouse, *payloads[:2]) == "cycle-00000001"
    assert run(spark, warehouse, *payloads) == "cycle-00000002"
    assert caplog.text.count("1 unreadable snapshots") == 1
    metrics = (2, 200.0, 200.0, 1, 50.0)
    assert_same_rows(
        read_marts(warehouse),
        [("route", "Red", None, *metrics), ("hour", None, 8, *metrics)],
    )
    ingested_at = warehouse.trip_updates.first().ingested_at.replace(tzinfo=UTC)
    assert timedelta(0) < datetime.now(UTC) - ingested_at < timedelta(minutes=30)


def test_cycle_reports_and_resumes_from_failed_stage(spark, warehouse, monkeypatch):
    def crash(*_):
        raise OSError("lost")

    def load_and_crash(*args, load=cycle.load_landing, **kwargs):
        crash(load(*args, **kwargs))

    with monkeypatch.context() as patch, pytest.raises(
        cycle.StageFailed, match="stage 'load'"
    ):
        patch.setattr(cycle, "load_landing", load_and_crash)
        run(spark, warehouse, make_snapshot(make_prediction()))
    assert not warehouse.table(ROUTE_MART).exists()

    monkeypatch.setattr(cycle, "landing_plan", crash)
    with monkeypatch.context() as patch, pytest.raises(
        cycle.StageFailed, match="stage 'transform'"
    ):
        patch.setattr(cycle, "publish_marts", crash)
        run(spark, warehouse, make_snapshot(make_prediction()))

    monkeypatch.setattr(cycle, "load_landing", crash)
    assert run(spark, warehouse, make_snapshot(make_prediction())) == "cycle-00000001"
    assert_same_rows(
        warehouse.table(ROUTE_MART).read(), [("Red", 1, 0.0, 0.0, 1, 100.0)]
    )
