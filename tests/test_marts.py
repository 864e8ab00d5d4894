"""Tests for the delay model and the marts, using a dataset small enough to verify by hand."""

from datetime import datetime

import pytest

from stopclock.functions.measures import Tolerance
from stopclock.operators import marts
from stopclock.operators.events import arrival_events
from stopclock.operators.performance import trip_performance
from stopclock.operators.quality import quality_report
from stopclock.plans.models import ModelError, publish_models
from tests.builders import make_stop_time, append_raw_file, make_df, make_prediction
from tests.compare import assert_same_rows, collect_rows, settings

STOP_TIME_ROWS = [
    make_stop_time("T1", "A", 1, "08:00:00"),
    make_stop_time("T1", "B", 2, "08:10:00"),
    make_stop_time("T1", "C", 3, "8:58:00"),
    make_stop_time("T2", "A", 1, "25:30:00"),
    make_stop_time("T3", "A", 1, "10:00:00"),
    make_stop_time("T3", "A", 3, "10:30:00"),
    make_stop_time("T4", "B", 1, "26:30:00"),
]
# Each case is (trip, route, service date, stop, predicted arrival, expected delays).
CASES = [
    ("T1", "Red", "20240115", "A", 1705323480, [-120]),
    ("T1", "Red", "20240115", "A", 1705323479, [-121]),
    ("T1", "Red", "20240115", "B", 1705324500, [300]),
    ("T1", "Red", "20240115", "C", 1705327381, [301]),
    ("T1", "Red", "20240116", "B", None, [None]),
    ("T2", "Owl", "20240701", "A", 1719898260, [60]),
    ("T3", "Loop", "20240115", "A", 1705330830, [30, -1770]),
    ("T4", "Owl", "20240309", "B", 1710055800, [3600]),
    ("T4", "Owl", "20241102", "B", 1730615400, [-3600]),
    ("X9", "Red", "20240115", "A", 1705338000, []),
]
HISTORY_ROWS = [
    make_prediction(
        trip_id=trip,
        route_id=route,
        start_date=date,
        stop_id=stop,
        arrival_time=arrival,
    )
    for trip, route, date, stop, arrival, _ in CASES
]
EXPECTED_ROUTE_MART = [
    ("Owl", 3, 20.0, 60.0, 1, 33.3),
    ("Loop", 2, -870.0, -870.0, 1, 50.0),
    ("Red", 4, 90.0, 90.0, 2, 50.0),
]


def events(spark, history_rows=HISTORY_ROWS, stop_time_rows=STOP_TIME_ROWS, **options):
    return arrival_events(
        make_df(spark, "trip_updates", history_rows),
        make_df(spark, "stop_times", stop_time_rows),
        **options
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_delays_are_wall_clock_differences_in_any_session_time_zone(
    spark, session_zone
):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        performance_df = trip_performance(
            make_df(spark, "trip_updates", HISTORY_ROWS),
            make_df(spark, "stop_times", STOP_TIME_ROWS),
        )
        expected = [(trip, delay) for trip, *_, delays in CASES for delay in delays]
        assert_same_rows(
            performance_df.select("trip_id", "arrival_delay_seconds"), expected
        )
        assert performance_df.filter(
            "trip_id = 'T2'"
        ).first().scheduled_arrival_timestamp == datetime(2024, 7, 2, 1, 30)


def test_route_mart_sorts_worst_route_first(spark):
    assert collect_rows(marts.build_route_mart(events(spark))) == EXPECTED_ROUTE_MART


def test_hour_mart_groups_and_sorts_by_scheduled_hour(spark):
    assert collect_rows(marts.by_hour(events(spark))) == [
        (1, 1, 60.0, 60.0, 1, 100.0),
        (2, 2, 0.0, 0.0, 0, 0.0),
        (8, 4, 90.0, 90.0, 2, 50.0),
        (10, 2, -870.0, -870.0, 1, 50.0),
    ]


def test_duplicates_on_both_join_sides_only_scale_counts(spark):
    expected = [
        (route, total * 6, mean, median, on_time * 6, pct)
        for route, total, mean, median, on_time, pct in EXPECTED_ROUTE_MART
    ]
    assert (
        collect_rows(
            marts.build_route_mart(events(spark, HISTORY_ROWS * 2, STOP_TIME_ROWS * 3))
        )
        == expected
    )


def test_time_zone_and_tolerance_are_configurable(spark):
    chicago_events_df = events(
        spark, [make_prediction(3600 + 90)], zone="America/Chicago"
    )
    assert collect_rows(
        marts.build_route_mart(chicago_events_df, Tolerance(0, 60))
    ) == [("Red", 1, 90.0, 90.0, 0, 0.0)]


def test_mean_delay_does_not_overflow_with_many_unset_times(spark):
    counts_df = spark.sql(
        "SELECT 'Red' AS route_id, -1800000000L AS delay_seconds, 1000000000000L AS weight"
    )
    assert collect_rows(marts.aggregate_measures(counts_df, ["route_id"])) == [
        ("Red", 10**12, -1.8e9, -1.8e9, 0, 0.0)
    ]


def test_quality_report_counts_nulls_and_duplicates_separately(spark):
    models = {
        "stg_stops": make_df(
            spark,
            "stops",
            [{"stop_id": value} for value in ("a", "a", "a", "b", "", None, None)],
        ),
        "stg_trips": make_df(spark, "trips", []),
        "stg_trip_updates": make_df(
            spark, "trip_updates", [make_prediction(trip_id="")] * 2
        ),
    }
    report = collect_rows(quality_report(models))
    assert len(report) == 6
    assert sorted(row[:4] for row in report if not row[4]) == [
        ("stg_stops", "stop_id", "not_null", 2),
        ("stg_stops", "stop_id", "unique", 1),
    ]


@pytest.fixture
def loaded(warehouse):
    for name, rows in {
        "stops": [],
        "trips": [],
        "stop_times": STOP_TIME_ROWS,
        "trip_updates": HISTORY_ROWS,
    }.items():
        append_raw_file(warehouse.root.path, name, rows)
    return warehouse


def test_republishing_picks_up_new_rows_and_reports_malformed_rows(
    spark, loaded, caplog
):
    publish_models(loaded, strict=True)
    assert_same_rows(
        spark.sql("SELECT * FROM on_time_performance_by_route"), EXPECTED_ROUTE_MART
    )

    append_raw_file(
        loaded.root.path,
        "trip_updates",
        [make_prediction(start_date="soon"), make_prediction(feed_timestamp=10**15)],
    )
    with pytest.raises(ModelError, match="trip_updates.start_date"):
        publish_models(loaded, strict=True)
    assert spark.table("stg_trip_updates").count() == len(HISTORY_ROWS)

    publish_models(loaded)
    assert spark.table("stg_trip_updates").count() == len(HISTORY_ROWS) + 2
    assert (
        "{'trip_updates.feed_timestamp': 1, 'trip_updates.start_date': 1}"
        in caplog.text
    )


def test_models_published_to_database_are_visible_to_other_sessions(spark, loaded):
    assert len(publish_models(loaded, database="default")) == 7
    assert_same_rows(
        spark.newSession().table("default.on_time_performance_by_route"),
        EXPECTED_ROUTE_MART,
    )


def test_missing_raw_table_raises_error_with_model_name(warehouse):
    with pytest.raises(ModelError, match="stg_stops"):
        publish_models(warehouse)
