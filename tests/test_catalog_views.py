"""Tests that persistent catalog views match the DataFrame models and stay up to date in read-only sessions."""

from datetime import datetime

import pytest

from stopclock.plans.history import import_history
from stopclock.plans.models import publish_models
from stopclock.plans.schedule import refresh_schedule
from stopclock.queries import models
from stopclock.schemas import TIMETABLE_SCHEMAS
from tests import brute_force
from tests.builders import make_archive, append_raw_file, make_df, make_prediction
from tests.compare import assert_same_rows, select
from tests.test_extreme_inputs import make_extreme_tables
from tests.test_scale import get_executed_plan


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE lasting")
    yield "lasting"
    spark.sql("DROP DATABASE lasting CASCADE")


def test_views_match_dataframe_models(spark, warehouse, database):
    for name, rows in make_extreme_tables().items():
        append_raw_file(warehouse.root.path, name, rows)
    for model, view in zip(
        publish_models(warehouse), publish_models(warehouse, database), strict=True
    ):
        assert spark.table(view).dtypes == spark.table(model).dtypes
        # Compare as strings because some timestamps are outside Python's datetime range.
        assert_same_rows(
            *(
                spark.table(name).selectExpr("string(struct(*))")
                for name in (view, model)
            )
        )


def test_mart_plans_convert_timezone_once_and_avoid_sort_merge_and_broadcast_joins(
    spark, warehouse, database
):
    for name, rows in make_extreme_tables().items():
        append_raw_file(warehouse.root.path, name, rows)
    for mart in publish_models(warehouse, database)[-2:]:
        plan = get_executed_plan(spark.table(mart))
        assert plan.count("from_utc_timestamp") == 1 and "convert_timezone" not in plan
        assert "SortMergeJoin" not in plan and "Broadcast" not in plan


def test_existing_reader_session_sees_newly_loaded_data(spark, warehouse, database):
    refresh_schedule(
        make_df(
            spark, "schedule_archives", [(1, 1, datetime(2026, 10, 1), make_archive())]
        ),
        warehouse,
    )
    import_history(make_df(spark, "trip_updates", []), warehouse)
    view_names = publish_models(warehouse, database)
    reader_session = spark.newSession()
    assert [reader_session.table(name).count() for name in view_names] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    import_history(
        make_df(
            spark, "trip_updates", [make_prediction(), make_prediction(route_id="Blue")]
        ),
        warehouse,
        "next",
    )
    assert [reader_session.table(name).count() for name in view_names] == [
        1,
        1,
        1,
        2,
        2,
        2,
        1,
    ]


def test_view_counts_match_reference_at_each_stage(spark, odd_folder, tmp_path):
    history = brute_force.table(odd_folder, "trip_updates")
    loaded_history = history + brute_force.snapshot_records(odd_folder)
    expected = []
    stages = {
        "published": (history, brute_force.table),
        "loaded": (loaded_history, brute_force.table),
    }
    for stage, (trip_updates, read_timetable) in (
        stages | {"refreshed": (loaded_history, brute_force.newest_records)}
    ).items():
        raw_tables = {"trip_updates": trip_updates} | {
            name: read_timetable(odd_folder, name) for name in TIMETABLE_SCHEMAS
        }
        for name, rows in raw_tables.items():
            append_raw_file(tmp_path / stage, name, rows)
            expected.append((stage, f"stg_{name}", len(rows), None, None))
        (match_counts,) = select(
            tmp_path / stage, "SELECT count(*), NULL, NULL FROM matches"
        )
        expected.append((stage, "int_trip_performance", *match_counts))
        for mart, group_key in (("route", "route_id"), ("hour", "scheduled_hour")):
            totals_query = f"SELECT count(DISTINCT [{group_key}]), count(*), count_if(on_time) FROM delay_events"
            expected.append(
                (
                    stage,
                    f"on_time_performance_by_{mart}",
                    *select(tmp_path / stage, totals_query)[0],
                )
            )
    assert_same_rows(models.lasting_models(spark, odd_folder), expected)
