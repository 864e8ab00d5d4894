"""Tests that every query succeeds on empty tables (a fresh install) and on numeric and date boundary values."""

import random
from datetime import datetime

import pytest

from stopclock.queries import catalog
from stopclock.schemas import RAW_TABLES, RECORD_SCHEMA
from tests.builders import append_raw_file
from tests.compare import run_ahead
from tests.odd_tables import make_edge_case_tables

EMPTY_INPUT_ROW_COUNTS = {
    "build_models": 7,
    "lasting_models": 21,
    "quality_report": 6,
    "timezone_skew_audit": 1,
}


def make_extreme_tables() -> dict[str, list]:
    """Return the edge-case tables with boundary values deliberately injected into some predictions."""
    rng = random.Random(0)
    tables = make_edge_case_tables(seed=2)
    boundary_values = {
        name: [2**63 - 1, -(2**63), -1]
        for name, dtype in RECORD_SCHEMA.items()
        if dtype == "bigint"
    } | {
        "start_date": ["00010101", "15821010", "99991231"],
        "ingested_at": [
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(9998, 1, 1),
        ],
    }
    for row in tables["trip_updates"]:
        row.update(
            {
                name: rng.choice(values)
                for name, values in boundary_values.items()
                if rng.random() < 0.02
            }
        )
    return tables


@pytest.fixture(scope="module", params=["empty", "extreme"])
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory, case):
    data_dir = tmp_path_factory.mktemp(case)
    tables = make_extreme_tables() if case == "extreme" else {}
    for table in RAW_TABLES:
        append_raw_file(data_dir, table, tables.get(table, []))
    with run_ahead(
        request, lambda name: catalog()[name](spark, str(data_dir)).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", catalog())
def test_query_runs(results, case, name):
    row_count = len(results[name].result())
    assert (
        row_count > 0
        if case == "extreme"
        else row_count == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    )
