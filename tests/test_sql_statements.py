"""Tests that each query with a DuckDB reference statement returns the same columns, types and rows."""

import pytest

from stopclock.queries import catalog, load_duckdb_statements
from tests.compare import assert_matches_sql, run_ahead

QUERIES = catalog()
STATEMENTS = load_duckdb_statements()


@pytest.fixture(scope="module")
def matching_rows(request, spark, folder):
    def compare_with_duckdb(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, folder), folder, STATEMENTS[name]
        )

    with run_ahead(request, compare_with_duckdb) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_statement(matching_rows, name):
    assert matching_rows[name].result() > 0
