"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stopclock.queries import prepend_shared_relations
from stopclock.schemas import RAW_TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
    return connection


def select(folder: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference shared relations such as ``delay_events`` and ``scored_visits``."""
    return connect_duckdb(folder).sql(prepend_shared_relations(query)).fetchall()


def assert_matches_sql(df: DataFrame, folder: str | Path, query: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return len(actual)


@contextmanager
def run_ahead(request, check: Callable[[str], object]) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool for the ``name`` parameter of each selected test in the module.

    Small Spark jobs mostly wait, so running them concurrently is much faster. Each test then reads its own future.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as executor:
        yield {name: executor.submit(check, name) for name in names}
        executor.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
