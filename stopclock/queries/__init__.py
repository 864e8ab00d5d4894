"""Every report and job as a function of ``(spark, folder)``, where ``folder`` is a warehouse of raw tables.

These functions never write to ``folder``. A query that runs a job writes to a scratch warehouse in the cluster's
shared folder and returns the job's output, so it serves as a dry run of the job on real data.

Where a result can be expressed in SQL, ``sql/`` holds a DuckDB reference implementation, written for clarity
rather than scale. The tests compare each query with its reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"
_SHARED_SQL_FILE = "shared_relations.sql"


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def prepend_shared_relations(select_sql: str) -> str:
    """Prepend the shared CTEs (events, visits and so on) to a DuckDB ``SELECT``."""
    return f"{(_SQL_DIR / _SHARED_SQL_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def load_duckdb_statements() -> dict[str, str]:
    """Load the DuckDB reference statements, keyed by query name. They expect views named after the raw tables."""
    return {
        sql_file.name.removesuffix(".sql"): prepend_shared_relations(
            sql_file.read_text(encoding="utf-8")
        )
        for sql_file in sorted(_SQL_DIR.iterdir(), key=str)
        if sql_file.name != _SHARED_SQL_FILE
    }
