"""Publish the seven models as named views for SQL users."""

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators import marts, quality, staging
from stopclock.operators.events import arrival_events
from stopclock.operators.performance import trip_performance
from stopclock.plans.catalog_views import build_view_statements
from stopclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ModelError(RuntimeError):
    """Raised when a model cannot be built."""


def _get_model_builders(
    warehouse: Warehouse, tolerance: Tolerance, zone: str
) -> dict[str, Callable[[], DataFrame]]:
    def build_events() -> DataFrame:
        return arrival_events(warehouse.trip_updates, warehouse.stop_times, zone)

    return {
        "stg_stops": lambda: staging.stage_stops(warehouse.stops),
        "stg_trips": lambda: staging.stage_trips(warehouse.trips),
        "stg_stop_times": lambda: staging.stage_stop_times(warehouse.stop_times),
        "stg_trip_updates": lambda: staging.stage_trip_updates(
            warehouse.trip_updates, zone
        ),
        "int_trip_performance": lambda: trip_performance(
            warehouse.trip_updates, warehouse.stop_times, zone
        ),
        "on_time_performance_by_route": lambda: marts.build_route_mart(
            build_events(), tolerance
        ),
        "on_time_performance_by_hour": lambda: marts.by_hour(build_events(), tolerance),
    }


def get_models_with_checks(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the staging models that have data quality checks, keyed by name."""
    builders = _get_model_builders(warehouse, DEFAULT_TOLERANCE, DEFAULT_ZONE)
    return {
        name: builders[name]() for name in {key.model for key in quality.KEY_COLUMNS}
    }


def count_malformed(warehouse: Warehouse) -> dict[str, int]:
    """Count the malformed values that the models convert to null, for each raw column that has any."""
    history = warehouse.trip_updates
    malformed_strings = quality.find_malformed_values(
        warehouse.stops, warehouse.trips, warehouse.stop_times, history
    )
    malformed_df = malformed_strings.unionByName(quality.find_malformed_epochs(history))
    counts = malformed_df.groupBy(F.concat_ws(".", "table_name", "column_name")).sum(
        "row_count"
    )
    return dict(sorted(counts.collect()))


def publish_models(
    warehouse: Warehouse,
    database: str | None = None,
    strict: bool = False,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> list[str]:
    """Build all models from the four raw tables, register them as views and return the view names.

    By default these are temporary views, which pick up newly loaded rows when this is called again. With ``database``
    they are persistent catalog views instead, which any session can read and which are always up to date.
    Malformed values are logged; with ``strict`` they fail the build before any model is replaced.
    """
    models = {}
    for name, build_model in _get_model_builders(warehouse, tolerance, zone).items():
        try:
            models[name] = build_model()
        except PySparkException as error:
            raise ModelError(f"Cannot build {name}: {error}") from error

    if malformed_counts := count_malformed(warehouse):
        if strict:
            raise ModelError(f"Malformed values: {malformed_counts}")
        log.warning("Malformed values became null: %s", malformed_counts)

    if not database:
        for name, model in models.items():
            model.createOrReplaceTempView(name)
        return list(models)
    for name, query in build_view_statements(
        warehouse, database, tolerance, zone
    ).items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return [f"{database}.{name}" for name in models]
