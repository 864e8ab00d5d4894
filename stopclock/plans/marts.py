"""The route and hour mart tables, which are read by dashboards and refreshed by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.operators.marts import COMBINED_MART_KEY, MEASURES, aggregate_measures
from stopclock.session import run_jobs_concurrently
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import Warehouse

ROUTE_MART = TableSpec(
    "on_time_performance_by_route", {"route_id": "string"} | MEASURES
)
HOUR_MART = TableSpec(
    "on_time_performance_by_hour", {"scheduled_hour": "int"} | MEASURES
)
_MARTS = {"route": ROUTE_MART, "hour": HOUR_MART}


def publish_marts(
    delay_counts: DataFrame,
    warehouse: Warehouse,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> None:
    """Overwrite both marts from a ``combined_mart_histogram`` result. Neither is written until both are computed."""
    with Scratch(warehouse.spark) as scratch:
        combined_df = scratch.keep(
            aggregate_measures(delay_counts, list(COMBINED_MART_KEY), tolerance)
        )

        def publish_mart(mart_name: str) -> None:
            warehouse.table(_MARTS[mart_name]).overwrite(
                combined_df.filter(F.col("mart") == mart_name)
            )

        run_jobs_concurrently(warehouse.spark, publish_mart, _MARTS)


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Return the union of both mart tables, with a ``mart`` column identifying the source."""
    route_df, hour_df = (
        warehouse.table(spec).read().withColumn("mart", F.lit(mart_name))
        for mart_name, spec in _MARTS.items()
    )
    return route_df.unionByName(hour_df, allowMissingColumns=True).select(
        *COMBINED_MART_KEY, *MEASURES
    )
