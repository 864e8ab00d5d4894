"""SCD Type 2 history of the trip attributes that the daily refresh overwrites.

An edition is valid from its fetch time until the next edition's. Merging one subtracts that period from the stored
versions, inserts the edition's trips, and merges adjacent identical versions, so archives may arrive in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.operators.editions import EDITION_ORDER, list_editions, edition_window
from stopclock.operators.skew import filter_files_by_id
from stopclock.sources.archives import inspect_archives, read_member
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec, distinct_values, new_load_id
from stopclock.sources.warehouse import Warehouse

_TRACKED_COLUMNS = ["route_id", "service_id", "trip_headsign", "direction_id"]
_TRIP_KEY = ["operator_id", "trip_id"]
_EDITION = {
    "operator_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "archive_id": "bigint",
}
# Partition value for current versions. It sorts after every yyyy-MM value.
_OPEN_PARTITION = "open"

VERSION_SCHEMA = (
    {"operator_id": "bigint", "trip_id": "string", "archive_id": "bigint"}
    | dict.fromkeys(_TRACKED_COLUMNS, "string")
    | {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}
)
# Partitioned by the month each version closed. An archive cannot affect partitions before its own month.
TRIP_VERSIONS = TableSpec(
    "trip_versions",
    VERSION_SCHEMA | {"closed_by": "bigint", "closed_in": "string"},
    ("closed_in",),
)
MERGED_EDITIONS = TableSpec.by_load("trip_version_editions", _EDITION)


def _edition_sort_key(fetched_at_col: str, archive_id_col: str) -> Column:
    """Build the struct that orders editions. Null represents an unbounded end of a period."""
    sort_key = F.struct(
        F.col(fetched_at_col).alias("fetched_at"),
        F.col(archive_id_col).alias("archive_id"),
    )
    return F.when(F.col(fetched_at_col).isNotNull(), sort_key)


def _closed_month_partition(timestamp_col: str) -> Column:
    return F.coalesce(
        F.col(timestamp_col).cast("string").substr(1, 7), F.lit(_OPEN_PARTITION)
    ).alias("closed_in")


def _get_unmerged_periods(archives: DataFrame, merged_editions: DataFrame) -> DataFrame:
    """Return the validity period (``begins``, ``ends``) of each complete archive that has not been merged."""
    unmerged_keys = archives.select(*_EDITION).join(
        merged_editions, list(_EDITION), "left_anti"
    )
    new_editions = list_editions(
        inspect_archives(filter_files_by_id(archives, unmerged_keys, "archive_id")),
        "trips",
    )
    return (
        new_editions.select(*_EDITION, F.lit(True).alias("is_new"))
        .union(merged_editions.select(*_EDITION, F.lit(False)))
        .withColumn("begins", _edition_sort_key(*EDITION_ORDER))
        .withColumn("ends", F.lead("begins").over(edition_window()))
        .filter("is_new")
    )


def _read_edition_trips(archives: DataFrame, periods: DataFrame) -> DataFrame:
    """Read the deduplicated trips of each new edition, with that edition's validity period."""
    payloads = filter_files_by_id(
        archives.select("archive_id", "payload"), periods, "archive_id"
    )
    return (
        read_member(payloads, "trips", ["trip_id", *_TRACKED_COLUMNS])
        .filter(F.col("trip_id").isNotNull())
        .groupBy("archive_id", "trip_id")
        .agg(F.min(F.struct(*_TRACKED_COLUMNS)).alias("state"))
        .join(periods, "archive_id")
        .select(*_TRIP_KEY, "state.*", "begins", "ends")
    )


def _subtract_periods(versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Clip the affected operators' versions to the gaps before, between and after ``periods``."""
    window = edition_window()
    leading_gaps = periods.groupBy("operator_id").agg(
        F.lit(None).alias("since"), F.min("begins").alias("until")
    )
    following_gaps = periods.select(
        "operator_id",
        F.col("ends").alias("since"),
        F.lead("begins").over(window).alias("until"),
    )
    return (
        versions.join(
            following_gaps.filter(F.col("since").isNotNull()).union(leading_gaps),
            "operator_id",
        )
        .select(
            *_TRIP_KEY,
            *_TRACKED_COLUMNS,
            F.greatest(_edition_sort_key("valid_from", "archive_id"), "since").alias(
                "begins"
            ),
            F.least(_edition_sort_key("valid_to", "closed_by"), "until").alias("ends"),
        )
        .filter(F.col("ends").isNull() | (F.col("begins") < F.col("ends")))
    )


def _merge_adjacent_versions(intervals: DataFrame) -> DataFrame:
    """Merge a trip's contiguous intervals with identical attributes into one version (gaps and islands)."""
    state_window = Window.partitionBy(*_TRIP_KEY, *_TRACKED_COLUMNS).orderBy("begins")
    return (
        intervals.withColumn(
            "is_first", ~F.lag("ends").over(state_window).eqNullSafe(F.col("begins"))
        )
        .withColumn("series", F.count_if("is_first").over(state_window))
        .groupBy(*_TRIP_KEY, *_TRACKED_COLUMNS, "series")
        .agg(F.min("begins").alias("begins"), F.max_by("ends", "begins").alias("ends"))
        .select(
            *_TRIP_KEY,
            *_TRACKED_COLUMNS,
            "begins.archive_id",
            F.col("begins.fetched_at").alias("valid_from"),
            F.col("ends.fetched_at").alias("valid_to"),
            F.col("ends.archive_id").alias("closed_by"),
            _closed_month_partition("ends.fetched_at"),
        )
    )


def merge_archives(archives: DataFrame, warehouse: Warehouse) -> None:
    """Merge new complete archives into the version table, closing, opening, splitting and combining versions.

    Only unmerged archives are read, and only partitions from their earliest month onward are rewritten. The merge
    is idempotent and independent of the order in which archives arrive.
    """
    versions_table = warehouse.table(TRIP_VERSIONS)
    editions_table = warehouse.table(MERGED_EDITIONS)
    versions_table.recover()
    with Scratch(warehouse.spark) as scratch:
        periods = scratch.keep(_get_unmerged_periods(archives, editions_table.read()))
        boundary_months = periods.select(
            F.explode(
                F.array(
                    _closed_month_partition("fetched_at"),
                    _closed_month_partition("ends.fetched_at"),
                )
            ).alias("month")
        )
        months = distinct_values(boundary_months, "month")
        if not months:
            return

        def merge_versions(existing_versions: DataFrame) -> DataFrame:
            intervals = _subtract_periods(existing_versions, periods).unionByName(
                _read_edition_trips(archives, periods)
            )
            return filter_files_by_id(
                existing_versions, periods, "operator_id", "anti"
            ).unionByName(_merge_adjacent_versions(intervals))

        versions_table.rewrite(
            [
                *months,
                *(month for month in versions_table.partitions() if month > months[0]),
            ],
            merge_versions,
        )
        editions_table.append_load(periods, new_load_id())


def read_versions(warehouse: Warehouse) -> DataFrame:
    """Read all trip versions. ``valid_to`` is null for current versions."""
    return warehouse.table(TRIP_VERSIONS).read().select(*VERSION_SCHEMA)
