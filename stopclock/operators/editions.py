"""Timetable versioning: the latest editions, their effective periods, and schema drift between them.

An edition is a complete archive. These functions select editions using the manifest (see
``sources.archives.inspect_archives``), which has only a few small rows per download, and then parse tables only
from the selected payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance, weighted_count_if
from stopclock.functions.parsing import number_is_set
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators.distributions import group_distribution, histogram, median
from stopclock.operators.events import (
    CALL_KEY,
    compute_delays,
    prepare_calls,
    prepare_predictions,
)
from stopclock.operators.skew import broadcast_if_small, filter_files_by_id
from stopclock.sources.archives import MEMBER_FILE_NAMES, inspect_archives, read_member
from stopclock.sources.storage import materialize

EDITION_ORDER = ["fetched_at", "archive_id"]


def edition_window(*keys: str) -> WindowSpec:
    """Return a window over editions, partitioned by operator and ``keys`` and ordered oldest first."""
    return Window.partitionBy("operator_id", *keys).orderBy(EDITION_ORDER)


def list_editions(manifest: DataFrame, table: str = "stop_times") -> DataFrame:
    """Return one row per complete archive, with the metadata of the member file for ``table``."""
    return manifest.filter(
        F.col("complete") & (F.col("member_name") == MEMBER_FILE_NAMES[table])
    )


def get_latest_editions(manifest: DataFrame) -> DataFrame:
    """Return the ``archive_id`` of each operator's latest complete archive."""
    latest_id = F.max(F.struct(*EDITION_ORDER))["archive_id"].alias("archive_id")
    return (
        list_editions(manifest)
        .groupBy("operator_id")
        .agg(latest_id)
        .select("archive_id")
    )


def read_all_editions(archives: DataFrame, table: str) -> DataFrame:
    """Read a timetable table from every complete archive."""
    return read_member(archives, table, checked=False)


def read_latest_editions(
    archives: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a timetable table from each operator's latest complete archive, as a refresh would load it."""
    latest_ids = materialize(get_latest_editions(inspect_archives(archives)))
    return read_member(
        filter_files_by_id(archives, latest_ids, "archive_id"), table, columns
    )


def detect_header_drift(manifest: DataFrame) -> DataFrame:
    """List the columns that each edition adds, removes or moves relative to the operator's previous edition."""
    window = edition_window("member_name")
    with_previous = manifest.filter("complete").withColumns(
        {
            "previous_archive_id": F.lag("archive_id").over(window),
            "old_header": F.lag("header").over(window),
        }
    )

    def get_position(header_col: str) -> Column:
        return F.nullifzero(F.array_position(header_col, F.col("column_name"))).cast(
            "int"
        )

    old_position = get_position("old_header")
    new_position = get_position("header")
    return (
        with_previous.withColumn(
            "column_name", F.explode(F.array_union("old_header", "header"))
        )
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            "archive_id",
            "member_name",
            "column_name",
            "operator_id",
            "previous_archive_id",
            F.when(old_position.isNull(), "added")
            .when(new_position.isNull(), "removed")
            .otherwise("moved")
            .alias("change"),
            old_position.alias("old_position"),
            new_position.alias("new_position"),
        )
    )


def get_effective_periods(manifest: DataFrame) -> DataFrame:
    """Return ``archive_id``, ``first_date`` and ``replaced_on`` for each effective version of ``stop_times``.

    The last download of a day takes effect on that day. If its ``stop_times`` checksum matches the previous
    edition's, it extends the previous period, so daily downloads only start a new period when the data changes.
    """
    window = edition_window()
    return (
        list_editions(manifest)
        .withColumn("first_date", F.col("fetched_at").cast("date"))
        .withColumn(
            "overtaken",
            F.lead("first_date").over(window).eqNullSafe(F.col("first_date")),
        )
        .filter(~F.col("overtaken"))
        .withColumn(
            "unchanged", F.lag("sha256").over(window).eqNullSafe(F.col("sha256"))
        )
        .filter(~F.col("unchanged"))
        .select(
            "archive_id",
            "first_date",
            F.lead("first_date").over(window).alias("replaced_on"),
        )
    )


def on_time_by_schedule_in_force(
    trip_updates: DataFrame,
    archives: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute point-in-time punctuality per date and route, using the timetable in effect on each date.

    The marts score all history against the current timetable, which drops discontinued trips and gives incorrect
    delays for rescheduled ones.
    """
    periods = materialize(get_effective_periods(inspect_archives(archives)))
    effective_archives = archives.select("archive_id", "payload").join(
        broadcast_if_small(periods), "archive_id"
    )
    stop_times = read_member(
        effective_archives, "stop_times", ["trip_id", "stop_id", "arrival_time"]
    )
    predictions = prepare_predictions(
        trip_updates.filter(number_is_set("arrival_time")), zone=zone
    )
    # Most calls are identical across editions. Collect each call's periods into one row to avoid join fan-out.
    calls = (
        prepare_calls(stop_times, keep=["first_date", "replaced_on"])
        .groupBy(*CALL_KEY, "scheduled_clock")
        .agg(
            F.collect_list(F.struct("first_date", "replaced_on", "weight")).alias(
                "periods"
            )
        )
    )

    def add_effective_weight(acc: Column, period: Column) -> Column:
        date = F.col("service_date")
        replaced_on = period["replaced_on"]
        is_effective = (date >= period["first_date"]) & (
            replaced_on.isNull() | (date < replaced_on)
        )
        return acc + F.when(is_effective, period["weight"]).otherwise(0)

    weight = F.aggregate("periods", F.lit(0).cast("bigint"), add_effective_weight)
    events = (
        compute_delays(predictions, calls)
        .withColumn("weight", weight)
        .filter(F.col("weight") > 0)
    )
    keys = ["start_date", "route_id"]
    return group_distribution(
        histogram(events, keys, "delay_seconds"), keys, "delay_seconds"
    ).agg(
        F.sum("weight").alias("total_stop_events"),
        weighted_count_if(tolerance.on_time()).alias("on_time_count"),
        median("delay_seconds").alias("median_delay_seconds"),
    )
