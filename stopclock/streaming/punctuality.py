"""Streaming jobs that score predictions against the timetable as they are appended to the history.

The ``timetable`` argument is either a static ``stop_times`` DataFrame or a warehouse. A warehouse's timetable is
reloaded for every micro-batch, so the stream picks up refreshes without a restart. After a refresh, the marts are
recomputed over the full history; the other tables keep the results computed when each prediction arrived.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance, weighted_count_if
from stopclock.functions.parsing import number_is_set, text_is_set
from stopclock.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    floor_to,
    to_timestamp,
    utc_date,
    valid_epoch,
)
from stopclock.operators.distributions import histogram
from stopclock.operators.events import (
    arrival_events,
    compute_delays,
    prepare_calls,
    prepare_predictions,
)
from stopclock.operators.marts import COMBINED_MART_KEY, combined_mart_histogram
from stopclock.operators.performance import TRIP_PERFORMANCE, trip_performance
from stopclock.operators.skew import choose_join_strategy
from stopclock.operators.visits import (
    RECENCY_ORDER_COLUMNS,
    VISIT_KEY,
    latest_visits,
    compute_visit_delays,
)
from stopclock.plans.marts import publish_marts
from stopclock.plans.schedule import apply_archives
from stopclock.schemas import SCHEDULE_ARCHIVES, STOP_TIMES, TRIP_UPDATES
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec, distinct_values
from stopclock.sources.warehouse import Warehouse, spread
from stopclock.streaming.runner import POLL_INTERVAL, batch_load_id, start_foreach_batch

TimetableSource = DataFrame | Warehouse

# The optimizer cannot push column pruning through foreachBatch, so select these on the streaming DataFrame.
_SCORING_COLUMNS = ["trip_id", "route_id", "start_date", "stop_id", "arrival_time"]
_QUARTER_HOUR = HOUR // 4
_EVENT_STATS_SCHEMA = {
    "event_count": "bigint",
    "on_time_count": "bigint",
    "max_delay_seconds": "bigint",
}
_OUTCOME_COLUMNS = ("early_count", "on_time_count", "late_count")
_VISIT_COUNTS_SCHEMA = {"start_date": "string", "route_id": "string"} | dict.fromkeys(
    _OUTCOME_COLUMNS, "bigint"
)
_COUNTED_AS_TYPE = "struct<route_id: string, outcome: string>"

# This table is mostly timestamps, which have too many distinct values for dictionary encoding but compress well.
_DELAYS_WRITE_OPTIONS = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name, data_type in TRIP_PERFORMANCE.items()
    if data_type == "timestamp_ntz"
}
DELAYS = replace(
    TableSpec.by_load("trip_performance", TRIP_PERFORMANCE),
    options=_DELAYS_WRITE_OPTIONS,
)
# The minimal columns needed to rescore each batch against a later timetable version.
PREDICTED_TIMES = TableSpec.by_load(
    "live_predicted_clocks",
    {
        "trip_id": "string",
        "stop_id": "string",
        "route_id": "string",
        "predicted_clock": "bigint",
    },
)
# Change log of each visit's latest prediction, with its outcome and the outcome it superseded.
VISIT_LOG = TableSpec(
    "visit_log",
    TRIP_UPDATES
    | {
        "counted_as": _COUNTED_AS_TYPE,
        "replaced": _COUNTED_AS_TYPE,
        "load_id": "string",
    },
    ("start_date", "load_id"),
)
VISIT_COUNT_CHANGES = TableSpec(
    "visit_count_changes",
    _VISIT_COUNTS_SCHEMA | {"load_id": "string"},
    ("start_date", "load_id"),
)
VISIT_PUNCTUALITY = TableSpec(
    "visit_punctuality", _VISIT_COUNTS_SCHEMA, ("start_date",)
)
QUARTER_HOUR_STATS = TableSpec(
    "quarter_hour_tallies",
    {"route_id": "string", "quarter": "bigint"}
    | _EVENT_STATS_SCHEMA
    | {"day": "date", "load_id": "string"},
    ("day", "load_id"),
)
ALERTS = TableSpec(
    "disruption_alerts",
    {"route_id": "string", "window_start": "timestamp_ntz"}
    | _EVENT_STATS_SCHEMA
    | {"day": "date"},
    ("day",),
)


def _stop_times(timetable: TimetableSource) -> DataFrame:
    return (
        timetable.timetable.read("stop_times", list(STOP_TIMES))
        if isinstance(timetable, Warehouse)
        else timetable
    )


def _retry_on_timetable_refresh(
    timetable: TimetableSource, handler: Callable[[DataFrame, int], None]
) -> Callable:
    """Wrap ``handler`` to retry a batch that fails while a concurrent refresh replaces the timetable files."""

    def process_with_retry(batch_df: DataFrame, number: int) -> None:
        while True:
            marker = timetable.timetable.note()
            try:
                return handler(batch_df, number)
            except Exception:
                if timetable.timetable.note() == marker:
                    raise

    return process_with_retry if isinstance(timetable, Warehouse) else handler


def start_delays(
    trip_updates: DataFrame,
    timetable: TimetableSource,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Append delay model rows to the ``trip_performance`` table as predictions arrive. The join is stateless."""
    stream_name = "delays"

    def process_batch(batch_df: DataFrame, number: int) -> None:
        delays_df = trip_performance(batch_df, _stop_times(timetable), zone)
        warehouse.table(DELAYS).append_load(
            delays_df, batch_load_id(stream_name, number)
        )

    return start_foreach_batch(
        trip_updates,
        warehouse,
        stream_name,
        poll_interval,
        _retry_on_timetable_refresh(timetable, process_batch),
    )


class _StreamingMartState:
    """State of the streaming marts: the cumulative delay histogram and the timetable version used to compute it.

    Batches alternate between two state tables, so a replayed batch can still read the state it started from.
    """

    def __init__(
        self,
        name: str,
        timetable: TimetableSource,
        warehouse: Warehouse,
        tolerance: Tolerance,
        zone: str,
    ):
        self._name = name
        self._timetable = timetable
        self._warehouse = warehouse
        self._tolerance, self._zone = tolerance, zone
        columns = COMBINED_MART_KEY | {"delay_seconds": "bigint", "weight": "bigint"}
        self._totals = [
            warehouse.table(TableSpec(f"live_delay_counts_{parity}", columns))
            for parity in ("even", "odd")
        ]

    def add(self, batch_df: DataFrame, number: int) -> None:
        previous_state = self._totals[(number - 1) % 2]
        next_state = self._totals[number % 2]
        predictions_df = prepare_predictions(batch_df, zone=self._zone)
        version = ""
        is_incremental = number > 0
        if isinstance(self._timetable, Warehouse):
            version = self._timetable.timetable.note().edition
            previous_version_file = previous_state.location / "_EDITION"
            is_incremental = (
                is_incremental and previous_version_file.read_text() == version
            )
            predicted_times = self._warehouse.table(PREDICTED_TIMES)
            predicted_times.append_load(
                predictions_df, batch_load_id(self._name, number)
            )
            batch_ids = [number] if is_incremental else range(number + 1)
            predictions_df = predicted_times.read_partitions(
                batch_load_id(self._name, batch_id) for batch_id in batch_ids
            )

        stop_times = _stop_times(self._timetable)
        histogram_df = combined_mart_histogram(
            compute_delays(
                predictions_df,
                prepare_calls(stop_times),
                choose_join_strategy(stop_times),
            )
        )
        if is_incremental:
            histogram_df = histogram(
                histogram_df.unionByName(previous_state.read()),
                list(COMBINED_MART_KEY),
                "delay_seconds",
            )
        next_state.overwrite(histogram_df)
        (next_state.location / "_EDITION").write_text(version)
        publish_marts(next_state.read(), self._warehouse, self._tolerance)


def start_marts(
    trip_updates: DataFrame,
    timetable: TimetableSource,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    rebuild: bool = False,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Publish the route and hour marts, including exact medians, after every micro-batch.

    After changing the time zone or a static timetable, set ``rebuild`` to reprocess the full history under a new
    checkpoint generation. The existing marts remain available until its first batch completes.
    """
    generations = [
        name
        for name in (warehouse.root / "progress/streams").names()
        if name.startswith("marts-")
    ]
    latest_generation = (
        int(generations[-1].removeprefix("marts-")) if generations else 0
    )
    stream_name = f"marts-{latest_generation + rebuild:04d}"
    process_batch = _retry_on_timetable_refresh(
        timetable,
        _StreamingMartState(stream_name, timetable, warehouse, tolerance, zone).add,
    )
    return start_foreach_batch(
        trip_updates.select(_SCORING_COLUMNS),
        warehouse,
        stream_name,
        poll_interval,
        process_batch,
    )


def start_marts_across_refresh(
    trip_updates: DataFrame,
    archives: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Keep the timetable and both marts up to date from a prediction stream and an archive stream.

    The streams are unioned, so an archive alone triggers a micro-batch, and each batch finishes refreshing
    the timetable before it scores any predictions.
    """
    stream_name = "marts_across_refresh"
    mart_state = _StreamingMartState(stream_name, warehouse, warehouse, tolerance, zone)

    def process_batch(batch_df: DataFrame, number: int) -> None:
        is_archive = F.col("archive_id").isNotNull()
        with Scratch(warehouse.spark) as scratch:
            new_archives_df = scratch.keep(
                batch_df.filter(is_archive).select(*SCHEDULE_ARCHIVES)
            )
            if not new_archives_df.isEmpty():
                apply_archives(
                    spread(new_archives_df),
                    warehouse,
                    batch_load_id(stream_name, number),
                )
        mart_state.add(batch_df.filter(~is_archive).select(_SCORING_COLUMNS), number)

    combined_df = trip_updates.select(_SCORING_COLUMNS).unionByName(
        archives, allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_df, warehouse, stream_name, poll_interval, process_batch
    )


def _find_changed_visits(new: DataFrame, visit_log_df: DataFrame) -> DataFrame:
    """Return visits that are not yet logged or are newer than their logged version, with the superseded outcome."""
    recency = F.struct(*RECENCY_ORDER_COLUMNS)
    latest_logged_df = (
        visit_log_df.join(new, VISIT_KEY, "left_semi")
        .groupBy(VISIT_KEY)
        .agg(
            F.max(recency).alias("to_beat"),
            F.max_by("counted_as", recency).alias("replaced"),
        )
    )
    joined_df = new.join(latest_logged_df, VISIT_KEY, "left")
    return joined_df.filter(
        F.col("to_beat").isNull() | (recency > F.col("to_beat"))
    ).drop("to_beat")


def _compute_count_deltas(visit_log_df: DataFrame) -> DataFrame:
    deltas = (
        F.col(name).withField("step", F.lit(delta))
        for name, delta in (("counted_as", 1), ("replaced", -1))
    )
    return (
        visit_log_df.select("start_date", "load_id", F.inline(F.array(*deltas)))
        .filter(F.col("outcome").isNotNull())
        .groupBy("start_date", "route_id", "load_id")
        .agg(
            *(
                F.sum(
                    F.when(F.col("outcome") == name, F.col("step")).otherwise(0)
                ).alias(name)
                for name in _OUTCOME_COLUMNS
            )
        )
    )


def start_visit_punctuality(
    trip_updates: DataFrame,
    timetable: TimetableSource,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Maintain daily counts of early, on-time and late visits per route, using each visit's latest prediction.

    A newer prediction can reclassify or retract a visit. Each batch scores and logs only the changed visits and
    applies their net deltas to the counts; log entries from earlier batches are never rewritten.
    """
    stream_name = "visits"
    visit_log = warehouse.table(VISIT_LOG)
    count_deltas = warehouse.table(VISIT_COUNT_CHANGES)
    early, on_time, late = _OUTCOME_COLUMNS
    outcome = (
        F.when(tolerance.early(), early)
        .when(tolerance.late(), late)
        .otherwise(on_time)
        .alias("outcome")
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        load_id = batch_load_id(stream_name, number)
        is_current_load = F.col("load_id") == load_id
        with Scratch(warehouse.spark) as scratch:
            latest_df = scratch.keep(latest_visits(batch_df))
            dates = distinct_values(latest_df, "start_date")
            changed_df = scratch.keep(
                _find_changed_visits(
                    latest_df, visit_log.read_partitions(dates).filter(~is_current_load)
                )
            )
            delays_df = compute_visit_delays(changed_df, _stop_times(timetable), zone)
            outcomes_df = delays_df.select(
                *VISIT_KEY, F.struct("route_id", outcome).alias("counted_as")
            )
            classified_df = changed_df.join(outcomes_df, VISIT_KEY, "left")
            visit_log.overwrite_partitions(
                classified_df.withColumn("load_id", F.lit(load_id))
            )
        count_deltas.overwrite_partitions(
            _compute_count_deltas(
                visit_log.read_partitions(dates).filter(is_current_load)
            )
        )
        grouped_deltas = count_deltas.read_partitions(dates).groupBy(
            "start_date", "route_id"
        )
        counts_df = grouped_deltas.agg(
            *(F.sum(column).alias(column) for column in _OUTCOME_COLUMNS)
        )
        warehouse.table(VISIT_PUNCTUALITY).replace(
            dates, counts_df.filter(F.greatest(*_OUTCOME_COLUMNS) > 0)
        )

    return start_foreach_batch(
        trip_updates,
        warehouse,
        stream_name,
        poll_interval,
        _retry_on_timetable_refresh(timetable, process_batch),
    )


def _aggregate_quarter_hours(events_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    valid_df = events_df.filter(
        text_is_set("route_id") & number_is_set(valid_epoch("feed_timestamp"))
    )
    return (
        valid_df.groupBy(
            "route_id", floor_to("feed_timestamp", _QUARTER_HOUR).alias("quarter")
        )
        .agg(
            F.sum("weight").alias("event_count"),
            weighted_count_if(tolerance.on_time()).alias("on_time_count"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        .withColumn("day", utc_date("quarter"))
    )


def _aggregate_sliding_windows(stats_df: DataFrame) -> DataFrame:
    """Roll each 15-minute aggregate up into its four one-hour sliding windows, to avoid exploding raw events."""
    window_starts = F.array(
        *(F.col("quarter") - offset for offset in range(0, HOUR, _QUARTER_HOUR))
    )
    return (
        stats_df.withColumn("start", F.explode(window_starts))
        .groupBy("route_id", "start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("on_time_count").alias("on_time_count"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
        .withColumns({"window_start": to_timestamp("start"), "day": utc_date("start")})
    )


def start_disruption_alerts(
    trip_updates: DataFrame,
    timetable: TimetableSource,
    warehouse: Warehouse,
    poll_interval: str | None = POLL_INTERVAL,
    min_events: int = 20,
    max_on_time_share: float = 0.25,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Maintain alerts for one-hour sliding windows in which a route's on-time share is at most ``max_on_time_share``.

    Windows use ``feed_timestamp`` as the event time. Late-arriving rows still count and can raise or retract an alert.
    """
    stream_name = "alerts"
    stats_table = warehouse.table(QUARTER_HOUR_STATS)

    def process_batch(batch_df: DataFrame, number: int) -> None:
        load_id = batch_load_id(stream_name, number)
        batch_stats_df = _aggregate_quarter_hours(
            arrival_events(batch_df, _stop_times(timetable), zone), tolerance
        )
        stats_table.overwrite_partitions(
            batch_stats_df.withColumn("load_id", F.lit(load_id))
        )
        batch_days = map(date.fromisoformat, stats_table.partitions(load_id))
        # Include adjacent days because a window can span midnight.
        affected_days = {
            day - timedelta(offset) for day in batch_days for offset in (0, 1)
        }
        stats_df = stats_table.read_partitions(
            {day + timedelta(offset) for day in affected_days for offset in (0, 1)}
        )
        alerts_df = _aggregate_sliding_windows(stats_df).filter(
            F.col("day").isin(affected_days)
            & (F.col("event_count") >= min_events)
            & (F.col("on_time_count") <= F.col("event_count") * max_on_time_share)
        )
        warehouse.table(ALERTS).replace(affected_days, alerts_df)

    predictions_df = trip_updates.select(*_SCORING_COLUMNS, "feed_timestamp")
    return start_foreach_batch(
        predictions_df,
        warehouse,
        stream_name,
        poll_interval,
        _retry_on_timetable_refresh(timetable, process_batch),
    )
