"""A mart by service date and route, updated incrementally for each load without rescanning the history.

Medians are not additive, so each load stores its delay histogram and the affected dates are recomputed from
their histograms. Late-arriving data therefore corrects the earlier dates it belongs to.
"""

import itertools
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import DEFAULT_ZONE, to_seconds, to_timestamp
from stopclock.operators.distributions import histogram
from stopclock.operators.events import arrival_events
from stopclock.operators.marts import MEASURES, aggregate_measures
from stopclock.sources.tables import TableSpec, validate_load_id
from stopclock.sources.warehouse import HISTORY, Warehouse

_KEY_SCHEMA = {"service_date": "date", "route_id": "string"}
DAILY_MART = TableSpec(
    "on_time_performance_by_day", _KEY_SCHEMA | MEASURES, ("service_date",)
)
DAILY_DELAY_COUNTS = TableSpec(
    "daily_delay_counts",
    _KEY_SCHEMA | {"delay_seconds": "bigint", "weight": "bigint", "load_id": "string"},
    ("service_date", "load_id"),
)


def split_into_loads(
    trip_updates: DataFrame, num_loads: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a history without load IDs by ingestion time into about ``num_loads`` consecutive loads of similar size."""
    probabilities = [i / num_loads for i in range(num_loads)]
    ingestion_times = trip_updates.select(to_seconds("ingested_at").alias("seconds"))
    boundaries = sorted(
        {
            int(quantile)
            for quantile in ingestion_times.approxQuantile(
                "seconds", probabilities, 0.05
            )[1:]
        }
    )
    for lower_bound, upper_bound in itertools.pairwise([None, *boundaries, None]):
        load_df = trip_updates
        if lower_bound is not None:
            load_df = load_df.filter(
                F.col("ingested_at") >= to_timestamp(F.lit(lower_bound))
            )
        if upper_bound is not None:
            load_df = load_df.filter(
                F.col("ingested_at") < to_timestamp(F.lit(upper_bound))
            )
        yield f"since_{lower_bound or 'start'}_before_{upper_bound or 'end'}", load_df


class DailyMart:
    """Maintains a warehouse's daily mart, with delays measured against a single timetable."""

    def __init__(
        self,
        warehouse: Warehouse,
        stop_times: DataFrame,
        tolerance: Tolerance = DEFAULT_TOLERANCE,
        zone: str = DEFAULT_ZONE,
    ):
        self._history = warehouse.table(HISTORY)
        self._counts = warehouse.table(DAILY_DELAY_COUNTS)
        self._mart = warehouse.table(DAILY_MART)
        self._applied = warehouse.root / "progress/daily_mart"
        self._stop_times = stop_times
        self._tolerance = tolerance
        self._zone = zone

    def read(self) -> DataFrame:
        return self._mart.read()

    def applied_loads(self) -> list[str]:
        return self._applied.names()

    def apply(self, load_id: str, trip_updates: DataFrame) -> None:
        """Apply one load to the mart, skipping it if it has already been applied."""
        if validate_load_id(load_id) not in self.applied_loads():
            self._add([load_id], trip_updates.withColumn("load_id", F.lit(load_id)))

    def catch_up(self) -> list[str]:
        """Apply all completed history loads that are still pending in a single pass, and return their IDs."""
        pending_loads = sorted(
            set(self._history.finished_loads()) - set(self.applied_loads())
        )
        if pending_loads:
            self._add(pending_loads, self._history.read_partitions(pending_loads))
        return pending_loads

    def rebuild(self, first_date: date, last_date: date) -> None:
        """Recompute an inclusive range of service dates from the applied loads in the warehouse history.

        Use this to backfill after the timetable or tolerance changes. Dates outside the range are left unchanged.
        """
        applied_load_ids = self.applied_loads()
        if missing_loads := set(applied_load_ids) - set(self._history.finished_loads()):
            raise ValueError(
                f"Cannot rebuild without the loads that the history lacks: {sorted(missing_loads)}"
            )
        dates = [
            first_date + timedelta(offset)
            for offset in range((last_date - first_date).days + 1)
        ]
        trip_updates = self._history.read_partitions(applied_load_ids).filter(
            F.col("start_date").between(
                *(day.isoformat().replace("-", "") for day in (first_date, last_date))
            )
        )
        self._counts.replace(dates, self._histogram(trip_updates))
        self._mart.replace(dates, self._measures(dates))

    def _add(self, load_ids: list[str], trip_updates: DataFrame) -> None:
        """Write the loads' histograms and recompute the affected dates.

        Loads are marked as applied last. If the job fails before then, a retry overwrites their histograms.
        """
        self._counts.recover()
        self._mart.recover()
        self._counts.overwrite_partitions(self._histogram(trip_updates))
        dates_by_load = {
            load_id: self._counts.partitions(load_id) for load_id in load_ids
        }
        self._mart.overwrite_partitions(
            self._measures(itertools.chain(*dates_by_load.values()))
        )
        for load_id, dates in dates_by_load.items():
            (self._applied / load_id).write_text("\n".join(dates))

    def _histogram(self, trip_updates: DataFrame) -> DataFrame:
        events = arrival_events(trip_updates, self._stop_times, self._zone)
        return histogram(events, [*_KEY_SCHEMA, "load_id"], "delay_seconds")

    def _measures(self, dates: Iterable[date | str]) -> DataFrame:
        delay_counts = histogram(
            self._counts.read_partitions(dates), list(_KEY_SCHEMA), "delay_seconds"
        )
        return aggregate_measures(delay_counts, list(_KEY_SCHEMA), self._tolerance)
