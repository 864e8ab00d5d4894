"""The ingestion cycle, intended to run every 15 minutes: land new snapshots, load them and rebuild the marts."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators.events import arrival_events
from stopclock.operators.marts import combined_mart_histogram
from stopclock.operators.skew import filter_files_by_id
from stopclock.plans.landing import LANDING_REPORT_SCHEMA, landing_plan, load_landing
from stopclock.plans.marts import publish_marts
from stopclock.sources.files import read_landing_files
from stopclock.sources.storage import Scratch
from stopclock.sources.tables import TableSpec
from stopclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Records every snapshot processed by a cycle, including unreadable ones.
SNAPSHOT_LOG = TableSpec.by_load("snapshot_log", LANDING_REPORT_SCHEMA)


class StageFailed(RuntimeError):
    """Raised when a cycle fails at ``stage``. The next call to ``run_cycle`` resumes from that stage."""

    def __init__(self, cycle_id: str, stage: str):
        super().__init__(f"{cycle_id} failed at stage '{stage}'")
        self.cycle = cycle_id
        self.stage = stage


def run_cycle(
    snapshots: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    zone: str = DEFAULT_ZONE,
) -> str:
    """Run a new cycle, or resume the last one if it was interrupted, and return the cycle ID.

    Snapshots processed by an earlier cycle are skipped. Each completed stage writes a marker file and is not
    rerun. An incomplete stage writes to the same locations on retry, so no data is loaded twice.
    """
    progress_dir = warehouse.root / "progress/cycles"
    completed_cycles = progress_dir.names(holding="transform")
    cycle_id = f"cycle-{int(completed_cycles[-1].removeprefix('cycle-')) + 1 if completed_cycles else 1:08d}"
    landing_dir = warehouse.root / f"landing/{cycle_id}"

    def land() -> None:
        snapshot_log = warehouse.table(SNAPSHOT_LOG)
        processed_snapshots = snapshot_log.read().filter(F.col("load_id") != cycle_id)
        landing_dir.make_folder()
        with Scratch(warehouse.spark) as scratch:
            new_snapshot_ids = scratch.keep(
                snapshots.select("snapshot_id").join(
                    processed_snapshots, "snapshot_id", "left_anti"
                )
            )
            snapshot_log.append_load(
                landing_plan(
                    filter_files_by_id(snapshots, new_snapshot_ids, "snapshot_id"),
                    landing_dir.path,
                ),
                cycle_id,
            )
        if (
            unreadable_count := snapshot_log.read_load(cycle_id)
            .filter(~F.col("landed"))
            .count()
        ):
            log.warning(
                "%s: %d unreadable snapshots, see %s",
                cycle_id,
                unreadable_count,
                snapshot_log.location.path,
            )

    def load() -> None:
        files = read_landing_files(warehouse.spark, landing_dir.path)
        load_landing(
            files,
            warehouse,
            cycle_id,
            datetime.now(UTC).replace(tzinfo=None),
            strict=True,
        )

    def transform() -> None:
        events = arrival_events(warehouse.trip_updates, stop_times, zone)
        publish_marts(combined_mart_histogram(events), warehouse, tolerance)

    for stage in (land, load, transform):
        marker = progress_dir / f"{cycle_id}/{stage.__name__}"
        if marker.exists():
            continue
        try:
            stage()
        except Exception as error:
            raise StageFailed(cycle_id, stage.__name__) from error
        marker.write_text("")
    return cycle_id
