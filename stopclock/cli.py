"""The command line: one subcommand per job, for a scheduler to call. The exit status says how it went."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.times import DEFAULT_ZONE
from stopclock.operators.quality import quality_report
from stopclock.plans import history, landing, schedule
from stopclock.plans.cycle import run_cycle
from stopclock.plans.daily_mart import DailyMart
from stopclock.plans.models import get_models_with_checks, publish_models
from stopclock.plans.trip_versions import merge_archives
from stopclock.queries import Query, catalog
from stopclock.schemas import TRIP_UPDATES, to_ddl
from stopclock.session import build_session
from stopclock.sources.files import (
    read_archive_files,
    read_landing_files,
    read_snapshot_files,
)
from stopclock.sources.storage import materialize
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming import ingest, punctuality, tracking
from stopclock.streaming.runner import POLL_INTERVAL, UNTIL_CAUGHT_UP

log = logging.getLogger(__name__)

OK = 0
JOB_FAILED = 1
# The job did its work, but a check failed or a delivered file had to be left out. Status 2 is a usage error.
BAD_DATA = 3

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_exit_code(report: DataFrame, is_fine: str) -> int:
    """Print a report with its failures first, and turn it into an exit status."""
    _show(report.orderBy(is_fine))
    return OK if report.filter(~F.col(is_fine)).isEmpty() else BAD_DATA


def _punctuality_options(args: argparse.Namespace) -> dict:
    return {"tolerance": Tolerance(args.early, args.late), "zone": args.zone}


def land(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn a folder of feed snapshots into JSON Lines landing batches."""
    return _report_exit_code(
        landing.land_feed(read_snapshot_files(spark, args.snapshots), args.landing),
        "landed",
    )


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append a landing file, or a folder of them, to the prediction history."""
    files = read_landing_files(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    return _report_exit_code(
        landing.load_landing(files, warehouse, args.load_id, strict=args.strict),
        "loaded",
    )


def import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over a prediction history that was exported elsewhere as Parquet."""
    rows = spark.read.schema(to_ddl(TRIP_UPDATES)).parquet(args.parquet)
    history.import_history(rows, Warehouse(spark, args.warehouse), args.load_id)


def cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and load new snapshots and rebuild both marts, resuming a cycle that failed."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = read_snapshot_files(spark, args.snapshots)
    log.info(
        "Finished %s",
        run_cycle(
            snapshots, warehouse.stop_times, warehouse, **_punctuality_options(args)
        ),
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Unpack the three timetable files of each complete archive."""
    manifest = schedule.extract_archives(
        read_archive_files(spark, args.archives), args.folder
    )
    return _report_exit_code(manifest.drop("header"), "complete")


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the timetable with each operator's newest complete archive."""
    archives = read_archive_files(spark, args.archives)
    warehouse = Warehouse(spark, args.warehouse)
    if args.rescore:
        _show(
            schedule.refresh_and_rescore(
                archives,
                warehouse.trip_updates,
                warehouse,
                **_punctuality_options(args),
            )
        )
    else:
        _show(schedule.refresh_schedule(archives, warehouse))


def models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the staging models, the delay model and both marts for SQL."""
    names = publish_models(
        Warehouse(spark, args.warehouse),
        args.database,
        args.strict,
        **_punctuality_options(args),
    )
    log.info("Published %s", ", ".join(names))
    if args.sql:
        _show(spark.sql(args.sql))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared data tests."""
    return _report_exit_code(
        materialize(
            quality_report(get_models_with_checks(Warehouse(spark, args.warehouse)))
        ),
        "passed",
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the history without repeated rows, partitioned by service date."""
    warehouse = Warehouse(spark, args.warehouse)
    history.compact_history(warehouse.trip_updates, warehouse)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the history into clean predictions and a quarantine."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        history.quarantine_predictions(warehouse.trip_updates, warehouse).orderBy(
            F.desc("ingest_date")
        )
    )


def merge_latest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert the history, or with --landing new landing files, into the table of latest predictions."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.landing:
        return _report_exit_code(
            history.merge_landing_files(
                read_landing_files(spark, args.landing), warehouse
            ),
            "loaded",
        )
    history.merge_predictions(warehouse.trip_updates_to_shuffle, warehouse)
    return OK


def daily_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the mart per service date and route up to date with the history's loads."""
    warehouse = Warehouse(spark, args.warehouse)
    mart = DailyMart(warehouse, warehouse.stop_times, **_punctuality_options(args))
    log.info("Applied %d loads", len(mart.catch_up()))
    if args.rebuild:
        mart.rebuild(*args.rebuild)


def versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new archives into the table of trip versions."""
    merge_archives(
        read_archive_files(spark, args.archives), Warehouse(spark, args.warehouse)
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the files that are delivered to a folder into the raw tables."""
    target = Warehouse(spark, args.warehouse), args.poll_interval
    match args.stream:
        case "snapshots":
            query = ingest.start_snapshot_ingest(
                read_snapshot_files(spark, args.folder, streaming=True), *target
            )
        case "archives":
            query = ingest.start_schedule_refresh(
                read_archive_files(spark, args.folder, streaming=True), *target
            )
        case _:
            query = ingest.watch_landing_folder(args.folder, *target)
    query.awaitTermination()


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the prediction history into one of the live tables."""
    warehouse = Warehouse(spark, args.warehouse)
    rows = warehouse.stream("trip_updates", args.max_files)
    target = (warehouse, args.poll_interval)
    match args.stream:
        case "delays":
            rows = warehouse.in_small_splits(
                lambda source: source.stream("trip_updates", args.max_files)
            )
            query = punctuality.start_delays(rows, warehouse, *target, zone=args.zone)
        case "marts" if args.archives:
            archives = read_archive_files(spark, args.archives, streaming=True)
            query = punctuality.start_marts_across_refresh(
                rows, archives, *target, **_punctuality_options(args)
            )
        case "marts":
            query = punctuality.start_marts(
                rows, warehouse, *target, args.rebuild, **_punctuality_options(args)
            )
        case "visits":
            query = punctuality.start_visit_punctuality(
                rows, warehouse, *target, **_punctuality_options(args)
            )
        case "alerts":
            query = punctuality.start_disruption_alerts(
                rows, warehouse, *target, **_punctuality_options(args)
            )
        case "trips":
            query = tracking.start_trip_board(rows, *target)
        case _:
            query = tracking.start_vehicle_sessions(rows, *target)
    query.awaitTermination()


def _parse_query_arguments(query: Query, assignments: Sequence[str]) -> dict:
    """Turn ``name=value`` texts into keyword arguments of the types that the query declares."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    parsers = {
        p.name: datetime.fromisoformat if p.annotation is datetime else p.annotation
        for p in parameters
    }
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := set(given) - set(parsers):
        raise ValueError(
            f"{query.__name__} has the parameters {sorted(parsers)}, not {sorted(unknown)}"
        )
    return {name: parsers[name](text) for name, text in given.items()}


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query. Print its first rows, or with --output write all of them to a new Parquet folder."""
    query = catalog()[args.query]
    rows = query(spark, args.warehouse, **_parse_query_arguments(query, args.set))
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stopclock", description="Transit punctuality analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--scratch",
        help="a shared folder for intermediate data; by default spark.checkpoint.dir",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command,
        *folders: str,
        scores: bool = False,
        streams: Sequence[str] = (),
    ) -> Callable:
        summary = command.__doc__
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        option = subparser.add_argument
        if streams:
            option("stream", choices=streams)
            option(
                "--poll-interval",
                default=POLL_INTERVAL,
                help="time between batches (%(default)s)",
            )
            once = {
                "action": "store_const",
                "const": UNTIL_CAUGHT_UP,
                "dest": "poll_interval",
            }
            option("--once", **once, help="work off what has arrived, then stop")
        for folder in folders:
            option(folder)
        if scores:
            option(
                "--zone",
                default=DEFAULT_ZONE,
                help="time zone of the timetable (%(default)s)",
            )
            option(
                "--early",
                type=int,
                default=DEFAULT_TOLERANCE.early_seconds,
                help="seconds early that are on time",
            )
            option(
                "--late",
                type=int,
                default=DEFAULT_TOLERANCE.late_seconds,
                help="seconds late that are on time",
            )
        return option

    add(land, "snapshots", "landing")
    option = add(load, "landing", "warehouse")
    option(
        "--load-id",
        help="name of this load; a retry under the same name cannot double its rows",
    )
    option("--strict", action="store_true", help="load nothing if any file is bad")
    option = add(import_history, "parquet", "warehouse")
    option(
        "--load-id",
        default="imported",
        help="name of this load, which is taken only once (%(default)s)",
    )
    add(cycle, "snapshots", "warehouse", scores=True)
    add(extract, "archives", "folder")
    option = add(refresh, "archives", "warehouse", scores=True)
    option(
        "--rescore",
        action="store_true",
        help="then rebuild both marts against the new timetable",
    )
    option = add(models, "warehouse", scores=True)
    option(
        "--database",
        help="publish the models as lasting views of this catalog database",
    )
    option(
        "--strict",
        action="store_true",
        help="fail on malformed values instead of making them null",
    )
    option("--sql", help="a statement to run against the models")
    add(check, "warehouse")
    add(compact, "warehouse")
    add(quarantine, "warehouse")
    option = add(merge_latest, "warehouse")
    option("--landing", help="a landing file or a folder of them")
    option = add(daily_mart, "warehouse", scores=True)
    option(
        "--rebuild",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="dates to score anew",
    )
    add(versions, "archives", "warehouse")
    add(watch, "folder", "warehouse", streams=["snapshots", "landing", "archives"])
    live_tables = ["delays", "marts", "visits", "alerts", "trips", "vehicles"]
    option = add(follow, "warehouse", scores=True, streams=live_tables)
    option(
        "--max-files", type=int, help="the most history files to take into one batch"
    )
    option(
        "--rebuild",
        action="store_true",
        help="for marts: score the whole history again",
    )
    option(
        "--archives", help="for marts: also keep the timetable current from this folder"
    )
    option = add(report)
    option(
        "query", choices=sorted(catalog()), metavar="query", help="one of: %(choices)s"
    )
    option("warehouse")
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    option("--output", help="a folder that does not exist yet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    settings = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    try:
        return args.command(spark or build_session(args.master, settings), args) or OK
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return JOB_FAILED
