"""SparkSession utilities. The library runs in any session and never modifies its configuration."""

import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the CLI. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stopclock").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    cloned_session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_conf, **settings}.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _rebind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a clone of its session with ``settings`` applied, leaving the original session unchanged."""
    return _rebind_to_session(df, _clone_session(df.sparkSession, settings))


def read_with_split_size(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], max_bytes: int
) -> DataFrame:
    """Run a batch or streaming file read with input splits of at most ``max_bytes``, bound to ``spark``.

    A scan takes its split size from the session that created it, so when the limit needs lowering, ``read_fn`` runs
    in a cloned session to avoid affecting other scans.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= max_bytes:
        return read_fn(spark)
    return _rebind_to_session(
        read_fn(
            _clone_session(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})
        ),
        spark,
    )


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[Item], None], items: Collection[Item]
) -> None:
    """Run one independent Spark job per item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            future.result()
