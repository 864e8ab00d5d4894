"""Service disruption detection: degraded hours on a route, and severe delays that spread through the network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.measures import DEFAULT_TOLERANCE, Tolerance
from stopclock.functions.parsing import text_is_set
from stopclock.functions.times import HOUR, floor_to, midnight_seconds, to_timestamp
from stopclock.operators.components import LINKS_PER_TASK, with_component
from stopclock.operators.skew import with_session_start
from stopclock.operators.visits import RUN_KEY, VISIT_KEY
from stopclock.sources.storage import materialize


def find_episodes(
    scored_visits: DataFrame,
    min_visits: int = 5,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find each route's consecutive degraded hours: at least ``min_visits`` visits, at most half of them on time."""
    hour = floor_to(
        midnight_seconds("service_date") + F.col("arrival_clock"), HOUR
    ).alias("hour")
    degraded_hours = (
        scored_visits.filter(text_is_set("route_id"))
        .groupBy("route_id", hour)
        .agg(
            F.count("*").alias("visits"),
            F.count_if(tolerance.on_time()).alias("on_time"),
            F.max("delay_seconds").alias("max_delay"),
        )
        .filter(
            (F.col("visits") >= min_visits) & (F.col("on_time") * 2 <= F.col("visits"))
        )
    )
    # Gaps and islands: over consecutive hours, the hour and row number advance together, so their offset is constant.
    island_id = (
        F.col("hour")
        - F.row_number().over(Window.partitionBy("route_id").orderBy("hour")) * HOUR
    )
    return (
        degraded_hours.withColumn("series", island_id)
        .groupBy("route_id", "series")
        .agg(
            to_timestamp(F.min("hour")).alias("episode_start"),
            to_timestamp(F.max("hour") + HOUR).alias("episode_end"),
            F.sum("visits").alias("visit_count"),
            F.sum("on_time").alias("on_time_count"),
            F.max("max_delay").alias("max_delay_seconds"),
        )
        .drop("series")
    )


def find_incidents(
    scored_visits: DataFrame,
    severe_seconds: int = 600,
    link_seconds: int = 900,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Find severe delays on two or more trips that are connected by sharing a stop or run within ``link_seconds``.

    Visits are sessionized by stop and by run, which avoids a pairwise self-join. Two run sessions are linked when
    they share a stop session, and an incident is a connected component of run sessions.
    """
    severe_visits = materialize(
        scored_visits.filter(F.col("delay_seconds") > severe_seconds).select(
            *VISIT_KEY, "arrival_time"
        )
    )
    sessionized = with_session_start(
        severe_visits, ["stop_id"], "arrival_time", link_seconds, "stop_since"
    )
    sessionized = with_session_start(
        sessionized, RUN_KEY, "arrival_time", link_seconds, "run_since"
    )
    with_session_ids = materialize(
        sessionized.select(
            *severe_visits.columns,
            F.concat_ws(" ", "run_since", "start_date", "trip_id").alias("run_spell"),
            F.concat_ws(" ", "stop_since", "stop_id").alias("stop_spell"),
        )
    )
    first_visit_columns = ["start_date", "trip_id", "stop_id", "stop_sequence"]
    return (
        with_component(with_session_ids, "run_spell", "stop_spell", links_per_task)
        .groupBy("component")
        .agg(
            F.min(
                F.struct(
                    F.col("arrival_time").alias("first_arrival_time"),
                    *first_visit_columns,
                )
            ).alias("earliest"),
            F.max("arrival_time").alias("last_arrival_time"),
            F.count("*").alias("visit_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.count_distinct("stop_id").alias("stop_count"),
        )
        .filter(F.col("trip_count") >= 2)
        .select(
            "earliest.*", "last_arrival_time", "visit_count", "trip_count", "stop_count"
        )
    )
