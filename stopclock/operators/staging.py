"""Staging models that cast each raw table to typed columns. Malformed values become null; no rows are dropped."""

from pyspark.sql import Column, DataFrame

from stopclock.functions.parsing import parse_clock_parts, parse_decimal, parse_integer
from stopclock.functions.times import DEFAULT_ZONE, to_timestamp, to_wall_clock_seconds


def stage_stops(stops: DataFrame) -> DataFrame:
    """Select each stop's name, municipality and accessibility, and parse its coordinates as numbers."""
    return stops.select(
        "stop_id",
        "stop_name",
        parse_decimal("stop_lat").alias("stop_lat"),
        parse_decimal("stop_lon").alias("stop_lon"),
        "municipality",
        "wheelchair_boarding",
    )


def stage_trips(trips: DataFrame) -> DataFrame:
    """Select each trip's route, service and headsign, and parse its direction as an integer."""
    direction = parse_integer("direction_id").alias("direction_id")
    return trips.select("trip_id", "route_id", "service_id", "trip_headsign", direction)


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """Split scheduled arrival and departure times into hour, minute and second. Hours above 23 are preserved."""
    time_parts = [
        part.alias(f"{event_type}_{unit}")
        for event_type in ("arrival", "departure")
        for unit, part in zip(
            ("hour", "minute", "second"), parse_clock_parts(f"{event_type}_time")
        )
    ]
    stop_sequence = parse_integer("stop_sequence").alias("stop_sequence")
    return stop_times.select("trip_id", "stop_id", stop_sequence, *time_parts)


def stage_trip_updates(trip_updates: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Convert the three epoch columns to local timestamps in ``zone``. ``ingested_at`` stays in UTC."""

    def to_local_timestamp(epoch_col: str) -> Column:
        return to_timestamp(to_wall_clock_seconds(epoch_col, zone))

    return trip_updates.select(
        "trip_id",
        "route_id",
        "direction_id",
        "start_date",
        "start_time",
        "vehicle_id",
        "stop_id",
        "stop_sequence",
        to_local_timestamp("arrival_time").alias("arrival_timestamp"),
        to_local_timestamp("departure_time").alias("departure_timestamp"),
        to_local_timestamp("feed_timestamp").alias("feed_timestamp"),
        "schedule_relationship",
        "ingested_at",
    )
