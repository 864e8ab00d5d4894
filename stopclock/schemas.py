"""Raw table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# One stop prediction from one poll. Used for both landing file lines and history table rows.
RECORD_SCHEMA = {
    "trip_id": "string",
    "route_id": "string",
    "direction_id": "bigint",
    "start_date": "string",
    "start_time": "string",
    "vehicle_id": "string",
    "stop_id": "string",
    "stop_sequence": "bigint",
    "arrival_time": "bigint",
    "departure_time": "bigint",
    "schedule_relationship": "string",
    "feed_timestamp": "bigint",
}
TRIP_UPDATES = RECORD_SCHEMA | {"ingested_at": "timestamp_ntz"}


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# The documented columns of the three GTFS timetable files. An archive may add or omit columns.
STOPS = _string_columns(
    """stop_id stop_code stop_name stop_desc platform_code platform_name stop_lat stop_lon zone_id
    stop_address stop_url level_id location_type parent_station wheelchair_boarding municipality
    on_street at_street vehicle_type"""
)
TRIPS = _string_columns(
    """route_id service_id trip_id trip_headsign trip_short_name direction_id block_id shape_id
    wheelchair_accessible trip_route_type route_pattern_id bikes_allowed"""
)
STOP_TIMES = _string_columns(
    """trip_id arrival_time departure_time stop_id stop_sequence stop_headsign pickup_type drop_off_type
    timepoint checkpoint_id continuous_pickup continuous_drop_off"""
)
TIMETABLE_SCHEMAS = {"stops": STOPS, "trips": TRIPS, "stop_times": STOP_TIMES}

# Service calendar: weekly patterns, plus exceptions that add or remove individual dates.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
CALENDAR_SCHEMAS = {
    "calendar": dict.fromkeys(
        ("service_id", *WEEKDAYS, "start_date", "end_date"), "string"
    ),
    "calendar_dates": _string_columns("service_id date exception_type"),
}

# Trip-level status reported by each poll.
TRIP_STATUSES = {
    "status_id": "bigint",
    "trip_id": "string",
    "route_id": "string",
    "start_date": "string",
    "feed_timestamp": "bigint",
    "ingested_at": "timestamp_ntz",
    "trip_relationship": "string",
}

# Ingested files, one row per file. All timestamps are UTC.
FEED_SNAPSHOTS = {
    "snapshot_id": "bigint",
    "feed_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "payload": "binary",
}
LANDING_FILES = {
    "file_id": "bigint",
    "feed_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "content": "string",
}
SCHEDULE_ARCHIVES = {
    "archive_id": "bigint",
    "operator_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "payload": "binary",
}
INGESTION_SCHEMAS = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "landing_files": LANDING_FILES,
    "schedule_archives": SCHEDULE_ARCHIVES,
}

RAW_TABLES = (
    {"trip_updates": TRIP_UPDATES, "trip_statuses": TRIP_STATUSES}
    | TIMETABLE_SCHEMAS
    | CALENDAR_SCHEMAS
    | INGESTION_SCHEMAS
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
