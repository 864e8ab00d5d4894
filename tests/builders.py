"""Test data builders. All routes, stops, vehicles and corrupt files are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stopclock.schemas import RAW_TABLES, RECORD_SCHEMA, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch(local_time: str) -> int:
    """Convert a New York local time to epoch seconds."""
    return int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo("America/New_York"))
        .timestamp()
    )


EIGHT_AM_EPOCH = to_epoch("2026-10-21 08:00")


def make_prediction(delay: int = 0, **overrides) -> dict:
    """Build a history row for the default ``make_stop_time`` row, delayed by ``delay`` seconds."""
    return {
        "trip_id": "T1",
        "route_id": "Red",
        "direction_id": 0,
        "start_date": "20261021",
        "start_time": "08:00:00",
        "vehicle_id": "V1",
        "stop_id": "A",
        "stop_sequence": 1,
        "arrival_time": EIGHT_AM_EPOCH + delay,
        "departure_time": EIGHT_AM_EPOCH + delay + 30,
        "schedule_relationship": "SCHEDULED",
        "feed_timestamp": EIGHT_AM_EPOCH - 600,
        "ingested_at": datetime(2026, 10, 21, 11, 51),
    } | overrides


def make_stop_time(
    trip_id: str = "T1",
    stop_id: str = "A",
    sequence: int | str = 1,
    clock: str = "08:00:00",
    **overrides,
) -> dict:
    """Build a ``stop_times`` row."""
    row = {"trip_id": trip_id, "stop_id": stop_id, "stop_sequence": str(sequence)}
    return row | {"arrival_time": clock, "departure_time": clock} | overrides


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = RAW_TABLES[table_name]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) if isinstance(row, tuple) else row for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame with a raw table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(RAW_TABLES[table_name])
    )


def append_raw_file(
    folder: str | Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> Path:
    """Append rows to a raw table in ``folder`` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def put(path: Path, content: bytes | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def line(row: Mapping | None = None, **overrides) -> str:
    """Serialize a row as one JSON line of a landing file, without a line terminator."""
    row = row or make_prediction()
    return json.dumps({key: row[key] for key in RECORD_SCHEMA} | overrides)


def _encode_varint(number: int) -> bytes:
    number &= 2**64 - 1
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def message(fields: Mapping[int, object]) -> bytes:
    """Encode values keyed by field number as protobuf, by hand to avoid relying on the library's descriptor.

    A dict becomes a nested message, a list becomes a repeated field, and None is omitted.
    """
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            elif value is not None:
                data = message(value) if isinstance(value, dict) else value
                data = data.encode() if isinstance(data, str) else data
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(data))
                    + data
                )
    return encoded


def make_snapshot(*rows: Mapping) -> bytes:
    """Build a serialized feed message with one entity per history row."""

    def make_optional_message(field_number: int, value: object) -> dict | None:
        return None if value is None else {field_number: value}

    def make_entity(row: Mapping) -> dict:
        trip_fields = {
            1: "trip_id",
            2: "start_time",
            3: "start_date",
            5: "route_id",
            6: "direction_id",
        }
        trip = {field_number: row[name] for field_number, name in trip_fields.items()}
        update = {
            1: row["stop_sequence"],
            2: make_optional_message(2, row["arrival_time"]),
            3: make_optional_message(2, row["departure_time"]),
            4: row["stop_id"],
            5: {"SCHEDULED": 0, "SKIPPED": 1}.get(row["schedule_relationship"]),
        }
        return {
            1: "e",
            3: {
                1: trip,
                2: [update],
                3: make_optional_message(1, row["vehicle_id"]),
                4: row["feed_timestamp"],
            },
        }

    return message(
        {1: {1: "2.0", 3: EIGHT_AM_EPOCH}, 2: [make_entity(row) for row in rows]}
    )


def make_archive(**members: str | None) -> bytes:
    """Build a timetable ZIP file. Each member defaults to a single record; pass None to omit it."""
    defaults = {
        "stops": "stop_id,stop_name\nA,Alder\n",
        "trips": "route_id,trip_id\nRed,T1\n",
        "stop_times": "trip_id,stop_id,stop_sequence,arrival_time\nT1,A,1,08:00:00\n",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in (defaults | members).items():
            if text is not None:
                zip_file.writestr(f"{name}.txt", text)
    return buffer.getvalue()
