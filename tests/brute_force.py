"""Plain Python reference parsers for the raw files, written independently of the library to verify its results."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES

from stopclock.schemas import RECORD_SCHEMA

_RELATIONSHIPS = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}


def table(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def _parse_fields(data: bytes | None) -> dict[int, list]:
    """Parse protobuf bytes into values by field number. Raise ValueError if they are truncated or malformed."""
    stream = io.BytesIO(data or b"")
    fields = defaultdict(list)

    def read_bytes(size: int) -> bytes:
        if len(chunk := stream.read(size)) < size:
            raise ValueError("cut off")
        return chunk

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(data or b""):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in (0, 1, 2, 5):
            raise ValueError("no message")
        if wire_type == 0:
            fields[field_number].append((read_varint() + 2**63) % 2**64 - 2**63)
        else:
            fields[field_number].append(
                read_bytes(read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type])
            )
    return fields


def _get_field(data: bytes | None, field_number: int):
    return (_parse_fields(data)[field_number] or [None])[-1]


def _get_string_field(data: bytes | None, field_number: int) -> str | None:
    return None if (value := _get_field(data, field_number)) is None else value.decode()


def entities(payload: bytes) -> list[dict] | None:
    """Parse a snapshot's entities, using None for missing fields. Return None if the payload is malformed."""

    def parse_event(data: bytes | None) -> dict | None:
        return (
            None
            if data is None
            else {"delay": _get_field(data, 1), "time": _get_field(data, 2)}
        )

    def parse_entity(data: bytes, feed_header: bytes | None) -> dict:
        update = _get_field(data, 3)
        trip = _get_field(update, 1)
        return {
            "entity_id": _get_string_field(data, 1),
            "header_timestamp": _get_field(feed_header, 3),
            "has_trip_update": update is not None,
            "trip_id": _get_string_field(trip, 1),
            "route_id": _get_string_field(trip, 5),
            "direction_id": _get_field(trip, 6),
            "start_date": _get_string_field(trip, 3),
            "start_time": _get_string_field(trip, 2),
            "has_vehicle": _get_field(update, 3) is not None,
            "vehicle_id": _get_string_field(_get_field(update, 3), 1),
            "update_timestamp": _get_field(update, 4),
            "stop_updates": [
                {
                    "stop_sequence": _get_field(stop, 1),
                    "stop_id": _get_string_field(stop, 4),
                    "arrival": parse_event(_get_field(stop, 2)),
                    "departure": parse_event(_get_field(stop, 3)),
                    "schedule_relationship": _RELATIONSHIPS.get(_get_field(stop, 5)),
                }
                for stop in _parse_fields(update)[2]
            ],
        }

    try:
        feed_header = _get_field(payload, 1)
        return [parse_entity(data, feed_header) for data in _parse_fields(payload)[2]]
    except ValueError:
        return None


def snapshot_records(folder: str | Path) -> list[dict]:
    """Flatten valid snapshots into records with snapshot columns, position indexes and raw values under ``sent``."""
    records = []
    for snapshot in table(folder, "feed_snapshots"):
        for entity_index, entity in enumerate(
            entities(snapshot["payload"]) or [], start=1
        ):
            for update_index, update in enumerate(entity["stop_updates"], start=1):
                raw = entity | update | {"feed_timestamp": entity["update_timestamp"]}
                raw |= {
                    f"{event}_time": update[event] and update[event]["time"]
                    for event in ("arrival", "departure")
                }
                record = {
                    name: raw[name] or ("" if dtype == "string" else 0)
                    for name, dtype in RECORD_SCHEMA.items()
                }
                record |= {
                    f"{event}_time": None
                    for event in ("arrival", "departure")
                    if not update[event]
                }
                record |= {} if entity["has_vehicle"] else {"vehicle_id": None}
                record["schedule_relationship"] = (
                    record["schedule_relationship"] or "SCHEDULED"
                )
                position = {"entity_index": entity_index, "update_index": update_index}
                records.append(
                    snapshot
                    | position
                    | record
                    | {"sent": raw, "ingested_at": snapshot["fetched_at"]}
                )
    return records


def split_lines(content: str) -> list[str]:
    parts = re.split("\r?\n", content)
    return parts if parts[-1] else parts[:-1]


def fault(line: str) -> str | None:
    if not line.strip(" \t"):
        return "blank"
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(value, dict):
        return "not_object"
    if set(RECORD_SCHEMA) - set(value):
        return "missing_key"
    numbers = [
        value[name]
        for name, dtype in RECORD_SCHEMA.items()
        if dtype == "bigint" and value[name] is not None
    ]
    return (
        None
        if all(type(number) is int and -(2**63) <= number < 2**63 for number in numbers)
        else "wrong_type"
    )


def parse_landing_records(files: list[dict]) -> list[dict]:
    """Parse each line into a record with its file's columns, skipping files that contain an invalid line."""
    return [
        json.loads(line) | file | {"ingested_at": file["landed_at"]}
        for file in files
        if not any(map(fault, split_lines(file["content"])))
        for line in split_lines(file["content"])
    ]


def members(payload: bytes) -> dict[str, bytes] | None:
    """Extract the timetable files from an archive, or return None if it is not a valid ZIP file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None
    return {
        name: archive.read(name)
        for name in {"stops.txt", "trips.txt", "stop_times.txt"} & {*archive.namelist()}
    }


def load_editions(folder: str | Path) -> dict[int, list[dict]]:
    """Return each operator's complete archives, oldest first."""
    by_operator = defaultdict(list)
    for archive in sorted(
        table(folder, "schedule_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    ):
        if len(members(archive["payload"]) or {}) == 3:
            by_operator[archive["operator_id"]].append(archive)
    return by_operator


def _read_csv_rows(archive: dict, name: str) -> list[list[str]]:
    text = members(archive["payload"])[f"{name}.txt"].decode("utf-8-sig")
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def header(archive: dict, name: str) -> list[str]:
    return [column.upper() for column in _read_csv_rows(archive, name)[0]]


def read_csv_records(archive: dict, name: str) -> list[dict]:
    columns, *rows = _read_csv_rows(archive, name)
    return [
        {
            key.lower(): value
            for key, value in zip(columns, row)
            if value not in STR_NA_VALUES
        }
        for row in rows
    ]


def newest_records(folder: str | Path, name: str) -> list[dict]:
    """Return a table's records from each operator's latest complete archive, with the archive's columns."""
    return [
        editions[-1] | record
        for editions in load_editions(folder).values()
        for record in read_csv_records(editions[-1], name)
    ]


def select_columns(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row.get(column) for column in columns) for row in rows]
