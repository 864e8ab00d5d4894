"""Decode GTFS-realtime snapshots into a nested column using the standard protobuf runtime.

Only decoding runs in Python. Protobuf defaults are not applied, so unset fields reach Spark as nulls.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError, Message
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

# The GTFS-realtime fields to decode, as (number, name, type). All others are skipped. Strings are declared as bytes
# because proto2 allows invalid UTF-8, and 64-bit integers as signed because Spark has no unsigned types.
MESSAGE_FIELDS = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "repeated FeedEntity")],
    "FeedHeader": [(1, "version", "bytes"), (3, "timestamp", "int64")],
    "FeedEntity": [(1, "id", "bytes"), (3, "trip_update", "TripUpdate")],
    "TripUpdate": [
        (1, "trip", "TripDescriptor"),
        (2, "stop_time_update", "repeated StopTimeUpdate"),
        (3, "vehicle", "VehicleDescriptor"),
        (4, "timestamp", "int64"),
    ],
    "TripDescriptor": [
        (1, "trip_id", "bytes"),
        (2, "start_time", "bytes"),
        (3, "start_date", "bytes"),
        (5, "route_id", "bytes"),
        (6, "direction_id", "uint32"),
    ],
    "VehicleDescriptor": [(1, "id", "bytes")],
    "StopTimeUpdate": [
        (1, "stop_sequence", "uint32"),
        (2, "arrival", "StopTimeEvent"),
        (3, "departure", "StopTimeEvent"),
        (4, "stop_id", "bytes"),
        (5, "schedule_relationship", "ScheduleRelationship"),
    ],
    "StopTimeEvent": [(1, "delay", "int32"), (2, "time", "int64")],
}
# Stop-level schedule relationship values, indexed by enum number.
STOP_RELATIONSHIPS = ("SCHEDULED", "SKIPPED", "NO_DATA", "UNSCHEDULED")

_FEED_SCHEMA = """
    header_timestamp bigint,
    entities array<struct<
        entity_id: string, has_trip_update: boolean, trip_id: string, route_id: string, direction_id: bigint,
        start_date: string, start_time: string, vehicle: struct<id: string>, update_timestamp: bigint,
        stop_updates: array<struct<
            stop_sequence: bigint, stop_id: string,
            arrival: struct<delay: int, time: bigint>, departure: struct<delay: int, time: bigint>,
            schedule_relationship: string>>>>
"""

# Decoded Python objects are many times larger than their payloads, so flush them to Spark in chunks to limit memory.
_CHUNK_BYTES = 1 << 18


def build_descriptor_set(
    messages: Mapping[str, Sequence[tuple[int, str, str]]],
    enums: Mapping[str, Sequence[str]],
) -> bytes:
    """Build a serialized proto2 descriptor set from field definitions, in ``protoc --descriptor_set_out`` format."""
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    proto_file = descriptor_set.file.add(name="feed.proto", syntax="proto2")
    for message_name, fields in messages.items():
        message = proto_file.message_type.add(name=message_name)
        for number, name, declaration in fields:
            label, _, type_name = declaration.rpartition(" ")
            type_kwargs = (
                {"type": f"TYPE_{type_name.upper()}"}
                if type_name.islower()
                else {"type_name": f".{type_name}"}
            )
            if type_name in enums:
                # Nest each enum in the message that uses it, so that different enums can share value names.
                values = [
                    {"name": value, "number": ordinal}
                    for ordinal, value in enumerate(enums[type_name])
                ]
                message.enum_type.add(name=type_name, value=values)
                type_kwargs = {"type_name": f".{message_name}.{type_name}"}
            message.field.add(
                name=name,
                number=number,
                label=f"LABEL_{label.upper() or 'OPTIONAL'}",
                **type_kwargs,
            )
    return descriptor_set.SerializeToString()


def get_message_class(descriptors: bytes, message_name: str) -> type[Message]:
    """Return the message class for a fully qualified name in a serialized descriptor set."""
    pool = descriptor_pool.DescriptorPool()
    for proto_file in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
        pool.Add(proto_file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(message_name))


def _try_parse(message_class: type[Message], payload: bytes) -> Message | None:
    try:
        return message_class.FromString(payload)
    except DecodeError:
        return None


def _get_int_field(message: Message, field: str) -> int | None:
    return getattr(message, field) if message.HasField(field) else None


def _get_string_field(message: Message, field: str) -> str | None:
    return (
        getattr(message, field).decode(errors="replace")
        if message.HasField(field)
        else None
    )


def _convert_event(update: Message, field: str) -> tuple | None:
    if not update.HasField(field):
        return None
    event = getattr(update, field)
    return _get_int_field(event, "delay"), _get_int_field(event, "time")


def _convert_stop_update(update: Message) -> tuple:
    relationship = _get_int_field(update, "schedule_relationship")
    return (
        _get_int_field(update, "stop_sequence"),
        _get_string_field(update, "stop_id"),
        _convert_event(update, "arrival"),
        _convert_event(update, "departure"),
        None if relationship is None else STOP_RELATIONSHIPS[relationship],
    )


def _convert_entity(entity: Message) -> tuple:
    update = entity.trip_update
    trip = update.trip
    return (
        _get_string_field(entity, "id"),
        entity.HasField("trip_update"),
        _get_string_field(trip, "trip_id"),
        _get_string_field(trip, "route_id"),
        _get_int_field(trip, "direction_id"),
        _get_string_field(trip, "start_date"),
        _get_string_field(trip, "start_time"),
        (
            (_get_string_field(update.vehicle, "id"),)
            if update.HasField("vehicle")
            else None
        ),
        _get_int_field(update, "timestamp"),
        [_convert_stop_update(stop_update) for stop_update in update.stop_time_update],
    )


def _convert_feed(feed: Message) -> tuple:
    return _get_int_field(feed.header, "timestamp"), [
        _convert_entity(entity) for entity in feed.entity
    ]


def decode_payloads(
    snapshots: DataFrame,
    descriptors: bytes,
    message_name: str,
    convert_fn: Callable[[Message], tuple | dict],
    feed_schema: StructType,
    keep_unreadable: bool,
) -> DataFrame:
    """Replace ``payload`` with ``feed``, the result of ``convert_fn`` on the parsed message, or null if parsing fails.

    With ``keep_unreadable``, payloads that fail to parse are kept in an ``unreadable`` column.
    """
    new_fields = [
        StructField("feed", feed_schema),
        *[StructField("unreadable", BinaryType())] * keep_unreadable,
    ]
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_class = get_message_class(descriptors, message_name)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for end, payload_scalar in enumerate(batch["payload"], start=1):
                payload = payload_scalar.as_py()
                feed = _try_parse(message_class, payload)
                rows.append(
                    (None, payload) if feed is None else (convert_fn(feed), None)
                )
                buffered_bytes += len(payload)
                if buffered_bytes >= _CHUNK_BYTES or end == len(batch):
                    chunk = batch.drop_columns("payload").slice(
                        end - len(rows), len(rows)
                    )
                    for (name, data_type), values in zip(
                        arrow_types.items(), zip(*rows)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, data_type))
                    yield chunk
                    rows, buffered_bytes = [], 0

    return snapshots.mapInArrow(
        decode_batches, StructType([*snapshots.drop("payload").schema, *new_fields])
    )


def decode_snapshots(snapshots: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Decode the GTFS-realtime fields needed for the history table. See ``decode_payloads``."""
    descriptors = build_descriptor_set(
        MESSAGE_FIELDS, {"ScheduleRelationship": STOP_RELATIONSHIPS}
    )
    return decode_payloads(
        snapshots,
        descriptors,
        "FeedMessage",
        _convert_feed,
        StructType.fromDDL(_FEED_SCHEMA),
        keep_unreadable,
    )
