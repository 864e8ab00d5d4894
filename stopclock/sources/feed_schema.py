"""Decode snapshots using a caller-supplied protobuf schema, such as the official GTFS-realtime one.

Every field declared in the schema becomes a field of the nested ``feed`` struct, so new fields need no code changes.
"""

from google.protobuf.descriptor import Descriptor, FieldDescriptor
from google.protobuf.message import Message
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stopclock.sources.protobuf import (
    MESSAGE_FIELDS,
    STOP_RELATIONSHIPS,
    decode_payloads,
    build_descriptor_set,
    get_message_class,
)

# GTFS-realtime trip-level, vehicle and alert fields that are not stored in the history table.
_EXTRA_FIELDS = {
    "FeedEntity": [(4, "vehicle", "VehiclePosition"), (5, "alert", "Alert")],
    "TripDescriptor": [(4, "schedule_relationship", "TripRelationship")],
    "VehicleDescriptor": [(2, "label", "string")],
    "VehiclePosition": [
        (5, "timestamp", "uint64"),
        (8, "vehicle", "VehicleDescriptor"),
    ],
    "Alert": [(10, "header_text", "TranslatedString")],
    "TranslatedString": [(1, "translation", "repeated Translation")],
    "Translation": [(1, "text", "string")],
}
# Trip-level schedule relationship values, indexed by enum number.
TRIP_RELATIONSHIPS = ("SCHEDULED", "ADDED", "UNSCHEDULED", "CANCELED")

# All other scalar types are integers and map to LongType.
_SCALAR_TYPES = {
    FieldDescriptor.TYPE_BOOL: BooleanType(),
    FieldDescriptor.TYPE_BYTES: BinaryType(),
    FieldDescriptor.TYPE_DOUBLE: DoubleType(),
    FieldDescriptor.TYPE_ENUM: StringType(),
    FieldDescriptor.TYPE_FLOAT: FloatType(),
    FieldDescriptor.TYPE_STRING: StringType(),
}


def entity_descriptors() -> bytes:
    """Build a descriptor set for trip updates, vehicle positions and alerts, using their official field names."""
    messages = {
        message: [
            (number, name, "string" if type_name == "bytes" else type_name)
            for number, name, type_name in fields
        ]
        for message, fields in MESSAGE_FIELDS.items()
    }
    messages |= {
        message: messages.get(message, []) + fields
        for message, fields in _EXTRA_FIELDS.items()
    }
    return build_descriptor_set(
        messages,
        {
            "ScheduleRelationship": STOP_RELATIONSHIPS,
            "TripRelationship": TRIP_RELATIONSHIPS,
        },
    )


def _to_spark_schema(
    message: Descriptor, ancestors: tuple[Descriptor, ...] = ()
) -> StructType:
    if message in ancestors:
        raise ValueError(f"{message.full_name} contains itself, which no column can")

    def to_spark_type(field: FieldDescriptor) -> DataType:
        nested = field.message_type
        base_type = (
            _to_spark_schema(nested, (*ancestors, message))
            if nested
            else _SCALAR_TYPES.get(field.type, LongType())
        )
        return ArrayType(base_type) if field.is_repeated else base_type

    return StructType(
        [StructField(field.name, to_spark_type(field)) for field in message.fields]
    )


def _convert_value(field, value):
    if field.message_type:
        return _message_to_dict(value)
    if field.enum_type:
        enum_value = field.enum_type.values_by_number.get(value)
        return enum_value and enum_value.name
    if field.type == field.TYPE_STRING and isinstance(value, bytes):
        return value.decode(errors="replace")
    return (
        value - 2**64
        if field.cpp_type == field.CPPTYPE_UINT64 and value >= 2**63
        else value
    )


def _convert_repeated(field, values) -> list:
    if field.message_type and field.message_type.GetOptions().map_entry:
        key_field, value_field = field.message_type.fields
        return [
            {
                "key": _convert_value(key_field, key),
                "value": _convert_value(value_field, values[key]),
            }
            for key in sorted(values)
        ]
    return [_convert_value(field, value) for value in values]


def _message_to_dict(message: Message) -> dict:
    return {
        field.name: (
            _convert_repeated(field, value)
            if field.is_repeated
            else _convert_value(field, value)
        )
        for field, value in message.ListFields()
    }


def decode_by_schema(
    snapshots: DataFrame, descriptors: bytes, message_name: str
) -> DataFrame:
    """Decode ``payload`` as ``message_name`` from a serialized descriptor set, replacing it with a ``feed`` struct.

    Unset fields and unknown enum numbers become null. Enums are decoded to their names, maps to arrays of entries,
    and unsigned 64-bit integers to signed ones. If a payload fails to parse, ``feed`` is null and the raw bytes are
    kept in the ``unreadable`` column.
    """
    feed_schema = _to_spark_schema(
        get_message_class(descriptors, message_name).DESCRIPTOR
    )
    return decode_payloads(
        snapshots,
        descriptors,
        message_name,
        _message_to_dict,
        feed_schema,
        keep_unreadable=True,
    )
