"""Flatten decoded snapshots (see ``sources.protobuf``) into prediction history records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.schemas import RECORD_SCHEMA


class _FieldSource(NamedTuple):
    """The source of a record column: a protobuf field, its default value, and its optional parent message."""

    field: Column
    default: str | int
    message: Column | None = None

    @property
    def is_null(self) -> Column:
        return F.lit(False) if self.message is None else self.message.isNull()


def _get_field_sources(entity: Column, update: Column) -> dict[str, _FieldSource]:
    vehicle = entity["vehicle"]
    arrival = update["arrival"]
    departure = update["departure"]
    return {
        "trip_id": _FieldSource(entity["trip_id"], ""),
        "route_id": _FieldSource(entity["route_id"], ""),
        "direction_id": _FieldSource(entity["direction_id"], 0),
        "start_date": _FieldSource(entity["start_date"], ""),
        "start_time": _FieldSource(entity["start_time"], ""),
        "vehicle_id": _FieldSource(vehicle["id"], "", vehicle),
        "stop_id": _FieldSource(update["stop_id"], ""),
        "stop_sequence": _FieldSource(update["stop_sequence"], 0),
        "arrival_time": _FieldSource(arrival["time"], 0, arrival),
        "departure_time": _FieldSource(departure["time"], 0, departure),
        "schedule_relationship": _FieldSource(
            update["schedule_relationship"], "SCHEDULED"
        ),
        "feed_timestamp": _FieldSource(entity["update_timestamp"], 0),
    }


def record(entity: Column, update: Column) -> Column:
    """Build the record struct for one stop update of an entity.

    Missing fields take their protobuf defaults. Only a missing vehicle, arrival or departure message yields null.
    """
    return F.struct(
        *(
            F.when(
                ~source.is_null, F.coalesce(source.field, F.lit(source.default))
            ).alias(name)
            for name, source in _get_field_sources(entity, update).items()
        )
    )


def _explode_with_index(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array into ``output_col``, with each element's 1-based position as ``<output_col>_index``."""
    index_col = f"{output_col}_index"
    return df.select(
        "*", F.posexplode(array_col).alias(index_col, output_col)
    ).withColumn(index_col, F.col(index_col) + 1)


def _explode_stop_updates(decoded: DataFrame) -> DataFrame:
    return _explode_with_index(
        _explode_with_index(decoded, "feed.entities", "entity"),
        "entity.stop_updates",
        "update",
    )


def entities(decoded: DataFrame) -> DataFrame:
    """Return one row per entity of each successfully decoded snapshot, leaving missing fields null."""
    return _explode_with_index(decoded, "feed.entities", "entity").select(
        *decoded.drop("feed").columns,
        "entity_index",
        "entity.entity_id",
        "feed.header_timestamp",
        "entity.has_trip_update",
        "entity.trip_id",
        "entity.route_id",
        "entity.direction_id",
        "entity.start_date",
        "entity.start_time",
        F.col("entity.vehicle.id").alias("vehicle_id"),
        "entity.update_timestamp",
        "entity.stop_updates",
    )


def entity_reports(decoded: DataFrame) -> DataFrame:
    """Return one row per entity in the output of ``decode_by_schema``, with its trip, vehicle or alert fields."""
    exploded = _explode_with_index(
        decoded.select("snapshot_id", "feed"), "feed.entity", "entity"
    )
    update, position, alert = (
        F.col(f"entity.{name}") for name in ("trip_update", "vehicle", "alert")
    )

    def select_by_kind(*values: Column | str | None) -> Column:
        update_value, position_value, alert_value = values
        return (
            F.when(update.isNotNull(), update_value)
            .when(position.isNotNull(), position_value)
            .otherwise(alert_value)
        )

    return exploded.select(
        "snapshot_id",
        "entity_index",
        select_by_kind(
            "trip_update",
            "position",
            F.when(alert.isNotNull(), "alert").otherwise("other"),
        ).alias("kind"),
        update["trip"]["trip_id"].alias("trip_id"),
        update["trip"]["schedule_relationship"].alias("trip_relationship"),
        select_by_kind(update["vehicle"]["id"], position["vehicle"]["id"], None).alias(
            "vehicle_id"
        ),
        select_by_kind(
            update["vehicle"]["label"], position["vehicle"]["label"], None
        ).alias("vehicle_label"),
        select_by_kind(update["timestamp"], position["timestamp"], None).alias(
            "reported_timestamp"
        ),
        select_by_kind(
            None, None, F.get(alert["header_text"]["translation"], 0)["text"]
        ).alias("alert_text"),
    )


def flatten(decoded: DataFrame) -> DataFrame:
    """Return one row per stop update: the snapshot columns, the entity and update indexes, and the record fields."""
    records = _explode_stop_updates(decoded).withColumn(
        "record", record(F.col("entity"), F.col("update"))
    )
    return records.select(
        *decoded.drop("feed").columns, "entity_index", "update_index", "record.*"
    )


def field_presence(decoded: DataFrame) -> DataFrame:
    """Count present, null and defaulted values per feed and record column.

    This needs the decoded snapshots: the history cannot distinguish an explicit 0 or empty string from an omitted field.
    """
    sources = _get_field_sources(F.col("entity"), F.col("update"))
    counts = (
        _explode_stop_updates(decoded)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count(source.field).alias(f"{name}_present")
                for name, source in sources.items()
            ),
            *(
                F.count_if(source.is_null).alias(f"{name}_null")
                for name, source in sources.items()
            ),
        )
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}_present").alias("present_count"),
            F.col(f"{name}_null").alias("null_count"),
            (F.col("records") - F.col(f"{name}_present") - F.col(f"{name}_null")).alias(
                "defaulted_count"
            ),
        )
        for name in RECORD_SCHEMA
    )
    return counts.select("feed_id", F.inline(F.array(*column_stats)))
