"""Tests for schema-driven decoding. Payloads are synthetic, and the last one in each list is deliberately corrupt."""

from datetime import datetime

import pytest

from stopclock.queries import ingestion
from stopclock.sources.feed_schema import decode_by_schema
from stopclock.sources.protobuf import build_descriptor_set
from tests import brute_force
from tests.builders import append_raw_file, make_df, message
from tests.compare import assert_same_rows


def snapshots(*payloads: bytes) -> list[tuple]:
    return [
        (snapshot_id, 1, datetime(2026, 10, 21), payload)
        for snapshot_id, payload in enumerate(payloads)
    ]


def test_entity_row_is_populated_from_first_message_type_present(
    spark, tmp_path, caplog
):
    position = {5: 7, 8: {1: "V2", 2: ""}}
    alert = {10: {1: [{1: "Détour"}, {1: "second"}]}}
    entities = [
        {3: {1: {1: "T1", 4: 3}, 4: 0}, 4: position, 5: alert},
        {3: {1: {4: 99}, 3: {1: "V1", 2: b"\xff"}}},
        {4: position, 5: alert},
        {5: alert},
        {5: {10: {}}},
        {1: "e", 77: "unknown"},
    ]
    append_raw_file(
        tmp_path,
        "feed_snapshots",
        snapshots(message({2: entities}), b"", message({2: {5: b"\xff"}})),
    )
    assert_same_rows(
        ingestion.feed_entities_by_schema(spark, str(tmp_path)),
        [
            (0, 1, "trip_update", "T1", "CANCELED", None, None, 0, None),
            (0, 2, "trip_update", None, None, "V1", "\ufffd", None, None),
            (0, 3, "position", None, None, "V2", "", 7, None),
            (0, 4, "alert", None, None, None, None, None, "Détour"),
            (0, 5, "alert", *[None] * 6),
            (0, 6, "other", *[None] * 6),
        ],
    )
    assert "1 snapshots do not parse" in caplog.text


def test_decodes_custom_schema_and_rejects_recursive_schema(spark):
    fields = {
        "Bus": [(1, "seats", "repeated sint32"), (2, "door", "Door")],
        "Door": [(1, "open", "bool")],
    }
    snapshots_df = make_df(
        spark, "feed_snapshots", snapshots(message({1: [4, 3], 2: {1: 1}}), b"\xff")
    )
    decoded_df = decode_by_schema(snapshots_df, build_descriptor_set(fields, {}), "Bus")
    expected = [([2, -2], True, None), (None, None, b"\xff")]
    assert_same_rows(
        decoded_df.select("feed.seats", "feed.door.open", "unreadable"), expected
    )
    with pytest.raises(ValueError, match="contains itself"):
        decode_by_schema(
            snapshots_df,
            build_descriptor_set({"Bus": [(1, "trailer", "Bus")]}, {}),
            "Bus",
        )


def test_trip_updates_match_reference(spark, folder):
    expected = [
        (
            row["snapshot_id"],
            index,
            entity["trip_id"],
            entity["vehicle_id"],
            entity["update_timestamp"],
        )
        for row in brute_force.table(folder, "feed_snapshots")
        for index, entity in enumerate(
            brute_force.entities(row["payload"]) or [], start=1
        )
        if entity["has_trip_update"]
    ]
    result = ingestion.feed_entities_by_schema(spark, folder).filter(
        "kind = 'trip_update'"
    )
    columns = [
        "snapshot_id",
        "entity_index",
        "trip_id",
        "vehicle_id",
        "reported_timestamp",
    ]
    assert_same_rows(result.select(columns), expected)
