"""Tests for decoding, flattening and landing feed snapshots."""

import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime

from pyspark import TaskContext

from stopclock.operators.feed import entities, flatten
from stopclock.plans.landing import land_feed
from stopclock.queries import ingestion
from stopclock.schemas import RECORD_SCHEMA
from stopclock.sources import jsonl
from stopclock.sources.files import TaskFolder, read_landing_files, read_snapshot_files
from stopclock.sources.protobuf import decode_snapshots
from tests import brute_force
from tests.brute_force import select_columns
from tests.builders import make_df, message, make_prediction, put, make_snapshot
from tests.compare import assert_same_rows, collect_rows

FETCHED_AT = datetime(2026, 3, 8, 2, 30, 3, 999_999)


def decoded(spark, *payloads):
    rows = [
        (snapshot_id, 1, FETCHED_AT, payload)
        for snapshot_id, payload in enumerate(payloads)
    ]
    return decode_snapshots(
        make_df(spark, "feed_snapshots", rows).select("snapshot_id", "payload")
    )


def test_decode_matches_reference(spark, folder):
    expected = [
        snapshot | entity | {"entity_index": index}
        for snapshot in brute_force.table(folder, "feed_snapshots")
        for index, entity in enumerate(
            brute_force.entities(snapshot["payload"]) or [], start=1
        )
    ]
    result = ingestion.feed_decode(spark, folder)
    assert_same_rows(result, select_columns(expected, result.columns))


def test_flatten_matches_reference(spark, folder):
    result = ingestion.feed_flatten(spark, folder)
    assert_same_rows(
        result, select_columns(brute_force.snapshot_records(folder), result.columns)
    )


def test_field_presence_matches_reference(spark, folder):
    counts = defaultdict(Counter)
    for record in brute_force.snapshot_records(folder):
        for field in RECORD_SCHEMA:
            presence = (
                "sent"
                if record["sent"][field] is not None
                else "null" if record[field] is None else "default"
            )
            counts[record["feed_id"], field][presence] += 1
    expected = [
        (*key, count["sent"], count["null"], count["default"])
        for key, count in counts.items()
    ]
    assert_same_rows(ingestion.feed_field_presence(spark, folder), expected)


def test_landing_report_matches_reference(spark, folder):
    expected = []
    for row in brute_force.table(folder, "feed_snapshots"):
        parsed = brute_force.entities(row["payload"])
        counts = (
            (None, None)
            if parsed is None
            else (len(parsed), sum(len(entity["stop_updates"]) for entity in parsed))
        )
        batch_name = f"trip_updates_{row['fetched_at']:%Y%m%dT%H%M%SZ}"
        expected.append(
            (
                row["snapshot_id"],
                row["feed_id"],
                batch_name,
                len(row["payload"]),
                parsed is not None,
                *counts,
            )
        )
    assert_same_rows(ingestion.land_feed(spark, folder), expected)


def test_landed_records_match_reference(spark, folder):
    landed_rows = [
        (feed_id, *json.loads(line).values())
        for feed_id, _, content in collect_rows(ingestion.jsonl_sink(spark, folder))
        for line in brute_force.split_lines(content)
    ]
    assert_same_rows(
        landed_rows,
        select_columns(
            brute_force.snapshot_records(folder), ["feed_id", *RECORD_SCHEMA]
        ),
    )


def test_missing_fields_use_defaults_and_missing_messages_are_null(spark):
    missing_submessages = {3: {2: [{}]}}
    missing_fields = {3: {2: [{2: {1: -30}, 3: {}, 5: 77}], 3: {}}}
    records_df = flatten(
        decoded(
            spark,
            message(
                {
                    1: {3: 1234},
                    2: [missing_submessages, {1: "no update"}, missing_fields],
                }
            ),
        )
    )
    assert_same_rows(
        records_df,
        [
            (0, 1, 1, "", "", 0, "", "", None, "", 0, None, None, "SCHEDULED", 0),
            (0, 3, 1, "", "", 0, "", "", "", "", 0, 0, 0, "SCHEDULED", 0),
        ],
    )


def test_decode_tolerates_unknown_fields_invalid_utf8_and_integer_overflow(spark):
    # The invalid UTF-8 is synthetic test data.
    payload = message({2: [{1: b"caf\xe9", 3: {4: 2**64 - 1, 99: "new"}}], 1000: 5})
    (row,) = entities(decoded(spark, payload)).collect()
    assert (row.entity_id, row.update_timestamp, row.stop_updates) == (
        "caf\ufffd",
        -1,
        [],
    )


def test_decode_preserves_snapshot_ids_across_chunks(spark):
    payloads = [
        make_snapshot(*[make_prediction(trip_id=str(n))] * 2000) for n in range(5)
    ]
    snapshots_df = make_df(
        spark,
        "feed_snapshots",
        [(n, 1, FETCHED_AT, payload) for n, payload in enumerate(payloads)],
    )
    counts_df = (
        flatten(decode_snapshots(snapshots_df.coalesce(1)))
        .groupBy("snapshot_id", "trip_id")
        .count()
    )
    assert_same_rows(counts_df, [(n, str(n), 2000) for n in range(5)])


def test_land_feed_writes_one_batch_per_readable_snapshot(spark, tmp_path):
    valid_payload = make_snapshot(
        make_prediction(vehicle_id=None, route_id='Ö"1'), make_prediction(5)
    )
    put(tmp_path / "in/feed_id=7/20260308T023003Z.pb", valid_payload)
    put(tmp_path / "in/feed_id=7/cut off 20260308T024503Z.pb", valid_payload[:-4])
    put(tmp_path / "in/feed_id=8/a+b 20260308T023003Z.pb", b"")
    put(tmp_path / "in/notes.txt", b"")

    for _ in range(2):
        report_df = land_feed(
            read_snapshot_files(spark, tmp_path / "in"), str(tmp_path / "out put")
        )

    assert_same_rows(
        report_df.drop("snapshot_id"),
        [
            (7, "trip_updates_20260308T023003Z", len(valid_payload), True, 2, 2),
            (
                7,
                "trip_updates_20260308T024503Z",
                len(valid_payload) - 4,
                False,
                None,
                None,
            ),
            (8, "trip_updates_20260308T023003Z", 0, True, 0, 0),
        ],
    )
    data_file, empty_file = sorted(
        path for path in (tmp_path / "out put").rglob("*") if path.is_file()
    )
    assert (
        data_file.match("feed_id=7/trip_updates_20260308T023003Z.*.jsonl")
        and empty_file.read_text() == ""
    )
    record = json.loads(data_file.read_text(encoding="utf-8").splitlines()[0])
    assert (
        list(record) == list(RECORD_SCHEMA)
        and record["vehicle_id"] is None
        and record["route_id"] == 'Ö"1'
    )


def test_task_failure_during_landing_does_not_publish_partial_batch(
    spark, tmp_path, monkeypatch
):
    class FailOnceTaskFolder(TaskFolder):
        @contextmanager
        def create(self, name):
            with super().create(name) as stream:
                if TaskContext.get().attemptNumber() == 0:
                    stream.write(b"half a line")
                    raise OSError("lost")
                yield stream

    monkeypatch.setattr(jsonl, "TaskFolder", FailOnceTaskFolder)
    land_feed(
        make_df(
            spark,
            "feed_snapshots",
            [(1, 1, FETCHED_AT, make_snapshot(make_prediction()))],
        ),
        str(tmp_path),
    )
    assert len(list(tmp_path.rglob("*.part"))) == 1
    (batch,) = read_landing_files(spark, tmp_path).collect()
    assert json.loads(batch.content)["trip_id"] == "T1"
