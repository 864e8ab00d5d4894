"""Tests for validating and loading JSON Lines landing files."""

import json
from datetime import datetime

import pytest

from stopclock.plans.history import import_history
from stopclock.plans.landing import load_landing
from stopclock.queries import ingestion
from stopclock.schemas import TRIP_UPDATES
from stopclock.sources import jsonl
from stopclock.sources.files import read_landing_files
from tests import brute_force
from tests.brute_force import select_columns
from tests.builders import make_df, line, put
from tests.compare import assert_same_rows

LANDED_AT = datetime(2026, 10, 21, 12)

# Synthetic lines, most of them deliberately malformed, with the expected rejection reason (None if valid).
LINE_CASES = [
    (line(), None),
    (f" {line()}\t", None),
    (line(trip_id='quote " and \\ and Ö'), None),
    (line(note={"nested": [1, 2]}), None),
    (line(unparsed="a key like the parser's own"), None),
    (line(arrival_time=2**63 - 1, departure_time=-(2**63)), None),
    (line()[:-1] + ', "stop_id": "twice"}', None),
    (json.dumps(json.loads(line()), sort_keys=True, separators=(",", ":")), None),
    ("", "blank"),
    (" \t", "blank"),
    (line()[:-1], "not_object"),
    (line() + " x", "not_object"),
    (line() + "]", "not_object"),
    (line() + "}", "not_object"),
    (line() + line(), "not_object"),
    (f"{line()},{line()}", "not_object"),
    (f"[{line()}]", "not_object"),
    (line().replace('"', "'"), "not_object"),
    (line().replace('"Red"', '"R\td"'), "not_object"),
    (line().replace('"direction_id": 0', '"direction_id": 01'), "not_object"),
    (line(direction_id=float("nan")), "not_object"),
    ("\ufeff" + line(), "not_object"),
    ("null", "not_object"),
    ("12", "not_object"),
    ('""', "not_object"),
    ("{}", "missing_key"),
    (line().replace("trip_id", "Trip_Id"), "missing_key"),
    (line(stop_sequence="x").replace("trip_id", "other"), "missing_key"),
    (line(stop_sequence="7"), "wrong_type"),
    (line(stop_sequence=""), "wrong_type"),
    (line(stop_sequence=1.0), "wrong_type"),
    (line(stop_sequence=True), "wrong_type"),
    (line(stop_sequence=[1]), "wrong_type"),
    (line(arrival_time=2**63), "wrong_type"),
]


def files(spark, *contents):
    return make_df(
        spark,
        "landing_files",
        [(n, 1, f"{n}.jsonl", LANDED_AT, text) for n, text in enumerate(contents)],
    )


def test_reports_rejection_reason_for_each_bad_line(spark):
    bad_lines_df = jsonl.find_bad_lines(
        files(spark, "".join(f"{text}\r\n" for text, _ in LINE_CASES))
    )
    expected = [
        (line_number, reason, text)
        for line_number, (text, reason) in enumerate(LINE_CASES, start=1)
        if reason
    ]
    assert_same_rows(
        bad_lines_df.select("line_number", "reason", "line_text"), expected
    )


def test_line_endings(spark):
    contents = [
        "",
        "\n",
        line(),
        line() + "\n",
        line() + "\r\n",
        line() + "\n\n",
        f"{line()}\r{line()}",
        "Ö\r\n",
    ]
    validated_df = jsonl.validate_files(files(spark, *contents)).select(
        "file_id", "line_count", "bad_line"
    )
    expected = [
        (0, None),
        (1, 1),
        (1, None),
        (1, None),
        (1, None),
        (2, 2),
        (1, 1),
        (1, 1),
    ]
    assert_same_rows(
        validated_df, [(file_id, *row) for file_id, row in enumerate(expected)]
    )


def test_bad_lines_match_reference_json_parser(spark, folder):
    expected = [
        (file["file_id"], line_number, file["file_name"], reason, text)
        for file in brute_force.table(folder, "landing_files")
        for line_number, text in enumerate(
            brute_force.split_lines(file["content"]), start=1
        )
        if (reason := brute_force.fault(text))
    ]
    assert_same_rows(ingestion.landing_bad_lines(spark, folder), expected)


@pytest.mark.parametrize("query", [ingestion.load_landing, ingestion.jsonl_scan])
def test_loaded_rows_match_reference_json_parser(spark, folder, query):
    result = query(spark, folder)
    expected = brute_force.parse_landing_records(
        brute_force.table(folder, "landing_files")
    )
    assert_same_rows(result, select_columns(expected, result.columns))


def test_load_preserves_existing_history(spark, odd_folder):
    existing_rows = brute_force.table(odd_folder, "trip_updates")
    new_rows = brute_force.parse_landing_records(
        brute_force.table(odd_folder, "landing_files")
    )
    assert_same_rows(
        ingestion.history_append(spark, odd_folder),
        select_columns(existing_rows + new_rows, list(TRIP_UPDATES)),
    )


def test_invalid_file_is_rejected_entirely_and_reported(spark, warehouse, tmp_path):
    put(tmp_path / "in/feed_id=3/good.jsonl", f"{line()}\n{line()}\n")
    put(tmp_path / "in/bad.jsonl", f"{line()}\n{line(stop_sequence='x')}\n\n")
    report = load_landing(read_landing_files(spark, tmp_path / "in"), warehouse)
    assert_same_rows(
        report.drop("file_id", "landed_at"),
        [
            (3, "good.jsonl", True, 2, None, None),
            (0, "bad.jsonl", False, 0, 2, "wrong_type"),
        ],
    )
    assert warehouse.trip_updates.count() == 2


def test_strict_load_appends_nothing_if_any_file_is_invalid(spark, warehouse):
    with pytest.raises(
        ValueError, match="Line 1 of 1.jsonl cannot be loaded: not_object"
    ):
        load_landing(files(spark, line(), "?"), warehouse, strict=True)
    assert not warehouse.root.exists()


def test_load_is_idempotent_only_with_same_load_id(spark, warehouse):
    for load_id in (None, None, "named", "named"):
        load_landing(files(spark, line()), warehouse, load_id)
    assert warehouse.trip_updates.count() == 3


def test_history_table_is_created_even_if_no_rows_load(spark, warehouse):
    load_landing(files(spark, "?"), warehouse)
    assert warehouse.trip_updates.isEmpty() and warehouse.trip_updates.columns == list(
        TRIP_UPDATES
    )


def test_retry_returns_stored_report_and_rejects_different_files(spark, warehouse):
    first_report = load_landing(files(spark, line(), "?"), warehouse, "named").collect()
    assert sorted(
        load_landing(files(spark, line(), "?"), warehouse, "named").collect()
    ) == sorted(first_report)
    for other_files_df in (
        files(spark, line(stop_id="B"), "?"),
        files(spark, line(), "?", line()),
    ):
        with pytest.raises(ValueError, match="other files"):
            load_landing(other_files_df, warehouse, "named")
    import_history(make_df(spark, "trip_updates", []), warehouse, "imported")
    with pytest.raises(ValueError, match="other files"):
        load_landing(files(spark, line()), warehouse, "imported")
    assert warehouse.trip_updates.count() == 1


def test_load_reports_empty_files_and_accepts_single_file_path(
    spark, warehouse, tmp_path
):
    put(tmp_path / "in/a/b/empty.jsonl", "")
    put(tmp_path / "in/one.jsonl", line())
    put(tmp_path / "in/.unfinished.jsonl", line())
    for source, expected in (("in", [("empty.jsonl", True, 0)]), ("in/one.jsonl", [])):
        report = load_landing(read_landing_files(spark, tmp_path / source), warehouse)
        assert_same_rows(
            report.select("file_name", "loaded", "row_count"),
            [*expected, ("one.jsonl", True, 1)],
        )


def test_sink_emits_one_batch_per_readable_snapshot_even_if_empty(spark, odd_folder):
    snapshots = brute_force.table(odd_folder, "feed_snapshots")
    batches = ingestion.jsonl_sink(spark, odd_folder).collect()
    assert len(batches) == sum(
        brute_force.entities(row["payload"]) is not None for row in snapshots
    )
    assert any(batch.content == "" for batch in batches)
