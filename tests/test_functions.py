"""Unit tests for column expressions, using explicit input and expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stopclock.functions import measures, parsing, times
from tests.compare import settings


def check(spark, column_fn, cases: dict):
    df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("value"))
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == list(
        cases.values()
    )


@pytest.fixture(
    params=[("UTC", "true"), ("America/New_York", "true"), ("Asia/Tokyo", "false")],
    ids=str,
)
def any_session(request, spark):
    timezone, ansi_enabled = request.param
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": timezone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def test_parse_integer(any_session):
    malformed = dict.fromkeys(
        ["", "1.0", "1e3", "3a", "\t1", "1\n", "１", "1" * 19, None]
    )
    check(
        any_session,
        parsing.parse_integer,
        {" 007 ": 7, "+1": 1, "-12": -12} | malformed,
    )


def test_parse_decimal(any_session):
    malformed = dict.fromkeys(["42,5", "NaN", "Infinity", "1d", "0x10", ""])
    check(
        any_session,
        parsing.parse_decimal,
        {"42.352271": 42.352271, " -7e-1 ": -0.7, "0": 0.0} | malformed,
    )


def test_parse_clock(any_session):
    malformed = dict.fromkeys(
        ["08:30", "100:00:00", "08:00:00:00", "-1:00:00", "8: 0:00"]
    )
    check(
        any_session,
        parsing.parse_clock,
        {"25:30:00": 91800, " 8:5:0 ": 29100, "00:99:99": 6039} | malformed,
    )


def test_parse_service_date(any_session):
    valid = {"20240229": date(2024, 2, 29), "09990101": date(999, 1, 1)}
    malformed = dict.fromkeys(
        ["20260229", "20261131", "2026-10-21", "2026101", " 20261021", "00000101", ""]
    )
    malformed |= dict.fromkeys(["2026101 ", "+2021021", "2026101T"])
    check(any_session, parsing.parse_service_date, valid | malformed)


def test_wall_clock_conversion_handles_dst_transitions(any_session):
    cases = {
        0: datetime(1969, 12, 31, 19),
        1772953199: datetime(2026, 3, 8, 1, 59, 59),
        1772953200: datetime(2026, 3, 8, 3),
        1793511000: datetime(2026, 11, 1, 1, 30),
        1793514600: datetime(2026, 11, 1, 1, 30),
        1793514600000: None,
        -(2**63): None,
    }
    check(
        any_session,
        lambda epoch: times.to_timestamp(
            times.to_wall_clock_seconds(epoch, "America/New_York")
        ),
        cases,
    )


def test_conversions_preserve_timestamp_in_session_timezone_dst_gap(any_session):
    dst_gap_timestamp = "2026-03-08 02:30:00.999"
    check(
        any_session,
        lambda col: times.to_seconds(col.cast("timestamp_ntz")),
        {dst_gap_timestamp: 1772937000},
    )
    check(
        any_session,
        lambda col: times.format_utc_timestamp(col.cast("timestamp_ntz")),
        {dst_gap_timestamp: "20260308T023000Z"},
    )
    label_cases = {
        "x_20260308T023000Z.pb": datetime(2026, 3, 8, 2, 30),
        "20261308T023000Z": None,
        "x.pb": None,
    }
    check(any_session, times.parse_utc_label, label_cases)


def test_rounds_half_away_from_zero(spark):
    check(
        spark,
        lambda numerator: measures.percent(numerator, F.lit(80)),
        {23: 28.8, 1: 1.3, 0: 0.0, 80: 100.0},
    )
    check(
        spark,
        lambda numerator: measures.rounded_ratio(numerator, F.lit(100)),
        {-5: -0.1, -4: 0.0, 1005: 10.1},
    )
    check(
        spark,
        lambda numerator: measures.rounded_ratio(numerator, F.lit(10**18)),
        {5 * 10**16 - 1: 0.0},
    )
