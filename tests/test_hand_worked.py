"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from stopclock.queries import catalog
from stopclock.schemas import RAW_TABLES, WEEKDAYS
from tests.builders import (
    EIGHT_AM_EPOCH,
    make_stop_time,
    append_raw_file,
    to_epoch,
    make_prediction,
)
from tests.compare import assert_same_rows

SERVICE_DATE = "20261021"
HUB_STOP_ID = "hub-central"
WEEKDAY_SERVICE = dict(
    zip(WEEKDAYS, "1111100"),
    service_id="S",
    start_date=SERVICE_DATE,
    end_date="20261025",
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, **tables):
        for table in RAW_TABLES:
            append_raw_file(tmp_path, table, tables.get(table, []))
        return catalog()[query_name](spark, str(tmp_path))

    return run_report


def visit(
    trip_id: str, stop_id: str, stop_sequence: int, time_of_day: str, **changes
) -> dict:
    epoch_seconds = to_epoch(f"2026-10-21 {time_of_day}")
    keys = {"trip_id": trip_id, "stop_id": stop_id, "stop_sequence": stop_sequence}
    return (
        make_prediction(
            **keys, arrival_time=epoch_seconds, departure_time=epoch_seconds
        )
        | changes
    )


def trip(trip_id: str, **changes) -> dict:
    return {
        "trip_id": trip_id,
        "route_id": "Red",
        "service_id": "S",
        "direction_id": "0",
    } | changes


def test_journey_reliability_accounts_for_missed_evening_connection(report):
    timetable = [
        *[
            ("in", HUB_STOP_ID, 1, "21:10:00"),
            ("in", "X", 2, "21:20:00"),
            ("in", "unreported", 3, "21:40:00"),
        ],
        *[("on", "X", 1, "21:25:00"), ("on", "Y", 2, "21:35:00")],
        *[("next", "X", 1, "21:55:00"), ("next", "Y", 2, "22:05:00")],
        *[("dawn", HUB_STOP_ID, 1, "05:30:00"), ("dawn", "Z", 2, "05:45:00")],
    ]
    updates = [visit(*row) for row in timetable if row[1] != "unreported"]
    updates[1] = visit("in", "X", 2, "21:24:00")
    result = report(
        "hub_journey_reliability",
        stop_times=[make_stop_time(*row) for row in timetable],
        trip_updates=updates,
    )
    evening_rows = [
        ("X", 0, 0, 1200.0, 240),
        ("Y", 0, 1, 2100.0, 1800),
        ("unreported", 1, 0, 2400.0, None),
    ]
    # Riders leaving at 05:00 wait an extra 16 hours for the same evening trips.
    expected = [
        (stop, 21 - wait_hours, stranded, late, planned + wait_hours * 3600, excess)
        for stop, stranded, late, planned, excess in evening_rows
        for wait_hours in (0, 16)
    ]
    columns = (
        "stop_id",
        "leave_hour",
        "stranded_count",
        "late_count",
        "mean_planned_seconds",
        "max_excess_seconds",
    )
    assert_same_rows(result.select(*columns), [*expected, ("Z", 5, 0, 0, 2700.0, 0)])


def test_headway_regularity_detects_gaps_and_bunching(report):
    scheduled = ("08:00", "08:10", "08:20", "09:00")
    actual = ("08:00", "08:21", "08:22", "09:00")
    stop_times = [
        make_stop_time(f"T{n}", clock=f"{time}:00") for n, time in enumerate(scheduled)
    ]
    updates = [visit(f"T{n}", "A", 1, time) for n, time in enumerate(actual)]
    result = report("headway_regularity", stop_times=stop_times, trip_updates=updates)
    assert_same_rows(result, [("Red", 0, "A", 2, 1, 1, (660 + 540) / 2)])


def test_extra_trip_matches_nearest_scheduled_trip_serving_its_last_stop(report):
    stop_times = [
        make_stop_time("T1", "B", 1, "07:55:00"),
        make_stop_time("T2", "B", 1, "08:05:00"),
        make_stop_time("T0", "A", 1, "08:00:00"),
    ]
    extra_updates = [visit("X", "A", 1, "08:00"), visit("X", "B", 2, "08:09")]
    extra_updates.append(visit("Y", "B", 1, "08:20", start_time="08:15:01"))
    result = report(
        "match_extra_trips",
        stop_times=stop_times,
        trips=map(trip, ("T0", "T1", "T2")),
        trip_updates=extra_updates,
    )
    assert_same_rows(
        result,
        [(SERVICE_DATE, "X", "Red", "T1", 300), (SERVICE_DATE, "Y", "Red", None, None)],
    )


def test_prediction_accuracy_groups_errors_by_horizon(report):
    lead_times_and_delays = [
        (1300, -100),
        (1300, -100),
        (700, 0),
        (600, 60),
        (10, -20),
        (0, 120),
    ]
    updates = [
        make_prediction(delay, feed_timestamp=EIGHT_AM_EPOCH - lead_time)
        for lead_time, delay in lead_times_and_delays
    ]
    expected = [("Red", 20, 1, -220.0, 220.0, 0), ("Red", 10, 2, -90.0, 90.0, 1)]
    assert_same_rows(report("prediction_accuracy", trip_updates=updates), expected)


def test_missing_stop_times_are_interpolated_by_position(report):
    times_by_sequence = {
        1: None,
        10: "08:00:00",
        11: None,
        50: "8 sharp",
        60: "08:01:40",
    }
    result = report(
        "interpolate_stop_times",
        stop_times=[
            make_stop_time(sequence=n, clock=time)
            for n, time in times_by_sequence.items()
        ],
    )
    assert_same_rows(
        result.select("stop_sequence", "arrival_seconds", "interpolated"),
        [
            (1, None, False),
            (10, 28800, False),
            (11, 28833, True),
            (50, 28866, True),
            (60, 28900, False),
        ],
    )


def test_delay_propagates_across_trips_until_vehicle_recovers(report):
    minutes_late = {"T1": (0, 10), "T2": (8, 7), "T3": (6, 5), "T4": (9, 9)}
    stops = [
        (trip_id, hour, *endpoint)
        for hour, trip_id in enumerate(minutes_late, 10)
        for endpoint in enumerate(minutes_late[trip_id])
    ]
    stop_times = [
        make_stop_time(trip_id, "A", index + 1, f"{hour}:{30 * index}:00")
        for trip_id, hour, index, _ in stops
    ]
    updates = [
        visit(trip_id, "A", index + 1, f"{hour}:{30 * index + delay:02d}")
        for trip_id, hour, index, delay in stops
    ]
    result = report(
        "knock_on_delay_chains", stop_times=stop_times, trip_updates=updates
    )
    assert_same_rows(
        result,
        [
            (SERVICE_DATE, "T2", "V1", 480, "T1", 1),
            (SERVICE_DATE, "T3", "V1", 360, "T1", 2),
        ],
    )


def test_service_levels_apply_calendar_and_exceptions(report):
    times_by_trip = {
        "T1": ("8:00:00", "9:00:00"),
        "T2": ("9:00:00", "25:00:00"),
        "T3": ("8:30:00", "8:45:00"),
    }
    result = report(
        "scheduled_service_levels",
        stop_times=[
            make_stop_time(trip_id, clock=time)
            for trip_id, times in times_by_trip.items()
            for time in times
        ],
        trips=[
            trip("T1"),
            trip("T2"),
            trip("T1", service_id="extra"),
            trip("T3", service_id="extra"),
        ],
        calendar=[WEEKDAY_SERVICE],
        calendar_dates=[
            ("S", "20261022", "1"),
            ("S", "20261022", "2"),
            ("extra", "20261023", "1"),
        ],
    )
    wednesday = ("Red", 2, 61200, 28800, 90000, 1)
    friday = ("Red", 3, 62100, 28800, 90000, 2)
    assert_same_rows(
        result, [(date(2026, 10, 21), *wednesday), (date(2026, 10, 23), *friday)]
    )


def test_cancellation_uses_latest_trip_status(report):
    statuses = [("T1", 1, "CANCELED"), ("T2", 1, "CANCELED"), ("T2", 2, "SCHEDULED")]
    result = report(
        "cancelled_service_rate",
        trips=map(trip, ("T1", "T2", "T3")),
        calendar=[WEEKDAY_SERVICE],
        trip_updates=[make_prediction(), make_prediction(trip_id="T2")],
        trip_statuses=[
            make_prediction(
                trip_id=trip_id, feed_timestamp=ts, trip_relationship=status
            )
            for trip_id, ts, status in statuses
        ],
    )
    assert_same_rows(result, [(SERVICE_DATE, "Red", 3, 1, 1, 1, 66.7)])


def test_skipped_departure_increases_excess_wait_time(report):
    scheduled = {
        "T1": "08:00",
        "T2": "08:10",
        "T3": "08:20",
        "T4": "08:30",
        "T5": "09:00",
    }
    updates = [visit(trip_id, "A", 1, time) for trip_id, time in scheduled.items()]
    updates[2]["schedule_relationship"] = "SKIPPED"
    stop_times = [
        make_stop_time(trip_id, clock=f"{time}:00")
        for trip_id, time in scheduled.items()
    ]
    timetable = {
        "stop_times": stop_times,
        "trips": map(trip, scheduled),
        "calendar": [WEEKDAY_SERVICE],
    }
    result = report("excess_wait_time", **timetable, trip_updates=updates)
    assert_same_rows(result, [("Red", "A", 3, 2, 300.0, 500.0, 200.0)])
