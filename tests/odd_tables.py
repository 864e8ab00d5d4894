"""Generate a small synthetic transit network with frequent edge cases and malformed data.

Low-cardinality values make ties, duplicates and shared stops common. Times fall on and next to every threshold, the
dates include both DST transitions, and the data is skewed: a third of the predictions belong to one route and one
vehicle.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from stopclock.schemas import WEEKDAYS
from tests.builders import make_archive, to_epoch, line, message, make_snapshot

_DATES = [
    "20260307",
    "20260308",
    "20261024",
    "20261025",
    "20261031",
    "20261101",
    "20261102",
]
_STOPS = ["hub-central", "A", "a", "B", "C", "007", "Ö", "D", "E", "Ａ", "\U0001f68f"]
_ROUTES = ["Trunk", "Trunk", "Red", "red", "Blue "]
_DELAYS = [
    -700,
    -121,
    -120,
    -60,
    0,
    0,
    30,
    59,
    60,
    300,
    301,
    600,
    601,
    900,
    901,
    1500,
    4000,
]
_MALFORMED_VALUES = {
    "clock": [
        None,
        None,
        "",
        "08:30",
        "8:5:0",
        " 09:00:00 ",
        "08:00:00\n",
        "１:00:00",
        "100:00:00",
        "07:00:00",
    ],
    "integer": [None, "", "3a", " 2 ", "+1", "01", "1.0", "-1", "1234567890123456789"],
    "decimal": [None, "", "42,5", " 42.5 ", "NaN", "1e1", "4d", "0"],
    "date": [None, "", "2026-10-24", "20261131", "2026102", " 20261024", "20261024\n"],
}


def _clock(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Return randomly generated rows for all raw tables, keyed by table name."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements: list, probability: float = 0.04):
        return rng.choice(replacements) if rng.random() < probability else value

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    stops = [
        {
            "stop_id": maybe_replace(stop, [None, ""]),
            "stop_name": rng.choice(
                [None, "Alder", 'The "Old", Mill', "NA", "two\r\nlines"]
            ),
            "stop_lat": maybe_replace("42.352271", _MALFORMED_VALUES["decimal"], 0.5),
            "stop_lon": maybe_replace("-71.055242", _MALFORMED_VALUES["decimal"], 0.5),
            "municipality": rng.choice([None, "", " ", "Ösby", " ÖSBY ", "Elm"]),
            "wheelchair_boarding": rng.choice([None, "0", "1", "2", " 1"]),
        }
        for stop in _STOPS[:-1] * 2
    ]

    trips, stop_times, trip_updates = [], [], []
    for index in range(60):
        trip, route, direction = f"T{index}", rng.choice(_ROUTES), rng.randrange(2)
        start = rng.choice([8, 8, 8, 9, 23, 26]) * 3600 + rng.randrange(0, 3600, 300)
        trip_stops = rng.choices(
            _STOPS if index < 56 else [f"island-{index // 2}", ""], k=rng.randint(1, 6)
        )
        scheduled_times = [
            start + sequence * rng.choice([120, 300])
            for sequence in range(len(trip_stops))
        ]
        if index % 10:
            trips += [
                {
                    "trip_id": maybe_replace(trip, [None, ""]),
                    "route_id": maybe_replace(route, [None, "Red"], 0.1),
                    "service_id": rng.choice([None, "daily", "daily", f"only-{trip}"]),
                    "trip_headsign": rng.choice([None, "North", "north"]),
                    "direction_id": maybe_replace(
                        str(direction), _MALFORMED_VALUES["integer"], 0.2
                    ),
                }
                for _ in range(rng.choice([0, 1, 1, 1, 2]))
            ]
            stop_times += [
                {
                    "trip_id": maybe_replace(trip, [None, ""], 0.02),
                    "stop_id": maybe_replace(stop, [None], 0.02),
                    "stop_sequence": maybe_replace(
                        str(sequence), _MALFORMED_VALUES["integer"], 0.1
                    ),
                    "arrival_time": maybe_replace(
                        stop_time and _clock(stop_time), _MALFORMED_VALUES["clock"], 0.1
                    ),
                    "departure_time": maybe_replace(
                        stop_time and _clock(stop_time), _MALFORMED_VALUES["clock"], 0.1
                    ),
                }
                for sequence, (stop, scheduled_time) in enumerate(
                    zip(trip_stops, scheduled_times), start=1
                )
                for stop_time in [maybe_replace(scheduled_time, [None], 0.15)]
            ]
        for date in rng.sample(_DATES, rng.randint(0, len(_DATES))):
            day_start = to_epoch(f"{date}T12:00") - 43200
            vehicle = rng.choice(["V1", "V1", "V2", "V3", "v1", None])
            base_delay = rng.choice(_DELAYS)
            for sequence, (stop, scheduled_time) in enumerate(
                zip(trip_stops, scheduled_times), start=1
            ):
                for _ in range(rng.randint(1, 3)):
                    feed_timestamp = (
                        day_start
                        + start
                        - rng.choice([-900, 0, 0, 300, 1800, 1801, 3600])
                    )
                    arrival = (
                        day_start
                        + scheduled_time
                        + maybe_replace(base_delay, _DELAYS, 0.3)
                    )
                    row = {
                        "trip_id": maybe_replace(trip, [None, "", trip.lower()]),
                        "route_id": maybe_replace(route, [None, "", "Red"]),
                        "direction_id": maybe_replace(direction, [None]),
                        "start_date": maybe_replace(date, _MALFORMED_VALUES["date"]),
                        "start_time": maybe_replace(
                            _clock(start), _MALFORMED_VALUES["clock"]
                        ),
                        "vehicle_id": maybe_replace(vehicle, [None, ""]),
                        "stop_id": maybe_replace(stop, [None, "", "A"]),
                        "stop_sequence": maybe_replace(sequence, [None, 0, 2]),
                        "arrival_time": maybe_replace(
                            arrival, [None, 0, arrival * 1000]
                        ),
                        "departure_time": maybe_replace(
                            arrival + rng.choice([-5, 0, 1, 30]), [None, 0]
                        ),
                        "schedule_relationship": maybe_replace(
                            "SCHEDULED", ["SKIPPED", "SKIPPED", None], 0.25
                        ),
                        "feed_timestamp": maybe_replace(
                            feed_timestamp, [None, 0, feed_timestamp * 1000]
                        ),
                    }
                    ingested_at = feed_timestamp + rng.choice(
                        [-0.5, 0, 900.9, 901, 90_000]
                    )
                    trip_updates.append(
                        row
                        | {
                            "ingested_at": datetime(1970, 1, 1)
                            + timedelta(seconds=ingested_at)
                        }
                    )

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(rng.choice(_DATES)) + timedelta(
            hours=rng.choice([2.5, 23]), microseconds=7
        )

    def to_csv(rows: list[dict]) -> str:
        header = rng.sample(
            [*rows[0], "Extra.column"], len(rows[0]) + rng.choice([0, 1, 1, 1])
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, csv.QUOTE_ALL]),
        )
        writer.writerow([rng.choice([str.lower, str.title])(name) for name in header])
        writer.writerows(
            [row.get(name, "x") for name in header]
            for row in rng.sample(rows, len(rows) * 4 // 5)
        )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue() + rng.choice(["", "\n"])

    # Some of the payloads and lines below are intentionally corrupted.
    archives = [
        make_archive(
            stops=to_csv(stops), trips=to_csv(trips), stop_times=to_csv(stop_times)
        )
        for _ in range(7)
    ]
    archives += [
        archives[0],
        archives[1][:-30],
        b"<html>502</html>",
        make_archive(trips=None),
        make_archive(trips="trip_id"),
    ]
    snapshots = [make_snapshot(*rng.sample(trip_updates, 20)) for _ in range(6)]
    snapshots += [
        snapshots[0],
        snapshots[1][:-3],
        b"",
        b"<html>502</html>",
        message({2: [{1: "e"}, {3: {}}, {3: {2: [{}]}}]}),
    ]
    jsonl_files = [
        "".join(
            line(row) + rng.choice(["\n", "\r\n"])
            for row in rng.sample(trip_updates, 20)
        )
        for _ in range(5)
    ]
    jsonl_files += [
        jsonl_files[0],
        jsonl_files[1].rstrip(),
        jsonl_files[2] + "\n",
        jsonl_files[3][:-9],
        line(stop_sequence="7"),
        "",
        line(),
    ]
    tables = {
        "stops": with_duplicates(stops),
        "trips": with_duplicates(trips),
        "stop_times": with_duplicates(stop_times),
        "trip_updates": with_duplicates(
            rng.sample(trip_updates, len(trip_updates) * 9 // 10)
        ),
        "schedule_archives": [
            (n, rng.randrange(3), random_timestamp(), payload)
            for n, payload in enumerate(archives)
        ],
        "feed_snapshots": [
            (n, n % 2, random_timestamp(), payload)
            for n, payload in enumerate(snapshots)
        ],
        "landing_files": [
            (n, 1, f"batch-{n % 5}.jsonl", random_timestamp(), text)
            for n, text in enumerate(jsonl_files)
        ],
    }

    services = [
        None,
        "unused",
        *sorted({trip["service_id"] for trip in trips} - {None}),
    ]
    calendar = [
        {"service_id": service}
        | {
            day: maybe_replace(rng.choice("1110"), _MALFORMED_VALUES["integer"], 0.2)
            for day in WEEKDAYS
        }
        | {
            "start_date": maybe_replace(
                rng.choice(_DATES[:5]), _MALFORMED_VALUES["date"], 0.1
            ),
            "end_date": rng.choice(_DATES[3:]),
        }
        for service in [*services, "daily"]
    ]
    exception_types = ["1", "2", " 2 ", "3", None]
    relationships = ["CANCELED", "CANCELED", "SCHEDULED", "canceled", None]
    calendar_dates = [
        (
            rng.choice(services),
            maybe_replace(rng.choice(_DATES), _MALFORMED_VALUES["date"], 0.1),
            rng.choice(exception_types),
        )
        for _ in range(40)
    ]
    statuses = [
        row | {"status_id": status_id, "trip_relationship": rng.choice(relationships)}
        for status_id, row in enumerate(with_duplicates(rng.sample(trip_updates, 150)))
    ]
    return tables | {
        "calendar": with_duplicates(calendar),
        "calendar_dates": calendar_dates,
        "trip_statuses": statuses,
    }
