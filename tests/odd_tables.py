"""Small source tables covering edge cases. All names and malformed values are synthetic."""

import json
import random
from datetime import date, timedelta

from tests.support import make_live_response, at, make_attraction

PARKS = [
    (1, "ZELVARA d'Été Peñón", "Norland", "Europe", "Europe/Vienna", "Zelvara"),
    (2, "Land/Sea St. Park", "Selatara", "Asia", "Asia/Kolkata", "Zelvara"),
    (3, "Land/Sea St. Park ", "Selatara", "Asia", "Pacific/Kiritimati", None),
    (4, "Land Sea St. Park", "Selatara", "Asia", "America/Los_Angeles", "Independent"),
    (5, 'nine kites "50%" a=b', None, None, "Australia/Adelaide", ""),
    (6, "Bad Zone", "", "Oceania", "Mars/Olympus", "Quorvex"),
    (7, "Offset Zone", "Norland", "South America", "+02:00", "Quorvex"),
]
RIDE_NAMES = [
    "Comet",
    "Comet",
    "Comet ",
    'The "Wild", One',
    "",
    "Photo\nSpot",
    "\\N",
    "🎢" * 40,
]
EVENTS = [
    ("Inverted", "2026-03-30", "2026-01-01"),
    (None, "2026-01-01", "2026-12-31"),
    ("Lanterns ", "2026-01-30", "2026-03-08"),
    ("Thaw", "2026-03-01", "2026-03-28"),
    ("No such day", "2026-02-30", "2026-04-01"),
    ("Short date", "2026-3-1", "2026-04-01"),
    ("", "2026-04-01", "2026-04-01"),
    ("Thaw", "2026-03-05", "2026-03-06"),
]
# Includes the dataset split boundaries and the US and European DST transition dates.
DAYS = [
    "2025-12-31",
    "2026-01-31",
    "2026-02-28",
    "2026-03-08",
    "2026-03-29",
    "2026-03-31",
]
STATUSES = ["OPERATING"] * 12 + [
    "DOWN",
    "CLOSED",
    "REFURBISHMENT",
    "operating",
    "",
    None,
]
WAITS = [5, 10, 10, 15, 25, 40, 120] * 3 + [
    0,
    1,
    -1,
    121,
    180,
    181,
    300,
    301,
    2**31 - 1,
    None,
]
EVENT_LABELS = ["", "", "", None, " ", "Lanterns", "Lanterns "]
MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '{"liveData": 3}',
    '{"liveData": [{"id": "a"',
]


def build_edge_case_tables(sources):
    rng = random.Random(7)
    rides = _add_dimensions(sources, rng)
    _add_history(sources, rng, rides)
    _add_feeds(sources, rng, rides)
    return sources


def _add_dimensions(sources, rng):
    events = [dict(zip(("nombre", "desde", "hasta"), event)) for event in EVENTS]
    sources.add(
        "parks", *(park[:4] for park in PARKS), (8, "Unconfigured", "Norland", "Europe")
    )
    configured_parks = [*PARKS, (20, "Unregistered", None, "Africa", "UTC", None)]
    sources.add(
        "park_config",
        *(
            {
                "name": name,
                "entity_id": f"e{park_id}",
                "country": country,
                "continent": continent,
                "timezone": zone,
                "operator": operator,
                "eventos": [None, events, [None, *events[::-1]], [], events[2:]][
                    park_id % 5
                ],
            }
            for park_id, name, country, continent, zone, operator in configured_parks
        ),
    )
    sources.add("park_locations", *((park[1], 1.5, -2.5) for park in PARKS[1:]))
    sources.add(
        "holidays",
        (1, date(2026, 1, 31), "Norland", "One"),
        (2, date(2026, 1, 31), "Norland", "Two"),
        (3, date(2026, 3, 31), None, "Nowhere"),
        (4, None, "Selatara", "Never"),
    )
    rides = [
        (f"r{park_id}-{i}", park_id, name, rng.choice([1, 1, 2, 3, 4, None]), None)
        for park_id in range(1, 10)
        for i, name in enumerate(rng.sample(RIDE_NAMES, 5))
    ]
    sources.add(
        "rides", *rides, ("r1-0", 2, "Shared", 2, True), ("", 1, "No id", 1, False)
    )
    sources.add(
        "tier_sheet",
        *(
            (
                rng.choice([park[1], f" {park[1]}", None]),
                name,
                rng.choice([1, 1, 2, 3, 0, None]),
            )
            for park in PARKS
            for name in [*RIDE_NAMES, *RIDE_NAMES, None, "comet"]
        ),
    )
    return rides


def _add_history(sources, rng, rides):
    measurements = []
    for ride_id in [*(ride[0] for ride in rides), "unregistered", "", None]:
        waits = [0, 0, 0, -5, 5] if str(ride_id).startswith("r4") else WAITS
        for day in DAYS:
            for _ in range(rng.choice([0, 3, 90, 150])):
                ts = at(day, minutes=10 * rng.randrange(160))
                labels = rng.choice(STATUSES), rng.choice(EVENT_LABELS)
                measurements.append(
                    sources.measurement(ride_id, ts, rng.choice(waits), *labels)
                )
    sources.add("wait_times", *measurements)

    schedules, queue_rows = [], []
    for park_id in range(1, 10):
        for day in [*DAYS, "2026-02-01", "2026-04-01", "2026-04-02"]:
            opening_hour, closing_hour = rng.choice(
                [(0, 23.5), (9, 18), (8, 40), (2, 24), (18, 9), (9, 9)]
            )
            key = park_id, date.fromisoformat(day)
            if rng.random() < 0.9:
                schedules.append(
                    (*key, at(day, hours=opening_hour), at(day, hours=closing_hour))
                )
            for _ in range(rng.choice([0, 1, 1, 2])):
                status = rng.choice(
                    ["pending", "pending", "pending", "processing", "error"]
                )
                queued_closing_time = at(day, hours=rng.choice([closing_hour, 10]))
                queue_rows.append(
                    (3 * len(queue_rows), *key, queued_closing_time, status)
                )
    sources.add("park_schedules", *schedules)
    sources.add("report_queue", *queue_rows)

    _, ride_id, ts, *_ = measurements[0]
    csv_lines = [
        "timestamp,weekday,ride_id,ride_name,status,wait_time,evento",
        "timestamp",
        "",
        f"{ts.isoformat()},Monday,{ride_id},Known,,,",
        '2026-01-05T12:00:00.5+05:30,Monday,new," A ""B"", C\\",OPERATING,-7, ',
        "2026-01-05T06:30:00.500000Z,Monday,new,Same instant,DOWN,3,",
        "2026-01-05T12:00:00,Monday,new,No offset,DOWN,3,",
        "2026-02-30T12:00:00Z,Monday,new,No such day,DOWN,3,",
        "2026-01-06T12:00:00Z,Monday,,No id,DOWN,3,",
        "2026-01-06T12:00:00Z,Monday,new,Six fields,DOWN,3",
        "2026-01-06T12:00:00Z,Monday,new,Eight fields,DOWN,3,,",
        *(
            f"2026-01-07T12:00:00Z,,new,Wait,,{wait},"
            for wait in ("12.5", " 5", 2**31, 2**31 - 1)
        ),
    ]
    sources.add(
        "backup_lines",
        *((file_name, *line) for file_name in "ab" for line in enumerate(csv_lines, 1)),
    )


def _add_feeds(sources, rng, rides):
    live_polls, schedule_polls = [], []
    for park_id in [1, 2, 3, 4, 5, 6, 20, 99]:
        ride_ids = [ride[0] for ride in rides if ride[1] == park_id][:2] + [
            "new",
            "r1-0",
            None,
        ]
        for _ in range(250):
            entries = [
                make_attraction(
                    ride_id,
                    rng.choice([5, 10, 45, -1, None, "12", 12.5, 2**31]),
                    rng.choice([*RIDE_NAMES, None]),
                    rng.choice(STATUSES),
                )
                for ride_id in ride_ids
            ]
            entries.insert(
                rng.randrange(3), rng.choice([None, 7, {"entityType": "SHOW"}])
            )
            body = rng.choice(
                [make_live_response(*entries)] * 25
                + [
                    *MALFORMED_PAYLOADS,
                    make_live_response(),
                    make_live_response() + "x",
                ]
            )
            error = "timed out é" * rng.randrange(14) if body is None else None
            polled_at = at("2026-04-01", minutes=5 * rng.randrange(400))
            live_polls.append((len(live_polls), f"e{park_id}", polled_at, body, error))
        for _ in range(20):
            days = [date(2026, 4, 1) + timedelta(rng.randrange(6)) for _ in range(10)]
            schedule = [
                {
                    "date": str(day),
                    "type": rng.choice(["OPERATING", "OPERATING", "EXTRA_HOURS"]),
                    "openingTime": f"{day}T0{rng.randrange(10)}:00:00+05:30",
                    "closingTime": rng.choice(
                        [f"{day}T20:00:00Z", f"{day}T20:00:00", "now", None]
                    ),
                }
                for day in days
            ]
            body = rng.choice(
                [json.dumps({"schedule": schedule})] * 20 + MALFORMED_PAYLOADS
            )
            fetched_at = at("2026-04-01", hours=12 * rng.randrange(12))
            schedule_polls.append(
                (len(schedule_polls), f"e{park_id}", fetched_at, body)
            )
    sources.add("live_polls", *live_polls, *rng.sample(live_polls, 100))
    sources.add("schedule_polls", *schedule_polls, *rng.sample(schedule_polls, 10))
