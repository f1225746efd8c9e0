"""Test data. All names, ids, titles and malformed lines are synthetic."""

import json
import random
from datetime import timedelta

from changeflow.schemas import PASSTHROUGH_FIELDS
from tests.support import at, make_event

REFERENCE_TIME = at("2024-01-02 00:02:30")

_BOUNDARY_COLUMNS = (
    "id dt type namespace user bot wiki minor patrolled log_type length".split()
)

# As of `REFERENCE_TIME`, e01 and e02 straddle the six-hour cutoff, e03 and e04 the start of the
# one-hour window, e05 and e06 the start of the five-minute window, and e06 and e07 midnight.
_BOUNDARY_ROWS = [
    ("e01", "01 18:02:29", "edit", 0, "ann", False, "en", False, True, None, 100),
    ("e02", "01 18:02:30", "edit", 0, "ann", False, "en", True, True, None, -20),
    ("e03", "01 23:02:10", "edit", 0, "bo", False, "de", False, False, None, 7),
    ("e04", "01 23:03:00", "new", 2, "bo", False, "de", False, False, None, 300),
    (
        "e05",
        "01 23:57:59",
        "categorize",
        14,
        "robo",
        True,
        "media",
        None,
        None,
        None,
        None,
    ),
    ("e06", "01 23:58:00", "edit", 0, "robo", True, "en", True, True, None, 1),
    ("e07", "02 00:00:00", "edit", 0, "ann", False, "en", False, False, None, -5),
    (
        "e08",
        "02 00:00:40",
        "log",
        -1,
        "cy",
        False,
        "en",
        None,
        None,
        "abusefilter",
        None,
    ),
    ("e09", "02 00:02:00", "new", 6, "robo", True, "media", True, False, None, 50),
    ("e10", "02 00:02:10", "external", None, None, None, "en", None, None, None, None),
    ("e11", "02 00:02:20", "edit", 0, "", None, None, False, True, None, 0),
    ("e12", "02 00:02:25", "edit", 1, "ann", False, "en", True, True, None, 12),
]

BOUNDARY_EVENTS = [
    make_event(**dict(zip(_BOUNDARY_COLUMNS, row)) | {"dt": at(f"2024-01-{row[1]}")})
    for row in _BOUNDARY_ROWS
]

# Names that differ only in case, trailing whitespace or Unicode normalization form, and two that
# sort differently by code point than in UTF-16.
EDGE_CASE_NAMES = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "Zo\u00eb",
    "Zoe\u0308",
    "a:b",
    "\uff21",
    "\U00010400",
]

ABSENT = object()


def generate_edge_case_events(
    count: int, seed: int = 1, minutes: int = 150
) -> list[dict]:
    """Generate events around midnight with nulls, tied timestamps, a hot user and a hot page."""
    rng = random.Random(seed)
    start = at("2024-01-02 00:00:00") - timedelta(minutes=minutes // 2)
    flags = [True, False, False, None]
    return [
        make_event(
            id=f"{rng.randrange(16**4):04x}-{index}",
            dt=start + timedelta(seconds=30 * rng.randrange(2 * minutes)),
            type=rng.choice(
                ["edit"] * 5 + ["new", "log", "categorize", "", "Edit", None]
            ),
            namespace=rng.choice([0, 0, 14, -1, None]),
            title=rng.choice(
                ["Main"] * 4 + ["main", "", None, f"Page {rng.randrange(30)}"]
            ),
            user="hot" if rng.random() < 1 / 3 else rng.choice(EDGE_CASE_NAMES),
            bot=rng.choice(flags),
            wiki=rng.choice(["en", "en", "en", "de", "", None]),
            minor=rng.choice(flags),
            patrolled=rng.choice(flags),
            log_type=rng.choice([None, None, None, "", "upload", "abusefilter"]),
            length=rng.choice([5, -5, 5, -5, 0, None, 2**31 - 1, -(2**31)]),
        )
        for index in range(count)
    ]


def generate_edge_case_deliveries(count: int, seed: int = 2) -> list[dict]:
    """Generate deliveries with arrival gaps and invalid rows; about a third share one event id."""
    rng = random.Random(seed)
    received_at = at("2024-01-01 23:00:00")
    deliveries = []
    lengths = [None, {"new": 9}, {"old": 4, "new": 1}, {"old": 4, "new": 9}]
    for index, event in enumerate(generate_edge_case_events(count, seed)):
        received_at += timedelta(seconds=rng.choice([0, 0, 1.5, 7, 10, 20, 20, 130]))
        event_id = rng.choice(
            [event["id"], f"id-{rng.randrange(count // 4)}", "hot"] * 5 + [None]
        )
        event_time = rng.choice(
            [event["dt"].isoformat()] * 14 + ["2024-02-30T00:00:00Z", None]
        )
        deliveries.append(
            {name: event[name] for name in PASSTHROUGH_FIELDS}
            | {
                "arrival_no": 2**40 + 7 * index,
                "received_at": received_at,
                "meta": (
                    None
                    if index % 41 == 0
                    else {"id": event_id, "domain": "x", "dt": event_time}
                ),
                "length": rng.choice(lengths * 4 + [{"old": 1}, {"new": 2**40}]),
            }
        )
    return deliveries


def make_payload(event_id="a1", dt="2024-01-02T00:00:00Z", **overrides) -> str:
    """Serialize a valid event as JSON, applying overrides and omitting fields set to `ABSENT`."""
    fields = {
        "meta": {"id": event_id, "domain": "en.example.org", "dt": dt},
        "type": "edit",
        "namespace": 0,
        "title": "Tide",
        "comment": "typo",
        "user": "ann",
        "bot": False,
        "wiki": "en",
        "minor": True,
        "patrolled": True,
        "length": {"old": 120, "new": 100},
    }
    return json.dumps(
        {k: v for k, v in (fields | overrides).items() if v is not ABSENT}
    )


def make_data_line(*args, **overrides) -> str:
    return f"data: {make_payload(*args, **overrides)}"


def make_feed(
    lines: list[str], received_at: str = "2024-01-02 00:01:00", first_line_no: int = 0
) -> list[dict]:
    """Build feed records with consecutive line numbers and the same arrival time."""
    return [
        {"line_no": line_no, "received_at": at(received_at), "line": line}
        for line_no, line in enumerate(lines, first_line_no)
    ]


def generate_edge_case_feed(count: int) -> list[dict]:
    """Serialize `generate_edge_case_deliveries` as feed lines, truncating every 17th payload."""
    records = []
    for index, delivery in enumerate(generate_edge_case_deliveries(count)):
        line_no = delivery.pop("arrival_no")
        received_at = delivery.pop("received_at")
        data_line = "data: " + json.dumps(
            {k: v for k, v in delivery.items() if v is not None}
        )
        for offset, line in enumerate(
            ["event: message", data_line[:-9] if index % 17 == 0 else data_line]
        ):
            records.append(
                {"line_no": line_no + offset, "received_at": received_at, "line": line}
            )
    return records
