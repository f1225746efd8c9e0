"""Tests for feed line validation and field extraction. All malformed input is synthetic."""

import json
import random
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.operators import decoding, feed_health
from changeflow.schemas import DELIVERY_SCHEMA, EVENT_FIELDS, FEED_LINE_SCHEMA
from tests.samples import ABSENT, make_data_line, make_feed, make_payload
from tests.support import at, make_df, collect_records, rows

VALID_LINE = make_data_line()

VALIDATION_CASES = {
    "unchanged": (VALID_LINE, "accepted"),
    "white space around the line": (f"\t\u2003 {VALID_LINE} \r", "accepted"),
    "space before the payload": (f"data:   {make_payload()}", "accepted"),
    "a new page": (make_data_line(length={"new": 300}), "accepted"),
    "no sizes": (make_data_line(length=ABSENT), "accepted"),
    "no sizes but the word in a title": (
        make_data_line(length=ABSENT, title="length"),
        "accepted",
    ),
    "an unknown type": (make_data_line(type="external"), "accepted"),
    "an empty type and id": (make_data_line("", type=""), "accepted"),
    "years late": (make_data_line(dt="2001-01-15T19:27:13Z"), "accepted"),
    "null flags": (make_data_line(bot=None, minor=None, namespace=None), "accepted"),
    "the lowest size change": (
        make_data_line(length={"old": 2**31, "new": 0}),
        "accepted",
    ),
    "huge sizes close together": (
        make_data_line(length={"old": 2**70, "new": 2**70 + 1}),
        "accepted",
    ),
    "a repeated key that ends well": (
        'data: {"bot": 3, ' + make_payload()[1:],
        "accepted",
    ),
    "cut short": (VALID_LINE[:-12], "invalid_json"),
    "two payloads glued": (VALID_LINE + make_payload("a2"), "invalid_json"),
    "two payloads and a comma": (f"{VALID_LINE},{make_payload('a2')}", "invalid_json"),
    "a stray brace": (VALID_LINE + "}", "invalid_json"),
    "a stray member": (VALID_LINE + ', "more": 1', "invalid_json"),
    "single quotes": (VALID_LINE.replace('"', "'"), "invalid_json"),
    "a bad escape": (VALID_LINE.replace('Tide"', r"Tide\q"), "invalid_json"),
    "a bad escape in an unknown field": (
        VALID_LINE[:-1] + r', "x": "\q"}',
        "invalid_json",
    ),
    "not a number": (make_data_line(score=float("nan")), "invalid_json"),
    "a number": ("data: 42", "bad_envelope"),
    "null": ("data: null", "bad_envelope"),
    "an event in an array": (f"data: [{make_payload()}]", "bad_envelope"),
    "an event in a string": (f"data: {json.dumps(make_payload())}", "bad_envelope"),
    "no type": (make_data_line(type=ABSENT), "bad_envelope"),
    "a null type": (make_data_line(type=None), "bad_envelope"),
    "a key in another case": (make_data_line(type=ABSENT, Type="edit"), "bad_envelope"),
    "no meta": (make_data_line(meta=ABSENT), "bad_envelope"),
    "a null meta": (make_data_line(meta=None), "missing_id"),
    "a meta that is text": (make_data_line(meta="a1"), "missing_id"),
    "only a top-level id": (make_data_line(None, id=7), "missing_id"),
    "no time": (make_data_line(dt=None), "bad_timestamp"),
    "no zone": (make_data_line(dt="2024-01-02T00:00:00"), "bad_timestamp"),
    "only a date": (make_data_line(dt="2024-01-02"), "bad_timestamp"),
    "an impossible date": (make_data_line(dt="2023-02-29T00:00:00Z"), "bad_timestamp"),
    "null sizes": (make_data_line(length=None), "bad_length"),
    "null sizes under an escaped key": (
        make_data_line(length=None).replace("length", r"\u006cength"),
        "bad_length",
    ),
    "sizes that are a number": (make_data_line(length=900), "bad_length"),
    "no new size": (make_data_line(length={"old": 5}), "bad_length"),
    "a null old size": (make_data_line(length={"old": None, "new": 5}), "bad_length"),
    "a size with a fraction": (make_data_line(length={"new": 5.0}), "bad_length"),
    "a size as text": (make_data_line(length={"new": "5"}), "bad_length"),
    "a change beyond 32 bits": (make_data_line(length={"new": 2**31}), "bad_length"),
    "a namespace as text": (make_data_line(namespace="0"), "bad_value"),
    "a namespace beyond 32 bits": (make_data_line(namespace=2**31), "bad_value"),
    "a flag as text": (make_data_line(bot="true"), "bad_value"),
    "a flag as a number": (make_data_line(patrolled=1), "bad_value"),
    "a repeated key that ends badly": (VALID_LINE[:-1] + ', "bot": 3}', "bad_value"),
    "several faults": (make_data_line(dt="soon", length=None, bot=1), "bad_timestamp"),
}


def decode(spark, lines: list[str]) -> list[dict]:
    decoded_df = decoding.decode_lines(
        make_df(spark, make_feed(lines), FEED_LINE_SCHEMA)
    )
    return sorted(collect_records(decoded_df), key=lambda row: row["line_no"])


def _is_valid_timestamp(text) -> bool:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    try:
        return bool(re.fullmatch(pattern, text) and datetime.fromisoformat(text))
    except (TypeError, ValueError):
        return False


def _is_int32(value) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31


def _are_valid_sizes(sizes) -> bool:
    old, new = (
        (sizes.get("old", 0), sizes.get("new")) if type(sizes) is dict else (None, None)
    )
    return type(old) is type(new) is int and _is_int32(new - old)


def reference_validation_status(text: str) -> str:
    """Return the expected validation status of a payload using Python's JSON parser."""
    try:
        payload = json.loads(text, parse_constant=int)
    except ValueError:
        return "invalid_json"
    if (
        type(payload) is not dict
        or "meta" not in payload
        or payload.get("type") is None
    ):
        return "bad_envelope"
    if type(payload["meta"]) is not dict or payload["meta"].get("id") is None:
        return "missing_id"
    if not _is_valid_timestamp(payload["meta"].get("dt")):
        return "bad_timestamp"
    if "length" in payload and not _are_valid_sizes(payload["length"]):
        return "bad_length"
    type_checks = [
        isinstance(payload.get(flag), bool | None)
        for flag in ("bot", "minor", "patrolled")
    ]
    type_checks.append(
        payload.get("namespace") is None or _is_int32(payload["namespace"])
    )
    return "accepted" if all(type_checks) else "bad_value"


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[str, str]:
    decoded = decode(spark, [line for line, _ in VALIDATION_CASES.values()])
    return {
        case: row["status"] for case, row in zip(VALIDATION_CASES, decoded, strict=True)
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_status(verdicts, case):
    assert verdicts[case] == VALIDATION_CASES[case][1]


def test_skips_non_data_lines(spark):
    non_data_lines = [
        "",
        ":ok",
        "event: message",
        "id: data: 1",
        "data: ",
        "data:" + make_payload(),
        "DATA: 1",
    ]
    assert decode(spark, non_data_lines) == []


def test_fields_are_flattened_unchanged(spark):
    text = 'line\nbreak {"type": "log"} \U00010400 ' + "x" * 40_000
    line = make_data_line(
        dt="2024-01-02T05:30:00.25+05:30", comment=text, user=" Zoe\u0308"
    )
    regular_row, duplicate_key_row = decode(
        spark, [line, line.replace("{", '{"bot": 3, ', 1)]
    )
    expected = {
        "id": "a1",
        "domain": "en.example.org",
        "dt": at("2024-01-02 00:00:00.25"),
        "type": "edit",
        "namespace": 0,
        "title": "Tide",
        "comment": text,
        "user": " Zoe\u0308",
        "bot": False,
        "wiki": "en",
        "minor": True,
        "patrolled": True,
        "log_type": None,
        "length": -20,
    }
    assert {name: regular_row[name] for name in EVENT_FIELDS} == expected
    assert {name: duplicate_key_row[name] for name in EVENT_FIELDS} == expected


def test_type_mismatches_preserve_fields_used_by_counters(spark):
    (row,) = decode(spark, [make_data_line(namespace="main", bot="true")])
    assert (row["namespace"], row["namespace_text"]) == (None, "main")
    numbers = [0.0, 1.0, 1.5, 2**31, 1]
    decoded = decode(spark, [make_data_line(namespace=number) for number in numbers])
    assert [row["namespace_text"] for row in decoded] == list(map(str, numbers))
    assert (row["bot"], row["minor"], row["user"]) == (None, True, "ann")


def test_fuzzed_payload_status_matches_reference_parser(spark):
    rng = random.Random(5)
    valid_payload = make_payload(extra=[1, {"a": "b"}])
    payloads = []
    for _ in range(4000):
        start = rng.randrange(len(valid_payload))
        replacement = rng.choice(
            ["", "", '"', "}", "]", ",", ":", "{", "\\", "0", ".5", "-", "null"]
        )
        payloads.append(
            valid_payload[:start]
            + replacement
            + valid_payload[start + rng.choice([0, 1, 1, 2, 9, 17]) :]
        )
    statuses = [
        row["status"]
        for row in decode(spark, [f"data: {payload}" for payload in payloads])
    ]
    assert statuses == [reference_validation_status(payload) for payload in payloads]
    assert len(set(statuses)) == 7


_JSON_SCALARS = (
    st.none() | st.booleans() | st.integers(-(2**66), 2**66) | st.text(max_size=3)
)
_JSON_VALUES = st.recursive(
    _JSON_SCALARS | st.floats(-1e9, 1e9),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["old", "new", "id", "dt"]), children),
    max_leaves=4,
)
_VALIDATED_FIELDS = st.sampled_from(
    ["meta", "type", "namespace", "bot", "length", "title", "other"]
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(_VALIDATED_FIELDS, _JSON_VALUES, max_size=2),
        min_size=20,
        max_size=20,
    )
)
def test_status_matches_reference_parser_for_arbitrary_field_values(
    spark, field_overrides
):
    payloads = [make_payload(**overrides) for overrides in field_overrides]
    statuses = [
        row["status"]
        for row in decode(spark, [f"data: {payload}" for payload in payloads])
    ]
    assert statuses == [reference_validation_status(payload) for payload in payloads]


def test_decoded_sizes_cannot_overflow(spark):
    meta = {"id": "a", "dt": "2024-01-02T00:00:00Z"}
    sizes = [{"old": -(2**63), "new": 2**63 - 1}, {"old": None, "new": 5}, None]
    deliveries = [{"type": "edit", "meta": meta, "length": size} for size in sizes]
    validated_df = decoding.check_constraints(
        make_df(spark, deliveries, DELIVERY_SCHEMA)
    )
    assert rows(validated_df.select("length", "status")) == [
        (None, "bad_length"),
        (5, "accepted"),
        (None, "accepted"),
    ]


def test_field_profile_counts_last_value_of_each_top_level_key(spark):
    lines = [
        r'data: {"a": 1, "\u0061": "x", "b": {"c": 1, "c": 2}, "": null}',
        'data: {"a": 1e400, "b": [], "A": false}',
        'data: {"a": 1}{"a": 2}',
        'data: [{"a": 1}]',
    ]
    profile_df = feed_health.profile_feed_fields(
        make_df(spark, make_feed(lines), FEED_LINE_SCHEMA)
    )
    assert sorted(rows(profile_df.select("field_name", "json_kind", "lines"))) == [
        ("", "null", 1),
        ("A", "boolean", 1),
        ("a", "number", 1),
        ("a", "string", 1),
        ("b", "array", 1),
        ("b", "object", 1),
    ]
