"""Sketch estimates must stay within their stated error bounds of the exact values."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from changeflow.operators import sketches
from tests.samples import generate_edge_case_events
from tests.support import make_events_df, rows


def _make_sample_events() -> list[dict]:
    """Generate edge-case events, half with high-cardinality users, titles and sizes to fill the sketches."""
    rng = random.Random(6)
    events = generate_edge_case_events(60_000)
    for row in events[::2]:
        row["user"] = f"user{int(rng.paretovariate(0.1))}"
        row["title"] = f"page{rng.randrange(50_000)}"
        row["length"] = int(rng.gauss(0, 3000))
    return events


EVENTS = _make_sample_events()


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, EVENTS)


def group_events_by(key_fn) -> dict:
    groups = defaultdict(list)
    for row in EVENTS:
        groups[key_fn(row)].append(row)
    return groups


def approx_distinct_count(values: set):
    return pytest.approx(len(values - {None}), rel=0.05, abs=2)


def test_distinct_users_and_pages(events):
    expected = {
        key: [
            len(group),
            *(
                approx_distinct_count({row[name] for row in group})
                for name in ("user", "title")
            ),
        ]
        for key, group in group_events_by(
            lambda row: (row["dt"].date(), row["wiki"])
        ).items()
    }
    actual = rows(sketches.approx_distinct_users_and_pages(events))
    assert {(day, wiki): counts for day, wiki, *counts in actual} == expected


def test_rolling_distinct_users(events):
    users_by_minute = {
        minute: {
            row["user"] for row in group if row["user"] and row["type"] is not None
        }
        for minute, group in group_events_by(
            lambda row: row["dt"].replace(second=0)
        ).items()
    }

    def get_window_users(minute, window_minutes):
        return set().union(
            *(
                users_by_minute.get(minute - timedelta(minutes=n), ())
                for n in range(window_minutes)
            )
        )

    expected = {
        minute: [
            approx_distinct_count(get_window_users(minute, 5)),
            approx_distinct_count(get_window_users(minute, 60)),
        ]
        for minute in users_by_minute
    }
    actual = rows(sketches.approx_rolling_distinct_users(events, "dt"))
    assert {minute: counts for minute, *counts in actual} == expected


def test_size_quantiles(events):
    groups = group_events_by(lambda row: (row["wiki"], row["bot"]))
    actual = rows(sketches.approx_size_quantiles(events))
    assert len(actual) == len(groups)
    for wiki, bot, count, *estimates in actual:
        sizes = [
            row["length"] for row in groups[wiki, bot] if row["length"] is not None
        ]
        assert count == len(sizes)
        for quantile, estimate in zip(
            sketches.SIZE_QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) <= (quantile + 0.005) * count
            assert sum(size <= estimate for size in sizes) >= (quantile - 0.005) * count


def test_heavy_users(events):
    eligible_events = [row for row in EVENTS if row["user"] and row["wiki"] is not None]
    totals = Counter(row["wiki"] for row in eligible_events)
    counts = Counter((row["wiki"], row["user"]) for row in eligible_events)
    actual = rows(sketches.approx_heavy_users(events))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.02 * totals[key[0]]
    }
    assert heavy_hitters <= {(wiki, user) for wiki, user, *_ in actual}
    for wiki, user, estimate, total in actual:
        assert total == totals[wiki]
        assert counts[wiki, user] >= 0.01 * total >= abs(estimate - counts[wiki, user])
