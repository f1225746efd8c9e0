"""Tests for metrics, rolling windows, key-value listings and the reports built on them."""

from collections import Counter
from datetime import date, timedelta

import pytest

from changeflow.operators import counters, listings, rankings, reports, rolling
from changeflow.schemas import LEADERBOARD_LISTING_SCHEMA, COUNTER_LISTING_SCHEMA
from tests.samples import BOUNDARY_EVENTS, REFERENCE_TIME, generate_edge_case_events
from tests.support import bag, make_events_df, rows, make_df_from_tuples

EPOCH_MINUTE = int(REFERENCE_TIME.timestamp()) // 60


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, BOUNDARY_EVENTS)


@pytest.fixture(scope="module")
def buckets(events):
    return counters.counters_by_minute(events, "dt")


@pytest.fixture(scope="module")
def listed(spark):
    counter_rows = [
        (f"minute:{EPOCH_MINUTE + 1}:events:total", 100),
        (f"minute:{EPOCH_MINUTE}:events:total", 2),
        (f"minute:{EPOCH_MINUTE - 4}:log_type:a:b", None),
        (f"minute:{EPOCH_MINUTE - 5}:events:total", 6),
        (f"minute:{EPOCH_MINUTE - 60}:events:total", 1000),
        (f"minute:{EPOCH_MINUTE}:events", 9),
        ("minute:latest:events:total", 9),
        ("01-02-2024:events:total", 2**40),
        ("01-01-2024:events:total", 9),
        ("all:type:", 3),
        ("all:visits", 9),
    ]
    leaderboard_rows = [
        (f"top_users:minute:{EPOCH_MINUTE + 1}", "early", 50),
        (f"top_users:minute:{EPOCH_MINUTE}", "bo", 1),
        (f"top_users:minute:{EPOCH_MINUTE - 4}", "bo", 1),
        (f"top_users:minute:{EPOCH_MINUTE}", "ann", 2),
        (f"top_users:minute:{EPOCH_MINUTE - 5}", "cy", 3),
        ("all:top_users", "ann", 7),
        ("all:top_users", "bo", 7),
    ]
    return (
        make_df_from_tuples(spark, counter_rows, COUNTER_LISTING_SCHEMA),
        make_df_from_tuples(spark, leaderboard_rows, LEADERBOARD_LISTING_SCHEMA),
    )


def test_event_increments_two_to_six_metrics(events):
    metrics_per_event = Counter(
        event_id for event_id, *_ in rows(counters.explode_metrics(events, "id"))
    )
    assert (metrics_per_event["e10"], metrics_per_event["e06"]) == (2, 6)


def test_all_time_counters(events):
    totals = {
        f"{group}:{name}": n
        for group, name, n in rows(counters.counters_all_time(events))
    }
    assert {
        key: n for key, n in totals.items() if not key.startswith(("type", "namespace"))
    } == {
        "events:total": 12,
        "edits:bot": 1,
        "edits:human": 5,
        "edits:minor": 3,
        "edits:major": 4,
        "patrolled:patrolled_bot": 1,
        "patrolled:unpatrolled_bot": 1,
        "log_type:abusefilter": 1,
    }
    assert sum(n for key, n in totals.items() if key.startswith("type:")) == 12


def test_day_counters_roll_over_at_midnight(events):
    totals_df = counters.counters_by_day(events, "dt").filter(
        counters.is_total_metric()
    )
    assert dict(rows(totals_df.select("day", "value"))) == {
        date(2024, 1, 1): 6,
        date(2024, 1, 2): 6,
    }


def test_leaderboards_skip_null_and_empty_names(events):
    leaderboard_df = counters.top_users_all_time(counters.user_counts_all_time(events))
    assert rows(leaderboard_df) == [("ann", 4), ("robo", 3), ("bo", 2), ("cy", 1)]


def test_rolling_counters_respect_window_bounds_and_deduplicate_sizes(buckets):
    totals_df = rolling.rolling_counters(buckets, REFERENCE_TIME, [60, 5, 5]).filter(
        counters.is_total_metric()
    )
    assert sorted(rows(totals_df.select("window_minutes", "value"))) == [
        (5, 7),
        (60, 9),
    ]


@pytest.mark.parametrize("windows", [[], [0], [5, -1]])
def test_rejects_invalid_window_sizes(buckets, windows):
    with pytest.raises(ValueError, match="window size"):
        rolling.rolling_counters(buckets, REFERENCE_TIME, windows)


def test_rolling_top_users(events):
    top_users_df = rolling.rolling_top_users(
        counters.user_counts_by_minute(events, "dt"), REFERENCE_TIME, [5]
    )
    assert rows(top_users_df) == [(5, "ann", 2), (5, "robo", 2), (5, "cy", 1)]


def test_spike_score(buckets):
    assert rows(rolling.spike_score(buckets, REFERENCE_TIME)) == [(7, 9, 12 * 7 / 9)]
    assert rows(rolling.spike_score(buckets, REFERENCE_TIME + timedelta(days=1))) == [
        (0, 0, 0.0)
    ]


def test_counter_and_leaderboard_keys_round_trip(spark):
    events = make_events_df(spark, generate_edge_case_events(300))
    listing_df = listings.compute_counter_increments(events, "dt")
    assert bag(listings.minute_counters(listing_df)) == bag(
        counters.counters_by_minute(events, "dt")
    )
    assert bag(listings.day_counters(listing_df)) == bag(
        counters.counters_by_day(events, "dt")
    )
    assert bag(listings.parse_all_time_counters(listing_df)) == bag(
        counters.counters_all_time(events)
    )
    leaderboards_df = listings.compute_leaderboard_increments(events, "dt")
    assert bag(listings.day_boards(leaderboards_df)) == bag(
        counters.user_counts_by_day(events, "dt")
    )


def test_dashboard_counts_future_minutes_and_skips_malformed_keys(listed):
    assert sorted(rows(reports.build_realtime_dashboard(*listed, REFERENCE_TIME))) == [
        ("cards", "events_1h", 108),
        ("cards", "events_5m", 102),
        ("cards", "spike_score", 12 * 102 / 108),
        ("counters_1h", "events:total", 108),
        ("counters_1h", "log_type:a:b", 0),
        ("counters_5m", "events:total", 102),
        ("counters_5m", "log_type:a:b", 0),
        ("top_users_5m", "ann", 2),
        ("top_users_5m", "bo", 2),
    ]


def test_console_excludes_future_minutes_and_breaks_ties_per_scope(listed):
    assert sorted(
        rows(reports.build_realtime_console_report(*listed, REFERENCE_TIME, limit=1))
    ) == [
        ("1h", "counter", "events:total", 8),
        ("1h", "counter", "log_type:a:b", 0),
        ("1h", "top_user", "cy", 3),
        ("5m", "counter", "events:total", 2),
        ("5m", "counter", "log_type:a:b", 0),
        ("5m", "spike", "score", 3),
        ("5m", "top_user", "ann", 2),
        ("all", "counter", "type:", 3),
        ("all", "top_user", "bo", 7),
        ("today", "counter", "events:total", 2**40),
    ]


def test_console_omits_spike_score_for_empty_hour(listed):
    assert (
        rows(
            reports.build_realtime_console_report(
                *listed, REFERENCE_TIME + timedelta(days=1), ["5m"]
            )
        )
        == []
    )


def test_console_rejects_unknown_scope(listed):
    with pytest.raises(ValueError, match="scopes"):
        reports.build_realtime_console_report(*listed, REFERENCE_TIME, ["week"])


def test_previous_rank_uses_full_leaderboard_of_previous_day(spark, at_any_size):
    entries = [
        ("12-31-2023:top_users", f"u{n:02d}", 50 - n // 2) for n in range(30)
    ] * 2
    entries += [
        ("01-01-2024:top_users", user, 5) for user in ("u28", "u01", "new", "new")
    ]
    entries += [("01-03-2024:top_users", "u28", 1), ("02-30-2024:top_users", "u28", 1)]
    leaderboards_df = listings.day_boards(
        make_df_from_tuples(spark, entries, LEADERBOARD_LISTING_SCHEMA)
    )
    assert sorted(
        rows(rankings.daily_leaderboard_history(leaderboards_df, limit=3))
    ) == [
        (date(2023, 12, 31), 1, "u01", 50, None),
        (date(2023, 12, 31), 2, "u00", 50, None),
        (date(2023, 12, 31), 3, "u03", 49, None),
        (date(2024, 1, 1), 1, "u28", 5, 30),
        (date(2024, 1, 1), 2, "u01", 5, 1),
        (date(2024, 1, 1), 3, "new", 5, None),
        (date(2024, 1, 3), 1, "u28", 1, None),
    ]
