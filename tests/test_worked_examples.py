"""Tests against hand-computed results, covering nulls, ties and boundary timestamps."""

from datetime import date, timedelta

import pytest

from changeflow.jobs import snapshots
from changeflow.operators import (
    breakdowns,
    dedup,
    feed_health,
    inspection,
    listings,
    pages,
    rankings,
    reports,
    rolling,
    time_series,
    users,
)
from changeflow.schemas import (
    LEADERBOARD_LISTING_SCHEMA,
    COUNTER_LISTING_SCHEMA,
    DELIVERY_SCHEMA,
)
from tests.samples import BOUNDARY_EVENTS, REFERENCE_TIME
from tests.support import (
    at,
    make_event,
    make_events_df,
    make_df,
    rows,
    make_df_from_tuples,
)

MIDNIGHT = at("2024-01-02 00:00:00")

# Minute buckets that contain at least one of the BOUNDARY_EVENTS.
M1802, M2302, M2303, M2357, M2358, M0000, M0002 = (
    MIDNIGHT + timedelta(minutes=minutes) for minutes in (-358, -58, -57, -3, -2, 0, 2)
)


@pytest.fixture
def events(spark):
    return make_events_df(spark, BOUNDARY_EVENTS)


def edit(
    seconds: int, user: str | None, length: int | None, title="Tide", **fields
) -> dict:
    defaults = dict(
        dt=MIDNIGHT + timedelta(seconds=seconds), type="edit", wiki="en", title=title
    )
    return make_event(user=user, length=length, **defaults | fields)


def make_delivery(
    arrival_no: int, event_id: str | None, lag_seconds: float = 0, **fields
) -> dict:
    received_at = MIDNIGHT + timedelta(seconds=lag_seconds)
    meta = {"id": event_id, "dt": MIDNIGHT.isoformat()}
    return (
        dict(
            arrival_no=arrival_no,
            received_at=received_at,
            meta=meta,
            type="edit",
            wiki="en",
        )
        | fields
    )


def test_per_minute_time_series(events):
    assert rows(time_series.user_events_per_minute_today(events, REFERENCE_TIME)) == [
        *((M0002, user, 1) for user in ("", "ann", "robo")),
        *((M0000, user, 1) for user in ("ann", "cy")),
    ]
    assert rows(time_series.type_events_per_minute(events)) == [(M2357, 1)]
    assert rows(time_series.type_mix_per_minute(events)) == [
        (M1802, 2, 0, 0, 0),
        (M2302, 1, 0, 0, 0),
        (M2303, 0, 1, 0, 0),
        (M2357, 0, 0, 0, 1),
        (M2358, 1, 0, 0, 0),
        (M0000, 1, 0, 1, 0),
        (M0002, 2, 1, 0, 0),
    ]
    assert rows(time_series.bot_human_per_minute(events)) == [
        *[(M0002, 1, 1), (M0000, 0, 2), (M2358, 1, 0), (M2357, 1, 0)],
        *[(M2303, 0, 1), (M2302, 0, 1), (M1802, 0, 2)],
    ]
    expected_sizes = [
        (M1802, 40),
        (M2302, 7),
        (M2303, 300),
        (M2358, 1),
        (M0000, -5),
        (M0002, 20.67),
    ]
    assert rows(time_series.avg_size_per_minute(events)) == expected_sizes


def test_user_type_counts_and_patrol_status(events):
    assert rows(breakdowns.user_type_counts(events)) == [
        ("ann", 4, 4, 0, 0, 0),
        ("robo", 3, 1, 1, 0, 1),
        ("bo", 2, 1, 1, 0, 0),
        ("", 1, 1, 0, 0, 0),
        ("cy", 1, 0, 0, 1, 0),
        (None, 1, 0, 0, 0, 0),
    ]
    assert sorted(rows(breakdowns.patrol_status_long(events, REFERENCE_TIME))) == [
        *[("bot", "patrolled", 0), ("bot", "unpatrolled", 1)],
        *[("human", "patrolled", 1), ("human", "unpatrolled", 1)],
    ]


def test_inspect_log_events_ignores_event_type_and_sorts_newest_first(spark):
    log_types = {"a": "abusefilter", "b": "AbuseFilter", "c": None, "d": "abusefilter"}
    log_events = [
        edit(n, None, None, id=event_id, log_type=log_types[event_id])
        for n, event_id in enumerate(log_types)
    ]
    actual = rows(inspection.inspect_log_events(make_events_df(spark, log_events)))
    assert [row[0] for row in actual] == ["d", "a"]


def test_dashboard_window_crossing_midnight(events):
    actual = {
        row[:3]: row[3]
        for row in rows(reports.history_dashboard(events, REFERENCE_TIME, limit=3))
    }
    counts_by_minute = {M2302: 1, M2303: 1, M2357: 1, M2358: 1, M0000: 2, M0002: 4}
    minutes = (M2302 + timedelta(minutes=offset) for offset in range(61))
    assert actual == {
        **{
            ("per_minute", f"{m:%Y-%m-%d %H:%M}", "events"): counts_by_minute.get(m, 0)
            for m in minutes
        },
        **{
            ("top_users", user, "events"): n
            for user, n in {"ann": 2, "": 1, "cy": 1}.items()
        },
        **{
            ("top_wikis", wiki, "events"): n
            for wiki, n in {"en": 4, "media": 1}.items()
        },
        **{
            ("type_mix", event_type, "events"): n
            for event_type, n in {"edit": 3, "new": 1, "log": 1}.items()
        },
        **{
            ("type_mix", event_type, "pct"): n
            for event_type, n in {"edit": 60, "new": 20, "log": 20}.items()
        },
        ("avg_size", "all", "avg_length"): 49.44,
        ("avg_size", "bot", "avg_length"): 25.5,
        ("avg_size", "human", "avg_length"): 65.67,
        ("patrol", "bot", "patrolled"): 0,
        ("patrol", "bot", "unpatrolled"): 1,
        ("patrol", "human", "patrolled"): 1,
        ("patrol", "human", "unpatrolled"): 1,
    }


def test_console_report_sorts_and_limits_each_section_independently(events):
    actual = {}
    for report, position, minute, label, measure, value in rows(
        reports.history_console(events, REFERENCE_TIME, rows=2)
    ):
        actual.setdefault((report, position, minute, label), {})[measure] = value

    def make_type_counts(total, *counts):
        names = (
            "total_count",
            "edit_count",
            "new_count",
            "log_count",
            "categorize_count",
        )
        return dict(zip(names, (total, *counts)))

    def make_patrol_counts(*counts):
        return dict(
            zip(("event_count", "patrolled_count", "unpatrolled_count"), counts)
        )

    expected_sizes = dict(
        all_avg_length=49.44, bot_avg_length=25.5, human_avg_length=65.67
    )
    assert actual == {
        ("user_events_per_minute_today", 1, M0002, ""): {"event_count": 1},
        ("user_events_per_minute_today", 2, M0002, "ann"): {"event_count": 1},
        ("top_users_today", 1, None, "ann"): {"event_count": 2},
        ("top_users_today", 2, None, ""): {"event_count": 1},
        ("top_wikis_today", 1, None, "en"): {"event_count": 4},
        ("top_wikis_today", 2, None, "media"): {"event_count": 1},
        ("events_per_minute_filled", 1, M2302, None): {"events": 1},
        ("events_per_minute_filled", 2, M2303, None): {"events": 1},
        ("avg_size", 1, None, None): expected_sizes,
        ("type_share_today", 1, None, "edit"): {"event_count": 3, "pct": 60},
        ("type_share_today", 2, None, "log"): {"event_count": 1, "pct": 20},
        ("wiki_type_counts_today", 1, None, "en"): make_type_counts(4, 2, 0, 1, 0),
        ("wiki_type_counts_today", 2, None, "media"): make_type_counts(1, 0, 1, 0, 0),
        ("patrol_by_actor_today", 1, None, "human"): make_patrol_counts(2, 1, 1),
        ("patrol_by_actor_today", 2, None, "bot"): make_patrol_counts(1, 0, 1),
    }


def test_summarize_dashboard_ranges_by_hour(events):
    after_midnight = (MIDNIGHT, 6, 4, 57, MIDNIGHT, at("2024-01-02 00:02:25"))
    assert sorted(
        rows(
            time_series.summarize_dashboard_ranges_by_hour(events, REFERENCE_TIME, [1])
        )
    ) == [
        ("1h", at("2024-01-01 23:00:00"), 4, 2, 308, at("2024-01-01 23:02:10"), M2358),
        ("1h", *after_midnight),
        ("today", *after_midnight),
    ]


def test_reverts_and_edit_wars(spark):
    history = [
        edit(0, "ann", 5, id="a"),
        edit(0, "bo", -5, id="b"),
        edit(30, "ann", 5, id="c"),
        edit(40, "ann", -5, id="own"),
        edit(50, None, 5, id="nameless"),
        *(edit(60, user, 0, id=f"zero {user}") for user in ("ann", "bo")),
        edit(0, "ann", 7, "Other", id="d"),
        edit(1, "cy", 99, "Other", id="no edit", type="log"),
        edit(9, "cy", -7, "Other", id="e"),
    ]
    assert sorted(
        rows(pages.find_probable_reverts(make_events_df(spark, history)))
    ) == [
        ("b", "en", "Tide", "bo", -5, "a", "ann", 0),
        ("c", "en", "Tide", "ann", 5, "b", "bo", 30),
        ("e", "en", "Other", "cy", -7, "d", "ann", 9),
    ]
    edit_wars = rows(pages.find_edit_wars(make_events_df(spark, history)))
    assert edit_wars == [("en", "Tide", "ann", "bo", 1, 1, 0)]


def test_top_and_trending_pages(spark):
    hour_start = -57 * 60
    history = [edit(0, "ann", 4), edit(1, "", None), edit(2, "ann", -1, type="new")]
    history += [edit(3, None, None, "B"), edit(4, "bo", 2, "A"), edit(5, "bo", 2, None)]
    history += [
        edit(hour_start, "cy", 1, "B"),
        *[edit(hour_start - 1, "cy", 1, "A")] * 24,
    ]
    assert rows(
        rankings.top_pages_per_wiki(make_events_df(spark, history), REFERENCE_TIME, 2)
    ) == [
        ("en", 1, "Tide", 3, 1, 3),
        ("en", 2, "A", 1, 1, 2),
    ]
    trending = rows(
        rankings.trending_pages(make_events_df(spark, history), REFERENCE_TIME)
    )
    assert trending == [("en", 1, "Tide", 3, 0), ("en", 2, "B", 2, 0)]


def test_patrol_backlog_uses_latest_revision(spark):
    revisions = [
        (150 - 3600, "Hour", False),
        (149 - 3600, "Longer", False),
        (-90_000, "Day", False),
    ]
    revisions += [(-99_000, "Done", False), (0, "Done", True), (-9, "Flagless", False)]
    history = [
        edit(seconds, "ann", 1, title, patrolled=patrolled)
        for seconds, title, patrolled in revisions
    ]
    history.append(edit(0, "ann", 1, "Flagless"))
    backlog_df = pages.patrol_backlog(
        pages.page_states(make_events_df(spark, history)), REFERENCE_TIME
    )
    assert rows(backlog_df) == [
        ("en", 4, 3, 2, 1, MIDNIGHT - timedelta(seconds=90_000))
    ]


def test_user_profiles(events):
    assert sorted(rows(users.build_user_profiles(events))) == [
        (
            "ann",
            4,
            0,
            1,
            87,
            at("2024-01-01 18:02:29"),
            at("2024-01-02 00:02:25"),
            2,
            1,
            "en",
        ),
        ("bo", 2, 0, 2, 307, at("2024-01-01 23:02:10"), M2303, 1, 1, "de"),
        ("cy", 1, 0, 0, 0, *[at("2024-01-02 00:00:40")] * 2, 1, 1, "en"),
        ("robo", 3, 3, 1, 51, at("2024-01-01 23:57:59"), M0002, 1, 2, "media"),
    ]


def test_burst_ends_when_events_leave_five_minute_window(spark):
    history = [
        edit(60 * minute, "ann", 1) for minute in [0] * 5 + [2] + [20] * 4 + [90] * 5
    ]
    history += [edit(0, "ann", 1, wiki=None)] * 9
    assert sorted(
        rows(rolling.wiki_burst_episodes(make_events_df(spark, history)))
    ) == [
        ("en", MIDNIGHT, at("2024-01-02 00:04:00"), 6, 12),
        ("en", at("2024-01-02 01:30:00"), at("2024-01-02 01:34:00"), 5, 12),
    ]


def test_day_over_day_cuts_off_at_reference_time_and_ranks_ties_equally(spark):
    offsets_by_wiki = {
        "en": [0, 150, 151, 150 - 86_400, 151 - 86_400],
        "de": [1, 2],
        "fr": [-86_400] * 3,
    }
    history = [
        edit(seconds, "ann", 1, wiki=wiki)
        for wiki in offsets_by_wiki
        for seconds in offsets_by_wiki[wiki]
    ]
    assert sorted(
        rows(rankings.wiki_day_over_day(make_events_df(spark, history), REFERENCE_TIME))
    ) == [
        ("de", 2, 0, None, 1, 3),
        ("en", 2, 1, 100, 1, 2),
        ("fr", 0, 3, -100, 3, 1),
    ]


def test_cube_distinguishes_subtotals_from_null_groups(events):
    cells = {row[:4]: row[4:] for row in rows(breakdowns.activity_cube(events))}
    assert cells["none", None, None, None] == (12, 5, 4, 4, 49.44)
    assert cells["wiki", None, None, None] == (1, 1, 0, 0, 0)
    assert cells["bot", None, None, None] == (2, 1, 0, 0, 0)
    assert cells["wiki,type,bot", "en", "edit", False] == (4, 1, 2, 1, 21.75)
    assert cells["wiki,type", "en", "external", None] == (1, 0, 0, 0, None)


def test_arrival_lag(spark):
    deliveries = [make_delivery(n, "a", lag) for n, lag in enumerate([-1, 0.5, 59, 60])]
    deliveries += [
        make_delivery(4, "b", 7, wiki=None),
        make_delivery(5, "c", meta={"dt": "yesterday"}),
    ]
    lags = rows(
        feed_health.arrival_lag_by_wiki(make_df(spark, deliveries, DELIVERY_SCHEMA))
    )
    assert set(lags) == {("en", 4, 2, 0.5, 60, 60), (None, 1, 0, 7, 7, 7)}


def test_reconcile_counted_and_stored(spark):
    deliveries = [
        make_delivery(n, event_id)
        for n, event_id in enumerate(["old", "old", None, "new", "new"])
    ]
    deliveries += [
        make_delivery(5, "new", wiki=None),
        make_delivery(6, "untyped", type=None),
    ]
    stored_df = make_events_df(spark, [make_event(id="old")])
    actual = rows(
        dedup.reconcile_counted_and_stored(
            make_df(spark, deliveries, DELIVERY_SCHEMA), stored_df
        )
    )
    assert set(actual) == {("en", "edit", 5, 1, 2, 1, 1), (None, "edit", 1, 0, 0, 1, 0)}


def test_audit_reports_discrepancies_and_malformed_keys(spark, store):
    values = {
        "events:total": 3,
        "type:edit": 2,
        "type:a:b": 1,
        "edits:bot": 1,
        "namespace:": None,
    }
    counters = [
        (f"{period}:{key}", values[key])
        for period in ("all", "99-99-2024")
        for key in values
    ]
    counters += [
        counters[0],
        ("minute:7:log_type:x", 1),
        ("minute:-7:type:x", 1),
        ("all:type", 1),
    ]
    leaderboards = [("all:top_users", "ann", 3)] * 2 + [
        ("top_users:minute:07", "", 1),
        ("top", "bo", 1),
    ]
    audit_df = snapshots.audit_counter_store(
        store,
        make_df_from_tuples(spark, counters, COUNTER_LISTING_SCHEMA),
        make_df_from_tuples(spark, leaderboards, LEADERBOARD_LISTING_SCHEMA),
    )
    assert sorted(rows(audit_df)) == [
        ("99-99-2024", 3, 0, 3, 3, 0, 1, 2, 0, True),
        ("all", 3, 0, 3, 0, 0, 1, 2, 0, True),
        ("minute:07", 0, 0, 0, -1, 0, 0, 0, 0, False),
        ("minute:7", 0, 0, 0, 0, -1, 0, 0, 0, False),
    ]
    assert sorted(rows(store.read(snapshots.MALFORMED_KEYS))) == [
        ("counters", "all:type"),
        ("counters", "minute:-7:type:x"),
        ("leaderboards", "top"),
    ]


def test_cohorts_start_on_monday_and_include_inactive_weeks(spark):
    daily_scores = [
        ("01-07", "ann", 2),
        ("01-01", "ann", 2),
        ("01-07", "", 0),
        ("01-08", "Ann", 1),
    ]
    daily_scores += [("01-15", "ann", 4), ("01-15", "ann", 4), ("02-30", "ann", 9)]
    listing = [(f"{day}-2024:top_users", *entry) for day, *entry in daily_scores]
    leaderboards_df = make_df_from_tuples(
        spark, [*listing, ("all:top_users", "bo", 9)], LEADERBOARD_LISTING_SCHEMA
    )
    assert sorted(
        rows(users.build_retention_cohorts(listings.day_boards(leaderboards_df)))
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 4, 1),
        (date(2024, 1, 1), 1, 2, 0, 0, 0),
        (date(2024, 1, 1), 2, 2, 1, 4, 0.5),
        (date(2024, 1, 8), 0, 1, 1, 1, 1),
        (date(2024, 1, 8), 1, 1, 0, 0, 0),
    ]
