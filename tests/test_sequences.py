"""Test the time boundaries of sessions, follow-up windows and feed gaps."""

from datetime import timedelta

from changeflow.operators import feed_health, followups, users
from changeflow.schemas import FEED_LINE_SCHEMA, ABUSE_FILTER_LOG_TYPE
from tests.samples import REFERENCE_TIME
from tests.support import make_event, make_events_df, make_df, rows

ONE_MICROSECOND = timedelta(microseconds=1)


def test_session_continues_at_exact_gap_threshold(spark):
    gap = timedelta(minutes=30)
    times = [
        REFERENCE_TIME,
        REFERENCE_TIME,
        REFERENCE_TIME + gap,
        REFERENCE_TIME + 2 * gap + ONE_MICROSECOND,
    ]
    sessions_df = users.user_sessions(
        make_events_df(spark, [make_event(user="ann", dt=t) for t in times])
    )
    assert sorted(rows(sessions_df)) == [
        ("ann", times[0], times[2], 3, 0, 0),
        ("ann", times[3], times[3], 1, 0, 0),
    ]


def test_followup_window_is_inclusive_and_excludes_the_filter_hit(spark):
    window = timedelta(minutes=10)
    next_minute = REFERENCE_TIME + timedelta(seconds=30)
    outside_window = [
        REFERENCE_TIME - ONE_MICROSECOND,
        REFERENCE_TIME + window + ONE_MICROSECOND,
    ]
    inside_window = [
        next_minute - ONE_MICROSECOND,
        next_minute,
        REFERENCE_TIME + window,
    ]
    edit = {"type": "edit", "wiki": "en"}
    events = [
        *(
            make_event(user="ann", dt=time, **edit)
            for time in outside_window + inside_window
        ),
        make_event(user="bo", dt=REFERENCE_TIME, **edit),
        make_event(user="", dt=REFERENCE_TIME, **edit),
        *(
            make_event(
                user=user, dt=REFERENCE_TIME, log_type=ABUSE_FILTER_LOG_TYPE, **edit
            )
            for user in ("ann", "bo", "")
        ),
    ]
    followups_df = followups.count_filter_hit_followups(make_events_df(spark, events))
    assert sorted(rows(followups_df.select("user", "edits", "first_edit_dt"))) == [
        ("", 0, None),
        ("ann", 3, inside_window[0]),
        ("bo", 1, REFERENCE_TIME),
    ]


def test_interval_of_exactly_ten_seconds_is_not_a_feed_gap(spark):
    gap = timedelta(seconds=10)
    times = [
        REFERENCE_TIME,
        REFERENCE_TIME + gap,
        REFERENCE_TIME + gap,
        REFERENCE_TIME + 2 * gap + ONE_MICROSECOND,
    ]
    lines_df = make_df(
        spark, [{"received_at": time} for time in times], FEED_LINE_SCHEMA
    )
    assert rows(feed_health.find_feed_gaps(lines_df)) == [
        (times[2], times[3], 10.000001)
    ]
