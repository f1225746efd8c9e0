"""Tests for event table analytics, using events on time window boundaries."""

from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from changeflow.functions.measures import rounded_ratio
from changeflow.operators import breakdowns, filters, inspection, rankings, time_series
from tests.samples import BOUNDARY_EVENTS, REFERENCE_TIME, generate_edge_case_events
from tests.support import at, bag, make_event, make_events_df, rows, make_df_from_tuples


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, BOUNDARY_EVENTS)


def test_filter_today_uses_utc_date(events):
    non_utc_time = REFERENCE_TIME.astimezone(timezone(timedelta(hours=-8)))
    today_df = filters.filter_today(events, non_utc_time).select("id")
    assert sorted(rows(today_df)) == [(f"e{number:02d}",) for number in range(7, 13)]


@pytest.mark.parametrize(
    ("user_type", "count"),
    [("BOT", 3), ("human", 7), ("all", 12), ("", 12), (None, 12), ("x", 12)],
)
def test_filters_by_user_type(events, user_type, count):
    assert filters.filter_actor(events, user_type).count() == count


@pytest.mark.parametrize("hours", [0, 1, 8])
def test_minute_spine_includes_both_endpoints(spark, hours):
    minutes = rows(time_series.build_minute_spine(spark, REFERENCE_TIME, hours))
    assert len(minutes) == 60 * hours + 1
    assert minutes[-1] == (at("2024-01-02 00:02:00"),)


def test_gap_filled_series_includes_full_first_minute(events):
    series = rows(time_series.events_per_minute_filled(events, REFERENCE_TIME))
    assert len(series) == 61
    assert series[0] == (at("2024-01-01 23:02:00"), 1)
    assert [count for _, count in series if count] == [1, 1, 1, 1, 2, 4]


def test_gap_filled_type_mix_has_partial_first_minute(events):
    series = rows(time_series.type_mix_per_minute_filled(events, REFERENCE_TIME))
    assert len(series) == 61
    assert series[0] == (at("2024-01-01 23:02:00"), 0, 0, 0, 0)
    assert sum(sum(counts) for _, *counts in series) == 8


def test_distinct_users_include_empty_string_and_exclude_null(events):
    assert rows(time_series.distinct_users_per_minute(events))[0] == (
        at("2024-01-02 00:02:00"),
        3,
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (breakdowns.event_count, [(12,)]),
        (
            breakdowns.namespace_counts,
            [(0, 6), (-1, 1), (1, 1), (2, 1), (6, 1), (14, 1)],
        ),
        (breakdowns.log_type_counts, [("abusefilter", 1)]),
        (breakdowns.avg_size, [(49.44, 25.5, 65.67)]),
        (breakdowns.user_avg_size, []),
        (breakdowns.patrol_by_type, [("edit", 6, 4, 2), ("new", 2, 0, 2)]),
        (breakdowns.patrol_by_actor, [("human", 6, 3, 3), ("bot", 2, 1, 1)]),
        (breakdowns.minor_major_share, [("major", 55.56), ("minor", 44.44)]),
        (
            breakdowns.type_share,
            [("edit", 63.64), ("new", 18.18), ("categorize", 9.09), ("log", 9.09)],
        ),
        (
            breakdowns.wiki_type_counts,
            [
                ("en", 7, 5, 0, 1, 0),
                ("de", 2, 1, 1, 0, 0),
                ("media", 2, 0, 1, 0, 1),
                (None, 1, 1, 0, 0, 0),
            ],
        ),
    ],
)
def test_all_time_breakdowns(events, operator, expected):
    assert rows(operator(events)) == expected


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (
            breakdowns.wiki_type_counts_today,
            [("en", 4, 2, 0, 1, 0), ("media", 1, 0, 1, 0, 0)],
        ),
        (breakdowns.patrol_by_actor_today, [("human", 2, 1, 1), ("bot", 1, 0, 1)]),
        (
            breakdowns.type_share_today,
            [("edit", 3, 60.0), ("log", 1, 20.0), ("new", 1, 20.0)],
        ),
        (rankings.top_users_today, [("ann", 2), ("", 1), ("cy", 1), ("robo", 1)]),
        (rankings.top_wikis_today, [("en", 4), ("media", 1)]),
    ],
)
def test_current_day_breakdowns(events, operator, expected):
    assert rows(operator(events, REFERENCE_TIME)) == expected


def test_user_threshold_is_exclusive(events):
    assert rows(breakdowns.user_avg_size(events, more_than=2)) == [("ann", 4, 21.75)]


def test_top_users_by_type_match_per_type_queries(events):
    combined_df = rankings.top_users_today_by_type(
        events, REFERENCE_TIME, 2, ["Human", "bot", None, "other"]
    )
    assert rows(combined_df) == [
        (user_type, *row)
        for user_type in filters.USER_TYPES
        for row in rows(rankings.top_users_today(events, REFERENCE_TIME, 2, user_type))
    ]


def test_empty_segment_is_null_in_wide_format_and_zero_in_long_format(spark):
    human_events_df = make_events_df(spark, [make_event(bot=False, length=3)])
    assert rows(breakdowns.avg_size(human_events_df)) == [(3.0, None, 3.0)]
    assert rows(breakdowns.avg_size_long(human_events_df)) == [
        ("all", 3.0),
        ("bot", 0.0),
        ("human", 3.0),
    ]


def test_ratios_round_half_away_from_zero(spark):
    pairs = [(n, d) for n in range(-210, 211) for d in (3, 8, 200)] + [
        (2**62 + 1, 2**61)
    ]
    operands_df = make_df_from_tuples(spark, pairs + [(1, 0)], "n bigint, d bigint")
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
    ]
    actual = rows(operands_df.select(rounded_ratio(F.col("n"), F.col("d"))))
    assert [value for (value,) in actual] == [*map(float, expected), None]


def test_missing_user_column_does_not_resolve_to_current_user(events):
    with pytest.raises(ValueError, match="user"):
        breakdowns.user_type_counts(events.drop("user"))


def test_preview_returns_all_rows_up_to_limit(spark):
    small_df = make_events_df(spark, generate_edge_case_events(60))
    assert bag(inspection.preview_events(small_df)) == bag(small_df)
    limited_rows = bag(inspection.preview_events(small_df, 7))
    assert limited_rows.total() == 7 and limited_rows < bag(small_df)


def test_query_parameters_prevent_sql_injection(events):
    statement = "SELECT count(*) FROM raw_events WHERE user = ?"
    assert rows(inspection.query_events(events, statement, ["ann"])) == [(4,)]
    assert rows(inspection.query_events(events, statement, ["x' OR '1' = '1"])) == [
        (0,)
    ]


def test_ad_hoc_queries_support_named_parameters_braces_and_ctes(events):
    statement = """
        WITH late AS (SELECT * FROM raw_events WHERE dt >= :since)
        SELECT '{x}', count(*) FROM late;
    """
    result_df = inspection.query_events(
        events, statement, {"since": at("2024-01-02 00:02:00")}
    )
    assert rows(result_df) == [("{x}", 4)]


def test_ad_hoc_queries_are_read_only(events):
    with pytest.raises(AnalysisException):
        inspection.query_events(events, "DROP TABLE raw_events")
