"""Check that every plan with an exact, deterministic result matches its reference SQL."""

import pytest

from changeflow.plans import (
    behavior,
    behavior_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql, make_plan_params, rows, fetch_sql_rows

ORDERED_CASES = [
    (history.inspect_log_events, history_sql.INSPECT_LOG_EVENTS),
    (history.events_per_minute_filled, history_sql.EVENTS_PER_MINUTE_FILLED),
    (history.type_mix_per_minute_filled, history_sql.TYPE_MIX_PER_MINUTE_FILLED),
    (history.type_mix_per_minute, history_sql.TYPE_MIX_PER_MINUTE),
    (history.user_events_per_minute_today, history_sql.USER_EVENTS_PER_MINUTE_TODAY),
    (history.distinct_users_per_minute, history_sql.DISTINCT_USERS_PER_MINUTE),
    (history.bot_human_per_minute, history_sql.BOT_HUMAN_PER_MINUTE),
    (history.avg_size_per_minute, history_sql.AVG_SIZE_PER_MINUTE),
    (history.top_users_today, history_sql.TOP_USERS_TODAY),
    (history.top_wikis_today, history_sql.TOP_WIKIS_TODAY),
    (history.wiki_type_counts, history_sql.WIKI_TYPE_COUNTS),
    (history.wiki_type_counts_today, history_sql.WIKI_TYPE_COUNTS_TODAY),
    (history.user_type_counts, history_sql.USER_TYPE_COUNTS),
    (history.namespace_counts, history_sql.NAMESPACE_COUNTS),
    (history.log_type_counts, history_sql.LOG_TYPE_COUNTS),
    (history.user_avg_size, history_sql.USER_AVG_SIZE),
    (history.type_share, history_sql.TYPE_SHARE),
    (history.type_share_today, history_sql.TYPE_SHARE_TODAY),
    (history.minor_major_share, history_sql.MINOR_MAJOR_SHARE),
    (history.patrol_by_type, history_sql.PATROL_BY_TYPE),
    (history.patrol_by_actor, history_sql.PATROL_BY_ACTOR),
    (history.patrol_by_actor_today, history_sql.PATROL_BY_ACTOR_TODAY),
    (live.top_users_all_time, live_sql.TOP_USERS_ALL_TIME),
    (live.rolling_top_users, live_sql.ROLLING_TOP_USERS),
]

UNORDERED_CASES = [
    (history.event_count, history_sql.EVENT_COUNT),
    (history.query_events, history_sql.QUERY_EVENTS),
    (history.filter_today, history_sql.FILTER_TODAY),
    (history.filter_actor, history_sql.FILTER_ACTOR),
    (history.type_events_per_minute, history_sql.TYPE_EVENTS_PER_MINUTE),
    (history.top_pages_per_wiki, history_sql.TOP_PAGES_PER_WIKI),
    (history.trending_pages, history_sql.TRENDING_PAGES),
    (history.wiki_day_over_day, history_sql.WIKI_DAY_OVER_DAY),
    (history.avg_size, history_sql.AVG_SIZE),
    (history.avg_size_long, history_sql.AVG_SIZE_LONG),
    (history.patrol_status_long, history_sql.PATROL_STATUS_LONG),
    (history.activity_cube, history_sql.ACTIVITY_CUBE),
    (reports.history_dashboard_snapshot, reports_sql.HISTORY_DASHBOARD_SNAPSHOT),
    (reports.history_console_report, reports_sql.HISTORY_CONSOLE_REPORT),
    (reports.realtime_dashboard_snapshot, reports_sql.REALTIME_DASHBOARD_SNAPSHOT),
    (reports.realtime_console_report, reports_sql.REALTIME_CONSOLE_REPORT),
    (live.metric_rows, live_sql.METRIC_ROWS),
    (live.counters_by_minute, live_sql.COUNTERS_BY_MINUTE),
    (live.counters_by_day, live_sql.COUNTERS_BY_DAY),
    (live.counters_all_time, live_sql.COUNTERS_ALL_TIME),
    (live.user_counts_by_minute, live_sql.USER_COUNTS_BY_MINUTE),
    (live.user_counts_by_day, live_sql.USER_COUNTS_BY_DAY),
    (live.rolling_counters, live_sql.ROLLING_COUNTERS),
    (live.spike_score, live_sql.SPIKE_SCORE),
    (live.stream_sliding_counters, live_sql.STREAM_SLIDING_COUNTERS),
    (live.stream_rolling_top_users, live_sql.STREAM_ROLLING_TOP_USERS),
    (live.stream_wiki_spike_scores, live_sql.STREAM_WIKI_SPIKE_SCORES),
    (live.stream_burst_alerts, live_sql.STREAM_BURST_ALERTS),
    (live.stream_event_time_activity, live_sql.STREAM_EVENT_TIME_ACTIVITY),
    (live.counter_rebuild_from_events, live_sql.COUNTER_REBUILD_FROM_EVENTS),
    (live.daily_leaderboard_history, live_sql.DAILY_LEADERBOARD_HISTORY),
    (live.user_return_cohorts, live_sql.USER_RETURN_COHORTS),
    (ingest.ingest_run, ingest_sql.INGEST_RUN),
    (ingest.ingest_event_table, ingest_sql.INGEST_EVENT_TABLE),
    (ingest.ingest_counter_store, ingest_sql.INGEST_COUNTER_STORE),
    (ingest.ingest_leaderboard_store, ingest_sql.INGEST_LEADERBOARD_STORE),
    (ingest.ingest_stats, ingest_sql.INGEST_STATS),
    (ingest.feed_line_status, ingest_sql.FEED_LINE_STATUS),
    (ingest.sse_scan, ingest_sql.SSE_SCAN),
    (ingest.parse_events, ingest_sql.PARSE_EVENTS),
    (ingest.validate_envelope, ingest_sql.VALIDATE_ENVELOPE),
    (ingest.length_delta, ingest_sql.LENGTH_DELTA),
    (ingest.check_constraints, ingest_sql.CHECK_CONSTRAINTS),
    (ingest.flatten_events, ingest_sql.FLATTEN_EVENTS),
    (ingest.dedup_events, ingest_sql.DEDUP_EVENTS),
    (ingest.append_new_events, ingest_sql.APPEND_NEW_EVENTS),
    (ingest.event_table_setup, ingest_sql.EVENT_TABLE_SETUP),
    (ingest.retention_prune, ingest_sql.RETENTION_PRUNE),
    (ingest.retention_cycles, ingest_sql.RETENTION_CYCLES),
    (ingest.stored_range_reads, ingest_sql.STORED_RANGE_READS),
    (ingest.counter_store_audit, ingest_sql.COUNTER_STORE_AUDIT),
    (ingest.expire_buckets, ingest_sql.EXPIRE_BUCKETS),
    (ingest.store_flush, ingest_sql.STORE_FLUSH),
    (ingest.counted_versus_stored, ingest_sql.COUNTED_VERSUS_STORED),
    (ingest.arrival_lag_by_wiki, ingest_sql.ARRIVAL_LAG_BY_WIKI),
    (ingest.feed_silences, ingest_sql.FEED_SILENCES),
    (ingest.feed_field_census, ingest_sql.FEED_FIELD_CENSUS),
    (behavior.user_profiles, behavior_sql.USER_PROFILES),
    (behavior.probable_reverts, behavior_sql.PROBABLE_REVERTS),
    (behavior.edit_wars, behavior_sql.EDIT_WARS),
    (behavior.patrol_backlog, behavior_sql.PATROL_BACKLOG),
    (behavior.wiki_burst_episodes, behavior_sql.WIKI_BURST_EPISODES),
    (behavior.stream_user_sessions, behavior_sql.STREAM_USER_SESSIONS),
    (behavior.stream_page_state, behavior_sql.STREAM_PAGE_STATE),
    (behavior.stream_filter_hit_followups, behavior_sql.STREAM_FILTER_HIT_FOLLOWUPS),
]


@pytest.mark.parametrize(("plan", "statement"), make_plan_params(ORDERED_CASES))
def test_sorted_plan_matches_sql(spark, data_dir, plan, statement):
    assert (
        assert_matches_sql(plan(spark, data_dir), data_dir, statement, ordered=True) > 0
    )


@pytest.mark.parametrize(("plan", "statement"), make_plan_params(UNORDERED_CASES))
def test_plan_matches_sql(spark, data_dir, plan, statement):
    assert assert_matches_sql(plan(spark, data_dir), data_dir, statement) > 0


def test_preview_returns_distinct_stored_rows(spark, data_dir):
    preview = rows(history.preview_events(spark, data_dir))
    assert len(preview) == len(set(preview)) == 100
    assert set(preview) <= set(fetch_sql_rows(data_dir, "FROM raw_events"))
