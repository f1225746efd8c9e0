"""Plans for counters, leaderboards and rolling windows over deliveries and stored data."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.measures import DEFAULT_WINDOWS, LONG_WINDOW_MINUTES
from changeflow.operators import counters, listings, rankings, rolling, users
from changeflow.operators.filters import filter_recent_minutes
from changeflow.plans import (
    CAPTURED_UNTIL,
    create_store,
    replay_table,
    replay_table_in_order,
    create_stateful_session,
)
from changeflow.sources.tables import read_deliveries, read_events, read_table
from changeflow.stores import counter_store
from changeflow.streaming import activity, windows
from changeflow.streaming import counters as live_counters
from changeflow.streaming.counters import ARRIVAL_TIME_COLUMN


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "change_events")


def _read_recent_deliveries(
    spark: SparkSession, data_dir: str, as_of: datetime, minutes: int
) -> DataFrame:
    return filter_recent_minutes(
        read_deliveries(spark, data_dir), ARRIVAL_TIME_COLUMN, as_of, minutes
    )


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery into one row per metric it increments."""
    return counters.explode_metrics(read_deliveries(spark, data_dir), "arrival_no")


def counters_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery stream into per-minute counters for each metric."""
    return live_counters.keep_minute_counters(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def counters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery stream into calendar-day counters for each metric."""
    return live_counters.keep_day_counters(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def counters_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery stream into running totals for each metric."""
    return live_counters.keep_total_counters(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def user_counts_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery stream into a full leaderboard for each minute."""
    return live_counters.keep_minute_boards(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def user_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery stream into a full leaderboard for each day."""
    return live_counters.keep_day_boards(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def top_users_all_time(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Aggregate the delivery stream into an all-time leaderboard and return its top users."""
    leaderboard = live_counters.keep_total_board(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )
    return counters.top_users_all_time(leaderboard, limit)


def rolling_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CAPTURED_UNTIL,
    window_minutes: Iterable[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Sum each metric over rolling windows of deliveries (5 and 60 minutes by default)."""
    window_sizes = rolling.normalize_window_sizes(window_minutes)
    minute_counters = counters.counters_by_minute(
        _read_recent_deliveries(spark, data_dir, as_of, max(window_sizes)),
        ARRIVAL_TIME_COLUMN,
    )
    return rolling.rolling_counters(minute_counters, as_of, window_sizes)


def rolling_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CAPTURED_UNTIL,
    window_minutes: Iterable[int] = DEFAULT_WINDOWS,
    limit: int = 10,
) -> DataFrame:
    """Return the top users by deliveries in each rolling window (5 and 60 minutes by default)."""
    window_sizes = rolling.normalize_window_sizes(window_minutes)
    score_increments = counters.user_score_increments(
        _read_recent_deliveries(spark, data_dir, as_of, max(window_sizes)),
        ARRIVAL_TIME_COLUMN,
    )
    return rolling.rolling_top_users(score_increments, as_of, window_sizes, limit)


def spike_score(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CAPTURED_UNTIL
) -> DataFrame:
    """Divide the last five minutes' delivery count by the last hour's five-minute average."""
    last_hour_df = _read_recent_deliveries(spark, data_dir, as_of, LONG_WINDOW_MINUTES)
    return rolling.spike_score(
        counters.totals_by_minute(last_hour_df, ARRIVAL_TIME_COLUMN), as_of
    )


def stream_sliding_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 5- and 60-minute sliding window sums per metric for each minute of the stream."""
    return windows.publish_sliding_counters(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def stream_rolling_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten users in a five-minute sliding window for each minute of the stream."""
    return windows.publish_top_users(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def stream_wiki_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each wiki's spike score for every minute in which it has events."""
    return windows.publish_wiki_spike_scores(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each minute of the stream in which a wiki meets the burst thresholds."""
    return windows.publish_burst_alerts(
        create_store(spark), _stream_deliveries(spark, data_dir)
    )


def stream_event_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct users and bot/human events per event-time minute, deduplicated by id."""
    deliveries = replay_table_in_order(
        create_stateful_session(spark), data_dir, "change_events"
    )
    return activity.keep_minute_activity(create_store(spark), deliveries)


def counter_rebuild_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the minute, day and all-time counters from the event table using event time."""
    store = create_store(spark)
    counter_store.rebuild_counters(store, read_events(spark, data_dir))
    return listings.parse_counters_by_grain(counter_store.read_stored_counters(store))


def daily_leaderboard_history(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top users for each stored day with their rank on the previous day."""
    leaderboards = listings.day_boards(read_table(spark, data_dir, "board_scores"))
    return rankings.daily_leaderboard_history(leaderboards, limit)


def user_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention cohorts from the daily leaderboards."""
    return users.build_retention_cohorts(
        listings.day_boards(read_table(spark, data_dir, "board_scores"))
    )
