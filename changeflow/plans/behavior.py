"""Behaviour analytics plans for pages, users and wikis: sequences, graphs, sketches and models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.graph import editors
from changeflow.models import anomalies, forecast, likelihood, segments
from changeflow.operators import pages, rolling, sketches, users
from changeflow.plans import EXPORTED_AT, create_store, replay_table
from changeflow.sources.tables import read_deliveries, read_events
from changeflow.streaming import event_time, followups
from changeflow.streaming.counters import ARRIVAL_TIME_COLUMN


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user: event counts, net size change, peak rate, wiki count and main wiki."""
    return users.build_user_profiles(read_events(spark, data_dir))


def probable_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that exactly reverse the size change of another user's preceding edit."""
    return pages.find_probable_reverts(read_events(spark, data_dir))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who have reverted each other on a page."""
    return pages.find_edit_wars(read_events(spark, data_dir))


def patrol_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Report the size and age of each wiki's backlog of unpatrolled pages."""
    return pages.patrol_backlog(pages.page_states(read_events(spark, data_dir)), as_of)


def wiki_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each wiki's activity bursts by computing the spike score over the full history."""
    return rolling.wiki_burst_episodes(read_events(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's sessions from the event stream."""
    return event_time.keep_user_sessions(
        create_store(spark), replay_table(spark, data_dir, "raw_events")
    )


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each page's latest revision and running totals from the event stream."""
    return event_time.keep_page_state(
        create_store(spark), replay_table(spark, data_dir, "raw_events")
    )


def stream_filter_hit_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abuse filter hit to its follow-up edits in the event stream."""
    events = replay_table(spark, data_dir, "raw_events")
    return followups.keep_filter_followups(create_store(spark), events)


def approx_distinct_users_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and pages per wiki and day."""
    return sketches.approx_distinct_users_and_pages(read_events(spark, data_dir))


def approx_rolling_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over rolling 5- and 60-minute windows, per minute of arrival time."""
    return sketches.approx_rolling_distinct_users(
        read_deliveries(spark, data_dir), ARRIVAL_TIME_COLUMN
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size change quantiles for bots and humans on each wiki."""
    return sketches.approx_size_quantiles(read_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wiki's most active users (heavy hitters)."""
    return sketches.approx_heavy_users(read_events(spark, data_dir))


def coedit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group human editors connected by shared pages, to detect isolated account rings."""
    return editors.coedit_groups(read_events(spark, data_dir))


def editor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank human editors by influence, based on who builds on their edits."""
    return editors.editor_influence_rank(read_events(spark, data_dir))


def bot_likelihood_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Score today's events for bot likelihood, using a model trained on earlier days."""
    return likelihood.bot_likelihood(read_events(spark, data_dir), as_of)


def patrol_likelihood_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Score today's revisions for patrol likelihood, using a model trained on earlier days."""
    return likelihood.patrol_likelihood(read_events(spark, data_dir), as_of)


def user_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five behaviour segments."""
    return segments.user_behavior_segments(read_events(spark, data_dir))


def wiki_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    history_days: int = 2,
) -> DataFrame:
    """Compare each wiki's hourly volume today with a forecast based on the preceding days."""
    return forecast.wiki_volume_forecast(
        read_events(spark, data_dir), as_of, history_days
    )


def unusual_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
    relearn_hours: int = anomalies.RELEARN_HOURS,
) -> DataFrame:
    """Find hours in which a user's event rate, size changes or type mix deviate from their baseline."""
    return anomalies.unusual_user_activity(
        read_events(spark, data_dir), threshold, relearn_hours
    )
