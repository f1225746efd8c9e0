"""Plans for common analytical queries on the event table."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import breakdowns, filters, inspection, rankings, time_series
from changeflow.plans import EXPORTED_AT
from changeflow.schemas import ABUSE_FILTER_LOG_TYPE
from changeflow.sources.tables import read_events

OTHER_USERS_EVENTS_QUERY = """
    SELECT wiki, type, count(*) AS event_count
    FROM raw_events
    WHERE dt >= ? AND user <> ?
    GROUP BY wiki, type
"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return breakdowns.event_count(read_events(spark, data_dir))


def preview_events(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return up to `limit` arbitrary stored events."""
    return inspection.preview_events(read_events(spark, data_dir), limit)


def inspect_log_events(
    spark: SparkSession, data_dir: str, *, log_type: str = ABUSE_FILTER_LOG_TYPE
) -> DataFrame:
    """Return the events of `log_type` (abuse filter hits by default), newest first."""
    return inspection.inspect_log_events(read_events(spark, data_dir), log_type)


def query_events(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = OTHER_USERS_EVENTS_QUERY,
    parameters: Sequence[Any] | Mapping[str, Any] = (
        datetime(2025, 3, 11, tzinfo=UTC),
        "O'Tarrvik",
    ),
) -> DataFrame:
    """Run a parameterized SQL query. The default query counts events, excluding one user."""
    return inspection.query_events(read_events(spark, data_dir), statement, parameters)


def filter_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return all events on the date of `as_of`."""
    return filters.filter_today(read_events(spark, data_dir), as_of)


def filter_actor(
    spark: SparkSession, data_dir: str, *, user_type: str | None = "bot"
) -> DataFrame:
    """Return all events for `user_type` (bots by default)."""
    return filters.filter_actor(read_events(spark, data_dir), user_type)


def events_per_minute_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    window_hours: float = 2,
) -> DataFrame:
    """Count events per minute over the last `window_hours`, zero-filled."""
    return time_series.events_per_minute_filled(
        read_events(spark, data_dir), as_of, window_hours
    )


def type_mix_per_minute_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    window_hours: float = 1,
) -> DataFrame:
    """Count events of each main type per minute over the last `window_hours`, zero-filled."""
    return time_series.type_mix_per_minute_filled(
        read_events(spark, data_dir), as_of, window_hours
    )


def type_mix_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each main type for every minute that has events."""
    return time_series.type_mix_per_minute(read_events(spark, data_dir))


def type_events_per_minute(
    spark: SparkSession, data_dir: str, *, event_type: str = "categorize"
) -> DataFrame:
    """Count events of `event_type` per minute."""
    return time_series.type_events_per_minute(read_events(spark, data_dir), event_type)


def user_events_per_minute_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Count today's events per minute and user."""
    return time_series.user_events_per_minute_today(read_events(spark, data_dir), as_of)


def distinct_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct users per minute."""
    return time_series.distinct_users_per_minute(read_events(spark, data_dir))


def bot_human_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot and human events per minute."""
    return time_series.bot_human_per_minute(read_events(spark, data_dir))


def avg_size_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean size change per minute."""
    return time_series.avg_size_per_minute(read_events(spark, data_dir))


def top_users_today(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    limit: int = 10,
    user_types: Iterable[str | None] = filters.USER_TYPES,
) -> DataFrame:
    """Return today's top users by event count: overall, among bots and among humans."""
    return rankings.top_users_today_by_type(
        read_events(spark, data_dir), as_of, limit, user_types
    )


def top_wikis_today(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    limit: int = 10,
) -> DataFrame:
    """Return today's top wikis by event count."""
    return rankings.top_wikis_today(read_events(spark, data_dir), as_of, limit)


def top_pages_per_wiki(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    limit: int = 10,
) -> DataFrame:
    """Return each wiki's top pages by revision count today."""
    return rankings.top_pages_per_wiki(read_events(spark, data_dir), as_of, limit)


def trending_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    limit: int = 10,
) -> DataFrame:
    """Return each wiki's pages whose revisions in the last hour most exceed their baseline rate."""
    return rankings.trending_pages(read_events(spark, data_dir), as_of, limit)


def wiki_day_over_day(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compare each wiki's volume and rank so far today with the same period yesterday."""
    return rankings.wiki_day_over_day(read_events(spark, data_dir), as_of)


def wiki_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wiki's events by type."""
    return breakdowns.wiki_type_counts(read_events(spark, data_dir))


def wiki_type_counts_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Count each wiki's events by type for today."""
    return breakdowns.wiki_type_counts_today(read_events(spark, data_dir), as_of)


def user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events by type."""
    return breakdowns.user_type_counts(read_events(spark, data_dir))


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per namespace."""
    return breakdowns.namespace_counts(read_events(spark, data_dir))


def log_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per log type."""
    return breakdowns.log_type_counts(read_events(spark, data_dir))


def avg_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean size change overall, for bots and for humans."""
    return breakdowns.avg_size(read_events(spark, data_dir))


def avg_size_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall, bot and human mean size changes in long format for a bar chart."""
    return breakdowns.avg_size_long(read_events(spark, data_dir))


def user_avg_size(
    spark: SparkSession, data_dir: str, *, more_than: int = 10
) -> DataFrame:
    """Compute the mean size change per user with over `more_than` non-null `length` values."""
    return breakdowns.user_avg_size(read_events(spark, data_dir), more_than)


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage share of each main event type."""
    return breakdowns.type_share(read_events(spark, data_dir))


def type_share_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute today's count and percentage share of each main event type."""
    return breakdowns.type_share_today(read_events(spark, data_dir), as_of)


def minor_major_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of minor and major changes."""
    return breakdowns.minor_major_share(read_events(spark, data_dir))


def patrol_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patrolled and unpatrolled events per type."""
    return breakdowns.patrol_by_type(read_events(spark, data_dir))


def patrol_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patrolled and unpatrolled events for bots and for humans."""
    return breakdowns.patrol_by_actor(read_events(spark, data_dir))


def patrol_by_actor_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Count today's patrolled and unpatrolled events for bots and for humans."""
    return breakdowns.patrol_by_actor_today(read_events(spark, data_dir), as_of)


def patrol_status_long(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return today's patrol counts in long format for a stacked bar chart."""
    return breakdowns.patrol_status_long(read_events(spark, data_dir), as_of)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event, user, size and patrol metrics over a cube of wiki, type and bot flag."""
    return breakdowns.activity_cube(read_events(spark, data_dir))
