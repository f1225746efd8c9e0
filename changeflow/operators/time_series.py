"""Per-minute and hourly time series over the event table, by event time."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    MINUTE_SECONDS,
    day_start,
    truncate_to_hour,
    in_time_range,
    truncate_to_minute,
    minute_start,
    resolve_clock,
)
from changeflow.functions.measures import (
    actor_counts,
    rounded_mean,
    sum_or_zero,
    type_counts,
)
from changeflow.operators.filters import (
    filter_known_users,
    filter_time_range,
    filter_today,
)
from changeflow.schemas import require_columns

# Chart window lengths available in the dashboard.
CHART_HOURS = (1, 2, 4, 6, 8)


def get_chart_time_range(
    as_of: datetime, window_hours: float
) -> tuple[datetime, datetime]:
    """Return the start of a chart's first minute and the end of its last minute."""
    if window_hours < 0:
        raise ValueError("window_hours must not be negative")
    start = minute_start(as_of - timedelta(hours=window_hours))
    return start, minute_start(as_of) + timedelta(minutes=1)


def build_minute_spine(
    spark: SparkSession, as_of: datetime | None = None, window_hours: float = 1
) -> DataFrame:
    """Return one row per minute of the window. Both ends are inclusive, so one hour has 61 rows."""
    start, end = get_chart_time_range(resolve_clock(as_of), window_hours)
    epoch_seconds = spark.range(
        int(start.timestamp()), int(end.timestamp()), MINUTE_SECONDS, 1
    )
    return epoch_seconds.select(F.timestamp_seconds("id").alias("minute_ts"))


def _fill_gaps(counts: DataFrame, as_of: datetime, window_hours: float) -> DataFrame:
    """Zero-fill missing minutes. `counts` must have at most one row per minute of the chart."""
    spine = build_minute_spine(counts.sparkSession, as_of, window_hours)
    return (
        spine.join(F.broadcast(counts), "minute_ts", "left")
        .fillna(0)
        .orderBy("minute_ts")
    )


def events_per_minute_filled(
    events: DataFrame, as_of: datetime | None = None, window_hours: float = 1
) -> DataFrame:
    """Count events per minute of the window, zero-filled. Boundary minutes are counted in full."""
    as_of = resolve_clock(as_of)
    counts = (
        filter_time_range(events, *get_chart_time_range(as_of, window_hours))
        .groupBy(truncate_to_minute("dt"))
        .agg(F.count("*").alias("events"))
    )
    return _fill_gaps(counts, as_of, window_hours)


def type_mix_per_minute_filled(
    events: DataFrame, as_of: datetime | None = None, window_hours: float = 1
) -> DataFrame:
    """Count events of each main type per minute of the window, zero-filled.

    The cutoff is exactly `window_hours` before `as_of`, so the first minute is partial.
    """
    as_of = resolve_clock(as_of)
    _, end = get_chart_time_range(as_of, window_hours)
    counts = (
        filter_time_range(events, as_of - timedelta(hours=window_hours), end)
        .groupBy(truncate_to_minute("dt"))
        .agg(*type_counts())
    )
    return _fill_gaps(counts, as_of, window_hours)


def type_mix_per_minute(events: DataFrame) -> DataFrame:
    """Count events of each main type for every minute that has an event of any type."""
    return (
        events.groupBy(truncate_to_minute("dt"))
        .agg(*type_counts())
        .orderBy("minute_ts")
    )


def type_events_per_minute(
    events: DataFrame, event_type: str = "categorize"
) -> DataFrame:
    """Count events of `event_type` per minute, omitting minutes with none."""
    return (
        events.filter(F.col("type") == event_type)
        .groupBy(truncate_to_minute("dt"))
        .agg(F.count("*").alias("event_count"))
    )


def user_events_per_minute_today(
    events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count today's events per minute and user, ordered by minute and count, both descending."""
    return (
        filter_known_users(filter_today(events, as_of))
        .groupBy(truncate_to_minute("dt"), "user")
        .agg(F.count("*").alias("event_count"))
        .orderBy(F.desc("minute_ts"), F.desc("event_count"), "user")
    )


def distinct_users_per_minute(events: DataFrame) -> DataFrame:
    """Count exact distinct users per minute, newest first. An empty username counts as a user."""
    return (
        require_columns(events, "user")
        .groupBy(truncate_to_minute("dt"))
        .agg(F.count_distinct("user").alias("user_count"))
        .orderBy(F.desc("minute_ts"))
    )


def bot_human_per_minute(events: DataFrame) -> DataFrame:
    """Count bot and human events per minute, newest first."""
    return (
        events.groupBy(truncate_to_minute("dt"))
        .agg(*actor_counts())
        .orderBy(F.desc("minute_ts"))
    )


def avg_size_per_minute(events: DataFrame) -> DataFrame:
    """Average the signed size change per minute, omitting minutes with no non-null `length`."""
    return (
        events.filter(F.col("length").isNotNull())
        .groupBy(truncate_to_minute("dt"))
        .agg(rounded_mean("length").alias("avg_length"))
        .orderBy("minute_ts")
    )


def wiki_volume_per_hour(events: DataFrame) -> DataFrame:
    """Aggregate event count and net size change per wiki and active hour, including null wikis."""
    return events.groupBy(truncate_to_hour("dt"), "wiki").agg(
        F.count("*").alias("events"), sum_or_zero("length").alias("net_length")
    )


def summarize_dashboard_ranges_by_hour(
    events: DataFrame,
    as_of: datetime | None = None,
    chart_hours: Iterable[int] = CHART_HOURS,
) -> DataFrame:
    """Aggregate today and each chart window by hour, in a single scan of their combined range."""
    as_of = resolve_clock(as_of)
    ranges = {"today": (day_start(as_of), day_start(as_of) + timedelta(days=1))}
    ranges |= {f"{hours}h": get_chart_time_range(as_of, hours) for hours in chart_hours}
    starts, ends = zip(*ranges.values())
    range_names = F.array(
        *(F.when(in_time_range("dt", *bounds), name) for name, bounds in ranges.items())
    )
    return (
        filter_time_range(require_columns(events, "user"), min(starts), max(ends))
        .withColumn("range_name", F.explode(range_names))
        .filter(F.col("range_name").isNotNull())
        .groupBy("range_name", truncate_to_hour("dt"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user").alias("user_count"),
            sum_or_zero("length").alias("net_length"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
