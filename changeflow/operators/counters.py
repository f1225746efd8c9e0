"""Aggregate events into per-minute, daily and all-time counters and leaderboards.

All operators accept batch or streaming input, as nested deliveries or flattened events. `time`
names the timestamp column: `received_at` for arrival time or `dt` for event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import to_utc_date, truncate_to_minute
from changeflow.functions.measures import flag_label
from changeflow.operators.filters import filter_named_users

METRIC_KEY = ("metric_group", "metric_name")

# The metric that every event increments.
TOTAL_METRIC = ("events", "total")


def _namespace_column(events: DataFrame) -> str:
    return "namespace_text" if "namespace_text" in events.columns else "namespace"


def metric_input_columns(events: DataFrame) -> list[str]:
    """Return the columns that determine which metrics an event increments."""
    return ["type", _namespace_column(events), "log_type", "bot", "minor", "patrolled"]


def _metric_rules(events: DataFrame) -> list[tuple[str, Column]]:
    """Return (metric group, name expression) pairs. The name is null if a rule does not apply."""
    event_type = F.col("type")
    log_type = F.col("log_type")
    is_edit = event_type == "edit"
    patrol_status = flag_label("patrolled", "patrolled_bot", "unpatrolled_bot")
    return [
        (TOTAL_METRIC[0], F.lit(TOTAL_METRIC[1])),
        ("type", event_type),
        ("namespace", F.col(_namespace_column(events)).cast("string")),
        ("log_type", F.when((event_type == "log") & (log_type != ""), log_type)),
        ("edits", F.when(is_edit, flag_label("bot", "bot", "human"))),
        ("edits", F.when(is_edit, flag_label("minor", "minor", "major"))),
        ("patrolled", F.when(F.col("bot"), patrol_status)),
    ]


def is_total_metric() -> Column:
    """Return a predicate that matches `TOTAL_METRIC` rows."""
    return (F.col("metric_group") == TOTAL_METRIC[0]) & (
        F.col("metric_name") == TOTAL_METRIC[1]
    )


def filter_typed_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null type. Only these are counted."""
    return events.filter(F.col("type").isNotNull())


def explode_metrics(events: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode each event into the two to six metrics it increments, keeping `passthrough_cols`."""
    metrics = [
        F.struct(F.lit(group).alias("metric_group"), name.alias("metric_name"))
        for group, name in _metric_rules(events)
    ]
    exploded = filter_typed_events(events).select(
        *passthrough_cols, F.inline(F.array(*metrics))
    )
    return exploded.filter(F.col("metric_name").isNotNull())


def _count_metrics(events: DataFrame, **period_cols: Column) -> DataFrame:
    """Count every metric per period.

    Batches are pre-aggregated by the metric input columns, so each group is exploded only once.
    Streams cannot chain these two aggregations, so each event is exploded individually.
    """
    counts = events.withColumns(period_cols)
    if events.isStreaming:
        counts = counts.withColumn("value", F.lit(1))
    else:
        counts = counts.groupBy(*period_cols, *metric_input_columns(events)).agg(
            F.count("*").alias("value")
        )
    exploded = explode_metrics(counts, *period_cols, "value")
    return exploded.groupBy(*period_cols, *METRIC_KEY).agg(
        F.sum("value").alias("value")
    )


def counters_by_minute(events: DataFrame, time: str) -> DataFrame:
    """Count every metric per minute."""
    return _count_metrics(events, minute_ts=truncate_to_minute(time))


def totals_by_minute(events: DataFrame, time: str) -> DataFrame:
    """Compute only the `TOTAL_METRIC` rows of `counters_by_minute`, reading far fewer columns."""
    totals = (
        filter_typed_events(events)
        .groupBy(truncate_to_minute(time))
        .agg(F.count("*").alias("value"))
    )
    return totals.withColumns(dict(zip(METRIC_KEY, map(F.lit, TOTAL_METRIC))))


def counters_by_day(events: DataFrame, time: str) -> DataFrame:
    """Count every metric per UTC date."""
    return _count_metrics(events, day=to_utc_date(time))


def counters_all_time(events: DataFrame) -> DataFrame:
    """Count every metric over all time."""
    return _count_metrics(events)


def aggregate_metric_activity(events: DataFrame, time: str) -> DataFrame:
    """Pre-aggregate a batch to a few rows per metric and minute, with `value` and `latest` time."""
    counts = events.groupBy(
        truncate_to_minute(time), *metric_input_columns(events)
    ).agg(F.count("*").alias("value"), F.max(time).alias("latest"))
    return explode_metrics(counts, "value", "latest")


def filter_leaderboard_events(events: DataFrame) -> DataFrame:
    """Keep events eligible for leaderboards: those with a non-null type and a non-empty user."""
    return filter_named_users(filter_typed_events(events))


def user_score_increments(events: DataFrame, time: str) -> DataFrame:
    """Return unaggregated `user_counts_by_minute` rows, one per event, for the caller to sum."""
    return filter_leaderboard_events(events).select(
        truncate_to_minute(time), "user", F.lit(1).alias("events")
    )


def _count_events_by_user(events: DataFrame, *period_cols: Column) -> DataFrame:
    return (
        filter_leaderboard_events(events)
        .groupBy(*period_cols, "user")
        .agg(F.count("*").alias("events"))
    )


def user_counts_by_minute(events: DataFrame, time: str) -> DataFrame:
    """Count leaderboard events per user and minute."""
    return _count_events_by_user(events, truncate_to_minute(time))


def user_counts_by_day(events: DataFrame, time: str) -> DataFrame:
    """Count leaderboard events per user and UTC date."""
    return _count_events_by_user(events, to_utc_date(time))


def user_counts_all_time(events: DataFrame) -> DataFrame:
    """Count leaderboard events per user over all time."""
    return _count_events_by_user(events)


def top_users_all_time(user_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` users of an all-time leaderboard, breaking ties by name descending."""
    return user_counts.orderBy(F.desc("events"), F.desc("user")).limit(limit)
