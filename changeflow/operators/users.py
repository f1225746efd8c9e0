"""User activity: profiles, sessionization and retention cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    DAY_SECONDS,
    add_seconds,
    truncate_to_minute,
    period_number,
)
from changeflow.functions.measures import sum_or_zero, sum_columns
from changeflow.operators.filters import filter_named_users

SESSION_GAP_SECONDS = 30 * 60

_PROFILE_SUM_COLUMNS = ("events", "bot_events", "unpatrolled_events", "net_length")


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Profile each named user: event counts, net size change, peak rate, wiki count and main wiki.

    Events are pre-aggregated by wiki and by minute before the maximum of each is taken. This avoids
    skew, since no join or window processes a high-volume user's raw rows.
    """
    named_user_events = filter_named_users(events)
    by_wiki = named_user_events.groupBy("user", "wiki").agg(
        F.count("*").alias("events"),
        F.count_if("bot").alias("bot_events"),
        F.count_if(~F.col("patrolled")).alias("unpatrolled_events"),
        sum_or_zero("length").alias("net_length"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    wiki_sort_key = F.when(
        F.col("wiki").isNotNull(), F.struct(-F.col("events"), "wiki")
    )
    totals = by_wiki.groupBy("user").agg(
        *sum_columns(*_PROFILE_SUM_COLUMNS),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.count("wiki").alias("wikis"),
        F.min(wiki_sort_key)["wiki"].alias("main_wiki"),
    )
    by_minute = named_user_events.groupBy("user", truncate_to_minute("dt")).count()
    peak_rates = by_minute.groupBy("user").agg(F.max("count").alias("peak_per_minute"))
    return totals.join(peak_rates, "user").select(
        "user",
        *_PROFILE_SUM_COLUMNS,
        "first_dt",
        "last_dt",
        "peak_per_minute",
        "wikis",
        "main_wiki",
    )


def merge_sessions(
    sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    keys: Sequence[str] = ("user",),
) -> DataFrame:
    """Merge a user's partial sessions that overlap or are at most `gap_seconds` apart.

    Partial sessions that start in the same `gap_seconds` time bucket always merge, so they are
    pre-aggregated. The window then sorts at most one row per user and bucket, which limits skew.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sum_columns("events", "edits", "net_length"),
    ]
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("session_end").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            *keys, period_number("session_start", gap_seconds).alias("slot")
        )
        .agg(*session_aggs)
        .withColumn(
            "after_gap",
            F.col("session_start") > add_seconds(max_previous_end, gap_seconds),
        )
        .withColumn("session", F.count_if("after_gap").over(slot_window))
        .groupBy(*keys, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def _to_single_event_sessions(events: DataFrame) -> DataFrame:
    return filter_named_users(events).select(
        "user",
        F.col("dt").alias("session_start"),
        F.col("dt").alias("session_end"),
        F.lit(1).alias("events"),
        F.col("type").eqNullSafe("edit").cast("int").alias("edits"),
        F.coalesce("length", F.lit(0)).alias("net_length"),
    )


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each named user's events. Inactivity longer than `gap_seconds` ends a session."""
    return merge_sessions(_to_single_event_sessions(events), gap_seconds)


def merge_daily_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions like `merge_sessions`, but never across midnight UTC."""
    sessions_with_day = sessions.withColumn(
        "day", period_number("session_start", DAY_SECONDS)
    )
    return merge_sessions(sessions_with_day, gap_seconds, ("user", "day")).drop("day")


def daily_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return `user_sessions` split at midnight UTC, so that an event only affects its own day."""
    return merge_daily_sessions(_to_single_event_sessions(events), gap_seconds)


def merge_sessions_across_midnight(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge `daily_sessions` across days. Only sessions within the gap of midnight are shuffled."""
    first_day = period_number(
        add_seconds(F.col("session_start"), -gap_seconds), DAY_SECONDS
    )
    last_day = period_number(
        add_seconds(F.col("session_end"), gap_seconds), DAY_SECONDS
    )
    boundary_sessions = merge_sessions(
        sessions.filter(first_day != last_day), gap_seconds
    )
    return sessions.filter(first_day == last_day).unionByName(boundary_sessions)


def build_retention_cohorts(boards: DataFrame) -> DataFrame:
    """Compute weekly retention for users grouped by first active week (Monday to Sunday).

    `boards` has `day`, `user` and `events`, and may contain duplicate rows. The first window
    processes one row per user and week, and the second one row per cohort.
    """
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    weekly_entries = F.collect_list(
        F.struct("weeks_later", F.struct("active_users", "events"))
    )
    cohorts = (
        boards.repartition("user")
        .distinct()
        .groupBy("user", F.trunc("day", "week").alias("week"))
        .agg(*sum_columns("events"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user")))
        .groupBy("cohort_week", "week", weeks_later)
        .agg(F.count("*").alias("active_users"), *sum_columns("events"))
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(weekly_entries).alias("by_week"),
            F.max("week").alias("week"),
        )
        .withColumn("week", F.max("week").over(Window.partitionBy()))
    )
    cohort_users = F.col("by_week")[0].active_users
    week_metrics = F.try_element_at("by_week", F.col("weeks_later"))
    active_users = F.coalesce(week_metrics.active_users, F.lit(0))
    return cohorts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), weeks_later))
    ).select(
        "cohort_week",
        "weeks_later",
        cohort_users.alias("cohort_users"),
        active_users.alias("active_users"),
        F.coalesce(week_metrics.events, F.lit(0)).alias("events"),
        (active_users / cohort_users).alias("return_rate"),
    )
