"""Rankings of the most active wikis, users and pages in the event table."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import day_start, resolve_clock, trailing_time_range
from changeflow.functions.measures import rounded_ratio, sum_or_zero
from changeflow.operators.filters import (
    USER_TYPES,
    filter_actor,
    filter_known_users,
    filter_page_revisions,
    filter_time_range,
    filter_today,
    normalize_user_type,
)
from changeflow.operators.ordering import top_n_per_group, with_count_rank
from changeflow.schemas import PAGE_KEY, require_columns
from changeflow.scratch import Scratch


def _top_n_by_event_count(events: DataFrame, key: str, limit: int) -> DataFrame:
    return (
        require_columns(events, key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("event_count"))
        .orderBy(F.desc("event_count"), key)
        .limit(limit)
    )


def top_wikis_today(
    events: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return today's top wikis by event count, breaking ties by name ascending."""
    return _top_n_by_event_count(filter_today(events, as_of), "wiki", limit)


def top_users_today(
    events: DataFrame,
    as_of: datetime | None = None,
    limit: int = 10,
    user_type: str | None = "all",
) -> DataFrame:
    """Return today's top users (all, bot or human), breaking ties by name ascending."""
    return _top_n_by_event_count(
        filter_actor(filter_today(events, as_of), user_type), "user", limit
    )


def top_users_today_by_type(
    events: DataFrame,
    as_of: datetime | None = None,
    limit: int = 10,
    user_types: Iterable[str | None] = USER_TYPES,
) -> DataFrame:
    """Compute `top_users_today` for multiple user types in a single scan.

    The `bot` flag is evaluated per event, so a user can rank as both a bot and a human.
    """
    count_exprs = {
        "all": F.count("*"),
        "bot": F.count_if("bot"),
        "human": F.count_if(~F.col("bot")),
    }
    selected_types = sorted(
        {normalize_user_type(name) for name in user_types} or {"all"}
    )
    totals = (
        filter_known_users(filter_today(events, as_of))
        .groupBy("user")
        .agg(*(count_exprs[name].alias(name) for name in selected_types))
        .unpivot("user", selected_types, "user_type", "event_count")
        .filter(F.col("event_count") > 0)
    )
    return (
        top_n_per_group(
            totals, ["user_type"], [F.desc("event_count"), F.asc("user")], limit
        )
        .orderBy("user_type", "position")
        .select("user_type", "user", "event_count")
    )


def top_pages_per_wiki(
    events: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return today's most revised pages per wiki, with editor counts and net size change."""
    pages = (
        filter_page_revisions(filter_today(require_columns(events, "user"), as_of))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("revisions"),
            F.count_distinct(F.nullif(F.col("user"), F.lit(""))).alias("editors"),
            sum_or_zero("length").alias("net_length"),
        )
    )
    top_pages = top_n_per_group(
        pages, ["wiki"], [F.desc("revisions"), F.asc("title")], limit
    )
    return top_pages.select(
        "wiki", "position", "title", "revisions", "editors", "net_length"
    )


def trending_pages(
    events: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return each wiki's top pages by last-hour revisions above their prior 24-hour average."""
    hour_start, end = trailing_time_range(as_of, 60)
    is_recent = F.col("dt") >= hour_start
    trend_score = F.col("revisions_1h") * 24 - F.col("revisions_day_before")
    pages = (
        filter_page_revisions(
            filter_time_range(events, hour_start - timedelta(days=1), end)
        )
        .groupBy(*PAGE_KEY)
        .agg(
            F.count_if(is_recent).alias("revisions_1h"),
            F.count_if(~is_recent).alias("revisions_day_before"),
        )
        .filter(trend_score > 0)
    )
    top_pages = top_n_per_group(
        pages, ["wiki"], [trend_score.desc(), F.asc("title")], limit
    )
    return top_pages.select("wiki", "position", *pages.columns[1:])


def wiki_day_over_day(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compare each wiki's event count and rank since midnight with the same period yesterday."""
    as_of = resolve_clock(as_of)
    period_ends = {"today": as_of, "yesterday": as_of - timedelta(days=1)}
    period_filters = {
        name: F.col("dt").between(day_start(end), end)
        for name, end in period_ends.items()
    }
    period_counts = (
        filter_time_range(events, day_start(period_ends["yesterday"]), None)
        .filter(
            F.col("wiki").isNotNull()
            & (period_filters["today"] | period_filters["yesterday"])
        )
        .groupBy("wiki")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in period_filters.items()
            )
        )
        .unpivot("wiki", list(period_filters), "span", "events")
    )
    pivoted_df = (
        with_count_rank(period_counts, ["span"], "events")
        .groupBy("wiki")
        .agg(
            *(
                F.max(F.when(F.col("span") == period, F.col(measure))).alias(
                    f"{measure}_{period}"
                )
                for measure in ("events", "rank")
                for period in period_filters
            )
        )
    )
    events_today = F.col("events_today")
    events_yesterday = F.col("events_yesterday")
    change_pct = rounded_ratio(
        (events_today - events_yesterday) * 100, events_yesterday
    ).alias("change_pct")
    return pivoted_df.select(
        "wiki",
        events_today,
        events_yesterday,
        change_pct,
        "rank_today",
        "rank_yesterday",
    )


def daily_leaderboard_history(boards: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top users along with their position on the previous day.

    `boards` has `day`, `user` and `events` columns and may contain duplicates. Ties are broken by
    name descending. To avoid sorting a full leaderboard, a user's previous position is computed by
    counting the entries ranked at or above theirs. The two small intermediate results are
    materialized so that Spark knows their size and can join them without shuffling `boards`.
    """
    scratch = Scratch(boards.sparkSession, "leaderboard-history")
    rank_order = [F.desc("events"), F.desc("user")]
    top_users = scratch.save(
        top_n_per_group(boards.distinct(), ["day"], rank_order, limit)
    )
    previous_day_df = boards.select(F.date_add("day", 1).alias("day"), "user", "events")
    sort_key = F.struct("events", "user")
    top_user_entries = previous_day_df.join(top_users, ["day", "user"], "left_semi")
    rank_thresholds = scratch.save(
        top_user_entries.groupBy("day").agg(F.collect_set(sort_key).alias("marks"))
    )
    previous_positions = (
        previous_day_df.join(rank_thresholds, "day")
        .select("day", "events", "user", F.explode("marks").alias("mark"))
        .filter((F.col("events") >= F.col("mark.events")) & (sort_key >= F.col("mark")))
        .groupBy("day", "mark")
        .agg(F.count_distinct("user").alias("previous_position"))
        .select("day", "mark.user", "previous_position")
    )
    return top_users.join(previous_positions, ["day", "user"], "left").select(
        "day", "position", "user", F.col("events").alias("score"), "previous_position"
    )
