"""Row filters shared by the reports."""

import math
import operator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    HOUR_SECONDS,
    day_start,
    in_time_range,
    resolve_clock,
    trailing_time_range,
)
from changeflow.schemas import REVISION_TYPES, require_columns

USER_TYPES = ("all", "bot", "human")

# Partition column of the event table: `dt` as whole hours since the Unix epoch.
EPOCH_HOUR = "epoch_hour"


def filter_time_range(
    events: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Keep events with `since <= dt < until`. A bound of None leaves that side unbounded.

    Spark cannot prune partitions from a `dt` predicate, so `EPOCH_HOUR` is also filtered if present.
    """
    for bound, round_fn, compare in (
        (since, math.floor, operator.ge),
        (until, math.ceil, operator.lt),
    ):
        if bound is not None:
            bound = resolve_clock(bound)
            events = events.filter(compare(F.col("dt"), bound))
            if EPOCH_HOUR in events.columns:
                hour = round_fn(bound.timestamp() / HOUR_SECONDS)
                events = events.filter(compare(F.col(EPOCH_HOUR), hour))
    return events


def filter_today(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep all events on the UTC date of `as_of`, including those later than `as_of`."""
    midnight = day_start(as_of)
    return filter_time_range(events, midnight, midnight + timedelta(days=1))


def filter_recent_minutes(
    df: DataFrame, time: str, as_of: datetime | None, minutes: int
) -> DataFrame:
    """Keep rows in the last `minutes` whole minutes, ending with the minute containing `as_of`."""
    return df.filter(in_time_range(time, *trailing_time_range(as_of, minutes)))


def normalize_user_type(user_type: str | None) -> str:
    """Lowercase a user type, defaulting to `all` if it is missing or unknown."""
    normalized = str(user_type).lower()
    return normalized if normalized in USER_TYPES else "all"


def filter_actor(events: DataFrame, user_type: str | None) -> DataFrame:
    """Filter events by user type (bot or human). Only `all` keeps events with a null bot flag."""
    user_type = normalize_user_type(user_type)
    return (
        events
        if user_type == "all"
        else events.filter(F.col("bot") == (user_type == "bot"))
    )


def filter_known_users(events: DataFrame) -> DataFrame:
    """Drop events with a null user. Empty user names are kept."""
    return require_columns(events, "user").filter(F.col("user").isNotNull())


def filter_named_users(events: DataFrame) -> DataFrame:
    """Drop events with a null or empty user."""
    return require_columns(events, "user").filter(F.col("user") != "")


def filter_page_revisions(
    events: DataFrame, types: tuple[str, ...] = REVISION_TYPES
) -> DataFrame:
    """Keep page revision events with a non-null wiki and title."""
    return events.filter(
        F.col("type").isin(*types)
        & F.col("wiki").isNotNull()
        & F.col("title").isNotNull()
    )
