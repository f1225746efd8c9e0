"""Counters and leaderboards under their text keys, the form in which they are kept and exported.

    period     counter key                            leaderboard key
    minute     minute:<epoch minute>:<group>:<name>   top_users:minute:<epoch minute>
    day        <MM-DD-YYYY>:<group>:<name>            <MM-DD-YYYY>:top_users
    all time   all:<group>:<name>                     all:top_users

A metric's name may hold colons. The readers skip keys of any other shape.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    add_seconds,
    to_utc_date,
    truncate_to_minute,
    period_number,
    resolve_clock,
    trailing_time_range,
)
from changeflow.operators.counters import (
    METRIC_KEY,
    aggregate_metric_activity,
    filter_leaderboard_events,
)

# How long a minute's counters and board live after their last write.
MINUTE_TTL_SECONDS = 7200

MINUTE_COUNTER_PREFIX = "minute:"
MINUTE_LEADERBOARD_PREFIX = "top_users:minute:"
ALL_TIME = "all"
LEADERBOARD_NAME = "top_users"

_DAY_FORMAT = "MM-dd-yyyy"
_DAY_PATTERN = r"\d\d-\d\d-(?!0000)\d{4}"
_MINUTE_PATTERN = r"[+-]?\d+"

# The epoch minutes of the first and the last minute that a timestamp can name.
_EPOCH_MINUTE_RANGE = (-1_035_593_280, 4_223_371_679)


def _aggregate_by_period(
    minutes: DataFrame, keys: Sequence[str], ttl_seconds: int
) -> DataFrame:
    """Total each `value`, whose time is `latest`, by epoch `minute`, by `day`, and in all.

    The totals get their text keys only afterwards, when there are far fewer of them.
    """
    minute = period_number("latest", MINUTE_SECONDS)
    day = to_utc_date("latest")
    return (
        minutes.withColumns({"minute": minute, "day": day})
        .groupingSets([("minute", *keys), ("day", *keys), keys], "minute", "day", *keys)
        .agg(F.sum("value").alias("value"), F.max("latest").alias("latest"))
        .withColumn(
            "expires_at",
            F.when(F.col("minute").isNotNull(), add_seconds("latest", ttl_seconds)),
        )
    )


def _format_minute_key(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.col("minute").cast("string"))


def _format_persistent_key() -> Column:
    return F.coalesce(F.date_format("day", _DAY_FORMAT), F.lit(ALL_TIME))


def compute_counter_increments(
    events: DataFrame, time: str, ttl_seconds: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Total what the events add to each minute, day and all-time counter."""
    period = F.coalesce(
        _format_minute_key(MINUTE_COUNTER_PREFIX), _format_persistent_key()
    )
    return _aggregate_by_period(
        aggregate_metric_activity(events, time), METRIC_KEY, ttl_seconds
    ).select(
        F.concat_ws(":", period, *METRIC_KEY).alias("counter_key"),
        F.col("value").alias("counter_value"),
        "expires_at",
    )


def compute_leaderboard_increments(
    events: DataFrame, time: str, ttl_seconds: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Total what the events add to each user's minute, day and all-time scores."""
    minutes = (
        filter_leaderboard_events(events)
        .groupBy(truncate_to_minute(time), "user")
        .agg(F.count("*").alias("value"), F.max(time).alias("latest"))
    )
    lasting_key = F.concat_ws(":", _format_persistent_key(), F.lit(LEADERBOARD_NAME))
    return _aggregate_by_period(minutes, ["user"], ttl_seconds).select(
        F.coalesce(_format_minute_key(MINUTE_LEADERBOARD_PREFIX), lasting_key).alias(
            "board_key"
        ),
        "user",
        F.col("value").alias("score"),
        "expires_at",
    )


def is_expired(as_of: datetime | None) -> Column:
    """Test whether an entry's lifetime is over. A null `expires_at` means never."""
    return F.col("expires_at").isNotNull() & (
        F.col("expires_at") <= resolve_clock(as_of)
    )


def drop_expired_entries(
    listing: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Drop the counters or leaderboard entries whose lifetime is over."""
    return listing.filter(~is_expired(as_of))


def _parse_minute(text: Column) -> Column:
    """Read an epoch minute. One beyond the range of timestamps is moved to that range's edge."""
    first, last = _EPOCH_MINUTE_RANGE
    number = text.try_cast("double")
    held = F.when(number < first, first).when(number > last, last).otherwise(number)
    return F.timestamp_seconds(held.cast("bigint") * MINUTE_SECONDS).alias("minute_ts")


def _parse_day(text: Column) -> Column:
    """Read a day label; null unless it names a real date."""
    iso_date = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 5))
    return iso_date.try_cast("date").alias("day")


def _parse_counter_keys(
    listing: DataFrame, prefix: str, period_pattern: str = ""
) -> DataFrame:
    """Split the keys `<prefix><period>:<group>:<name>`. A null value counts as 0."""
    key = F.col("counter_key")
    has_shape = key.startswith(prefix) & key.rlike(
        rf"\A{prefix}{period_pattern}:[^:]*:"
    )
    parts = F.split(F.substr(key, F.lit(len(prefix) + 1)), ":", 3)
    return listing.filter(has_shape).select(
        *(
            F.get(parts, place).alias(name)
            for place, name in enumerate(("period", *METRIC_KEY))
        ),
        F.coalesce("counter_value", F.lit(0)).alias("value"),
    )


def minute_counters(listing: DataFrame) -> DataFrame:
    """Read the minute counters as `minute_ts`, metric and `value`."""
    counters = _parse_counter_keys(listing, MINUTE_COUNTER_PREFIX, _MINUTE_PATTERN)
    return counters.select(_parse_minute(F.col("period")), *METRIC_KEY, "value")


def day_counters(listing: DataFrame, day: date | None = None) -> DataFrame:
    """Read the counters of every day, or of one, as `day`, metric and `value`."""
    if day is not None:
        label = F.date_format(F.lit(day), _DAY_FORMAT)
        listing = listing.filter(F.col("counter_key").startswith(label))
    return (
        _parse_counter_keys(listing, "", _DAY_PATTERN)
        .select(_parse_day(F.col("period")), *METRIC_KEY, "value")
        .filter(F.col("day").isNotNull())
    )


def parse_all_time_counters(listing: DataFrame) -> DataFrame:
    """Read the all-time counters as metric and `value`."""
    return _parse_counter_keys(listing, ALL_TIME).drop("period")


def parse_counters_by_grain(listing: DataFrame) -> DataFrame:
    """Read all counters as `grain` (minute, day or all), `period_start`, metric and `value`."""
    midnight = F.timestamp_seconds(F.unix_date("day").cast("bigint") * DAY_SECONDS)
    minutes, days, all_time = (
        counters.select(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            *METRIC_KEY,
            "value",
        )
        for grain, counters, start in (
            ("minute", minute_counters(listing), F.col("minute_ts")),
            ("day", day_counters(listing), midnight),
            (ALL_TIME, parse_all_time_counters(listing), F.lit(None).cast("timestamp")),
        )
    )
    return minutes.union(days).union(all_time)


def _select_leaderboard_entries(listing: DataFrame, *period: Column) -> DataFrame:
    return listing.select(*period, "user", F.col("score").alias("events"))


def minute_boards(
    listing: DataFrame, as_of: datetime | None, minutes: int
) -> DataFrame:
    """Read the leaderboards of the last minutes, by key, as `minute_ts`, `user` and `events`."""
    first, end = (
        int(time.timestamp()) // MINUTE_SECONDS
        for time in trailing_time_range(as_of, minutes)
    )
    keys = [f"{MINUTE_LEADERBOARD_PREFIX}{minute}" for minute in range(first, end)]
    minute = _parse_minute(F.substring_index("board_key", ":", -1))
    return _select_leaderboard_entries(
        listing.filter(F.col("board_key").isin(keys)), minute
    )


def day_boards(listing: DataFrame) -> DataFrame:
    """Read the daily leaderboards as `day`, `user` and `events`."""
    key = F.col("board_key")
    boards = listing.filter(
        key.endswith(LEADERBOARD_NAME)
        & key.rlike(rf"\A{_DAY_PATTERN}:{LEADERBOARD_NAME}\z")
    )
    return _select_leaderboard_entries(boards, _parse_day(key)).filter(
        F.col("day").isNotNull()
    )


def parse_all_time_leaderboard(listing: DataFrame) -> DataFrame:
    """Read the all-time leaderboard as `user` and `events`."""
    return _select_leaderboard_entries(
        listing.filter(F.col("board_key") == f"{ALL_TIME}:{LEADERBOARD_NAME}")
    )
