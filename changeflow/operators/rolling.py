"""Rolling sums, rolling leaderboards and burst scores, computed from minute buckets.

A w-minute window covers w whole minutes, up to and including the minute of `as_of` or `minute_ts`.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    MINUTE_SECONDS,
    truncate_to_minute,
    period_number,
    trailing_time_range,
)
from changeflow.functions.measures import (
    DEFAULT_WINDOWS,
    LONG_WINDOW_MINUTES,
    SHORT_WINDOW_MINUTES,
    spike_ratio,
    sum_or_zero,
    sum_columns,
)
from changeflow.operators.counters import METRIC_KEY, is_total_metric
from changeflow.operators.ordering import (
    explode_sliding_windows,
    top_n_per_group,
    with_rolling_aggregates,
)

# Burst thresholds: minimum five-minute event count and minimum spike score.
BURST_MIN_EVENTS = 5
BURST_MIN_SCORE = 3


def normalize_window_sizes(window_sizes: Iterable[int]) -> list[int]:
    """Deduplicate, sort and validate window sizes given in minutes."""
    sizes = sorted(set(window_sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("give at least one window size, each of one minute or more")
    return sizes


def _expand_by_window(
    buckets: DataFrame,
    as_of: datetime | None,
    window_sizes: Iterable[int],
    open_ended: bool = False,
) -> DataFrame:
    """Explode each bucket into one row per window containing it, identified by `window_minutes`."""
    sizes = normalize_window_sizes(window_sizes)
    start, end = trailing_time_range(as_of, sizes[-1])
    recent_buckets = buckets.filter(F.col("minute_ts") >= start)
    if not open_ended:
        recent_buckets = recent_buckets.filter(F.col("minute_ts") < end)
    age_seconds = int(end.timestamp()) - F.unix_seconds("minute_ts")
    return recent_buckets.withColumn("window_minutes", F.explode(F.lit(sizes))).filter(
        age_seconds / MINUTE_SECONDS <= F.col("window_minutes")
    )


def rolling_counters(
    buckets: DataFrame,
    as_of: datetime | None = None,
    window_sizes: Iterable[int] = DEFAULT_WINDOWS,
    *,
    open_ended: bool = False,
) -> DataFrame:
    """Sum minute counters over each window in one pass. Missing metrics are not zero-filled.

    `open_ended` also includes minutes after `as_of`, to tolerate writers whose clock is ahead.
    """
    return (
        _expand_by_window(buckets, as_of, window_sizes, open_ended)
        .groupBy("window_minutes", *METRIC_KEY)
        .agg(*sum_columns("value"))
    )


def rolling_top_users(
    user_buckets: DataFrame,
    as_of: datetime | None = None,
    window_sizes: Iterable[int] = DEFAULT_WINDOWS,
    limit: int = 10,
) -> DataFrame:
    """Return the top users by event count for each window.

    Full per-minute leaderboards are summed before `limit` is applied, so the result is exact.
    """
    totals = (
        _expand_by_window(user_buckets, as_of, window_sizes)
        .groupBy("window_minutes", "user")
        .agg(*sum_columns("events"))
    )
    return (
        top_n_per_group(
            totals, ["window_minutes"], [F.desc("events"), F.asc("user")], limit
        )
        .orderBy("window_minutes", "position")
        .drop("position")
    )


def spike_score(
    buckets: DataFrame, as_of: datetime | None = None, *, open_ended: bool = False
) -> DataFrame:
    """Compute the current spike score (0 to 12) from minute counters, as a single row."""
    totals = _expand_by_window(
        buckets.filter(is_total_metric()), as_of, DEFAULT_WINDOWS, open_ended
    )
    short_window_sum, long_window_sum = (
        sum_or_zero(F.when(F.col("window_minutes") == size, F.col("value")))
        for size in DEFAULT_WINDOWS
    )
    return with_spike_score(
        totals.agg(
            short_window_sum.alias("events_5m"), long_window_sum.alias("events_1h")
        )
    )


def with_spike_score(totals: DataFrame) -> DataFrame:
    """Add a `spike_score` column computed from `events_5m` and `events_1h`."""
    return totals.withColumn(
        "spike_score", spike_ratio(F.col("events_5m"), F.col("events_1h"))
    )


def sliding_counters(
    buckets: DataFrame, window_sizes: Iterable[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Sum minute counters over every non-empty sliding window, even if its last minute is empty."""
    exploded_df = buckets.withColumn(
        "window_minutes", F.explode(F.lit(normalize_window_sizes(window_sizes)))
    )
    return (
        explode_sliding_windows(exploded_df, F.col("window_minutes"))
        .groupBy("window_minutes", "minute_ts", *METRIC_KEY)
        .agg(*sum_columns("value"))
    )


def sliding_top_users(
    user_buckets: DataFrame, window_minutes: int = SHORT_WINDOW_MINUTES, limit: int = 10
) -> DataFrame:
    """Return the top users of every non-empty sliding window, breaking ties by name ascending.

    Buckets are repartitioned by user first to avoid shuffling the exploded rows.
    """
    totals = (
        explode_sliding_windows(user_buckets.repartition("user"), window_minutes)
        .groupBy("minute_ts", "user")
        .agg(*sum_columns("events"))
    )
    top_users = top_n_per_group(
        totals, ["minute_ts"], [F.desc("events"), F.asc("user")], limit
    )
    return top_users.select("minute_ts", "position", "user", "events")


def wiki_counts_by_minute(events: DataFrame, time: str) -> DataFrame:
    """Count events per wiki and minute, excluding null wikis."""
    return (
        events.filter(F.col("wiki").isNotNull())
        .groupBy("wiki", truncate_to_minute(time))
        .agg(F.count("*").alias("events"))
    )


def wiki_spike_scores(wiki_buckets: DataFrame) -> DataFrame:
    """Compute the spike score of each wiki's minute buckets against their trailing hour."""
    aggregates = {
        "events_5m": (F.sum("events"), SHORT_WINDOW_MINUTES),
        "events_1h": (F.sum("events"), LONG_WINDOW_MINUTES),
    }
    return with_spike_score(
        with_rolling_aggregates(wiki_buckets, ["wiki"], aggregates).drop("events")
    )


def is_burst(
    min_events: int = BURST_MIN_EVENTS, min_score: float = BURST_MIN_SCORE
) -> Column:
    """Return a predicate matching scored minutes that meet the burst thresholds.

    `min_events` prevents a single event on a low-traffic wiki from counting as a burst.
    """
    return (F.col("events_5m") >= min_events) & (F.col("spike_score") >= min_score)


def wiki_burst_minutes(
    wiki_buckets: DataFrame,
    min_events: int = BURST_MIN_EVENTS,
    min_score: float = BURST_MIN_SCORE,
) -> DataFrame:
    """Return the minutes in which each wiki meets the burst thresholds.

    A minute with no events can still qualify, so the four minutes after each active minute are
    also scored.
    """
    current_minute_events = F.when(F.col("minutes_ago") == 0, F.col("events"))
    candidates = (
        explode_sliding_windows(wiki_buckets, SHORT_WINDOW_MINUTES)
        .groupBy("wiki", "minute_ts")
        .agg(sum_or_zero(current_minute_events).alias("events"))
    )
    return wiki_spike_scores(candidates).filter(is_burst(min_events, min_score))


def wiki_burst_episodes(
    events: DataFrame,
    min_events: int = BURST_MIN_EVENTS,
    min_score: float = BURST_MIN_SCORE,
) -> DataFrame:
    """Group each wiki's consecutive burst minutes into episodes (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy("wiki").orderBy("minute_ts"))
    return (
        wiki_burst_minutes(wiki_counts_by_minute(events, "dt"), min_events, min_score)
        .withColumn("episode", period_number("minute_ts", MINUTE_SECONDS) - row_number)
        .groupBy("wiki", "episode")
        .agg(
            F.min("minute_ts").alias("first_minute"),
            F.max("minute_ts").alias("last_minute"),
            F.max("events_5m").alias("peak_events_5m"),
            F.max("spike_score").alias("peak_score"),
        )
        .drop("episode")
    )
