"""Windowed aggregations kept in Spark's state store and evicted once the watermark passes.

The other streaming jobs update their tables for arbitrarily late data. These functions instead
return streams that work with any sink: update mode emits a window whenever it changes, and append
mode emits it once, when it is final. The trade-off is that rows later than `lateness_seconds` are
dropped, so they are best suited to arrival time, which is rarely out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import MINUTE_SECONDS, add_seconds
from changeflow.functions.measures import SHORT_WINDOW_MINUTES, sum_columns
from changeflow.operators import counters
from changeflow.operators.counters import METRIC_KEY
from changeflow.operators.listings import MINUTE_TTL_SECONDS
from changeflow.streaming.counters import ARRIVAL_TIME_COLUMN


def _with_minute_window(df: DataFrame, time: str, lateness_seconds: int) -> DataFrame:
    watermarked = df.withWatermark(time, f"{lateness_seconds} seconds")
    return watermarked.withColumn("minute", F.window(time, "1 minute")).drop(time)


def _count_per_minute(
    df: DataFrame, keys: tuple[str, ...], count_col: str
) -> DataFrame:
    return df.groupBy("minute", *keys).agg(F.count("*").alias(count_col))


def _explode_sliding_windows(
    minute_counts: DataFrame, window_minutes: int
) -> DataFrame:
    """Emit each finalized minute once per sliding window (`span`) that contains it."""
    sliding_window = F.window("minute", f"{window_minutes} minutes", "1 minute")
    return minute_counts.withColumn("span", sliding_window).drop("minute")


def _label_windows(df: DataFrame, window_col: str) -> DataFrame:
    """Replace the window column with `minute_ts`, the start of the window's last minute."""
    last_minute = add_seconds(f"{window_col}.end", -MINUTE_SECONDS).alias("minute_ts")
    return df.select(last_minute, *df.drop(window_col).columns)


def _count_metrics_per_minute(
    deliveries: DataFrame, time: str, lateness_seconds: int
) -> DataFrame:
    metrics = _with_minute_window(
        counters.explode_metrics(deliveries, time), time, lateness_seconds
    )
    return _count_per_minute(metrics, METRIC_KEY, "value")


def minute_counters(
    deliveries: DataFrame,
    time: str = ARRIVAL_TIME_COLUMN,
    lateness_seconds: int = MINUTE_TTL_SECONDS,
) -> DataFrame:
    """Count each metric per minute."""
    return _label_windows(
        _count_metrics_per_minute(deliveries, time, lateness_seconds), "minute"
    )


def minute_boards(
    deliveries: DataFrame,
    time: str = ARRIVAL_TIME_COLUMN,
    lateness_seconds: int = MINUTE_TTL_SECONDS,
) -> DataFrame:
    """Count deliveries per user per minute."""
    windowed = _with_minute_window(
        counters.filter_leaderboard_events(deliveries), time, lateness_seconds
    )
    return _label_windows(_count_per_minute(windowed, ("user",), "events"), "minute")


def distinct_users(
    events: DataFrame,
    time: str = ARRIVAL_TIME_COLUMN,
    lateness_seconds: int = MINUTE_SECONDS,
) -> DataFrame:
    """Count exact distinct users per minute, in append mode, without storing sets in state."""
    user_counts = _count_per_minute(
        _with_minute_window(events, time, lateness_seconds), ("user",), "events"
    )
    return _label_windows(
        user_counts.groupBy("minute").agg(F.count("user").alias("user_count")), "minute"
    )


def sliding_counters(
    deliveries: DataFrame,
    window_minutes: int = SHORT_WINDOW_MINUTES,
    time: str = ARRIVAL_TIME_COLUMN,
    lateness_seconds: int = MINUTE_SECONDS,
) -> DataFrame:
    """Sum each metric over the sliding window ending with each minute, in append mode."""
    windowed = _explode_sliding_windows(
        _count_metrics_per_minute(deliveries, time, lateness_seconds), window_minutes
    )
    return _label_windows(
        windowed.groupBy("span", *METRIC_KEY).agg(*sum_columns("value")), "span"
    )
