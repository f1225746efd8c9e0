"""Approximate aggregations that shuffle fixed-size sketches (kilobytes) instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import to_utc_date, truncate_to_minute
from changeflow.functions.measures import LONG_WINDOW_MINUTES, SHORT_WINDOW_MINUTES
from changeflow.operators.counters import filter_leaderboard_events
from changeflow.operators.filters import filter_named_users
from changeflow.operators.ordering import with_rolling_aggregates
from changeflow.schemas import require_columns

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

SIZE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _build_hll_sketch(name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), _HLL_LG_CONFIG_K
    )


def approx_distinct_users_and_pages(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct users and page titles per wiki and day."""
    return (
        require_columns(events, "user")
        .groupBy(to_utc_date("dt"), "wiki")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(_build_hll_sketch("user")).alias("approx_users"),
            F.hll_sketch_estimate(_build_hll_sketch("title")).alias("approx_pages"),
        )
    )


def approx_rolling_distinct_users(events: DataFrame, time: str) -> DataFrame:
    """Estimate distinct users over the trailing 5 and 60 minutes for each active minute.

    One sketch is built per minute, and each window is the union of its per-minute sketches.
    """
    window_sizes = {
        "approx_users_5m": SHORT_WINDOW_MINUTES,
        "approx_users_1h": LONG_WINDOW_MINUTES,
    }
    minute_sketches = (
        filter_leaderboard_events(events)
        .groupBy(truncate_to_minute(time))
        .agg(_build_hll_sketch("user").alias("users"))
    )
    aggregates = {
        name: (F.hll_union_agg("users"), size) for name, size in window_sizes.items()
    }
    return with_rolling_aggregates(minute_sketches, [], aggregates).select(
        "minute_ts", *(F.hll_sketch_estimate(name).alias(name) for name in window_sizes)
    )


def approx_size_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the quantiles of the signed size change per wiki and bot flag."""
    quantiles = F.percentile_approx(
        "length", list(SIZE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(F.col("length").isNotNull())
        .groupBy("wiki", "bot")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def approx_heavy_users(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find heavy hitters: users with at least `min_share` of a wiki's events.

    Runs in one pass without building a full leaderboard. The frequent-items sketch is sized to
    keep the count error below a tenth of `min_share`. Filtering at 75% of `min_share` therefore
    yields no false negatives and excludes every user below half of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    frequent_users = F.call_function(
        "approx_top_k", F.col("user"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        filter_named_users(events)
        .filter(F.col("wiki").isNotNull())
        .groupBy("wiki")
        .agg(frequent_users.alias("frequent"), F.count("*").alias("wiki_events"))
        .select(
            "wiki", F.inline("frequent").alias("user", "approx_events"), "wiki_events"
        )
        .filter(F.col("approx_events") >= F.col("wiki_events") * min_share * 0.75)
    )
