"""Detect inconsistencies between counters and leaderboards caused by partial updates.

See `listings` for the key formats. Periods are treated as labels and not validated as real times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.measures import sum_or_zero
from changeflow.operators.listings import ALL_TIME, LEADERBOARD_NAME

_DAY_PATTERN = r"\d\d-\d\d-\d{4}"
_COUNTER_KEY_PATTERN = rf"(?s)\A({ALL_TIME}|minute:\d+|{_DAY_PATTERN}):([^:]*:.*)\z"
_LEADERBOARD_KEY_PATTERN = rf"\A(?:({ALL_TIME}|{_DAY_PATTERN}):{LEADERBOARD_NAME}|{LEADERBOARD_NAME}:(minute:\d+))\z"

# Synthetic metric names. They contain no colon, so they cannot collide with real metrics.
_SCORES, _DAY_TOTALS = "scores", "day totals"

_TOTAL_METRIC = "events:total"


def find_malformed_keys(counters: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Return the `store` and `entry_key` of each malformed key, which the audit skips."""
    malformed_counters = counters.filter(
        ~F.col("counter_key").rlike(_COUNTER_KEY_PATTERN)
    )
    malformed_leaderboards = leaderboards.filter(
        ~F.col("board_key").rlike(_LEADERBOARD_KEY_PATTERN)
    )
    return (
        malformed_counters.select(F.lit("counters"), "counter_key")
        .union(malformed_leaderboards.select(F.lit("leaderboards"), "board_key"))
        .toDF("store", "entry_key")
        .distinct()
    )


def _to_period_metrics(counters: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Normalize both inputs to `period, metric, value`, also emitting daily totals under all time."""
    period, metric = (
        F.regexp_extract("counter_key", _COUNTER_KEY_PATTERN, index) for index in (1, 2)
    )
    parsed_key = F.struct(period.alias("period"), metric.alias("metric"))
    rollup_key = F.struct(
        F.lit(ALL_TIME).alias("period"), F.lit(_DAY_TOTALS).alias("metric")
    )
    is_day_total = F.col("counter_key").rlike(rf"\A{_DAY_PATTERN}:{_TOTAL_METRIC}\z")
    metric_keys = F.when(is_day_total, F.array(parsed_key, rollup_key)).otherwise(
        F.array(parsed_key)
    )
    counter_metrics = (
        counters.filter(F.col("counter_key").rlike(_COUNTER_KEY_PATTERN))
        .select("counter_key", F.col("counter_value").alias("value"))
        .distinct()
        .select(F.inline(metric_keys), "value")
    )
    leaderboard_metrics = (
        leaderboards.select("board_key", "user", "score")
        .distinct()
        .groupBy("board_key")
        .agg(F.sum("score").alias("value"))
        .filter(F.col("board_key").rlike(_LEADERBOARD_KEY_PATTERN))
        .select(
            F.regexp_replace("board_key", _LEADERBOARD_KEY_PATTERN, "$1$2"),
            F.lit(_SCORES),
            "value",
        )
    )
    return counter_metrics.union(leaderboard_metrics)


def audit_counters(counters: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Reconcile each period's totals against their breakdowns, returning `total` and the gaps.

    Every event has a type and a day, so `type_gap` and `day_gap` must be 0. The other dimensions
    are optional, so their gaps only need to be non-negative. The inputs may contain duplicate rows.
    """
    metric = F.col("metric")

    def sum_metrics(*names: str) -> Column:
        return sum_or_zero(F.when(metric.isin(*names), F.col("value")))

    def sum_metric_group(name: str) -> Column:
        return sum_or_zero(F.when(metric.startswith(f"{name}:"), F.col("value")))

    total = sum_metrics(_TOTAL_METRIC)
    edits = sum_metrics("type:edit")
    gaps = {
        "type_gap": total - sum_metric_group("type"),
        "namespace_gap": total - sum_metric_group("namespace"),
        "user_gap": total - sum_metrics(_SCORES),
        "log_gap": sum_metrics("type:log") - sum_metric_group("log_type"),
        "actor_gap": edits - sum_metrics("edits:bot", "edits:human"),
        "minor_gap": edits - sum_metrics("edits:minor", "edits:major"),
        "day_gap": F.when(
            F.col("period") == ALL_TIME, total - sum_metrics(_DAY_TOTALS)
        ).otherwise(0),
    }
    is_consistent = (
        (F.col("type_gap") == 0) & (F.col("day_gap") == 0) & (F.least(*gaps) >= 0)
    )
    return (
        _to_period_metrics(counters, leaderboards)
        .groupBy("period")
        .agg(
            total.alias("total"),
            *(gap.alias(name) for name, gap in gaps.items()),
            F.bool_or(metric != _DAY_TOTALS).alias("is_listed"),
        )
        .filter("is_listed")
        .select("period", "total", *gaps, is_consistent.alias("consistent"))
    )
