"""Forecast each wiki's hourly volume as level * global seasonality * per-wiki seasonality.

A few days of hourly counts for one wiki are too noisy to fit directly, and bursts and outages do
not recur. The daily seasonality and trend are therefore fitted on the whole feed first. Each wiki
then adjusts that seasonality towards its own time zone, to the extent that its traffic supports
it. Hours with a feed outage or a burst on the wiki are excluded.
"""

import math
from collections.abc import Callable
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR_SECONDS, day_start, resolve_clock
from changeflow.scratch import Scratch

_HOURS_PER_DAY = 24
_RADIANS_PER_HOUR = 2 * math.pi / _HOURS_PER_DAY

# Number of Fourier harmonics in the global daily seasonality.
_HARMONICS = 2

# L2 penalty on the seasonal and trend coefficients, roughly equivalent to this many hours of data.
_RIDGE_PENALTY = 0.5

# An hour below this fraction of the median hourly volume is treated as an outage.
_OUTAGE_SHARE = 0.2

# An hour above this multiple of its expected volume, plus a noise margin, is treated as a burst.
_BURST_FACTOR = 2

# The fraction of recent daily growth that is extrapolated, and the cap on the fitted growth.
_TREND_DAMPING = 0.5
_MAX_DAILY_GROWTH = 1.5

# Per-wiki seasonality is smoothed with a kernel bandwidth of about this many hours, and shrunk
# towards the global seasonality with a prior worth this many events.
_SMOOTHING_HOURS = 2
_PRIOR_EVENTS = 20


def _fit_relative_volumes(
    totals: dict[int, int], hours: range
) -> tuple[list[int], list[float]]:
    """Fit the daily seasonality and trend to the hourly totals across all wikis.

    Hours are offsets from midnight, so historical hours are negative. Returns the hours without
    an outage, and the expected volume for each of `hours` up to a common scale factor.
    """
    outage_threshold = _OUTAGE_SHARE * np.median(list(totals.values()) or [0])
    uptime_hours = sorted(
        hour for hour, events in totals.items() if events > outage_threshold
    )

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        angles = np.outer(offsets, np.arange(1, _HARMONICS + 1)) * _RADIANS_PER_HOUR
        return np.column_stack(
            [
                offsets / _HOURS_PER_DAY,
                np.ones(len(offsets)),
                np.sin(angles),
                np.cos(angles),
            ]
        )

    def fit_ridge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Fit ridge regression with an unpenalized intercept, so sparse data gives a flat curve."""
        penalty = np.diag([_RIDGE_PENALTY, 0, *[_RIDGE_PENALTY] * (2 * _HARMONICS)])
        return np.linalg.lstsq(x.T @ x + penalty, x.T @ y, rcond=None)[0]

    features = build_design_matrix(np.array(uptime_hours))
    log_totals = np.log([totals[hour] for hour in uptime_hours])
    inlier_mask = log_totals - features @ fit_ridge(features, log_totals) < np.log(
        _BURST_FACTOR
    )
    weights = fit_ridge(features[inlier_mask], log_totals[inlier_mask])
    max_slope = np.log(_MAX_DAILY_GROWTH)
    weights[0] = _TREND_DAMPING * np.clip(weights[0], -max_slope, max_slope)
    return uptime_hours, np.exp(build_design_matrix(np.array(hours)) @ weights).tolist()


def _event_count_at(hour: Column) -> Column:
    return F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))


def _sum_over_hours(hours: Column | str, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(hours, F.lit(0.0), lambda acc, hour: acc + term(hour))


def _with_forecast(wikis: DataFrame, totals: dict[int, int], hours: range) -> DataFrame:
    """Explode each wiki into one row per `hour` of today, with a `forecast` based on `by_hour`."""
    uptime_hours, volumes = _fit_relative_volumes(totals, hours)
    uptime_array = F.lit(uptime_hours).cast("array<int>")
    volume_array = F.lit(volumes)

    def relative_volume(hour: Column) -> Column:
        return F.get(volume_array, hour - hours.start)

    def estimate_level(fit_hours: Column | str) -> Column:
        return F.coalesce(
            F.try_divide(
                _sum_over_hours(fit_hours, _event_count_at),
                _sum_over_hours(fit_hours, relative_volume),
            ),
            F.lit(0),
        )

    def is_inlier(hour: Column) -> Column:
        baseline = F.col("rough_level") * relative_volume(hour)
        return (
            _event_count_at(hour) <= _BURST_FACTOR * baseline + 3 * F.sqrt(baseline) + 1
        )

    def kernel_weight(hour: Column) -> Column:
        angle = (F.col("hour") - hour) * _RADIANS_PER_HOUR
        return F.exp((F.cos(angle) - 1) / (_SMOOTHING_HOURS * _RADIANS_PER_HOUR) ** 2)

    observed = _sum_over_hours(
        "calm_hours", lambda hour: kernel_weight(hour) * _event_count_at(hour)
    )
    expected = F.col("level") * _sum_over_hours(
        "calm_hours", lambda hour: kernel_weight(hour) * relative_volume(hour)
    )
    wiki_seasonality = (observed + _PRIOR_EVENTS) / (expected + _PRIOR_EVENTS)
    return (
        wikis.withColumn("rough_level", estimate_level(uptime_array))
        .withColumn("calm_hours", F.filter(uptime_array, is_inlier))
        .withColumn("level", estimate_level("calm_hours"))
        .withColumn(
            "hour", F.explode(F.lit(list(range(hours.stop))).cast("array<int>"))
        )
        .withColumn(
            "forecast",
            F.col("level") * relative_volume(F.col("hour")) * wiki_seasonality,
        )
    )


def wiki_volume_forecast(
    events: DataFrame, as_of: datetime | None = None, history_days: int = 2
) -> DataFrame:
    """Return each wiki's actual `events` and midnight `forecast` for today's completed hours.

    Every wiki seen before today is included. The model is fitted on the last `history_days` days.
    Older events are grouped into a single bucket, which bounds the number of counts per wiki.
    """
    as_of = resolve_clock(as_of)
    midnight = int(day_start(as_of).timestamp())
    hours = range(-history_days * _HOURS_PER_DAY, as_of.hour)
    hour = F.floor((F.unix_seconds("dt") - midnight) / HOUR_SECONDS)
    counts = Scratch(events.sparkSession, "volume-forecast").save(
        events.filter(F.col("wiki").isNotNull())
        .filter(F.col("dt") < day_start(as_of) + timedelta(hours=as_of.hour))
        .groupBy(
            "wiki", F.greatest(hour, F.lit(hours.start - 1)).cast("int").alias("hour")
        )
        .agg(F.count("*").alias("events"))
    )
    history = (
        counts.filter(F.col("hour").between(hours.start, -1))
        .groupBy("hour")
        .sum("events")
    )
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "events")))
    wikis = (
        counts.groupBy("wiki")
        .agg(by_hour.alias("by_hour"), F.min("hour").alias("first_hour"))
        .filter(F.col("first_hour") < 0)
    )
    hour_start = F.timestamp_seconds(
        F.col("hour").cast("bigint") * HOUR_SECONDS + midnight
    )
    return _with_forecast(wikis, dict(history.collect()), hours).select(
        "wiki",
        hour_start.alias("hour_ts"),
        _event_count_at(F.col("hour")).alias("events"),
        "forecast",
    )
