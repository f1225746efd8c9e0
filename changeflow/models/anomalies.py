"""Detect hours in which a user deviates from their own baseline, such as a runaway bot.

Each user's active hours are processed chronologically and scored against a baseline built from the
earlier ones. Flagged hours are excluded from the baseline so that a sustained anomaly cannot mask
itself. Events are aggregated by hour first, so even the busiest user has only one row per hour.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.functions.clock import truncate_to_hour
from changeflow.functions.measures import sum_or_zero, type_counts
from changeflow.operators.filters import filter_named_users
from changeflow.schemas import MAIN_TYPES
from changeflow.scratch import Scratch

# Z-score threshold. Set high because each hour is tested three times and most have few events.
ANOMALY_THRESHOLD = 4

# After this many consecutive flagged hours, assume the behavior changed and update the baseline.
RELEARN_HOURS = 72

# A user's first hours are added to the baseline regardless of score, since any of them could be
# the outlier.
_WARMUP_HOURS = 3

# Weight of the global variance as a prior for each user's variance, in hours and in events.
_PRIOR_HOURS = 3
_PRIOR_EVENTS = 10

# Variance floor, so that a perfectly regular user is not flagged for every small change.
_MIN_VARIANCE = 0.05

# The sampling variance of the log of a count near n is approximately this value divided by n.
_SAMPLING_VARIANCE = 0.5

_TYPE_COUNT_COLUMNS = [f"{name}_count" for name in (*MAIN_TYPES, "other")]
_PACE_MOMENTS = ["hours", "pace", "pace_squares"]
_SIZE_MOMENTS = ["sized", "size_sum", "size_squares"]
_BASELINE_COLUMNS = ["events", *_PACE_MOMENTS, *_SIZE_MOMENTS, *_TYPE_COUNT_COLUMNS]

_SCORED_HOUR_TYPE = (
    "struct<hour_ts: timestamp, events: bigint, usual_events: double, "
    "pace_score: double, size_score: double, mix_score: double>"
)


def _aggregate_user_hours(events: DataFrame) -> DataFrame:
    """Aggregate events by user and hour. Pace is the log event count; size is a signed log."""
    log_size = F.signum("length") * F.log1p(F.abs(F.col("length").cast("double")))
    log_count = F.log(F.count("*"))
    return (
        filter_named_users(events)
        .groupBy("user", truncate_to_hour("dt"))
        .agg(
            F.count("*").alias("events"),
            F.lit(1).alias("hours"),
            log_count.alias("pace"),
            (log_count**2).alias("pace_squares"),
            F.count(log_size).alias("sized"),
            sum_or_zero(log_size).alias("size_sum"),
            sum_or_zero(log_size**2).alias("size_squares"),
            *type_counts(),
            (F.count("*") - F.count_if(F.col("type").isin(*MAIN_TYPES))).alias(
                "other_count"
            ),
        )
    )


def _mean_z_score(
    hour: Column,
    baseline: Column,
    global_totals: Row,
    moments: list[str],
    prior_weight: int,
    min_variance: Column,
) -> Column:
    """Return the z-score of the hour's mean against the baseline mean, or 0 if there is no data."""
    count, total, sum_squares = (baseline[name] for name in moments)
    _, global_mean, global_mean_square = (
        global_totals[n] / max(global_totals[moments[0]], 1) for n in moments
    )
    baseline_mean = F.try_divide(total, count)
    squared_deviations = (
        sum_squares
        - total * baseline_mean
        + prior_weight * (global_mean_square - global_mean**2)
    )
    variance = F.greatest(squared_deviations / (count - 1 + prior_weight), min_variance)
    hour_count = hour[moments[0]]
    hour_total = hour[moments[1]]
    std_error = F.sqrt(variance * F.try_divide(hour_count + count, hour_count * count))
    return F.coalesce(
        (F.try_divide(hour_total, hour_count) - baseline_mean) / std_error, F.lit(0.0)
    )


def _type_mix_z_score(hour: Column, baseline: Column) -> Column:
    """Compare the hour's event types with the baseline using a G-test, converted to a z-score."""
    g_statistic = F.lit(0.0)
    for name in _TYPE_COUNT_COLUMNS:
        pooled_share = (hour[name] + baseline[name]) / (hour.events + baseline.events)
        for sample in (hour, baseline):
            term = sample[name] * F.log(
                F.try_divide(sample[name], sample.events * pooled_share)
            )
            g_statistic += 2 * F.coalesce(term, F.lit(0.0))
    # The Wilson-Hilferty cube root transform makes a chi-squared variable approximately normal.
    dof = len(_TYPE_COUNT_COLUMNS) - 1
    variance = 2 / (9 * dof)
    return (F.cbrt(g_statistic / dof) - 1 + variance) / variance**0.5


def _score_hour(hour: Column, baseline: Column, global_totals: Row) -> Column:
    usual_events = F.exp(F.try_divide(baseline.pace, baseline.hours))
    min_pace_variance = _MIN_VARIANCE + _SAMPLING_VARIANCE / usual_events
    return F.struct(
        hour.hour_ts,
        hour.events,
        usual_events,
        _mean_z_score(
            hour,
            baseline,
            global_totals,
            _PACE_MOMENTS,
            _PRIOR_HOURS,
            min_pace_variance,
        ),
        _mean_z_score(
            hour,
            baseline,
            global_totals,
            _SIZE_MOMENTS,
            _PRIOR_EVENTS,
            F.lit(_MIN_VARIANCE),
        ),
        _type_mix_z_score(hour, baseline),
    ).cast(_SCORED_HOUR_TYPE)


def _max_score(scored: Column | DataFrame) -> Column:
    return F.greatest(scored.pace_score, F.abs(scored.size_score), scored.mix_score)


def score_user_hours(
    events: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    relearn_hours: int = RELEARN_HOURS,
) -> DataFrame:
    """Compute z-scores for each user's active hours against a baseline of their earlier hours.

    `pace_score` is high when the event count exceeds `usual_events`, `size_score` has the sign of
    the shift in size changes, and `mix_score` is high when the distribution of event types differs.
    A user's first hour has no baseline, so none of its scores exceeds 0.
    """
    user_hours = Scratch(events.sparkSession, "unusual-activity").save(
        _aggregate_user_hours(events)
    )
    global_totals = user_hours.agg(
        *(sum_or_zero(name).alias(name) for name in _BASELINE_COLUMNS)
    ).first()

    def build_state(
        totals: list[Column], streak: Column, scored_hours: Column
    ) -> Column:
        baseline = F.struct(
            *(total.alias(name) for name, total in zip(_BASELINE_COLUMNS, totals))
        )
        return F.struct(
            baseline.alias("habits"),
            streak.alias("streak"),
            scored_hours.alias("scored"),
        )

    def process_hour(acc: Column, hour: Column) -> Column:
        def update_state(scored: Column) -> Column:
            is_flagged = _max_score(scored) >= threshold
            force_update = (acc.habits.hours < _WARMUP_HOURS) | (
                acc.streak >= relearn_hours
            )
            weight = (~is_flagged | force_update).cast("int")
            return build_state(
                [acc.habits[name] + weight * hour[name] for name in _BASELINE_COLUMNS],
                F.when(is_flagged, acc.streak + 1).otherwise(0),
                F.concat(acc.scored, F.array(scored)),
            )

        return bind_once(_score_hour(hour, acc.habits, global_totals), update_state)

    initial_state = build_state(
        [F.lit(0.0)] * len(_BASELINE_COLUMNS),
        F.lit(0),
        F.array().cast(f"array<{_SCORED_HOUR_TYPE}>"),
    )
    return (
        user_hours.groupBy("user")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_ts", *_BASELINE_COLUMNS))).alias(
                "in_order"
            )
        )
        .select(
            "user",
            F.inline(F.aggregate("in_order", initial_state, process_hour).scored),
        )
    )


def unusual_user_activity(
    events: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    relearn_hours: int = RELEARN_HOURS,
) -> DataFrame:
    """Return `score_user_hours` rows whose maximum `score` reaches `threshold`, with a `reason`."""
    scored = score_user_hours(events, threshold, relearn_hours)
    score = _max_score(scored)
    reason = F.when(score == scored.pace_score, "pace").when(
        score == scored.mix_score, "type_mix"
    )
    with_reason = scored.withColumns(
        {"score": score, "reason": reason.otherwise("size")}
    )
    return with_reason.filter(F.col("score") >= threshold)
