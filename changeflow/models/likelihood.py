"""Logistic regression models that train on earlier days and score events from the `as_of` day on.

Events with identical features are aggregated first, so models are fitted on weighted groups rather
than individual rows. A scored event's label is passed through to the output and is never a feature.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    HOUR_SECONDS,
    to_utc_date,
    day_start,
    period_number,
)
from changeflow.functions.measures import sum_columns
from changeflow.operators.filters import filter_known_users
from changeflow.operators.skew import skew_join_summary
from changeflow.schemas import MAIN_TYPES, REVISION_TYPES, require_columns
from changeflow.scratch import Scratch

# Smoothing prior: at this many revisions, a user's history has the same weight as the global rate.
_PRIOR_REVISIONS = 5

# Matches the names of unregistered users: a guest name, an IPv4 address or an IPv6 address.
_UNREGISTERED_USER_PATTERN = (
    r"\A(~|\d+\.\d+\.\d+\.\d+\z|\p{XDigit}{0,4}:[\p{XDigit}:]*:\p{XDigit}{0,4}\z)"
)


def _to_feature(value: Column) -> Column:
    """Cast a numeric or boolean column to a double feature, replacing nulls with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def _log_size() -> Column:
    return F.log1p(F.abs(F.col("length").cast("double")))


def _label_counts(label: Column) -> list[Column]:
    return [F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")]


def _build_weighted_examples(groups: DataFrame) -> DataFrame:
    """Unpivot each group into one row per observed `label`, with its count as `weight`."""
    label_and_weight = F.expr(
        "stack(2, 1D, positives, 0D, negatives) AS (label, weight)"
    )
    return groups.select("*", label_and_weight).filter(F.col("weight") > 0)


def _fit_logistic_regression(
    examples: DataFrame, features: list[Column]
) -> list[float]:
    """Return the intercept and one coefficient per feature, or all zeros if `examples` is empty."""
    if examples.isEmpty():
        return [0.0] * (1 + len(features))
    vector = array_to_vector(F.array(*map(_to_feature, features))).alias("features")
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, weightCol="weight"
    )
    model = estimator.fit(examples.select("label", "weight", vector))
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _predict_probability(coefficients: list[float], features: list[Column]) -> Column:
    intercept, *weights = coefficients
    terms = (
        weight * _to_feature(feature)
        for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def _extract_features(
    events: DataFrame, label_col: str, feature_exprs: dict[str, Column]
) -> DataFrame:
    feature_cols = (
        _to_feature(value).alias(name) for name, value in feature_exprs.items()
    )
    return require_columns(events, "user").select(
        "id", "dt", "user", label_col, *feature_cols
    )


def bot_likelihood(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Estimate the probability that each recent event is from a bot, to find unflagged automation.

    Features describe the user's activity that day: volume, active hours and average event features.
    User names and the user's own earlier bot flags are excluded, since they would only make a bot
    that was never flagged look human. An event with no user is scored as a single-event user.
    """
    feature_exprs = {
        "is_minor": F.col("minor"),
        "is_patrolled": F.col("patrolled"),
        "is_unpatrolled": ~F.col("patrolled"),
        "size": _log_size(),
        "shrinks": F.col("length") < 0,
        **{f"is_{name}": F.col("type") == name for name in MAIN_TYPES},
    }
    keys = ["user", "day"]
    is_historical = F.col("dt") < day_start(as_of)
    event_features = _extract_features(events, "bot", feature_exprs).withColumn(
        "day", to_utc_date("dt")
    )
    hour_bit = F.pow(
        F.lit(2), F.pmod(period_number("dt", HOUR_SECONDS), F.lit(24))
    ).cast("int")
    user_days = filter_known_users(event_features).groupBy(*keys)
    daily_stats = user_days.agg(
        F.count("*").alias("events"),
        F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
        *(F.avg(name).alias(f"usually_{name}") for name in feature_exprs),
        *_label_counts(F.when(is_historical, F.col("bot"))),
    )
    daily_stats = Scratch(events.sparkSession, "bot-likelihood").save(daily_stats)

    activity_features = [F.log("events"), F.log("active_hours")]
    mean_features = [F.col(f"usually_{name}") for name in feature_exprs]
    coefficients = _fit_logistic_regression(
        _build_weighted_examples(daily_stats), [*activity_features, *mean_features]
    )

    imputed_means = [
        F.coalesce(mean, fallback)
        for mean, fallback in zip(mean_features, feature_exprs)
    ]
    probability = _predict_probability(
        coefficients, [*activity_features, *imputed_means]
    ).alias("bot_probability")
    recent_stats = daily_stats.filter(F.col("day") >= day_start(as_of).date())
    recent = skew_join_summary(
        event_features.filter(~is_historical), recent_stats, keys, "events", "id"
    )
    return recent.select("id", "bot", probability)


def patrol_likelihood(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Estimate each recent revision's patrol probability, to rank the least trusted first.

    Features describe the revision and its author's history on earlier days. The wiki is not a
    feature, so wikis without patrol flags can also be scored. Each training revision is excluded
    from its own author's history (leave-one-out) to avoid target leakage.
    """
    feature_exprs = {
        "is_bot": F.col("bot"),
        "is_minor": F.col("minor"),
        "is_new": F.col("type") == "new",
        "is_article": F.col("namespace") == 0,
        "shrinks": F.col("length") < 0,
        "size_class": F.floor(_log_size() / 3),
    }
    scratch = Scratch(events.sparkSession, "patrol-likelihood")
    is_historical = F.col("dt") < day_start(as_of)
    revisions = _extract_features(
        events.filter(F.col("type").isin(*REVISION_TYPES)), "patrolled", feature_exprs
    )
    groups = scratch.save(
        revisions.groupBy("user", *feature_exprs).agg(
            F.count("*").alias("revisions"),
            F.count_if(is_historical).alias("experience"),
            *_label_counts(F.when(is_historical, F.col("patrolled"))),
        )
    )
    user_stats = scratch.save(
        groups.groupBy("user").agg(
            *sum_columns("revisions", "experience"),
            F.sum("positives").alias("passed"),
            F.sum("negatives").alias("waiting"),
        )
    )
    n_patrolled, n_unpatrolled = (
        count or 0
        for count in user_stats.agg(*sum_columns("passed", "waiting")).first()
    )
    global_rate = (n_patrolled + 1) / (n_patrolled + n_unpatrolled + 2)

    def build_features(
        held_out_patrolled: Column | int, held_out_revisions: int
    ) -> list[Column]:
        user_patrolled = F.col("passed") - held_out_patrolled
        user_unpatrolled = F.col("waiting") - (held_out_revisions - held_out_patrolled)
        return [
            F.log(user_patrolled + _PRIOR_REVISIONS * global_rate)
            - F.log(user_unpatrolled + _PRIOR_REVISIONS * (1 - global_rate)),
            F.log1p(F.col("experience") - held_out_revisions),
            F.col("user").rlike(_UNREGISTERED_USER_PATTERN),
            *map(F.col, feature_exprs),
        ]

    examples = _build_weighted_examples(groups.drop("revisions", "experience")).join(
        user_stats, "user", "left"
    )
    coefficients = _fit_logistic_regression(examples, build_features(F.col("label"), 1))
    probability = _predict_probability(coefficients, build_features(0, 0)).alias(
        "patrol_probability"
    )
    recent = skew_join_summary(
        revisions.filter(~is_historical), user_stats, ["user"], "revisions", "id"
    )
    return recent.select("id", "patrolled", probability)
