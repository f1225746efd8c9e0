"""Evaluate models on a held-out day and check that it does not leak into training."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from changeflow.functions.clock import day_start
from changeflow.models import anomalies, forecast, likelihood, segments
from changeflow.plans import behavior
from tests.samples import REFERENCE_TIME, generate_edge_case_events
from tests.support import (
    make_event,
    make_events_df,
    collect_records,
    rows,
    fetch_sql_rows,
)

MIDNIGHT = day_start(REFERENCE_TIME)

FLAG_MODELS = [
    (likelihood.bot_likelihood, "bot"),
    (likelihood.patrol_likelihood, "patrolled"),
]


def area_under_curve(scored: list[tuple]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    positives, negatives = (
        np.array([p for _, flag, p in scored if flag is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize(
    ("plan", "floor"),
    [(behavior.bot_likelihood_model, 0.9), (behavior.patrol_likelihood_model, 0.75)],
)
def test_holdout_auc_exceeds_threshold(spark, data_dir, plan, floor):
    assert area_under_curve(rows(plan(spark, data_dir))) > floor


@pytest.mark.parametrize(("model", "flag"), FLAG_MODELS)
def test_scores_edge_case_events_without_label_leakage(spark, request, model, flag):
    events = generate_edge_case_events(400)
    holdout_events = [row for row in events if row["dt"] >= MIDNIGHT]
    holdout_events[0].update(user="never seen before", type="edit")
    eligible_events = [
        row for row in holdout_events if flag == "bot" or row["type"] in ("edit", "new")
    ]
    scored = sorted(rows(model(make_events_df(spark, events), REFERENCE_TIME)))
    assert [row[:2] for row in scored] == sorted(
        (row["id"], row[flag]) for row in eligible_events
    )
    assert all(0 <= probability <= 1 for *_, probability in scored)

    request.getfixturevalue("as_if_large")
    for row in holdout_events:
        row[flag] = not row[flag]
    rescored = sorted(rows(model(make_events_df(spark, events), REFERENCE_TIME)))
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-4
    )


@pytest.mark.parametrize(("model", "flag"), FLAG_MODELS)
@pytest.mark.parametrize(
    ("earlier_flag", "expected"), [(None, 0.5), (False, 0), (True, 1)]
)
def test_scores_with_single_class_or_unlabeled_history(
    spark, model, flag, earlier_flag, expected
):
    revision = make_event(type="edit", user="ann", dt=REFERENCE_TIME)
    earlier = revision | {"dt": REFERENCE_TIME - timedelta(days=1), flag: earlier_flag}
    [(_, _, probability)] = rows(
        model(make_events_df(spark, [earlier, revision]), REFERENCE_TIME)
    )
    assert probability == expected


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, data_dir):
    users = np.array(
        [row[1:] for row in rows(behavior.user_behavior_segments(spark, data_dir))]
    )
    features = np.column_stack(
        [np.log(users[:, 0]), np.log1p(users[:, 1]), users[:, 2:5]]
    )
    features, labels = (features - features.mean(axis=0)) / features.std(axis=0), users[
        :, 5
    ].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.65 * (features**2).sum()


def test_segment_features_for_edge_case_users(spark):
    events = generate_edge_case_events(300)
    actual = rows(segments.user_behavior_segments(make_events_df(spark, events)))
    assert sorted(row[0] for row in actual) == sorted(
        {row["user"] for row in events} - {None, ""}
    )
    for user, *features, segment in actual:
        user_events = [row for row in events if row["user"] == user]
        conditions = [("bot", True), ("minor", True), ("type", "edit")]
        shares = [
            sum(row[name] == value for row in user_events) / len(user_events)
            for name, value in conditions
        ]
        assert features == [
            len(user_events),
            len({row["wiki"] for row in user_events} - {None}),
            *shares,
        ]
        assert segment in range(5)


def test_identical_users_share_a_segment(spark):
    events_df = make_events_df(
        spark, [make_event(user=user) for user in ("ann", "bo", "cy")]
    )
    assert {row[-1] for row in rows(segments.user_behavior_segments(events_df))} == {0}


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    baseline_sql = "SELECT wiki, date_trunc('hour', dt) + to_hours(24) FROM raw_events"
    baseline = Counter(fetch_sql_rows(data_dir, baseline_sql))
    predictions = rows(behavior.wiki_volume_forecast(spark, data_dir))
    model_error = sum(
        (events - predicted) ** 2 for _, _, events, predicted in predictions
    )
    naive_error = sum(
        (events - baseline[wiki, hour]) ** 2 for wiki, hour, events, _ in predictions
    )
    assert model_error < 0.7 * naive_error


def test_forecast_ignores_bursts_outages_and_current_day(spark):
    volumes = dict.fromkeys(range(-48, 0), 10) | {-23: 300, -22: 0, 1: 77}
    events = [
        make_event(wiki="en", dt=MIDNIGHT + timedelta(hours=hour))
        for hour, volume in volumes.items()
        for _ in range(volume)
    ]
    events += [
        make_event(wiki="dormant", dt=MIDNIGHT - timedelta(days=9)),
        make_event(wiki="new"),
        make_event(),
    ]
    result = forecast.wiki_volume_forecast(
        make_events_df(spark, events), REFERENCE_TIME + timedelta(hours=3)
    )
    assert [(wiki, hour.hour, *rest) for wiki, hour, *rest in sorted(rows(result))] == [
        *(("dormant", hour, 0, 0) for hour in range(3)),
        *(
            ("en", hour, volumes.get(hour, 0), pytest.approx(10, rel=0.1))
            for hour in range(3)
        ),
    ]


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(8)

    def make_hourly_events(user: str, hour: int, count: int, **fields) -> list[dict]:
        defaults = {
            "user": user,
            "dt": MIDNIGHT + timedelta(hours=hour),
            "type": "edit",
        }
        return [
            make_event(**defaults | {"length": rng.randrange(20, 90)} | fields)
            for _ in range(count)
        ]

    events = [
        row
        for user in ("steady", "runaway", "blanker", "uploader", "", None)
        for hour in range(30)
        for row in make_hourly_events(user, hour, rng.randrange(6, 12))
    ]
    events += make_hourly_events("runaway", 30, 400) + make_hourly_events("", 30, 400)
    events += make_hourly_events("blanker", 31, 9, length=-5000)
    events += make_hourly_events("uploader", 32, 9, type="log", length=None)
    flagged = collect_records(
        anomalies.unusual_user_activity(make_events_df(spark, events))
    )
    assert sorted(
        (row["user"], row["hour_ts"].hour, row["reason"]) for row in flagged
    ) == [
        ("blanker", 7, "size"),
        ("runaway", 6, "pace"),
        ("uploader", 8, "type_mix"),
    ]


def generate_user_activity(
    rng: random.Random, user: str, hours: range, hourly_rate: int, **fields
) -> list[dict]:
    """Generate about `hourly_rate` events per hour, mostly small edits that add text."""
    return [
        make_event(
            user=user,
            dt=MIDNIGHT + timedelta(hours=hour),
            type=rng.choice(["edit"] * 8 + ["new", "log"]),
            length=round(rng.choice([1, 1, 1, -1]) * rng.lognormvariate(3.5, 1.2)),
        )
        | fields
        for hour in hours
        for _ in range(sum(rng.random() < 0.25 for _ in range(4 * hourly_rate)))
    ]


def get_flagged_hours(spark, events: list[dict], **options) -> set[tuple]:
    flagged = rows(
        anomalies.unusual_user_activity(make_events_df(spark, events), **options)
    )
    return {
        (user, (hour - MIDNIGHT) // timedelta(hours=1)) for user, hour, *_ in flagged
    }


def test_flags_anomalies_of_any_duration_with_few_false_positives(spark):
    rng = random.Random(9)
    events = []
    injected = {("blanker", 30)}
    for user in ("1", "12", "40", "blanker", *(f"steady {n}" for n in range(100))):
        events += generate_user_activity(
            rng, user, range(30), rng.choice([2, 5, 9]) if "steady" in user else 9
        )
    for duration in (1, 12, 40):
        events += generate_user_activity(
            rng, str(duration), range(30, 30 + duration), 400
        )
        injected |= {(str(duration), hour) for hour in range(30, 30 + duration)}
    blanking_edits = generate_user_activity(
        rng, "blanker", range(30, 31), 99, type="edit", length=-500_000
    )[:4]
    flagged = get_flagged_hours(spark, events + blanking_edits)
    assert injected <= flagged
    assert len(flagged - injected) <= 0.002 * 104 * 30


def test_scores_every_hour_and_adapts_to_level_shift(spark):
    rng = random.Random(10)
    events = generate_user_activity(rng, "ann", range(10), 2) + generate_user_activity(
        rng, "ann", range(10, 40), 300
    )
    events += [
        row
        for n in range(40)
        for row in generate_user_activity(rng, f"steady {n}", range(20), 2)
    ]
    scored = rows(anomalies.score_user_hours(make_events_df(spark, events)))
    assert {row[:2] for row in scored} == {(row["user"], row["dt"]) for row in events}
    flagged = {
        hour
        for user, hour in get_flagged_hours(spark, events, relearn_hours=5)
        if user == "ann"
    }
    assert set(range(10, 16)) <= flagged <= set(range(10, 20))


def test_forecast_learns_hourly_pattern_from_short_history(spark):
    volumes = {hour: 10 + 5 * (hour + 24) for hour in range(-24, -12)}
    events = [
        make_event(wiki="en", dt=MIDNIGHT + timedelta(hours=hour))
        for hour, volume in volumes.items()
        for _ in range(volume)
    ]
    result = forecast.wiki_volume_forecast(
        make_events_df(spark, events), REFERENCE_TIME + timedelta(hours=12)
    )
    expected = pytest.approx([*volumes.values()], rel=0.25, abs=5)
    assert [row[3] for row in sorted(rows(result))] == expected
