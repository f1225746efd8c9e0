"""Publish sliding window aggregates for each minute of arrival time from a stream of deliveries.

A window is published as soon as it contains a delivery and is updated as more arrive, no matter
how late. Each job returns its output table.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from changeflow.functions.measures import (
    DEFAULT_WINDOWS,
    LONG_WINDOW_MINUTES,
    SHORT_WINDOW_MINUTES,
)
from changeflow.operators import counters, rolling
from changeflow.scratch import cached
from changeflow.stores.layouts import SumAggregator, Table
from changeflow.stores.store import TableChange, Store
from changeflow.streaming.counters import (
    ARRIVAL_TIME_COLUMN,
    HOURLY_PARTITIONING,
    METRIC_SCHEMA,
    USER_SCHEMA,
    select_leaderboard_inputs,
    select_metric_inputs,
)
from changeflow.streaming.runner import (
    UNTIL_DRAINED,
    CommitFn,
    RunLimits,
    run_incremental_aggregation,
    run_stream,
)

_minute_table = partial(Table, partition=HOURLY_PARTITIONING, sort_by=("minute_ts",))

SLIDING_COUNTERS = _minute_table(
    "sliding_counters",
    f"window_minutes int, minute_ts timestamp, {METRIC_SCHEMA}",
    fold=SumAggregator("value"),
)
SLIDING_TOP_USERS = _minute_table(
    "sliding_top_users", f"minute_ts timestamp, position int, {USER_SCHEMA}"
)
WIKI_SPIKE_SCORES = _minute_table(
    "wiki_spike_scores",
    "wiki string, minute_ts timestamp, events_5m bigint, events_1h bigint, spike_score double",
)
_USER_BUCKETS = _minute_table(
    "sliding_top_users_buckets",
    f"minute_ts timestamp, {USER_SCHEMA}",
    fold=SumAggregator("events"),
)
_WIKI_BUCKETS = _minute_table(
    "wiki_spike_buckets",
    "wiki string, minute_ts timestamp, events bigint",
    fold=SumAggregator("events"),
)
BURST_ALERTS = replace(WIKI_SPIKE_SCORES, name="burst_alerts")
_ALERT_BUCKETS = replace(_WIKI_BUCKETS, name="burst_alerts_buckets")


def publish_sliding_counters(
    store: Store,
    deliveries: DataFrame,
    limits: RunLimits = UNTIL_DRAINED,
    windows: Iterable[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Maintain rolling sums per metric by adding each batch's minute counts to their windows."""
    window_sizes = rolling.normalize_window_sizes(windows)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return rolling.sliding_counters(
            counters.counters_by_minute(batch_df, ARRIVAL_TIME_COLUMN), window_sizes
        )

    return run_incremental_aggregation(
        store,
        SLIDING_COUNTERS,
        select_metric_inputs(deliveries),
        aggregate_batch,
        limits,
    )


def _prepare_window_refresh(
    store: Store,
    bucket_upsert: TableChange,
    output_table: Table,
    window_minutes: int,
    compute_windows: Callable[[DataFrame], DataFrame],
) -> list[TableChange]:
    """Build changes that upsert minute buckets and recompute only the affected hourly partitions."""
    hour_offsets = range(math.ceil((window_minutes - 1) / 60) + 1)
    affected_hours = {
        hour + offset
        for hour in bucket_upsert.table.partitions_of(bucket_upsert.rows)
        for offset in hour_offsets
    }
    stored_buckets = store.read(
        bucket_upsert.table,
        {hour - offset for hour in affected_hours for offset in hour_offsets},
    )
    recomputed = compute_windows(
        bucket_upsert.table.fold(stored_buckets.union(bucket_upsert.rows))
    ).filter(HOURLY_PARTITIONING().isin(affected_hours))
    return [bucket_upsert, store.overwrite(output_table, recomputed, affected_hours)]


def publish_top_users(
    store: Store,
    deliveries: DataFrame,
    limits: RunLimits = UNTIL_DRAINED,
    window_minutes: int = SHORT_WINDOW_MINUTES,
    limit: int = 10,
) -> DataFrame:
    """Maintain the top users for the sliding window ending with each minute."""
    rank_users = partial(
        rolling.sliding_top_users, window_minutes=window_minutes, limit=limit
    )

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with cached(
            counters.user_counts_by_minute(batch_df, ARRIVAL_TIME_COLUMN)
        ) as counts:
            bucket_upsert = TableChange(_USER_BUCKETS, counts)
            commit(
                *_prepare_window_refresh(
                    store, bucket_upsert, SLIDING_TOP_USERS, window_minutes, rank_users
                )
            )

    run_stream(
        store,
        SLIDING_TOP_USERS.name,
        select_leaderboard_inputs(deliveries),
        process_batch,
        limits,
    )
    return store.read(SLIDING_TOP_USERS)


def _run_wiki_scoring_stream(
    store: Store,
    deliveries: DataFrame,
    limits: RunLimits,
    bucket_table: Table,
    output_table: Table,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with cached(
            rolling.wiki_counts_by_minute(batch_df, ARRIVAL_TIME_COLUMN)
        ) as counts:
            bucket_upsert = TableChange(bucket_table, counts)
            commit(
                *_prepare_window_refresh(
                    store, bucket_upsert, output_table, LONG_WINDOW_MINUTES, score_fn
                )
            )

    stream = counters.filter_typed_events(deliveries).select(
        ARRIVAL_TIME_COLUMN, "wiki"
    )
    run_stream(store, output_table.name, stream, process_batch, limits)
    return store.read(output_table)


def publish_wiki_spike_scores(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain each wiki's spike score for every minute in which it was active."""
    score_fn = rolling.wiki_spike_scores
    return _run_wiki_scoring_stream(
        store, deliveries, limits, _WIKI_BUCKETS, WIKI_SPIKE_SCORES, score_fn
    )


def publish_burst_alerts(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain one alert per wiki for each minute with a burst of activity.

    An alert is written by the batch that crosses the burst threshold. Late or future-dated
    deliveries update only the minutes whose windows contain them.
    """
    detect_bursts = rolling.wiki_burst_minutes
    return _run_wiki_scoring_stream(
        store, deliveries, limits, _ALERT_BUCKETS, BURST_ALERTS, detect_bursts
    )
