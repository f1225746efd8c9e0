"""Ingest a single stream of feed lines into the event table, counters and leaderboards."""

import logging
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import truncate_to_minute
from changeflow.functions.measures import sum_or_zero, sum_columns
from changeflow.jobs.loading import validate_lines, judging, build_ingest_changes
from changeflow.operators.counters import is_total_metric, metric_input_columns
from changeflow.operators.decoding import (
    Status,
    accepted,
    countable,
    decode_lines,
    is_accepted,
)
from changeflow.operators.dedup import count_by_status
from changeflow.operators.listings import MINUTE_TTL_SECONDS, minute_counters
from changeflow.operators.reports import build_ingest_summary
from changeflow.scratch import cached
from changeflow.sources.lines import with_arrival_order
from changeflow.stores import counter_store, event_table
from changeflow.stores.layouts import SumAggregator, Table
from changeflow.stores.store import TableChange, Store
from changeflow.streaming.runner import UNTIL_DRAINED, CommitFn, RunLimits, run_stream

log = logging.getLogger(__name__)

LIVE_RUN_LIMITS = RunLimits(seconds=360)

_INGEST_STREAM_NAME = "ingest"


def _merge_feed_stats(rows: DataFrame) -> DataFrame:
    """Merge stats by status: take the max of cumulative `lines` and sum per-batch `new_ids`."""
    return rows.groupBy("status").agg(
        F.max("lines").alias("lines"), *sum_columns("new_ids")
    )


INGEST_STATS = Table(
    "ingest_stats", "status string, lines bigint", fold=SumAggregator("lines")
)
_FEED_STATS = Table(
    "feed_stats", f"{INGEST_STATS.schema}, new_ids bigint", fold=_merge_feed_stats
)


@dataclass(frozen=True)
class IngestOptions:
    """Output and retention settings for the ingest job.

    By default, counters and leaderboards reflect raw feed traffic: every delivery is counted by
    arrival time, including duplicates and those that cannot be stored. Set `count_rejected=False`
    and `count_by="dt"` to make them consistent with the event table instead.
    """

    events: bool = True
    counters: bool = True
    leaderboards: bool = True
    retention_hours: float | None = event_table.RETENTION_HOURS
    expire_minutes: bool = True
    ttl_seconds: int = MINUTE_TTL_SECONDS
    count_rejected: bool = True
    count_by: str = "received_at"

    def __post_init__(self):
        if self.count_by not in ("received_at", "dt"):
            raise ValueError("count_by must be received_at or dt")
        if self.count_by == "dt" and self.count_rejected:
            raise ValueError(
                "rejected deliveries may have no event time to be counted by"
            )
        if not self.events and not self.count_rejected:
            raise ValueError(
                "repeated deliveries can only be told apart with the event table"
            )


def _prepare_counter_changes(
    deliveries: DataFrame, options: IngestOptions
) -> Iterator[TableChange]:
    if options.counters:
        yield counter_store.build_counter_upsert(
            deliveries, options.count_by, options.ttl_seconds
        )
    if options.leaderboards:
        yield counter_store.build_leaderboard_upsert(
            deliveries, options.count_by, options.ttl_seconds
        )


def _commit_counts_only(
    deliveries: DataFrame, options: IngestOptions, commit: CommitFn
) -> None:
    """Commit a batch's counts without storing its events. Cache only to avoid decoding twice."""
    projected = deliveries.select(
        options.count_by, "user", *metric_input_columns(deliveries)
    )
    with (
        cached(projected)
        if options.counters and options.leaderboards
        else nullcontext()
    ):
        commit(*_prepare_counter_changes(projected, options))


def _log_totals(read_stats: Callable[[], DataFrame]) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("data lines so far: %s", dict(sorted(read_stats().collect())))


def ingest_feed(
    store: Store,
    lines: DataFrame,
    options: IngestOptions = IngestOptions(),
    limits: RunLimits = LIVE_RUN_LIMITS,
    *,
    started_at: datetime | None = None,
    ended_at: datetime | None = None,
) -> None:
    """Prune the event table, ingest a stream of feed lines, then expire old minute buckets.

    If pruning fails, the run aborts before reading any input. Each batch updates all stores
    atomically. Late events are never dropped, and invalid lines are quarantined. `started_at` and
    `ended_at` default to the current time; pass them explicitly when replaying.
    """

    def process_batch(raw_lines: DataFrame, commit: CommitFn) -> None:
        raw_lines = with_arrival_order(raw_lines)
        if not options.events:
            _commit_counts_only(countable(validate_lines(raw_lines)), options, commit)
            return
        with judging(store, validate_lines(raw_lines), "arrival") as batch:
            deliveries = (
                countable(batch.checked)
                if options.count_rejected
                else accepted(batch.judged)
            )
            stats = TableChange(INGEST_STATS, count_by_status(batch.judged))
            commit(
                *build_ingest_changes(raw_lines, batch),
                stats,
                *_prepare_counter_changes(deliveries, options),
            )
        _log_totals(lambda: store.read(INGEST_STATS))

    if options.events:
        event_table.create_event_table(store)
        if options.retention_hours is not None:
            event_table.prune_events(store, options.retention_hours, started_at)
    run_stream(store, _INGEST_STREAM_NAME, lines, process_batch, limits)
    if options.expire_minutes:
        counter_store.expire_entries(store, ended_at)


def run_ingest(
    store: Store,
    lines: DataFrame,
    options: IngestOptions = IngestOptions(),
    limits: RunLimits = LIVE_RUN_LIMITS,
    *,
    started_at: datetime | None = None,
    ended_at: datetime | None = None,
) -> DataFrame:
    """Run `ingest_feed` and return a summary report built from the stored tables."""
    ingest_feed(store, lines, options, limits, started_at=started_at, ended_at=ended_at)
    return build_ingest_summary(
        event_table.stored_events(store),
        counter_store.read_stored_counters(store),
        counter_store.read_stored_leaderboards(store),
        ended_at,
    )


def reconcile_minute_counts(store: Store) -> DataFrame:
    """Compare per-minute delivery counts (`counted`) with event table row counts (`stored`)."""
    totals = minute_counters(counter_store.read_stored_counters(store)).filter(
        is_total_metric()
    )
    events = event_table.stored_events(store).select(
        truncate_to_minute("dt"), F.lit(1).alias("stored")
    )
    return (
        totals.unionByName(events, allowMissingColumns=True)
        .groupBy("minute_ts")
        .agg(sum_or_zero("value").alias("counted"), F.count("stored").alias("stored"))
    )


def reset_ingest_state(store: Store) -> None:
    """Clear the ingest stream's progress and line counts. Keep the quarantine for inspection."""
    other_streams = {
        name: progress
        for name, progress in store.streams.items()
        if name != _INGEST_STREAM_NAME
    }
    store.commit(store.overwrite(INGEST_STATS, None), streams=other_streams)


def feed_stats(store: Store) -> DataFrame:
    """Return the number of data `lines` per `status` recorded by `monitor_feed`."""
    first_seen = F.struct("status", F.col("new_ids").alias("lines"))
    status = F.when(is_accepted(), Status.DUPLICATE).otherwise(F.col("status"))
    remaining = F.struct(
        status.alias("status"), (F.col("lines") - F.col("new_ids")).alias("lines")
    )
    counts = store.read(_FEED_STATS).select(F.inline(F.array(first_seen, remaining)))
    return counts.filter(F.col("lines") > 0)


def monitor_feed(
    store: Store, lines: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Count a stream's data lines by status, keeping only ids in state rather than full events.

    The ids are keys in Spark's state store, with no watermark, so each batch looks up only its own
    ids. Running counts are stored and logged after every batch, and the final counts are returned.
    """

    def process_batch(updated_groups: DataFrame, commit: CommitFn) -> None:
        has_id = F.col("id").isNotNull()
        stats = updated_groups.groupBy("status").agg(
            F.max("lines").alias("lines"),
            F.count_if(has_id & F.col("is_new")).alias("new_ids"),
        )
        commit(TableChange(_FEED_STATS, stats))
        _log_totals(lambda: feed_stats(store))

    # Count every line under a null id (the status total), and accepted lines under their id too.
    null_id = F.lit(None).cast("string")
    ids = F.when(is_accepted(), F.array(null_id, "id")).otherwise(F.array(null_id))
    totals = (
        decode_lines(lines)
        .select(
            "status", F.explode(ids).alias("id"), F.current_timestamp().alias("batch")
        )
        .groupBy("status", "id")
        .agg(
            F.count("*").alias("lines"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )
    run_stream(store, _FEED_STATS.name, totals, process_batch, limits)
    return feed_stats(store)
