"""Plans for parsing the feed, running ingestion and maintaining the stores."""

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs import loading, maintenance, snapshots
from changeflow.operators import decoding, dedup, feed_health, time_series
from changeflow.plans import (
    CAPTURED_UNTIL,
    EXPORTED_AT,
    create_store,
    replay_table,
    replay_table_in_order,
    create_stateful_session,
)
from changeflow.schemas import PASSTHROUGH_FIELDS, EVENT_FIELDS
from changeflow.sources.lines import repartition_small_scan
from changeflow.sources.tables import (
    read_deliveries,
    read_events,
    read_feed,
    read_table,
)
from changeflow.stores import counter_store, event_table
from changeflow.stores.counter_store import LEADERBOARDS, COUNTERS
from changeflow.stores.event_table import EVENTS, RETENTION_HOURS
from changeflow.stores.layouts import Table
from changeflow.stores.store import Store
from changeflow.streaming.ingest import (
    IngestOptions,
    ingest_feed,
    monitor_feed,
    run_ingest,
)
from changeflow.streaming.runner import UNTIL_DRAINED, RunLimits

_HOURLY_RUN_TIMES = tuple(EXPORTED_AT + timedelta(hours=hours) for hours in range(5))


def _create_store_from_export(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a store and restore the given tables from the export."""
    store = create_store(spark)
    maintenance.restore_export(store, data_dir, tables)
    return store


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    retention_hours: float = RETENTION_HOURS,
    run_seconds: float | None = None,
    started_at: datetime = EXPORTED_AT,
    as_of: datetime = CAPTURED_UNTIL,
) -> DataFrame:
    """Ingest the feed into stores restored from the export and return the final report."""
    return run_ingest(
        _create_store_from_export(spark, data_dir, EVENTS, COUNTERS, LEADERBOARDS),
        replay_table_in_order(spark, data_dir, "feed_lines"),
        IngestOptions(retention_hours=retention_hours),
        RunLimits(seconds=run_seconds),
        started_at=started_at,
        ended_at=as_of,
    )


def ingest_event_table(
    spark: SparkSession,
    data_dir: str,
    *,
    retention_hours: float = RETENTION_HOURS,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Apply retention at `as_of`, ingest the feed and return the event table."""
    store = _create_store_from_export(spark, data_dir, EVENTS)
    options = IngestOptions(
        counters=False, leaderboards=False, retention_hours=retention_hours
    )
    lines = replay_table_in_order(spark, data_dir, "feed_lines")
    ingest_feed(store, lines, options, UNTIL_DRAINED, started_at=as_of)
    return event_table.stored_events(store)


def ingest_counter_store(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CAPTURED_UNTIL
) -> DataFrame:
    """Ingest the feed, drop minute buckets expired at `as_of` and return the counters."""
    store = _create_store_from_export(spark, data_dir, COUNTERS)
    options = IngestOptions(events=False, leaderboards=False)
    lines = replay_table(spark, data_dir, "feed_lines")
    ingest_feed(store, lines, options, UNTIL_DRAINED, ended_at=as_of)
    return counter_store.read_stored_counters(store).fillna({"counter_value": 0})


def ingest_leaderboard_store(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CAPTURED_UNTIL
) -> DataFrame:
    """Ingest the feed, drop minute buckets expired at `as_of` and return the leaderboards."""
    store = _create_store_from_export(spark, data_dir, LEADERBOARDS)
    options = IngestOptions(events=False, counters=False)
    lines = replay_table(spark, data_dir, "feed_lines")
    ingest_feed(store, lines, options, UNTIL_DRAINED, ended_at=as_of)
    return counter_store.read_stored_leaderboards(store)


def ingest_stats(spark: SparkSession, data_dir: str, *, reports: int = 3) -> DataFrame:
    """Count the streamed feed's data lines by status: accepted, duplicate or rejection reason.

    Progress is logged after every micro-batch. Even a short feed is split into `reports` batches.
    """
    lines = replay_table_in_order(
        create_stateful_session(spark), data_dir, "feed_lines", reports
    )
    return monitor_feed(create_store(spark), lines)


def feed_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each data line and quarantine the rejected lines."""
    return loading.audit_feed(create_store(spark), read_feed(spark, data_dir))


def sse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each SSE data line."""
    return decoding.extract_sse_payloads(read_feed(spark, data_dir)).drop("line")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads with a valid envelope into typed columns, without checking constraints."""
    payloads = repartition_small_scan(sse_scan(spark, data_dir), "line_no")
    events = decoding.validate_envelope(decoding.parse_events(payloads))
    return events.select("line_no", "meta.*", *PASSTHROUGH_FIELDS)


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded deliveries with a valid envelope, which the counters include."""
    events = decoding.validate_envelope(read_deliveries(spark, data_dir))
    return events.select("arrival_no", "received_at", "meta.id", "type")


def length_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded delivery's old and new page sizes and their signed difference."""
    delta = decoding.length_delta(F.col("length")).alias("length")
    return read_deliveries(spark, data_dir).select("arrival_no", "length.*", delta)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded delivery's length delta and event table constraint status."""
    checked_df = decoding.check_constraints(read_deliveries(spark, data_dir))
    return checked_df.select("arrival_no", "length", "status")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid deliveries into event rows and record the rest with a rejection reason."""
    flattened_df = loading.flatten_deliveries(
        create_store(spark), read_deliveries(spark, data_dir)
    )
    return flattened_df.select("arrival_no", *EVENT_FIELDS)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid deliveries by event id, keeping the first arrival."""
    flattened_df = decoding.flatten_events(read_deliveries(spark, data_dir))
    return dedup.dedup_events(flattened_df, "arrival_no").select(
        "arrival_no", *EVENT_FIELDS
    )


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the event table and return the inserted rows."""
    store = _create_store_from_export(spark, data_dir, EVENTS)
    return loading.append_events(store, read_deliveries(spark, data_dir))


def event_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the event table, rerun setup, and return its schema and non-null counts."""
    store = create_store(spark)
    event_table.create_event_table(store)
    maintenance.restore(store, events=read_events(spark, data_dir))
    event_table.create_event_table(store)
    return event_table.describe_event_table(store)


def retention_prune(
    spark: SparkSession,
    data_dir: str,
    *,
    retention_hours: float = RETENTION_HOURS,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Apply retention and return deleted and retained counts and the oldest retained timestamp."""
    store = _create_store_from_export(spark, data_dir, EVENTS)
    deleted_count = event_table.prune_events(store, retention_hours, as_of)
    return event_table.stored_events(store).agg(
        F.lit(deleted_count).cast("bigint").alias("deleted_rows"),
        F.count("*").alias("kept_rows"),
        F.min("dt").alias("oldest_kept"),
    )


def retention_cycles(
    spark: SparkSession,
    data_dir: str,
    *,
    clocks: Iterable[datetime] = _HOURLY_RUN_TIMES,
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Report the events deleted and inserted by each run (five hourly runs by default)."""
    store = _create_store_from_export(spark, data_dir, EVENTS)
    deliveries = read_deliveries(spark, data_dir)
    return maintenance.run_retention_cycles(store, deliveries, clocks, retention_hours)


def stored_range_reads(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Summarize each dashboard time range by hour, reading only the matching event partitions."""
    events = event_table.read_partitioned_events(
        _create_store_from_export(spark, data_dir, EVENTS)
    )
    return time_series.summarize_dashboard_ranges_by_hour(events, as_of)


def counter_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each period's counters and leaderboard, quarantining malformed keys."""
    listings = (
        read_table(spark, data_dir, name) for name in ("counter_keys", "board_scores")
    )
    return snapshots.audit_counter_store(create_store(spark), *listings)


def expire_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT + timedelta(hours=1),
) -> DataFrame:
    """Return unexpired counter and leaderboard entries, by default an hour after the export."""
    store = _create_store_from_export(spark, data_dir, COUNTERS, LEADERBOARDS)
    counter_store.expire_entries(store, as_of)
    counters = counter_store.read_stored_counters(store).select(
        F.lit(counter_store.COUNTERS.name).alias("store"),
        F.col("counter_key").alias("entry_key"),
        F.lit(None).cast("string").alias("user"),
        F.col("counter_value").alias("value"),
        "expires_at",
    )
    leaderboards = counter_store.read_stored_leaderboards(store).select(
        F.lit(counter_store.LEADERBOARDS.name), "*"
    )
    return counters.union(leaderboards)


def store_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the three stores and return their row counts before and after."""
    flush_results = maintenance.flush_stores(
        _create_store_from_export(spark, data_dir, EVENTS, COUNTERS, LEADERBOARDS)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in flush_results])
    )


def counted_versus_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counted deliveries with stored events, breaking the difference down by cause."""
    deliveries = read_deliveries(spark, data_dir)
    return dedup.reconcile_counted_and_stored(deliveries, read_events(spark, data_dir))


def arrival_lag_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and arrival time for each wiki."""
    return feed_health.arrival_lag_by_wiki(read_deliveries(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the captured feed that indicate a disconnect."""
    return feed_health.find_feed_gaps(read_feed(spark, data_dir))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level payload fields and their JSON types to detect schema drift."""
    return feed_health.profile_feed_fields(
        repartition_small_scan(read_feed(spark, data_dir), "line_no")
    )
