"""Store maintenance jobs: restore, export, retention and flush."""

import logging
from collections.abc import Container, Iterable
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import resolve_clock
from changeflow.jobs.loading import append_events, reset_backfill_state
from changeflow.session import (
    WRITER_SETTINGS,
    rebind_to_session,
    create_isolated_session,
)
from changeflow.sources.tables import read_events, read_table, table_path
from changeflow.stores import counter_store, event_table
from changeflow.stores.counter_store import LEADERBOARDS, COUNTERS
from changeflow.stores.event_table import EVENTS
from changeflow.stores.layouts import Table
from changeflow.stores.store import Store
from changeflow.streaming.ingest import reset_ingest_state

log = logging.getLogger(__name__)

MAIN_TABLES = (COUNTERS, LEADERBOARDS, EVENTS)


class FlushResult(NamedTuple):
    store: str
    rows_before: int
    rows_after: int


class FlushError(RuntimeError):
    """Raised when some tables fail to flush. `failures` maps their names to the exceptions.

    All other tables were flushed successfully.
    """

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"could not empty: {', '.join(failures)}")
        self.failures = failures


def restore(
    store: Store,
    *,
    events: DataFrame | None = None,
    counters: DataFrame | None = None,
    boards: DataFrame | None = None,
) -> None:
    """Atomically initialize the store from exported events, counters and leaderboards."""
    changes = [] if events is None else event_table.prepare_initial_load(store, events)
    for table, export_df in ((COUNTERS, counters), (LEADERBOARDS, boards)):
        if export_df is not None:
            changes.append(counter_store.build_restore_change(store, table, export_df))
    store.commit(*changes)


def restore_export(
    store: Store, data_dir: str, tables: Container[Table] = MAIN_TABLES
) -> None:
    """Restore the selected tables from a directory written by `export`."""
    spark = store.spark
    restore(
        store,
        events=read_events(spark, data_dir) if EVENTS in tables else None,
        counters=(
            read_table(spark, data_dir, "counter_keys") if COUNTERS in tables else None
        ),
        boards=(
            read_table(spark, data_dir, "board_scores")
            if LEADERBOARDS in tables
            else None
        ),
    )


def export(store: Store, data_dir: str) -> None:
    """Export one version of the store as the plain Parquet tables that the plans read.

    Fails without overwriting if a table already exists in `data_dir`.
    """
    writer_session = create_isolated_session(store.spark, WRITER_SETTINGS)
    for name, df in (
        ("raw_events", event_table.stored_events(store)),
        ("counter_keys", counter_store.read_stored_counters(store)),
        ("board_scores", counter_store.read_stored_leaderboards(store)),
    ):
        rebind_to_session(writer_session, df).write.parquet(table_path(data_dir, name))


def run_retention_cycles(
    store: Store,
    deliveries: DataFrame,
    run_times: Iterable[datetime],
    retention_hours: float = event_table.RETENTION_HOURS,
) -> DataFrame:
    """At each run time, prune the event table, then merge deliveries received before the next run.

    The first run also includes all earlier deliveries, and the last run all later ones. Returns one
    row of metrics per run, and logs how many `unused_folders` are pending cleanup at the end.
    """
    run_times = sorted(set(map(resolve_clock, run_times)))
    run_metrics = []
    if not run_times:
        raise ValueError("give the clock of at least one run")
    for run_at, next_run_at in zip(run_times, [*run_times[1:], None]):
        batch = (
            deliveries.filter(F.col("received_at") >= run_at)
            if run_metrics
            else deliveries
        )
        batch = (
            batch.filter(F.col("received_at") < next_run_at) if next_run_at else batch
        )
        n_deleted = event_table.prune_events(store, retention_hours, run_at)
        n_added = append_events(store, batch).count()
        metrics_df = event_table.stored_events(store).agg(
            F.lit(run_at).alias("run_at"),
            F.lit(n_deleted).cast("bigint").alias("deleted_rows"),
            F.lit(n_added).cast("bigint").alias("added_rows"),
            F.count("*").alias("table_rows"),
            F.min("dt").alias("oldest_dt"),
        )
        run_metrics.append(metrics_df.toArrow())
    log.warning(
        "%d unused paths under %s await removal",
        len(store.unused_folders()),
        store.root,
    )
    return store.spark.createDataFrame(pa.concat_tables(run_metrics))


def flush_stores(store: Store) -> list[FlushResult]:
    """Truncate the counter, leaderboard and event tables, preserving their schemas.

    A failure on one table does not stop the others from being truncated. If all succeed, ingest and
    backfill state is also reset, so those jobs reread their sources from the beginning. Disk space
    is not reclaimed until the store's `unused_folders` are removed.
    """
    results, failures = [], {}
    for table in MAIN_TABLES:
        try:
            rows_before = store.read(table).count()
            store.commit(store.overwrite(table, None))
            results.append(
                FlushResult(table.name, rows_before, store.read(table).count())
            )
        except Exception as error:
            log.error("could not empty %s: %s", table.name, error)
            failures[table.name] = error
    if failures:
        raise FlushError(failures)
    reset_ingest_state(store)
    reset_backfill_state(store)
    return results
