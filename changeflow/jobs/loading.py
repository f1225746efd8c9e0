"""Validate and deduplicate deliveries, append new events and quarantine rejected rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from changeflow.functions.clock import DAY_SECONDS, resolve_clock
from changeflow.operators.decoding import (
    accepted,
    check_constraints,
    decode_lines,
    rejected,
)
from changeflow.operators.dedup import find_duplicate_ids, mark_duplicates
from changeflow.operators.skew import (
    BROADCAST_BYTES,
    broadcast_if_small,
    decoded_size_expr,
)
from changeflow.scratch import Scratch
from changeflow.sources.capture import read_capture
from changeflow.sources.lines import repartition_small_scan, with_arrival_order
from changeflow.stores.event_table import EVENTS
from changeflow.stores.layouts import TimePartitioner, Table
from changeflow.stores.store import TableChange, Store

REJECTED_RETENTION_DAYS = 7

_ARRIVAL_DAY_PARTITIONING = TimePartitioner("received_at", DAY_SECONDS)

# `line_no` is set for lines from a feed table, and `file` for lines from a capture.
QUARANTINE = Table(
    "quarantine",
    "line_no bigint, file string, received_at timestamp, line string, status string",
    _ARRIVAL_DAY_PARTITIONING,
    rebalance=False,
)
LINE_STATUSES = Table("line_verdicts", "line_no bigint, status string")
REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    "arrival_no bigint, received_at timestamp, id string, wiki string, type string, status string",
    _ARRIVAL_DAY_PARTITIONING,
)
_LOADED_FILES = Table("loaded_files", "file string, received_at timestamp")

# A runtime Bloom filter on the batch's IDs removes most stored IDs before the shuffle. By default,
# Spark only applies it to batches of a few megabytes, so raise the limits.
BLOOM_FILTER_CONFIG = {
    f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
    for name, value in {
        "creationSideThreshold": "64g",
        "expectedNumItems": BROADCAST_BYTES,
        "maxNumItems": BROADCAST_BYTES,
        "numBits": 8 * BROADCAST_BYTES,
        "maxNumBits": 8 * BROADCAST_BYTES,
    }.items()
}


class StagedBatch(NamedTuple):
    """Materialized deliveries, before (`checked`) and after (`judged`) marking duplicates.

    `n_bytes` is their decoded size. Anything else saved in `scratch` is cleaned up with the batch.
    """

    checked: DataFrame
    judged: DataFrame
    n_bytes: int
    scratch: Scratch


def validate_lines(lines: DataFrame) -> DataFrame:
    """Decode lines with an `arrival` column into flat rows with a `status`, dropping raw text."""
    return decode_lines(repartition_small_scan(lines, "arrival")).drop("line")


def _save_with_size(scratch: Scratch, df: DataFrame) -> tuple[DataFrame, int]:
    staged, sizes = scratch.save_measuring(df, whole=decoded_size_expr(df))
    return staged, sizes["whole"]


@contextmanager
def judging(
    store: Store, checked: DataFrame, order: str, against_stored: bool = True
) -> Iterator[StagedBatch]:
    """Stage a validated batch and mark its duplicates, for reuse across several writes.

    A row gets the status `duplicate` if its ID occurs earlier in the batch or, when
    `against_stored` is set, in any hourly partition of the event table. The batch is decoded once
    into Parquet files that last until the context exits, so each consumer reads only the columns it
    needs. The size metrics that drive broadcast and shuffle decisions are collected during that
    write.
    """
    with Scratch(store.spark, "batch", BLOOM_FILTER_CONFIG) as scratch:
        staged, sizes = scratch.save_measuring(
            checked,
            whole=decoded_size_expr(checked),
            ids=decoded_size_expr(checked.select("id")),
        )
        existing = (
            store.read(EVENTS) if against_stored and store.folders(EVENTS) else None
        )
        duplicate_ids = find_duplicate_ids(
            accepted(staged), order, existing, sizes["ids"]
        )
        duplicate_ids, duplicate_ids_bytes = _save_with_size(scratch, duplicate_ids)
        marked = mark_duplicates(staged, order, duplicate_ids, duplicate_ids_bytes)
        yield StagedBatch(staged, marked, sizes["whole"], scratch)


def _build_quarantine_change(lines: DataFrame, batch: StagedBatch) -> TableChange:
    """Build the change that quarantines rejected lines, rereading their text from the source."""
    rejected_df = rejected(batch.judged).select("arrival", "status")
    rejected_df, n_bytes = _save_with_size(batch.scratch, rejected_df)
    # The merge hint stops Spark from choosing a join strategy based on compressed file sizes.
    # An explicit broadcast hint still takes precedence.
    rejected_lines = lines.hint("merge").join(
        broadcast_if_small(rejected_df, n_bytes), "arrival"
    )
    return TableChange(QUARANTINE, rejected_lines)


def _build_append_change(batch: StagedBatch) -> TableChange:
    return TableChange(EVENTS, accepted(batch.judged), most_bytes=batch.n_bytes)


def build_ingest_changes(lines: DataFrame, batch: StagedBatch) -> list[TableChange]:
    """Build the changes that append accepted lines to the event table and quarantine the rest."""
    return [_build_append_change(batch), _build_quarantine_change(lines, batch)]


def backfill_capture(store: Store, folder: str) -> None:
    """Load a directory of captured feed text in one batch.

    The load is idempotent for both the event table and the quarantine: files already loaded with
    the same name and modification time are skipped.
    """
    lines = with_arrival_order(read_capture(store.spark, folder))
    file_key = ["file", "received_at"]
    if store.folders(_LOADED_FILES):
        lines = lines.join(
            broadcast_if_small(store.read(_LOADED_FILES)), file_key, "left_anti"
        )
    with judging(store, validate_lines(lines), "arrival") as batch:
        loaded_files_change = TableChange(
            _LOADED_FILES, batch.checked.select(file_key).distinct()
        )
        store.commit(*build_ingest_changes(lines, batch), loaded_files_change)


def reset_backfill_state(store: Store) -> None:
    """Clear the loaded-files table so that the next backfill reprocesses every file."""
    store.commit(store.overwrite(_LOADED_FILES, None))


def audit_feed(store: Store, lines: DataFrame) -> DataFrame:
    """Return the validation status of each data line in a feed table and quarantine rejected lines.

    No events are stored, and duplicates are detected only against earlier lines of the same feed.
    """
    lines = with_arrival_order(lines)
    validated = validate_lines(lines).select("arrival", "id", "status")
    with judging(store, validated, "arrival", against_stored=False) as batch:
        statuses = batch.judged.withColumnRenamed("arrival", "line_no")
        store.commit(
            store.overwrite(LINE_STATUSES, statuses),
            _build_quarantine_change(lines, batch),
        )
    return store.read(LINE_STATUSES)


def flatten_deliveries(store: Store, deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries as event rows, and record the rest with their rejection reason."""
    validated = check_constraints(deliveries)
    store.commit(TableChange(REJECTED_DELIVERIES, rejected(validated)))
    return accepted(validated)


def append_events(store: Store, deliveries: DataFrame) -> DataFrame:
    """Merge decoded deliveries into the event table (insert-only) and return the inserted rows."""
    existing_folders = store.folders(EVENTS)
    with judging(store, check_constraints(deliveries), "arrival_no") as batch:
        store.commit(
            _build_append_change(batch),
            TableChange(REJECTED_DELIVERIES, rejected(batch.judged)),
        )
    return store.scan(EVENTS, store.folders(EVENTS) - existing_folders).drop(
        EVENTS.partition_name
    )


def prune_rejected(
    store: Store,
    retention_days: int = REJECTED_RETENTION_DAYS,
    as_of: datetime | None = None,
) -> None:
    """Drop partitions of rejected rows dated more than `retention_days` days before `as_of`."""
    expired_partitions = _ARRIVAL_DAY_PARTITIONING.before(
        resolve_clock(as_of) - timedelta(days=retention_days)
    )
    tables = filter(store.has, (QUARANTINE, REJECTED_DELIVERIES))
    store.commit(
        *(store.overwrite(table, None, expired_partitions) for table in tables)
    )
