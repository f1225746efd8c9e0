"""Run streaming queries that write each micro-batch to a store exactly once."""

import logging
import math
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeflow.stores.layouts import Table
from changeflow.stores.store import TableChange, PartitionFolder, StreamProgress, Store

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02

# Atomically applies changes to the store and marks the current batch as committed.
CommitFn = Callable[..., None]

# Computes a batch's table changes and calls the `CommitFn` exactly once.
BatchHandler = Callable[[DataFrame, CommitFn], None]


@dataclass(frozen=True)
class RunLimits:
    """Stop conditions for a streaming run.

    If `seconds` is set, the run is live: it polls for input every `trigger_seconds` until that
    timeout. Otherwise, it stops after processing the input available at startup. `batches` caps
    the number of batches processed. An in-flight batch always completes.
    """

    seconds: float | None = None
    batches: int | None = None
    trigger_seconds: int = 5


UNTIL_DRAINED = RunLimits()


class _IdempotentSink:
    """A `foreachBatch` callback that skips batches already committed to the store."""

    def __init__(
        self, store: Store, name: str, handler: BatchHandler, batches: int | None
    ):
        self.closed = threading.Event()
        self.busy = threading.Lock()
        self.error: Exception | None = None
        self.folders_at_start: dict[Table, set[PartitionFolder]] = {}
        self._store = store
        self._name = name
        self._handle = handler
        self._batches_left = math.inf if batches is None else batches

    def __call__(self, rows: DataFrame, batch: int) -> None:
        with self.busy:
            if self.closed.is_set():
                # Returning normally would make Spark mark the batch as committed.
                raise InterruptedError("the run is over; the next one takes this batch")
            if batch <= self._store.streams[self._name].batch:
                log.info(
                    "%s: batch %d was stored before the last stop", self._name, batch
                )
                # Force evaluation: stateful operators only save state if the batch is computed.
                rows.write.save(format="noop", mode="append")
                return
            try:
                self._handle(rows, lambda *changes: self._commit(batch, changes))
            except Exception as error:
                self.error = error
                raise
            self._batches_left -= 1
            if self._batches_left <= 0:
                self.closed.set()

    def _commit(self, batch: int, changes: tuple[TableChange, ...]) -> None:
        store = self._store
        for table in {
            change.table for change in changes
        } - self.folders_at_start.keys():
            self.folders_at_start[table] = store.folders(table)
        progress = store.streams[self._name]._replace(batch=batch)
        store.commit(*changes, streams=store.streams | {self._name: progress})
        log.info("%s: stored batch %d", self._name, batch)


def _compact_small_files(
    store: Store, folders_at_start: dict[Table, set[PartitionFolder]]
) -> None:
    """Compact the small files written during a live run into one folder per partition."""
    changes = []
    for table, initial_folders in folders_at_start.items():
        new_folders = store.folders(table) - initial_folders
        if len({folder.partition for folder in new_folders}) < len(new_folders):
            rows = store.scan(table, new_folders).drop(table.partition_name)
            changes.append(
                TableChange(
                    table, table.fold(rows) if table.fold else rows, new_folders
                )
            )
    if changes:
        store.commit(*changes)


def _get_checkpoint_path(store: Store, name: str) -> str:
    """Return the stream's checkpoint path, which the store tracks to keep batch ids in sync."""
    if name not in store.streams:
        progress = StreamProgress(f"streams/{name}-{uuid.uuid4().hex}", -1)
        store.commit(streams=store.streams | {name: progress})
    progress = store.streams[name]
    path = f"{store.root}/{progress.checkpoint}"
    if progress.batch >= 0 and not store.files.exists(path):
        raise FileNotFoundError(
            f"{name} has stored batches, but its checkpoint {path} is gone"
        )
    return path


def _await_termination(
    query: StreamingQuery, sink: _IdempotentSink, timeout_seconds: float | None
) -> None:
    deadline = (
        math.inf if timeout_seconds is None else time.monotonic() + timeout_seconds
    )
    while query.isActive and time.monotonic() < deadline:
        if sink.closed.wait(_POLL_SECONDS):
            return


def run_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    limits: RunLimits = UNTIL_DRAINED,
) -> None:
    """Pass each micro-batch to `handler`, resuming from the named stream's checkpoint.

    The query runs in update mode, so for aggregations a batch contains only the updated groups.
    """
    sink = _IdempotentSink(store, name, handler, limits.batches)
    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    if limits.seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{limits.trigger_seconds} seconds")
    query = writer.start(checkpointLocation=_get_checkpoint_path(store, name))
    try:
        _await_termination(query, sink, limits.seconds)
        query_error = None if sink.closed.is_set() else query.exception()
    finally:
        sink.closed.set()
        with sink.busy:
            log.info("%s: stopping", name)
        query.stop()
    if sink.error or query_error:
        raise sink.error or query_error
    if limits.seconds is not None:
        _compact_small_files(store, sink.folders_at_start)


def run_incremental_aggregation(
    store: Store,
    table: Table,
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    limits: RunLimits = UNTIL_DRAINED,
) -> DataFrame:
    """Append each batch's aggregates to `table` (upsert if it has a `fold`) and return the table."""

    def process_batch(batch: DataFrame, commit: CommitFn) -> None:
        commit(TableChange(table, aggregate(batch)))

    run_stream(store, table.name, stream, process_batch, limits)
    return store.read(table)
