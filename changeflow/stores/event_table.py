"""The event table: one row per event id, in hourly partitions sorted by event time."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR_SECONDS, resolve_clock
from changeflow.operators.filters import EPOCH_HOUR, filter_time_range
from changeflow.schemas import EVENT_SCHEMA
from changeflow.stores.layouts import TimePartitioner, Table
from changeflow.stores.store import TableChange, Store

log = logging.getLogger(__name__)

RETENTION_HOURS = 6

_HOURLY_PARTITIONING = TimePartitioner("dt", HOUR_SECONDS)

EVENTS = Table(
    "events",
    EVENT_SCHEMA,
    _HOURLY_PARTITIONING,
    sort_by=("dt",),
    partition_name=EPOCH_HOUR,
    split_by="id",
)

# Quarantine table for export rows with a null id or event time.
REJECTED_EVENTS = Table("refused_events", EVENT_SCHEMA)


def create_event_table(store: Store) -> bool:
    """Create the event table if it does not exist. Return True if it was created."""
    if store.has(EVENTS):
        return False
    store.commit(TableChange(EVENTS))
    return True


def prepare_initial_load(store: Store, export: DataFrame) -> list[TableChange]:
    """Build the changes that load an export into the empty event table. Ids must be unique.

    Rows with a null id or event time are routed to `REJECTED_EVENTS`.
    """
    if store.folders(EVENTS):
        raise ValueError(
            "the event table is not empty; merge the rows as deliveries instead"
        )
    is_incomplete = F.col("id").isNull() | F.col("dt").isNull()
    return [
        TableChange(EVENTS, export.filter(~is_incomplete)),
        TableChange(REJECTED_EVENTS, export.filter(is_incomplete)),
    ]


def read_partitioned_events(store: Store) -> DataFrame:
    """Read the events with their partition column, so time filters can prune hourly partitions."""
    return store.scan(EVENTS)


def stored_events(
    store: Store, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Read the events with `since <= dt < until`, pruning partitions outside that range."""
    return filter_time_range(read_partitioned_events(store), since, until).drop(
        EPOCH_HOUR
    )


def prune_events(
    store: Store,
    retention_hours: float = RETENTION_HOURS,
    as_of: datetime | None = None,
) -> int:
    """Delete events older than the retention period and return the number deleted.

    Events exactly at the cutoff are retained. Earlier partitions are counted from their Parquet
    footers and dropped, later ones are not read, and only the partition containing the cutoff is
    rewritten. Disk space is not reclaimed until the store's `unused_folders` are deleted.
    """
    if retention_hours < 0:
        raise ValueError("retention_hours must not be negative")
    cutoff = resolve_clock(as_of) - timedelta(hours=retention_hours)
    expired_folders = store.folders(EVENTS, _HOURLY_PARTITIONING.before(cutoff))
    boundary_folders = store.folders(EVENTS, [_HOURLY_PARTITIONING.of(cutoff)])
    boundary_df = store.scan(EVENTS, boundary_folders)
    deleted_count = (
        store.scan(EVENTS, expired_folders)
        .union(boundary_df.filter(F.col("dt") < cutoff))
        .count()
    )
    if deleted_count:
        replaced_folders = expired_folders | boundary_folders
        store.commit(
            TableChange(
                EVENTS, boundary_df.filter(F.col("dt") >= cutoff), replaced_folders
            )
        )
        log.info(
            "pruned %d events; their %d folders await removal",
            deleted_count,
            len(replaced_folders),
        )
    return deleted_count


def describe_event_table(store: Store) -> DataFrame:
    """Return the name, position, data type and non-null count of each event table column."""
    events = stored_events(store)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("filled_rows"),
        )
        for position, (name, data_type) in enumerate(events.dtypes, 1)
    ]
    return events.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
