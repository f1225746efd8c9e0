"""Counter and leaderboard storage, using the key format defined in `operators.listings`.

Upserts are merge-on-read: each batch appends only its increments, and reads sum them by key. The
cost of a batch is therefore independent of the size of the all-time leaderboard. Minute keys have
their own partition, which is normally the only one rewritten when entries expire.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import resolve_clock
from changeflow.operators import listings
from changeflow.operators.listings import MINUTE_TTL_SECONDS
from changeflow.schemas import LEADERBOARD_LISTING_SCHEMA, COUNTER_LISTING_SCHEMA
from changeflow.stores.layouts import Table
from changeflow.stores.store import TableChange, Store

_LASTING_KEYS, _MINUTE_KEYS = 0, 1


def _key_partition(key: str, minute_prefix: str) -> Column:
    return F.when(F.col(key).startswith(minute_prefix), _MINUTE_KEYS).otherwise(
        _LASTING_KEYS
    )


def _merge_entries(keys: list[str], value: str, rows: DataFrame) -> DataFrame:
    """Sum values by key. An expiry set by an upsert (`renewed`) overrides a restored one."""
    renewed_expiry = F.max(F.when(F.col("renewed"), F.col("expires_at")))
    return rows.groupBy(*keys).agg(
        F.sum(value).alias(value),
        F.coalesce(renewed_expiry, F.max("expires_at")).alias("expires_at"),
        renewed_expiry.isNotNull().alias("renewed"),
    )


COUNTERS = Table(
    "counters",
    f"{COUNTER_LISTING_SCHEMA}, renewed boolean",
    partition=partial(_key_partition, "counter_key", listings.MINUTE_COUNTER_PREFIX),
    sort_by=("counter_key",),
    fold=partial(_merge_entries, ["counter_key"], "counter_value"),
    rebalance=False,
)

LEADERBOARDS = Table(
    "leaderboards",
    f"{LEADERBOARD_LISTING_SCHEMA}, renewed boolean",
    partition=partial(_key_partition, "board_key", listings.MINUTE_LEADERBOARD_PREFIX),
    sort_by=("board_key",),
    fold=partial(_merge_entries, ["board_key", "user"], "score"),
    rebalance=False,
)


def build_restore_change(store: Store, table: Table, listing: DataFrame) -> TableChange:
    """Build a change that overwrites the counters or leaderboards with the deduplicated listing."""
    return store.overwrite(
        table, listing.distinct().withColumn("renewed", F.lit(False))
    )


def _with_renewed_flag(increments: DataFrame) -> DataFrame:
    return increments.withColumn("renewed", F.col("expires_at").isNotNull())


def build_counter_upsert(
    events: DataFrame, time: str, ttl_seconds: int = MINUTE_TTL_SECONDS
) -> TableChange:
    """Build an upsert that adds `events` to the minute, day and all-time counters."""
    return TableChange(
        COUNTERS,
        _with_renewed_flag(
            listings.compute_counter_increments(events, time, ttl_seconds)
        ),
    )


def build_leaderboard_upsert(
    events: DataFrame, time: str, ttl_seconds: int = MINUTE_TTL_SECONDS
) -> TableChange:
    """Build an upsert that adds `events` to the minute, day and all-time leaderboards."""
    return TableChange(
        LEADERBOARDS,
        _with_renewed_flag(
            listings.compute_leaderboard_increments(events, time, ttl_seconds)
        ),
    )


def rebuild_counters(store: Store, events: DataFrame) -> None:
    """Recompute all counters from `events` by event time and overwrite the stored ones."""
    store.commit(store.overwrite(COUNTERS, build_counter_upsert(events, "dt").rows))


def _read_partition(store: Store, table: Table, partition: int) -> DataFrame:
    """Read one partition. A leaderboard has a single TTL, so any upsert renews all its entries."""
    entries = store.read(table, [partition])
    if (table, partition) != (LEADERBOARDS, _MINUTE_KEYS):
        return entries
    renewals = (
        store.scan(table, store.folders(table, [partition]))
        .filter("renewed")
        .groupBy("board_key")
        .agg(F.max("expires_at").alias("renewal"))
    )
    return (
        entries.join(renewals, "board_key", "left")
        .withColumn("expires_at", F.coalesce("renewal", "expires_at"))
        .drop("renewal")
    )


def _read_listing(store: Store, table: Table) -> DataFrame:
    long_lived_df, minute_df = (
        _read_partition(store, table, part) for part in (_LASTING_KEYS, _MINUTE_KEYS)
    )
    return long_lived_df.union(minute_df).drop("renewed")


def read_stored_counters(store: Store) -> DataFrame:
    """Read the counters as `counter_key`, `counter_value` and `expires_at`."""
    return _read_listing(store, COUNTERS)


def read_stored_leaderboards(store: Store) -> DataFrame:
    """Read the leaderboards as `board_key`, `user`, `score` and `expires_at`."""
    return _read_listing(store, LEADERBOARDS)


def expire_entries(store: Store, as_of: datetime | None = None) -> None:
    """Delete the counters and leaderboard entries that have expired by `as_of`."""
    as_of = resolve_clock(as_of)
    changes = []
    for table in filter(store.folders, (COUNTERS, LEADERBOARDS)):
        expired_df = store.scan(table).filter(listings.is_expired(as_of))
        for partition in table.partitions_of(expired_df):
            unexpired_df = listings.drop_expired_entries(
                _read_partition(store, table, partition), as_of
            )
            changes.append(store.overwrite(table, unexpired_df, [partition]))
    if changes:
        store.commit(*changes)
