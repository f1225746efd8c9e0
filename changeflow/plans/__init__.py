"""Predefined pipelines that run the operators and jobs on a directory of exported tables.

Each plan takes a SparkSession and that directory, and returns a DataFrame. The directory contains:

- `raw_events`, `counter_keys` and `board_scores`: snapshots of the stores at `EXPORTED_AT`;
- `feed_lines` and `change_events`: data received between then and `CAPTURED_UNTIL`, as raw text
  lines and as decoded deliveries.

These two timestamps are the default reference times; pass `as_of` for a different export. Plans
never modify the directory. Plans that write use a new store under `spark.checkpoint.dir`.

Each module has a matching `*_sql` module with equivalent DuckDB queries for the tests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.scratch import new_folder
from changeflow.session import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_SETTINGS,
    create_isolated_session,
)
from changeflow.sources.replay import stream_in_order
from changeflow.sources.tables import stream_table
from changeflow.stores.store import Store

EXPORTED_AT = datetime(2025, 3, 12, 21, 30, 30, tzinfo=UTC)
CAPTURED_UNTIL = datetime(2025, 3, 13, 1, 30, 30, tzinfo=UTC)

# Micro-batch size per cluster core when replaying an export.
_BATCH_BYTES_PER_CORE = 256 * 1024**2

_ARRIVAL_ORDER_COLUMNS = {"feed_lines": "line_no", "change_events": "arrival_no"}


def create_store(spark: SparkSession) -> Store:
    """Create an empty store for a single plan run."""
    return Store(spark, new_folder(spark, "store"))


def _max_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an exported table in bounded micro-batches, for jobs that do not depend on file order."""
    return stream_table(spark, data_dir, table, bytes_per_batch=_max_batch_bytes(spark))


def replay_table_in_order(
    spark: SparkSession, data_dir: str, table: str, min_batches: int = 1
) -> DataFrame:
    """Stream the exported lines or deliveries in bounded micro-batches, in arrival order."""
    order_column = _ARRIVAL_ORDER_COLUMNS[table]
    return stream_in_order(
        spark, data_dir, table, order_column, _max_batch_bytes(spark), min_batches
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for stateful streaming: RocksDB state and one shuffle partition per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return create_isolated_session(
        spark, ROCKSDB_STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(num_cores)}
    )
