"""Parquet table layouts: partitioning, sort order and upsert merge logic."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.clock import period_number, resolve_clock
from changeflow.functions.measures import sum_columns
from changeflow.operators.skew import decoded_size_expr, estimate_sort_partitions
from changeflow.schemas import require_columns

_UNBOUNDED = 2**62


@dataclass(frozen=True)
class Table:
    """The name, schema and physical layout of a stored table.

    `partition` returns the expression for each row's partition number. Rows are shuffled by
    partition before a write; disable `rebalance` to skip the shuffle when writes are small.

    `split_by` handles skew in tables whose partitions can be very large. Unless a write is known
    to be small, its partition sizes are measured, and a large write is split into evenly sized
    tasks. A partition that spans several tasks is distributed by a hash that includes this column.
    This scans the input twice, so the input should be backed by files.

    `fold` is the merge-on-read function that makes the table an upsert target. It merges rows with
    the same key and must be idempotent. Rows with the same key must be in the same partition, and
    each write must already be merged.
    """

    name: str
    schema: str
    partition: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    rebalance: bool = True
    partition_name: str = "part"
    split_by: str | None = None

    @property
    def stored_schema(self) -> str:
        return (
            f"{self.schema}, {self.partition_name} bigint"
            if self.partition
            else self.schema
        )

    def partitions_of(self, batch_df: DataFrame) -> list[int]:
        """Return the distinct partition values, such as hours or days, in a batch."""
        return [
            row[0] for row in batch_df.select(self.partition()).distinct().collect()
        ]

    def write(self, rows: DataFrame, path: str, max_bytes: int | None = None) -> None:
        """Conform `rows` to the schema and write to a new path, one subdirectory per partition."""
        schema = StructType.fromDDL(self.schema)
        rows = require_columns(rows, *schema.names).to(schema)
        if self.partition is None:
            rows.write.parquet(path)
            return
        partitioned_df = rows.withColumn(self.partition_name, self.partition())
        sort_cols = (self.partition_name, *self.sort_by)
        if self.split_by and (
            max_bytes is None or estimate_sort_partitions(rows, max_bytes) > 1
        ):
            partitioned_df = self._in_even_tasks(partitioned_df)
        else:
            partitioned_df = self._rebalanced(partitioned_df)
        partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            self.partition_name
        ).parquet(path)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint, if enabled, to split skewed partitions and coalesce small ones."""
        return df.hint("rebalance", self.partition_name) if self.rebalance else df

    def _sizes(self, df: DataFrame) -> pa.Table:
        """Return each partition's decoded `_size` and the running total `_end`, in order."""
        partition_col = self.partition_name
        size_expr = decoded_size_expr(df.drop(partition_col)).alias("_size")
        sizes = (
            df.groupBy(partition_col).agg(size_expr).toArrow().sort_by(partition_col)
        )
        return sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))

    def _in_even_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition a large write so each task gets a contiguous range of equal decoded size.

        A rebalance hint uses compressed sizes and never splits a single map task's shuffle block.
        """
        sizes = self._sizes(df)
        total_bytes = sum(sizes["_size"].to_pylist())
        num_tasks = estimate_sort_partitions(df, total_bytes)
        if num_tasks <= 1:
            return self._rebalanced(df)
        local_offset = F.pmod(F.xxhash64(*self.sort_by, self.split_by), "_size")
        global_offset = F.col("_end") - F.col("_size") + local_offset
        sizes_df = F.broadcast(df.sparkSession.createDataFrame(sizes))
        return (
            df.join(sizes_df, self.partition_name, "left")
            .repartitionById(
                num_tasks, (global_offset / total_bytes * num_tasks).cast("int")
            )
            .select(df.columns)
        )


@dataclass(frozen=True)
class TimePartitioner:
    """Partitions a table by its `time` column into fixed intervals numbered from the epoch."""

    time: str
    seconds: int

    def __call__(self) -> Column:
        return period_number(self.time, self.seconds)

    def of(self, ts: datetime) -> int:
        """Return the partition that contains `ts`."""
        return int(resolve_clock(ts).timestamp() // self.seconds)

    def before(self, ts: datetime) -> range:
        """Return the partitions that end at or before `ts`."""
        return range(-_UNBOUNDED, self.of(ts))


class SumAggregator:
    """Merges rows by summing the measure columns, grouped by all other columns."""

    def __init__(self, *measures: str):
        self._measures = measures

    def __call__(self, rows: DataFrame) -> DataFrame:
        key_cols = [name for name in rows.columns if name not in self._measures]
        return rows.groupBy(*key_cols).agg(*sum_columns(*self._measures))
