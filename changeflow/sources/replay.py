"""Replay an exported table as a stream of size-limited micro-batches in arrival order."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changeflow.filesystem import FileSystem
from changeflow.operators.skew import estimate_sort_partitions
from changeflow.scratch import new_folder
from changeflow.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_parquet,
    table_path,
)


def _list_file_ranges(rows: DataFrame, order: str) -> list[Row]:
    """List each file with its min and max of `order`, oldest first as a file stream reads them."""
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("written")
    by_file = rows.groupBy(modified_at, "_metadata.file_path", "_metadata.file_size")
    return sorted(
        by_file.agg(F.min(order).alias("first"), F.max(order).alias("last")).collect()
    )


def _are_files_ordered(files: list[Row]) -> bool:
    return all(a.written < b.written and a.last < b.first for a, b in pairwise(files))


def _write_sorted_copy(rows: DataFrame, order: str, min_files: int) -> str:
    """Write a sorted copy to the shared directory, one file per task, with increasing mtimes."""
    spark = rows.sparkSession
    output_dir = new_folder(spark, "replay")
    num_files = max(min_files, estimate_sort_partitions(rows))
    rows.repartitionByRange(num_files, order).sortWithinPartitions(order).write.parquet(
        output_dir
    )
    FileSystem(spark, output_dir).date_by_name(output_dir)
    if not _are_files_ordered(
        _list_file_ranges(spark.read.schema(rows.schema).parquet(output_dir), order)
    ):
        raise OSError(
            f"the file system of {output_dir} does not keep modification times"
        )
    return output_dir


def stream_in_order(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order: str,
    bytes_per_batch: int,
    min_batches: int = 1,
) -> DataFrame:
    """Stream a table in micro-batches ordered by the unique column `order`.

    If the files were written in that order and each fits in a batch, they are read in place.
    Otherwise a sorted copy is written first. To resume after a stop, reuse the returned stream.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    files = _list_file_ranges(df, order)
    total_bytes = sum(file.file_size for file in files)
    bytes_per_batch = min(bytes_per_batch, math.ceil(total_bytes / min_batches))
    if not _are_files_ordered(files) or any(
        file.file_size > bytes_per_batch for file in files
    ):
        path = _write_sorted_copy(df, order, math.ceil(total_bytes / bytes_per_batch))
    return stream_parquet(
        spark, path, TABLE_SCHEMAS[name], bytes_per_batch=bytes_per_batch
    )
