"""Prepare a batch of feed lines, from a feed table or from a capture, for decoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CORES_PER_SPLIT = 4


def with_arrival_order(lines: DataFrame) -> DataFrame:
    """Add `arrival`, a unique sort key that orders a batch of lines by arrival.

    Feed table lines use `line_no`. Captured lines must come directly from the file scan, because
    their ordering relies on each file block being read sequentially.
    """
    if "line_no" in lines.columns:
        return lines.withColumns(
            {"arrival": F.col("line_no"), "file": F.lit(None).cast("string")}
        )
    arrival_key = F.struct(
        "file", "block_start", F.monotonically_increasing_id().alias("place")
    )
    keyed_df = lines.withColumns(
        {"arrival": arrival_key, "line_no": F.lit(None).cast("bigint")}
    )
    return keyed_df.drop("block_start")


def repartition_small_scan(lines: DataFrame, order_col: str) -> DataFrame:
    """Repartition a small scan across more cores, since decoding costs far more than the shuffle.

    A Parquet row group is read by a single task regardless of its size. A scan with more splits
    than cores already uses every core and is returned without a shuffle.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_splits = lines.rdd.getNumPartitions()
    if not 0 < num_splits <= num_cores:
        return lines
    return lines.repartition(min(num_cores, num_splits * _CORES_PER_SPLIT), order_col)
