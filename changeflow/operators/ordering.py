"""Skew-resistant ranking, lag, rolling window and percentile operators.

A plain window function sorts all rows of a key in a single task. These helpers return the same
results while bounding each task's input independently of the key's row count.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY_SECONDS, MINUTE_SECONDS, period_number
from changeflow.functions.measures import sum_columns
from changeflow.operators.skew import build_hot_key_predicate


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based row number in `position`.

    Spark pushes the filter down as a group limit before the shuffle, so each group receives at
    most `limit` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_count_rank(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add `rank`, defined as 1 plus the number of rows in the group with a larger count.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, regardless of the number of rows.
    """
    higher_counts_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            *keys,
            count_col,
            (F.coalesce(F.sum("_ties").over(higher_counts_window), F.lit(0)) + 1).alias(
                "rank"
            ),
        )
    )
    return df.join(ranks, [*keys, count_col])


def _lag_struct(
    window: WindowSpec, order_by: Sequence[str], lag_cols: Sequence[str]
) -> Column:
    lagged = F.struct(*(F.lag(name).over(window).alias(name) for name in lag_cols))
    return F.when(F.lag(order_by[0]).over(window).isNotNull(), lagged)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the previous row's `lag_cols` (null for a key's first row).

    `order_by` must be non-null and unique within a key. Hot keys are first detected by sampling.
    Only their rows use the more expensive `with_previous_row_range_partitioned`; all other rows
    are shuffled once.
    """
    previous = _lag_struct(
        Window.partitionBy(*keys).orderBy(*order_by), order_by, lag_cols
    )
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.withColumn("previous", previous)
    non_skewed_df = df.filter(~is_hot_key).withColumn("previous", previous)
    return non_skewed_df.unionByName(
        with_previous_row_range_partitioned(
            df.filter(is_hot_key), keys, order_by, lag_cols
        )
    )


def with_previous_row_range_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Compute `with_previous_row` for arbitrarily large keys, or with no partition key.

    Rows are split into evenly sized range partitions that are sorted independently. Only a key's
    first and last row in each partition go to a single task, to resolve the lag across partitions.
    """
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order_by)
    lag_lead_cols = {
        "previous": _lag_struct(partition_window, order_by, lag_cols),
        "_next": F.lead(order_by[0]).over(partition_window),
    }
    is_interior_row = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    return (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(lag_lead_cols)
        .withColumn("_inner_slice", F.when(is_interior_row, F.col("_slice")))
        .withColumn(
            "previous",
            F.coalesce("previous", _lag_struct(boundary_window, order_by, lag_cols)),
        )
        .drop("_slice", "_next", "_inner_slice")
    )


def with_rolling_aggregates(
    minute_buckets: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, tuple[Column, int]],
) -> DataFrame:
    """Add aggregates over trailing time windows ending at each row's `minute_ts`.

    `minute_buckets` has one row per key and minute. `aggregates` maps each output column to its
    aggregate expression and window size in minutes. Rows are partitioned by day; a row needed by
    the next day's windows is replicated into that partition as lookback data.
    """
    lookback_seconds = (
        max(window_minutes for _, window_minutes in aggregates.values()) - 1
    ) * MINUTE_SECONDS
    row_day = period_number("minute_ts", DAY_SECONDS)
    last_day = F.floor((F.unix_seconds("minute_ts") + lookback_seconds) / DAY_SECONDS)
    day_window = Window.partitionBy(*keys, "_day").orderBy("_minute")
    return (
        minute_buckets.withColumn("_minute", period_number("minute_ts", MINUTE_SECONDS))
        .withColumn("_day", F.explode(F.sequence(row_day, last_day)))
        .withColumns(
            {
                name: aggregate.over(day_window.rangeBetween(1 - window_minutes, 0))
                for name, (aggregate, window_minutes) in aggregates.items()
            }
        )
        .filter(F.col("_day") == row_day)
        .drop("_minute", "_day")
    )


def explode_sliding_windows(
    minute_buckets: DataFrame, window_minutes: Column | int
) -> DataFrame:
    """Explode each row into one row per sliding window that contains its minute.

    `minute_ts` becomes the window's last minute, and `minutes_ago` is the row's offset from it.
    """
    window_end_seconds = (
        F.unix_seconds("minute_ts") + F.col("minutes_ago") * MINUTE_SECONDS
    )
    return minute_buckets.withColumn(
        "minutes_ago", F.explode(F.sequence(F.lit(0), F.lit(window_minutes) - 1))
    ).withColumn("minute_ts", F.timestamp_seconds(window_end_seconds))


def compute_exact_percentiles(
    histogram: DataFrame,
    key: str,
    percentiles: dict[str, int],
    bin_width: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key without sorting all of the key's values.

    `histogram` contains the nullable key, an integer `value` and its frequency in `rows`. Each
    percentile is the value at rank ceil(total rows * percentile / 100). Cumulative counts per bin
    locate each rank, and only bins containing one are sorted; a bin has at most `bin_width` values.
    The result also includes the sums of `rows` and the `totals` columns.
    """
    sum_cols = ["rows", *totals]
    binned_df = histogram.withColumns(
        {
            "_key": F.struct(key),
            "_band": F.col("value") - F.pmod("value", F.lit(bin_width)),
        }
    )
    rank_conditions = {
        name: F.expr(f"(_sums.rows * {percentile:d} + 99) div 100 - _before").between(
            1, F.col("rows")
        )
        for name, percentile in percentiles.items()
    }
    key_window = Window.partitionBy("_key")
    target_bins = (
        binned_df.groupBy("_key", "_band")
        .agg(*sum_columns(*sum_cols))
        .withColumn(
            "_sums", F.struct(*(F.sum(c).over(key_window).alias(c) for c in sum_cols))
        )
        .withColumn(
            "_before", F.sum("rows").over(key_window.orderBy("_band")) - F.col("rows")
        )
        .filter(reduce(or_, rank_conditions.values()))
        .drop(*sum_cols)
    )
    bin_window = Window.partitionBy("_key", "_band").orderBy("value")
    return (
        binned_df.join(target_bins, ["_key", "_band"])
        .withColumn(
            "_before", F.col("_before") + F.sum("rows").over(bin_window) - F.col("rows")
        )
        .groupBy(key, "_sums")
        .agg(
            *(
                F.max(F.when(condition, F.col("value"))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
        .select(key, "_sums.*", *percentiles)
    )
