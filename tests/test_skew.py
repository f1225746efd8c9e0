"""No single task may receive all rows of a hot key that accounts for a third of the table."""

import pytest
from pyspark.sql import functions as F

from changeflow.operators import ordering, skew
from tests.support import rows

NUM_ROWS = 3000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a third are null, and the rest are unique."""
    remainder = F.col("id") % 3
    return spark.range(NUM_ROWS).withColumn(
        "key", F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    )


def get_max_task_rows(df) -> int:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.struct("*"))
    )
    return max(row[1] for row in partition_stats_df.collect())


def test_large_summary_is_joined_in_balanced_tasks(lopsided, as_if_large):
    summary_df = lopsided.dropna().groupBy("key").count()
    joined_df = skew.skew_join_summary(lopsided, summary_df, ["key"], "count", "id")
    expected = [(n, [NUM_ROWS // 3, 1, None][n % 3]) for n in range(NUM_ROWS)]
    assert sorted(rows(joined_df.select("id", "count"))) == expected
    assert get_max_task_rows(joined_df) < NUM_ROWS / 5


def test_summary_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.can_broadcast(spark.range(10).withColumn("name", F.lit("x" * 100)))
    assert not skew.can_broadcast(spark.range(10).withColumn("name", F.lit("x" * 1000)))
    assert not skew.can_broadcast(spark.range(1000))
    assert not skew.can_broadcast(
        spark.range(1).selectExpr("sequence(0, 1000) AS numbers")
    )


def test_hot_key_predicate_matches_only_the_hot_key(spark):
    skewed_df = spark.range(900_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert (
        skewed_df.filter(skew.build_hot_key_predicate(skewed_df, ["key"])).count()
        == 300_000
    )
    assert skew.build_hot_key_predicate(skewed_df, ["id"]) is None


def test_previous_row_lookup_splits_hot_key_across_tasks(lopsided, as_if_large):
    lagged_df = ordering.with_previous_row(lopsided, ["key"], ["id"], ["id"])
    expected = [(n, n - 3 if n % 3 != 1 and n >= 3 else None) for n in range(NUM_ROWS)]
    assert (
        sorted(rows(lagged_df.select("id", F.col("previous.id").alias("before"))))
        == expected
    )
    hot_key_df = lagged_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    assert len({row.task for row in hot_key_df.collect()}) > 2
