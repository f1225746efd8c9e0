"""Deduplicate events by id, keeping the first valid arrival.

Only the id and arrival order columns are shuffled, with map-side aggregation per id. The result
contains only the duplicate ids and is normally small enough to broadcast, which avoids shuffling
full event rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.measures import sum_or_zero
from changeflow.operators.decoding import (
    Status,
    accepted,
    check_constraints,
    is_accepted,
    validate_envelope,
)
from changeflow.operators.skew import can_broadcast, skew_join_summary
from changeflow.scratch import Scratch


def _can_broadcast(ids: DataFrame, id_bytes: int | None) -> bool:
    """Return whether broadcast joins are enabled and `ids` is small enough to broadcast."""
    threshold = ids.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return not threshold.startswith("-") and can_broadcast(ids, id_bytes)


def find_duplicate_ids(
    events: DataFrame,
    order_col: str,
    existing: DataFrame | None = None,
    id_bytes: int | None = None,
) -> DataFrame:
    """Return the ids in `events` that occur more than once or also appear in `existing`.

    `copies` is the number of events with the id. `winner` is the `order_col` value of the row to
    keep, or null if the id is already stored. When `existing` is given, the size of the incoming
    ids is measured first, unless `id_bytes` provides an upper bound.
    """
    occurrences = events.select("id", order_col)
    if existing is not None:
        ids = occurrences.select("id")
        # Without a hint, Spark estimates from compressed file sizes and broadcasts millions of ids.
        join_strategy = "broadcast" if _can_broadcast(ids, id_bytes) else "merge"
        # This join lets Spark filter the stored ids at the scan instead of shuffling them all.
        stored_ids = existing.select("id").join(ids.hint(join_strategy), "id")
        occurrences = occurrences.unionByName(stored_ids, allowMissingColumns=True)
    order_to_keep = F.when(F.count(order_col) == F.count("*"), F.min(order_col))
    return (
        occurrences.groupBy("id")
        .agg(
            F.count("*").alias("claims"),
            F.count(order_col).alias("copies"),
            order_to_keep.alias("winner"),
        )
        .filter((F.col("claims") > 1) & (F.col("copies") > 0))
        .drop("claims")
    )


def mark_duplicates(
    checked: DataFrame,
    order_col: str,
    duplicate_ids: DataFrame,
    duplicate_id_bytes: int | None = None,
) -> DataFrame:
    """Set status `duplicate` on accepted rows with an id in `duplicate_ids`, except the `winner`."""
    keyed_rows = checked.withColumn("claim", F.when(is_accepted(), F.col("id")))
    duplicate_lookup = duplicate_ids.withColumnRenamed("id", "claim")
    is_duplicate = F.col("copies").isNotNull() & ~F.col("winner").eqNullSafe(
        F.col(order_col)
    )
    return (
        skew_join_summary(
            keyed_rows,
            duplicate_lookup,
            ["claim"],
            "copies",
            order_col,
            duplicate_id_bytes,
        )
        .withColumn(
            "status", F.when(is_duplicate, Status.DUPLICATE).otherwise(F.col("status"))
        )
        .select(checked.columns)
    )


def dedup_events(
    events: DataFrame, order_col: str, existing: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per id by `order_col`, which must be unique. Drop ids in `existing`."""
    duplicate_ids = Scratch(events.sparkSession, "dedup").save(
        find_duplicate_ids(events, order_col, existing)
    )
    candidates = events.withColumn("status", F.lit(Status.ACCEPTED))
    return accepted(mark_duplicates(candidates, order_col, duplicate_ids))


def count_by_status(checked: DataFrame) -> DataFrame:
    """Count data lines per status."""
    return checked.groupBy("status").agg(F.count("*").alias("lines"))


def reconcile_counted_and_stored(
    deliveries: DataFrame, existing: DataFrame
) -> DataFrame:
    """Reconcile counter totals with the event table, per wiki and type.

    Each counted delivery is classified as `rejected` (invalid), `replayed` (already in the table),
    `repeated` (duplicated within `deliveries`) or `stored`. Input is pre-aggregated to one row per
    id, wiki and type before the join and the window.
    """
    id_counts = (
        check_constraints(validate_envelope(deliveries))
        .groupBy(F.when(is_accepted(), F.col("id")).alias("id"), "wiki", "type")
        .agg(F.count("*").alias("copies"), F.min("arrival_no").alias("first_here"))
        .join(existing.select("id", F.lit(True).alias("in_table")), "id", "left")
        .withColumn(
            "first_anywhere", F.min("first_here").over(Window.partitionBy("id"))
        )
    )
    is_new = F.col("id").isNotNull() & F.col("in_table").isNull()
    stored_count = F.count_if(is_new & (F.col("first_here") == F.col("first_anywhere")))

    def count_deliveries_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    return id_counts.groupBy("wiki", "type").agg(
        F.sum("copies").alias("counted"),
        count_deliveries_if(F.col("id").isNull()).alias("rejected"),
        count_deliveries_if(F.col("in_table")).alias("replayed"),
        (count_deliveries_if(is_new) - stored_count).alias("repeated"),
        stored_count.alias("stored"),
    )
