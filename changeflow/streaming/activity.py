"""Maintain per-minute activity by event time, deduplicated by event id.

The earliest record for each id is held in Spark's keyed state, without a watermark. Each
micro-batch writes only deltas: a new id increments its minute, and a duplicate with an earlier
arrival number retracts and replaces the previously counted record. The result is therefore
independent of the order in which deliveries are processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY_SECONDS, HOUR_SECONDS, truncate_to_minute
from changeflow.functions.measures import sum_or_zero, sum_columns
from changeflow.operators.decoding import flatten_events
from changeflow.scratch import Scratch
from changeflow.stores.layouts import TimePartitioner, SumAggregator, Table
from changeflow.stores.store import TableChange, Store
from changeflow.streaming.runner import UNTIL_DRAINED, CommitFn, RunLimits, run_stream

_DAILY_PARTITIONING = TimePartitioner("minute_ts", DAY_SECONDS)
_USER_MINUTE_KEY = ["minute_ts", "user"]


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    record = F.struct("arrival_no", "minute_ts", "user", "bot")
    earliest_df = deliveries.groupBy("id").agg(
        F.min_by(record, "arrival_no").alias("copy")
    )
    return earliest_df.select("id", "copy.*")


MINUTE_ACTIVITY = Table(
    "minute_activity",
    "minute_ts timestamp, events bigint, user_count bigint, bots bigint, humans bigint",
    _DAILY_PARTITIONING,
    fold=SumAggregator("events", "user_count", "bots", "humans"),
)
_COUNTED_EVENTS = Table(
    "minute_activity_ids",
    "id string, arrival_no bigint, minute_ts timestamp, user string, bot boolean",
)
_USER_MINUTES = Table(
    "minute_activity_users",
    "minute_ts timestamp, user string, events bigint",
    TimePartitioner("minute_ts", HOUR_SECONDS),
    fold=SumAggregator("events"),
)


def _stream_earliest_records(deliveries: DataFrame) -> DataFrame:
    """Emit each id's earliest record when it changes; `displaces` flags replacements."""
    batch_ts = F.current_timestamp().alias("batch")
    record = F.struct(
        "arrival_no", truncate_to_minute("dt"), "user", "bot", batch_ts
    ).alias("copy")
    return (
        flatten_events(deliveries)
        .select("id", record)
        .groupBy("id")
        .agg(
            F.min("copy").alias("winner"),
            F.min("copy.batch").alias("first_batch"),
            F.max("copy.batch").alias("last_batch"),
        )
        .filter(F.col("winner.batch") == F.col("last_batch"))
        .select(
            "id",
            "winner.*",
            (F.col("first_batch") != F.col("last_batch")).alias("displaces"),
        )
        .drop("batch")
    )


def _find_superseded_records(store: Store, earliest_df: DataFrame) -> DataFrame:
    """Return the previously counted records to retract. In-order batches skip the table scan."""
    replacements_df = earliest_df.filter("displaces")
    counted_df = store.scan(
        _COUNTED_EVENTS, () if replacements_df.count() == 0 else None
    )
    return _deduplicate_deliveries(counted_df.join(replacements_df, "id", "left_semi"))


def _compute_user_minute_deltas(
    earliest_df: DataFrame, superseded_df: DataFrame
) -> DataFrame:
    additions_df = earliest_df.drop("displaces").withColumn("sign", F.lit(1))
    retractions_df = superseded_df.withColumn("sign", F.lit(-1))
    sign, is_bot = F.col("sign"), F.col("bot")
    return (
        additions_df.unionByName(retractions_df)
        .groupBy(*_USER_MINUTE_KEY)
        .agg(
            F.sum(sign).alias("events"),
            sum_or_zero(F.when(is_bot, sign)).alias("bots"),
            sum_or_zero(F.when(~is_bot, sign)).alias("humans"),
        )
    )


def _compute_minute_deltas(store: Store, user_deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per minute. A user is counted while their event count there is positive."""
    hour_partitions = _USER_MINUTES.partitions_of(user_deltas_df)
    previous_df = store.read(_USER_MINUTES, hour_partitions).withColumnRenamed(
        "events", "had"
    )
    previous_count = F.coalesce("had", F.lit(0))
    user_count_delta = (previous_count + F.col("events") > 0).cast("int") - (
        previous_count > 0
    ).cast("int")
    return (
        user_deltas_df.join(previous_df, _USER_MINUTE_KEY, "left")
        .groupBy("minute_ts")
        .agg(
            sum_or_zero(F.when(F.col("user").isNotNull(), user_count_delta)).alias(
                "user_count"
            ),
            *sum_columns("events", "bots", "humans"),
        )
    )


def minute_activity(store: Store) -> DataFrame:
    """Read the event, distinct user, bot and human counts for each minute that has events."""
    return store.read(MINUTE_ACTIVITY).filter(F.col("events") > 0)


def keep_minute_activity(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Incrementally update the `minute_activity` table from a delivery stream and return it."""

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with Scratch(store.spark, "batch") as scratch:
            earliest_df = scratch.save(batch_df)
            user_deltas_df = scratch.save(
                _compute_user_minute_deltas(
                    earliest_df, _find_superseded_records(store, earliest_df)
                )
            )
            commit(
                TableChange(_COUNTED_EVENTS, earliest_df),
                TableChange(_USER_MINUTES, user_deltas_df),
                TableChange(
                    MINUTE_ACTIVITY, _compute_minute_deltas(store, user_deltas_df)
                ),
            )

    run_stream(
        store,
        MINUTE_ACTIVITY.name,
        _stream_earliest_records(deliveries),
        process_batch,
        limits,
    )
    return minute_activity(store)
