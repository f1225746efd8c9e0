"""Maintain counters and leaderboards by arrival time from a stream of deliveries.

Each micro-batch is aggregated independently and appended to a stored table. The queries are
stateless, so there is no watermark and late data is never dropped. Each job returns its table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR_SECONDS
from changeflow.operators import counters
from changeflow.stores.layouts import TimePartitioner, SumAggregator, Table
from changeflow.stores.store import Store
from changeflow.streaming.runner import (
    UNTIL_DRAINED,
    RunLimits,
    run_incremental_aggregation,
)

ARRIVAL_TIME_COLUMN = "received_at"
HOURLY_PARTITIONING = TimePartitioner("minute_ts", HOUR_SECONDS)

METRIC_SCHEMA = "metric_group string, metric_name string, value bigint"
USER_SCHEMA = "user string, events bigint"


def _day_partition() -> Column:
    return F.unix_date("day")


MINUTE_COUNTERS = Table(
    "minute_counters",
    f"minute_ts timestamp, {METRIC_SCHEMA}",
    HOURLY_PARTITIONING,
    fold=SumAggregator("value"),
)
DAY_COUNTERS = Table(
    "day_counters",
    f"day date, {METRIC_SCHEMA}",
    _day_partition,
    fold=SumAggregator("value"),
)
TOTAL_COUNTERS = Table("total_counters", METRIC_SCHEMA, fold=SumAggregator("value"))
MINUTE_LEADERBOARDS = Table(
    "minute_boards",
    f"minute_ts timestamp, {USER_SCHEMA}",
    HOURLY_PARTITIONING,
    ("minute_ts",),
    SumAggregator("events"),
)
DAY_LEADERBOARDS = Table(
    "day_boards",
    f"day date, {USER_SCHEMA}",
    _day_partition,
    fold=SumAggregator("events"),
)
TOTAL_LEADERBOARD = Table("total_board", USER_SCHEMA, fold=SumAggregator("events"))


def select_metric_inputs(deliveries: DataFrame) -> DataFrame:
    """Select the rows and columns counters need. Spark cannot prune from inside `foreachBatch`."""
    return counters.filter_typed_events(deliveries).select(
        ARRIVAL_TIME_COLUMN, *counters.metric_input_columns(deliveries)
    )


def select_leaderboard_inputs(deliveries: DataFrame) -> DataFrame:
    """Select the rows and columns leaderboards need."""
    return counters.filter_leaderboard_events(deliveries).select(
        ARRIVAL_TIME_COLUMN, "type", "user"
    )


def keep_minute_counters(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain metric counts per minute."""
    aggregate = partial(counters.counters_by_minute, time=ARRIVAL_TIME_COLUMN)
    return run_incremental_aggregation(
        store, MINUTE_COUNTERS, select_metric_inputs(deliveries), aggregate, limits
    )


def keep_day_counters(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain metric counts per UTC date."""
    aggregate = partial(counters.counters_by_day, time=ARRIVAL_TIME_COLUMN)
    return run_incremental_aggregation(
        store, DAY_COUNTERS, select_metric_inputs(deliveries), aggregate, limits
    )


def keep_total_counters(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain cumulative metric counts since the start of the stream."""
    aggregate = counters.counters_all_time
    return run_incremental_aggregation(
        store, TOTAL_COUNTERS, select_metric_inputs(deliveries), aggregate, limits
    )


def keep_minute_boards(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain delivery counts per user and minute."""
    aggregate = partial(counters.user_counts_by_minute, time=ARRIVAL_TIME_COLUMN)
    return run_incremental_aggregation(
        store,
        MINUTE_LEADERBOARDS,
        select_leaderboard_inputs(deliveries),
        aggregate,
        limits,
    )


def keep_day_boards(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain delivery counts per user and UTC date."""
    aggregate = partial(counters.user_counts_by_day, time=ARRIVAL_TIME_COLUMN)
    return run_incremental_aggregation(
        store,
        DAY_LEADERBOARDS,
        select_leaderboard_inputs(deliveries),
        aggregate,
        limits,
    )


def keep_total_board(
    store: Store, deliveries: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain cumulative delivery counts per user. The leaderboard is not limited to a top N."""
    aggregate = counters.user_counts_all_time
    return run_incremental_aggregation(
        store,
        TOTAL_LEADERBOARD,
        select_leaderboard_inputs(deliveries),
        aggregate,
        limits,
    )
