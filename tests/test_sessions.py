"""Sessions stored in daily partitions must match sessionizing all events at once."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from changeflow.operators import users
from changeflow.stores.layouts import SumAggregator, Table
from changeflow.stores.store import TableChange
from changeflow.streaming.event_time import USER_SESSIONS

MIDNIGHT = datetime(2025, 3, 11, tzinfo=UTC)
GAP, DAY = users.SESSION_GAP_SECONDS, 86_400

# Event times per user, as offsets in seconds from midnight.
ACTION_OFFSETS = {
    "gap before": [-GAP, 0],
    "gap after": [-1, GAP - 1],
    "just too long": [-1, GAP],
    "never rests": list(range(-GAP, 2 * DAY + 1, GAP)),
    "both ends": [0, DAY // 2, DAY // 2, DAY - 1],
}


def test_daily_sessions_are_merged_across_midnight(spark, store):
    events = [
        (user, MIDNIGHT + timedelta(seconds=offset), "edit", 1)
        for user, offsets in ACTION_OFFSETS.items()
        for offset in offsets
    ]
    for batch in (events[::2], events[1::2]):
        batch_df = spark.createDataFrame(
            batch, "user string, dt timestamp, type string, length int"
        )
        store.commit(TableChange(USER_SESSIONS, users.daily_sessions(batch_df)))
    start, end = (
        F.unix_seconds(f"session_{bound}") - MIDNIGHT.timestamp()
        for bound in ("start", "end")
    )
    sessions_df = users.merge_sessions_across_midnight(store.read(USER_SESSIONS))
    assert sorted(
        map(tuple, sessions_df.select("user", start, end, "events").collect())
    ) == [
        ("both ends", 0, 0, 1),
        ("both ends", DAY // 2, DAY // 2, 2),
        ("both ends", DAY - 1, DAY - 1, 1),
        ("gap after", -1, GAP - 1, 2),
        ("gap before", -GAP, 0, 2),
        ("just too long", -1, -1, 1),
        ("just too long", GAP, GAP, 1),
        ("never rests", -GAP, 2 * DAY, 98),
    ]


def test_read_merges_only_partitions_with_multiple_writes(spark, store):
    merged_days = set()

    def record_and_merge(df):
        merged_days.update(row.day for row in df.collect())
        return SumAggregator("n")(df)

    table = Table(
        "daily", "day bigint, n bigint", lambda: F.col("day"), fold=record_and_merge
    )
    for batch in ([(1, 10), (2, 20)], [(2, 1), (3, 30)]):
        store.commit(TableChange(table, spark.createDataFrame(batch, table.schema)))
    assert sorted(map(tuple, store.read(table).collect())) == [
        (1, 10),
        (2, 21),
        (3, 30),
    ]
    assert merged_days == {2}
