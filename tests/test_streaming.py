"""Tests that streaming jobs match their batch results despite out-of-order input and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from changeflow.operators import counters, decoding, rolling, time_series
from changeflow.plans import behavior_sql, live_sql
from changeflow.schemas import DELIVERY_SCHEMA, FEED_LINE_SCHEMA
from changeflow.sources.tables import (
    TABLE_SCHEMAS,
    read_deliveries,
    read_feed,
    stream_table,
)
from changeflow.stores.store import StreamProgress, Store
from changeflow.streaming import activity, event_time, followups, watermarked, windows
from changeflow.streaming import counters as live
from changeflow.streaming.counters import ARRIVAL_TIME_COLUMN
from changeflow.streaming.runner import RunLimits
from tests.samples import (
    generate_edge_case_deliveries,
    generate_edge_case_events,
    generate_edge_case_feed,
)
from tests.support import (
    assert_matches_sql,
    at,
    bag,
    write_parquet_files,
    split_into_chunks,
    make_plan_params,
    rows,
)


def keep_top_users(*args):
    return counters.top_users_all_time(live.keep_total_board(*args))


DELIVERY_JOBS = [
    (live.keep_minute_counters, live_sql.COUNTERS_BY_MINUTE),
    (live.keep_day_counters, live_sql.COUNTERS_BY_DAY),
    (live.keep_total_counters, live_sql.COUNTERS_ALL_TIME),
    (live.keep_minute_boards, live_sql.USER_COUNTS_BY_MINUTE),
    (live.keep_day_boards, live_sql.USER_COUNTS_BY_DAY),
    (keep_top_users, live_sql.TOP_USERS_ALL_TIME),
    (windows.publish_sliding_counters, live_sql.STREAM_SLIDING_COUNTERS),
    (windows.publish_top_users, live_sql.STREAM_ROLLING_TOP_USERS),
    (windows.publish_wiki_spike_scores, live_sql.STREAM_WIKI_SPIKE_SCORES),
    (windows.publish_burst_alerts, live_sql.STREAM_BURST_ALERTS),
    (activity.keep_minute_activity, live_sql.STREAM_EVENT_TIME_ACTIVITY),
]
EVENT_JOBS = [
    (event_time.keep_page_state, behavior_sql.STREAM_PAGE_STATE),
    (event_time.keep_user_sessions, behavior_sql.STREAM_USER_SESSIONS),
    (followups.keep_filter_followups, behavior_sql.STREAM_FILTER_HIT_FOLLOWUPS),
]


@pytest.fixture(scope="module")
def shuffled_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shuffled")
    tables = {
        "raw_events": generate_edge_case_events(400, minutes=600),
        "change_events": generate_edge_case_deliveries(400),
    }
    for name, records in tables.items():
        # The last file covers only a short time range, so most published rows must be preserved.
        last_batch = records[200:220]
        remaining = records[:200] + records[220:]
        random.Random(3).shuffle(remaining)
        write_parquet_files(
            data_dir / f"{name}.parquet",
            [*split_into_chunks(remaining, 2), last_batch],
            TABLE_SCHEMAS[name],
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def ordered_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("ordered")
    write_parquet_files(
        data_dir / "change_events.parquet",
        split_into_chunks(generate_edge_case_deliveries(300), 2),
        DELIVERY_SCHEMA,
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement"), make_plan_params(DELIVERY_JOBS + EVENT_JOBS)
)
def test_restarted_job_matches_sql(spark, store, shuffled_dir, job, statement):
    table = "raw_events" if (job, statement) in EVENT_JOBS else "change_events"
    stream = stream_table(spark, shuffled_dir, table, files_per_batch=1)
    job(store, stream, RunLimits(batches=1))
    assert [progress.batch for progress in store.streams.values()] == [0]
    assert (
        assert_matches_sql(
            job(Store(spark, store.root), stream), shuffled_dir, statement
        )
        > 0
    )


def test_counters_from_raw_feed_stream_match_batch(spark, store, tmp_path):
    write_parquet_files(
        tmp_path / "feed_lines.parquet",
        split_into_chunks(generate_edge_case_feed(100), 2),
        FEED_LINE_SCHEMA,
    )
    payloads = decoding.extract_sse_payloads(
        stream_table(spark, tmp_path, "feed_lines")
    )
    deliveries = decoding.validate_envelope(decoding.parse_events(payloads))
    countable_df = decoding.countable(decoding.decode_lines(read_feed(spark, tmp_path)))
    expected = bag(counters.counters_all_time(countable_df))
    assert expected and bag(live.keep_total_counters(store, deliveries)) == expected


def test_missing_checkpoint_raises_instead_of_reprocessing(spark, store, ordered_dir):
    store.commit(
        streams={live.TOTAL_LEADERBOARD.name: StreamProgress("streams/lost", 4)}
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        live.keep_total_board(store, stream_table(spark, ordered_dir, "change_events"))


def test_keyed_state_recovers_from_crash_between_commit_and_checkpoint(
    spark, store, ordered_dir, monkeypatch
):
    stream = stream_table(spark, ordered_dir, "change_events", files_per_batch=1)
    original_commit = store.commit

    def commit_then_crash(*changes, **kwargs):
        original_commit(*changes, **kwargs)
        if changes:
            raise OSError("the machine is gone")

    monkeypatch.setattr(store, "commit", commit_then_crash)
    with pytest.raises(OSError):
        activity.keep_minute_activity(store, stream)
    activity_df = activity.keep_minute_activity(Store(spark, store.root), stream)
    assert (
        assert_matches_sql(
            activity_df, ordered_dir, live_sql.STREAM_EVENT_TIME_ACTIVITY
        )
        > 0
    )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_future_dated_row_does_not_suppress_alerts(
    spark, store, tmp_path, files_per_batch
):
    start = at("2024-01-01 23:58:00")
    burst_rows = [{"type": "edit", "wiki": "en", ARRIVAL_TIME_COLUMN: start}] * 5
    future_rows = [
        {"type": "edit", "wiki": "de", ARRIVAL_TIME_COLUMN: start + timedelta(days=400)}
    ]
    write_parquet_files(
        tmp_path / "change_events.parquet",
        [future_rows, burst_rows[:3], burst_rows[3:]],
        DELIVERY_SCHEMA,
    )
    stream = stream_table(
        spark, tmp_path, "change_events", files_per_batch=files_per_batch
    )
    expected = [
        ("en", start + timedelta(minutes=offset), 5, 5, 12) for offset in range(5)
    ]
    assert sorted(rows(windows.publish_burst_alerts(store, stream))) == expected


def boards_at_once(deliveries):
    return counters.user_counts_by_minute(deliveries, ARRIVAL_TIME_COLUMN)


def users_at_once(deliveries):
    return time_series.distinct_users_per_minute(
        deliveries.withColumnRenamed(ARRIVAL_TIME_COLUMN, "dt")
    )


def sums_at_once(deliveries):
    return rolling.sliding_counters(
        counters.counters_by_minute(deliveries, ARRIVAL_TIME_COLUMN), [5]
    )


@pytest.mark.parametrize(
    ("streamed", "batch"),
    [
        (watermarked.minute_boards, boards_at_once),
        (watermarked.distinct_users, users_at_once),
        (watermarked.sliding_counters, sums_at_once),
    ],
)
def test_finalized_windows_are_emitted_once(
    spark, ordered_dir, tmp_path, streamed, batch
):
    stream = stream_table(spark, ordered_dir, "change_events", files_per_batch=1)
    writer = streamed(stream, lateness_seconds=60).writeStream.trigger(
        availableNow=True
    )
    output_path = str(tmp_path / "output")
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    emitted_df = spark.read.parquet(output_path)
    deliveries = read_deliveries(spark, ordered_dir)
    [(max_arrival_time,)] = rows(deliveries.agg(F.max(ARRIVAL_TIME_COLUMN)))
    is_finalized = F.col("minute_ts") < max_arrival_time - timedelta(minutes=5)
    expected = bag(batch(deliveries).select(emitted_df.columns).filter(is_finalized))
    assert expected and bag(emitted_df.filter(is_finalized)) == expected


def test_late_rows_update_minute_counter_until_state_expires(spark, tmp_path):
    start = generate_edge_case_deliveries(8)[0][ARRIVAL_TIME_COLUMN].replace(
        second=0, microsecond=0
    )
    minute_offsets = [[0, 100], [0], [200], [201], [0]]
    batches = [
        [
            {"type": "x", ARRIVAL_TIME_COLUMN: start + timedelta(minutes=m)}
            for m in offsets
        ]
        for offsets in minute_offsets
    ]
    write_parquet_files(tmp_path / "change_events.parquet", batches, DELIVERY_SCHEMA)
    stream = stream_table(spark, tmp_path, "change_events", files_per_batch=1)
    updates = []
    (
        watermarked.minute_counters(stream)
        .filter(counters.is_total_metric())
        .writeStream.foreachBatch(lambda batch_df, _: updates.extend(rows(batch_df)))
        .trigger(availableNow=True)
        .start(outputMode="update", checkpointLocation=str(tmp_path / "checkpoint"))
        .awaitTermination()
    )
    assert [value for minute, *_, value in updates if minute == start] == [1, 2]
