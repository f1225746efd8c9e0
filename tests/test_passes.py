"""Test how many passes the event-writing jobs make over their input. All data is synthetic."""

from collections import Counter
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.jobs import loading, maintenance
from changeflow.operators import skew
from changeflow.schemas import EVENT_SCHEMA, FEED_LINE_SCHEMA
from changeflow.scratch import Scratch
from changeflow.sources.lines import with_arrival_order
from changeflow.stores.event_table import EVENTS, REJECTED_EVENTS, stored_events
from changeflow.stores.store import TableChange
from tests.samples import REFERENCE_TIME, make_data_line, make_feed
from tests.support import (
    bag,
    write_parquet_files,
    make_event,
    make_events_df,
    make_df,
    get_physical_plan,
    rows,
)
from tests.test_ingest import die, run, read_titles


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each sort task to about 400 events with no text content."""
    monkeypatch.setattr(skew, "_SORT_BYTES", 100_000)


def test_large_write_scans_input_twice(spark, store, small_tasks):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    events_df = make_events_df(
        spark,
        [make_event(dt=REFERENCE_TIME + timedelta(minutes=n)) for n in range(1000)],
    )
    store.commit(
        TableChange(EVENTS, events_df.mapInArrow(count_rows, events_df.schema))
    )
    assert bag(stored_events(store)) == bag(events_df)
    assert rows_read.value == 2 * 1000


def test_write_tasks_are_balanced_despite_timestamp_skew(spark, store, small_tasks):
    background_events = [
        make_event(dt=REFERENCE_TIME - timedelta(hours=1 + n % 20)) for n in range(500)
    ]
    store.commit(
        TableChange(
            EVENTS,
            make_events_df(
                spark, background_events + [make_event(dt=REFERENCE_TIME)] * 1500
            ),
        )
    )
    files = stored_events(store).inputFiles()
    rows_per_task = Counter()
    for file in files:
        rows_per_task[file.rpartition("/")[2]] += pq.read_metadata(
            urlparse(file).path
        ).num_rows
    assert len(rows_per_task) == 5 and all(
        350 < n_rows < 450 for n_rows in rows_per_task.values()
    )
    assert len(files) < len(store.folders(EVENTS)) + len(rows_per_task)


def test_large_restore_preserves_duplicate_and_edge_case_rows(
    spark, store, small_tasks
):
    timestamps = [
        None,
        REFERENCE_TIME,
        REFERENCE_TIME.replace(year=1960),
        REFERENCE_TIME.replace(year=9999),
    ]
    records = [
        make_event(id=[None, "", f"e{n}"][n % 3], dt=timestamps[n % 4])
        for n in range(1200)
    ]
    events_df = make_df(spark, records * 2, EVENT_SCHEMA)
    maintenance.restore(store, events=events_df)
    is_valid = F.col("id").isNotNull() & F.col("dt").isNotNull()
    assert bag(stored_events(store)) == bag(events_df.filter(is_valid))
    assert bag(store.read(REJECTED_EVENTS)) == bag(events_df.filter(~is_valid))


def test_empty_write_creates_no_partition_directory(spark, store):
    store.commit(TableChange(EVENTS, make_events_df(spark, [])))
    assert store.has(EVENTS) and not store.folders(EVENTS)


def test_ingest_runs_no_extra_query_to_measure_batch_size(
    spark, store, tmp_path, monkeypatch
):
    lines = make_feed(
        [
            make_data_line("a"),
            "data: {",
            make_data_line("a", title="again"),
            make_data_line("b"),
        ]
    )
    input_dir = write_parquet_files(
        tmp_path / "inbox", [lines[:2], lines[2:]], FEED_LINE_SCHEMA
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow"):
            patch.setattr(type(spark.range(0)), action, die)
        store = run(store, input_dir, expire_minutes=False)
    assert read_titles(store) == {"a": "Tide", "b": "Tide"}


@pytest.mark.parametrize("texts", [[], [None], ["", None, "é" * 500, "é" * 500]])
def test_size_observed_during_save_matches_estimate(spark, texts):
    input_df = make_df(spark, [{"text": text} for text in texts], "text string")
    with Scratch(spark, "test") as scratch:
        saved_df, sizes = scratch.save_measuring(
            input_df, whole=skew.decoded_size_expr(input_df)
        )
        assert sizes == {"whole": skew.estimate_decoded_bytes(saved_df)}
        assert bag(saved_df) == bag(input_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "SortMergeJoin"), (1000, "BroadcastHashJoin")]
)
def test_rejected_lines_are_broadcast_based_on_decoded_size(
    spark, store, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    lines_df = with_arrival_order(
        make_df(spark, make_feed([make_data_line("a")] * 2), FEED_LINE_SCHEMA)
    )
    with loading.judging(store, loading.validate_lines(lines_df), "arrival") as batch:
        _, quarantine = loading.build_ingest_changes(lines_df, batch)
        assert join in get_physical_plan(quarantine.rows)


def test_ingest_handles_null_duplicate_and_empty_batches(store, tmp_path, at_any_size):
    lines = make_feed(
        [
            None,
            "",
            make_data_line("a"),
            make_data_line("a"),
            make_data_line(None),
            make_data_line("a"),
        ]
    )
    batches = [lines[:1], lines[2:3], [], lines[1:2], lines[3:]]
    store = run(
        store, write_parquet_files(tmp_path / "inbox", batches, FEED_LINE_SCHEMA)
    )
    assert read_titles(store) == {"a": "Tide"}
    assert sorted(rows(store.read(loading.QUARANTINE).select("line_no", "status"))) == [
        (3, "duplicate"),
        (4, "missing_id"),
        (5, "duplicate"),
    ]
