"""No single task may sort a whole export, however small it is on disk. All data is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changeflow.plans import ingest, ingest_sql, live, live_sql
from changeflow.sources import replay
from changeflow.sources.tables import TABLE_SCHEMAS
from tests.samples import make_data_line, make_feed, generate_edge_case_deliveries
from tests.support import (
    assert_matches_sql,
    at,
    write_parquet_files,
    make_event,
    split_into_chunks,
)

# Compresses to almost nothing in Parquet, but 1,500 padded rows decode to 150 MB.
PADDING = "x" * 100_000

MAX_TASK_BYTES = 64 * 1024**2


@pytest.fixture
def sorted_copy(tmp_path, monkeypatch) -> Path:
    sorted_dir = tmp_path / "sorted"
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(sorted_dir))
    return sorted_dir


def export_shuffled(export_dir: Path, **tables: list[dict]) -> str:
    for name, records in tables.items():
        shuffled = random.Random(5).sample(records, len(records))
        write_parquet_files(
            export_dir / f"{name}.parquet",
            split_into_chunks(shuffled, 2),
            TABLE_SCHEMAS[name],
        )
    return str(export_dir)


def get_largest_task_bytes(sorted_dir: Path) -> int:
    """Return the decoded size of the largest output file. Each sort task writes one file."""
    return max(pq.read_table(file).nbytes for file in sorted_dir.glob("*.parquet"))


def test_event_time_activity_sorts_deliveries_in_bounded_tasks(
    spark, tmp_path, sorted_copy
):
    deliveries = [
        delivery | {"comment": PADDING}
        for delivery in generate_edge_case_deliveries(1500)
    ]
    export_dir = export_shuffled(tmp_path, change_events=deliveries)
    activity_df = live.stream_event_time_activity(spark, export_dir)
    assert (
        assert_matches_sql(activity_df, export_dir, live_sql.STREAM_EVENT_TIME_ACTIVITY)
        > 0
    )
    assert get_largest_task_bytes(sorted_copy) <= MAX_TASK_BYTES


def make_padded_feed() -> list[dict]:
    """Build 1,500 data lines, each followed by a long comment line. The last 500 have duplicate ids."""
    data_lines = [
        make_data_line(f"id-{n % 1000}", title=f"Page {n}", user=f"u{n % 7}")
        for n in range(1500)
    ]
    comment = f": {PADDING}"
    return make_feed(
        [line for data_line in data_lines for line in (data_line, comment)],
        "2025-03-13 01:29:00",
    )


def test_event_table_ingest_sorts_feed_in_bounded_tasks(spark, tmp_path, sorted_copy):
    existing_events = [
        make_event(id="id-1"),
        make_event(id="id-2", dt=at("2025-03-12 21:00:00")),
    ]
    export_dir = export_shuffled(
        tmp_path, feed_lines=make_padded_feed(), raw_events=existing_events
    )
    events_df = ingest.ingest_event_table(spark, export_dir)
    assert (
        assert_matches_sql(events_df, export_dir, ingest_sql.INGEST_EVENT_TABLE) == 1000
    )
    assert get_largest_task_bytes(sorted_copy) <= MAX_TASK_BYTES


def test_full_ingest_sorts_feed_in_bounded_tasks(spark, tmp_path, sorted_copy):
    empty_tables = {"raw_events": [], "counter_keys": [], "board_scores": []}
    export_dir = export_shuffled(
        tmp_path, feed_lines=make_padded_feed(), **empty_tables
    )
    assert (
        assert_matches_sql(
            ingest.ingest_run(spark, export_dir), export_dir, ingest_sql.INGEST_RUN
        )
        > 1
    )
    assert get_largest_task_bytes(sorted_copy) <= MAX_TASK_BYTES
