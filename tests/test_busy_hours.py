"""Writes for a high-volume hour of events must be split across tasks. All rows are synthetic."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from changeflow.plans import ingest, ingest_sql
from tests.samples import make_data_line, make_feed
from tests.support import assert_matches_sql, at, make_event
from tests.test_replay import MAX_TASK_BYTES, PADDING, export_shuffled


def stored_in_one_instant() -> dict[str, list[dict]]:
    event_time = at("2025-03-12 21:00:00")
    stored_events = [
        make_event(id=f"id-{n}", dt=event_time, comment=PADDING) for n in range(900)
    ]
    return {
        "raw_events": stored_events,
        "feed_lines": make_feed([make_data_line("id-0")], "2025-03-13 01:29:00"),
    }


def arriving_in_one_hour() -> dict[str, list[dict]]:
    lines = [make_data_line(f"id-{n}", comment=PADDING) for n in range(900)]
    return {"raw_events": [], "feed_lines": make_feed(lines, "2025-03-13 01:29:00")}


@pytest.mark.parametrize("tables", [stored_in_one_instant, arriving_in_one_hour])
def test_skewed_hour_is_written_in_size_bounded_tasks(spark, tmp_path, tables):
    export_dir = export_shuffled(tmp_path, **tables())
    events_df = ingest.ingest_event_table(spark, export_dir)
    assert (
        assert_matches_sql(events_df, export_dir, ingest_sql.INGEST_EVENT_TABLE) == 900
    )
    files = [pq.ParquetFile(urlparse(uri).path) for uri in events_df.inputFiles()]
    assert max(file.read().nbytes for file in files) <= MAX_TASK_BYTES
