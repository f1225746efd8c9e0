"""Compare operators that avoid plain windows and joins with SQL that uses them, on edge-case rows."""

import pytest

from changeflow.operators import followups
from changeflow.plans import (
    behavior,
    behavior_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
)
from changeflow.sources.tables import TABLE_SCHEMAS, read_events
from tests.samples import (
    generate_edge_case_deliveries,
    generate_edge_case_events,
    generate_edge_case_feed,
)
from tests.support import (
    assert_matches_sql,
    write_parquet_files,
    split_into_chunks,
    make_plan_params,
)


def filter_hit_followups(spark, data_dir):
    return followups.count_filter_hit_followups(read_events(spark, data_dir))


CASES = [
    (behavior.probable_reverts, behavior_sql.PROBABLE_REVERTS),
    (behavior.edit_wars, behavior_sql.EDIT_WARS),
    (behavior.user_profiles, behavior_sql.USER_PROFILES),
    (behavior.wiki_burst_episodes, behavior_sql.WIKI_BURST_EPISODES),
    (filter_hit_followups, behavior_sql.STREAM_FILTER_HIT_FOLLOWUPS),
    (history.activity_cube, history_sql.ACTIVITY_CUBE),
    (ingest.feed_line_status, ingest_sql.FEED_LINE_STATUS),
    (ingest.feed_silences, ingest_sql.FEED_SILENCES),
    (ingest.dedup_events, ingest_sql.DEDUP_EVENTS),
    (ingest.append_new_events, ingest_sql.APPEND_NEW_EVENTS),
    (ingest.counted_versus_stored, ingest_sql.COUNTED_VERSUS_STORED),
    (ingest.arrival_lag_by_wiki, ingest_sql.ARRIVAL_LAG_BY_WIKI),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("odd")
    events = generate_edge_case_events(1200)
    for index in range(20):
        events[index]["id"] = f"id-{index}"
    tables = {
        "raw_events": events,
        "change_events": generate_edge_case_deliveries(600),
        "feed_lines": generate_edge_case_feed(300),
    }
    for name, records in tables.items():
        write_parquet_files(
            base_dir / f"{name}.parquet",
            split_into_chunks(records, 3)[::-1],
            TABLE_SCHEMAS[name],
        )
    return str(base_dir)


@pytest.mark.parametrize(("plan", "statement"), make_plan_params(CASES))
def test_matches_sql(spark, odd_dir, at_any_size, plan, statement):
    assert assert_matches_sql(plan(spark, odd_dir), odd_dir, statement) > 0
