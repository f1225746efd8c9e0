"""Check physical plans for column pruning, few shuffles, and no Python UDFs on the hot path."""

import re

import pytest

from changeflow.jobs.loading import BLOOM_FILTER_CONFIG
from changeflow.operators import decoding, dedup
from changeflow.plans import behavior, history, ingest, live
from changeflow.scratch import Scratch
from changeflow.session import create_isolated_session
from changeflow.sources.tables import read_deliveries, read_events, read_feed
from tests.support import get_physical_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "columns", "pushed", "shuffles"),
    [
        (history.events_per_minute_filled, "dt", "GreaterThanOrEqual(dt", 1),
        (history.top_wikis_today, "dt wiki", "LessThan(dt", 1),
        (history.type_share_today, "dt type", "LessThan(dt", 1),
        (history.type_events_per_minute, "dt type", "EqualTo(type", 1),
        (history.activity_cube, "type user bot wiki minor patrolled length", "", 3),
        (
            behavior.probable_reverts,
            "id dt type title user wiki length",
            "EqualTo(type",
            1,
        ),
        (live.rolling_top_users, "received_at type user", "LessThan(received_at", 3),
        (live.spike_score, "received_at type", "GreaterThanOrEqual(received_at", 2),
    ],
)
def test_single_scan_with_column_pruning_and_pushdown(
    spark, data_dir, query, columns, pushed, shuffles
):
    plan = get_physical_plan(query(spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed in plan
    assert count_plan_nodes(plan, "Exchange") <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(history.top_pages_per_wiki(spark, data_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "keep", [decoding.accepted, decoding.rejected, decoding.countable]
)
def test_status_filter_parses_payload_once(spark, data_dir, keep):
    plan = get_physical_plan(keep(decoding.decode_lines(read_feed(spark, data_dir))))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_deduplication_does_not_shuffle_events(spark, data_dir):
    plan = get_physical_plan(ingest.dedup_events(spark, data_dir))
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "BroadcastExchange"),
    ) == (0, 1)


def test_large_event_table_is_bloom_filtered_by_batch_ids(spark, data_dir):
    large_table_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    session = create_isolated_session(spark, BLOOM_FILTER_CONFIG | large_table_config)
    checked_df = decoding.check_constraints(read_deliveries(session, data_dir))
    valid_df = decoding.accepted(Scratch(session, "test").save(checked_df))
    duplicate_ids_df = dedup.find_duplicate_ids(
        valid_df, "arrival_no", read_events(session, data_dir)
    )
    assert "might_contain" in get_physical_plan(duplicate_ids_df)
    assert duplicate_ids_df.filter("winner IS NULL").count() > 0


@pytest.mark.parametrize(
    "query",
    [behavior.editor_influence_rank, live.stream_burst_alerts, ingest.store_flush],
)
def test_job_does_not_modify_session_config(spark, data_root, query):
    session = create_isolated_session(spark, {})
    original_config = session.conf.getAll
    query(session, f"{data_root}/sf0.001").count()
    assert session.conf.getAll == original_config


def test_isolated_session_inherits_modifiable_config(spark):
    parent_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up.key": "kept"}
    )
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "7g"
    )
    config = create_isolated_session(parent_session, {}).conf.getAll
    assert (config["spark.sql.shuffle.partitions"], config["made.up.key"]) == (
        "3",
        "kept",
    )
