"""Tests for atomic commits, event table maintenance, and the counter and leaderboard stores."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changeflow.jobs import loading, maintenance, snapshots
from changeflow.operators import reports
from changeflow.schemas import (
    LEADERBOARD_LISTING_SCHEMA,
    COUNTER_LISTING_SCHEMA,
    DELIVERY_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
)
from changeflow.stores import counter_store, event_table
from changeflow.stores.counter_store import (
    read_stored_leaderboards,
    read_stored_counters,
)
from changeflow.stores.event_table import (
    EVENTS,
    read_partitioned_events,
    prune_events,
    stored_events,
)
from changeflow.stores.layouts import SumAggregator, Table
from changeflow.stores.store import TableChange, Store
from tests.samples import BOUNDARY_EVENTS, REFERENCE_TIME, generate_edge_case_deliveries
from tests.support import (
    at,
    bag,
    make_event,
    make_events_df,
    make_df,
    get_physical_plan,
    rows,
    make_df_from_tuples,
)

NUMBERS = Table("numbers", "id bigint")
TOTALS = Table("totals", "id bigint, total bigint", fold=SumAggregator("total"))

EPOCH_MINUTE = int(REFERENCE_TIME.timestamp()) // 60


@pytest.fixture
def events(spark):
    return make_events_df(spark, BOUNDARY_EVENTS)


def ids(events) -> list[str]:
    return sorted(event_id for (event_id,) in rows(events.select("id")))


def test_commit_is_atomic_across_tables(spark, store):
    failing_df = spark.range(1).withColumn(
        "total", F.raise_error(F.lit("full")).cast("bigint")
    )
    with pytest.raises(PySparkException):
        store.commit(
            TableChange(NUMBERS, spark.range(3)), TableChange(TOTALS, failing_df)
        )
    reopened = Store(spark, store.root)
    assert not reopened.has(NUMBERS) and not store.has(NUMBERS)
    assert any("/numbers/" in folder for folder in reopened.unused_folders())


def test_reopen_ignores_partially_written_commit_marker(spark, store):
    for table in [NUMBERS] * 10 + [TOTALS]:
        store.commit(TableChange(table))
    Path(store.root, "commits", "000000000012.json.1.draft").write_text("{")
    reopened = Store(spark, store.root)
    assert reopened.has(TOTALS) and len(reopened.unused_folders()) == 10
    reopened.commit(TableChange(NUMBERS))


def test_concurrent_writer_cannot_overwrite_commit_marker(spark, store):
    concurrent_store = Store(spark, store.root)
    store.commit(TableChange(NUMBERS))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(TableChange(TOTALS))


def test_root_path_may_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [b] {c}"))
    store.commit(TableChange(NUMBERS, spark.range(2)))
    assert store.read(NUMBERS).count() == 2


def test_upserts_are_merged_on_read(spark, store):
    for _ in range(3):
        store.commit(
            TableChange(TOTALS, spark.range(0, 2, 1, 1).withColumn("total", F.lit(1)))
        )
    assert sorted(rows(store.read(TOTALS))) == [(0, 3), (1, 3)]


def test_create_event_table_is_idempotent(store, events):
    assert event_table.create_event_table(store)
    assert dict(stored_events(store).dtypes) == EVENT_FIELDS
    maintenance.restore(store, events=events)
    assert not event_table.create_event_table(store)
    assert bag(stored_events(store)) == bag(events)
    with pytest.raises(ValueError, match="not empty"):
        maintenance.restore(store, events=events)


def test_restore_rejects_rows_with_null_id_or_timestamp(spark, store):
    exported_events = [
        make_event(id="whole"),
        make_event(id=None),
        make_event(id="timeless", dt=None),
    ]
    maintenance.restore(store, events=make_df(spark, exported_events, EVENT_SCHEMA))
    assert ids(stored_events(store)) == ["whole"]
    assert store.read(event_table.REJECTED_EVENTS).count() == 2


def test_prune_drops_expired_partitions_and_rewrites_only_cutoff_partition(
    spark, store, events
):
    expired_df = make_events_df(
        spark,
        [make_event(dt=REFERENCE_TIME - timedelta(hours=hours)) for hours in (7, 99)],
    )
    maintenance.restore(store, events=events.union(expired_df))
    cutoff_hour = int(REFERENCE_TIME.timestamp()) // 3600 - 6
    outdated_folders = {
        folder for folder in store.folders(EVENTS) if folder.partition <= cutoff_hour
    }
    retained_folders = store.folders(EVENTS) - outdated_folders

    assert prune_events(store, 6, REFERENCE_TIME) == 3
    assert prune_events(store, 6, REFERENCE_TIME) == 0
    assert ids(stored_events(store)) == ids(events)[1:]
    assert [
        folder.partition for folder in store.folders(EVENTS) ^ retained_folders
    ] == [cutoff_hour]
    unused_paths = {path for path in store.unused_folders() if "/tables/" in path}
    assert len(outdated_folders) == 3 and unused_paths == set(
        map(store.location, outdated_folders)
    )
    assert ids(
        stored_events(store, at("2024-01-01 23:58:00"), at("2024-01-02 00:00:40"))
    ) == [
        "e06",
        "e07",
    ]
    assert prune_events(store, 0, at("2024-01-02 00:02:00")) == 7
    assert ids(stored_events(store)) == ["e09", "e10", "e11", "e12"]


def test_time_range_read_skips_other_partitions(store, events):
    maintenance.restore(store, events=events)
    for folder in store.folders(EVENTS) - store.folders(
        EVENTS, [EPOCH_MINUTE // 60 - 1]
    ):
        for file in Path(store.location(folder)).glob("*.parquet"):
            file.write_bytes(b"spoilt on purpose, so that opening it would fail")
    last_hour_df = stored_events(
        store, at("2024-01-01 23:00:00"), at("2024-01-02 00:00:00")
    )
    assert ids(last_hour_df) == ["e03", "e04", "e05", "e06"]


@pytest.mark.parametrize("report", [reports.history_dashboard, reports.history_console])
def test_history_report_uses_two_scans_and_partition_pruning(store, events, report):
    maintenance.restore(store, events=events)
    plan = get_physical_plan(report(read_partitioned_events(store), REFERENCE_TIME))
    assert plan.count("ReadSchema") == 2 and "struct<bot:boolean,length:int>" in plan
    assert re.search(
        rf"PartitionFilters: .*epoch_hour#\w+ >= {EPOCH_MINUTE // 60 - 1}\)", plan
    )
    assert bag(report(read_partitioned_events(store), REFERENCE_TIME)) == bag(
        report(events, REFERENCE_TIME)
    )


def test_retention_cycles_allow_reinserting_pruned_id(spark, store):
    cycle_times = [REFERENCE_TIME + timedelta(hours=hours) for hours in range(3)]
    cutoff = REFERENCE_TIME - timedelta(hours=6)
    expired_time = REFERENCE_TIME - timedelta(days=9)
    maintenance.restore(
        store, events=make_events_df(spark, [make_event(id="a", dt=cutoff)])
    )
    arrivals = [
        ("a", REFERENCE_TIME, expired_time),
        ("b", expired_time, REFERENCE_TIME),
        ("a", REFERENCE_TIME, cycle_times[1]),
    ]
    deliveries = [
        dict(
            arrival_no=n,
            received_at=received_at,
            type="edit",
            meta=dict(id=event_id, dt=dt.isoformat()),
        )
        for n, (event_id, dt, received_at) in enumerate(arrivals)
    ]
    deliveries = make_df(spark, deliveries, DELIVERY_SCHEMA)
    assert rows(maintenance.run_retention_cycles(store, deliveries, cycle_times)) == [
        (cycle_times[0], 0, 1, 2, expired_time),
        (cycle_times[1], 2, 1, 1, REFERENCE_TIME),
        (cycle_times[2], 0, 0, 1, REFERENCE_TIME),
    ]


def test_append_events_is_idempotent(spark, store):
    deliveries = make_df(spark, generate_edge_case_deliveries(80), DELIVERY_SCHEMA)
    inserted_rows = bag(loading.append_events(store, deliveries))
    assert inserted_rows.total() + store.read(loading.REJECTED_DELIVERIES).count() == 80
    assert rows(loading.append_events(store, deliveries)) == []
    assert bag(stored_events(store)) == inserted_rows


def test_rejected_deliveries_are_retained_for_whole_days(spark, store):
    arrival_times = [at("2024-01-01 23:59:59"), at("2024-01-02 00:00:00")]
    deliveries = make_df(
        spark, [{"received_at": time} for time in arrival_times], DELIVERY_SCHEMA
    )
    assert rows(loading.flatten_deliveries(store, deliveries)) == []
    loading.prune_rejected(store, 7, at("2024-01-09 23:00:00"))
    retained_df = store.read(loading.REJECTED_DELIVERIES).select(
        "received_at", "status"
    )
    assert rows(retained_df) == [(arrival_times[1], "bad_envelope")]


def test_upsert_resets_ttl_of_entire_minute_leaderboard(spark, store):
    key = f"top_users:minute:{EPOCH_MINUTE}"
    old_expiry = REFERENCE_TIME + timedelta(days=1)
    listing = [
        (key, "ann", 2, old_expiry),
        (key, "bo", 1, old_expiry),
        (key, "bo", 1, old_expiry),
    ]
    maintenance.restore(
        store, boards=make_df_from_tuples(spark, listing, LEADERBOARD_LISTING_SCHEMA)
    )
    new_event_df = make_events_df(
        spark, [make_event(type="edit", user="ann", dt=REFERENCE_TIME)]
    )
    store.commit(counter_store.build_leaderboard_upsert(new_event_df, "dt"))
    new_expiry = REFERENCE_TIME + timedelta(hours=2)
    assert sorted(rows(read_stored_leaderboards(store))) == [
        ("01-02-2024:top_users", "ann", 1, None),
        ("all:top_users", "ann", 1, None),
        (key, "ann", 3, new_expiry),
        (key, "bo", 1, new_expiry),
    ]


def test_entries_expire_by_timestamp_not_key_format(spark, store):
    future_expiry = REFERENCE_TIME + timedelta(microseconds=1)
    unexpired = [
        ("all:a:b", None, None),
        ("minute:1:a:b", 1, None),
        ("minute:2:a:b", 1, future_expiry),
    ]
    expired = [("minute:3:a:b", 1, REFERENCE_TIME), ("heartbeat", 1, REFERENCE_TIME)]
    maintenance.restore(
        store,
        counters=make_df_from_tuples(
            spark, unexpired + expired, COUNTER_LISTING_SCHEMA
        ),
    )
    counter_store.expire_entries(store, REFERENCE_TIME)
    assert sorted(rows(read_stored_counters(store))) == unexpired


def test_rebuild_overwrites_counters_and_totals_do_not_expire(store, events):
    counter_store.rebuild_counters(store, events)
    counter_store.rebuild_counters(store, events)
    counter_store.expire_entries(store, REFERENCE_TIME + timedelta(days=1))
    totals_df = read_stored_counters(store).filter(
        F.col("counter_key").endswith("events:total")
    )
    assert sorted(rows(totals_df)) == [
        ("01-01-2024:events:total", 6, None),
        ("01-02-2024:events:total", 6, None),
        ("all:events:total", 12, None),
    ]


def test_flush_reports_store_it_failed_to_truncate(store, events):
    store.commit(
        TableChange(EVENTS, events), counter_store.build_counter_upsert(events, "dt")
    )
    for file in Path(store.root, "tables", "counters").rglob("*.parquet"):
        file.write_bytes(b"spoilt on purpose")
    with pytest.raises(maintenance.FlushError) as exc_info:
        maintenance.flush_stores(store)
    assert list(exc_info.value.failures) == ["counters"]
    assert store.has(EVENTS) and rows(stored_events(store)) == []


def test_refresh_overwrites_previous_snapshot(store, events):
    snapshots.refresh_history_dashboard(store, events, REFERENCE_TIME, window_hours=2)
    latest_rows = rows(
        snapshots.refresh_history_dashboard(store, events, REFERENCE_TIME, 1, 1, "bot")
    )
    assert sum(chart == "per_minute" for chart, *_ in latest_rows) == 61
    assert [row for row in latest_rows if row[0] == "top_users"] == [
        ("top_users", "robo", "events", 1)
    ]
