"""Tests for ingestion across micro-batches, restarts and crashes. All feed lines are synthetic."""

import random
import threading
import time
from datetime import timedelta

import pytest

from changeflow.filesystem import FileSystem
from changeflow.jobs import loading, maintenance
from changeflow.plans import ingest_sql
from changeflow.schemas import FEED_LINE_SCHEMA
from changeflow.sources import replay
from changeflow.sources.capture import stream_capture
from changeflow.sources.lines import with_arrival_order
from changeflow.sources.replay import stream_in_order
from changeflow.sources.tables import stream_parquet
from changeflow.stores import event_table
from changeflow.stores.counter_store import (
    read_stored_leaderboards,
    read_stored_counters,
)
from changeflow.stores.event_table import stored_events
from changeflow.stores.store import Store
from changeflow.streaming import ingest
from changeflow.streaming.ingest import IngestOptions
from changeflow.streaming.runner import UNTIL_DRAINED, RunLimits
from tests.samples import (
    REFERENCE_TIME,
    make_data_line,
    make_feed,
    generate_edge_case_feed,
)
from tests.support import (
    assert_matches_sql,
    bag,
    write_parquet_files,
    make_event,
    make_events_df,
    make_df,
    split_into_chunks,
    get_physical_plan,
    rows,
)

FEED = generate_edge_case_feed(150)


def run(store: Store, input_dir: str, limits=UNTIL_DRAINED, **options) -> Store:
    """Ingest one file per micro-batch, using a new Store instance to simulate a process restart."""
    store = Store(store.spark, store.root)
    lines_df = stream_parquet(
        store.spark, input_dir, FEED_LINE_SCHEMA, files_per_batch=1
    )
    options = IngestOptions(**options)
    ingest.ingest_feed(
        store,
        lines_df,
        options,
        limits,
        started_at=REFERENCE_TIME,
        ended_at=REFERENCE_TIME,
    )
    return store


def snapshot_store(store: Store) -> list:
    log_dfs = (store.read(loading.QUARANTINE), store.read(ingest.INGEST_STATS))
    return [
        *map(
            bag,
            (
                stored_events(store),
                read_stored_counters(store),
                read_stored_leaderboards(store),
                *log_dfs,
            ),
        )
    ]


def read_titles(store: Store) -> dict[str, str]:
    return dict(rows(stored_events(store).select("id", "title")))


def read_counter_values(store: Store) -> dict[str, int]:
    return dict(rows(read_stored_counters(store).drop("expires_at")))


def die(*_):
    raise OSError("the machine is gone")


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory) -> list:
    base_dir = tmp_path_factory.mktemp("unbroken")
    input_dir = write_parquet_files(base_dir / "inbox", [FEED], FEED_LINE_SCHEMA)
    return snapshot_store(run(Store(spark, base_dir / "store"), input_dir))


def test_recovery_from_stops_and_crashes_matches_uninterrupted_run(
    store, tmp_path, unbroken, monkeypatch
):
    input_dir = write_parquet_files(
        tmp_path / "inbox", split_into_chunks(FEED, 3), FEED_LINE_SCHEMA
    )
    first_batch_snapshot = snapshot_store(run(store, input_dir, RunLimits(batches=1)))
    assert first_batch_snapshot != unbroken

    with monkeypatch.context() as crash_before_commit, pytest.raises(OSError):
        crash_before_commit.setattr(FileSystem, "publish_text", die)
        run(store, input_dir)
    assert snapshot_store(Store(store.spark, store.root)) == first_batch_snapshot

    original_publish = FileSystem.publish_text
    with monkeypatch.context() as crash_before_checkpoint, pytest.raises(OSError):
        crash_before_checkpoint.setattr(
            FileSystem, "publish_text", lambda *args: die(original_publish(*args))
        )
        run(store, input_dir)
    assert snapshot_store(run(store, input_dir)) == unbroken


def test_shuffled_files_are_replayed_in_bounded_batches_in_line_order(
    spark, store, tmp_path, unbroken
):
    shuffled = random.Random(4).sample(FEED, len(FEED))
    write_parquet_files(
        tmp_path / "feed_lines.parquet",
        split_into_chunks(shuffled, 2),
        FEED_LINE_SCHEMA,
    )
    lines_df = stream_in_order(
        spark, tmp_path, "feed_lines", "line_no", 2**30, min_batches=4
    )
    ingest.ingest_feed(
        store,
        lines_df,
        limits=UNTIL_DRAINED,
        started_at=REFERENCE_TIME,
        ended_at=REFERENCE_TIME,
    )
    assert store.streams["ingest"].batch >= 2
    assert snapshot_store(store) == unbroken


def test_sorted_files_are_replayed_without_staging(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "new_folder", die)
    write_parquet_files(
        tmp_path / "feed_lines.parquet", split_into_chunks(FEED, 3), FEED_LINE_SCHEMA
    )
    assert stream_in_order(spark, tmp_path, "feed_lines", "line_no", 2**30).isStreaming


def test_pruned_id_can_be_reinserted_and_retained_id_is_never_updated(
    spark, store, tmp_path
):
    expired_event = make_event(
        id="old", dt=REFERENCE_TIME - timedelta(hours=7), title="stored"
    )
    recent_event = make_event(id="recent", dt=REFERENCE_TIME, title="stored")
    maintenance.restore(
        store, events=make_events_df(spark, [expired_event, recent_event])
    )
    lines = [
        make_data_line("old", title="again"),
        make_data_line("recent", dt="2020-01-01T00:00:00Z", title="again"),
        make_data_line(
            "late", dt="2020-01-01T00:00:00Z", title="unstorable", length=None
        ),
        make_data_line("late", dt="2020-01-01T00:00:00Z", title="first"),
        make_data_line("late", title="second"),
    ]
    store = run(
        store,
        write_parquet_files(tmp_path / "inbox", [make_feed(lines)], FEED_LINE_SCHEMA),
    )
    assert read_titles(store) == {"old": "again", "recent": "stored", "late": "first"}
    assert read_counter_values(store)["01-02-2024:events:total"] == 5
    assert sorted(
        rows(store.read(loading.QUARANTINE).select("line_no", "line", "status"))
    ) == [
        (1, lines[1], "duplicate"),
        (2, lines[2], "bad_length"),
        (4, lines[4], "duplicate"),
    ]


@pytest.mark.parametrize(
    ("events", "others"),
    [(True, {"events", "quarantine", "ingest_stats"}), (False, set())],
)
def test_batch_is_decoded_once_for_all_writes(
    store, tmp_path, monkeypatch, events, others
):
    plans, original_commit = {}, Store.commit

    def record_plans_and_commit(store, *changes, **progress):
        plans.update(
            {
                c.table.name: get_physical_plan(c.rows)
                for c in changes
                if c.rows is not None
            }
        )
        original_commit(store, *changes, **progress)

    monkeypatch.setattr(Store, "commit", record_plans_and_commit)
    input_dir = write_parquet_files(tmp_path / "inbox", [FEED], FEED_LINE_SCHEMA)
    run(store, input_dir, events=events, expire_minutes=False)
    assert set(plans) == {"counters", "leaderboards"} | others
    assert all(
        "InMemoryTableScan" in plan or "from_json" not in plan
        for plan in plans.values()
    )


def test_staged_batch_excludes_raw_text_and_is_cleaned_up(spark, store):
    lines_df = with_arrival_order(make_df(spark, FEED, FEED_LINE_SCHEMA))
    with loading.judging(store, loading.validate_lines(lines_df), "arrival") as batch:
        assert not {"line", "payload"} & set(batch.checked.columns)
        staged_files = batch.checked.inputFiles()
    assert staged_files and not any(map(store.files.exists, staged_files))


def test_event_time_counters_without_rejects_match_event_table(store, tmp_path):
    input_dir = write_parquet_files(tmp_path / "inbox", [FEED], FEED_LINE_SCHEMA)
    minute_counts = rows(
        ingest.reconcile_minute_counts(
            run(store, input_dir, count_rejected=False, count_by="dt")
        )
    )
    assert minute_counts and all(
        counted == stored for _, counted, stored in minute_counts
    )


@pytest.mark.parametrize(
    "options",
    [
        {"count_by": "id"},
        {"count_by": "dt"},
        {"events": False, "count_rejected": False},
    ],
)
def test_rejects_conflicting_options(options):
    with pytest.raises(ValueError):
        IngestOptions(**options)


def test_prune_failure_aborts_run_before_reading_input(store, tmp_path, monkeypatch):
    monkeypatch.setattr(event_table, "prune_events", die)
    with pytest.raises(OSError):
        run(store, write_parquet_files(tmp_path / "inbox", [FEED], FEED_LINE_SCHEMA))
    assert Store(store.spark, store.root).streams == {}


def test_ingest_reprocesses_input_after_flush(store, tmp_path, unbroken):
    input_dir = write_parquet_files(tmp_path / "inbox", [FEED], FEED_LINE_SCHEMA)
    flush_results = maintenance.flush_stores(run(store, input_dir))
    assert all(result.rows_before > 0 == result.rows_after for result in flush_results)
    assert snapshot_store(run(store, input_dir))[:3] == unbroken[:3]


def test_live_run_ingests_new_files_until_deadline(spark, store, tmp_path):
    capture_dir = tmp_path / "capture"
    capture_dir.mkdir()
    (capture_dir / "1.txt").write_text(make_data_line("a"))
    (capture_dir / ".part").write_text(
        f"{make_data_line('b')}\n\n{make_data_line('c')}\n"
    )
    lines_df = stream_capture(spark, capture_dir)
    options = IngestOptions(events=False, leaderboards=False)
    ingest.ingest_feed(store, lines_df, options, UNTIL_DRAINED)
    assert read_counter_values(store)["all:events:total"] == 1

    threading.Timer(
        1.5, (capture_dir / ".part").rename, [capture_dir / "2.txt"]
    ).start()
    start_time = time.monotonic()
    report_df = ingest.run_ingest(
        store, lines_df, options, RunLimits(seconds=6, trigger_seconds=1)
    )
    assert time.monotonic() - start_time >= 6
    assert not spark.streams.active
    assert ("5m", "counter", "events:total", 3) in rows(report_df)


def test_live_run_compacts_to_one_folder_per_partition(store, tmp_path, unbroken):
    input_dir = write_parquet_files(
        tmp_path / "inbox", split_into_chunks(FEED, 3), FEED_LINE_SCHEMA
    )
    store = run(store, input_dir, RunLimits(seconds=120, batches=3, trigger_seconds=0))
    partitions = [folder.partition for folder in store.folders(event_table.EVENTS)]
    assert len(partitions) == len(set(partitions))
    assert snapshot_store(store) == unbroken


def test_adversarial_lines_do_not_crash_ingest(store, tmp_path):
    def make_line_with_raw_title(text: str) -> str:
        return make_data_line(f"id-{len(text)}", bot=1).replace('"Tide"', text)

    adversarial_lines = [
        make_line_with_raw_title("[" * 900 + "]" * 900),
        make_line_with_raw_title('{"a":' * 50_000),
        make_line_with_raw_title("9" * 5000),
        make_line_with_raw_title("1e999999999"),
        make_data_line("surrogate", user="\ud800", type="\x00"),
        make_data_line("first", dt="0001-01-01T00:00:00+18:00"),
        make_data_line("last", dt="9999-12-31T23:59:59.999999999999-18:00"),
        make_data_line("calendar gap", dt="1582-10-10T00:00:00Z"),
        make_data_line("zone", dt="2024-01-02T00:00:00+99:99"),
        make_data_line("shapes", type={"a": [1]}, user=[]),
        make_data_line("namespace", type={"a": [1]}, user=[], namespace={"b": 1e300}),
        "data: \x00\x00\x00{",
        "data: \ufeff{}",
    ]
    lines = make_feed([*adversarial_lines, make_data_line("good")])
    store = run(
        store, write_parquet_files(tmp_path / "inbox", [lines], FEED_LINE_SCHEMA)
    )
    assert set(read_titles(store)) == {
        "surrogate",
        "first",
        "last",
        "calendar gap",
        "shapes",
        "good",
    }
    assert store.read(loading.QUARANTINE).count() == len(lines) - 6


def test_backfill_orders_by_file_name_and_line_and_is_idempotent(
    store, tmp_path, at_any_size
):
    capture_dir = tmp_path / "capture"
    capture_dir.mkdir()
    (capture_dir / "2.txt").write_text(
        make_data_line("a", title="third") + "\n" + make_data_line("b")
    )
    duplicates = [make_data_line("a", title=title) for title in ("first", "second")]
    (capture_dir / "1.txt").write_bytes(
        "\r\n".join(duplicates).encode() + b"\ndata: \xff\xfe\n"
    )
    loading.backfill_capture(store, capture_dir)
    assert sorted(rows(store.read(loading.QUARANTINE).select("file", "status"))) == [
        ("1.txt", "duplicate"),
        ("1.txt", "invalid_json"),
        ("2.txt", "duplicate"),
    ]
    assert read_titles(store) == {"a": "first", "b": "Tide"}
    first_load_snapshot = snapshot_store(store)
    loading.backfill_capture(store, capture_dir)
    assert snapshot_store(store) == first_load_snapshot

    maintenance.flush_stores(store)
    loading.backfill_capture(store, capture_dir)
    assert read_titles(store) == {"a": "first", "b": "Tide"}


def test_monitor_detects_duplicate_ids_across_batches(spark, store, tmp_path, caplog):
    input_dir = write_parquet_files(
        tmp_path / "feed_lines.parquet", split_into_chunks(FEED, 3), FEED_LINE_SCHEMA
    )
    lines_df = stream_parquet(spark, input_dir, FEED_LINE_SCHEMA, files_per_batch=1)
    with caplog.at_level("INFO", ingest.log.name):
        counts_df = ingest.monitor_feed(store, lines_df)
    assert_matches_sql(counts_df, tmp_path, ingest_sql.INGEST_STATS)
    assert sum("so far" in message for message in caplog.messages) == 3
