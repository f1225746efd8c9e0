"""Results must not change when an executor's cached blocks and shuffle output are lost."""

import pytest

from changeflow.graph import editors
from changeflow.jobs import loading
from changeflow.operators import pages
from changeflow.scratch import Scratch
from changeflow.stores.event_table import stored_events
from changeflow.stores.store import Store
from tests.samples import generate_edge_case_events, generate_edge_case_feed
from tests.support import bag, make_events_df, split_into_chunks, rows


def simulate_executor_loss(spark) -> int:
    """Drop the local executor's shuffle output and cached blocks, and return the cache bytes freed."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    cached_bytes = spark_env.memoryManager().storageMemoryUsed()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    return cached_bytes - spark_env.memoryManager().storageMemoryUsed()


@pytest.fixture
def lose_executor_before(spark, monkeypatch):
    """Patch a method to simulate executor loss before each call, recording the cache bytes lost."""

    def patch_method(cls: type, method_name: str) -> list[int]:
        original_method = getattr(cls, method_name)
        lost_bytes = []

        def wrapper(*args, **kwargs):
            lost_bytes.append(simulate_executor_loss(spark))
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)
        return lost_bytes

    return patch_method


def test_backfill_deduplicates_consistently_after_executor_loss(
    spark, store, tmp_path, lose_executor_before
):
    capture_dir = tmp_path / "capture"
    capture_dir.mkdir()
    for index, chunk in enumerate(split_into_chunks(generate_edge_case_feed(200), 3)):
        (capture_dir / f"{index}.txt").write_text(
            "\n".join(row["line"] for row in chunk)
        )
    baseline_store = Store(spark, tmp_path / "undisturbed")
    loading.backfill_capture(baseline_store, capture_dir)

    lost_bytes = lose_executor_before(Store, "commit")
    loading.backfill_capture(store, capture_dir)
    assert lost_bytes
    assert bag(stored_events(store)) == bag(stored_events(baseline_store))
    assert bag(store.read(loading.QUARANTINE)) == bag(
        baseline_store.read(loading.QUARANTINE)
    )


def test_iteration_resumes_from_last_checkpoint(spark, lose_executor_before):
    events_df = make_events_df(spark, generate_edge_case_events(300))
    expected = dict(rows(editors.editor_influence_rank(events_df).drop("followers")))
    lost_bytes = lose_executor_before(Scratch, "save")
    actual = dict(rows(editors.editor_influence_rank(events_df).drop("followers")))
    assert sum(lost_bytes) > 0
    assert actual == pytest.approx(expected)


def test_hot_page_partitioning_is_deterministic_on_recompute(spark, as_if_large):
    reverts_df = pages.find_probable_reverts(
        make_events_df(spark, generate_edge_case_events(600))
    )
    expected = bag(reverts_df)
    simulate_executor_loss(spark)
    assert expected and bag(reverts_df) == expected
