"""Tests that no task holds an entire large batch, even if its files are small. All rows are synthetic."""

from collections import Counter

from changeflow.operators.dedup import find_duplicate_ids
from tests.support import bag, write_parquet_files, get_physical_plan


def run_id_deduplication(spark, base_dir, padding: str) -> str:
    """Find duplicates among 400 IDs (one repeated, one already stored) and return the physical plan."""

    def write_and_read_parquet(name, records, schema):
        return spark.read.parquet(
            write_parquet_files(base_dir / name, [records], schema)
        )

    batch_records = [{"id": f"{n % 400}{padding}", "arrival": n} for n in range(401)]
    batch_df = write_and_read_parquet(
        "batch", batch_records, "id string, arrival bigint"
    )
    stored_df = write_and_read_parquet(
        "stored", [{"id": f"{n}{padding}"} for n in range(399, 800)], "id string"
    )
    duplicates_df = find_duplicate_ids(batch_df, "arrival", stored_df)
    assert bag(duplicates_df) == Counter(
        [(f"0{padding}", 2, 0), (f"399{padding}", 1, None)]
    )
    return get_physical_plan(duplicates_df)


def test_large_highly_compressed_ids_are_not_broadcast(spark, tmp_path):
    assert "Broadcast" not in run_id_deduplication(spark, tmp_path, "x" * 100_000)


def test_small_batch_is_broadcast_to_avoid_shuffling_stored_ids(spark, tmp_path):
    assert "BroadcastHashJoin Inner BuildRight" in run_id_deduplication(
        spark, tmp_path, ""
    )
