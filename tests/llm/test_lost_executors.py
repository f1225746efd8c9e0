"""Results must not change when shuffle output is lost between the stages of an operator."""

import pytest

from changeflow.llm import queries
from changeflow.scratch import Scratch
from tests.llm.support import normalize_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [queries.simhash_near_dedup, queries.substring_dedup, queries.suffix_array_dedup],
)
def test_operator_recovers_from_scratch_tables_after_executor_loss(
    spark, data_root, monkeypatch, query
):
    expected = query(spark, f"{data_root}/sf0.001").collect()
    original_save = Scratch.save

    def save_then_lose_executors(scratch, df):
        saved_df = original_save(scratch, df)
        simulate_executor_loss(spark)
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_then_lose_executors)
    actual = query(spark, f"{data_root}/sf0.001").collect()
    assert expected and normalize_rows(actual) == normalize_rows(expected)
