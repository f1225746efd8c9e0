import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, generate_text

ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder, piece_model):
    clean_text = generate_text(3, 2000)
    unique_text = generate_text(4, 100)
    texts = {
        1: clean_text,
        2: generate_text(5, 80).upper(),
        3: f"{clean_text} indeed",
        4: f"{PASSAGE} {generate_text(6, 90)}",
        5: f"{unique_text}\n{PASSAGE}",
        6: f"{generate_text(7, 400)} {ITEM}",
        7: None,
        8: PASSAGE,
    }
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    decode = SentencePieceProcessor(model_file=piece_model).decode
    result = sorted(
        (r.doc_id, decode(r.ids)) for r in corpus_pipeline.run(spark, folder).collect()
    )
    assert result == [(1, clean_text), (4, texts[4]), (5, f"{unique_text}\n")]


def test_substring_dedup_updates_n_chars_for_modified_text(spark, folder):
    rows = [(1, PASSAGE, "en", "a", None), (2, f"mine {PASSAGE}", None, "b", 999)]
    docs = spark.createDataFrame(rows, SCHEMA)
    deduped = corpus_pipeline.substring_dedup(spark, docs, folder)
    assert deduped.dtypes == docs.dtypes
    assert sorted(map(tuple, deduped.collect())) == [
        rows[0],
        (2, "mine ", None, "b", 5),
    ]


@pytest.mark.parametrize("number, n_kept", [(0, 4), (1, 7), (2, 10), (3, 10), (4, 10)])
def test_standalone_stage_handles_edge_cases_and_empty_input(
    spark, folder, number, n_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [
        *make_edge_case_rows(),
        *[(1, generate_text(8, 40))] * 2,
        (None, generate_text(9, 40)),
        (2, generate_text(10, 50_000)),
    ]
    docs = documents(spark, rows)
    result_df = stage(spark, docs, folder)
    result_rows = result_df.collect()
    assert len(result_rows) == n_kept
    if stage is not corpus_pipeline.sentencepiece_encoding:
        assert result_df.dtypes == docs.dtypes
        assert set(result_rows) <= set(docs.collect())
    assert stage(spark, documents(spark, []), folder).collect() == []
