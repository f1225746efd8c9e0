import math

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeflow.llm import queries
from changeflow.llm.batches import splitmix64
from changeflow.llm.merge_dropout import decode_pieces, encode_pieces
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

TRICKY_TEXTS = [
    " " * 150 + "x",
    "  lead and trail  ",
    "<s></s><unk><0x41>",
    "ab" * 90,
    "=" * 70,
    "12.5%",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        [*TRICKY_TEXTS, generate_text(1, 40), generate_text(2, 30).replace(" ", "")]
    ),
]


def reference_bpe_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE-dropout, rescanning the text for the best merge not yet dropped."""

    def get_piece_id(piece: str) -> int:
        piece_id = processor.piece_to_id(piece.replace(" ", "▁"))
        return (
            0
            if "▁" in piece or processor.is_control(piece_id) or "\0" in piece
            else piece_id
        )

    symbols = list(enumerate(" " + text)) if text else []
    dropped_merges = set()
    while True:
        candidates = [
            (-processor.get_score(merged_id), offset, i, merged_id)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (merged_id := get_piece_id(left + right))
            and (offset, merged_id) not in dropped_merges
        ]
        if not candidates:
            break
        _, offset, i, merged_id = min(candidates)
        if splitmix64((key + (offset << 32) + merged_id) % 2**64) < dropout * 2**64:
            dropped_merges.add((offset, merged_id))
        else:
            symbols[i : i + 2] = [(offset, symbols[i][1] + symbols[i + 1][1])]
    fallback_ids = [
        [processor.piece_to_id(f"<0x{b:02X}>") for b in s.encode()] for _, s in symbols
    ]
    return sum(
        (
            [get_piece_id(s)] if get_piece_id(s) else byte_ids
            for (_, s), byte_ids in zip(symbols, fallback_ids)
        ),
        [],
    )


def test_zero_dropout_matches_sentencepiece(spark, piece_model, sample_docs):
    rows = [row for row in ROWS + sample_docs if "▁" not in (row[1] or "")]
    processor = SentencePieceProcessor(model_file=piece_model)
    for row in encode_pieces(documents(spark, rows), piece_model, dropout=0).collect():
        assert row.ids == processor.encode(row.text or "")


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_dropout_skips_exactly_the_hash_selected_merges(spark, piece_model, dropout):
    processor = SentencePieceProcessor(model_file=piece_model)
    encoded_df = encode_pieces(documents(spark, ROWS), piece_model, dropout, seed=7)
    for row in encoded_df.withColumn("key", F.expr("xxhash64(7L, doc_id)")).collect():
        assert row.ids == reference_bpe_encode(processor, row.text, row.key, dropout)


def test_encode_decode_round_trip(spark, piece_model):
    rows = [
        *ROWS,
        (None, "no id"),
        (50, generate_text(3, 300_000)),
        (51, "a" * 100_000),
        *ROWS[-2:],
    ]
    encoded_df = encode_pieces(documents(spark, rows), piece_model, dropout=0.3)
    results = encoded_df.select(
        "text", "score", decode_pieces(F.col("ids"), piece_model)
    ).collect()
    assert len(results) == len(rows)
    assert all(
        (text or "", extra) == (decoded, "extra") for text, extra, decoded in results
    )


def test_dropout_depends_on_seed_and_doc_id_but_not_partitioning(spark, piece_model):
    docs_df = documents(spark, [(n, generate_text(4, 200)) for n in (1, 1, 2, 3)])

    def collect_token_ids(df, seed):
        encoded_df = encode_pieces(df, piece_model, seed=seed)
        return [row.ids for row in encoded_df.sort("doc_id").collect()]

    baseline = collect_token_ids(docs_df, 0)
    assert baseline == collect_token_ids(docs_df.coalesce(1), 0)
    assert baseline[0] == baseline[1] != baseline[2]
    assert baseline[0] != collect_token_ids(docs_df, 1)[0]


def test_decode_skips_null_control_and_out_of_range_ids(spark, piece_model):
    hello_ids = SentencePieceProcessor(model_file=piece_model).encode("hello")
    rows = [(None,), ([],), ([1, *hello_ids, None, -5, 10**6, 2],), ([3 + 0xFF],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids_df.select(decode_pieces(ids_df.ids, piece_model)).collect()
    assert [text for text, in decoded] == ["", "", "hello", "�"]


def test_empty_input_and_invalid_dropout_rate(spark, piece_model):
    assert encode_pieces(documents(spark, []), piece_model).collect() == []
    with pytest.raises(ValueError):
        encode_pieces(documents(spark, []), piece_model, dropout=math.nan)


def test_sample_corpus_round_trips_without_shuffle(spark, data_dir, sample_docs):
    result_df = queries.sentencepiece_encoding(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.filter("round_trip").count() == len(sample_docs)
