import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from changeflow.llm import queries, token_counts
from changeflow.llm.vocabulary import read_model, get_text_piece_ids
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

TIED_SCORES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-4, -1).map(float), min_size=1
)


def make_unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    min_score = min(scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    return Unigram(
        [("<unk>", min_score), *scores.items(), *byte_pieces], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def full_count(piece_model):
    """Return a reference token counter that tokenizes the whole text with `tokenizers`."""
    processor = SentencePieceProcessor(model_file=piece_model)
    model = make_unigram_model(
        {
            piece: processor.get_score(piece_id)
            for piece, piece_id in get_text_piece_ids(processor).items()
        },
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=500, deadline=None)
@given(TIED_SCORES, st.text("abé😀", min_size=1, max_size=14), st.booleans())
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, word, byte_fallback
):
    expected = len(make_unigram_model(scores, byte_fallback).tokenize(word))
    assert token_counts._TokenCountCache(scores, byte_fallback)[word] == expected


def test_counts_match_sentencepiece_on_unigram_model(
    spark, piece_model, sample_docs, tmp_path
):
    # Shrink the whitespace pieces' score to avoid float32 precision loss, and append a protobuf
    # field that sets the model type to unigram.
    patched_model = read_model(piece_model).replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    (tmp_path / "unigram.model").write_bytes(patched_model + b"\x12\x02\x18\x01")
    model_path = str(tmp_path / "unigram.model")
    encode = SentencePieceProcessor(model_file=model_path).encode
    results = token_counts.count_tokens(
        documents(spark, sample_docs + make_edge_case_rows()), model_path
    ).collect()
    assert [row.n_tokens for row in results] == [
        len(encode(row.text or "")) for row in results
    ]


def test_edge_cases_match_reference_counts(spark, piece_model, full_count):
    texts = [
        "   a    b ",
        " " * 99,
        "x" * 50_000,
        generate_text(1, 100_000),
        "1 2\n\n3",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts), (None, "no id"), (4, texts[4])]
    counts_df = token_counts.count_tokens(documents(spark, rows), piece_model)
    expected = normalize_rows(
        (doc_id, full_count(text), "extra") for doc_id, text in rows
    )
    assert (
        normalize_rows(counts_df.select("doc_id", "n_tokens", "ids").collect())
        == expected
    )
    assert token_counts.count_tokens(documents(spark, []), piece_model).collect() == []


def test_sample_corpus_is_counted_without_shuffle(
    spark, data_dir, sample_docs, full_count
):
    result_df = queries.token_counts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (doc_id, len(text.encode()), full_count(text)) for doc_id, text in sample_docs
    ]
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)
