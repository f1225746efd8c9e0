import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm import queries, token_shards
from changeflow.llm.token_shards import TokenShards, write_token_shards
from changeflow.llm.vocabulary import resolve_tokenizer_path
from changeflow.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_encode(rows, tokenizer_name=queries.WORD_TOKENIZER) -> list[tuple]:
    """Encode each document's whole text and return its id, start offset and token ids."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


def written(
    spark, output_dir, rows, tokenizer_name=queries.WORD_TOKENIZER
) -> TokenShards:
    docs_df = documents(spark, rows)
    write_token_shards(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(tokenizer_name),
        end_id=2,
        shard_bytes=900,
    )
    return TokenShards(spark, str(output_dir))


@settings(max_examples=100, deadline=None)
@given(
    st.sampled_from([1, 63, 64, 511, 512, 513, 1024, 5000]),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_plain_array(size, vocab_size, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, vocab_size, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    start, end = sorted(rng.integers(0, size + 1, 2))
    for token in (ids[0], ids[-1], vocab_size):
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, start, end) == np.count_nonzero(
            ids[start:end] == token
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_shards, "_REMEMBERED_BYTES", 2000)
    texts = [
        "a<|endoftext|>b <|startoftext|>",
        "ΟΔΟΣ Σ e ́ x\x1cy\x85z",
        "it's.. \x01 a,'s",
    ]
    texts += [generate_text(n, n) for n in range(60)] + [
        generate_text(1, 100_000),
        "x" * 20_000,
    ]
    rows = [
        (None, "no id"),
        *make_edge_case_rows(),
        *enumerate(texts, -9),
        *[(500, "twice")] * 2,
    ][::-1]
    stored_rows = (
        written(spark, tmp_path, rows, name).documents().sort("start").collect()
    )
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    ]
    assert actual == reference_encode(rows, name)
    assert all(4 * row.n_tokens == len(row.ids) for row in stored_rows)


def test_access_counts_and_occurrences_across_shards(spark, tmp_path):
    rows = [(3 * n, generate_text(n, 50)) for n in range(60)]
    shards = written(spark, tmp_path, rows)
    expected = reference_encode(rows)
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 10
    token_stream = [token for _, _, ids in expected for token in ids]
    assert (
        sorted(map(tuple, shards.tokens(700, 2500).collect()))
        == [*enumerate(token_stream)][700:2500]
    )
    assert shards.tokens(len(token_stream), len(token_stream) + 5).collect() == []
    query_tokens = [2, token_stream[0], 49_000]
    assert dict(shards.counts(query_tokens).collect()) == {
        t: token_stream.count(t) for t in query_tokens
    }
    assert dict(shards.counts([2], 700, 2500).collect()) == {
        2: token_stream[700:2500].count(2)
    }
    expected_occurrences = [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == token_stream[0]
    ]
    assert (
        sorted(map(tuple, shards.occurrences(token_stream[0]).collect()))
        == expected_occurrences
    )


def test_empty_input_and_null_text(spark, tmp_path):
    assert written(spark, tmp_path / "none", []).documents().collect() == []
    assert written(spark, tmp_path / "blank", [(1, None)]).documents().first()[:3] == (
        1,
        0,
        1,
    )


def test_sample_corpus_matches_reference(spark, data_dir, sample_docs):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_encode(sample_docs)
    ]
    assert normalize_rows(
        queries.token_shards(spark, data_dir).collect()
    ) == normalize_rows(expected)
