import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import prefix_free, queries
from changeflow.llm.batches import Texts
from changeflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)

REPETITIVE_BYTES = st.lists(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"abcabcabc", b"0123456789ab"])
    ).map(b"".join),
    min_size=1,
).filter(any)


def brute_force_suffix_dedup(rows, width) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[start : start + width])
        for t in texts
        for start in range(len(t) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, width, **options):
    results = remove_repeated_bytes(documents(spark, rows), width, **options).collect()
    actual = [
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in results
    ]
    assert normalize_rows(actual) == normalize_rows(
        brute_force_suffix_dedup(rows, width)
    )
    for row in results:
        assert row.n_removed + len(row.kept_bytes) == len((row.text or "").encode())
        assert row.start == row.regions == "extra"


@settings(max_examples=200, deadline=None)
@given(REPETITIVE_BYTES, st.integers(2, 9), st.integers(1, 3))
def test_prefix_free_suffix_array_and_lcp_match_naive_sort(strings, phrase_bytes, step):
    texts = Texts.from_arrow(pa.array(strings))
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    suffix_array = prefix_free.sort_suffixes(
        texts, np.arange(0, len(suffixes), step), phrase_bytes
    )
    sorted_suffixes = [suffixes[position] for position in suffix_array]
    assert sorted_suffixes == sorted(suffixes[::step])
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert prefix_free.compute_lcp_array(texts, suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, portion_bytes", [(8, 2000), (40, 1), (40, 900), (400, 2**19)]
)
def test_deduplicates_overlapping_excerpts_at_any_partition_size(
    spark, width, portion_bytes
):
    rng = random.Random(width)
    source_text = generate_text(1, 1500)

    def sample_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(2 * width)] + generate_text(
            rng.random(), 5
        )

    rows = [
        (n, "".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, width, portion_bytes=portion_bytes)


def test_deduplicates_hot_passage_spread_across_partitions(spark, as_if_large):
    passage = generate_text(2, 90)
    rows = [
        (n, f"{generate_text(n, 12)}{passage}{generate_text(1000 + n, 12)}")
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 400, portion_bytes=20_000)


def test_edge_cases_and_match_length_boundary(spark):
    a, b, c = (re.sub("[öé]", "o", generate_text(seed, 200)) for seed in (3, 4, 5))
    long_text = generate_text(6, 60_000)
    texts = [
        f"1{a[:400]}2",
        f"3{a[:400]}4",
        f"1{b[:399]}2",
        f"3{b[:399]}4",
        c[:300],
        c[300:600],
    ]
    texts += [
        c[:600],
        "a" * 400,
        "b" * 401,
        "\0" * 900,
        "é😀" * 30_000,
        long_text + long_text[5000:5500],
    ]
    duplicate_row = (20, generate_text(7, 100))
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (20, generate_text(8, 100)),
        (None, long_text[:450]),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_empty_input_and_no_duplicates(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, None), (2, generate_text(9, 300))], 400)


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_docs):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_suffix_dedup(sample_docs, 400):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    actual = queries.suffix_array_dedup(spark, data_dir).collect()
    assert any(row.n_removed for row in actual)
    assert normalize_rows(actual) == normalize_rows(expected)
