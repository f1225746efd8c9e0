import hashlib
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries, substring_dedup
from changeflow.llm.substring_dedup import remove_repeated_passages
from changeflow.llm.suffix_automaton import BYTES_PER_TOKEN, SuffixAutomaton
from changeflow.scratch import Scratch
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
)


def brute_force_substring_dedup(rows, width) -> list[tuple]:
    def get_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    def get_rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_rank_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(text):
            min_rank_by_window[window] = min(
                min_rank_by_window.get(window, math.inf), get_rank(doc_id)
            )
    results = []
    for doc_id, text in rows:
        duplicate_starts = (
            start
            for start, window in enumerate(get_windows(text))
            if min_rank_by_window[window] < get_rank(doc_id)
        )
        removed_positions = {
            start + n for start in duplicate_starts for n in range(width)
        }
        kept_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        results.append((doc_id, len(removed_positions), kept_words))
    return results


def assert_matches_brute_force(spark, rows, width=13, **options):
    results = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    actual = [(row.doc_id, row.n_removed, words(row.text)) for row in results]
    assert normalize_rows(actual) == normalize_rows(
        brute_force_substring_dedup(rows, width)
    )
    assert all(row.block == row.blocks == "extra" for row in results)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd"),
    st.integers(0, 5),
)
def test_matching_statistics_match_naive_search(texts, query, origin_limit):
    automaton = SuffixAutomaton()
    for origin, text in enumerate(texts):
        automaton.add(text, origin)
    serialized = automaton.to_bytes()
    assert len(serialized) <= BYTES_PER_TOKEN * (sum(map(len, texts)) + 1)
    expected = [
        max(
            n
            for n in range(end + 1)
            if query[end - n : end] in "|".join(texts[:origin_limit])
        )
        for end in range(1, len(query) + 1)
    ]
    statistics = SuffixAutomaton.from_bytes(serialized).matching_statistics(
        query, origin_limit
    )
    assert [length for _, length in statistics] == expected


def test_removes_13_word_match_but_not_12_and_preserves_whitespace(spark):
    passage = "a b c d e f g h i j k l m"
    rows = [
        (2, f"\t x\n\n{passage.replace(' ', '  ')} y \n"),
        (1, f"{passage} {passage}"),
        (3, passage[:-2]),
    ]
    results = (
        remove_repeated_passages(documents(spark, [*rows, (4, None)]))
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        rows[1][1],
        "\t x\n\ny \n",
        passage[:-2],
        None,
    ]
    assert [list(map(tuple, row.removed_spans)) for row in results] == [
        [],
        [(1, 14)],
        [],
        [],
    ]


@pytest.mark.parametrize("width, budget", [(13, 2**26), (13, 100_000), (2, 0)])
def test_deduplicates_across_shards_with_and_without_broadcast(
    spark, as_if_large, width, budget
):
    rng = random.Random(3)
    source_words = generate_text(1, 4000).split()
    hot_passage = generate_text(2, 60)

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.choice([12, 13, 14, 40, 300])])

    text_factories = (
        sample_excerpt,
        sample_excerpt,
        lambda: hot_passage,
        lambda: generate_text(rng.random(), 90),
    )
    rows = [
        (n, " ".join(rng.choice(text_factories)() for _ in range(4)))
        for n in range(-40, 60)
    ]
    assert_matches_brute_force(
        spark, rows, width, shard_words=600, broadcast_bytes=budget
    )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(4, 100_000)
    text = generate_text(5, 30)
    long_word_texts = [
        " ".join(f"{'w' * 40}{n}{marker}{'w' * 40}" for n in range(13))
        for marker in "abb"
    ]
    texts = [
        long_text,
        f"{long_text[300_000:400_000]} and more",
        "a " * 5000,
        "a " * 14,
        *long_word_texts,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (20, text),
        (20, text),
        (20, f"x {text}"),
    ]
    assert_matches_brute_force(
        spark, [*rows, (21, text), (21, generate_text(6, 30)), (None, text)]
    )


def test_seeds_and_windows_are_each_shuffled_once(spark, as_if_large, monkeypatch):
    plans, original_save = [], Scratch.save

    def record_plan_and_save(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", record_plan_and_save)
    assert_matches_brute_force(spark, [(n, generate_text(n % 3, 40)) for n in range(9)])
    assert "".join(plans).count("Exchange hashpartitioning(key#") == 2


@pytest.mark.parametrize(
    "hashes", [substring_dedup._window_minimizers, substring_dedup._hash_windows]
)
def test_passage_in_every_document_does_not_cause_key_skew(spark, hashes):
    texts_df = spark.range(0, 2000, numPartitions=20).selectExpr(
        "id AS doc_id",
        "0 AS text_hash",
        "0 AS block",
        "repeat('a b c d e f g h ', 50) AS text",
    )
    key_counts = (
        substring_dedup._extract_window_keys(texts_df, 13, hashes)
        .groupBy("key")
        .count()
        .collect()
    )
    assert max(row["count"] for row in key_counts) < 200


def test_finds_duplicates_within_and_across_partitions_with_repeated_and_null_ids(
    spark,
):
    rng = random.Random(8)
    source_words = generate_text(8, 200).split()

    def sample_excerpts():
        starts = (rng.randrange(len(source_words)) for _ in range(3))
        return " ".join(
            word
            for start in starts
            for word in source_words[start : start + rng.randint(8, 16)]
        )

    doc_ids = [None, *range(-15, 15)]
    rows = [
        (rng.choice(doc_ids), sample_excerpts() if n % 10 else None) for n in range(120)
    ]
    assert_matches_brute_force(spark, rows + rows[:20])


def test_finds_passage_after_partial_matches_in_same_document(spark):
    rows = []
    for n in range(32):
        passage = generate_text(n, 13).split()
        parts = [
            *passage[:-1],
            "x",
            *passage[1:],
            generate_text(100 + n, 200),
            *passage,
        ]
        rows += [(2 * n + 2, " ".join(passage)), (2 * n + 1, " ".join(parts))]
    assert_matches_brute_force(spark, rows)


def test_empty_input_and_no_duplicates(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, generate_text(7, 300))])


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_docs):
    expected = [
        (
            doc_id,
            len(kept_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_removed, kept_words in brute_force_substring_dedup(
            sample_docs, 13
        )
    ]
    actual = queries.substring_dedup(spark, data_dir).collect()
    assert any(row.n_removed for row in actual)
    assert normalize_rows(actual) == normalize_rows(expected)
