"""Tests for the quality rules. The low-quality and abusive texts are synthetic."""

import re
from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm import quality, queries
from changeflow.llm.quality import RuleProfile, Rule
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
)

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_phrases": f"{generate_text(1, 30)} " * 3,
    "repeated_lines": "\n".join(
        f"{generate_text(n, 3)}\nmenu\nhome" for n in range(20)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(2, 30).split()),
    "symbols": generate_text(3, 30).replace(" ", " | "),
    "shouting": generate_text(4, 30).upper(),
    "numbers": " ".join(map(str, range(1000, 1030))),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(letter * 30 for letter in "abcdefghijkl"),
    "abusive": f"{generate_text(5, 60)} you Worthless idiot!",
}


def reference_base_signals(text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_rule_rejects_its_low_quality_text_and_keeps_prose(spark):
    rows = list(
        enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                generate_text(6, 10),
                generate_text(7, 500) + " Take out the trash.",
            ]
        )
    )
    result_df = quality.apply_cascade(
        documents(spark, rows), quality.DEFAULT_RULES
    ).sort("doc_id")
    assert [row.rejected_by for row in result_df.collect()] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]


def test_signals_match_reference_on_edge_cases(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a " * 6,
        "a " * 5,
        "x\n\n \n \nx\nx\r\n",
        generate_text(8, 100_000) * 2,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (None, generate_text(9, 50)),
        (0, texts[0]),
    ]
    results = quality.apply_quality_rules(
        documents(spark, rows), report=BASE_SIGNAL_COLUMNS, sample_rows=8
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(
            row[name] for name in BASE_SIGNAL_COLUMNS
        ) == reference_base_signals(row.text)
        assert (row.kept, row.score) == (row.doc_id is None, "extra")


def test_cascade_short_circuits_on_rejected_documents(spark):
    raising_rule = Rule(
        "fails",
        lambda signals: F.when(
            signals["n_words"] < 10, F.raise_error("seen")
        ).isNotNull(),
    )
    docs_df = documents(spark, [(1, "short"), (2, generate_text(1, 20))])
    kept_df = quality.apply_cascade(docs_df, [quality.TOO_SHORT, raising_rule]).filter(
        "kept"
    )
    assert [row.doc_id for row in kept_df.collect()] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 100, "fast": 1, "twin": 2, "idle": 3, "rare": 4}
    rejections = {frozenset({"fast", "twin", "slow"}): 50, frozenset({"slow"}): 20}
    profile = RuleProfile(
        costs, rejections | {frozenset({"rare"}): 1, frozenset(): 900}
    )
    ordered_rules = quality.order_rules([Rule(name, None) for name in costs], profile)
    assert [rule.name for rule in ordered_rules] == [
        "fast",
        "rare",
        "slow",
        "twin",
        "idle",
    ]


def test_profile_measures_cost_and_selectivity(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 3000 if n % 4 else 3)) for n in range(200)]
    )
    profile = quality.profile_rules(
        docs_df, [quality.TOO_SHORT, quality.REPEATED_PHRASES]
    )
    assert profile.rejections == {frozenset({"too_short"}): 50, frozenset(): 150}
    assert (
        profile.nanoseconds["repeated_phrases"] > profile.nanoseconds["too_short"] > 0
    )


def test_empty_input_and_empty_rule_list(spark):
    assert quality.apply_quality_rules(documents(spark, [])).collect() == []
    assert quality.apply_quality_rules(documents(spark, [(1, None)]), []).first().kept


def test_sample_corpus_is_evaluated_without_shuffle(spark, data_dir, sample_docs):
    result_df = queries.quality_rules(spark, data_dir)
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    rows = result_df.collect()
    expected = normalize_rows(
        (doc_id, *reference_base_signals(text)) for doc_id, text in sample_docs
    )
    assert normalize_rows(row[:6] for row in rows) == expected
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_filter_decisions_agree_with_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = queries.quality_rules(spark, data_dir).join(labels_df, "doc_id").collect()
    clean_kept_flags = [
        r.kept for r in rows if r.quality and not r.toxic and not r.base_failed
    ]
    bad_kept_flags = [r.kept for r in rows if r.toxic or not r.quality]
    assert sum(clean_kept_flags) > 0.98 * len(clean_kept_flags)
    assert sum(bad_kept_flags) < 0.15 * len(bad_kept_flags)
