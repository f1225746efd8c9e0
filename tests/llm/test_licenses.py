"""Tests for license scanning. The documents that quote license text are synthetic."""

import re

import pytest

from changeflow.llm import queries
from changeflow.llm.license_templates import DEFAULT_TEMPLATES, Template
from changeflow.llm.licenses import scan_licenses
from tests.llm.support import (
    SCHEMA,
    documents,
    normalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

MIT_LICENSE_TEXT = next(
    template.text for template in DEFAULT_TEMPLATES if template.name == "MIT grant"
)


def run_license_scan(spark, texts, *options) -> list:
    docs = documents(spark, list(enumerate(texts)))
    return scan_licenses(docs, *options).sort("doc_id").collect()


def reference_key_phrases(doc_id, text) -> tuple:
    lowercase_text = (text or "").encode().lower().decode()
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (pos, label)
        for phrase, label in PHRASE_LABELS.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_pos = min(positions, default=None)
    last_pos = max(positions, default=None)
    return doc_id, len(tokens), len(matches), first_pos, last_pos, labels


def test_detects_every_template_inside_code_comments(spark):
    texts = [
        f"{generate_text(1, 9)}\n# " + "\n# ".join(t.text.upper().split())
        for t in DEFAULT_TEMPLATES
    ]
    for template, row in zip(DEFAULT_TEMPLATES, run_license_scan(spark, texts)):
        template_matches = [
            (f.start, f.coverage) for f in row.findings if f.template == template.name
        ]
        assert template_matches == [(9, 1.0)]


def test_matches_chain_across_small_edits_but_not_large_gaps_or_reordering(spark):
    license_words = MIT_LICENSE_TEXT.split()
    prefix = " ".join(license_words[:40])
    suffix = " ".join(license_words[43:])
    edited, gapped, swapped, duplicated = run_license_scan(
        spark,
        [
            f"{prefix} by Ann Example {suffix}",
            f"{prefix} {generate_text(2, 50)} {suffix}",
            f"{suffix} {prefix}",
            MIT_LICENSE_TEXT * 2,
        ],
    )
    assert edited.labels == ["mit"] and 0.9 < edited.score < 1
    assert (gapped.labels, gapped.score) == (swapped.labels, swapped.score) == ([], 0)
    assert [finding.coverage for finding in duplicated.findings] == [1, 1]


def test_longer_match_does_not_suppress_overlapping_template(spark):
    templates = [
        Template("long", "x", "a b c d e f g h"),
        Template("inner", "y", "q c d e f"),
    ]
    [row] = run_license_scan(spark, ["z a b c d e f g h"], templates)
    expected = [("long", "x", 1, 9, 0, 8, 1.0), ("inner", "y", 3, 7, 1, 5, 0.8)]
    assert list(map(tuple, row.findings)) == expected
    assert (row.n_words, row.start) == (9, "extra")


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError):
        run_license_scan(spark, [], [Template("blank", "x", "...")])


def test_key_phrases_match_reference_on_sample_and_edge_cases(
    spark, tmp_path, sample_docs
):
    texts = [
        "CC-BY cc cc by_by",
        "écc by",
        "all rights\nreserved" * 3,
        "cc by " * 100_000,
    ]
    texts += [
        "GNU Lesser General Public License, ALL RIGHTS; RESERVED",
        "general public",
    ]
    rows = [
        *sample_docs,
        *make_edge_case_rows(),
        *enumerate(texts),
        (None, "cc by"),
        *[(5, "cc by")] * 2,
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.license_scan(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(result_df)
    result_rows = result_df.collect()
    assert normalize_rows(row[:6] for row in result_rows) == normalize_rows(
        reference_key_phrases(*r) for r in rows
    )
    for row in result_rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in result_rows
    }
