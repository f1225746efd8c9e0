import random
import re

import pytest

from changeflow.llm import queries
from changeflow.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def brute_force_overlaps(docs, items, threshold=0.8) -> list[tuple]:
    def extract_shingles(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := extract_shingles(text))
    ]
    return normalize_rows(
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in set(docs)
        )
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_matches_brute_force_for_edited_items_of_varying_length(
    spark, at_any_size, threshold
):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(item_id, n_words))
        for item_id, n_words in enumerate([5, 6, 9, 14, 20, 21, 37, 68, 69, 300])
    ]
    docs = []
    for doc_id in range(200):
        item_words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            item_words[rng.randrange(len(item_words))] = "edited"
        parts = (
            generate_text(1000 + doc_id, rng.randrange(300)),
            " ".join(item_words).upper(),
            generate_text(doc_id + 500, 9),
        )
        docs.append((doc_id, " ".join(parts)))
    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), 5, threshold
    )
    expected = brute_force_overlaps(docs, items, threshold)
    assert 50 < len(expected) < 200
    assert normalize_rows(result_df.collect()) == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "a b c d e f g h i"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (1, generate_text(5, 9)),
    ]
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, item[:-2]),
        (3, f"{generate_text(6, 200_000)} {item}"),
    ]
    clean_rows = [*make_edge_case_rows(), (1, "same id, other text"), (4, item[:-4])]
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = make_benchmark_df(spark, items)
    assert normalize_rows(
        find_contamination(docs, benchmark_df).collect()
    ) == brute_force_overlaps(contaminated_rows, items)
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert normalize_rows(decontaminated_df.collect()) == normalize_rows(
        documents(spark, clean_rows).collect()
    )


def test_handles_empty_tables(spark):
    text = generate_text(7, 20)
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, text)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_matches_brute_force_on_sample_corpus(spark, data_dir, sample_docs):
    expected = brute_force_overlaps(
        sample_docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert (
        normalize_rows(queries.benchmark_decontamination(spark, data_dir).collect())
        == expected
    )
