import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from changeflow.llm import queries, simhash
from changeflow.scratch import Scratch
from tests.llm.support import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(vertices, edges) -> dict:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, max_distance) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_connected_components(fingerprints, edges)


def brute_force_near_dedup(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in set(rows)]
    clusters = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    )

    def get_component_id(fingerprint):
        return min(
            {
                doc_id
                for doc_id, other in doc_fingerprints
                if other in clusters[fingerprint]
            }
            - {None},
            default=None,
        )

    return normalize_rows(
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize(
    "distance, bucket", [(0, 99), (3, 10**6), (4, 10**6), (4, 20_000)]
)
def test_similarity_edges_match_hamming_distance_clusters(
    spark, monkeypatch, distance, bucket
):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", bucket)
    rng = random.Random(distance)
    fingerprints = {0, 2**63}
    while len(fingerprints) < 300:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = simhash._build_similarity_edges(
        fingerprints_df, distance, Scratch(spark, "test")
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == cluster_by_hamming_distance(signed_fingerprints, distance)


def test_near_duplicates_and_edge_cases(spark, at_any_size):
    base_text = generate_text(1, 3000)
    texts = [f"{base_text} {generate_text(n, 3)}" for n in range(30)] + [
        base_text.replace("k", "K"),
        "É",
        "é",
        "a b",
    ]
    duplicate_row = (70, generate_text(2, 40))
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, -3),
        duplicate_row,
        duplicate_row,
        (70, generate_text(3, 150_000)),
    ]
    rows += [(None, base_text), (None, "alone without an id")]
    docs_df = documents(spark, rows)
    expected = brute_force_near_dedup(rows)
    assert normalize_rows(simhash.near_duplicate_groups(docs_df).collect()) == expected
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == -3
            }
        )
        > 1
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = [
        (doc_id, "extra")
        for doc_id, _, component_id in expected
        if doc_id == component_id
    ]
    assert (
        normalize_rows(deduped_df.select("doc_id", "row").collect()) == representatives
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_docs):
    actual = queries.simhash_near_dedup(spark, data_dir).collect()
    assert any(row.doc_id != row.component_id for row in actual)
    assert normalize_rows(actual) == brute_force_near_dedup(sample_docs)
