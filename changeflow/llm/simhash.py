"""Near-duplicate detection with SimHash, using a meet-in-the-middle search for similar pairs.

Two fingerprints are within Hamming distance `d` only if flipping at most `ceil(d / 2)` bits of each
gives the same variant. Each distinct fingerprint therefore emits the variants in its Hamming ball,
and fingerprints that share a variant become candidate pairs.

A ball has thousands of variants, so one row per variant would be far larger than the corpus. They
are shuffled as variant groups instead: each row fixes the low bits, which form the bucket key, and
represents every way to apply the remaining flips to the higher bits. Oversized buckets are split by
fixing more bits until they fit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.graph.components import connected_components, find_component_roots
from changeflow.llm.batches import mark_run_starts, last_marked_indices
from changeflow.llm.corpus import (
    DOC_KEY,
    restore_nullable_id,
    join_on_doc_key,
    key_columns,
    text_or_empty,
    word_ngrams,
    split_words,
)
from changeflow.operators.skew import broadcast_if_small, skew_join_summary
from changeflow.scratch import Scratch

_FINGERPRINT_BITS = 64

# Maximum number of variants that a task materialises at once.
BUCKET_VARIANTS = 2_000_000

# Number of bits added to the bucket key each time an oversized bucket is split.
_SPLIT_BITS = 6

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's `DOC_KEY`, `fingerprint` and `n_rows` (its input row count)."""
    words = split_words(
        F.translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    windows = F.posexplode_outer(word_ngrams(F.col("words"), shingle_words))
    shingle = F.concat_ws(" ", *(f"window.w{i}" for i in range(shingle_words)))
    # Each sum packs the counters for two hash bits, one in its lower half and one in its upper.
    bit_counts = (
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(2**32 + 1))
        for bit in range(32)
    )
    majority_sql = """aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(
        if(2 * (shiftright(ones[bit % 32], bit & 32) & 4294967295) > n_shingles, 1L, 0L), bit))"""
    return (
        docs.select(*key_columns(), words.alias("words"))
        .select(*DOC_KEY, windows.alias("at", "window"))
        .withColumn(
            "hash", F.when(F.col("at").isNotNull(), F.xxhash64(shingle)).otherwise(0)
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.array(*bit_counts).alias("ones"),
            F.count("at").alias("n_shingles"),
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_rows"),
        )
        .select(*DOC_KEY, "n_rows", F.expr(majority_sql).alias("fingerprint"))
    )


def _flip_masks(bits: range, max_flips: int) -> list[int]:
    """Return all signed 64-bit masks that flip at most `max_flips` of the given bits."""
    bit_values = [-(2**63) if bit == _FINGERPRINT_BITS - 1 else 2**bit for bit in bits]
    return [
        sum(subset)
        for n in range(max_flips + 1)
        for subset in combinations(bit_values, n)
    ]


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n) for n in range(radius + 1))


def _count_flipped_bits() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))


def _split_variant_groups(
    variant_groups: DataFrame, bits: range, radius: int
) -> DataFrame:
    """Split each variant group by the values of `bits`, adding those bits to its `bucket` key."""
    mask_lists = (
        _flip_masks(bits, radius - n_flipped) for n_flipped in range(radius + 1)
    )
    masks = F.array(
        *(
            F.expr(f"array({'L, '.join(map(str, mask_list))}L)")
            for mask_list in mask_lists
        )
    )
    variant = F.col("variant").bitwiseXOR(F.col("mask"))
    return variant_groups.withColumn(
        "mask", F.explode(masks[_count_flipped_bits()])
    ).select(
        "fingerprint",
        variant.alias("variant"),
        F.lit(bits.stop).alias("fixed"),
        F.shiftleft(variant, _FINGERPRINT_BITS - bits.stop).alias("bucket"),
    )


def _bucket_variants(
    fingerprints: DataFrame, radius: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Partition variants into buckets of at most `BUCKET_VARIANTS`, or of one distinct variant."""
    n_buckets = (
        4
        * fingerprints.count()
        * _hamming_ball_size(_FINGERPRINT_BITS, radius)
        // BUCKET_VARIANTS
    )
    bits = range(min(max(n_buckets.bit_length(), 1), _FINGERPRINT_BITS))
    variant_groups = fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("variant")
    )
    while True:
        variant_groups = _split_variant_groups(variant_groups, bits, radius)
        ball_sizes = [
            _hamming_ball_size(_FINGERPRINT_BITS - bits.stop, radius - n_flipped)
            for n_flipped in range(radius + 1)
        ]
        bucket_sizes = variant_groups.groupBy("bucket").agg(
            F.sum(F.lit(ball_sizes)[_count_flipped_bits()]).alias("load")
        )
        oversized = scratch.save(
            bucket_sizes.filter(F.col("load") > BUCKET_VARIANTS).select("bucket")
        )
        if bits.stop == _FINGERPRINT_BITS or oversized.isEmpty():
            yield variant_groups
            return
        oversized = broadcast_if_small(oversized)
        yield variant_groups.join(oversized, "bucket", "left_anti")
        variant_groups = scratch.save(
            variant_groups.join(oversized, "bucket", "left_semi")
        )
        bits = range(bits.stop, min(bits.stop + _SPLIT_BITS, _FINGERPRINT_BITS))


def _find_bucket_edges(
    variant_groups: pa.Table, radius: int, max_distance: int
) -> pa.Table:
    """Expand a bucket's variants and connect fingerprints that share one, within `max_distance`.

    Fingerprints that share a variant are paired only with the one nearest to that variant. This
    preserves connectivity: any two linked fingerprints share a variant whose nearest fingerprint
    is linked to both.
    """
    fingerprints = variant_groups["fingerprint"].to_numpy().view(np.uint64)
    base_variants = variant_groups["variant"].to_numpy().view(np.uint64)
    free_bits = range(variant_groups["fixed"][0].as_py(), _FINGERPRINT_BITS)
    flip_counts = np.bitwise_count(fingerprints ^ base_variants)
    variants, source_rows = [], []
    for n_flipped in np.unique(flip_counts).tolist():
        masks = np.array(_flip_masks(free_bits, radius - n_flipped), np.int64).view(
            np.uint64
        )
        rows = np.flatnonzero(flip_counts == n_flipped)
        variants.append((base_variants[rows, None] ^ masks).ravel())
        source_rows.append(np.repeat(rows, len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)

    order = np.argsort(variants)
    is_run_start = mark_run_starts(variants[order])
    shared_indices = order[~(is_run_start & np.append(is_run_start[1:], True))]
    variants = variants[shared_indices]
    source_rows = source_rows[shared_indices]
    order = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[source_rows]), variants)
    )
    source_rows = source_rows[order]
    nearest_rows = source_rows[last_marked_indices(mark_run_starts(variants[order]))]

    a, b = np.divmod(
        np.unique(nearest_rows * len(base_variants) + source_rows), len(base_variants)
    )
    within_distance = (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    )
    # Assign vertex ids by fingerprint value so that the edges do not depend on input row order.
    vertices, vertex_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = vertices[
        find_component_roots(
            vertex_ids[a[within_distance]],
            vertex_ids[b[within_distance]],
            len(vertices),
        )
    ]
    return pa.table({"a": roots[roots != vertices], "b": vertices[roots != vertices]})


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return edges `a, b` with the same connected components as all pairs within `max_distance`."""
    radius = (max_distance + 1) // 2

    def find_edges(variant_groups: pa.Table) -> pa.Table:
        return _find_bucket_edges(variant_groups, radius, max_distance)

    variant_groups = reduce(
        DataFrame.unionByName, _bucket_variants(fingerprints, radius, scratch)
    )
    return (
        variant_groups.groupBy("fixed", "bucket")
        .applyInArrow(find_edges, "a long, b long")
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Fingerprint each document and add `first`, the smallest `DOC_KEY` struct in its group."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance cannot be negative")
    doc_fingerprints = scratch.save(_compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = scratch.save(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("n_docs")
        )
    )
    edges = _build_similarity_edges(
        distinct_fingerprints, max_distance, scratch
    ).selectExpr("string(a)", "string(b)")
    labels = connected_components(edges, scratch).select(
        F.col("vertex").cast("long").alias("fingerprint"),
        F.col("component").cast("long"),
    )
    group_members = scratch.save(
        distinct_fingerprints.join(labels, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_docs") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    components = scratch.save(
        group_members.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("size")
        )
    )
    representatives = skew_join_summary(
        group_members.drop("first"), components, ["component"], "size", "fingerprint"
    )
    representatives = scratch.save(
        representatives.select("fingerprint", "n_docs", "first")
    )
    scratch.release_all_but(doc_fingerprints, representatives)
    joined = skew_join_summary(
        doc_fingerprints, representatives, ["fingerprint"], "n_docs", "doc_id"
    )
    return joined.withColumn("first", F.coalesce("first", F.struct(*DOC_KEY)))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the hex `fingerprint` and the `component_id` of each `doc_id`.

    A-Z are lower-cased and the full text is split on whitespace. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes. A text with too few words forms a single
    shingle, and a null or blank text has fingerprint zero. Fingerprints within Hamming distance
    `max_distance` are linked, and `component_id` is the smallest id in the connected component.

    Duplicate rows produce one output row. A null id stays null, and `component_id` is null only if
    all ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, Scratch(docs.sparkSession, "simhash")
    )
    return groups.withColumn("component_id", F.col("first.doc_id")).select(
        restore_nullable_id("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        restore_nullable_id("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_groups` group, with the smallest id."""
    scratch = Scratch(docs.sparkSession, "simhash")
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, scratch)
    is_first = F.col("first") == F.struct(*DOC_KEY)
    duplicate_keys = scratch.save(
        groups.filter(~is_first | (F.col("n_rows") > 1)).select(
            *DOC_KEY, is_first.alias("is_first")
        )
    )
    scratch.release_all_but(duplicate_keys)
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = (
        join_on_doc_key(docs, duplicate_keys.filter("is_first"), "left_semi")
        .select(*key_columns(), F.struct("*").alias("row"))
        .dropDuplicates(list(DOC_KEY))
        .select("row.*")
    )
    return join_on_doc_key(docs, duplicate_keys, "left_anti").union(deduplicated)
