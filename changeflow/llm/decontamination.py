"""Find documents that contain a benchmark item, using only built-in Spark functions.

A document contains an item if it has at least a `threshold` fraction of the item's distinct word
shingles. Their Jaccard similarity can still be tiny, so fixed-length MinHash signatures would
rarely match. Instead, an item's signature is its smallest hashes, while a document's signature is
all of its hashes up to a ceiling, so it grows with the document. See Broder, "On the resemblance
and containment of documents" (1997).

Items are partitioned by size, as in Zhu et al., "LSH Ensemble" (2016). A partition's bounds
determine its signature length, its hash ceiling, the minimum hits for a candidate pair, and the
minimum size of the documents searched. A signature is longer than the number of shingles that a
containing document can be missing, so there are no false negatives. Candidate pairs are verified
against the shingle text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.llm.corpus import (
    DOC_KEY,
    restore_nullable_id,
    join_on_doc_key,
    key_columns,
    text_or_empty,
    word_ngrams,
)
from changeflow.operators.skew import broadcast_if_small
from changeflow.scratch import Scratch

# A document that contains an item matches at least this many of the item's signature hashes,
# or all of them if the signature is shorter.
_GUARANTEED_HITS = 3


def _normalized_words() -> Column:
    """Tokenize into lowercase alphanumeric words, so that matching ignores case and punctuation."""
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingle(ngram: Column, width: int) -> Column:
    return F.concat_ws(" ", *(ngram[f"w{i}"] for i in range(width)))


def _distinct_shingles(width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        shingles = F.transform(
            word_ngrams(words, width), lambda ngram: _shingle(ngram, width)
        )
        return F.when(F.size(words) >= width, F.array_distinct(shingles))

    return bind_once(_normalized_words(), build_shingles)


def _build_benchmark_index(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compute each item's `signature` and `min_hits`.

    Items in partition `p` have at most `2**p` shingles.
    """
    max_shingles = F.pow(2, "partition")
    max_missing = (max_shingles - F.floor(max_shingles * threshold)).cast("int")
    hashes = F.array_distinct(
        F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    return (
        benchmark.select("item_id", _distinct_shingles(width).alias("shingles"))
        .filter(F.col("shingles").isNotNull())
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "shingles"))
        .withColumn("partition", F.ceil(F.log2(F.size("shingles"))))
        .withColumn(
            "signature",
            F.slice(F.sort_array(hashes), 1, max_missing + _GUARANTEED_HITS),
        )
        .withColumn("min_hits", F.size("signature") - max_missing)
    )


def _document_signatures(
    docs: DataFrame, index: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return one row per shingle `hash` at or below the document's ceiling.

    This is the highest ceiling of the partitions whose items the document is long enough to contain.
    """
    partitions = (
        index.groupBy("partition").agg(F.max(F.array_max("signature"))).collect()
    )
    n_shingles = F.size("words") - (width - 1)
    ceilings = (
        F.when(n_shingles >= threshold * 2**p / 2, ceiling) for p, ceiling in partitions
    )
    return (
        docs.select(*key_columns(), _normalized_words().alias("words"))
        .withColumn("ceiling", F.array_max(F.array(*ceilings).cast("array<long>")))
        .select(
            *DOC_KEY,
            "ceiling",
            F.explode(word_ngrams(F.col("words"), width)).alias("window"),
        )
        .withColumn("hash", F.xxhash64(_shingle(F.col("window"), width)))
        .filter(F.col("hash") <= F.col("ceiling"))
    )


def _find_candidate_pairs(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Return the (document, `item`) pairs that share at least `min_hits` signature hashes."""
    postings = index.select("item", "min_hits", F.explode("signature").alias("hash"))
    return (
        signatures.join(broadcast_if_small(postings), "hash")
        .groupBy(*DOC_KEY, "item", "min_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("min_hits"))
        .select(*DOC_KEY, "item")
    )


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    scratch: Scratch,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    docs = docs.select("doc_id", "text")
    index = scratch.save(_build_benchmark_index(benchmark, width, threshold))
    signatures = _document_signatures(docs, index, width, threshold)
    candidates = broadcast_if_small(
        scratch.save(_find_candidate_pairs(signatures, index))
    )
    item_shingles = index.select(
        "item",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    return (
        join_on_doc_key(docs, candidates, "left_semi")
        .select(*key_columns(), "text")
        .select(*DOC_KEY, F.explode(_distinct_shingles(width)).alias("shingle"))
        .join(broadcast_if_small(item_shingles), "shingle")
        .join(candidates, [*DOC_KEY, "item"], "left_semi")
        .groupBy(*DOC_KEY, "item", "item_id", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= threshold)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id, item_id, n_shared, n_shingles, containment` for each item in a document.

    `benchmark` must have `item_id` and `text` columns. On either side, text that is null, empty or
    shorter than one shingle never matches. Text is never truncated. Duplicate documents or items
    produce a single pair, the threshold is inclusive, and null ids are reported as null. Other
    columns are ignored, and empty input returns no rows.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    matches = _matches(docs, benchmark, shingle_words, threshold, scratch)
    return matches.select(
        restore_nullable_id("doc_id"),
        "item_id",
        "n_shared",
        "n_shingles",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all other rows unchanged."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    matches = _matches(docs, benchmark, shingle_words, threshold, scratch)
    contaminated = scratch.save(matches.select(*DOC_KEY).distinct())
    scratch.release_all_but(contaminated)
    return join_on_doc_key(docs, broadcast_if_small(contaminated), "left_anti")
