"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

1. The corpus is parsed into phrases (see `prefix_free`), and Spark counts their occurrences. A
   window that contains a unique phrase cannot repeat, which filters out most text before sorting.
2. The remaining windows are grouped into segments by minimizer (the `anchor` column), which depends
   only on a window's bytes. Segments are sorted by minimizer to co-locate identical windows.
3. The suffix array of each chunk of segments is built from those of its dictionary and its parse. A
   window is repeated if adjacent suffixes have a long enough common prefix.
4. A frequent minimizer may span several chunks. Each chunk emits a 128-bit digest for each distinct
   window with that minimizer, and the digests are counted across chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.llm import batches, corpus, prefix_free
from changeflow.llm.batches import (
    Texts,
    mark_run_starts,
    last_marked_indices,
    splitmix64,
    lengths_to_offsets,
    rechunk_batches,
    concat_ranges,
)
from changeflow.llm.corpus import DOC_KEY, key_columns, text_or_empty
from changeflow.llm.prefix_free import TRIGGER_BYTES
from changeflow.scratch import Scratch

# Average number of phrases per window, chosen so that nearly every window contains a complete one.
_PHRASES_PER_WINDOW = 8

# Maximum number of windows in one candidate region row.
_REGION_WINDOWS = 2**16

_LOCATION_SCHEMA = "doc_id long, text_hash int, start long"


def _phrase_bytes(window_bytes: int) -> int:
    return max(window_bytes // _PHRASES_PER_WINDOW, 2)


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(rows) for name in DOC_KEY} | columns)


def _hash_phrases(docs: pa.RecordBatch, window_bytes: int) -> Iterator[pa.RecordBatch]:
    """Hash each phrase that lies between two triggers of the same text and fits in a window."""
    texts = Texts.from_arrow(docs["bytes"])
    step = batches.CHUNK_BYTES // 16
    for base in range(0, len(texts.data), step):
        hashes = prefix_free.rolling_hashes(
            texts.data[base : base + step + window_bytes]
        )
        triggers = np.flatnonzero(
            prefix_free.is_trigger(hashes, _phrase_bytes(window_bytes))
        )
        phrase_hashes = np.add.reduceat(hashes, triggers)[:-1] + hashes[triggers[1:]]
        starts = base + triggers[:-1]
        ends = base + triggers[1:] + TRIGGER_BYTES
        rows = texts.owners(starts)
        fits = ends <= np.minimum(texts.offsets[rows + 1], starts + window_bytes)
        keep_mask = fits & (starts < base + step)
        doc_offsets = texts.offsets[rows[keep_mask]]
        yield _build_keyed_batch(
            docs,
            rows[keep_mask],
            start=starts[keep_mask] - doc_offsets,
            end=ends[keep_mask] - doc_offsets,
            phrase=phrase_hashes[keep_mask].view(np.int64),
        )


def _find_candidate_regions(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return each document's `regions`, which cover all windows that contain no unique phrase.

    A hash collision only makes a phrase look repeated, so its only cost is sorting extra text.
    """

    def hash_batches(doc_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in doc_batches:
            yield from _hash_phrases(batch, window_bytes)

    location_columns = (*DOC_KEY, "start", "end")
    unique_phrases = (
        texts.mapInArrow(hash_batches, f"{_LOCATION_SCHEMA}, end long, phrase long")
        .groupBy("phrase")
        .agg(
            F.count("*").alias("n_places"),
            *(F.min(name).alias(name) for name in location_columns),
        )
        .filter(F.col("n_places") == 1)
        .select(*location_columns)
    )
    text_length = F.length("bytes")
    end_sentinels = texts.filter(text_length >= window_bytes).select(
        *DOC_KEY, text_length, text_length + 1
    )
    first_start = (
        F.lag("start", default=-1).over(Window.partitionBy(*DOC_KEY).orderBy("start"))
        + 1
    )
    region_starts = F.sequence(
        "first", F.col("end") - window_bytes, F.lit(_REGION_WINDOWS)
    )
    region_end = F.least("end", F.col("start") + (_REGION_WINDOWS + window_bytes - 1))
    return (
        unique_phrases.union(end_sentinels)
        .select(*DOC_KEY, first_start.alias("first"), (F.col("end") - 1).alias("end"))
        .filter(F.col("end") - F.col("first") >= window_bytes)
        .withColumn("start", F.explode(region_starts))
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct("start", region_end.alias("end"))).alias("regions")
        )
    )


def _extract_regions(docs: DataFrame, regions: DataFrame) -> DataFrame:
    def slice_regions(data: Column) -> Column:
        def slice_region(region: Column) -> Column:
            region_bytes = F.substring(
                data, region.start + 1, region.end - region.start
            )
            return F.struct(region.start.alias("start"), region_bytes.alias("bytes"))

        return F.transform("regions", slice_region)

    return (
        corpus.join_spans(docs, regions, "inner")
        .select(*key_columns(), "text", "regions")
        .select(
            *DOC_KEY, F.inline(bind_once(text_or_empty().cast("binary"), slice_regions))
        )
    )


def _window_minimizers(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of any phrase-sized substring in it."""
    hashes_per_kmer = min(_phrase_bytes(window_bytes), window_bytes - TRIGGER_BYTES + 1)
    prefix_sums = np.cumulative_sum(
        prefix_free.rolling_hashes(data), include_initial=True
    )
    min_hashes = splitmix64(
        prefix_sums[hashes_per_kmer:] - prefix_sums[:-hashes_per_kmer]
    )
    n_covered = 1
    n_kmers = window_bytes - TRIGGER_BYTES - hashes_per_kmer + 2
    while n_covered < n_kmers:
        step = min(n_covered, n_kmers - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes


def _split_by_minimizer(regions: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Split regions into segments of up to `window_bytes` consecutive windows with one minimizer."""
    texts = Texts.from_arrow(regions["bytes"])
    positions = np.flatnonzero(texts.remaining() >= window_bytes)
    minimizers = _window_minimizers(texts.data, window_bytes)[positions]
    indices = np.arange(len(positions))
    run_starts = last_marked_indices(
        mark_run_starts(minimizers) | mark_run_starts(positions - indices)
    )
    first_windows = np.flatnonzero((indices - run_starts) % window_bytes == 0)
    starts = positions[first_windows]
    lengths = np.diff(first_windows, append=len(positions)) + window_bytes - 1
    rows = texts.owners(starts)
    return _build_keyed_batch(
        regions,
        rows,
        start=regions["start"].to_numpy()[rows] + starts - texts.offsets[rows],
        anchor=minimizers[first_windows].view(np.int64),
        bytes=Texts(
            texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).to_arrow(),
    )


def _find_repeats(
    segments: pa.RecordBatch, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's `repeated` spans, then window `digest`s for its first and last minimizers."""
    encoded = segments["bytes"].dictionary_encode()
    texts = Texts.from_arrow(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    offset_deltas = segments["start"].to_numpy() - texts.offsets[codes]
    positions = np.flatnonzero(texts.remaining() >= window_bytes)
    suffix_array = prefix_free.sort_suffixes(
        texts, positions, _phrase_bytes(window_bytes)
    )
    matches_previous = (
        prefix_free.compute_lcp_array(texts, suffix_array) >= window_bytes
    )

    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    byte_codes = np.repeat(np.arange(len(counts)), np.diff(texts.offsets))
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[suffix_array] = (
        matches_previous
        | np.append(matches_previous[1:], False)
        | (counts > 1)[byte_codes[suffix_array]]
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    first_runs = np.searchsorted(run_starts, texts.offsets)
    n_runs = np.diff(first_runs)[codes]
    rows = np.repeat(np.arange(len(codes)), n_runs)
    runs = concat_ranges(first_runs[codes], n_runs)
    yield _build_keyed_batch(
        segments,
        rows,
        start=offset_deltas[rows] + run_starts[runs],
        end=offset_deltas[rows] + run_ends[runs] + window_bytes - 1,
        repeated=np.ones(len(rows), bool),
        digest=pa.nulls(len(rows), pa.binary()),
    )

    minimizers = segments["anchor"].to_numpy()
    is_boundary = np.isin(minimizers[first_rows], minimizers[[0, -1]])
    distinct_starts = suffix_array[
        ~matches_previous & is_boundary[byte_codes[suffix_array]]
    ]
    rows = first_rows[byte_codes[distinct_starts]]
    data = memoryview(texts.data)
    digests = [
        xxhash.xxh3_128_digest(data[start : start + window_bytes])
        for start in distinct_starts.tolist()
    ]
    yield _build_keyed_batch(
        segments,
        rows,
        start=offset_deltas[rows] + distinct_starts,
        end=offset_deltas[rows] + distinct_starts + window_bytes,
        repeated=is_repeated[distinct_starts],
        digest=pa.array(digests, pa.binary()),
    )


def _find_repeated_spans(
    regions: DataFrame, window_bytes: int, portion_bytes: int, scratch: Scratch
) -> DataFrame:
    def split_regions(
        region_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(region_batches, "bytes", batches.CHUNK_BYTES // 4):
            yield _split_by_minimizer(chunk, window_bytes)

    def find_partition_repeats(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(segment_batches, "bytes", portion_bytes):
            yield from _find_repeats(chunk, window_bytes)

    # Range-partition on the full sort key to spread even a hot minimizer or segment evenly.
    sort_columns = ("anchor", "content", *DOC_KEY, "start")
    chunk_results = scratch.save(
        regions.mapInArrow(
            split_regions, f"{_LOCATION_SCHEMA}, anchor long, bytes binary"
        )
        .withColumn("content", F.hash("bytes"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            find_partition_repeats,
            f"{_LOCATION_SCHEMA}, end long, repeated boolean, digest binary",
        )
    )
    digests = chunk_results.filter(F.col("digest").isNotNull())
    duplicate_digests = digests.groupBy("digest").count().filter(F.col("count") > 1)
    cross_chunk_repeats = digests.filter(~F.col("repeated")).join(
        duplicate_digests, "digest", "left_semi"
    )
    return chunk_results.filter("repeated").unionByName(cross_chunk_repeats)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, portion_bytes: int = batches.CHUNK_BYTES // 2
) -> DataFrame:
    """Remove every run of `min_bytes` bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within the same document.
    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. The result adds
    `removed_spans` (maximal zero-based byte ranges), `n_removed` (their total length) and
    `kept_bytes`. `kept_bytes` is binary because a span boundary can fall inside a character; use
    `make_valid_utf8` to convert it to text. Each task sorts suffixes in chunks of about
    `portion_bytes`.

    A null text is treated as empty, texts shorter than `min_bytes` are kept, and long texts are not
    truncated. Every row counts as an occurrence regardless of its id, null or not, so duplicate
    rows all lose their text. Other columns are preserved unless they share a name with an output
    column, and empty input returns no rows.
    """
    if min_bytes < TRIGGER_BYTES:
        raise ValueError(f"repeats must have at least {TRIGGER_BYTES} bytes")
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(*key_columns(), text_bytes.alias("bytes"))
    region_bounds = scratch.save(_find_candidate_regions(texts, min_bytes))
    regions = scratch.save(
        _extract_regions(docs.select("doc_id", "text"), region_bounds)
    )
    repeated_spans = _find_repeated_spans(regions, min_bytes, portion_bytes, scratch)
    merged_spans = scratch.save(corpus.merge_spans(repeated_spans))
    scratch.release_all_but(merged_spans)

    spans = F.col("removed_spans")

    def remove_spans(data: Column) -> Column:
        return corpus.concat_outside_spans(
            spans,
            F.length(data),
            lambda start, length: F.substring(data, start, length).cast("string"),
        )

    return corpus.with_removed_spans(docs, merged_spans).withColumns(
        {
            "n_removed": corpus.covered_length(spans),
            "kept_bytes": bind_once(text_bytes, remove_spans).cast("binary"),
        }
    )
