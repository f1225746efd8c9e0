"""Remove word sequences that already occur in an earlier document.

Earlier text is partitioned into reference shards, and a suffix automaton is built for each shard.
Documents are streamed through the automata, and sufficiently long maximal matches are removed.

Streaming every document through every shard would be quadratic, so minimizers are first used to
filter out text that cannot occur in another document. The rest is split into overlapping blocks,
whose window hashes determine which blocks form the reference and which shards each block is matched
against. Hashes are used only for routing: every removal is an exact match on the words. At worst, a
64-bit hash collision could route one window to the wrong shard.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm import corpus
from changeflow.llm.batches import (
    CHUNK_BYTES,
    Texts,
    mark_run_starts,
    sliding_uint64,
    apply_in_chunks,
    last_marked_indices,
    splitmix64,
    lengths_to_offsets,
    rechunk_batches,
    concat_ranges,
)
from changeflow.llm.corpus import DOC_KEY, key_columns, text_or_empty
from changeflow.llm.suffix_automaton import BYTES_PER_TOKEN, SuffixAutomaton
from changeflow.operators import skew
from changeflow.scratch import Scratch

# Maximum number of consecutive windows per block. A block's id is the offset of its first word.
BLOCK_WINDOWS = 64

# Reference text is sharded in segments of this many words, so that a duplicate spans few shards.
_SEGMENT_WORDS = 2048

_MAX_BROADCAST_SHARDS = 1024

# Words longer than this are hashed individually rather than with vectorised operations.
_SHORT_WORD_BYTES = 32

_SPAN_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _ShardBlock(NamedTuple):
    """A block routed to one salted replica of a shard."""

    shard: int
    salt: int
    is_reference: bool
    doc_id: int
    text_hash: int
    block: int
    text: bytes


def _hash_words(words: Texts) -> np.ndarray:
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    chunks = sliding_uint64(words.data)
    hashes = splitmix64(lengths.astype(np.uint64))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        unused_bits = 8 * np.maximum(offset + 8 - lengths[active], 0).astype(np.uint64)
        hashes[active] = splitmix64(
            hashes[active] ^ (chunks[starts[active] + offset] << unused_bits)
        )
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(
            words.data[starts[i] : starts[i] + lengths[i]]
        )
    return hashes


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` words that starts at each word."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= 0x9E3779B97F4A7C15
        combined[:-offset] += hashes[offset:]
    return splitmix64(combined)


def _window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each window's minimizer, a k-mer that adjacent windows often share.

    See Groot Koerkamp and Pibiri, "The mod-minimizer" (2024).
    """
    kmer_words = max(2 * width // 3, 1)
    n_kmers = width - kmer_words + 1
    tmer_words = (kmer_words - 1) % n_kmers + 1
    # Leave the low 32 bits of each t-mer hash free to store its offset in the window.
    tmer_hashes = _hash_windows(hashes, tmer_words) << 32
    min_hashes = tmer_hashes.copy()
    for offset in range(1, width - tmer_words + 1):
        np.minimum(
            min_hashes[:-offset],
            tmer_hashes[offset:] | offset % n_kmers,
            out=min_hashes[:-offset],
        )
    kmer_starts = np.arange(len(hashes)) + min_hashes.astype(np.uint32)
    return _hash_windows(hashes, kmer_words).take(kmer_starts, mode="clip")


def _find_key_runs(
    keys: np.ndarray, rows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window index and length of each run of equal keys within a row.

    Runs are sorted by key and document. They are merged across gaps of up to one block, so that
    highly repetitive text produces few runs.
    """
    starts = np.flatnonzero(mark_run_starts(keys) | mark_run_starts(rows))
    ends = starts + np.diff(starts, append=len(keys))
    order = np.lexsort((doc_ids[starts], keys[starts]))
    starts, ends = starts[order], ends[order]
    gaps = starts - np.roll(ends, 1)
    is_run_start = (
        mark_run_starts(keys[starts])
        | mark_run_starts(rows[starts])
        | (gaps > BLOCK_WINDOWS)
    )
    is_run_end = np.roll(is_run_start, -1)
    return starts[is_run_start], ends[is_run_end] - starts[is_run_start]


def _salt_duplicate_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a chunk's sorted runs to emit, and the shuffle key for each.

    Documents that share a key within the chunk are grouped under a salted key. Only the first is
    also emitted under the unsalted key, to match other chunks. This limits skew: however frequent
    a key is, it receives only one document per chunk.
    """
    first_ids = doc_ids[last_marked_indices(mark_run_starts(keys))]
    unsalted = np.flatnonzero(doc_ids == first_ids)
    salted = np.flatnonzero(np.isin(keys, keys[doc_ids > first_ids]))
    salts = splitmix64(first_ids[salted].view(np.uint64))
    return np.append(unsalted, salted), np.append(keys[unsalted], keys[salted] ^ salts)


def _extract_window_keys(
    texts: DataFrame, width: int, hash_windows: Callable[[np.ndarray, int], np.ndarray]
) -> DataFrame:
    """Return the `key` of each block's windows. Each row covers `length` windows from `start`."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", CHUNK_BYTES // 4):
            words, row_offsets = Texts.from_arrow(chunk["text"]).words()
            window_counts = np.maximum(np.diff(row_offsets) - (width - 1), 0)
            positions = concat_ranges(row_offsets[:-1], window_counts)
            keys = hash_windows(_hash_words(words), width)[positions]
            rows = np.repeat(np.arange(len(window_counts)), window_counts)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)
            run_starts, lengths = _find_key_runs(keys, rows, doc_ids)
            emitted, keys = _salt_duplicate_keys(keys[run_starts], doc_ids[run_starts])
            rows = rows[run_starts[emitted]]
            span_columns = {
                "start": positions[run_starts[emitted]] - row_offsets[rows],
                "length": lengths[emitted],
            }
            id_columns = {name: chunk[name].take(rows) for name in (*DOC_KEY, "block")}
            key_batch = pa.record_batch(
                {"key": keys.view(np.int64)} | span_columns | id_columns
            )
            # Restore text order, which compresses better in the shuffle.
            yield key_batch.take(np.argsort(run_starts[emitted]))

    return texts.select(*DOC_KEY, "block", F.col("text").cast("binary")).mapInArrow(
        extract_keys,
        "key long, start long, length long, doc_id long, text_hash int, block int",
    )


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the earliest one's id and block.

    A window function needs one shuffle, whereas aggregating and joining back would need two.
    """
    key_window = Window.partitionBy("key")
    return (
        keys.select(
            "*",
            F.min("doc_id").over(key_window).alias("source_id"),
            F.min_by("block", "doc_id").over(key_window).alias("source_block"),
            F.max("doc_id").over(key_window).alias("last_id"),
        )
        .filter(F.col("source_id") < F.col("last_id"))
        .drop("last_id")
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of spans into arrays of row indices, starts and ends."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return rows, starts, ends


def _split_into_blocks(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Split each document's `spans` of windows into blocks, each with the text it covers."""
    rows, starts, ends = _flatten_spans(docs["spans"])
    block_counts = (ends - starts - 1) // BLOCK_WINDOWS + 1
    rows, starts, ends = (
        np.repeat(values, block_counts) for values in (rows, starts, ends)
    )
    starts += BLOCK_WINDOWS * concat_ranges(np.zeros_like(block_counts), block_counts)
    ends = np.minimum(ends, starts + BLOCK_WINDOWS) + (width - 1)
    texts = Texts.from_arrow(docs["text"])
    bounds = texts.word_positions(rows, np.stack([starts, ends]))
    data = texts.data.tobytes()
    block_texts = pa.array(
        [data[start:end] for start, end in bounds.T.tolist()], pa.binary()
    )
    id_columns = {name: docs[name].take(rows) for name in DOC_KEY}
    return pa.record_batch(
        id_columns | {"block": starts.astype(np.int32), "text": block_texts}
    )


def _find_candidate_blocks(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Return blocks of windows whose minimizer occurs in another document. Only these can match."""
    texts = docs.select(
        *key_columns(), F.lit(0).alias("block"), text_or_empty().alias("text")
    )
    shared_keys = _filter_shared_keys(
        _extract_window_keys(texts, width, _window_minimizers)
    )
    spans = shared_keys.withColumn("end", F.col("start") + F.col("length"))
    candidate_spans = scratch.save(corpus.merge_spans(spans))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text"):
            yield _split_into_blocks(chunk, width)

    return (
        corpus.join_spans(docs, candidate_spans, "inner")
        .select(*key_columns(), text_or_empty().cast("binary").alias("text"), "spans")
        .mapInArrow(split_batches, "doc_id long, text_hash int, block int, text binary")
    )


def _assign_to_shards(
    blocks: DataFrame, width: int, shard_words: int, scratch: Scratch
) -> DataFrame:
    """Replicate each block to every `shard` that needs it, as reference or as streamed input.

    Blocks marked `is_reference` hold the first occurrence of a shared window, either in the corpus
    or in a chunk that repeats it. Each chunk therefore adds a passage to the reference at most once.
    """
    routes = scratch.save(
        _filter_shared_keys(_extract_window_keys(blocks, width, _hash_windows))
        .filter(F.col("source_id") < F.col("doc_id"))
        .select("doc_id", "block", "source_id", "source_block")
        .distinct()
    )
    sources = routes.select("source_id", "source_block").distinct()
    n_shards = sources.count() * BLOCK_WINDOWS // shard_words + 1
    segment_hash = F.xxhash64(
        "source_id", F.floor(F.col("source_block") / _SEGMENT_WORDS)
    )
    shard = F.pmod(segment_hash, F.lit(n_shards)).alias("shard")
    streamed = routes.select(
        "doc_id", "block", shard, F.lit(False).alias("is_reference")
    )
    reference = sources.select("source_id", "source_block", shard, F.lit(True))
    return blocks.join(streamed.distinct().union(reference), ["doc_id", "block"])


def _build_automaton(reference: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton()
    for row in reference.sort_by("doc_id").to_pylist():
        automaton.add(row["text"].split(), row["doc_id"])
    return pa.table(
        {"shard": reference["shard"][:1], "automaton": [automaton.to_bytes()]}
    )


def _build_hot_shard_automata(
    sharded_blocks: DataFrame, shard_stats: DataFrame, budget_bytes: int
) -> dict[int, bytes]:
    """Build automata for the shards with the most streamed blocks, within `budget_bytes`."""
    selected_shards = []
    for stats in shard_stats.orderBy(F.desc("n_streamed"), "shard").head(
        _MAX_BROADCAST_SHARDS
    ):
        if stats.most_bytes <= budget_bytes:
            selected_shards.append(stats.shard)
            budget_bytes -= stats.most_bytes
    reference = sharded_blocks.filter(
        F.col("is_reference") & F.col("shard").isin(selected_shards)
    ).groupBy("shard")
    automata = reference.applyInArrow(_build_automaton, "shard long, automaton binary")
    return {row.shard: bytes(row.automaton) for row in automata.collect()}


def _find_maximal_matches(
    rows: Iterable[_ShardBlock], automata: dict[int, bytes], width: int
) -> Iterator:
    """Stream blocks through their shard's automaton, yielding maximal matches of `width`+ words.

    If a shard is not in `automata`, its automaton is built from its reference rows, which must
    come first.
    """
    for (shard, _), group in groupby(rows, attrgetter("shard", "salt")):
        serialised = automata.get(shard)
        automaton = (
            SuffixAutomaton.from_bytes(serialised) if serialised else SuffixAutomaton()
        )
        for row in group:
            words = row.text.split()
            if row.is_reference:
                automaton.add(words, row.doc_id)
                continue
            # Words are never empty, so an empty sentinel terminates the final match.
            statistics = automaton.matching_statistics([*words, b""], row.doc_id)
            prev_length = 0
            for end, (_, length) in enumerate(statistics, row.block):
                if length <= prev_length >= width:
                    yield row.doc_id, row.text_hash, end - prev_length, end
                prev_length = length


def _match_blocks(
    sharded_blocks: DataFrame, shard_stats: DataFrame, automata: Broadcast, width: int
) -> DataFrame:
    """Match blocks map-side if their automaton was broadcast, and otherwise shuffle them by shard.

    Hot shards are salted: the reference is replicated and the streamed blocks are spread across
    the replicas.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_numpy(False).tolist() for column in batch.columns]
            for batch in batches
        )
        rows = chain.from_iterable(
            map(_ShardBlock, *columns) for columns in batch_columns
        )
        spans = _find_maximal_matches(rows, automata.value, width)
        while span_batch := list(islice(spans, 4096)):
            yield pa.RecordBatch.from_struct_array(pa.array(span_batch, _SPAN_TYPE))

    is_reference = F.col("is_reference")
    is_broadcast = F.col("shard").isin(list(automata.value))
    map_side = sharded_blocks.filter(is_broadcast & ~is_reference).withColumn(
        "salt", F.lit(0)
    )
    non_broadcast = sharded_blocks.filter(~is_broadcast)
    hot_shards = skew.find_hot_keys(
        shard_stats.filter(~is_broadcast), ["shard"], "n_streamed"
    )
    shuffled = (
        skew.salt_hot_keys(non_broadcast.filter(~is_reference), hot_shards, "doc_id")
        .unionByName(
            skew.replicate_for_salts(non_broadcast.filter(is_reference), hot_shards)
        )
        .repartition("shard", "salt")
    )
    return (
        map_side.unionByName(shuffled)
        .sortWithinPartitions("shard", "salt", ~is_reference, "doc_id")
        .select(*_ShardBlock._fields)
        .mapInArrow(match_partition, "doc_id long, text_hash int, start long, end long")
    )


def _remove_word_spans(given: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove each text's sorted word spans, including the whitespace after each removed word."""
    texts = Texts.from_arrow(given)
    rows, starts, ends = _flatten_spans(spans)
    bounds = texts.word_positions(rows, np.stack([starts, ends]))
    # These byte ranges alternate between kept and removed.
    lengths = np.diff(bounds.T.ravel(), prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_before = lengths_to_offsets(lengths[1::2])[
        np.searchsorted(rows, np.arange(len(texts.offsets)))
    ]
    return Texts(texts.data[keep_mask], texts.offsets - removed_before).to_arrow()


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 32_768,
    broadcast_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on whitespace and compared exactly, always against the original input rather
    than the deduplicated text. `removed_spans` lists the zero-based ranges of removed words, and
    `n_removed` counts those words. Whitespace in the remaining text is preserved.

    Each shard holds about `shard_words` words. Automata are broadcast, hottest shard first, while
    an upper bound on their total size stays within `broadcast_bytes`. The others are built after
    shuffling their blocks, with the same result.

    Null, empty and short texts are unchanged, and long texts are not truncated. Repeats within a
    document, or among rows with the same id, are kept. Null ids sort last. Other columns are
    preserved unless they share a name with an output column, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    blocks = scratch.save(
        _find_candidate_blocks(docs.select("doc_id", "text"), min_words, scratch)
    )
    scratch.release_all_but(blocks)
    sharded_blocks = scratch.save(
        _assign_to_shards(blocks, min_words, shard_words, scratch)
    )
    scratch.release_all_but(sharded_blocks)

    block_bytes = F.length("text") + BYTES_PER_TOKEN * (BLOCK_WINDOWS + min_words)
    shard_stats = scratch.save(
        sharded_blocks.groupBy("shard").agg(
            F.count_if(~F.col("is_reference")).alias("n_streamed"),
            F.sum(F.when(F.col("is_reference"), block_bytes)).alias("most_bytes"),
        )
    )
    hot_automata = _build_hot_shard_automata(
        sharded_blocks, shard_stats, broadcast_bytes
    )
    automata = docs.sparkSession.sparkContext.broadcast(hot_automata)
    try:
        merged_spans = scratch.save(
            corpus.merge_spans(
                _match_blocks(sharded_blocks, shard_stats, automata, min_words)
            )
        )
    finally:
        automata.destroy()
    scratch.release_all_but(merged_spans)

    spans = F.col("removed_spans")
    remaining_text = apply_in_chunks(
        lambda: _remove_word_spans, "binary", text_or_empty().cast("binary"), spans
    )
    return corpus.with_removed_spans(docs, merged_spans).withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), remaining_text.cast("string")),
            "n_removed": corpus.covered_length(spans),
        }
    )
