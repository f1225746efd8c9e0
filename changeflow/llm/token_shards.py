"""Write a corpus as one stream of token ids, in shards that can be queried without decoding.

The output folder contains `shards`, with one Zstandard-compressed Parquet file per shard, and
`parts`, a small table of each partition's starting token position. Each shard is a single row with
its `WaveletMatrix` and its document ids and lengths. Spark writes the files, so any file system is
supported and a failed task leaves no partial output.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.batches import Texts, lengths_to_offsets, rechunk_batches
from changeflow.llm.corpus import key_columns
from changeflow.llm.vocabulary import read_model, valid_utf8_text
from changeflow.llm.wavelet import WaveletMatrix
from changeflow.operators.skew import broadcast_if_small

_SHARDS_SCHEMA = "part int, at long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"
_PARTS_SCHEMA = "part int, part_start long"

# Target text size per partition. Larger partitions improve the word cache hit rate.
_PART_BYTES = 256 * 1024**2

# Maximum total size of the distinct words in each task's word-to-ids cache.
_REMEMBERED_BYTES = 24 * 1024**2

# A rare word used as the delimiter when several words are tokenized in one call.
_SEPARATOR = b" \x01 "


class _Encoder:
    """Encodes texts, using a cache to tokenize each distinct word only once where possible.

    Caching requires a tokenizer that drops whitespace and splits letters from a trailing comma or
    period. If the tokenizer fails a probe for this behavior, whole texts are tokenized instead.
    """

    def __init__(self, tokenizer_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.binary()), self._tokenize([])
        self._separator = self._tokenize([_SEPARATOR]).values.to_numpy()
        probe = b" It's  one,\ttwo.\r\n\x0b\x0c3 4 of the U.S., e.g. this... "
        word_level_ids, _ = self._encode_words(pa.array([probe]))
        self._by_word = np.array_equal(word_level_ids, self._tokenize([probe]).values)

    def _tokenize(self, texts: Sequence[bytes]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _tokenize_words(self, words: Sequence[bytes]) -> pa.Array:
        """Tokenize words in a single call, or one by one if any contains the separator's id."""
        ids = self._tokenize([_SEPARATOR.join([*words, b""])]).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(ends) != len(words):
            return self._tokenize(words)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table on the smaller input and probe it with the cache to save memory.
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses[i : i + 512].to_numpy(False) for i in range(0, len(misses), 512)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenize_words, chunks)])
        if self._words.nbytes + misses.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.from_arrow(texts)
        punct = np.flatnonzero((texts.data == ord(",")) | (texts.data == ord(".")))
        words, word_offsets = texts.words(
            punct[texts.data[punct - 1] - np.uint8(ord("a")) < 26]
        )
        dict_encoded = words.to_arrow().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text within them."""
        if self._by_word:
            return self._encode_words(texts)
        ids = self._tokenize(texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 4 * 1024**2,
) -> None:
    """Encode texts with a `tokenizers` file, append `end_id` to each, and write in `doc_id` order.

    `folder` must not already contain shards. Each shard is filled with whole documents until it
    reaches `shard_bytes` of text, so a very long document produces an oversized shard.

    A null or empty text is encoded as `end_id` alone. Null ids sort last. Rows with the same id,
    including exact duplicates, are all written, ordered by text hash. Other columns are ignored,
    and an empty input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer_bytes = read_model(tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for shard in rechunk_batches(batches, "bytes", shard_bytes):
            encoder = encoder or _Encoder(tokenizer_bytes)
            ids, offsets = encoder.encode(shard["bytes"])
            ids = np.insert(ids, offsets[1:], end_id)
            lengths = np.diff(offsets).astype(np.int64) + 1
            yield pa.record_batch(
                {
                    "part": shard["part"][:1],
                    "at": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(shard)], shard["doc_id"]
                    ),
                    "lengths": [lengths],
                    "matrix": [WaveletMatrix.build(ids).to_bytes()],
                }
            )
            token_offset += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        key_columns()[1],
        valid_utf8_text().cast("binary").alias("bytes"),
    )
    total_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    n_partitions = max(
        total_bytes // _PART_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    sort_keys = (F.asc_nulls_last("doc_id"), "text_hash")
    shards = (
        texts.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(build_shards, _SHARDS_SCHEMA)
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{folder}/shards", compression="zstd"
    )

    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = F.coalesce(F.sum("n_tokens").over(preceding_parts), F.lit(0))
    written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    part_totals = written_shards.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


class TokenShards:
    """Reads the output of `write_token_shards`. Positions are 0-based across the whole stream."""

    def __init__(self, spark: SparkSession, folder: str):
        parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        self._shards = shards.join(broadcast_if_small(parts), "part").withColumn(
            "start", F.col("part_start") + F.col("at")
        )

    def _between(self, start: int, end: int) -> DataFrame:
        """Return shards overlapping `[start, end)`, filtering on stored columns for pushdown."""
        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        shards = self._shards.filter(overlaps)
        shard_key = F.struct("part", "at")
        first, last = shards.agg(F.min(shard_key), F.max(shard_key)).first()
        if first is None:
            return shards.limit(0)
        part, offset = F.col("part"), F.col("at")
        return shards.filter(
            part.between(first.part, last.part)
            & ((part > first.part) | (offset >= first.at))
            & ((part < last.part) | (offset <= last.at))
        )

    @staticmethod
    def _each(
        shards: DataFrame, read_shard: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Call `read_shard(matrix, shard_start, doc_ids, offsets)` for each shard."""

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for matrix_bytes, start, doc_ids, lengths in zip(*batch.columns):
                    matrix = WaveletMatrix.from_bytes(matrix_bytes.as_buffer())
                    offsets = lengths_to_offsets(lengths.values.to_numpy())
                    yield pa.record_batch(
                        read_shard(matrix, start.as_py(), doc_ids.values, offsets)
                    )

        return shards.select("matrix", "start", "doc_ids", "lengths").mapInArrow(
            read_batches, schema
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit)."""

        def read_shard(matrix, shard_start, doc_ids, offsets):
            return {
                "doc_id": doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(matrix.decode().view(np.uint8), 4 * offsets).to_arrow(),
            }

        return self._each(
            self._shards,
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[start, end)`."""

        def read_shard(matrix, shard_start, doc_ids, offsets):
            indices = np.arange(
                max(start - shard_start, 0), min(end - shard_start, matrix.size)
            )
            return {
                "position": shard_start + indices,
                "token_id": matrix.access(indices).astype(np.int64),
            }

        return self._each(
            self._between(start, end), read_shard, "position long, token_id long"
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Return `n_occurrences` for each `token_id` within `[start, end)`.

        The result is empty if the range does not overlap the stream.
        """
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def read_shard(matrix, shard_start, doc_ids, offsets):
            counts = [
                matrix.count(token, start - shard_start, end - shard_start)
                for token in unique_ids
            ]
            return {"token_id": unique_ids, "n": np.array(counts, np.int64)}

        shard_counts = self._each(
            self._between(start, end), read_shard, "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def read_shard(matrix, shard_start, doc_ids, offsets):
            indices = matrix.locate(token_id)
            doc_indices = np.searchsorted(offsets, indices, "right") - 1
            return {
                "position": shard_start + indices,
                "doc_id": doc_ids.take(doc_indices),
                "offset": indices - offsets[doc_indices],
            }

        return self._each(
            self._shards, read_shard, "position long, doc_id long, offset long"
        )
