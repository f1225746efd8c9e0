"""Helpers for processing text as NumPy arrays inside Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Small enough that arrays using eight bytes per byte of text still fit in the CPU cache.
CHUNK_BYTES = 2**20

# Fixed per-row cost added to the text size, so that a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 16


class Texts(NamedTuple):
    """Byte strings in one contiguous buffer. String `n` is `data[offsets[n]:offsets[n + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> "Texts":
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.data)
        )

    def _word_marks(
        self, split_points: np.ndarray | slice = slice(0)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the bytes that belong to a word and the bytes that start one."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[self.offsets] = after_boundary[split_points] = True
        return in_word, in_word & after_boundary[:-1]

    def word_positions(
        self, row_indices: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each (row, word) pair, clamped to the end of that text."""
        starts = np.append(np.flatnonzero(self._word_marks()[1]), len(self.data))
        first_word_indices = np.searchsorted(starts, self.offsets[row_indices])
        return np.minimum(
            starts.take(first_word_indices + word_indices, mode="clip"),
            self.offsets[row_indices + 1],
        )

    def words(
        self, split_points: np.ndarray | slice = slice(0)
    ) -> tuple["Texts", np.ndarray]:
        """Tokenize on ASCII whitespace and at `split_points`.

        Returns the words and the offsets at which each text's words begin.
        """
        in_word, is_word_start = self._word_marks(split_points)
        word_bytes = self.data[in_word]
        words = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return words, np.searchsorted(np.flatnonzero(is_word_start), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """For each index, return the nearest index at or before it where `mask` is true."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(value):
    """Apply the SplitMix64 finalizer to an unsigned 64-bit integer or an array of them."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = value ^ (value >> shift)
        value *= multiplier
        value &= 2**64 - 1
    value ^= value >> 31
    return value


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that each ends with the row at which `column` reaches `size` bytes.

    Chunk boundaries depend only on the rows, so they are deterministic across task retries.
    """
    pending, remaining_bytes = [], size
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while (end := np.searchsorted(offsets, offsets[start] + remaining_bytes)) < len(
            offsets
        ):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining_bytes, start = [], size, end
        if start < batch.num_rows:
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def apply_in_chunks(
    make_chunk_fn: Callable[[], Callable[..., pa.Array]],
    result_type: DataType | str,
    text: Column,
    *extra_columns: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Compute a column with an Arrow UDF over a non-null binary `text` and any extra columns.

    Each task calls `make_chunk_fn` once, then applies the returned function to each chunk of rows.
    """

    def compute(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for chunk in rechunk_batches(
            map(pa.RecordBatch.from_struct_array, inputs), 0, size
        ):
            yield chunk_fn(*chunk.columns)

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on it.
    chunk_udf = F.arrow_udf(compute, result_type).asNondeterministic()
    return chunk_udf(
        F.struct(
            *(column.alias(f"c{i}") for i, column in enumerate([text, *extra_columns]))
        )
    )
