"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece, and always pops the
highest-scoring pair, the leftmost on ties. With dropout, a popped candidate may be skipped instead
of merged. See Provilkov, Emelianenko and Voita, "BPE-dropout" (2020).

Here each skip is decided by a hash of the seed, document, position and piece, so the segmentation
is independent of partitioning and deterministic across task retries.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeflow.functions.binding import bind_once
from changeflow.llm.batches import (
    Texts,
    apply_in_chunks,
    splitmix64,
    lengths_to_offsets,
)
from changeflow.llm.corpus import with_struct_fields, key_columns
from changeflow.llm.vocabulary import (
    SPACE_MARK,
    read_model,
    get_text_piece_ids,
    valid_utf8_text,
)

# Encoding holds about a dozen per-character arrays, so it uses smaller chunks than other operators.
_CHUNK_BYTES = 2**18

_NO_MERGE = np.iinfo(np.int32).max

# Words up to these lengths are merged in vectorized batches. Each longer word uses its own heap.
_WORD_LENGTH_BUCKETS = (1, 3, 6, 9, 12, 16, 24, 64)


class _MergeTable:
    """Lookup arrays for a model's merges. The id `size` marks an out-of-vocabulary character."""

    def __init__(self, model_path: str):
        processor = SentencePieceProcessor(model_proto=read_model(model_path))
        piece_ids = {
            p.replace(SPACE_MARK, " "): i
            for p, i in get_text_piece_ids(processor).items()
        }
        self.size = processor.get_piece_size()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        self.prefix = " " * processor.normalize("a").count(SPACE_MARK)
        probe = "ﬁ  \t Á "
        if processor.normalize(probe) != (self.prefix + probe).replace(" ", SPACE_MARK):
            raise ValueError(
                "a model that normalises text cannot decode it without loss"
            )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError("a model without byte pieces cannot decode every text")

        bytes_by_id = {i: piece.encode() for piece, i in piece_ids.items()}
        bytes_by_id |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(self.size + 1)]
        )

        id_by_code_point = {
            ord(piece): i for piece, i in piece_ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(id_by_code_point) + 2, self.size)
        self.character_ids[list(id_by_code_point)] = list(id_by_code_point.values())

        def encode_known_pairs(pairs):
            known_pairs = (
                pair for pair in pairs if all(part in piece_ids for part in pair)
            )
            return (
                self.pair(piece_ids[left], piece_ids[right])
                for left, right in known_pairs
            )

        self.results = {
            pair: piece_id
            for piece, piece_id in piece_ids.items()
            for pair in encode_known_pairs(
                (piece[:i], piece[i:]) for i in range(1, len(piece))
            )
        }
        self._pairs = pd.Index(list(self.results))
        self._results = np.array([*self.results.values(), self.size])
        self._adjacent = pd.Index(
            list({pair for p in piece_ids for pair in encode_known_pairs(pairwise(p))})
        )
        scores = np.array([processor.get_score(i) for i in range(self.size)])
        self.ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE
        ).astype("i4")

    def pair(self, left, right):
        return left * (self.size + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or `size` if the pair has no merge."""
        return self._results[self._pairs.get_indexer(self.pair(left, right))]

    def joinable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters appears adjacently in any piece."""
        return self._adjacent.get_indexer(self.pair(left, right)) >= 0


class _MergeQueues:
    """Merge state for a batch of words, with each symbol stored at its first character's index.

    Words are split wherever no piece could join two characters, so they can be merged
    independently. Index -1 is a sentinel symbol that precedes and follows every word.
    """

    def __init__(
        self,
        merges: _MergeTable,
        symbols: np.ndarray,
        is_word_start: np.ndarray,
        seeds: np.ndarray,
        threshold: int,
    ):
        self.merges = merges
        self.draws = seeds
        self.bar = threshold
        self.starts = np.flatnonzero(is_word_start)
        self.lengths = np.diff(self.starts, append=len(symbols))
        self.symbols = np.append(
            symbols, np.full(_WORD_LENGTH_BUCKETS[-1], merges.size)
        )
        self.alive = np.ones(len(symbols), bool)
        positions = np.arange(len(self.symbols))
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.starts] = self.after[self.starts - 1] = self.after[
            len(symbols) - 1 :
        ] = -1
        self.candidates = merges.merged(self.symbols, self.symbols[self.after])
        self.ranks = merges.ranks[self.candidates]

    def run(self) -> None:
        for lower, upper in pairwise(_WORD_LENGTH_BUCKETS):
            in_bucket = (self.lengths > lower) & (self.lengths <= upper)
            self._run_together(self.starts[in_bucket], self.lengths[in_bucket], upper)
        is_long = self.lengths > _WORD_LENGTH_BUCKETS[-1]
        for start, length in zip(
            self.starts[is_long].tolist(), self.lengths[is_long].tolist()
        ):
            self._run_alone(slice(start, start + length))

    def _run_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        rank_windows = sliding_window_view(self.ranks, width)
        padding_mask = np.triu(np.full((width + 1, width), _NO_MERGE, np.int32))
        while starts.size:
            best = starts + (
                rank_windows[starts] | padding_mask.take(lengths, axis=0)
            ).argmin(axis=1)
            active = np.flatnonzero(self.ranks[best] != _NO_MERGE)
            starts = starts[active]
            lengths = lengths[active]
            best = best[active]
            self.ranks[best] = _NO_MERGE
            hashes = splitmix64(
                self.draws[best] + self.candidates[best].view(np.uint64)
            )
            self._merge(best[hashes >= self.bar])

    def _merge(self, left: np.ndarray) -> None:
        right = self.after[left]
        self.symbols[left] = self.candidates[left]
        self.alive[right], self.ranks[right] = False, _NO_MERGE
        self.after[left] = successor = self.after[right]
        self.before[successor] = left
        for first, second in ((self.before[left], left), (left, successor)):
            piece_ids = self.merges.merged(self.symbols[first], self.symbols[second])
            self.candidates[first], self.ranks[first] = (
                piece_ids,
                self.merges.ranks[piece_ids],
            )

    def _run_alone(self, word: slice) -> None:
        merges = self.merges
        seeds = self.draws[word].tolist()
        symbols = [*self.symbols[word].tolist(), merges.size]
        prev_index = list(range(-1, len(seeds)))
        next_index = list(range(1, len(seeds) + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = merges.pair(symbols[left], symbols[right])
            if (piece_id := merges.results.get(pair)) is not None:
                heapq.heappush(
                    heap, (merges.ranks.item(piece_id), left, right, pair, piece_id)
                )

        for i in range(len(seeds)):
            push_candidate(i, i + 1)
        while heap:
            _, left, right, pair, piece_id = heapq.heappop(heap)
            is_current = pair == merges.pair(symbols[left], symbols[right])
            if is_current and splitmix64((seeds[left] + piece_id) % 2**64) >= self.bar:
                symbols[left], symbols[right] = piece_id, merges.size
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        self.symbols[word] = symbols[:-1]
        self.alive[word] = self.symbols[word] != merges.size


def _encode_texts(
    merges: _MergeTable, texts: Texts, doc_seeds: np.ndarray, dropout: float
) -> pa.Array:
    """Encode texts with dropout seeded by `doc_seeds`. Unknown characters fall back to bytes."""
    if not texts.data.size:
        return pa.array([[]] * len(doc_seeds), pa.list_(pa.int32()))
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    offsets = np.searchsorted(char_starts, texts.offsets)
    symbols = merges.character_ids.take(code_points, mode="clip")
    is_word_start = np.concatenate(
        [[True], ~merges.joinable(symbols[:-1], symbols[1:]), [True]]
    )
    is_word_start[offsets] = True
    seeds = np.repeat(doc_seeds - (offsets[:-1] << 32), np.diff(offsets))
    seeds += np.arange(len(symbols)) << 32
    queues = _MergeQueues(
        merges, symbols, is_word_start[:-1], seeds.view(np.uint64), int(dropout * 2**64)
    )
    queues.run()

    is_unknown = symbols == merges.size
    is_emitted = np.repeat(is_unknown, np.diff(char_starts, append=len(texts.data)))
    ids = merges.byte_ids[texts.data]
    piece_starts = np.flatnonzero(queues.alive & ~is_unknown)
    ids[char_starts[piece_starts]], is_emitted[char_starts[piece_starts]] = (
        queues.symbols[piece_starts],
        True,
    )
    token_positions = np.flatnonzero(is_emitted)
    list_offsets = np.searchsorted(token_positions, texts.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, ids[token_positions])


def _decode_ids(piece_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Concatenate the piece bytes for each id list. Null and out-of-range ids use the last entry."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
    pieces = Texts.from_arrow(
        piece_bytes.take(np.minimum(flat_ids, len(piece_bytes) - 1))
    )
    list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return Texts(pieces.data, pieces.offsets[list_offsets]).to_arrow()


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add each text's SentencePiece BPE `ids`, and `round_trip`, true if they decode back to it.

    Each merge is skipped with probability `dropout`; use a different `seed` for each epoch. Without
    dropout the ids match SentencePiece's, except that a U+2581 in the text is encoded as bytes,
    since it would otherwise decode to a space. The model must have byte fallback pieces.

    Each row is encoded in full, without a shuffle. Null or empty text has no ids. Dropout is seeded
    by document id: duplicate rows get the same ids, copies under other document ids are sampled
    independently, and null document ids share a seed. Existing columns with the output names are
    overwritten, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    merges = _MergeTable(model_path)

    def encode_chunk(texts: pa.Array, doc_seeds: pa.Array) -> pa.Array:
        ids = _encode_texts(
            merges, Texts.from_arrow(texts), doc_seeds.to_numpy(), dropout
        )
        round_trip = pc.equal(_decode_ids(merges.spellings, ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    text = valid_utf8_text()
    prefixed_text = F.when(text == "", text).otherwise(
        F.concat(F.lit(merges.prefix), text)
    )
    doc_seed = F.xxhash64(F.lit(seed).cast("long"), key_columns()[0])
    schema = "ids array<int>, round_trip boolean"
    return with_struct_fields(
        docs,
        apply_in_chunks(
            lambda: encode_chunk,
            schema,
            prefixed_text.cast("binary"),
            doc_seed,
            size=_CHUNK_BYTES,
        ),
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode arrays of ids back to the exact text that was passed to `encode_pieces`.

    A null array decodes to an empty string. Control ids, null ids and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    merges = _MergeTable(model_path)
    piece_bytes = merges.spellings
    prefix = merges.prefix

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(piece_bytes, id_lists)

    def strip_prefix(text: Column) -> Column:
        return F.substr(
            text, F.when(text.startswith(prefix), len(prefix) + 1).otherwise(1)
        )

    return bind_once(
        F.make_valid_utf8(decode_batch(ids.cast("array<int>")).cast("string")),
        strip_prefix,
    )
