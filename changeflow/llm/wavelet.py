"""A wavelet matrix: token ids as bit planes supporting access, count and locate without decoding.

Plane 0 holds the most significant bit of every token's code. The tokens are then stably
partitioned by that bit, plane 1 holds their next bit, and so on.
See Claude, Navarro and Ordóñez, "The wavelet matrix"
(2015). Codes are assigned by descending token frequency, which minimizes the number of planes and
keeps the upper planes sparse, so they compress well.

Serialized layout, all little-endian: the header (`_HEADER_FORMAT`), the planes as 64-bit words, the
number of set bits before each block of each plane as 32-bit integers, and the token id for each
code as 32-bit integers.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Magic bytes, number of tokens and number of codes.
_HEADER_FORMAT = "<8sQQ"
_MAGIC_BYTES = b"WAVELET1"

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Tokens partitioned per chunk. Small enough for their positions to stay in the CPU cache.
_CHUNK_SIZE = 2**16


def _matrix_shape(size: int, n_codes: int) -> tuple[int, int, int]:
    return max(n_codes - 1, 1).bit_length(), size // _BLOCK_BITS + 1, _BLOCK_WORDS


def _stable_partition_chunks(
    bits: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield a stable partition by `bits` as (chunk offset, positions in chunk, destination)."""
    cursors = [0, len(bits) - np.count_nonzero(bits)]
    for offset in range(0, len(bits), _CHUNK_SIZE):
        chunk = bits[offset : offset + _CHUNK_SIZE]
        for bit, positions in enumerate(map(np.flatnonzero, (~chunk, chunk))):
            yield offset, positions, slice(cursors[bit], cursors[bit] + len(positions))
            cursors[bit] += len(positions)


def _popcount_low_bits(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """Count the set bits among the lowest `n_bits` of each word."""
    return np.bitwise_count(
        words << (64 - n_bits.clip(0, 64)).astype(np.uint64)
    ).astype(np.int64)


class WaveletMatrix(NamedTuple):
    size: int
    planes: np.ndarray
    ones_before: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        tokens = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(tokens)))
        token_to_code[tokens] = np.arange(len(tokens))
        codes = token_to_code.take(ids)
        planes = np.zeros(_matrix_shape(len(ids), len(tokens)), "<u8")
        for level, plane in enumerate(planes):
            bits = codes & (1 << (len(planes) - 1 - level)) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            prev_codes, codes = codes, np.empty_like(codes)
            for offset, positions, dest in _stable_partition_chunks(bits):
                codes[dest] = prev_codes[offset:].take(positions)
        block_popcounts = np.bitwise_count(planes).sum(axis=2)
        ones_before = np.cumulative_sum(block_popcounts, axis=1, include_initial=True)
        return cls(len(ids), planes, ones_before.astype("<u4"), tokens.astype("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, self.size, len(self.tokens))
        return b"".join([header, self.planes, self.ones_before, self.tokens])

    @classmethod
    def from_bytes(cls, buffer) -> "WaveletMatrix":
        """Deserialize a matrix without copying the buffer."""
        magic, size, n_codes = struct.unpack_from(_HEADER_FORMAT, buffer)
        if magic != _MAGIC_BYTES:
            raise ValueError("not a wavelet matrix")
        levels, blocks, words = _matrix_shape(size, n_codes)
        body = memoryview(buffer)[struct.calcsize(_HEADER_FORMAT) :]
        planes = np.frombuffer(body, "<u8", levels * blocks * words).reshape(
            levels, blocks, words
        )
        rest = np.frombuffer(body, "<u4", offset=planes.nbytes)
        ones_before, tokens = np.split(rest, [levels * (blocks + 1)])
        return cls(size, planes, ones_before.reshape(levels, -1), tokens)

    def _n_zeros(self, level: int) -> int:
        return self.size - int(self.ones_before[level, -1])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_bits = bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64)
        rank_in_block = _popcount_low_bits(self.planes[level, blocks], n_bits).sum(
            axis=1
        )
        return self.ones_before[level, blocks] + rank_in_block

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the occurrence of `bit` with each 0-based rank."""
        block_ranks = self.ones_before[level].astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        counts = np.bitwise_count(words).astype(np.int64)
        skipped = np.cumsum(counts, axis=1) <= (ranks - block_ranks[blocks])[:, None]
        word_idx = skipped.sum(axis=1)
        rank_in_word = ranks - block_ranks[blocks] - (counts * skipped).sum(axis=1)
        word = words[np.arange(len(word_idx)), word_idx]
        bit_idx = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            bit_idx += step * (_popcount_low_bits(word, bit_idx + step) <= rank_in_word)
        return blocks * _BLOCK_BITS + word_idx * 64 + bit_idx

    def _descend(self, level: int, positions: np.ndarray, bits) -> np.ndarray:
        ranks = self._rank(level, positions)
        return np.where(bits, self._n_zeros(level) + ranks, positions - ranks)

    def _narrow(self, token: int, start: int, end: int) -> tuple[list[int], np.ndarray]:
        """Return a token's code bits and the leaf range of its occurrences in `[start, end)`."""
        codes = np.flatnonzero(self.tokens == token)
        if not codes.size or start >= end:
            return [], np.zeros(2, np.int64)
        bits = [int(digit) for digit in f"{codes[0]:0{len(self.planes)}b}"]
        bounds = np.array([start, end]).clip(0, self.size)
        for level, bit in enumerate(bits):
            bounds = self._descend(level, bounds, bit)
        return bits, bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7) & 1
            )
            codes = 2 * codes + bits
            positions = self._descend(level, positions, bits)
        return self.tokens[codes]

    def count(self, token: int, start: int, end: int) -> int:
        """Count the occurrences of a token in `[start, end)`."""
        _, (lower, upper) = self._narrow(token, start, end)
        return int(upper - lower)

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        bits, bounds = self._narrow(token, 0, self.size)
        positions = np.arange(*bounds)
        for level, bit in reversed(list(enumerate(bits))):
            positions = self._select(level, bit, positions - bit * self._n_zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, from the last plane up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.tokens)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            codes[self.size - np.count_nonzero(bits) :] |= 1 << shift
            prev_codes, codes = codes, np.empty_like(codes)
            for offset, positions, source in _stable_partition_chunks(bits.view(bool)):
                codes[offset:][positions] = prev_codes[source]
        return self.tokens.take(codes)
