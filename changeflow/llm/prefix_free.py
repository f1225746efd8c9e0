"""Suffix array construction by prefix-free parsing, which sorts each repeated phrase only once.

A trigger is an eight-byte window whose rolling hash is below a threshold. A phrase runs from one
trigger to the end of the next, so no phrase suffix is a proper prefix of another. Two text suffixes
are therefore ordered by their phrase suffixes in the dictionary, with ties broken by the rest of
the parse. See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

import numpy as np

from changeflow.llm.batches import (
    Texts,
    mark_run_starts,
    sliding_uint64,
    last_marked_indices,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

TRIGGER_BYTES = 8


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the window of `TRIGGER_BYTES` bytes starting at each position."""
    return splitmix64(~sliding_uint64(data))


def is_trigger(hashes: np.ndarray, phrase_bytes: int) -> np.ndarray:
    """Return a mask of trigger windows, selecting one in every `phrase_bytes` on average."""
    return hashes < 2**64 // phrase_bytes


def _rank_suffixes(
    keys: np.ndarray, remaining: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling, given sort `keys` for their first `prefix_length` symbols.

    A suffix's rank is the number of strictly smaller suffixes.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while tied.size:
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = mark_run_starts(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + last_marked_indices(is_run_start)
            - last_marked_indices(mark_run_starts(prev_ranks))
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = tied[remaining[tied] >= prefix_length]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            remaining[tied] > prefix_length
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_length = 2 * prefix_length
    return ranks


def _rank_dictionary_suffixes(dictionary: Texts) -> np.ndarray:
    """Rank all phrase suffixes, using up to seven leading bytes and their count as initial keys."""
    remaining = dictionary.remaining()
    key_lengths = np.minimum(remaining, 7).astype(np.uint64)
    unused_bits = 64 - 8 * key_lengths
    keys = sliding_uint64(dictionary.data).byteswap() >> unused_bits << unused_bits
    return _rank_suffixes(keys | key_lengths, remaining, 7)


def sort_suffixes(texts: Texts, positions: np.ndarray, phrase_bytes: int) -> np.ndarray:
    """Sort positions lexicographically by their suffixes, each ending where its own text ends."""
    remaining = texts.remaining()
    is_phrase_start = is_trigger(rolling_hashes(texts.data), phrase_bytes) & (
        remaining >= TRIGGER_BYTES
    )
    is_phrase_start[texts.offsets[texts.offsets < len(is_phrase_start)]] = True
    starts = np.flatnonzero(is_phrase_start)
    lengths = np.minimum(
        np.diff(starts, append=len(is_phrase_start)) + TRIGGER_BYTES, remaining[starts]
    )
    phrases = Texts(
        texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )

    parse = phrases.to_arrow().dictionary_encode()
    dictionary = Texts.from_arrow(parse.dictionary)
    dict_offsets = dictionary.offsets[parse.indices.to_numpy()]
    dict_ranks = _rank_dictionary_suffixes(dictionary)

    remaining_phrases = np.searchsorted(starts, starts + remaining[starts]) - np.arange(
        len(starts)
    )
    parse_ranks = _rank_suffixes(dict_ranks[dict_offsets], remaining_phrases, 1)
    next_parse_ranks = (np.roll(parse_ranks, -1) + 1) * (remaining_phrases > 1)

    phrase_index = np.cumsum(is_phrase_start)[positions] - 1
    suffix_ranks = dict_ranks[
        dict_offsets[phrase_index] + positions - starts[phrase_index]
    ]
    return positions[
        np.argsort(
            suffix_ranks * (len(starts) + 1) + next_parse_ranks[phrase_index],
            kind="stable",
        )
    ]


def _pairwise_lcp(texts: Texts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix pair, eight bytes at a time."""
    windows = sliding_uint64(texts.data)
    remaining = texts.remaining()
    max_lengths = np.minimum(remaining[a], remaining[b])
    lengths = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while active.size:
        diff_bits = (
            windows[a[active] + lengths[active]] ^ windows[b[active] + lengths[active]]
        )
        lengths[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def compute_lcp_array(texts: Texts, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix with its predecessor, or 0 for the first.

    If a pair continues the match of the pair one byte earlier, its length is derived from that one.
    See Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
    """
    by_position = np.argsort(suffix_array[1:])
    a = suffix_array[1:][by_position]
    b = suffix_array[:-1][by_position]
    indices = np.arange(len(a))
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    irreducible = (
        mark_run_starts(a - indices)
        | mark_run_starts(b - indices)
        | (texts.data[a - 1] != texts.data[b - 1])
    )
    irreducible |= is_text_start[a] | is_text_start[b]
    match_ends = a[irreducible] + _pairwise_lcp(texts, a[irreducible], b[irreducible])
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[by_position + 1] = match_ends[np.cumsum(irreducible) - 1] - a
    return lcp
