"""Count the tokens that a unigram tokenizer would produce, without materialising them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recurrence
then tracks only the best score and the token count at each position.
"""

import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from changeflow.llm.batches import apply_in_chunks
from changeflow.llm.vocabulary import (
    SPACE_MARK,
    read_model,
    get_text_piece_ids,
    valid_utf8_text,
)

# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Limits on each task's token count cache: the number of entries and the length of a cached word.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class _TokenCountCache(dict):
    """Maps a normalised word to its token count, computing it on a cache miss."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def _matches(self, word: str):
        """Return `(end_index, (length, score, n_tokens))` pairs, by end index and longest first.

        Without byte fallback, an unknown character is reported as 0 tokens, because consecutive
        unknown characters are merged into a single token.
        """
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_matches = (
            (i, (1, self._unknown_score, len(character.encode()) * self._byte_fallback))
            for i, character in enumerate(word)
            if character not in self._characters
        )
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    def __missing__(self, word: str) -> int:
        # The last element (index -1) is the base case for the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_piece_tokens = [1] * len(best_scores)
        for end, (length, score, n_tokens) in self._matches(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], last_piece_tokens[end] = score, n_tokens
                counts[end] = counts[end - length] + (
                    n_tokens or last_piece_tokens[end - 1]
                )
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = counts[-2]
        return counts[-2]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the length of the best-scoring segmentation under a SentencePiece vocabulary.

    The model supplies the normalisation, pieces and scores, and is treated as a unigram model
    regardless of its type. Segmentation follows the `tokenizers` library's Unigram: scores are
    summed in double precision, and ties at a position go to the path with the longest last piece.
    An unknown character counts as one token per UTF-8 byte if the model has byte pieces. Otherwise
    consecutive unknown characters count as one token. SentencePiece breaks ties the same way but
    sums in single precision, so it can miss the best path when scores have a very large magnitude,
    as the whitespace pieces of a BPE model do.

    Each row is counted independently and in full, without a shuffle, so duplicate rows are each
    counted. A null or empty text has 0 tokens. An existing `n_tokens` column is replaced, and empty
    input returns no rows.
    """
    model = read_model(model_path)
    processor = SentencePieceProcessor(model_proto=model)
    scores = {
        piece: processor.get_score(piece_id)
        for piece, piece_id in get_text_piece_ids(processor).items()
    }
    byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    # If no piece spans a word and the space after it, every segmentation has a boundary there.
    can_split_words = SPACE_MARK in scores and not any(
        SPACE_MARK in p.lstrip(SPACE_MARK) for p in scores
    )
    word_pattern = re.compile(
        f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+" if can_split_words else "(?s).+"
    )

    def make_counter():
        normalize = SentencePieceProcessor(model_proto=model).normalize
        count_word_tokens = _TokenCountCache(scores, byte_fallback).__getitem__

        def count_batch(texts: pa.Array) -> pa.Array:
            words_per_text = (
                word_pattern.findall(normalize(text.decode()))
                for text in texts.to_pylist()
            )
            return pa.array(
                [sum(map(count_word_tokens, words)) for words in words_per_text],
                pa.int64(),
            )

        return count_batch

    return docs.withColumn(
        "n_tokens",
        apply_in_chunks(make_counter, "long", valid_utf8_text().cast("binary")),
    )
