"""The Spark and NumPy implementations must agree on word boundaries. The texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changeflow.llm.batches import Texts
from changeflow.llm.corpus import split_words
from tests.llm.support import documents, words

# Includes all ASCII whitespace, plus characters that are whitespace only under other definitions.
ALPHABET = " \t\n\x0b\x0c\r\x00\x08\x0e\x1c\x85\xa0 aé😀"
TEXTS = [
    "".join(random.Random(seed).choices(ALPHABET, k=seed % 12)) for seed in range(600)
]


def test_words_split_only_on_ascii_whitespace(spark):
    docs_df = documents(spark, list(enumerate(TEXTS)))
    for text, actual in docs_df.select("text", split_words(F.col("text"))).collect():
        assert actual == words(text)


def test_word_positions_do_not_cross_text_boundaries():
    texts = Texts.from_arrow(pa.array(TEXTS))
    for row_index, text_bytes in enumerate(map(str.encode, TEXTS)):
        expected = [
            *(match.start() for match in re.finditer(rb"\S+", text_bytes)),
            len(text_bytes),
        ]
        positions = texts.word_positions(
            np.full(len(expected), row_index), np.arange(len(expected))
        )
        assert (positions - texts.offsets[row_index]).tolist() == expected
