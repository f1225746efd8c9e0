"""Helpers for tokenizer files, which are read on the driver and shipped to the executors."""

import os
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeflow.llm.corpus import text_or_empty

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

MAX_FILE_BYTES = 64 * 1024**2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_model(path: str) -> bytes:
    """Read a tokenizer file, raising if it is too large to ship to every executor."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its id, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = range(processor.get_piece_size())
    return {
        processor.id_to_piece(i): i
        for i in ids
        if not any(check(i) for check in special_checks)
    }


def valid_utf8_text() -> Column:
    """Return the full text, with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())
