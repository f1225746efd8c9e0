import pytest

from changeflow.llm.queries import PIECE_MODEL
from changeflow.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import read_table_rows


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_docs(data_dir) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")
