"""Fixtures for the public tokenizer files, edge-case documents and sample documents."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from macropanel.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a function that encodes a full text to reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark):
    """Return documents with null, empty and very long texts; null, duplicate and extreme IDs; and clashing columns."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
