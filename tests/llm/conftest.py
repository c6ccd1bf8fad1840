"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def documents(test_data) -> list[dict]:
    """Return the smallest sample corpus plus the edge-case documents."""
    return (
        pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
        + make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def corpus(documents, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))
