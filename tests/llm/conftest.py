"""Fixtures providing directories of sample, edge-case and empty corpus tables."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus_tables
from tests.support import scale_dir


@pytest.fixture(scope="session")
def sample_corpus_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus_dir(spark, tmp_path_factory):
    documents = make_edge_case_documents()
    label_values = [0, 1, 1, None]
    labels = [
        (row[0], label_values[i % 4], label_values[i % 3])
        for i, row in enumerate(documents[::2])
    ]
    urls = [
        "https://example.org/ü",
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
    ]
    pages = [(doc_id, urls[doc_id % 4], text) for doc_id, text, *_ in documents]
    tables = {"documents": documents, "labels": labels, "pages": pages}
    return write_corpus_tables(tmp_path_factory.mktemp("awkward corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_corpus_dir")
