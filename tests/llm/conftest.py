"""Fixtures that provide small corpus tables for the text operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write an edge-case corpus with nulls, duplicate texts and rows, and empty to very long texts."""
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=corpus.edge_case_documents(),
        benchmark=corpus.benchmark_items(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Write a corpus in which every table is empty."""
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["chain_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
