"""Fixtures for the sample, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpus import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
