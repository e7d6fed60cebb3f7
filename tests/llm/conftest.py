"""Shared fixtures for the corpus operator tests."""

import pytest

from feedtide.llm.subwords import SubwordTokenizer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TABLES,
    table,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture
def odd_documents(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and ids, conflicting columns."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def subwords(spark):
    return SubwordTokenizer(spark)
