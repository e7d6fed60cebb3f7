"""Compare every query that has an SQL equivalent with DuckDB's result for that SQL."""

import pytest

from feedtide.functions.text import stop_words
from feedtide.plans.catalogue import get_all_queries, get_equivalent_sql
from feedtide.plans.shared_sql import STOP_WORDS
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if get_equivalent_sql(query)
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES.values(), ids=list(QUERIES)
)


def check(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), data_dir, get_equivalent_sql(query))


@parametrize_queries
def test_matches_sql_on_sample_data(spark, query, sample_data):
    check(spark, query, sample_data)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_code_paths(
    spark, query, odd_data, as_if_large
):
    check(spark, query, odd_data)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, query, empty_data):
    check(spark, query, empty_data)


def test_sql_stop_words_match_stop_words_without_apostrophes(spark):
    assert len(stop_words()) == 181
    assert set(STOP_WORDS) == {word for word in stop_words() if "'" not in word}
