"""Corpus queries match their reference SQL, if any, and native queries use no Python UDFs."""

import re

import pytest

from feedtide.llm import queries
from tests.llm.corpus import assert_columns_match_sql

REFERENCE_SQL_BY_QUERY = {
    queries.license_report: queries.BASE_PHRASE_PLACES_SQL,
    queries.embedding_classes: queries.EMBEDDING_CLASSES_SQL,
    queries.quality_report: queries.QUALITY_MEASURES_SQL,
    queries.url_verdicts: queries.SITE_RULE_MATCHES_SQL,
}
NATIVE_QUERIES = [
    queries.license_report,
    queries.quality_report,
    queries.shard_layout,
    queries.url_verdicts,
]
OTHER_QUERIES = [
    queries.packed_pieces,
    queries.near_duplicate_classes,
    queries.embedding_classes,
    queries.source_mix,
    queries.language_model_scores,
]


def parametrize_queries(query_functions):
    return pytest.mark.parametrize(
        "query", query_functions, ids=lambda query: query.__name__
    )


@parametrize_queries(REFERENCE_SQL_BY_QUERY)
@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_columns_match_sql(
        query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query]
    )


@parametrize_queries([*NATIVE_QUERIES, *OTHER_QUERIES])
def test_empty_tables_return_no_rows(spark, query, empty_corpus):
    assert query(spark, empty_corpus).collect() == []


@parametrize_queries(NATIVE_QUERIES)
def test_native_query_uses_no_python_udfs(spark, query, tiny_data, capsys):
    query(spark, tiny_data).explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
