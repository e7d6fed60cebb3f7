"""Source mixing samples documents without bias and meets each target to within one document."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from feedtide.llm.mixing import apply_mix, plan_mix
from feedtide.llm.queries import source_mix
from feedtide.schemas import DOUBLE, STRING, make_schema
from tests.llm.corpus import DOCUMENT_SCHEMA, table, split_words
from tests.support import assert_same_rows, read_input_rows, collect_rows


def reference_targets(docs, weight_cycle, volume, max_copies):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (volume * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if weight * scale > max_copies * sizes[s]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def assert_plan_meets_targets(plan, targets):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    assert by_source.keys() == targets.keys()
    for source, rows in by_source.items():
        source_size = sum(row["size"] for row in rows)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row["size"] for row in rows)
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                source_size,
                pytest.approx(targets[source]),
            )
            assert abs(row["copies"] - targets[source] / max(source_size, 1)) < 1


def test_query_meets_iteratively_redistributed_targets(spark, sample_data):
    docs = read_input_rows(sample_data, "documents")
    plan = collect_rows(source_mix(spark, sample_data))
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(sizes.items())
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"] for row in plan
    )
    assert_plan_meets_targets(plan, reference_targets(docs, (5, 2, 1), 1.5, 2))


def test_mix_preserves_edge_case_rows_and_is_order_independent(
    odd_documents, as_if_large
):
    settings = {"weights": (1, 3), "volume": 0.7, "max_copies": 3, "fan_in": 4}
    docs = collect_rows(odd_documents)
    plan_df = plan_mix(odd_documents, **settings)
    plan_rows = collect_rows(plan_df)
    assert len(plan_rows) == len(docs)
    assert_plan_meets_targets(plan_rows, reference_targets(docs, (1, 3), 0.7, 3))
    assert_same_rows(plan_mix(odd_documents.repartition(3), **settings), plan_rows)

    mixed_rows = collect_rows(apply_mix(odd_documents, plan_df))
    assert all(row in docs for row in mixed_rows)
    expected_counts = Counter(
        row["doc_id"] for row in plan_rows for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == expected_counts


def test_sampling_is_unbiased_for_long_short_and_duplicate_documents(spark):
    n_words = lit([1, 5, 40])[col("id") % 3]
    docs_df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"),
        repeat(lit("word "), n_words).alias("text"),
        lit("only").alias("source"),
    )
    plan = collect_rows(plan_mix(docs_df, (1,), volume=1.3, fan_in=16))
    assert_plan_meets_targets(plan, {"only": 1.3 * 460_000})
    for size in (1, 5, 40):
        copies = [row["copies"] for row in plan if row["size"] == size]
        assert sum(copies) / 10_000 == pytest.approx(1.3, abs=0.02)


def test_sources_missing_from_weights_table_are_excluded(spark):
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "word", None, ["a", "b", None][n % 3]) for n in range(30)],
    )
    weights_df = table(
        spark,
        make_schema(source=STRING, weight=DOUBLE),
        [("a", 1), (None, 9), ("gone", 5)],
    )
    plan = collect_rows(plan_mix(docs_df, weights_df, volume=1, max_copies=2))
    assert_plan_meets_targets(plan, {"a": 10, "b": 0, None: 20})
