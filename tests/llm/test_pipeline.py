"""Each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import corpus_pipeline
from feedtide.llm.tables import read_table
from tests.support import assert_same_rows, read_input_rows, collect_rows


def run_pipeline_stages(spark, docs_df, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        yield collect_rows(docs_df)


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def assert_stage_outputs_consistent(input_rows, filtered, deduped, mixed, pieces):
    for before, after in (
        (input_rows, filtered),
        (filtered, deduped),
        (deduped, mixed),
    ):
        assert after and all(row in before for row in after)
    assert (
        len({row["text"] for row in deduped})
        == len(deduped)
        < len(filtered)
        < len(input_rows)
    )
    assert max(Counter(row["text"] for row in mixed).values()) == 2
    assert ids(piece for piece in pieces if piece["piece"] == 0) == ids(mixed)


def test_pipeline_removes_low_quality_and_duplicate_documents(
    spark, tiny_data, tmp_path
):
    docs_df = read_table(spark, tiny_data, "documents")
    filtered, *downstream_outputs = run_pipeline_stages(
        spark, docs_df, tiny_data, tmp_path
    )
    assert_stage_outputs_consistent(
        collect_rows(docs_df), filtered, *downstream_outputs
    )
    low_quality_labels = [
        label for label in read_input_rows(tiny_data, "labels") if not label["quality"]
    ]
    assert not ids(low_quality_labels) & ids(filtered)
    assert_same_rows(corpus_pipeline.run(spark, tiny_data), downstream_outputs[-1])


def test_edge_case_documents_preserve_columns_across_stages(
    spark, odd_documents, odd_corpus, tmp_path
):
    outputs = run_pipeline_stages(spark, odd_documents, odd_corpus, tmp_path)
    assert_stage_outputs_consistent(collect_rows(odd_documents), *outputs)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
