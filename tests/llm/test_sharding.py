"""Shards have balanced row counts and source distributions, regardless of input order."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from feedtide.llm.queries import shard_layout
from feedtide.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, read_input_rows, collect_rows


def collect_contiguous_shards(rows, n_shards):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    sizes = [len(shards[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    return list(shards.values())


def test_query_stratifies_shards_by_source(spark, sample_data):
    docs = read_input_rows(sample_data, "documents")
    rows = collect_rows(shard_layout(spark, sample_data))
    contents = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in contents.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    total_counts = Counter(doc["source"] for doc in docs)
    for shard in collect_contiguous_shards(rows, 8):
        source_counts = Counter(row["source"] for row in shard)
        assert all(
            abs(source_counts[source] - count / 8) < 2
            for source, count in total_counts.items()
        )


def test_skewed_sources_are_evenly_distributed(spark, as_if_large):
    id_col = col("id")
    source = when(id_col < 3000, "hot").when(id_col < 5000, id_col.cast("string"))
    docs_df = spark.range(6000).select(id_col.alias("doc_id"), source.alias("source"))
    first, second = (collect_rows(assign_shards(docs_df, 6, seed)) for seed in (1, 2))
    for shard in collect_contiguous_shards(first, 6):
        source_counts = Counter(row["source"] for row in shard)
        assert (source_counts["hot"], source_counts[None]) == pytest.approx(
            (500, 167), rel=0.06
        )
    assignments = [
        {(row["doc_id"], row["shard"]) for row in rows} for rows in (first, second)
    ]
    assert len(assignments[0] & assignments[1]) < 1200


def test_slot_assignment_covers_edge_case_rows_and_is_order_independent(
    odd_documents, any_size
):
    assigned_df = assign_shards(odd_documents, 4)
    collect_contiguous_shards(collect_rows(assigned_df), 4)
    assert_same_rows(assigned_df.drop("shard", "slot"), collect_rows(odd_documents))
    assert_same_rows(
        assign_shards(odd_documents.repartition(3), 4), collect_rows(assigned_df)
    )


def test_fewer_rows_than_shards(spark):
    collect_contiguous_shards(
        collect_rows(assign_shards(create_documents_df(spark, "abc"), 8)), 8
    )
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, "abc"), 0)


def test_written_shards_are_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(create_documents_df(spark, ["text"] * 90), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(30))
