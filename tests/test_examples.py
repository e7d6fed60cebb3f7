"""Samples and train/test splits have the expected size and are independent of partitioning."""

import math
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedtide.ml import examples
from feedtide.ml.tfidf import HASH_BUCKETS
from feedtide.plans import shared_sql, texts
from feedtide.plans.training_inputs import read_examples
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def to_multiset(rows):
    return Counter((row["ids"], row["label"], row["text"]) for row in rows)


def murmur3(data, seed=42):
    """Compute the 32-bit x86 variant of MurmurHash3."""

    def multiply32(value, factor):
        return value * factor % 2**32

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        (word,) = struct.unpack("<I", block.ljust(4, b"\0"))
        state ^= multiply32(rotate_left(multiply32(word, 0xCC9E2D51), 15), 0x1B873593)
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = multiply32(state ^ state >> shift, factor)
    return state


def test_samples_ten_percent_per_label_despite_duplicates(spark, any_data, any_size):
    all_rows = collect_rows(read_examples(spark, any_data))
    sampled_rows = collect_rows(texts.training_sample(spark, any_data))
    assert to_multiset(sampled_rows) <= to_multiset(all_rows)
    for label, n in Counter(row["label"] for row in all_rows).items():
        n_sampled = sum(row["label"] == label for row in sampled_rows)
        assert abs(n_sampled - 0.1 * n) <= 1.5 * math.sqrt(n) + 2


def test_random_draw_is_unique_per_row_and_independent_of_partitioning(
    spark, odd_data, request
):
    examples_df = read_examples(spark, odd_data)
    rows_with_draw = collect_rows(examples.with_random_draw(examples_df))
    assert to_multiset(rows_with_draw) == to_multiset(collect_rows(examples_df))
    assert len({row["draw"] for row in rows_with_draw}) == len(rows_with_draw)
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        examples.with_random_draw(examples_df.repartition(5)), rows_with_draw
    )


def test_sample_keeps_all_rows_at_fraction_one_and_rejects_zero(spark, odd_data):
    examples_df = read_examples(spark, odd_data)
    assert examples.sample(examples_df, 1).count() == examples_df.count()
    with pytest.raises(ValueError, match="fraction"):
        examples.sample(examples_df, 0)


def test_split_holds_out_twenty_percent_of_ids_without_leakage(spark, any_data):
    rows = collect_rows(texts.train_test_split(spark, any_data))
    assert to_multiset(rows) == to_multiset(
        collect_rows(read_examples(spark, any_data))
    )
    for labels in ({0.0}, {1.0}, {0.0, 1.0}):
        train_ids, test_ids = (
            {
                row["ids"]
                for row in rows
                if row["split"] == split and row["label"] in labels
            }
            - {None}
            for split in ("train", "test")
        )
        n = len(train_ids | test_ids)
        assert not train_ids & test_ids
        assert abs(len(test_ids) - 0.2 * n) <= 2 * math.sqrt(n) + 1


def test_split_assignment_is_stable_when_other_rows_are_removed(spark, odd_data):
    examples_df = read_examples(spark, odd_data)
    is_positive = col("label") == 1
    subset_df = examples.split_by_id(examples_df.where(is_positive).repartition(3))
    assert_same_rows(
        subset_df,
        [
            row
            for row in collect_rows(examples.split_by_id(examples_df))
            if row["label"]
        ],
    )


def test_term_buckets_match_standard_murmur3(spark, any_data):
    terms_sql = f"WITH {shared_sql.EXAMPLES_CTE} SELECT ids, {shared_sql.extract_terms('text')} terms FROM examples"
    expected = []
    for example in fetch_sql_rows(any_data, terms_sql):
        counts = Counter(
            murmur3(term.encode()) % HASH_BUCKETS for term in example["terms"]
        )
        buckets = sorted(counts)
        expected.append(
            {
                "ids": example["ids"],
                "buckets": buckets,
                "counts": [counts[b] for b in buckets],
            }
        )
    assert_same_rows(texts.hashed_term_counts(spark, any_data), expected)
