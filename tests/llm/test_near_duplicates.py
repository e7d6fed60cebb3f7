"""Signatures estimate weighted Jaccard similarity, and duplicate classes match brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedtide.llm.darts import extract_shingles, compute_signatures
from feedtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedtide.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    reference_connected_components,
    split_words,
)
from tests.support import read_input_rows, collect_rows, session_settings


def weighted_shingles(text):
    words = split_words(text)
    shingle_counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}
    )


def jaccard_similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def reference_classes(texts):
    shingles_by_id = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(texts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard_similarity(shingles_by_id[a], shingles_by_id[b]) >= 0.8
    ]
    return reference_connected_components(texts, edges)


def collect_class_ids(classes_df):
    rows = collect_rows(classes_df)
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in rows)
    return {row["doc_id"]: row["class_id"] for row in rows}


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_exact_similarities_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ONE",
        "echo " * 9,
        generate_text(29_000, 3),
        "one two",
    ]
    shingles = extract_shingles(pa.array(texts), 5)
    reference_weights = [*map(weighted_shingles, texts)]
    for index, weights in enumerate(reference_weights):
        expected = [jaccard_similarity(weights, other) for other in reference_weights]
        assert shingles.similarities(index, np.arange(len(texts))) == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "pair",
    [
        (generate_text(9, 1), generate_text(8, 1)),
        ("echo " * 200, "echo " * 12),
        (generate_text(3000, 2), generate_text(1500, 2)),
        (
            f"{generate_text(20, 3)} " * 7,
            f"{generate_text(20, 3)} " * 2 + generate_text(9, 4),
        ),
    ],
    ids=["short", "one shingle", "long", "repeated passage"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    first, second = compute_signatures(extract_shingles(pa.array(pair), 5), 8192)
    expected = jaccard_similarity(*map(weighted_shingles, pair))
    assert np.mean(first == second) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([generate_text(n % 40, n) for n in range(2500)])
    batch_signatures = compute_signatures(extract_shingles(texts, 5), 24)
    for index in (0, 1, 1023, 1024, 2499):
        assert (
            compute_signatures(extract_shingles(texts[index : index + 1], 5), 24)
            == batch_signatures[index]
        ).all()


def test_query_classes_match_brute_force(spark, tiny_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(tiny_data, "documents")
    }
    expected = reference_classes(texts)
    assert len(set(expected.values())) < len(set(texts.values()))
    assert collect_class_ids(near_duplicate_classes(spark, tiny_data)) == expected


def test_finds_all_duplicates_in_skewed_buckets_and_transitive_chains(
    spark, as_if_large
):
    rng = random.Random(5)
    original = generate_text(150, 1)
    variants = [apply_random_edits(original, rng.randrange(5), rng) for _ in range(150)]
    chain = itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(text, 3, rng),
        initial=generate_text(150, 2),
    )
    boilerplate = [
        f"{generate_text(60, 3)} {generate_text(20, 100 + n // 2)} {n}"
        for n in range(80)
    ]
    borderline_texts = [
        generate_text(n_words, seed)
        for seed in range(10, 30)
        for n_words in (83, 104, 129)
    ]
    texts = [*variants, *chain, *boilerplate, *borderline_texts]
    rng.shuffle(texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_class_ids(
            find_near_duplicates(
                create_documents_df(spark, texts), SimilarityConfig(block_size=6)
            )
        )
    assert actual == reference_classes(dict(enumerate(texts)))


def test_deduplication_keeps_one_unchanged_row_per_class_for_edge_cases(odd_documents):
    input_rows = collect_rows(odd_documents)
    deduped_rows = collect_rows(drop_near_duplicates(odd_documents))
    assert all(row in input_rows for row in deduped_rows)
    dropped_counts = Counter(row["doc_id"] for row in input_rows) - Counter(
        row["doc_id"] for row in deduped_rows
    )
    assert dropped_counts == {1: 1, 2: 1, None: 1, 50: 3}
    duplicates_df = odd_documents.where("doc_id = 50")
    assert (
        collect_rows(drop_near_duplicates(duplicates_df))
        == collect_rows(duplicates_df)[:1]
    )
