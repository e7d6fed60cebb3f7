"""The index has high recall and no false positives compared with a brute-force pairwise search."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, DoubleType

from feedtide.llm.binary_codes import Quantiser, learn_rotation
from feedtide.llm.similar_vectors import link_similar_vectors
from feedtide.schemas import INT, LONG, make_schema
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

DOUBLE_VECTOR_SCHEMA = make_schema(
    vec_id=LONG, embedding=ArrayType(DoubleType()), label=INT
)


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def get_results_and_ground_truth(spark, vectors, labels, **settings):
    vectors_df = table(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )
    result_df = link_similar_vectors(
        with_conflicting_columns(vectors_df), 0.93, **settings
    )
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    return collect_rows(result_df.orderBy("vec_id")), adjacency


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    true_rotation = np.linalg.qr(rng.standard_normal((4, 4))).Q
    sample = (
        rng.choice([-1, 1], (500, 4)) + rng.normal(0, 0.1, (500, 4))
    ) @ true_rotation
    rotation = learn_rotation(sample, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(4))
    assert (
        np.abs(np.abs(sample @ rotation) - 1).mean()
        < 0.5 * np.abs(np.abs(sample) - 1).mean()
    )


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    rng = np.random.default_rng(1)
    sample = normalise_vectors(
        rng.standard_normal((2000, 24)) * np.linspace(0.1, 2, 24) + 1
    )
    bits = np.unpackbits(
        Quantiser.fit(sample, rng).codes(sample).view(np.uint8), axis=1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1


def test_hamming_distance_is_small_when_sample_has_only_near_duplicates():
    rng = np.random.default_rng(4)
    near_duplicates = rotate_vectors(normalise_vectors(np.ones((500, 32))), 0.9999, rng)
    codes = Quantiser.fit(near_duplicates, rng).codes(near_duplicates)
    assert np.bitwise_count(codes ^ codes[0]).sum(axis=1).max() < 32


@pytest.mark.parametrize(("dimensions", "lean"), [(64, 0), (300, 1.5)])
def test_recall_just_above_similarity_threshold(spark, dimensions, lean):
    rng = np.random.default_rng(2)
    anchors = normalise_vectors(rng.standard_normal((600, dimensions)) + lean)
    vectors = np.vstack(
        [
            anchors,
            rotate_vectors(anchors, 0.9301, rng),
            rotate_vectors(anchors, 0.9299, rng),
        ]
    )
    results, adjacency = get_results_and_ground_truth(
        spark, vectors, np.zeros(1800, int), sample_size=500
    )
    n_links = np.array([row["n_links"] for row in results])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.95 * adjacency.sum() >= 0.95 * 1200


def test_clusters_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(3)
    base_vectors = normalise_vectors(rng.standard_normal((200, 32)))
    cluster = rotate_vectors(base_vectors[[0] * 120], 0.995, rng)
    chain = normalise_vectors(np.linspace(base_vectors[1], base_vectors[2], 7))
    vectors = np.vstack([base_vectors, cluster, cluster[[0] * 40], chain])
    labels = np.append(np.arange(360) % 2, [5] * 7)
    results, adjacency = get_results_and_ground_truth(
        spark, vectors, labels, block_size=16
    )
    assert [row["n_links"] for row in results] == adjacency.sum(axis=1).tolist()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row["vec_id"]: row["component_id"] for row in results} == components
    assert {row["vec_id"] for row in results if row["kept"]} == set(components.values())
