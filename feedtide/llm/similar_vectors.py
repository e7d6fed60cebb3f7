"""Near-duplicate detection for embeddings: learned binary codes, Hamming LSH, exact cosine check.

Identical vectors are deduplicated first. Only the 32-byte codes are replicated to every LSH table;
a full vector is shuffled only to the tiles where its code has a candidate pair. Tasks return
neighbour counts and spanning edges instead of all matching pairs.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from feedtide.llm.arrays import to_list_array
from feedtide.llm.binary_codes import (
    HammingTables,
    Quantiser,
    sample_bit_flips,
    to_unit_vectors,
)
from feedtide.llm.buckets import (
    TwoStageComparison,
    assign_block,
    assign_tiles,
    find_bucket_collisions,
    with_connected_components,
)
from feedtide.llm.expressions import in_hash_sample, collection_literal, hash128
from feedtide.ml.examples import SEED
from feedtide.operators.components import find_component_roots
from feedtide.schemas import LONG, make_schema
from feedtide.workspace import checkpoint_reliably


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    recall: float = 0.98,
    sample_size: int = 5000,
    block_size: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns each ``vec_id`` with ``n_links`` (number of direct neighbours), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether the two ids are equal).

    The quantiser and LSH tables are fitted on about ``sample_size`` vectors to achieve ``recall``
    for pairs at the threshold; recall is higher for more similar pairs. Every vector is indexed,
    and no pair below the threshold is linked. A task compares at most two blocks of about
    ``block_size`` vectors at a time.

    A vector is never linked if its label is null, or if it is null, all zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as
    one vector. A null id is linked normally but is never the minimum. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    embedding = col("embedding")
    group = xxhash64("label", size("embedding")).alias("group")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    content_hash = when(is_valid, hash128("label", embedding)).alias("content")
    hashed = vectors.select("vec_id", content_hash, group, embedding)

    members = checkpoint_reliably(hashed.select("vec_id", "content").distinct())
    duplicate_counts = members.groupBy("content").agg(
        count("*").alias("copies"), F.min("vec_id").alias("id")
    )
    deduplicated = (
        hashed.where(col("content").isNotNull())
        .drop("vec_id")
        .dropDuplicates(["content"])
    )
    nodes = checkpoint_reliably(
        deduplicated.join(duplicate_counts, "content").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    edges = _find_similarity_edges(
        nodes, threshold, recall, sample_size, block_size, np.random.default_rng(seed)
    )
    spanning_edges = edges.where(col("src") != col("dst"))
    components = with_connected_components(
        nodes.select("node", "content", "copies", "id"), spanning_edges
    )
    min_ids = checkpoint_reliably(
        components.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    node_stats = components.join(degrees, "node", "left").join(min_ids, "component")

    component_id = coalesce("smallest", "vec_id")
    return members.join(node_stats, "content", "left").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_similarity_edges(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    block_size: int,
    rng: np.random.Generator,
) -> DataFrame:
    """Return each linked node ``src`` with its link count and component root ``dst``, per tile."""
    n_nodes = nodes.count()
    sampled_nodes = nodes.where(in_hash_sample(sample_size, n_nodes, "content")).limit(
        2 * sample_size
    )
    embeddings = (
        sampled_nodes.select("content.high", "embedding")
        .toArrow()
        .sort_by("high")["embedding"]
    )
    sample = (
        to_unit_vectors(embeddings.combine_chunks())
        if len(embeddings)
        else np.ones((1, 1))
    )
    # The rotation overstates bit stability on its training data, so estimate recall on a holdout.
    quantiser = Quantiser.fit(sample[: math.ceil(len(sample) / 2)], rng)
    bit_flips = sample_bit_flips(threshold, sample[len(sample) // 2 :], quantiser, rng)
    # More tables allow wider keys, which keeps buckets small as the corpus grows.
    n_tables = max(32, math.ceil(4 * n_nodes**0.19))
    tables = HammingTables.fit(bit_flips, n_tables, recall, rng)

    @arrow_udf("array<long>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes = quantiser.codes(to_unit_vectors(vectors, len(quantiser.centre))).view(
            np.int64
        )
        return to_list_array(codes.ravel(), np.full(*codes.shape))

    encoded = checkpoint_reliably(
        nodes.select("node", "group", encode_vectors("embedding").alias("code"))
    )
    n_blocks = ceil(col("size") / block_size)
    collisions = find_bucket_collisions(encoded, _lsh_bucket_keys(tables))
    return TwoStageComparison(
        encoded.drop("group"),
        functools.partial(_is_candidate, tables),
        lambda _: nodes.select("node", "embedding", "copies"),
        functools.partial(_count_verified_edges, threshold),
        make_schema(src=LONG, dst=LONG, n_links=LONG),
    ).run(
        assign_tiles(collisions, assign_block(n_blocks), sequence(lit(0), n_blocks - 1))
    )


def _lsh_bucket_keys(tables: HammingTables) -> Column:
    def bucket_key(mask: Column, table_index: Column) -> Column:
        masked_bits = zip_with(
            "code", mask, lambda word, mask_word: word.bitwiseAND(mask_word)
        )
        return xxhash64(table_index, "group", masked_bits)

    return transform(
        collection_literal(tables.masks.view(np.int64).tolist(), "array<array<long>>"),
        bucket_key,
    )


def _is_candidate(
    tables: HammingTables, tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return indices of pairs within the Hamming radius, each only in its first colliding table."""
    codes = tiles["code"].flatten().to_numpy().view(np.uint64).reshape(len(tiles), -1)
    bit_flips = codes.take(left, axis=0) ^ codes.take(right, axis=0)
    return np.flatnonzero(
        tables.first_shared(bit_flips) == tiles["table"].to_numpy()[left]
    )


def _count_verified_edges(
    threshold: float, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    unit_vectors = to_unit_vectors(tile["embedding"])
    edges = np.stack([left, right])[
        :, (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    ]
    node_ids = tile["node"].to_numpy()
    n_copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, edges.ravel(), n_copies[edges[::-1].ravel()])
    root_ids = node_ids[find_component_roots(len(tile), edges)]
    return pa.record_batch(
        [node_ids, root_ids, n_links], ["src", "dst", "n_links"]
    ).filter(n_links > 0)
