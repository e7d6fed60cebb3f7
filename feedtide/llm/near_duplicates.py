"""Near-duplicate detection with DartMinHash LSH banding and exact candidate verification.

Exact duplicates are collapsed first. Texts that share a signature band are compared within tasks,
and each task emits only the edges needed to connect them. In an oversized bucket, texts are first
compared within their block and against a hub text, which connects a near-duplicate cluster in
linear time. Only texts left outside the bucket's largest component are then compared across blocks.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from feedtide.llm.arrays import binary_to_matrix
from feedtide.llm.buckets import (
    TwoStageComparison,
    assign_block,
    assign_tiles,
    find_bucket_collisions,
    with_connected_components,
)
from feedtide.llm.darts import extract_shingles, compute_signatures
from feedtide.llm.expressions import hash128, coalesce_empty
from feedtide.llm.rows import document_key, replicate_documents
from feedtide.llm.tasks import Columns, map_column
from feedtide.operators.skew import SkewAwareLookup
from feedtide.schemas import BINARY, LONG, make_schema
from feedtide.workspace import checkpoint_reliably

_BYTES_PER_BATCH = 2**19
# Prune a pair only if its signature agreement is this many standard deviations below the threshold.
_CANDIDATE_MARGIN_SIGMAS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their ASCII-lowercased shingles of
    ``shingle_words`` words is at least ``threshold``. With the default bands, the false negative
    rate is 1 in 14,000 at similarity 0.8 and 1 in 3 million at 0.85. Pairs below the threshold
    never match. A task compares at most two blocks of about ``block_size`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_length: int = 6
    block_size: int = 128


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``class_id``, the min ``doc_id`` of its connected component.

    ``kept`` flags the document with the smallest id in each cluster. Rows with the same ``doc_id``
    and ``text`` are treated as one document: they share a ``key`` and are counted in ``n_rows``.

    Null, empty and blank texts form one cluster. A null id is kept only if its cluster has no
    other id. Texts are never truncated. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        document_key().alias("key"),
        hash128(coalesce_empty("text")).alias("content"),
        coalesce_empty("text").alias("text"),
    )
    signature_fn = functools.partial(_compute_signature_batch, likeness)
    signatures = checkpoint_reliably(
        map_column(
            texts, "text", signature_fn, make_schema(signature=BINARY), _BYTES_PER_BATCH
        )
    )
    precedence = struct(col("doc_id").isNull(), "doc_id", "key")
    distinct_contents = signatures.groupBy("content").agg(
        first("signature").alias("signature"), F.min(precedence).alias("leader")
    )
    nodes = checkpoint_reliably(
        distinct_contents.withColumn("node", monotonically_increasing_id())
    )

    edges = _find_duplicate_edges(nodes, texts.select("content", "text"), likeness)
    components = with_connected_components(nodes.drop("signature"), edges)
    representatives = components.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    clusters = components.drop("leader").join(
        checkpoint_reliably(representatives), "component"
    )
    doc_counts = signatures.groupBy("doc_id", "key", "content").agg(
        count("*").alias("n_rows")
    )
    return doc_counts.join(clusters, "content").select(
        "doc_id",
        col("leader.doc_id").alias("class_id"),
        (col("leader.key") == col("key")).alias("kept"),
        "n_rows",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per ``find_near_duplicates`` cluster."""
    plan = find_near_duplicates(docs, likeness).withColumn(
        "copies", col("kept").cast("int")
    )
    return replicate_documents(docs, document_key(), plan)


def _compute_signature_batch(likeness: SimilarityConfig, texts: pa.Array) -> Columns:
    shingles = extract_shingles(texts, likeness.shingle_words)
    signatures = compute_signatures(shingles, likeness.n_bands * likeness.band_length)
    return [pa.array([signature.tobytes() for signature in signatures])]


def _band_keys(likeness: SimilarityConfig) -> Column:
    width = likeness.band_length
    bands = [
        substring("signature", band_idx * width + 1, width)
        for band_idx in range(likeness.n_bands)
    ]
    return array(
        *[xxhash64(lit(band_idx), band) for band_idx, band in enumerate(bands)]
    )


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect every near-duplicate pair that shares an LSH band."""

    def compare_tiles(tile_assignments: DataFrame, components: DataFrame) -> DataFrame:
        return TwoStageComparison(
            components.select("node", "signature", "component"),
            functools.partial(_is_candidate, likeness),
            functools.partial(_fetch_node_texts, nodes, texts),
            functools.partial(_find_spanning_edges, likeness),
            make_schema(src=LONG, dst=LONG),
        ).run(tile_assignments)

    members = find_bucket_collisions(nodes, _band_keys(likeness))
    oversized = members.where(col("size") > likeness.block_size)
    singletons = nodes.withColumn("component", col("node"))
    edges = compare_tiles(
        _build_intra_block_tiles(members, oversized, likeness.block_size), singletons
    )
    if oversized.isEmpty():
        return edges
    components = with_connected_components(
        nodes.join(oversized, "node", "left_semi"), edges
    )
    member_components = oversized.join(components.select("node", "component"), "node")
    return edges.unionByName(
        compare_tiles(
            _build_cross_block_tiles(member_components, likeness.block_size), components
        )
    )


def _build_intra_block_tiles(
    members: DataFrame, oversized: DataFrame, block_size: int
) -> DataFrame:
    """Build one tile per block, replicating each oversized bucket's hub to all of its blocks.

    The hub is the member whose oversized buckets have the largest total size.
    """
    node_stats = oversized.groupBy("node").agg(
        F.sum("size").alias("company"), collect_list("bucket").alias("buckets")
    )
    by_bucket = node_stats.withColumn("bucket", explode("buckets")).groupBy("bucket")
    hubs = by_bucket.agg(max_by("node", struct("company", "node")).alias("hub"))
    n_blocks = ceil(col("size") / block_size)
    hub_blocks = when(col("node") == col("hub"), sequence(lit(0), n_blocks - 1))
    blocks = explode(hub_blocks.otherwise(array(assign_block(n_blocks))))
    block_assignments = (
        SkewAwareLookup(hubs, "bucket")
        .join_to(members, "left")
        .withColumn("block", blocks)
    )
    return assign_tiles(block_assignments, col("block"), array("block"))


def _build_cross_block_tiles(oversized: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each text outside its bucket's largest component with all other members."""
    oversized = checkpoint_reliably(oversized)
    component_sizes = oversized.groupBy("bucket", "component").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    largest_size = col("largest.count")
    in_largest = col("component") == col("largest.component")
    n_other_blocks = ceil((col("size") - largest_size) / block_size)
    n_largest_blocks = ceil(largest_size / block_size)
    multi_component = (
        SkewAwareLookup(largest, "bucket").join_to(oversized).where(n_other_blocks > 0)
    )
    block = when(in_largest, n_other_blocks + assign_block(n_largest_blocks)).otherwise(
        assign_block(n_other_blocks)
    )
    n_paired_blocks = when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + n_largest_blocks
    )
    return assign_tiles(multi_component, block, sequence(lit(0), n_paired_blocks - 1))


def _fetch_node_texts(
    nodes: DataFrame, texts: DataFrame, wanted: DataFrame
) -> DataFrame:
    content_lookup = SkewAwareLookup(
        nodes.select("node", "content").join(wanted, "node"), "content"
    )
    return (
        content_lookup.join_to(texts).groupBy("node").agg(first("text").alias("text"))
    )


def _is_candidate(
    likeness: SimilarityConfig,
    tiles: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs that have similar signatures and are not yet connected.

    A pair is selected only in its first matching band.
    """
    threshold = likeness.threshold
    signature_length = likeness.n_bands * likeness.band_length
    signatures = binary_to_matrix(tiles["signature"], np.uint8)
    component = tiles["component"].to_numpy()
    table = tiles["table"].to_numpy()
    matches = signatures[left] == signatures[right]
    min_matches = signature_length * threshold - _CANDIDATE_MARGIN_SIGMAS * math.sqrt(
        signature_length * threshold * (1 - threshold)
    )
    candidate_mask = (matches.sum(axis=1, dtype=np.uint16) >= min_matches) & (
        component[left] != component[right]
    )
    band_matches = (
        matches[candidate_mask]
        .reshape(-1, likeness.n_bands, likeness.band_length)
        .all(axis=2)
    )
    return np.flatnonzero(candidate_mask)[
        band_matches.argmax(axis=1) == table[left[candidate_mask]]
    ]


def _find_spanning_edges(
    likeness: SimilarityConfig,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> pa.RecordBatch:
    """Verify candidates on their full texts and return spanning edges, skipping connected pairs."""
    shingles = extract_shingles(tile["text"], likeness.shingle_words)
    root = np.arange(len(tile))
    left_indices, group_starts = np.unique(left, return_index=True)
    for left_idx, candidates in zip(left_indices, np.split(right, group_starts[1:])):
        if len(candidates := candidates[root[candidates] != root[left_idx]]):
            duplicates = candidates[
                shingles.similarities(left_idx, candidates) >= likeness.threshold
            ]
            root[np.isin(root, root[duplicates])] = root[left_idx]
    node_ids = tile["node"].to_numpy()
    is_non_root = node_ids[root] != node_ids
    return pa.record_batch(
        [node_ids[is_non_root], node_ids[root][is_non_root]], ["src", "dst"]
    )
