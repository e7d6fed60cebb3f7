"""Pairwise comparison within hash buckets, without materialising a table of pairs.

Buckets of any size are split into blocks. A tile compares members either within one block or
across two blocks. Tiles are bounded in size and distributed across all tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedtide.llm.arrays import segment_ids, iter_chunk_slices, concat_ranges
from feedtide.llm.tasks import map_groups
from feedtide.operators.components import connected_components
from feedtide.operators.skew import SkewAwareLookup
from feedtide.workspace import checkpoint_reliably

# A member is on both sides of a single-block tile, or on one side of a two-block tile.
_BOTH_SIDES, _FIRST_SIDE, _SECOND_SIDE = 0, 1, 2
_PAIRS_PER_BATCH = 20_000
_LINKS_PER_TASK = 500_000

PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]
TileVerifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def find_bucket_collisions(nodes: DataFrame, bucket_keys: Column) -> DataFrame:
    """Return ``node``, ``table``, ``bucket`` and bucket ``size`` for nodes that share a bucket.

    ``bucket_keys`` is an array column holding the node's bucket in each hash table.
    """
    entries = nodes.select("node", posexplode(bucket_keys).alias("table", "bucket"))
    sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return checkpoint_reliably(SkewAwareLookup(sizes, "bucket").join_to(entries))


def assign_block(n_blocks: Column) -> Column:
    """Hash each member to a zero-based block index, independently in each bucket."""
    return pmod(xxhash64("bucket", "node"), n_blocks)


def assign_tiles(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Assign each member of ``block`` a ``tile`` and ``side`` per block in ``partner_blocks``."""
    left, right = col("block"), col("partner")
    paired = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    side = (
        when(left == right, _BOTH_SIDES)
        .when(left < right, _FIRST_SIDE)
        .otherwise(_SECOND_SIDE)
    )
    tile_id = xxhash64("bucket", least(left, right), greatest(left, right))
    return paired.select("node", "table", tile_id.alias("tile"), side.alias("side"))


@dataclass(frozen=True)
class TwoStageComparison:
    """A filter-and-verify comparison that shuffles large payloads only to tiles that need them.

    ``sketches`` holds a compact summary of each ``node``, which ``is_candidate`` uses to filter the
    row pairs of a batch. ``contents`` returns the texts or vectors for a DataFrame of nodes, which
    ``check`` uses to verify one tile's candidate pairs and produce rows matching ``schema``.
    """

    sketches: DataFrame
    is_candidate: PairPredicate
    contents: Callable[[DataFrame], DataFrame]
    check: TileVerifier
    schema: StructType

    def run(self, tile_assignments: DataFrame) -> DataFrame:
        """Filter and verify the pairs in every tile, returning the combined output of ``check``."""
        is_candidate = self.is_candidate
        check = self.check

        def filter_candidate_rows(tiles: pa.RecordBatch) -> pa.RecordBatch:
            has_candidate = np.zeros(len(tiles), bool)
            for pairs in _candidates(tiles, is_candidate):
                has_candidate[pairs] = True
            return tiles.filter(has_candidate)

        def verify_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
            results = []
            for start, size in zip(
                *np.unique(tiles["tile"], True, return_counts=True)[1:]
            ):
                tile = tiles.slice(start, size)
                results.append(
                    check(tile, *np.hstack([*_candidates(tile, is_candidate)]))
                )
            return pa.concat_batches(results)

        with_sketches = tile_assignments.join(self.sketches, "node")
        sort_cols = ["side", "node"]
        candidates = checkpoint_reliably(
            map_groups(
                with_sketches,
                "tile",
                sort_cols,
                filter_candidate_rows,
                with_sketches.schema,
            )
        )
        with_contents = candidates.join(
            self.contents(candidates.select("node").distinct()), "node"
        )
        return checkpoint_reliably(
            map_groups(with_contents, "tile", sort_cols, verify_tiles, self.schema)
        )


def _candidates(
    tiles: pa.RecordBatch, is_candidate: PairPredicate
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs within each tile in chunks, as (2, n) arrays of row indices."""
    tile_ids = tiles["tile"].to_numpy()
    sides = tiles["side"].to_numpy()
    ends = np.searchsorted(tile_ids, tile_ids, "right")
    second_side_cumsum = np.cumsum(sides == _SECOND_SIDE)
    # Each row is paired with the last ``n_pairs`` rows of its tile.
    n_pairs = np.choose(
        sides,
        [
            ends - np.arange(len(tile_ids)) - 1,
            second_side_cumsum[ends - 1] - second_side_cumsum,
            0,
        ],
    )
    for chunk in iter_chunk_slices(n_pairs, _PAIRS_PER_BATCH):
        counts = n_pairs[chunk]
        pairs = np.stack(
            [
                chunk.start + segment_ids(counts),
                concat_ranges(ends[chunk] - counts, counts),
            ]
        )
        yield pairs[:, is_candidate(tiles, *pairs)]


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s connected ``component``, given materialised (``src``, ``dst``) edges."""
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    labels = SkewAwareLookup(
        connected_components(edges.repartition(n_partitions)), "node"
    )
    labelled = labels.join_to(nodes, "left", skewed=False)
    return checkpoint_reliably(
        labelled.withColumn("component", coalesce("component", "node"))
    )
