"""Connected components of an undirected graph, given as an edge list of ``src`` and ``dst``."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from feedtide.operators.skew import SkewAwareLookup
from feedtide.schemas import LONG, make_schema
from feedtide.workspace import checkpoint_reliably

# Maximum number of Arrow batches of edges a task processes at once, to bound its memory use.
_MAX_BUFFERED_BATCHES = 50

# Pickle by value so that executors do not need to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component`` label.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the locally reachable node with the
    lowest hash, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings: list[SkewAwareLookup] = []
    edges = checkpoint_reliably(edges.select("src", "dst"))
    while not edges.isEmpty():
        mappings.append(
            SkewAwareLookup(
                _find_local_representatives(edges, seed=len(mappings)), "node"
            )
        )
        edges = checkpoint_reliably(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop().table
    for mapping in reversed(mappings):
        label_lookup = SkewAwareLookup(
            labels.toDF("component", "merged_into"), "component"
        )
        labels = label_lookup.join_to(mapping.table, "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def find_component_roots(n_nodes: int, edge_index: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given a 2 x E array of zero-based indices.

    Uses union-find, attaching each edge's higher root to the lower until its endpoints share a root.
    """
    roots = np.arange(n_nodes)
    while np.any(roots[edge_index[0]] != roots[edge_index[1]]):
        np.minimum.at(
            roots, roots[edge_index].max(axis=0), roots[edge_index].min(axis=0)
        )
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that any task reaches from it using only local edges."""

    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch_group in itertools.batched(batches, _MAX_BUFFERED_BATCHES):
            local_edges = pd.concat(batch_group)
            endpoints = pd.DataFrame(
                {
                    "node": np.append(local_edges.src, local_edges.dst),
                    "draw": np.append(local_edges.src_draw, local_edges.dst_draw),
                }
            )
            nodes = endpoints.drop_duplicates().sort_values(["draw", "node"])
            edge_index = (
                pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
            )
            roots = nodes.iloc[find_component_roots(len(nodes), edge_index)]
            yield nodes.assign(
                draw=roots["draw"].values, component=roots["node"].values
            )

    node_type = edges.schema["src"].dataType
    hash_cols = {
        f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    local_labels = edges.withColumns(hash_cols).mapInPandas(
        label_local_components,
        make_schema(node=node_type, draw=LONG, component=node_type),
    )
    representative = F.min(struct("draw", "component"))["component"]
    return local_labels.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: SkewAwareLookup) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = mapping.join_to(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    non_loop_edges = edges.where(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()
