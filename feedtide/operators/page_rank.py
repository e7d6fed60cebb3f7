"""PageRank over a table of directed edges with the columns ``src`` and ``dst``.

The rank of dangling nodes (those without outgoing edges) is redistributed evenly. It accumulates in
a virtual node with a null name that links to every node (Ipsen and Selee, "PageRank computation,
with special attention to dangling nodes", 2007). Each iteration is then one join and one sum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import SkewAwareLookup, get_max_rows_per_task
from feedtide.session import get_shuffle_partitions
from feedtide.workspace import checkpoint_reliably

_ITERATIONS_PER_CHECKPOINT = 4
_NODE_COLUMNS = ("node", "n_in", "n_out")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``n_in``, ``n_out`` and ``rank`` for each ``node``. Expects distinct ``edges``.

    Ranks are initialised uniformly and sum to 1. Links are partitioned once, so each iteration
    shuffles only per-node values.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    links = _build_weighted_links(
        checkpoint_reliably(edges.select("src", "dst"))
    ).persist()
    is_virtual_source = col("source.node").isNull()
    # The virtual node also distributes the teleport probability, 1 - damping.
    outgoing_rank = damping * col("rank") + when(
        is_virtual_source, 1 - damping
    ).otherwise(0)
    ranks = _sum_contributions(links.where(is_virtual_source), lit(1))
    try:
        for iteration in range(1, iterations + 1):
            ranks = _sum_contributions(
                links.join(_replicate_ranks(ranks).hint("shuffle_hash"), "source"),
                outgoing_rank,
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint_reliably(ranks)
    finally:
        links.unpersist()
    return filter_not_null(ranks, "node")


def _link_partition_count(spark: SparkSession) -> Column:
    """Return the number of salt buckets for a node's links, so that each bucket fits one task."""
    return ceil(col("n_out") / get_max_rows_per_task(spark))


def _replicate_ranks(ranks: DataFrame) -> DataFrame:
    """Replicate each node's rank across the salt buckets of its outgoing links."""
    salts = explode(sequence(lit(0), _link_partition_count(ranks.sparkSession) - 1))
    salted_ranks = ranks.where(col("n_out") > 0).withColumn("part", salts)
    return salted_ranks.select(struct("node", "part").alias("source"), "rank")


def _sum_contributions(links: DataFrame, outgoing_rank: Column) -> DataFrame:
    return links.groupBy(*_NODE_COLUMNS).agg(
        F.sum(col("share") * outgoing_rank).alias("rank")
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("n_in"),
        count_if(col("end") == 0).alias("n_out"),
    )


def _build_weighted_links(edges: DataFrame) -> DataFrame:
    """Compute the weight (``share``) of each ``source``-to-node link, including virtual links."""
    spark = edges.sparkSession
    degrees = SkewAwareLookup(_compute_degrees(edges), "node")
    n_nodes = degrees.table.count()
    virtual_node = [
        lit(None).alias("node"),
        lit(0).alias("n_in"),
        lit(n_nodes).alias("n_out"),
    ]

    virtual_edges = degrees.table.select(*virtual_node, col("node").alias("dst"))
    outgoing_edges = degrees.join_to(edges.toDF("node", "dst")).unionByName(
        virtual_edges
    )
    weighted_links = outgoing_edges.select(
        struct(
            "node", pmod(xxhash64("dst"), _link_partition_count(spark)).alias("part")
        ).alias("source"),
        try_divide(lit(1), "n_out").alias("share"),
        col("dst").alias("node"),
    )
    # Contributions to a dangling node are also credited to the virtual node.
    target_node = struct(*_NODE_COLUMNS)
    targets = when(col("n_out") > 0, array(target_node)).otherwise(
        array(target_node, struct(*virtual_node))
    )
    return (
        degrees.join_to(weighted_links)
        .select("source", "share", inline(targets))
        .repartition(get_shuffle_partitions(spark), "source")
        .groupBy("source", *_NODE_COLUMNS)
        .agg(F.sum("share").alias("share"))
    )
