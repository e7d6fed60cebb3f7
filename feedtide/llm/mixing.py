"""Mix sources to target weights, using pivotal dependent rounding for the copy counts.

Upsampling a source to 1.3 times its size requires 1.3 copies of each document. Independent
Bernoulli draws would miss the target by a random error that grows with the source. The pivotal
method (Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method", 1998) instead transfers probability mass between pairs of documents, which preserves the
total word count.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedtide.llm.arrays import hash_to_unit_interval, splitmix64, split_words
from feedtide.llm.expressions import coalesce_empty
from feedtide.llm.rows import document_key, replicate_documents, with_rank
from feedtide.llm.tasks import map_column, map_groups
from feedtide.ml.examples import SEED, uniform, with_random_draw
from feedtide.operators.ordered import with_running
from feedtide.operators.rows import collect_scalar
from feedtide.operators.skew import SkewAwareLookup, join_null_safe
from feedtide.schemas import LONG, make_schema
from feedtide.workspace import checkpoint_reliably

# A DataFrame of ``source`` and ``weight``, or a sequence of weights cycled over the sorted sources.
SourceWeights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_copies: int = 4,
    seed: int = SEED,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many ``copies`` of each ``doc_id``, ``source`` and ``text`` row the mix includes.

    A budget of ``volume`` times the total word count is split across sources by ``weights``. A
    sequence of weights is assigned to sources in code point order, nulls last. Each ``target`` is
    capped at ``max_copies`` times its ``source_size``, and the excess is redistributed to the other
    sources. A source without a weight gets no copies.

    A document's expected copy count is its source's target divided by the source's size. Each
    source's sampled word count differs from its target by less than the ``size`` of one document.
    Each node of the reduction tree combines about ``fan_in`` rows, regardless of source size.

    A null source is treated like any other, and null text has no words. Every input row produces
    one output row, and duplicate rows are sampled separately. The result does not depend on row
    order or partitioning. Other columns are ignored.
    """
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "volume must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    texts_df = docs.select(
        "doc_id",
        "source",
        document_key("source").alias("key"),
        coalesce_empty("text").alias("text"),
    )
    doc_sizes_df = checkpoint_reliably(
        map_column(
            texts_df,
            "text",
            lambda texts: [split_words(texts)[1]],
            make_schema(size=LONG),
        )
    )
    sources_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_nodes")
    )
    target_lookup = SkewAwareLookup(
        _with_targets(_with_weights(sources_df, weights), volume, max_copies),
        "source",
        nulls_match=True,
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    unrounded_df = target_lookup.join_to(
        with_random_draw(doc_sizes_df, seed)
    ).withColumns(
        {"copies": floor(sampling_rate), "chance": sampling_rate - floor(sampling_rate)}
    )
    max_nodes = collect_scalar(target_lookup.table, F.max("n_nodes")) or 0
    rounded_df = _round_probabilities(unrounded_df, max_nodes, fan_in)
    # Fractional probabilities remain only for empty documents and at most one other row per source.
    copies = col("copies") + (uniform(seed, "draw") < col("chance")).cast("long")
    output_cols = ["doc_id", "source", "key", "size", "source_size", "target"]
    return rounded_df.select(*output_cols, copies.alias("copies"))


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs``, unchanged, according to the copy counts from ``plan_mix``."""
    copy_counts_df = plan_df.groupBy("key").agg(
        count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return replicate_documents(docs, document_key("source"), copy_counts_df)


def _with_weights(sources_df: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return join_null_safe(sources_df, weights_df, ["source"], "left")
    ranked_df = with_rank(sources_df, [], [col("source").isNull(), "source"])
    weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Assign targets by water-filling: equal words per unit of weight, up to each source's cap.

    Sources are ordered by when they reach their cap. Each gives a candidate level that assumes all
    earlier sources are capped and the rest share the remaining budget. The true level is the
    highest candidate.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    sources_df = checkpoint_reliably(sources_df)
    budget = volume * (collect_scalar(sources_df, F.sum("source_size")) or 0)
    weighted_df = sources_df.where(weight > 0).withColumn(
        "full_at", struct(cap / weight, "source")
    )
    running_totals_df = with_running(
        weighted_df, [], "full_at", sums=["source_size", "weight"]
    )
    remaining_budget = budget - col("source_size_before") * max_copies
    remaining_weight = col("weight_total") - col("weight_before")
    level = collect_scalar(
        running_totals_df, F.max(try_divide(remaining_budget, remaining_weight))
    )
    target = when(weight > 0, least(cap, weight * (level or 0.0))).otherwise(0.0)
    return sources_df.withColumn("target", target).drop("weight")


def _round_probabilities(df: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Round ``chance`` to 0 or 1 by tree reduction, for all but one non-empty document per source.

    At each level, a row's ``draw`` assigns it to one of its source's ``n_nodes`` nodes. Each node
    passes at most one fractional probability to the next level.
    """
    needs_rounding = (col("chance") > 0) & (col("chance") < 1) & (col("size") > 0)
    resolved_dfs, df = [], checkpoint_reliably(df)
    while max_nodes > 1:
        max_nodes = -(-max_nodes // fan_in)
        resolved_dfs.append(df.where(~needs_rounding))
        pending_df = df.where(needs_rounding).withColumn(
            "n_nodes", ceil(col("n_nodes") / fan_in)
        )
        node_id = xxhash64("source", floor(col("draw") * col("n_nodes")))
        nodes_df = pending_df.withColumn("node", node_id)
        df = checkpoint_reliably(
            map_groups(
                nodes_df, "node", ["draw"], _pivotal_sample, nodes_df.schema
            ).drop("node")
        )
    return functools.reduce(DataFrame.unionByName, resolved_dfs, df)


def _pivotal_sample(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Run pivotal sampling within each node until at most one fractional probability remains.

    In each pair of adjacent rows, one receives as much of the other's expected word count as it can
    hold. The receiver is chosen with a probability that preserves both expectations.
    """
    node_ids, size, probability, draw = (
        batch[c].to_numpy() for c in ("node", "size", "chance", "draw")
    )
    expected_words = size * probability
    seeds = draw.view(np.uint64)
    active = np.arange(len(batch))
    while True:
        active_nodes = node_ids[active]
        is_even = (
            np.arange(len(active)) - np.searchsorted(active_nodes, active_nodes)
        ) % 2 == 0
        pair_starts = np.flatnonzero(
            is_even[:-1] & (active_nodes[:-1] == active_nodes[1:])
        )
        if not len(pair_starts):
            column_idx = batch.schema.get_field_index("chance")
            return batch.set_column(
                column_idx, "chance", pa.array(expected_words / size)
            )
        a = active[pair_starts]
        b = active[pair_starts + 1]
        gain = np.minimum(size[a] - expected_words[a], expected_words[b])
        loss = np.minimum(size[b] - expected_words[b], expected_words[a])
        a_receives = (
            hash_to_unit_interval(splitmix64(splitmix64(seeds[a]) ^ seeds[b]))
            * (gain + loss)
            < loss
        )
        receiver = np.where(a_receives, a, b)
        donor = np.where(a_receives, b, a)
        pair_total = expected_words[a] + expected_words[b]
        expected_words[receiver] = np.minimum(size[receiver], pair_total)
        expected_words[donor] = pair_total - expected_words[receiver]
        active = active[
            (expected_words[active] > 0) & (expected_words[active] < size[active])
        ]
