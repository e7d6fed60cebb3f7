"""Sharding by proportional stratified interleaving, so that every shard preserves the source mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, xxhash64

from feedtide.llm.rows import nest_rows, unnest_rows, with_rank
from feedtide.ml.examples import SEED, uniform


def assign_shards(docs: DataFrame, n_shards: int, seed: int = SEED) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    The rows of each ``source`` are shuffled by a seeded hash of ``doc_id`` and spaced evenly over
    the unit interval. A global sort on that fraction interleaves the sources, and the result is
    split into shards whose row counts differ by at most one. Every shard, and every contiguous
    slot range in it, therefore preserves the overall source proportions. Each source starts at a
    seeded offset so that small sources do not cluster in the middle of the interval.

    Null is treated as its own source. Duplicate rows and rows with a null or duplicate id each get
    a slot. The result does not depend on row order or partitioning. With fewer rows than shards,
    some shards are empty. All columns go through both sorts, so pass only those you need.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    nested = nest_rows(docs, source=col("source"), draw=xxhash64(lit(seed), "doc_id"))
    shuffled = with_rank(
        nested, ["source"], ["draw", xxhash64(col("row").cast("string"))]
    )

    rank, total = col("rank"), col("total")
    fraction = ((rank + uniform(seed, "source")) / total).alias("fraction")
    interleaved = with_rank(
        shuffled.select("row", "source", fraction), [], ["fraction", "source"]
    )

    shard = _int_div(rank * n_shards, total)
    first_rank = _int_div(shard * total + n_shards - 1, lit(n_shards))
    sharded = interleaved.withColumns(
        {"shard": shard.cast("int"), "slot": rank - first_rank}
    )
    return unnest_rows(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned as ``shard=<n>``.

    A large shard spans several files. Reading them in filename order yields rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
