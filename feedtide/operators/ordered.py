"""Running totals and exact order statistics, including for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from feedtide.operators.skew import join_null_safe
from feedtide.workspace import checkpoint_reliably


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the running sum or maximum over the key's preceding rows.

    Running sums start at 0. Columns in ``sums`` also get ``<column>_total``, the sum over all rows
    of the key. ``order`` must be unique within a key.

    Rows are range-partitioned evenly and the windows run within each partition. If a key spans
    several partitions, the aggregates of earlier partitions are carried into later ones.
    """
    # Range boundaries are resampled on every execution, so both passes must read one checkpoint.
    partitioned = checkpoint_reliably(
        rows.repartitionByRange(*keys, order).withColumn("_range", spark_partition_id())
    )
    local_aggregates = with_running_unsplit(
        partitioned, ["_range", *keys], order, sums, maxima
    )
    # At most two rows per partition: only its first and last key can cross a boundary.
    offsets = broadcast(_accumulate_across_ranges(partitioned, keys, sums, maxima))

    offset, adjusted_columns = col("_carried"), {}
    for name in sums:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        adjusted_columns[before_col] = col(before_col) + zeroifnull(offset[before_col])
        adjusted_columns[total_col] = coalesce(offset[total_col], total_col)
    for name in maxima:
        before_col = f"{name}_before"
        adjusted_columns[before_col] = greatest(before_col, offset[before_col])
    joined = join_null_safe(local_aggregates, offsets, ["_range", *keys], "left")
    return joined.withColumns(adjusted_columns).drop("_range", "_carried")


def with_running_unsplit(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_running`` using plain windows, for keys whose rows fit in a single task."""
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_columns = {}
    for name in sums:
        new_columns[f"{name}_before"] = coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )
        new_columns[f"{name}_total"] = F.sum(name).over(key_window)
    for name in maxima:
        new_columns[f"{name}_before"] = F.max(name).over(preceding_window)
    return rows.withColumns(new_columns)


def _accumulate_across_ranges(
    partitioned: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Compute partition-level running aggregates for keys that span multiple range partitions."""
    partition_totals = partitioned.groupBy("_range", *keys).agg(
        lit(1).alias("_ranges"),
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    cumulative = with_running_unsplit(
        partition_totals, keys, "_range", ["_ranges", *sums], maxima
    )
    offset = struct(
        *[name for name in cumulative.columns if name not in partition_totals.columns]
    )
    return cumulative.where("_ranges_total > 1").select(
        "_range", *keys, offset.alias("_carried")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the value at 1-based ``position`` in a group's ascending order.

    Expects one row per distinct value, with its count ``n`` summed by ``with_running``.
    """
    contains_position = (col("n_before") < position) & (
        position <= col("n_before") + col("n")
    )
    return F.max(when(contains_position, col(value_col)))
