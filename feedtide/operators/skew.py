"""Skew-aware join and ranking operators."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from feedtide.operators.rows import collect_scalar
from feedtide.workspace import checkpoint_reliably

BROADCAST_BYTES_SETTING = "spark.feedtide.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.feedtide.rowsPerTask"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_ROWS_PER_TASK = 50_000

# Hash table overhead per row and per field, excluding variable-length data (strings, arrays).
_ROW_BYTES, _FIELD_BYTES = 64, 8
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)

# Caps the size of the broadcast hot key table. Any key beyond the cap has under 0.001% of the
# rows and is treated as a regular, unsplit key.
_MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_TASK = 100


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    condition = functools.reduce(operator.and_, key_conditions)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class HotKeys:
    """Detects keys whose row count exceeds the per-task limit.

    Counts are estimated from a sample, since exact counts would shuffle every key. The estimates
    only affect partitioning; every row is processed regardless of their accuracy.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        max_rows = get_max_rows_per_task(df.sparkSession)
        samples_per_task = min(max_rows, _SAMPLES_PER_TASK)
        self._hash = xxhash64(*keys)
        sample_by_key = df.sample(samples_per_task / max_rows, seed=0).groupBy(
            self._hash.alias("_key_hash")
        )
        task_counts = sample_by_key.agg(
            ceil(count("*") / samples_per_task).cast("int").alias("_parts")
        )
        hot_keys_df = (
            task_counts.where(col("_parts") > 1)
            .orderBy(desc("_parts"))
            .limit(_MAX_HOT_KEYS)
        )
        self._table = checkpoint_reliably(hot_keys_df)
        self.found = not self._table.isEmpty()

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``_parts``, the number of tasks that each row's key needs."""
        joined_df = df.join(
            broadcast(self._table), self._hash == col("_key_hash"), "left"
        )
        return joined_df.drop("_key_hash").fillna({"_parts": 1})

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (rows with regular keys, rows with hot keys)."""
        annotated_df = self.with_parts(df)
        is_hot = col("_parts") > 1
        return annotated_df.where(~is_hot).drop("_parts"), annotated_df.where(
            is_hot
        ).drop("_parts")


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to data that may be heavily skewed.

    The table is checkpointed once and its size estimated. A small table is broadcast to avoid a
    shuffle. Otherwise a sort-merge join is used, and each hot key is salted in proportion to its
    row count. Null join keys match only if ``nulls_match`` is set.
    """

    def __init__(
        self, lookup_df: DataFrame, *keys: str, nulls_match: bool = False
    ) -> None:
        broadcast_threshold = lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.keys = list(keys)
        self.table = checkpoint_reliably(lookup_df)
        self.is_small = _estimate_size_bytes(self.table) <= int(broadcast_threshold)
        self._nulls_match = nulls_match

    def join_to(
        self, df: DataFrame, how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join the lookup table to ``df``: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Hot key detection costs an extra scan of ``df``. Pass ``skewed=False`` to skip it when
        there can be no hot keys.
        """
        if self.is_small:
            return self._join(df, broadcast(self.table), self.keys, how)
        if skewed and (hot_keys := HotKeys(df, *self.keys)).found:
            return self._salted_join(df, hot_keys, how)
        return self._join(df, self.table.hint("merge"), self.keys, how)

    def _salted_join(self, df: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return hot_keys.with_parts(side_df).select(
                *side_df.columns, salt.alias("_salt")
            )

        # Salting by input partition ID spreads out even duplicate rows and, unlike a random salt,
        # sends each row to the same shuffle partition when a task is retried.
        salted_df = add_salt(df, pmod(spark_partition_id(), col("_parts")))
        replicated_df = add_salt(
            self.table, explode(sequence(lit(0), col("_parts") - 1))
        )
        return self._join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._nulls_match:
            return join_null_safe(df, lookup_df, keys, how)
        return df.join(lookup_df, keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return collect_scalar(df, F.sum(row_bytes)) or 0


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so each task sends only its local top rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)
