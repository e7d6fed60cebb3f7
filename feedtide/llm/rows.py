"""Helpers for adding result columns to a DataFrame with an arbitrary schema.

A result column replaces an input column of the same name. All other columns pass through.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from feedtide.llm.expressions import hash128, coalesce_empty
from feedtide.operators.ordered import with_running
from feedtide.operators.skew import SkewAwareLookup
from feedtide.workspace import checkpoint_reliably


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating the struct once per row."""
    fields = inline(array(struct_col))
    passthrough_columns = _exclude_columns(df.columns, df.select(fields).columns)
    return df.select(
        *["`{}`".format(name.replace("`", "``")) for name in passthrough_columns],
        fields
    )


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add helper ``columns`` without name collisions."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unnest_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``nest_rows``, keeping the helper columns listed in ``result_columns``."""
    passthrough_columns = _exclude_columns(
        df.schema["row"].dataType.names, result_columns
    )
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_columns], *result_columns
    )


def _exclude_columns(names: Iterable[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its key, and the key's ``total`` row count.

    Handles arbitrarily skewed keys and sort values. Ties are split by input partition.
    """
    sort_columns = [*order_by, spark_partition_id()]
    with_sort_key = df.withColumns({"_order": struct(*sort_columns), "_one": lit(1)})
    # Checkpoint because range partitioning scans the input twice, and it may be costly to compute.
    running_counts = with_running(
        checkpoint_reliably(with_sort_key), keys, "_order", sums=["_one"]
    )
    rank_columns = {"rank": col("_one_before"), "total": col("_one_total")}
    return running_counts.withColumns(rank_columns).drop(
        "_order", "_one", "_one_before", "_one_total"
    )


def document_key(*extra_columns: str) -> Column:
    """Return a hash key over ``doc_id``, ``text`` and ``extra_columns``."""
    return hash128(to_json(struct("doc_id", *extra_columns)), coalesce_empty("text"))


def replicate_documents(docs: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, without shuffling text if the plan is small.

    ``plan`` has one row per ``key``, where ``n_rows`` is the number of rows in ``docs`` with that
    key and ``copies`` is the total number of rows to output for it.
    """
    plan_lookup = SkewAwareLookup(
        plan.where(col("copies") > 0).select("key", "n_rows", "copies"), "key"
    )
    joined = plan_lookup.join_to(nest_rows(docs, key=key))
    has_duplicates = col("n_rows") > 1
    if not plan_lookup.table.where(has_duplicates).isEmpty():
        canonical_row = min_by("row", col("row").cast("string")).alias("row")
        deduplicated = (
            joined.where(has_duplicates)
            .groupBy("key", "n_rows", "copies")
            .agg(canonical_row)
        )
        joined = joined.where(~has_duplicates).unionByName(deduplicated)
    return unnest_rows(joined.select("row", explode(sequence(lit(1), "copies"))))
