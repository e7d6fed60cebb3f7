"""Shared DataFrame helpers for filtering, aggregation and unions."""

import functools
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def collect_scalar(df: DataFrame, aggregate: Column) -> Any:
    """Eagerly evaluate an aggregate over all rows and return its value to the driver."""
    return df.agg(aggregate).collect()[0][0]


def sum_if(condition: Column, column: str) -> Column:
    """Return an aggregate that sums ``column`` where ``condition`` holds, or 0 if no row matches."""
    return F.sum(when(condition, col(column)).otherwise(0))


def union_named_tables(
    tables: Mapping[str, DataFrame], schema: StructType
) -> DataFrame:
    """Union ``tables``, with the table name in the first column and nulls for missing columns."""
    name_field, *fields = schema.fields

    def align_to_schema(name: str, table: DataFrame) -> DataFrame:
        columns = [
            (
                f.name
                if f.name in table.columns
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in fields
        ]
        return table.select(lit(name).alias(name_field.name), *columns)

    return functools.reduce(
        DataFrame.unionByName, map(align_to_schema, tables, tables.values())
    )
