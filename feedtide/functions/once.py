"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes down, but does not
    push filters through a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))
