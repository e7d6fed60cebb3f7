"""Partitioned layout for tables that are updated by day."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.sources.stores import Table


class DayPartitionedTable:
    """A Parquet table at ``<root>/<table>``, partitioned by ``day`` with a partition for nulls."""

    def __init__(self, root: str, table: Table) -> None:
        self.path = f"{root}/{table.name}"
        self.schema = table.schema

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._write(df, "dynamic")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Filters on ``day`` benefit from partition pruning."""
        return (
            spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to coalesce small day partitions into one file and split large ones across tasks.
        writer = (
            df.select(*self.schema.names)
            .hint("rebalance", "day")
            .write.partitionBy("day")
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, "overwrite"
        )
