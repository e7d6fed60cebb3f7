"""Read corpus tables, each stored in a dataset directory as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.sources.dataset import repartition_if_needed, get_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table, repartitioning if needed."""
    path = get_table_path(spark, data_dir, name)
    return repartition_if_needed(spark.read.parquet(path), path)
