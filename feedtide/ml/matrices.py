"""Data-parallel training of models whose weights are a single fixed-size matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PartitionMatrixFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], np.ndarray]
LocalUpdateFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], None]


def sum_over_partitions(
    df: DataFrame, weights: np.ndarray, partition_fn: PartitionMatrixFn
) -> np.ndarray:
    """Apply ``partition_fn`` to ``weights`` and each partition of ``df``, and sum the matrices.

    The sum is a Spark aggregation grouped by matrix row, so the driver collects a single matrix
    with the shape of ``weights`` regardless of the number of partitions.
    """
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)
    columns = _weight_column_names(weights)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = partition_fn(broadcast_weights.value, batches)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T.astype(np.float32)],
            ["row", *columns],
        )

    schema = ", ".join(["row long", *[f"{name} float" for name in columns]])
    try:
        sums = (
            df.mapInArrow(process_partition, schema)
            .groupBy("row")
            .sum(*columns)
            .toArrow()
        )
    finally:
        broadcast_weights.destroy()
    return _fill_matrix(np.zeros_like(weights), sums)


def average_over_partitions(
    df: DataFrame, weights: np.ndarray, update_fn: LocalUpdateFn
) -> np.ndarray:
    """Update a local copy of ``weights`` on each partition of ``df`` and average the results.

    Each matrix row is averaged only over the partitions that changed it, so the update for a rare
    word is not diluted by partitions that do not contain the word.
    """

    def compute_delta_with_counts(
        padded_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        local_weights = padded_weights[:, :-1].copy()
        update_fn(local_weights, batches)
        delta = local_weights - padded_weights[:, :-1]
        return np.column_stack([delta, delta.any(axis=1)])

    sums = sum_over_partitions(
        df, np.pad(weights, [(0, 0), (0, 1)]), compute_delta_with_counts
    )
    return weights + sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def save_matrix(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """Write a matrix to a new directory as Parquet."""
    table = pa.table(
        [np.arange(len(matrix)), *matrix.T], ["row", *_weight_column_names(matrix)]
    )
    spark.createDataFrame(table).write.parquet(path)


def load_matrix(spark: SparkSession, path: str) -> np.ndarray:
    """Load a matrix written by ``save_matrix``."""
    table = spark.read.parquet(path).toArrow()
    return _fill_matrix(
        np.zeros((table.num_rows, table.num_columns - 1), np.float32), table
    )


def _weight_column_names(matrix: np.ndarray) -> list[str]:
    return [f"w{index}" for index in range(matrix.shape[1])]


def _fill_matrix(matrix: np.ndarray, table: pa.Table) -> np.ndarray:
    row_indices, *columns = (column.to_numpy() for column in table.columns)
    matrix[row_indices] = np.column_stack(columns)
    return matrix
