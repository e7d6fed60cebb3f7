"""Run NumPy kernels over Arrow batches that are sized to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedtide.llm.arrays import iter_chunk_slices

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray]

BYTES_PER_BATCH = 8 * 2**20
# Per-row overhead. It applies to empty values too, so it also caps the row count of a batch.
_BYTES_PER_ROW = 256


def rebatch_by_size(
    batches: Batches, column: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> Batches:
    """Split ``batches`` so that each holds about ``bytes_per_batch`` bytes of ``column``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        for row_slice in iter_chunk_slices(row_sizes, bytes_per_batch):
            yield batch[row_slice]


def map_column(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Columns],
    output_fields: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Replace a non-null string or binary ``column`` with the ``output_fields`` of ``kernel``."""
    replaced_names = {column, *output_fields.names}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_names
    ]
    schema = StructType([*passthrough_fields, *output_fields])

    def apply_kernel(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, column, bytes_per_batch):
            passthrough_columns = [batch[field.name] for field in passthrough_fields]
            yield pa.record_batch(
                [*passthrough_columns, *kernel(batch[column])], schema.names
            )

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to batches of whole groups, sorted by the integer ``key`` and ``order_by``.

    Unlike ``applyInArrow``, this processes thousands of small groups in one call. The caller must
    bound the group size.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order_by)
    return sorted_df.mapInArrow(
        lambda batches: map(kernel, _rebatch_by_group(batches, key)), schema
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        elif buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
