"""Per-partition offset tracking for consumers that require in-order delivery."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, try_element_at
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.rows import filter_not_null
from feedtide.sources.files import SharedPath
from feedtide.sources.topics import to_partitioned_records
from feedtide.streaming.runner import BatchHandler, StreamRun
from feedtide.workspace import checkpoint_reliably

_POSITION_COLUMNS = ("partition_no", "partition_offset")


class OffsetTracker:
    """Per-partition high-water marks before a micro-batch, stored with the query's checkpoint."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, name: str, batch_id: int
    ) -> None:
        self._spark, self._batch_id = spark, batch_id
        self._folder = f"{run.checkpoint_dir}/{name}/positions"
        offsets_file = self._file(batch_id - 1)
        self.marks: dict[int, int] = (
            dict(json.loads(offsets_file.text())) if offsets_file.exists() else {}
        )

    def is_new(self) -> Column:
        """Return a predicate matching records past their partition's high-water mark, if any."""
        offsets = from_json(lit(json.dumps(self.marks)), "map<string, long>")
        high_water_mark = try_element_at(offsets, col("partition_no").cast("string"))
        return high_water_mark.isNull() | (col("partition_offset") > high_water_mark)

    def advance(self, records: DataFrame) -> None:
        """Commit this batch's offsets. Raise if a record is at or below its high-water mark."""
        offset_ranges = records.groupBy("partition_no").agg(
            F.min(_POSITION_COLUMNS[1]), F.max(_POSITION_COLUMNS[1])
        )
        new_offsets = dict(self.marks)
        for partition, min_offset, max_offset in offset_ranges.collect():
            if partition in self.marks and min_offset <= self.marks[partition]:
                raise ValueError(
                    f"partition {partition} is out of order: offset {min_offset} came after "
                    f"{self.marks[partition]}; append the records to a new topic and start afresh"
                )
            new_offsets[partition] = max_offset
        if not (offsets_file := self._file(self._batch_id)).exists():
            SharedPath(
                self._spark, f"{self._folder}/{self._batch_id}"
            ).make_own_folder()
            offsets_file.create(json.dumps(list(new_offsets.items())))
        SharedPath(self._spark, f"{self._folder}/{self._batch_id - 2}").remove_if_own()

    def _file(self, batch_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{batch_id}/marks.json")


def foreach_ordered_batch(
    run: StreamRun,
    records: DataFrame,
    results: DataFrame,
    name: str,
    handler: BatchHandler,
    output_mode: str = "update",
) -> StreamingQuery:
    """Like ``run.each_batch``, for ``results`` that require ``records`` to arrive in order.

    A batch with out-of-order offsets fails the query before anything is written. ``handler``
    receives a checkpointed DataFrame, which it can safely read multiple times.
    """

    def validate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        checkpointed = checkpoint_reliably(batch_df)
        OffsetTracker(batch_df.sparkSession, run, name, batch_id).advance(
            filter_not_null(checkpointed, "partition_no")
        )
        handler(
            checkpointed.where(col("partition_no").isNull()).drop(*_POSITION_COLUMNS),
            batch_id,
        )

    combined = results.unionByName(
        to_partitioned_records(records).select(*_POSITION_COLUMNS),
        allowMissingColumns=True,
    )
    return run.each_batch(combined, name, validate_and_handle, output_mode)
