"""Message topics backed by Kafka or a folder. Both yield ``PARTITIONED_RECORD_SCHEMA`` rows.

A topic has one or more partitions. Records are delivered in order within each partition, and
records with the same ``msg_key`` go to the same partition. ``msg_offset`` is unique across the
topic and increases within a partition, but does not define an order across partitions.
"""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    now,
    unix_micros,
    zeroifnull,
)

from feedtide.operators.ordered import with_running
from feedtide.schemas import INT, LONG, STRING, TOPIC_RECORD_SCHEMA, extend_schema
from feedtide.sources.files import SUCCESS_MARKER_OPTION, SharedPath
from feedtide.sources.stores import create_empty_df
from feedtide.workspace import checkpoint_reliably

EARLIEST, LATEST = "earliest", "latest"
KAFKA_FORMAT = "kafka"
BYTES_PER_BATCH_SETTING = "spark.feedtide.bytesPerBatch"

PARTITIONED_RECORD_SCHEMA = extend_schema(
    TOPIC_RECORD_SCHEMA, msg_key=STRING, partition_no=INT, partition_offset=LONG
)

_DEFAULT_BYTES_PER_BATCH = 16 * 2**30
_MIN_OFFSET = -(2**63)
_MAX_PARTITIONS = 100_000


def to_partitioned_records(records: DataFrame) -> DataFrame:
    """Conform topic records to ``PARTITIONED_RECORD_SCHEMA``, defaulting to partition 0."""
    defaults = {
        "msg_key": lit(None).cast("string"),
        "partition_no": lit(0),
        "partition_offset": col("msg_offset"),
    }
    filled_columns = {
        name: coalesce(name, default) if name in records.columns else default
        for name, default in defaults.items()
    }
    return records.withColumns(filled_columns).select(*PARTITIONED_RECORD_SCHEMA.names)


def with_batch_limit(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return file stream ``options``, adding a micro-batch size limit if none is set."""
    stream_options = dict(options or {})
    if {"maxfilespertrigger", "maxbytespertrigger"}.isdisjoint(
        map(str.lower, stream_options)
    ):
        max_bytes = spark.conf.get(
            BYTES_PER_BATCH_SETTING, str(_DEFAULT_BYTES_PER_BATCH)
        )
        stream_options["maxBytesPerTrigger"] = max_bytes
    return stream_options


def _topic_offset(partition: Column, offset: Column) -> Column:
    return offset * _MAX_PARTITIONS + partition


class Topic(ABC):
    """Base class for append-only message logs."""

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, starting_offsets: str = EARLIEST
    ) -> DataFrame:
        """Stream the topic from its ``earliest`` record or from after its ``latest``.

        ``starting_offsets`` only applies to the first run. Later runs resume from the consumer's
        ``checkpoint_dir``, so records published while it is stopped are not skipped.
        """
        if starting_offsets not in (EARLIEST, LATEST):
            raise ValueError(
                f"starting must be {EARLIEST!r} or {LATEST!r}, not {starting_offsets!r}"
            )
        return self._subscribe(spark, checkpoint_dir, starting_offsets)

    def prepare(self, spark: SparkSession) -> None:
        """Initialize the topic so consumers can subscribe before any publish. No-op for Kafka."""

    @abstractmethod
    def _subscribe(
        self, spark: SparkSession, checkpoint_dir: str, starting_offsets: str
    ) -> DataFrame:
        """Create the stream from an already validated starting position."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish the ``msg_key`` and ``msg_value`` columns, with no ordering guarantee."""

    @abstractmethod
    def publish_batch(self, records: DataFrame, batch_name: str) -> None:
        """Publish topic records in offset order. ``batch_name`` identifies this write."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    Delivery is at-least-once: a replayed batch is published again.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for consuming from ``starting_offsets``."""
        return self._connection() | {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return self._connection() | {"topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to topic records."""
        return kafka_df.select(
            _topic_offset(col("partition"), col("offset")).alias("msg_offset"),
            col("timestamp").alias("appended_at"),
            col("value").alias("msg_value"),
            col("key").cast("string").alias("msg_key"),
            col("partition").alias("partition_no"),
            col("offset").alias("partition_offset"),
        )

    def _subscribe(
        self, spark: SparkSession, checkpoint_dir: str, starting_offsets: str
    ) -> DataFrame:
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            **self.reader_options(starting_offsets)
        )
        return self.as_records(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(KAFKA_FORMAT).options(
            **self.reader_options(EARLIEST)
        )
        return self.as_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        writer = (
            messages.select("msg_key", "msg_value")
            .toDF("key", "value")
            .write.mode("append")
        )
        writer.format(KAFKA_FORMAT).options(**self.writer_options()).save()

    def publish_batch(self, records: DataFrame, batch_name: str) -> None:
        # Kafka only preserves per-key ordering if a single task sends all of a key's messages.
        partition_key = coalesce("msg_key", col("msg_offset").cast("string"))
        self.publish(
            to_partitioned_records(records)
            .repartition(partition_key)
            .sortWithinPartitions("msg_offset")
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files. ``options`` are passed to Spark's file stream source.

    Each file holds an offset range and files are committed in offset order, so consumers receive
    records in order however many files they read per trigger. Batches are published exactly once.
    With multiple ``partitions``, the topic assigns offsets itself and supports one writer at a time.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def prepare(self, spark: SparkSession) -> None:
        SharedPath(spark, self.path).make_folder()

    def _subscribe(
        self, spark: SparkSession, checkpoint_dir: str, starting_offsets: str
    ) -> DataFrame:
        def is_after_start(file_name: str, position: Column) -> Column:
            def get_start_position() -> int:
                max_position = (
                    self._highest(spark, position)
                    if starting_offsets == LATEST
                    else None
                )
                return _MIN_OFFSET if max_position is None else max_position

            return position > SharedPath(
                spark, f"{checkpoint_dir}/{file_name}"
            ).remembered(get_start_position)

        # Writers can assign their own offsets, so a record is new if its offset or timestamp is later.
        has_later_offset = is_after_start("starts_after_offset", col("msg_offset"))
        has_later_time = is_after_start("starts_after_time", unix_micros("appended_at"))
        reader = spark.readStream.options(**with_batch_limit(spark, self.options))
        return to_partitioned_records(
            reader.schema(PARTITIONED_RECORD_SCHEMA)
            .parquet(self.path)
            .where(has_later_offset | has_later_time)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not SharedPath(spark, self.path).exists():
            return create_empty_df(spark, PARTITIONED_RECORD_SCHEMA)
        return to_partitioned_records(
            spark.read.schema(PARTITIONED_RECORD_SCHEMA).parquet(self.path)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages in DataFrame order, using their ``appended_at`` column if present."""
        first_offset = (
            self._highest(messages.sparkSession, col("msg_offset")) or 0
        ) + 1
        appended_at = col("appended_at") if "appended_at" in messages.columns else now()
        records = messages.withColumns(
            {
                "msg_offset": monotonically_increasing_id() + first_offset,
                "appended_at": appended_at,
                "msg_value": col("msg_value").cast("binary"),
            }
        )
        if self.partitions == 1:
            self._add_once(to_partitioned_records(records))
        else:
            self.append(self.numbered(checkpoint_reliably(records)))

    def publish_batch(self, records: DataFrame, batch_name: str) -> None:
        attempts_dir = SharedPath(
            records.sparkSession, f"{self.path}/_batches/{batch_name}"
        )
        if not attempts_dir.names("*/_SUCCESS"):
            ordered_df = _repartition_by_offset(
                records if self.partitions == 1 else self.numbered(records)
            )
            _write_staging_files(
                ordered_df, f"{attempts_dir.location}/{uuid.uuid4().hex}"
            )
        (successful_attempt,) = attempts_dir.names("*/_SUCCESS")
        self._release(
            records.sparkSession, f"{attempts_dir.location}/{successful_attempt}"
        )

    def numbered(self, records: DataFrame) -> DataFrame:
        """Assign partitions and the next available offsets to records, preserving their order.

        The partition is the CRC-32 of the key modulo the number of partitions, or 0 for a null key.
        Offsets continue from each partition's last record, or start at 0 if it is empty.
        """
        partition = zeroifnull(crc32("msg_key") % self.partitions).cast("int")
        partitioned_df = to_partitioned_records(records).withColumns(
            {"partition_no": partition, "n": lit(1)}
        )
        existing_by_partition = self.read(records.sparkSession).groupBy("partition_no")
        end_offsets_df = broadcast(
            existing_by_partition.agg((F.max("partition_offset") + 1).alias("end"))
        )
        indexed_df = with_running(
            partitioned_df, ["partition_no"], "msg_offset", sums=["n"]
        )
        partition_offset = zeroifnull("end") + col("n_before")
        msg_offset = _topic_offset(col("partition_no"), partition_offset)
        offsets = {"partition_offset": partition_offset, "msg_offset": msg_offset}
        return to_partitioned_records(
            indexed_df.join(end_offsets_df, "partition_no", "left").withColumns(offsets)
        )

    def append(self, records: DataFrame) -> None:
        """Append possibly unsorted records that already have offsets, e.g. from an archived topic."""
        self._add_once(_repartition_by_offset(records))

    def _add_once(self, ordered_df: DataFrame) -> None:
        staging_dir = SharedPath(
            ordered_df.sparkSession, f"{self.path}/_staged-{uuid.uuid4().hex}"
        )
        staging_dir.make_own_folder()
        try:
            _write_staging_files(ordered_df, staging_dir.location)
            self._release(ordered_df.sparkSession, staging_dir.location)
        finally:
            staging_dir.remove_if_own()

    def _release(self, spark: SparkSession, staging_dir: str) -> None:
        """Move staged files into the topic one by one. Streams read them by modification time."""
        if SharedPath(spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} is fed by a file sink; readers would miss these records"
            )
        mtime_ms = 0
        for name in sorted(
            SharedPath(spark, staging_dir).names("part-*"), key=lambda n: (len(n), n)
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            file = SharedPath(spark, f"{staging_dir}/{name}")
            file.set_time(mtime_ms)
            file.rename(f"{self.path}/{mtime_ms}-{name}")

    def _highest(self, spark: SparkSession, position: Column) -> int | None:
        return self.read(spark).agg(F.max(position)).first()[0]


def _repartition_by_offset(records: DataFrame) -> DataFrame:
    return to_partitioned_records(records).repartitionByRange("msg_offset")


def _write_staging_files(ordered_df: DataFrame, staging_dir: str) -> None:
    ordered_df.write.option(SUCCESS_MARKER_OPTION, "true").parquet(
        staging_dir, "append"
    )
