"""Output table definitions and their storage backends.

A table is either fully overwritten or written incrementally in batches. Writing the same batch ID
again overwrites that batch, which makes retried runs and replayed micro-batches idempotent.
If an overwrite or compaction fails midway, readers still see the previous data.
"""

import functools
import time
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.types import StructType, TimestampType

from feedtide.functions.times import utc_day
from feedtide.schemas import LONG, extend_schema
from feedtide.sources.files import SUCCESS_MARKER_OPTION, SharedPath
from feedtide.sources.versions import (
    UNPARTITIONED_FOLDER,
    BATCH_ID,
    TableSnapshot,
    get_batch_folder,
)

_DAY_COLUMN = "utc_day"


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    A ``batched`` table is written incrementally. If it also has a ``key``, batches act as
    upserts: reads return only the latest version of each key.
    """

    name: str
    schema: StructType
    batched: bool = False
    key: tuple[str, ...] = ()

    @property
    def time_column(self) -> str | None:
        """The name of the first timestamp column, if any."""
        return next(
            (f.name for f in self.schema if isinstance(f.dataType, TimestampType)), None
        )

    @property
    def batch_schema(self) -> StructType:
        """The table schema plus the ``batch_id`` column."""
        return extend_schema(self.schema, **{BATCH_ID: LONG})

    def latest_versions(self, df: DataFrame) -> DataFrame:
        """Deduplicate by the table's key, if any, keeping the row with the highest ``batch_id``."""
        if not self.key:
            return df
        columns = self.batch_schema.names
        latest_values = [
            max_by(name, BATCH_ID).alias(name)
            for name in columns
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*columns)


def new_batch_id() -> int:
    """Return the current epoch milliseconds as a batch ID higher than any earlier writer's.

    A stream increments from the ID it took on first start. Its IDs grow more slowly than the
    clock, so they cannot collide with those of a later writer.
    """
    return time.time_ns() // 1_000_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


class Store(ABC):
    """Base class for table storage backends."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""

    @abstractmethod
    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write or overwrite one batch with ``df``, leaving other batches unchanged."""

    @abstractmethod
    def consolidate(self, table: Table) -> None:
        """Compact a batched table for faster reads without changing what ``read`` returns."""

    def discard_obsolete(self, table: Table) -> list[str]:
        """Delete this run's obsolete data and return the obsolete paths left by earlier runs."""
        return []

    @abstractmethod
    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        """Read the stored rows using ``schema``."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows, or only the latest version of each key for a keyed table."""
        if not table.key:
            return self._scan_if_written(table, table.schema)
        return table.latest_versions(self.read_batches(table)).drop(BATCH_ID)

    def read_existing(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``LookupError`` for a missing table instead of returning no rows."""
        if not self.exists(table):
            raise LookupError(f"there is no table {table.name}")
        return self.read(table)

    def read_batches(self, table: Table) -> DataFrame:
        """Read every stored row of a batched table, including its ``batch_id``."""
        return self._scan_if_written(table, table.batch_schema)

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it was never written."""
        return self.read_batches(table).where(col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def _scan_if_written(self, table: Table, schema: StructType) -> DataFrame:
        return (
            self._scan(table, schema)
            if self.exists(table)
            else create_empty_df(self.spark, schema)
        )


class FolderStore(Store):
    """Store for Parquet tables at ``<root>/<table>``. See ``TableSnapshot`` for the layout.

    A replayed batch is ignored if an overwrite or compaction has already covered its batch ID.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        return SharedPath(self.spark, self.path(table)).exists()

    def replace(self, table: Table, df: DataFrame) -> None:
        df = df.select(*table.schema.names)
        output_df = (
            df.withColumn(BATCH_ID, lit(0).cast("long")) if table.batched else df
        )
        self._folders(table).revise(
            lambda folder: output_df.write.parquet(f"{folder}/{UNPARTITIONED_FOLDER}")
        )

    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if not table.batched:
            raise ValueError(f"table {table.name} is not written in batches")
        folder = get_batch_folder(self.path(table), batch_id)
        SharedPath(self.spark, folder).make_own_folder()
        writer = df.select(*table.schema.names).write.option(
            SUCCESS_MARKER_OPTION, "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(folder, "overwrite")

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        snapshot = self._folders(table)
        batch_paths = {get_batch_folder(self.path(table), batch_id)}.intersection(
            snapshot.batches
        )
        stored_df = self._read(
            table,
            table.batch_schema,
            [] if batch_paths else snapshot.parts.values(),
            batch_paths,
        )
        return stored_df.where(col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def consolidate(self, table: Table) -> None:
        """Compact all batches into UTC day partitions, rewriting only the affected partitions."""
        snapshot = self._folders(table)
        schema = table.batch_schema
        if not snapshot.batches:
            return
        day_paths = snapshot.parts
        unpartitioned_paths = (
            [day_paths.pop(UNPARTITIONED_FOLDER)]
            if UNPARTITIONED_FOLDER in day_paths
            else []
        )
        day = coalesce(utc_day(table.time_column).cast("string"), lit("none")).alias(
            _DAY_COLUMN
        )
        incoming_days_df = (
            self._read(table, schema, unpartitioned_paths, snapshot.batches)
            .select(day)
            .distinct()
        )
        affected_days = day_paths.keys() & {
            f"{_DAY_COLUMN}={row[_DAY_COLUMN]}" for row in incoming_days_df.collect()
        }

        df = self._read(
            table,
            schema,
            [*unpartitioned_paths, *map(day_paths.get, affected_days)],
            snapshot.batches,
        )
        # Rebalance to coalesce small day partitions into one file and split large ones across tasks.
        latest_df = (
            table.latest_versions(df).select("*", day).hint("rebalance", _DAY_COLUMN)
        )
        snapshot.revise(
            latest_df.write.partitionBy(_DAY_COLUMN).mode("append").parquet,
            day_paths.keys() - affected_days,
        )

    def discard_obsolete(self, table: Table) -> list[str]:
        obsolete_folders = self._folders(table).obsolete()
        return [
            folder
            for folder in obsolete_folders
            if not SharedPath(self.spark, folder).remove_if_own()
        ]

    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        snapshot = self._folders(table)
        return self._read(table, schema, snapshot.parts.values(), snapshot.batches)

    def _read(
        self,
        table: Table,
        schema: StructType,
        partition_paths: Collection[str],
        batch_paths: Collection[str],
    ) -> DataFrame:
        dfs = (
            [self.spark.read.schema(schema).parquet(*partition_paths)]
            if partition_paths
            else []
        )
        if batch_paths:
            reader = self.spark.read.schema(schema).option("basePath", self.path(table))
            dfs.append(reader.parquet(*batch_paths).select(*schema.names))
        return functools.reduce(
            DataFrame.unionByName, dfs or [create_empty_df(self.spark, schema)]
        )

    def _folders(self, table: Table) -> TableSnapshot:
        return TableSnapshot(self.spark, self.path(table))
