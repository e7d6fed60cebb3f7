"""JDBC-backed table store for relational databases."""

import dataclasses
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedtide.functions.times import HOURS_PER_DAY, MICROS_PER_HOUR
from feedtide.sources.stores import BATCH_ID, Store, Table, create_empty_df
from feedtide.workspace import checkpoint_reliably

SETTINGS_PREFIX = "spark.feedtide.jdbc."
ROWS_PER_INSERT = 5000
DEFAULT_CONNECTIONS = 8

# Batched tables have a shard column that distributes rows evenly across parallel readers,
# regardless of skew in ids or timestamps.
_SHARD_COLUMN = "row_shard"
_NUM_SHARDS = 1024
# Keyed tables store a 128-bit hash of the key. Databases may pad, case-fold or refuse to compare
# text, whereas the hash compares exactly in every database and is never null.
_KEY_HASH_COLUMNS = ("key_high", "key_low")
_DAYS_BEFORE_1970 = 719_162

_MAX_WRITE_ATTEMPTS = 3
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
# The SQLSTATE codes for an unknown table or schema: PostgreSQL, Derby, MySQL and H2, Db2.
_MISSING_TABLE_SQLSTATES = {"42P01", "3F000", "42X05", "42Y07", "42S02", "42704"}


class DatabaseStore(Store):
    """Table store backed by the database at ``url``.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``; none has a
    default. ``connections`` limits how many tasks access the database concurrently.

    NaN and infinities are stored as null, and arrays as JSON strings. PostgreSQL uses native arrays
    and, because it rejects NUL characters, stores U+FFFD in their place. Other databases store
    timestamps as epoch microseconds, since they would otherwise be shifted by the JVM time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.is_postgresql = url.startswith("jdbc:postgresql:")

    @classmethod
    def configured(cls, spark: SparkSession, url: str) -> "DatabaseStore":
        """Create a store for ``url`` from the session's ``spark.feedtide.jdbc.*`` settings."""
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX) and name != f"{SETTINGS_PREFIX}url"
        }
        connections = int(properties.pop("connections", DEFAULT_CONNECTIONS))
        return cls(spark, url, properties, connections)

    def exists(self, table: Table) -> bool:
        with self._statement() as statement:
            try:
                statement.executeQuery(
                    f"SELECT 1 FROM {_validate_table_name(table)} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _MISSING_TABLE_SQLSTATES:
                    raise
                return False
        return True

    def replace(self, table: Table, df: DataFrame) -> None:
        """Load a staging table, then replace the target's rows from it in one transaction.

        This preserves the target's views, grants and indexes as long as its schema matches.
        """
        qualifier = "".join(_validate_table_name(table).rpartition(".")[:2])
        staging = dataclasses.replace(
            table, name=f"{qualifier}staging_{uuid.uuid4().hex}"
        )
        self._send(staging, self._layout(table), "error")
        try:
            self._insert_once(staging, df, 0, "1 = 1")
            if not self.exists(table) or self._stored_schema(
                table
            ) != self._stored_schema(staging):
                self._create(table)
            insert_sql = f"INSERT INTO {table.name} SELECT * FROM {staging.name}"
            self._execute(f"DELETE FROM {table.name}", insert_sql)
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if not table.batched:
            raise ValueError(f"table {table.name} is not written in batches")
        self.create_if_absent(table)
        self._insert_once(
            table, df, batch_id, f"{self.quoted(BATCH_ID)} = {batch_id:d}"
        )

    def consolidate(self, table: Table) -> None:
        """Delete rows superseded by later batches."""
        if table.key and self.exists(table):
            self._execute(
                f"DELETE FROM {_validate_table_name(table)} WHERE {self._is_superseded(table)}"
            )

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._create(table)

    def define_view(self, view: Table, query: str) -> None:
        """Create a persistent view of ``query`` with the columns of ``view``, unless it exists."""
        if not self.exists(view):
            columns = ", ".join(map(self.quoted, view.schema.names))
            self._execute(
                f"CREATE VIEW {_validate_table_name(view)} ({columns}) AS {query}"
            )

    def latest_versions_sql(self, table: Table) -> str:
        """Return a SQL query for this database that selects the latest version of each key."""
        columns = ", ".join(map(self.quoted, table.schema.names))
        return f"SELECT {columns} FROM {_validate_table_name(table)} WHERE NOT {self._is_superseded(table)}"

    def utc_day_sql(self, column: str) -> str:
        """Return SQL for a stored timestamp's UTC date, regardless of server or client time zone."""
        if self.is_postgresql:
            return f"CAST({self.quoted(column)} AT TIME ZONE 'UTC' AS DATE)"
        # Count days from year 1 so that integer division also rounds down before 1970.
        micros_per_day = HOURS_PER_DAY * MICROS_PER_HOUR
        days = f"({self.quoted(column)} + {_DAYS_BEFORE_1970 * micros_per_day}) / {micros_per_day}"
        epoch_day = f"CAST({days} - {_DAYS_BEFORE_1970} AS INTEGER)"
        noon = f"{{fn TIMESTAMPADD(SQL_TSI_DAY, {epoch_day}, {{ts '1970-01-01 12:00:00'}})}}"
        return f"CAST({noon} AS DATE)"

    def _is_superseded(self, table: Table) -> str:
        name = _validate_table_name(table)
        batch_column = self.quoted(BATCH_ID)
        same_key = " AND ".join(
            f"later.{c} = {name}.{c}" for c in map(self.quoted, _KEY_HASH_COLUMNS)
        )
        is_later = f"later.{batch_column} > {name}.{batch_column}"
        return f"EXISTS (SELECT 1 FROM {name} later WHERE {same_key} AND {is_later})"

    def _insert_once(
        self, table: Table, df: DataFrame, batch_id: int, predicate: str
    ) -> None:
        """Delete the rows matching ``predicate``, insert ``df`` and verify the row count.

        The input is materialized before the delete. Each task commits independently, so a task
        lost just after its commit is retried and inserts duplicates. The row count check detects
        this and triggers a retry of the whole write.
        """
        encoded_df = self._encode(table, df, batch_id).repartition(self.connections)
        output_df = checkpoint_reliably(
            encoded_df.sortWithinPartitions(_SHARD_COLUMN)
            if table.batched
            else encoded_df
        )
        expected_count = output_df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._execute(
                f"DELETE FROM {_validate_table_name(table)} WHERE {predicate}"
            )
            self._send(table, output_df, "append")
            if self._count(table, predicate) == expected_count:
                return
        raise RuntimeError(
            f"table {table.name} does not hold the rows that were sent to it"
        )

    def _layout(self, table: Table) -> DataFrame:
        return self._encode(table, create_empty_df(self.spark, table.schema), 0)

    def _stored_schema(self, table: Table) -> StructType:
        return (
            self._reader().option("dbtable", _validate_table_name(table)).load().schema
        )

    def _create(self, table: Table) -> None:
        self._send(table, self._layout(table), "overwrite")
        indexes = (
            {"batch": [BATCH_ID], "shard": [_SHARD_COLUMN]} if table.batched else {}
        )
        if table.key:
            indexes["key"] = [*_KEY_HASH_COLUMNS, BATCH_ID]
        for suffix, columns in indexes.items():
            index_name = f"{table.name.rpartition('.')[2]}_by_{suffix}"
            column_list = ", ".join(map(self.quoted, columns))
            self._execute(
                f"CREATE INDEX {index_name} ON {_validate_table_name(table)} ({column_list})"
            )

    def _send(self, table: Table, encoded_df: DataFrame, mode: str) -> None:
        writer = encoded_df.write.option("batchsize", ROWS_PER_INSERT)
        writer.jdbc(self.url, _validate_table_name(table), mode, self.properties)

    def _encode(self, table: Table, df: DataFrame, batch_id: int) -> DataFrame:
        columns = [
            self._stored_value(field).alias(field.name) for field in table.schema
        ]
        if table.batched:
            shard = pmod(F.hash(monotonically_increasing_id()), lit(_NUM_SHARDS))
            columns += [
                lit(batch_id).cast("long").alias(BATCH_ID),
                shard.alias(_SHARD_COLUMN),
            ]
        if table.key:
            hash_inputs = [
                expr for name in table.key for expr in (col(name).isNull(), col(name))
            ]
            columns += [
                xxhash64(lit(name), *hash_inputs).alias(name)
                for name in _KEY_HASH_COLUMNS
            ]
        return df.select(*columns)

    def _stored_value(self, field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, ArrayType):
            return (
                transform(value, _replace_nul_chars)
                if self.is_postgresql
                else to_json(value)
            )
        if isinstance(field.dataType, StringType) and self.is_postgresql:
            return _replace_nul_chars(value)
        if isinstance(field.dataType, TimestampType) and not self.is_postgresql:
            return unix_micros(value)
        if isinstance(field.dataType, DoubleType):
            return when(F.abs(value) < float("inf"), value)
        return value

    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        stored_schema = self._stored_schema(table)
        stored_df = self._reader().load(
            dbtable=_validate_table_name(table), **self._ranges(table, stored_schema)
        )

        def decode_field(field: StructField) -> Column:
            target_type = field.dataType
            stored_type = stored_schema[field.name].dataType
            if isinstance(target_type, ArrayType) and isinstance(
                stored_type, StringType
            ):
                return from_json(field.name, target_type)
            if isinstance(target_type, TimestampType) and isinstance(
                stored_type, NumericType
            ):
                return timestamp_micros(col(field.name).cast("long"))
            return col(field.name).cast(target_type)

        return stored_df.select(
            *[decode_field(field).alias(field.name) for field in schema]
        )

    def _ranges(self, table: Table, stored_schema: StructType) -> dict[str, object]:
        """Return JDBC options that partition a read by shard, or by timestamp if unsharded."""
        if _SHARD_COLUMN in stored_schema.names:
            column, (lower_bound, upper_bound) = _SHARD_COLUMN, (0, _NUM_SHARDS)
        elif table.time_column:
            column, (lower_bound, upper_bound) = table.time_column, self._bounds(
                table, table.time_column
            )
        else:
            return {}
        if lower_bound is None:
            return {}
        options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return options | {"numPartitions": self.connections}

    def _bounds(self, table: Table, column: str) -> tuple[str | None, str | None]:
        quoted_column = self.quoted(column)
        query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {_validate_table_name(table)}"
        bounds_df = self._reader().option("query", query).load()
        return bounds_df.select(
            *[bounds_df[name].cast("string") for name in bounds_df.columns]
        ).first()

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": ROWS_PER_INSERT, **self.properties, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)

    def _count(self, table: Table, predicate: str) -> int:
        with self._statement() as statement:
            result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {_validate_table_name(table)} WHERE {predicate}"
            )
            result.next()
            return result.getLong(1)

    def _execute(self, *commands: str) -> None:
        """Execute ``commands`` in a single transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for command in commands:
                    statement.executeUpdate(command)
                connection.commit()
            finally:
                connection.rollback()

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Register the driver so java.sql can find one supplied via --jars or --packages.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _replace_nul_chars(text: Column) -> Column:
    return F.replace(text, lit("\0"), lit("\N{REPLACEMENT CHARACTER}"))


def _validate_table_name(table: Table) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table.name):
        raise ValueError(f"{table.name!r} is not a plain SQL table name")
    return table.name
