"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.sources.dataset import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (a Monday at 00:00 UTC) plus the given offset."""
    return BASE_TIMESTAMP + timedelta(**offset)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_topic_record(
    offset: int, value: Mapping | bytes | None, arrival_time: datetime = BASE_TIMESTAMP
) -> dict:
    """Create a topic record from raw bytes or a mapping, which is serialised as JSON."""
    if isinstance(value, Mapping):
        value = json.dumps(value, default=datetime.isoformat).encode()
    return {"msg_offset": offset, "appended_at": arrival_time, "msg_value": value}


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read one table from a dataset directory without Spark."""
    return _as_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect DataFrame rows as dictionaries, with timestamps in UTC."""
    return _as_dicts(df.toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Return the rows from ``run_sql`` as dictionaries, with timestamps in UTC."""
    return _as_dicts(run_sql(data_dir, sql))


def get_sentiment_label(probability: float) -> str:
    """Return the sentiment label for a probability, using the default neutral band."""
    return (
        "neutral"
        if 0.45 < probability < 0.55
        else ("negative", "positive")[probability > 0.5]
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_same_rows(_as_dicts(actual), _as_dicts(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        is_match = row.keys() == expected_row.keys() and all(
            _is_close(row[c], expected_row[c]) for c in expected_row
        )
        assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _as_dicts(table: pa.Table) -> list[dict]:
    def to_utc(value: object) -> object:
        if not isinstance(value, datetime):
            return value
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)

    return [
        {name: to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
