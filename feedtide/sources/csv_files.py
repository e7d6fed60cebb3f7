"""CSV reader for labelled examples, and CSV reader and writer for the marts used by charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    left,
    length,
    lit,
    nullif,
    size,
    when,
)

from feedtide.schemas import LABELLED_POST_SCHEMA, STRING, extend_schema
from feedtide.sources.files import SharedPath
from feedtide.sources.stores import Table

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CORRUPT_RECORD_COLUMN = "malformed_line"


def read_labelled_csv(spark: SparkSession, path: str, crlf: bool = True) -> DataFrame:
    """Read a headerless CSV file or folder, keeping rows with six fields and valid numbers.

    LF is the only line separator. A CR directly before it is stripped unless ``crlf`` is false;
    a CR anywhere else is kept as data.

    Spark only validates the columns a query references, so ``DROPMALFORMED`` would return different
    rows for different queries. The filter here forces both numeric columns to be parsed.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        columnPruning="false",
        lineSep="\n",
    ).csv(path, extend_schema(LABELLED_POST_SCHEMA, **{_CORRUPT_RECORD_COLUMN: STRING}))
    force_numeric_parse = size(array_compact(array("target", "ids"))) >= 0
    valid_df = raw_df.where(
        col(_CORRUPT_RECORD_COLUMN).isNull() & force_numeric_parse
    ).drop(_CORRUPT_RECORD_COLUMN)
    if not crlf:
        return valid_df
    text = col("text")
    stripped_text = nullif(left(text, length(text) - 1), lit(""))
    return valid_df.withColumn(
        "text", when(text.endswith("\r"), stripped_text).otherwise(text)
    )


def get_mart_path(folder: str, mart: Table) -> str:
    """Return the path of a mart's single CSV file, which is stable across exports."""
    return f"{folder}/{mart.name}/{mart.name}.csv"


def write_mart(
    df: DataFrame, folder: str, mart: Table, *sort_columns: Column | str
) -> None:
    """Overwrite a mart with a single CSV file with a header, sorted by ``sort_columns``.

    A single task writes the file, so only use this for aggregates that do not grow with the input.
    """
    mart_dir = f"{folder}/{mart.name}"
    writer = (
        df.select(*mart.schema.names)
        .coalesce(1)
        .sortWithinPartitions(*sort_columns)
        .write
    )
    writer.options(**_CSV_OPTIONS).csv(mart_dir, mode="overwrite", header=True)
    (part_file,) = SharedPath(df.sparkSession, mart_dir).glob("part-*")
    SharedPath(df.sparkSession, part_file).rename(get_mart_path(folder, mart))


def read_mart(spark: SparkSession, folder: str, mart: Table) -> DataFrame:
    """Read a mart with its declared schema, failing on a schema mismatch."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", enforceSchema="false")
    return reader.csv(
        get_mart_path(folder, mart), mart.schema, header=True, mode="FAILFAST"
    )
