"""Readers for job inputs, each stored in a dataset folder as a ``<name>.parquet`` file or folder.

Set ``spark.feedtide.table.<name>`` to override a table's path, e.g. to read another job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from feedtide import schemas
from feedtide.schemas import DOUBLE, INT, LONG, STRING, extend_schema, make_schema
from feedtide.sources.files import SharedPath
from feedtide.sources.topics import with_batch_limit
from feedtide.sources.versions import TableSnapshot
from feedtide.workspace import create_scratch_dir

INPUT_SCHEMAS = {
    "status_feed": schemas.DELIVERY_SCHEMA,
    "post_messages": schemas.TOPIC_RECORD_SCHEMA,
    "stored_posts": schemas.POST_SCHEMA,
    "post_scores": extend_schema(schemas.POST_TEXT_SCHEMA, prob_pos=DOUBLE),
    "labelled_lines": make_schema(line_no=LONG, line=STRING),
    "labelled_posts": schemas.LABELLED_POST_SCHEMA,
    "holdout_scores": make_schema(
        ids=LONG, model_name=STRING, target=INT, prob_pos=DOUBLE
    ),
    "filter_profiles": make_schema(profile_id=LONG, keywords=STRING, langs=STRING),
}

TABLE_SETTINGS_PREFIX = "spark.feedtide.table."

# Smaller amounts of Parquet data do not justify the overhead of a separate task.
_MIN_BYTES_PER_TASK = 256 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    paths = [get_table_path(spark, data_dir, name)]
    if spark.conf.get(f"{TABLE_SETTINGS_PREFIX}{name}", None):
        snapshot = TableSnapshot(spark, *paths)
        paths = [*snapshot.parts.values(), *snapshot.batches] or paths
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input, repartitioned if needed for CPU-heavy work like JSON parsing or tokenizing."""
    return repartition_if_needed(
        read_input(spark, data_dir, name), get_table_path(spark, data_dir, name)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Files added to its folder arrive in later micro-batches.

    Micro-batches are bounded in size, and files are processed in no particular order.
    """
    path = get_table_path(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    # The file stream source only accepts a single file if its path is a glob pattern.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if SharedPath(spark, path).is_file() else path
    )
    reader = spark.readStream.schema(schema).options(**with_batch_limit(spark))
    return repartition_if_needed(
        reader.parquet(source_path).select(*schema.names), path
    )


def restore_labelled_csv(spark: SparkSession, data_dir: str) -> str:
    """Rebuild CSV files from the raw lines in ``labelled_lines`` and return their folder."""
    folder = create_scratch_dir(spark, "labelled-csv")
    read_input(spark, data_dir, "labelled_lines").select("line").write.text(folder)
    return folder


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the configured path of table ``name``, or its default path under ``data_dir``."""
    return spark.conf.get(
        f"{TABLE_SETTINGS_PREFIX}{name}", f"{data_dir}/{name}.parquet"
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file input with so few row groups that most cores would be idle.

    Each row group is read by a single task, regardless of size. Folder inputs are never shuffled.
    """
    file = SharedPath(df.sparkSession, path)
    if not file.is_file():
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, file.size() // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions) if num_partitions > 2 * file.row_groups() else df
    )
