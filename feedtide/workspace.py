"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here depends on an executor's own disk or memory, so a job outlives lost executors.
"""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedtide.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_temporary_root().name


@functools.cache
def _get_temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedtide-")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path under the shared root."""
    return f"{get_shared_root(spark)}/feedtide/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, so downstream steps do not recompute it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint_reliably``, but as Parquet, which reads much faster for many small rows."""
    path = create_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
