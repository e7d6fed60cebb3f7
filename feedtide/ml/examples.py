"""Deterministic sampling and splitting of labelled examples.

All random draws are hashes of the data and a seed. Unlike Spark's ``sample`` and ``randomSplit``,
they are not affected by row order, partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from feedtide.functions.labels import has_binary_target, target_label
from feedtide.functions.text import clean_text
from feedtide.operators.skew import get_max_rows_per_task
from feedtide.session import get_shuffle_partitions

SEED = 42
TEST_FRACTION = 0.2


def select_binary_examples(labelled: DataFrame) -> DataFrame:
    """Select ``ids``, ``label`` and ``text`` of positive and negative rows with non-null text."""
    valid = labelled.where(has_binary_target() & col("text").isNotNull())
    return valid.select("ids", target_label(), "text")


def clean_examples(examples: DataFrame) -> DataFrame:
    """Clean the ``text`` column for training."""
    return examples.withColumn("text", clean_text("text"))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seed`` and ``columns``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def _random_draw_by_id(seed: int) -> Column:
    """Return one random draw per example id, falling back to the text if the id is null."""
    return uniform(seed, "ids", when(col("ids").isNull(), col("text")))


def with_random_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``draw`` in [0, 1) that is independent for every row, including duplicates.

    Duplicate rows are counted and then numbered. To avoid skew, very large groups are numbered in
    chunks that are spread across tasks.
    """
    spark = df.sparkSession
    chunk_size = get_max_rows_per_task(df.sparkSession)
    n_copies = col("_copies")
    chunk_start = col("_first")
    groups = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    small_groups = groups.where(n_copies <= chunk_size).withColumn("_first", lit(0))
    large_groups = (
        groups.where(n_copies > chunk_size)
        .withColumn("_first", explode(sequence(lit(0), n_copies - 1, lit(chunk_size))))
        .repartition(get_shuffle_partitions(spark), "_first", *df.columns)
    )
    copy_indices = sequence(chunk_start, least(chunk_start + chunk_size, n_copies) - 1)
    numbered = small_groups.unionByName(large_groups).withColumn(
        "_copy", explode(copy_indices)
    )
    return numbered.select(
        *df.columns, uniform(seed, *df.columns, "_copy").alias("draw")
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")


def sample(examples: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Keep each example with probability ``fraction``."""
    _validate_fraction(fraction)
    if fraction == 1:
        return examples
    return with_random_draw(examples, seed).where(col("draw") < fraction).drop("draw")


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split_by_row(
    examples: DataFrame,
    fraction: float = 1.0,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``fraction`` of the examples and assign each a ``split`` of ``train`` or ``test``."""
    _validate_fraction(fraction)
    sampled = with_random_draw(examples, seed).where(col("draw") < fraction)
    return sampled.withColumn(
        "split", _split_label(col("draw") < fraction * test_fraction)
    ).drop("draw")


def split_by_id(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign a ``split`` of ``train`` or ``test``, keeping rows with the same id together."""
    return examples.withColumn(
        "split", _split_label(_random_draw_by_id(seed) < test_fraction)
    )


def with_folds(examples: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a zero-based cross-validation ``fold``, keeping rows with the same id together."""
    return examples.withColumn("fold", (_random_draw_by_id(seed) * n_folds).cast("int"))
