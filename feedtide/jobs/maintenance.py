"""Maintenance jobs for the post history: compaction, upserts, archiving and report refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, shiftright, zeroifnull

from feedtide.functions.text import text_length
from feedtide.functions.times import utc_day
from feedtide.operators.activity import compute_language_window_metrics
from feedtide.operators.history import (
    merge_messages,
    get_latest_versions,
    filter_by_date_range,
)
from feedtide.operators.messages import parse_messages
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import SkewAwareLookup, join_null_safe
from feedtide.schemas import (
    DATE,
    INT,
    LONG,
    POST_SCHEMA,
    STRING,
    extend_schema,
    make_schema,
)
from feedtide.sources.layouts import DayPartitionedTable
from feedtide.sources.stores import Store, Table, create_empty_df
from feedtide.sources.topics import to_partitioned_records
from feedtide.sources.versions import VersionFolders
from feedtide.streaming.backfill import BackfilledMetrics
from feedtide.streaming.windows import LANGUAGE_METRICS
from feedtide.workspace import checkpoint_reliably

COMPACTED_POSTS = Table("posts_compacted", extend_schema(POST_SCHEMA, n_rows=LONG))
POSTS_WITHOUT_ID = Table("posts_without_id", POST_SCHEMA)

_MERGED_POST_SCHEMA = extend_schema(POST_SCHEMA, msg_offset=LONG, action=STRING)
_ARCHIVE_TABLE = Table("posts_by_day", extend_schema(POST_SCHEMA, day=DATE))
# Each day partition holds two row types so that they are committed together: per-language sums,
# and bitmaps of the offsets included in those sums (one per offset block of a topic partition).
_PARTIAL_SUMS_SCHEMA = make_schema(
    lang=STRING, posts_count=LONG, n_new=LONG, n_chars=LONG
)
_DAILY_REPORT_TABLE = Table(
    "languages_by_day",
    extend_schema(
        _PARTIAL_SUMS_SCHEMA, partition_no=INT, block=LONG, counted=LONG, day=DATE
    ),
)
_BLOCK_KEYS = ["day", "partition_no", "block"]


def compact_history(posts: DataFrame, destination: Store) -> None:
    """Write the latest version of each post; rows with a null id go to a separate table."""
    destination.replace(COMPACTED_POSTS, get_latest_versions(posts))
    destination.replace(POSTS_WITHOUT_ID, posts.where(col("id").isNull()))


def upsert_messages(
    records: DataFrame, folder: str, initial_posts: DataFrame
) -> DataFrame:
    """Upsert topic records into the store snapshot in ``folder`` and return the new version.

    The first upsert starts from ``initial_posts``, which is never modified; later ones start from
    the latest complete version.
    """
    spark = records.sparkSession
    versions = VersionFolders(spark, folder)
    reader = spark.read.schema(_MERGED_POST_SCHEMA)
    latest_path = versions.latest()
    merged = merge_messages(
        reader.parquet(latest_path) if latest_path else initial_posts, records
    )
    return reader.parquet(versions.add(merged.write.parquet))


def backfill_language_metrics(posts: DataFrame, store: Store) -> None:
    """Backfill language metrics from stored posts, replacing existing values for the same windows.

    Posts that arrive on the stream later are added to the backfilled windows.
    """
    BackfilledMetrics(store, LANGUAGE_METRICS).backfill(
        compute_language_window_metrics(posts)
    )


class DailyPostArchive:
    """Post history partitioned by UTC day, with a separate partition for null timestamps."""

    def __init__(self, folder: str) -> None:
        self._folders = DayPartitionedTable(folder, _ARCHIVE_TABLE)

    def write(self, posts: DataFrame) -> None:
        """Overwrite the entire archive."""
        self._folders.replace(posts.withColumn("day", utc_day("created_at")))

    def rewrite_day(self, posts: DataFrame, day: date) -> None:
        """Overwrite the ``day`` partition with its rows in ``posts``; a no-op if there are none."""
        day_posts = filter_by_date_range(posts, day, day)
        self._folders.replace_days(day_posts.withColumn("day", utc_day("created_at")))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the archived posts, including the ``day`` partition column."""
        return self._folders.read(spark)


class DailyLanguageReport:
    """Post count and mean length per day and language, updated incrementally from the topic."""

    def __init__(self, folder: str) -> None:
        self._folders = DayPartitionedTable(folder, _DAILY_REPORT_TABLE)

    def build(self, posts: DataFrame) -> None:
        """Rebuild the entire report from the stored ``posts``."""
        sums = _aggregate_partial_sums(_to_partial_sums(posts, is_new=False))
        empty_df = create_empty_df(posts.sparkSession, _DAILY_REPORT_TABLE.schema)
        self._folders.replace(empty_df.unionByName(sums, allowMissingColumns=True))

    def add(self, records: DataFrame) -> None:
        """Merge topic records into the report, rewriting only the affected day partitions.

        Each day tracks the exact offsets processed per topic partition, using about one bit per
        offset. Updates are therefore idempotent, and records may arrive in any order.
        """
        dedup_keys = ["partition_no", "partition_offset"]
        messages = parse_messages(
            to_partitioned_records(records),
            ["created_at", "lang", "content_txt"],
            dedup_keys,
        )
        incoming = checkpoint_reliably(
            _to_partial_sums(messages, is_new=True)
            .dropDuplicates(dedup_keys)
            .withColumn("block", shiftright("partition_offset", 6))
            .withColumn("bit", expr("shiftleft(1L, int(partition_offset & 63))"))
        )
        existing = _filter_to_affected_days(
            self._folders.read(records.sparkSession), incoming
        )
        bitmaps = filter_not_null(existing, "counted").select(*_BLOCK_KEYS, "counted")
        joined = join_null_safe(incoming, bitmaps, _BLOCK_KEYS, "left")
        unprocessed = checkpoint_reliably(
            joined.where(zeroifnull("counted").bitwiseAND(col("bit")) == 0)
        )

        increments = unprocessed.withColumn("counted", col("bit")).select(
            *existing.columns
        )
        combined = _filter_to_affected_days(existing, unprocessed).unionByName(
            increments
        )
        by_block = filter_not_null(combined, "counted").groupBy(*_BLOCK_KEYS)
        merged_bitmaps = by_block.agg(bit_or("counted").alias("counted"))
        self._folders.replace_days(
            _aggregate_partial_sums(combined).unionByName(
                merged_bitmaps, allowMissingColumns=True
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the report; ``n_new`` is the part of ``posts_count`` that came from the topic."""
        avg_len = (col("n_chars") / col("posts_count")).alias("avg_len")
        sums = filter_not_null(self._folders.read(spark), "posts_count")
        return sums.select("day", "lang", "posts_count", "n_new", avg_len)


def _to_partial_sums(posts: DataFrame, is_new: bool) -> DataFrame:
    count_cols = {"posts_count": lit(1), "n_new": lit(int(is_new))}
    derived_cols = {"n_chars": text_length("content_txt"), "day": utc_day("created_at")}
    return posts.withColumns(count_cols | derived_cols).drop(
        "created_at", "content_txt"
    )


def _aggregate_partial_sums(partial_sums: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("posts_count", "n_new", "n_chars")]
    return (
        filter_not_null(partial_sums, "posts_count").groupBy("day", "lang").agg(*totals)
    )


def _filter_to_affected_days(report: DataFrame, messages: DataFrame) -> DataFrame:
    affected_days = SkewAwareLookup(
        messages.select("day").distinct(), "day", nulls_match=True
    )
    return affected_days.join_to(report, "left_semi", skewed=False)
