"""Filtering, deduplication and upserts for the append-only post history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from feedtide.functions.text import text_length
from feedtide.operators.messages import parse_messages
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import SkewAwareLookup
from feedtide.schemas import POST_SCHEMA
from feedtide.workspace import checkpoint_reliably

# The history has no version column. Engagement counts only increase, so the row with the highest
# counts is treated as the latest; the remaining columns are deterministic tie-breakers.
_VERSION_ORDER_COLUMNS = (
    "favourites",
    "reblogs",
    "created_at",
    "content_txt",
    "username",
    "lang",
    "user_id",
    "content_html",
    "hashtags",
)


def filter_by_date_range(
    posts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter posts to an inclusive UTC date range, using a predicate that supports pushdown."""
    start = lit(f"{start_date.isoformat()}T00:00:00Z").cast("timestamp_ltz")
    end = lit(f"{end_date.isoformat()}T23:59:59.999999Z").cast("timestamp_ltz")
    return posts.where(col("created_at").between(start, end))


def get_latest_versions(posts: DataFrame) -> DataFrame:
    """Return the latest row per post id, with its row count before deduplication as ``n_rows``."""
    latest_row = F.max(struct(*_VERSION_ORDER_COLUMNS)).alias("row")
    latest_posts = (
        filter_not_null(posts, "id")
        .groupBy("id")
        .agg(latest_row, count("*").alias("n_rows"))
    )
    return latest_posts.select("id", "row.*", "n_rows").select(
        *POST_SCHEMA.names, "n_rows"
    )


def merge_messages(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest message for each id into ``posts``, replacing all its existing rows.

    ``action`` marks each row as ``kept``, ``updated`` or ``inserted``. Upserted rows retain their
    ``msg_offset`` so that an older message cannot overwrite them in a later merge.
    """
    columns = [*POST_SCHEMA.names, "msg_offset"]
    if "msg_offset" not in posts.columns:
        posts = posts.withColumn("msg_offset", lit(None).cast("long"))
    messages = filter_not_null(parse_messages(records), "id")
    incoming = checkpoint_reliably(
        _get_latest_per_id(messages.withColumn("is_stored", lit(False)))
    )
    incoming_ids = SkewAwareLookup(incoming.select("id"), "id")

    unmatched_posts = incoming_ids.join_to(posts.select(*columns), "left_anti")
    matched_posts = incoming_ids.join_to(posts.select(*columns), "left_semi")
    upserts = _get_latest_per_id(
        matched_posts.withColumn("is_stored", lit(True)).unionByName(incoming)
    )
    action = when(col("is_stored"), "updated").otherwise("inserted").alias("action")
    return unmatched_posts.withColumn("action", lit("kept")).unionByName(
        upserts.select(*columns, action)
    )


def _get_latest_per_id(df: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*POST_SCHEMA.names, "msg_offset"), "msg_offset").alias(
        "post"
    )
    latest_posts = df.groupBy("id").agg(
        latest_row, bool_or("is_stored").alias("is_stored")
    )
    return latest_posts.select("post.*", "is_stored")


def summarise_day_partitions(archive: DataFrame) -> DataFrame:
    """Summarise each ``day`` partition of an archive for reconciliation against its source."""
    return archive.groupBy("day").agg(
        count("*").alias("posts_count"),
        count_distinct("id").alias("n_ids"),
        F.sum(text_length("content_txt")).alias("n_chars"),
        F.sum(zeroifnull(array_size("hashtags"))).alias("n_tags"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
