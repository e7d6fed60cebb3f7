"""Streaming user reports: active users and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.text import text_length
from feedtide.functions.times import to_micros
from feedtide.operators.activity import MIN_POSTS, count_and_mean_length
from feedtide.operators.messages import parse_messages
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import top_n_per_group
from feedtide.schemas import DOUBLE, TIMESTAMP, LONG, STRING, make_schema
from feedtide.sources.stores import Store, Table
from feedtide.streaming.order import foreach_ordered_batch
from feedtide.streaming.runner import StreamRun

ACTIVE_USER_TOTALS = Table(
    "active_user_totals",
    make_schema(username=STRING, posts_count=LONG, avg_len=DOUBLE),
    batched=True,
    key=("username",),
)
ACTIVE_USER_ANNOUNCEMENTS = Table(
    "active_user_announcements",
    make_schema(username=STRING, active_offset=LONG, active_at=TIMESTAMP),
    batched=True,
)
PARTIAL_SESSIONS = Table(
    "session_pieces",
    make_schema(
        username=STRING,
        slot=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        posts_count=LONG,
        n_chars=LONG,
    ),
    batched=True,
    key=("username", "slot"),
)

SESSION_GAP = timedelta(minutes=30)


def start_active_users(
    records: DataFrame, store: Store, run: StreamRun, min_posts: int = MIN_POSTS
) -> StreamingQuery:
    """Maintain totals for active users, and emit an event when a user reaches ``min_posts``.

    The state is a plain running aggregate with map-side partial aggregation. Its updated rows are
    unioned with the batch's messages to identify the message that reached the threshold.
    """
    posts = filter_not_null(
        parse_messages(records, ["username", "content_txt"]), "username"
    )
    totals = posts.groupBy("username").agg(*count_and_mean_length("avg_len"))
    active_users = totals.where(col("posts_count") >= min_posts)

    def write_active_users(batch_df: DataFrame, batch_id: int) -> None:
        store.write_batch(
            ACTIVE_USER_ANNOUNCEMENTS,
            _find_threshold_crossings(batch_df, min_posts),
            batch_id,
        )
        store.write_batch(
            ACTIVE_USER_TOTALS, filter_not_null(batch_df, "posts_count"), batch_id
        )

    combined = posts.drop("content_txt").unionByName(
        active_users, allowMissingColumns=True
    )
    return foreach_ordered_batch(
        run, records, combined, ACTIVE_USER_TOTALS.name, write_active_users
    )


def _find_threshold_crossings(batch_df: DataFrame, min_posts: int) -> DataFrame:
    """Find the message at which each user reached ``min_posts``, given messages and totals."""
    previous_count = F.max("posts_count") - count("msg_offset")
    threshold_ranks = batch_df.groupBy("username").agg(
        (min_posts - previous_count).alias("deciding_rank")
    )
    first_messages = top_n_per_group(
        filter_not_null(batch_df, "msg_offset"), ["username"], ["msg_offset"], min_posts
    )
    return (
        first_messages.join(threshold_ranks.hint("merge"), "username")
        .where(col("rank") == col("deciding_rank"))
        .withColumnsRenamed({"msg_offset": "active_offset", "appended_at": "active_at"})
    )


def read_active_users(store: Store) -> DataFrame:
    """Return each active user's current totals, with their activation offset and timestamp."""
    return store.read(ACTIVE_USER_TOTALS).join(
        store.read(ACTIVE_USER_ANNOUNCEMENTS), "username"
    )


def start_sessions(
    records: DataFrame, store: Store, run: StreamRun, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain partial sessions for ``read_sessions`` to merge. Late posts are never dropped.

    Event time is split into buckets of length ``gap``, so a user's posts in one bucket always
    share a session. Each partial session is an ordinary aggregate: a late post updates one row,
    and with the default gap even a nonstop bot produces only 48 rows a day.
    """
    posts = parse_messages(records, ["created_at", "username", "content_txt"])
    time_bucket = floor(unix_micros("created_at") / to_micros(gap)).alias("slot")
    partial_sessions = (
        filter_not_null(posts, "created_at", "username")
        .groupBy("username", time_bucket)
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("posts_count"),
            F.sum(text_length("content_txt")).alias("n_chars"),
        )
    )
    return run.into_table(partial_sessions, store, PARTIAL_SESSIONS)


def read_sessions(store: Store, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each user's current sessions. ``gap`` must be at least the stream's gap."""
    user_window = Window.partitionBy("username").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(user_window)
    )
    partial_sessions = store.read(PARTIAL_SESSIONS).withColumn(
        "after_pause", idle_micros > to_micros(gap)
    )
    sessionized = partial_sessions.withColumn(
        "session", count_if("after_pause").over(user_window)
    )
    sessions = sessionized.groupBy("username", "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("posts_count").alias("posts_count"),
        (F.sum("n_chars") / F.sum("posts_count")).alias("avg_length"),
    )
    return sessions.drop("session")
