"""Streaming job that writes the post topic to the raw post table and per-minute metrics tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from feedtide.functions.text import text_length
from feedtide.functions.times import utc_day
from feedtide.operators.activity import count_and_mean_length
from feedtide.operators.rows import union_named_tables
from feedtide.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING, make_schema
from feedtide.sources.stores import Store, Table
from feedtide.sources.topics import EARLIEST, Topic
from feedtide.streaming.posts import RAW_POSTS, start_raw_posts
from feedtide.streaming.runner import StreamRun, run_consumers
from feedtide.streaming.windows import (
    LANGUAGE_METRICS,
    USER_METRICS,
    start_language_metrics,
    start_user_metrics,
)

STREAM_TABLES = {"raw": RAW_POSTS, "lang": LANGUAGE_METRICS, "user": USER_METRICS}

_INVENTORY_SCHEMA = make_schema(
    output=STRING, day=DATE, n_rows=LONG, posts_count=LONG, avg_length=DOUBLE
)
_OVERVIEW_SCHEMA = make_schema(
    output=STRING,
    window_start=TIMESTAMP,
    group_key=STRING,
    posts_count=LONG,
    avg_length=DOUBLE,
)


def run_post_stream(
    topic: Topic,
    store: Store,
    run: StreamRun,
    starting_offsets: str = EARLIEST,
    lateness: timedelta | None = None,
) -> None:
    """Stream ``topic`` into all three tables. If any query fails, all stop and the error is raised.

    Each query resumes from its own checkpoint after a restart. The raw table receives every
    message, as do the metrics unless ``lateness`` is set to bound their state.
    """
    consumers = (
        start_raw_posts,
        partial(start_language_metrics, lateness=lateness),
        partial(start_user_metrics, lateness=lateness),
    )
    run_consumers(topic, store, run, consumers, starting_offsets)


def compact_stream_tables(store: Store) -> list[str]:
    """Compact all three tables and drop superseded windows. Safe while the stream is running.

    Returns the obsolete folders left by earlier runs, which are no longer read and can be deleted
    by their owner. Obsolete folders written by the current run are deleted here.
    """
    for table in STREAM_TABLES.values():
        store.consolidate(table)
    return [
        path
        for table in STREAM_TABLES.values()
        for path in store.discard_obsolete(table)
    ]


def read_stream_inventory(store: Store) -> DataFrame:
    """Summarise all stored rows per table and UTC day, including superseded window versions."""

    def aggregate_by_day(table: Table, *agg_exprs: Column) -> DataFrame:
        by_day = store.read_batches(table).groupBy(
            utc_day(table.time_column).alias("day")
        )
        return by_day.agg(count("*").alias("n_rows"), *agg_exprs)

    avg_length = avg("avg_length").alias("avg_length")
    outputs = {
        "raw": aggregate_by_day(
            RAW_POSTS, avg(text_length("content_txt")).alias("avg_length")
        ),
        "lang": aggregate_by_day(
            LANGUAGE_METRICS, F.sum("posts_count").alias("posts_count"), avg_length
        ),
        "user": aggregate_by_day(USER_METRICS, avg_length),
    }
    return union_named_tables(outputs, _INVENTORY_SCHEMA)


def read_stream_overview(store: Store) -> DataFrame:
    """Union the raw table's post count and mean length with the current metrics of every window."""
    outputs = {
        "raw": store.read(RAW_POSTS).agg(*count_and_mean_length("avg_length")),
        "lang": store.read(LANGUAGE_METRICS).withColumn("group_key", col("lang")),
        "user": store.read(USER_METRICS).withColumn("group_key", col("username")),
    }
    return union_named_tables(outputs, _OVERVIEW_SCHEMA)
