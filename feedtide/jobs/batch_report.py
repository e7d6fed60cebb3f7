"""Batch job that builds six report tables on users, hashtags, days and languages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    inline_outer,
    lit,
    struct,
    transform,
)

from feedtide.functions.text import text_length, normalize_hashtags
from feedtide.functions.times import utc_day, utc_hour
from feedtide.operators.activity import MIN_POSTS
from feedtide.operators.rows import union_named_tables
from feedtide.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING, make_schema
from feedtide.session import run_concurrently
from feedtide.sources.stores import Store, Table
from feedtide.workspace import checkpoint_reliably

ACTIVE_USERS = Table(
    "active_users", make_schema(username=STRING, posts_count=LONG, avg_len=DOUBLE)
)
HASHTAG_BY_HOUR = Table(
    "hashtag_by_hour", make_schema(hour=TIMESTAMP, hashtag=STRING, posts_count=LONG)
)
TOP_HASHTAG = Table("top_hashtag", make_schema(hashtag=STRING, posts_count=LONG))
POSTS_PER_DAY = Table("posts_per_day", make_schema(day=DATE, posts_count=LONG))
AVG_LEN_PER_DAY = Table("avg_len_per_day", make_schema(day=DATE, avg_len=DOUBLE))
LANG_PER_DAY = Table(
    "lang_per_day", make_schema(day=DATE, lang=STRING, posts_count=LONG)
)
REPORTS = (
    ACTIVE_USERS,
    HASHTAG_BY_HOUR,
    TOP_HASHTAG,
    POSTS_PER_DAY,
    AVG_LEN_PER_DAY,
    LANG_PER_DAY,
)

_OVERVIEW_SCHEMA = make_schema(
    report=STRING,
    day=DATE,
    hour=TIMESTAMP,
    group_key=STRING,
    posts_count=LONG,
    avg_len=DOUBLE,
)


def run_batch_report(
    posts: DataFrame, destination: Store, min_posts: int = MIN_POSTS
) -> None:
    """Rebuild and overwrite the six report tables from the post history.

    The history is scanned once into checkpointed pre-aggregates that all reports derive from, so
    they reflect the same snapshot even while a stream appends to the history.
    """
    reports = _build_reports(checkpoint_reliably(_preaggregate_posts(posts)), min_posts)
    run_concurrently(
        posts.sparkSession, lambda item: destination.replace(*item), reports.items()
    )


def _preaggregate_posts(posts: DataFrame) -> DataFrame:
    """Count posts and characters by user, by hour and language, and by hour and hashtag."""

    def make_group_key(dimension: str, hour: Column, key: Column) -> Column:
        return struct(
            lit(dimension).alias("kind"), hour.alias("hour"), key.alias("key")
        )

    hour = utc_hour("created_at")
    user_key = make_group_key("username", lit(None), col("username"))
    language_key = make_group_key("lang", hour, col("lang"))
    hashtag_keys = transform(
        normalize_hashtags("hashtags"), lambda tag: make_group_key("hashtag", hour, tag)
    )
    group_keys = concat(array(user_key, language_key), hashtag_keys)
    keyed_posts = posts.select(
        text_length("content_txt").alias("length"), group_keys.alias("entries")
    )
    return (
        keyed_posts.select("length", inline_outer("entries"))
        .groupBy("kind", "hour", "key")
        .agg(count("*").alias("n"), F.sum("length").alias("n_chars"))
    )


def _build_reports(preaggregates: DataFrame, min_posts: int) -> dict[Table, DataFrame]:
    def aggregate_dimension(dimension: str, *group_cols: Column | str) -> DataFrame:
        dimension_counts = preaggregates.where(
            col("kind") == dimension
        ).withColumnRenamed("key", dimension)
        return dimension_counts.groupBy(*group_cols).agg(
            F.sum("n").alias("posts_count"),
            (F.sum("n_chars") / F.sum("n")).alias("avg_len"),
        )

    day = utc_day("hour").alias("day")
    hashtag_order = [desc("posts_count"), "hashtag"]
    return {
        ACTIVE_USERS: aggregate_dimension("username", "username").where(
            col("posts_count") >= min_posts
        ),
        HASHTAG_BY_HOUR: aggregate_dimension("hashtag", "hour", "hashtag"),
        TOP_HASHTAG: aggregate_dimension("hashtag", "hashtag")
        .orderBy(*hashtag_order)
        .limit(1),
        POSTS_PER_DAY: aggregate_dimension("lang", day),
        AVG_LEN_PER_DAY: aggregate_dimension("lang", day),
        LANG_PER_DAY: aggregate_dimension("lang", day, "lang"),
    }


def read_report_overview(store: Store) -> DataFrame:
    """Union all six reports, with the user, hashtag or language as ``group_key``."""
    column_renames = dict.fromkeys(("username", "hashtag", "lang"), "group_key")
    reports = {
        table.name: store.read(table).withColumnsRenamed(column_renames)
        for table in REPORTS
    }
    return union_named_tables(reports, _OVERVIEW_SCHEMA)
