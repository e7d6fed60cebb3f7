"""Approximate distinct counts and quantiles using sketches with bounded memory per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from feedtide.functions.text import text_length
from feedtide.functions.times import DAYS_PER_WEEK, utc_day
from feedtide.operators.hashtags import explode_hashtags
from feedtide.operators.rows import filter_not_null
from feedtide.schemas import BINARY, DATE, LONG, STRING, make_schema

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000

HASHTAG_DAY_SKETCH = make_schema(hashtag=STRING, day=DATE, n_uses=LONG, users=BINARY)


def _user_sketch() -> Column:
    # Hash first, because the sketch would otherwise skip empty usernames.
    return hll_sketch_agg(xxhash64("username"), _LOG2_REGISTERS)


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_daily_users(posts: DataFrame) -> DataFrame:
    """Compute the exact post count and approximate distinct user count per day and language."""
    valid_posts = filter_not_null(posts, "created_at", "username")
    return valid_posts.groupBy(utc_day("created_at").alias("day"), "lang").agg(
        count("*").alias("posts_count"),
        _estimate_cardinality(_user_sketch()).alias("approx_users"),
    )


def build_hashtag_day_sketches(posts: DataFrame) -> DataFrame:
    """Compute the occurrence count and a mergeable HLL sketch of users per hashtag and day."""
    occurrences = explode_hashtags(
        filter_not_null(posts, "created_at", "username"),
        utc_day("created_at").alias("day"),
        "username",
    )
    return occurrences.groupBy("hashtag", "day").agg(
        count("*").alias("n_uses"), _user_sketch().alias("users")
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 7-day distinct users per hashtag from ``build_hashtag_day_sketches``."""
    hashtag_window = Window.partitionBy("hashtag").orderBy(unix_date("day"))
    merged_sketch = hll_union_agg("users").over(
        hashtag_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    rolling_sketches = sketches.withColumn("users", merged_sketch)
    reach = _estimate_cardinality(col("users")).alias("approx_users_7d")
    return rolling_sketches.select("hashtag", "day", "n_uses", reach)


def estimate_length_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of post length per language."""
    quantiles = {"p50_len": 0.5, "p90_len": 0.9, "p99_len": 0.99}
    lengths = posts.select("lang", text_length("content_txt").alias("length"))
    summary = lengths.groupBy("lang").agg(
        count("*").alias("posts_count"),
        percentile_approx("length", list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            "found"
        ),
        F.max("length").alias("max_len"),
    )
    quantile_cols = [
        col("found")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select("lang", "posts_count", *quantile_cols, "max_len")
