"""Posting activity metrics by user, time and language.

Input rows are not deduplicated, and null grouping keys form their own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    window,
    zeroifnull,
)

from feedtide.functions.text import text_length
from feedtide.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    utc_day,
    utc_week,
)
from feedtide.operators.rows import filter_not_null, sum_if
from feedtide.operators.skew import top_n_per_group
from feedtide.schemas import UNDETERMINED_LANGUAGE

# Minimum number of posts for a user to count as active.
MIN_POSTS = 5
METRIC_WINDOW = "1 minute"


def count_and_mean_length(mean_alias: str) -> list[Column]:
    """Return aggregate expressions for ``posts_count`` and the mean length of ``content_txt``."""
    return [
        count("*").alias("posts_count"),
        avg(text_length("content_txt")).alias(mean_alias),
    ]


def find_active_users(posts: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """Return the post count and mean post length of each user with at least ``min_posts`` posts."""
    user_stats = posts.groupBy("username").agg(*count_and_mean_length("avg_len"))
    return user_stats.where(col("posts_count") >= min_posts)


def compute_daily_volume(posts: DataFrame) -> DataFrame:
    """Return the post count and mean post length per day."""
    return posts.groupBy(utc_day("created_at").alias("day")).agg(
        *count_and_mean_length("avg_len")
    )


def compute_language_shares(posts: DataFrame) -> DataFrame:
    """Return each language's daily post count and share of the daily total."""
    counts = posts.groupBy(utc_day("created_at").alias("day"), "lang").agg(
        count("*").alias("posts_count")
    )
    day_total = F.sum("posts_count").over(Window.partitionBy("day"))
    return counts.withColumn("share", col("posts_count") / day_total)


def build_hourly_series(posts: DataFrame) -> DataFrame:
    """Return the post count and 24-hour moving average for every hour of each day with posts.

    Each hourly count is exploded to all hours of its day and the following 23 hours. This fills
    gaps and computes the trailing sums without sorting the series in a single partition.
    """
    timestamped_posts = filter_not_null(posts, "created_at")
    hourly_counts = timestamped_posts.groupBy(
        to_epoch_hour("created_at").alias("source")
    ).count()
    source_hour, hour = col("source"), col("hour")
    day_start = source_hour - pmod(source_hour, lit(HOURS_PER_DAY))
    exploded = hourly_counts.withColumn(
        "hour", explode(sequence(day_start, source_hour + HOURS_PER_DAY - 1))
    )
    series = exploded.groupBy("hour").agg(
        sum_if(hour == source_hour, "count").alias("posts_count"),
        (sum_if(hour >= source_hour, "count") / HOURS_PER_DAY).alias("avg_24h"),
        bool_or(hour < day_start + HOURS_PER_DAY).alias("day_has_posts"),
    )
    return series.where("day_has_posts").select(
        from_epoch_hour(hour).alias("hour"), "posts_count", "avg_24h"
    )


def compute_window_metrics(
    posts: DataFrame, key: Column | str, window_duration: str = METRIC_WINDOW
) -> DataFrame:
    """Return the post count and mean length per tumbling window and key.

    Supports batch and streaming input. Posts with a null timestamp are dropped.
    """
    grouped = posts.groupBy(window("created_at", window_duration), key)
    metrics = grouped.agg(*count_and_mean_length("avg_length"))
    return metrics.select(*window_bounds(), *metrics.columns[1:])


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def compute_language_window_metrics(
    posts: DataFrame, window_duration: str = METRIC_WINDOW
) -> DataFrame:
    """Apply ``compute_window_metrics`` per language, treating a null language as undetermined."""
    return compute_window_metrics(
        posts,
        coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        window_duration,
    )


def get_top_posts(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` posts by favourites plus reblogs, deduplicated by id."""
    engagement = zeroifnull("favourites").cast("long") + zeroifnull("reblogs")
    per_post = (
        filter_not_null(posts, "id", "created_at")
        .groupBy(utc_day("created_at").alias("day"), "id")
        .agg(F.min("username").alias("username"), F.max(engagement).alias("engagement"))
    )
    ranked = top_n_per_group(per_post, ["day"], [desc("engagement"), "id"], top_n)
    return ranked.select("day", "rank", "id", "username", "engagement")


def compute_weekly_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first post."""
    user_weeks = filter_not_null(posts, "username", "created_at").select(
        "username", utc_week("created_at").alias("week")
    )
    first_week = F.min("week").over(Window.partitionBy("username"))
    week_no = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    counts = (
        user_weeks.distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("n_users"))
    )
    # Every member posts in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_week"))
    with_cohort_size = counts.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn("retention", col("n_users") / col("cohort_size"))
