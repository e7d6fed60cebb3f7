"""Hashtag usage metrics. Hashtags are lowercased; null and empty values are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    median,
    row_number,
    unix_date,
    when,
)

from feedtide.functions.text import normalize_hashtags
from feedtide.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    utc_day,
    utc_hour,
)
from feedtide.operators.rows import filter_not_null, sum_if
from feedtide.operators.skew import SkewAwareLookup, top_n_per_group


def explode_hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` and ``hashtag`` for each occurrence, including duplicates in a post."""
    exploded = posts.select(*columns, explode("hashtags").alias("hashtag"))
    return exploded.where(col("hashtag") != "").withColumn("hashtag", lower("hashtag"))


def get_distinct_post_hashtags(posts: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``hashtag``) pairs across all versions of each post."""
    return explode_hashtags(filter_not_null(posts, "id"), "id").distinct()


def count_hashtags_by_hour(posts: DataFrame, once_per_post: bool = False) -> DataFrame:
    """Count hashtag occurrences per hour. ``once_per_post`` deduplicates them within each row."""
    if once_per_post:
        posts = posts.withColumn(
            "hashtags", array_distinct(normalize_hashtags("hashtags"))
        )
    occurrences = explode_hashtags(posts, utc_hour("created_at").alias("hour"))
    return occurrences.groupBy("hour", "hashtag").agg(count("*").alias("posts_count"))


def get_top_hashtags(posts: DataFrame, top_n: int = 30, min_uses: int = 1) -> DataFrame:
    """Rank the ``top_n`` hashtags used at least ``min_uses`` times, breaking ties by code point."""
    sort_order = [desc("n"), asc("hashtag")]
    totals = explode_hashtags(posts).groupBy("hashtag").agg(count("*").alias("n"))
    top_hashtags = totals.where(col("n") >= min_uses).orderBy(*sort_order).limit(top_n)
    return top_hashtags.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank"), "hashtag", "n"
    )


def find_rising_hashtags(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top hashtags by user growth over the previous week's daily mean.

    Counting distinct users rather than occurrences stops a single bot from creating a trend.
    Add-one smoothing (one user per day on both sides) keeps the ratio finite for new hashtags.
    """
    occurrences = explode_hashtags(
        filter_not_null(posts, "created_at", "username"),
        utc_day("created_at").alias("day"),
        "username",
    )
    daily_users = occurrences.groupBy("day", "hashtag").agg(
        count_distinct("username").alias("n_users")
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy(unix_date("day"))
    prior_user_days = F.sum("n_users").over(
        hashtag_window.rangeBetween(-DAYS_PER_WEEK, -1)
    )
    growth = daily_users.withColumn(
        "prior_user_days", coalesce(prior_user_days, lit(0))
    ).withColumn(
        "rise",
        DAYS_PER_WEEK * (col("n_users") + 1) / (col("prior_user_days") + DAYS_PER_WEEK),
    )
    ranked = top_n_per_group(
        growth, ["day"], [desc("rise"), desc("n_users"), "hashtag"], top_n
    )
    return ranked.select("day", "rank", "hashtag", "n_users", "prior_user_days", "rise")


def detect_bursts(
    posts: DataFrame, factor: int = 5, min_users: int = 3, min_hours: int = 6
) -> DataFrame:
    """Detect runs of consecutive hours in which a hashtag's user count spikes above its baseline.

    The baseline is the mean user count over the hours with sufficient coverage in the previous 24.
    A burst hour must reach both ``factor`` times the baseline and ``min_users``, which stops every
    new hashtag from being flagged. Hours with fewer than ``min_hours`` baseline hours are skipped.
    Window functions run on hourly aggregates.
    """
    valid_posts = filter_not_null(posts, "created_at", "username")
    occurrences = explode_hashtags(
        valid_posts, to_epoch_hour("created_at").alias("hour"), "username"
    )
    hourly_counts = occurrences.groupBy("hashtag", "hour").agg(
        count("*").alias("n_uses"), count_distinct("username").alias("n_users")
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy("hour")
    prior_user_hours = sum_if(col("collected"), "n_users").over(
        hashtag_window.rangeBetween(-HOURS_PER_DAY, -1)
    )
    n_hours = col("collected_before")
    threshold = when(
        n_hours >= min_hours,
        greatest(lit(min_users), factor * prior_user_hours / n_hours),
    )
    with_coverage = SkewAwareLookup(
        _compute_hourly_coverage(valid_posts), "hour"
    ).join_to(hourly_counts, skewed=False)
    burst_hours = with_coverage.withColumn("needed", threshold).where(
        col("n_users") >= col("needed")
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    runs = burst_hours.withColumn(
        "run", col("hour") - row_number().over(hashtag_window)
    )
    bursts = runs.groupBy("hashtag", "run").agg(
        from_epoch_hour(F.min("hour")).alias("burst_start"),
        from_epoch_hour(F.max("hour") + 1).alias("burst_end"),
        F.sum("n_uses").alias("n_uses"),
        F.max("n_users").alias("peak_users"),
    )
    return bursts.drop("run")


def _compute_hourly_coverage(posts: DataFrame) -> DataFrame:
    """Flag hours with at least 25% of the median volume, and count those in the previous 24."""
    hourly_counts = posts.groupBy(to_epoch_hour("created_at").alias("hour")).count()
    is_collected = 4 * col("count") >= median("count").over(Window.partitionBy())
    lookback_window = Window.orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    coverage = hourly_counts.select("hour", is_collected.alias("collected"))
    return coverage.withColumn(
        "collected_before", count_if("collected").over(lookback_window)
    )
