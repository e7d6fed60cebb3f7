"""Per-user posting cadence. Short, regular gaps and high peak rates are typical of bots."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from feedtide.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from feedtide.operators.activity import MIN_POSTS
from feedtide.operators.ordered import value_at, with_running, with_running_unsplit
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import HotKeys

_RunningAggregator = Callable[..., DataFrame]


def compute_posting_cadence(posts: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """Return each active user's exact median gap, longest gap and peak rolling 60-minute count.

    Non-skewed users need a single shuffle for all steps. Hot keys, the high-volume accounts this
    report targets, go through the same steps with their posts split across many partitions.
    """
    if min_posts < 2:
        raise ValueError("a gap needs at least two posts")
    post_times = filter_not_null(posts, "username", "id", "created_at").select(
        "username", "id", unix_micros("created_at").alias("written")
    )
    hot_users = HotKeys(post_times, "username")
    regular_posts, skewed_posts = hot_users.divide(post_times)
    user_stats = _compute_cadence_stats(
        regular_posts.repartition("username"), with_running_unsplit
    )
    if hot_users.found:
        user_stats = user_stats.unionByName(
            _compute_cadence_stats(skewed_posts, with_running)
        )
    return user_stats.where(col("posts_count") >= min_posts)


def _compute_cadence_stats(
    post_times: DataFrame, add_running_aggs: _RunningAggregator
) -> DataFrame:
    gaps = add_running_aggs(
        _count_gaps(_build_user_timeline(post_times, add_running_aggs)),
        ["username"],
        "gap",
        sums=["n"],
    )
    middle_gaps = [
        value_at("gap", floor((col("n_total") + offset) / 2)) for offset in (1, 2)
    ]
    return gaps.groupBy("username").agg(
        (F.sum("n") + 1).alias("posts_count"),
        ((middle_gaps[0] + middle_gaps[1]) / (2 * MICROS_PER_SECOND)).alias(
            "median_gap_s"
        ),
        (F.max("gap") / MICROS_PER_SECOND).alias("longest_gap_s"),
        F.max("last_hour").alias("peak_hour_posts"),
    )


def _build_user_timeline(
    post_times: DataFrame, add_running_aggs: _RunningAggregator
) -> DataFrame:
    """Return the post count, preceding gap and trailing-hour count per user and post timestamp.

    Each post emits a +1 event at its timestamp and a -1 event an hour later, so the running
    sum of these deltas is the number of posts in the trailing hour.
    """
    entry_event = struct(col("written").alias("at"), lit(1).alias("change"))
    exit_event = struct(
        (col("written") + MICROS_PER_HOUR).alias("at"), lit(-1).alias("change")
    )
    deltas = (
        post_times.distinct()
        .select("username", inline(array(entry_event, exit_event)))
        .groupBy("username", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_posts"),
        )
        .withColumn("posted", when(col("n_posts") > 0, col("at")))
    )
    cumulative = add_running_aggs(
        deltas, ["username"], "at", sums=["change"], maxima=["posted"]
    )
    return cumulative.where(col("n_posts") > 0).select(
        "username",
        "n_posts",
        (col("at") - col("posted_before")).alias("since_last"),
        (col("change_before") + col("change")).alias("last_hour"),
    )


def _count_gaps(timeline: DataFrame) -> DataFrame:
    """Return the frequency and peak trailing-hour post count for each user and gap length."""
    preceding_gap = struct(col("since_last").alias("gap"), lit(1).alias("n"))
    zero_gaps = struct(lit(0).alias("gap"), (col("n_posts") - 1).alias("n"))
    gaps = timeline.select(
        "username", "last_hour", inline(array(preceding_gap, zero_gaps))
    )
    return (
        gaps.where(col("gap").isNotNull() & (col("n") > 0))
        .groupBy("username", "gap")
        .agg(F.sum("n").alias("n"), F.max("last_hour").alias("last_hour"))
    )
