"""Sketch-based estimates stay within tolerance of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import array, col, floor, lit, log2, timestamp_seconds

from feedtide.operators import sketches
from feedtide.plans.activity import approx_active_users, approx_length_quantiles
from feedtide.plans.hashtags import approx_hashtag_reach
from tests.support import assert_same_rows, timestamp_at, read_input_rows, collect_rows


def read_posts_with_authors(data_dir):
    posts = read_input_rows(data_dir, "stored_posts")
    return [
        post for post in posts if post["created_at"] and post["username"] is not None
    ]


def is_within_tolerance(estimate, exact, tolerance):
    return estimate >= 1 and abs(estimate - exact) <= max(2, tolerance * exact)


def test_approx_active_users_per_day_and_language(spark, any_data):
    usernames_by_day_lang = defaultdict(list)
    for post in read_posts_with_authors(any_data):
        usernames_by_day_lang[post["created_at"].date(), post["lang"]].append(
            post["username"]
        )
    rows = collect_rows(approx_active_users(spark, any_data))
    assert len(rows) == len(usernames_by_day_lang)
    for row in rows:
        usernames = usernames_by_day_lang[row["day"], row["lang"]]
        assert row["posts_count"] == len(usernames)
        assert is_within_tolerance(row["approx_users"], len(set(usernames)), 0.05)


def test_approx_hashtag_reach_over_rolling_seven_days(spark, any_data):
    usernames_by_tag_day = defaultdict(list)
    for post in read_posts_with_authors(any_data):
        for tag in filter(None, post["hashtags"] or []):
            usernames_by_tag_day[tag.lower(), post["created_at"].date()].append(
                post["username"]
            )
    rows = collect_rows(approx_hashtag_reach(spark, any_data))
    assert len(rows) == len(usernames_by_tag_day)
    for row in rows:
        daily_users = [
            usernames_by_tag_day.get((row["hashtag"], row["day"] - timedelta(lag)), [])
            for lag in range(7)
        ]
        assert row["n_uses"] == len(daily_users[0])
        assert is_within_tolerance(
            row["approx_users_7d"], len(set().union(*daily_users)), 0.06
        )


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    # Nine days with 40,000 active users each, half of whom overlap with the previous day.
    day = floor(col("id") / 40_000)
    posts_df = spark.range(360_000).select(
        timestamp_seconds(day * 86_400 + timestamp_at().timestamp()).alias(
            "created_at"
        ),
        (col("id") - day * 20_000).cast("string").alias("username"),
        lit("en").alias("lang"),
        array(lit("Tag")).alias("hashtags"),
    )
    for row in collect_rows(sketches.estimate_daily_users(posts_df)):
        assert is_within_tolerance(row["approx_users"], 40_000, 0.05)
    sketches_df = sketches.build_hashtag_day_sketches(posts_df)
    assert all(len(row["users"]) < 17 * 1024 for row in collect_rows(sketches_df))
    for day_index, row in enumerate(
        collect_rows(sketches.estimate_weekly_reach(sketches_df).orderBy("day"))
    ):
        assert is_within_tolerance(
            row["approx_users_7d"], 40_000 + 20_000 * min(day_index, 6), 0.06
        )


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    posts_df = spark.range(30_000, numPartitions=1).select(
        lit(timestamp_at()).alias("created_at"),
        col("id").cast("string").alias("username"),
        floor(log2(col("id") + 1)).cast("string").alias("lang"),
    )
    expected_df = sketches.estimate_daily_users(posts_df).withColumn(
        "posts_count", 2 * col("posts_count")
    )
    assert_same_rows(
        sketches.estimate_daily_users(posts_df.union(posts_df).repartition(5)),
        collect_rows(expected_df),
    )


def test_approx_length_quantiles(spark, any_data):
    lengths_by_lang = defaultdict(list)
    for post in read_input_rows(any_data, "stored_posts"):
        lengths_by_lang[post["lang"]].append(len(post["content_txt"] or ""))
    rows = collect_rows(approx_length_quantiles(spark, any_data))
    assert Counter(row["lang"] for row in rows) == Counter(lengths_by_lang.keys())
    for row in rows:
        sorted_lengths, n = sorted(lengths_by_lang[row["lang"]]), len(
            lengths_by_lang[row["lang"]]
        )
        assert (row["posts_count"], row["max_len"]) == (n, sorted_lengths[-1])
        for column, quantile in [("p50_len", 0.5), ("p90_len", 0.9), ("p99_len", 0.99)]:
            ranks = [
                rank
                for rank, length in enumerate(sorted_lengths, 1)
                if length == row[column]
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1
