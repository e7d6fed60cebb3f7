"""Sentiment reports on scored posts. Label counts require the output of ``label_scores``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    grouping_id,
    inline,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from feedtide.functions.labels import (
    DEFAULT_BAND,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    PROBABILITY_BINS,
    NeutralBand,
    binary_label,
    label_counts,
    nan_as_null,
    probability_bin,
)
from feedtide.functions.times import DAYS_PER_WEEK, utc_day, utc_week
from feedtide.operators.activity import MIN_POSTS
from feedtide.operators.hashtags import explode_hashtags
from feedtide.operators.ordered import value_at, with_running
from feedtide.operators.rows import filter_not_null, sum_if
from feedtide.operators.skew import SkewAwareLookup

DAILY_VIEW = "sentiment_daily"

# Maps each label to its count column, in bottom-to-top stacked chart order.
_SEGMENTS = {POSITIVE: "n_pos", NEUTRAL: "n_neu", NEGATIVE: "n_neg"}
# Pseudocount added to every bin to keep the logarithm finite for empty bins.
_PRIOR_PER_BIN = 0.5


def label_scores(scores: DataFrame, band: NeutralBand = DEFAULT_BAND) -> DataFrame:
    """Derive ``label_bin`` and ``label_str`` from ``prob_pos``, and replace its NaNs with null."""
    probability = col("prob_pos")
    return scores.withColumns(
        {
            "prob_pos": nan_as_null(probability),
            "label_bin": binary_label(probability),
            "label_str": band.label(probability),
        }
    )


def compute_daily_sentiment(scores: DataFrame) -> DataFrame:
    """Compute the post count, label counts and mean probability per day."""
    return scores.groupBy(utc_day("created_at").alias("day")).agg(
        count("*").alias("n_posts"),
        *label_counts(),
        avg("prob_pos").alias("avg_prob_pos"),
    )


def create_daily_view(scores: DataFrame, name: str = DAILY_VIEW) -> DataFrame:
    """Register and return ``compute_daily_sentiment``, sorted by day, as the temp view ``name``."""
    compute_daily_sentiment(scores).orderBy("day").createOrReplaceTempView(name)
    return scores.sparkSession.table(name)


def compute_label_distribution(scores: DataFrame) -> DataFrame:
    """Compute the count and share of each label present in ``scores``."""
    return compute_label_shares(
        scores.agg(count("*").alias("n_posts"), *label_counts())
    )


def compute_label_shares(counts: DataFrame) -> DataFrame:
    """Compute the label distribution from pre-aggregated label counts, such as daily totals."""
    totals = counts.agg(
        *[F.sum(name).alias(name) for name in ("n_posts", *_SEGMENTS.values())]
    )
    labels = [
        struct(lit(label).alias("label_str"), col(count_col).alias("n"))
        for label, count_col in _SEGMENTS.items()
    ]
    nonzero_counts = totals.select("n_posts", inline(array(*labels))).where(
        col("n") > 0
    )
    return nonzero_counts.select(
        "label_str", "n", (col("n") / col("n_posts")).alias("share")
    )


def build_stacked_bar_segments(daily_counts: DataFrame) -> DataFrame:
    """Build three stacked bar segments per non-null day from ``compute_daily_sentiment`` output."""
    segments, bottom = [], lit(0).cast("long")
    for label, count_col in _SEGMENTS.items():
        top = bottom + col(count_col)
        segments.append(
            struct(
                lit(label).alias("label_str"),
                col(count_col).alias("n"),
                bottom.alias("stack_bottom"),
                top.alias("stack_top"),
            )
        )
        bottom = top
    return filter_not_null(daily_counts, "day").select("day", inline(array(*segments)))


def compute_dashboard_totals(scores: DataFrame) -> DataFrame:
    """Compute post count, user count and mean probability over a cube of day, language and label.

    ``totalled`` is the grouping ID, a bitmask of rolled-up dimensions: day 4, language 2, label 1.
    Scores are pre-aggregated per user before the cube expands each row eightfold.
    """
    by_user = scores.groupBy(
        utc_day("created_at").alias("day"), "lang", "label_str", "username"
    )
    user_totals = by_user.agg(
        count("*").alias("n_posts"), *_probability_sum_and_count()
    )
    totals = user_totals.cube("day", "lang", "label_str").agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("n_posts").alias("n_posts"),
        count_distinct("username").alias("n_users"),
        _mean_probability_from_sums(),
    )
    return totals.select(
        "totalled", "day", "lang", "label_str", "n_posts", "n_users", "avg_prob_pos"
    )


def compute_hashtag_sentiment(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute label counts and mean probability per hashtag from the scores of its posts."""
    by_post = filter_not_null(scores, "id").groupBy("id")
    post_totals = by_post.agg(
        count("*").alias("n_scores"), *label_counts(), *_probability_sum_and_count()
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_scores", "n_pos", "n_neg", "n_neu")
    ]
    hashtag_scores = (
        SkewAwareLookup(post_totals, "id")
        .join_to(explode_hashtags(filter_not_null(posts, "id"), "id"))
        .distinct()
    )
    return hashtag_scores.groupBy("hashtag").agg(*counts, _mean_probability_from_sums())


def _probability_sum_and_count() -> list[Column]:
    return [F.sum("prob_pos").alias("prob_sum"), count("prob_pos").alias("prob_count")]


def _mean_probability_from_sums() -> Column:
    return try_divide(F.sum("prob_sum"), F.sum("prob_count")).alias("avg_prob_pos")


def compute_weekly_user_trend(
    scores: DataFrame, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Compute the weekly, previous-week and cumulative mean probability for each active user."""
    valid_scores = filter_not_null(scores, "username", "created_at").where(
        col("prob_pos").between(0, 1)
    )
    weekly_totals = valid_scores.groupBy(
        "username", utc_week("created_at").alias("week_start")
    ).agg(count("*").alias("n_posts"), F.sum("prob_pos").alias("prob_sum"))
    user_window = Window.partitionBy("username")
    week_window = user_window.orderBy(unix_date("week_start"))

    def compute_window_mean(start_offset_days: int, end_offset_days: int) -> Column:
        window = week_window.rangeBetween(start_offset_days, end_offset_days)
        return F.sum("prob_sum").over(window) / F.sum("n_posts").over(window)

    trend = weekly_totals.select(
        "username",
        "week_start",
        "n_posts",
        (col("prob_sum") / col("n_posts")).alias("avg_prob_pos"),
        compute_window_mean(-DAYS_PER_WEEK, -DAYS_PER_WEEK).alias("prev_avg_prob_pos"),
        compute_window_mean(Window.unboundedPreceding, 0).alias("running_avg_prob_pos"),
        (F.sum("n_posts").over(user_window) >= min_posts).alias("active"),
    )
    return trend.where("active").drop("active")


def compute_daily_drift(scores: DataFrame) -> DataFrame:
    """Measure the drift of each day's probability distribution from the previous seven days.

    ``psi`` is the population stability index over ten equal-width bins, or null without baseline
    scores. Values above about 0.25 indicate model or data drift, so the days are not comparable.
    """
    valid_scores = filter_not_null(scores, "created_at").where(
        col("prob_pos").between(0, 1)
    )
    bin_cols = [f"bin_{index}" for index in range(PROBABILITY_BINS)]
    score_bin = probability_bin(col("prob_pos"))
    daily_histograms = valid_scores.groupBy(utc_day("created_at").alias("day")).agg(
        count("*").alias("n"),
        *[
            count_if(score_bin == index).alias(name)
            for index, name in enumerate(bin_cols)
        ],
    )
    # Replicate each day's counts across the next seven days to avoid a single-partition sort.
    replicated = daily_histograms.withColumn(
        "age", explode(sequence(lit(0), lit(DAYS_PER_WEEK)))
    )
    is_current = col("age") == 0
    is_baseline = col("age") > 0

    def compute_psi_term(bin_col: str) -> Column:
        actual, expected = (
            (sum_if(in_period, bin_col) + _PRIOR_PER_BIN)
            / (sum_if(in_period, "n") + _PRIOR_PER_BIN * PROBABILITY_BINS)
            for in_period in (is_current, is_baseline)
        )
        return (actual - expected) * log(actual / expected)

    drift = replicated.groupBy(date_add("day", "age").alias("day")).agg(
        sum_if(is_current, "n").alias("n_scores"),
        sum_if(is_baseline, "n").alias("n_week_before"),
        when(bool_or(is_baseline), sum(map(compute_psi_term, bin_cols))).alias("psi"),
    )
    return drift.where(col("n_scores") > 0)


def compute_engagement_by_label(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate the favourites and reblogs of scored posts by language and label.

    Each post uses the maximum counts across its stored versions. Both sides are aggregated per
    post before the join, and the exact 90th percentile is computed from a histogram.
    """
    group_cols = ["lang", "label_str"]
    engagement = (
        filter_not_null(posts, "id")
        .groupBy("id")
        .agg(
            *[F.max(zeroifnull(name)).alias(name) for name in ("favourites", "reblogs")]
        )
    )
    score_counts = (
        filter_not_null(scores, "id")
        .groupBy("id", *group_cols)
        .agg(count("*").alias("n"))
    )
    n = col("n")
    has_engagement = greatest("favourites", "reblogs") > 0
    histogram = (
        score_counts.join(engagement.hint("merge"), "id")
        .groupBy(*group_cols, "favourites")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * col("reblogs")).alias("sum_reblogs"),
            sum_if(has_engagement, "n").alias("n_engaged"),
        )
    )
    cumulative_histogram = with_running(histogram, group_cols, "favourites", sums=["n"])
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum(n).alias("n_scores"),
        F.sum(n * col("favourites")).alias("sum_favourites"),
        F.sum("sum_reblogs").alias("sum_reblogs"),
        value_at("favourites", ceil(9 * col("n_total") / 10)).alias("p90_favourites"),
        (F.sum("n_engaged") / F.sum(n)).alias("engaged_share"),
    )
