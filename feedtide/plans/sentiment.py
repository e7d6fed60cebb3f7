"""Queries on the stored sentiment scores: labels, marts and breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.marts import DAILY_MART, export_marts, read_mart_overview
from feedtide.operators import sentiment
from feedtide.plans import shared_sql as sql
from feedtide.sources.csv_files import read_mart, write_mart
from feedtide.sources.dataset import read_input
from feedtide.workspace import create_scratch_dir


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.label_scores(read_input(spark, data_dir, "post_scores"))


SENTIMENT_LABEL_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT id, created_at, username, lang, prob_pos, (prob_pos > 0.5)::INTEGER AS label_bin, label_str
FROM scores
"""


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored probability with its binary prediction and three-class label."""
    return _read_labelled_scores(spark, data_dir).drop("text")


SENTIMENT_DAILY_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT day, count(*) AS n_posts, {sql.LABEL_COUNTS}, avg(prob_pos) AS avg_prob_pos
FROM scores GROUP BY day
"""


def sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``sentiment_daily`` view: daily label counts and mean probability."""
    return sentiment.create_daily_view(_read_labelled_scores(spark, data_dir))


SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT label_str, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM scores GROUP BY label_str
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of scored posts per label."""
    return sentiment.compute_label_distribution(_read_labelled_scores(spark, data_dir))


SENTIMENT_DAILY_STACK_SQL = f"""
SELECT day, unnest(['positive', 'neutral', 'negative']) AS label_str,
    unnest([n_pos, n_neu, n_neg]) AS n, unnest([0, n_pos, n_pos + n_neu]) AS stack_bottom,
    unnest([n_pos, n_pos + n_neu, n_posts]) AS stack_top
FROM ({SENTIMENT_DAILY_SQL}) WHERE day IS NOT NULL
"""


def sentiment_daily_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily mart and build stacked bar chart segments from the exported file."""
    marts_dir = create_scratch_dir(spark, "marts")
    daily_sentiment = sentiment.compute_daily_sentiment(
        _read_labelled_scores(spark, data_dir)
    )
    write_mart(daily_sentiment, marts_dir, DAILY_MART, "day")
    return sentiment.build_stacked_bar_segments(read_mart(spark, marts_dir, DAILY_MART))


MART_EXPORT_JOB_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.HASHTAG_USES_CTE}
SELECT 'sentiment_daily' AS mart, day::VARCHAR AS item, count(*) AS n, {sql.LABEL_COUNTS},
    avg(prob_pos) AS avg_prob_pos
FROM scores GROUP BY day
UNION ALL BY NAME
SELECT 'sentiment_dist' AS mart, label_str AS item, count(*) AS n FROM scores GROUP BY label_str
UNION ALL BY NAME
(SELECT 'top_hashtags' AS mart, hashtag AS item, count(*) AS n
 FROM uses GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 30)
"""


def mart_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three CSV marts and return their rows."""
    marts_dir = create_scratch_dir(spark, "marts")
    posts = read_input(spark, data_dir, "stored_posts")
    export_marts(_read_labelled_scores(spark, data_dir), posts, marts_dir)
    return read_mart_overview(spark, marts_dir)


HASHTAG_SENTIMENT_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.HASHTAG_USES_CTE}
SELECT hashtag, count(*) AS n_scores, {sql.LABEL_COUNTS}, avg(prob_pos) AS avg_prob_pos
FROM scores JOIN post_tags USING (id) GROUP BY hashtag
"""


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts and the mean positive probability per hashtag."""
    posts = read_input(spark, data_dir, "stored_posts")
    return sentiment.compute_hashtag_sentiment(
        _read_labelled_scores(spark, data_dir), posts
    )


USER_SENTIMENT_TREND_SQL = f"""
WITH {sql.SCORES_CTE},
usable AS (
    SELECT username, date_trunc('week', day)::DATE AS week_start, prob_pos FROM scores
    WHERE username IS NOT NULL AND day IS NOT NULL AND prob_pos BETWEEN 0 AND 1
    QUALIFY count(*) OVER (PARTITION BY username) >= 5)
SELECT *,
    (SELECT avg(prob_pos) FROM usable WHERE username = weeks.username
        AND week_start = weeks.week_start - 7) AS prev_avg_prob_pos,
    (SELECT avg(prob_pos) FROM usable WHERE username = weeks.username
        AND week_start <= weeks.week_start) AS running_avg_prob_pos
FROM (SELECT username, week_start, count(*) AS n_posts, avg(prob_pos) AS avg_prob_pos
      FROM usable GROUP BY ALL) weeks
"""


def user_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly trend in mean sentiment for each active user."""
    return sentiment.compute_weekly_user_trend(
        read_input(spark, data_dir, "post_scores")
    )


SCORE_DRIFT_SQL = f"""
WITH {sql.SCORES_CTE},
binned AS (
    SELECT day, least(floor(prob_pos * 10), 9) AS bin FROM scores
    WHERE day IS NOT NULL AND prob_pos BETWEEN 0 AND 1),
counts AS (
    SELECT day, (SELECT count(*) FROM binned WHERE bin = cells.bin AND day = cells.day) AS n_now,
        (SELECT count(*) FROM binned WHERE bin = cells.bin AND cells.day - day BETWEEN 1 AND 7)
            AS n_before
    FROM (SELECT DISTINCT day, unnest(range(10)) AS bin FROM binned) cells),
shares AS (
    SELECT *, (2 * n_now + 1) / sum(2 * n_now + 1) OVER (PARTITION BY day) AS now,
        (2 * n_before + 1) / sum(2 * n_before + 1) OVER (PARTITION BY day) AS usual
    FROM counts)
SELECT day, sum(n_now)::BIGINT AS n_scores, sum(n_before)::BIGINT AS n_week_before,
    CASE WHEN n_week_before > 0 THEN sum((now - usual) * ln(now / usual)) END AS psi
FROM shares GROUP BY day
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift (PSI) against the previous week, e.g. after a model change."""
    return sentiment.compute_daily_drift(read_input(spark, data_dir, "post_scores"))


ENGAGEMENT_BY_SENTIMENT_SQL = f"""
WITH {sql.SCORES_CTE},
engagement AS (
    SELECT id, max(coalesce(favourites, 0)) AS favourites, max(coalesce(reblogs, 0)) AS reblogs
    FROM stored_posts GROUP BY id)
SELECT lang, label_str, count(*) AS n_scores, sum(favourites)::BIGINT AS sum_favourites,
    sum(reblogs)::BIGINT AS sum_reblogs,
    list(favourites ORDER BY favourites)[(9 * count(*) + 9) // 10] AS p90_favourites,
    avg((favourites > 0 OR reblogs > 0)::INTEGER) AS engaged_share
FROM scores JOIN engagement USING (id) GROUP BY lang, label_str
"""


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate favourites and reblogs by language and sentiment label."""
    posts = read_input(spark, data_dir, "stored_posts")
    return sentiment.compute_engagement_by_label(
        _read_labelled_scores(spark, data_dir), posts
    )


SENTIMENT_DASHBOARD_TOTALS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT grouping(day, lang, label_str)::INTEGER AS totalled, day, lang, label_str,
    count(*) AS n_posts, count(DISTINCT username) AS n_users, avg(prob_pos) AS avg_prob_pos
FROM scores GROUP BY CUBE (day, lang, label_str) HAVING count(*) > 0
"""


def sentiment_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, user count and mean probability for each dashboard filter combination."""
    return sentiment.compute_dashboard_totals(_read_labelled_scores(spark, data_dir))
