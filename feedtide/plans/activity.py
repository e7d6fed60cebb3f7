"""Queries on post volume and account activity."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.batch_report import read_report_overview, run_batch_report
from feedtide.operators import activity, cadence, mentions, network, sketches
from feedtide.plans import shared_sql as sql
from feedtide.sources.dataset import read_input
from feedtide.sources.stores import FolderStore
from feedtide.workspace import create_scratch_dir

BATCH_REPORT_JOB_SQL = f"""
WITH {sql.HASHTAG_USES_CTE}
SELECT report, day, hour, group_key, posts_count, avg_len FROM (
    SELECT 'active_users' AS report, username AS group_key, count(*) AS posts_count,
        avg(len) AS avg_len
    FROM posts GROUP BY username HAVING count(*) >= 5
    UNION ALL BY NAME
    SELECT 'hashtag_by_hour' AS report, date_trunc('hour', created_at) AS hour,
        hashtag AS group_key, count(*) AS posts_count
    FROM uses GROUP BY ALL
    UNION ALL BY NAME
    (SELECT 'top_hashtag' AS report, hashtag AS group_key, count(*) AS posts_count
     FROM uses GROUP BY hashtag ORDER BY posts_count DESC, hashtag LIMIT 1)
    UNION ALL BY NAME
    SELECT 'posts_per_day' AS report, day, count(*) AS posts_count FROM posts GROUP BY day
    UNION ALL BY NAME
    SELECT 'avg_len_per_day' AS report, day, avg(len) AS avg_len FROM posts GROUP BY day
    UNION ALL BY NAME
    SELECT 'lang_per_day' AS report, day, lang AS group_key, count(*) AS posts_count
    FROM posts GROUP BY day, lang)
"""


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report job on the stored posts and return the rows of its six reports."""
    store = FolderStore(spark, create_scratch_dir(spark, "reports"))
    run_batch_report(read_input(spark, data_dir, "stored_posts"), store)
    return read_report_overview(store)


ACTIVE_USERS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT username, count(*) AS posts_count, avg(len) AS avg_len
FROM posts GROUP BY username HAVING count(*) >= 5
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with at least five stored posts."""
    return activity.find_active_users(read_input(spark, data_dir, "stored_posts"))


DAILY_VOLUME_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT day, count(*) AS posts_count, avg(len) AS avg_len FROM posts GROUP BY day
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean post length per day."""
    return activity.compute_daily_volume(read_input(spark, data_dir, "stored_posts"))


HOURLY_VOLUME_SERIES_SQL = f"""
WITH {sql.POSTS_CTE},
hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour
    FROM (SELECT DISTINCT day FROM posts WHERE day IS NOT NULL)),
counts AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS n FROM posts GROUP BY ALL)
SELECT hour, coalesce(n, 0) AS posts_count,
    sum(coalesce(n, 0)) OVER (ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING) / 24 AS avg_24h
FROM hours LEFT JOIN counts USING (hour)
"""


def hourly_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly post counts with a 24-hour moving average to reveal outages."""
    return activity.build_hourly_series(read_input(spark, data_dir, "stored_posts"))


LANG_SHARE_PER_DAY_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT day, lang, count(*) AS posts_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM posts GROUP BY day, lang
"""


def lang_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's post count and share per day."""
    return activity.compute_language_shares(read_input(spark, data_dir, "stored_posts"))


TOP_POSTS_PER_DAY_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY engagement DESC, id)::INTEGER AS rank,
    id, username, engagement
FROM (SELECT day, id, min(username) AS username,
          max(coalesce(favourites, 0)::BIGINT + coalesce(reblogs, 0)) AS engagement
      FROM posts WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY day, id)
QUALIFY rank <= 10
"""


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts per day by engagement (favourites plus reblogs)."""
    return activity.get_top_posts(read_input(spark, data_dir, "stored_posts"))


POSTING_CADENCE_SQL = """
WITH timeline AS (
    SELECT username, (micros - lag(micros) OVER in_order) / 1e6 AS gap,
        count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM (SELECT DISTINCT username, id, epoch_us(created_at) AS micros FROM stored_posts
          WHERE username IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY username ORDER BY micros))
SELECT username, count(*) AS posts_count, median(gap) AS median_gap_s, max(gap) AS longest_gap_s,
    max(in_hour) AS peak_hour_posts
FROM timeline GROUP BY username HAVING count(*) >= 5
"""


def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active user's posting cadence, to detect bots that dominate the counts."""
    return cadence.compute_posting_cadence(read_input(spark, data_dir, "stored_posts"))


WEEKLY_RETENTION_SQL = f"""
WITH {sql.POSTS_CTE},
weeks AS (
    SELECT username, date_trunc('week', day)::DATE AS week,
        min(date_trunc('week', day)::DATE) OVER (PARTITION BY username) AS cohort_week
    FROM posts WHERE username IS NOT NULL AND day IS NOT NULL),
counts AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no,
        count(DISTINCT username) AS n_users
    FROM weeks GROUP BY ALL)
SELECT *, first(n_users) OVER (PARTITION BY cohort_week ORDER BY week_no) AS cohort_size,
    n_users / cohort_size AS retention
FROM counts
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first post."""
    return activity.compute_weekly_retention(
        read_input(spark, data_dir, "stored_posts")
    )


_RANK_STEP = """ranks_{next} AS MATERIALIZED (
    SELECT account, n_in, n_out, (0.15 + 0.85 * coalesce(
            sum(influence) FILTER (n_out = 0) OVER (), 0)) / count(*) OVER ()
        + 0.85 * coalesce(received, 0) AS influence
    FROM ranks_{last} LEFT JOIN (
        SELECT dst AS account, sum(influence / n_out) AS received
        FROM edges JOIN ranks_{last} ON src = account GROUP BY dst) USING (account))"""

MENTION_RANK_SQL = rf"""
WITH edges AS MATERIALIZED (
    SELECT DISTINCT lower(username) AS src, lower(mention) AS dst
    FROM stored_posts, unnest(regexp_extract_all(
        content_txt, '(?:^|[^\w/])@(\w+(?:@[\w-]+(?:\.[\w-]+)+)?)', 1)) t(mention)
    WHERE lower(username) <> lower(mention)),
ranks_0 AS MATERIALIZED (
    SELECT account, count(*) FILTER (account = dst) AS n_in,
        count(*) FILTER (account = src) AS n_out, 1 / count(*) OVER () AS influence
    FROM edges, unnest([src, dst]) t(account) GROUP BY account),
{", ".join(_RANK_STEP.format(last=step, next=step + 1) for step in range(20))}
SELECT * FROM ranks_20
"""


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence as its PageRank in the mention graph."""
    return mentions.compute_account_influence(
        read_input(spark, data_dir, "stored_posts")
    )


SERVER_ACTIVITY_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT lower(split_part(username, '@', 2)) AS server, count(*) AS posts_count,
    count(DISTINCT username) AS n_users, avg(len) AS avg_len,
    max(user_posts) / count(*) AS top_user_share
FROM (SELECT *, count(*) OVER (PARTITION BY username) AS user_posts FROM posts)
WHERE username IS NOT NULL GROUP BY server
"""


def server_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity per server, including the share of posts from its most active account."""
    return network.compute_server_activity(read_input(spark, data_dir, "stored_posts"))


LINKED_SITES_SQL = rf"""
WITH {sql.POSTS_CTE}
SELECT site, count(*) AS posts_count, count(DISTINCT username) AS n_users,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM posts, unnest(list_distinct(regexp_extract_all(
    lower(content_txt),
    'https?://(?:[^\s/?#\\]*@)?(?:www\.)?([\pL\pM\pN_-]*(?:\.[\pL\pM\pN_-]+)*)', 1))) t(site)
WHERE strpos(site, '.') > 1
GROUP BY site
"""


def linked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sites that posts link to. Many posts from few users suggest advertising."""
    return network.summarise_linked_sites(read_input(spark, data_dir, "stored_posts"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posting users per day and language."""
    return sketches.estimate_daily_users(read_input(spark, data_dir, "stored_posts"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of post length, which are robust to outliers."""
    return sketches.estimate_length_quantiles(
        read_input(spark, data_dir, "stored_posts")
    )
