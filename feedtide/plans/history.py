"""Queries that maintain and audit the stored post history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.jobs import maintenance
from feedtide.jobs.ingest import republish_posts
from feedtide.operators import audits
from feedtide.operators.history import summarise_day_partitions
from feedtide.operators.messages import decode_messages
from feedtide.operators.outages import detect_outage_hours
from feedtide.operators.rows import collect_scalar
from feedtide.plans import shared_sql as sql
from feedtide.sources.dataset import read_input, read_repartitioned
from feedtide.sources.stores import FolderStore
from feedtide.sources.topics import FolderTopic
from feedtide.streaming.windows import LANGUAGE_METRICS
from feedtide.workspace import create_scratch_dir

POSTS_REPUBLISH_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT id, replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS created_at,
    username, user_id, lang AS language, content_html, content_txt AS content, hashtags,
    favourites, reblogs
FROM posts WHERE id IS NOT NULL
"""


def posts_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored posts to a topic and return the decoded messages."""
    topic = FolderTopic(create_scratch_dir(spark, "republished"))
    republish_posts(read_repartitioned(spark, data_dir, "stored_posts"), topic)
    return decode_messages(topic.read(spark))


POSTS_COMPACT_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT id, created_at, username, lang, content_txt, favourites, reblogs,
    count(*) OVER (PARTITION BY id) AS n_rows
FROM posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY favourites DESC NULLS LAST,
    reblogs DESC NULLS LAST, created_at DESC NULLS LAST, content_txt DESC NULLS LAST,
    username DESC NULLS LAST, lang DESC NULLS LAST) = 1
"""


def posts_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by post id and return the compacted table."""
    store = FolderStore(spark, create_scratch_dir(spark, "compacted"))
    maintenance.compact_history(read_input(spark, data_dir, "stored_posts"), store)
    return store.read(maintenance.COMPACTED_POSTS).drop(
        "user_id", "content_html", "hashtags"
    )


POSTS_UPSERT_SQL = f"""
WITH {sql.POSTS_CTE}, {sql.MESSAGES_CTE},
winners AS (
    SELECT * FROM messages WHERE id IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id))
SELECT id, created_at, username, lang, content_txt, hashtags, favourites, reblogs, 'kept' AS action
FROM posts ANTI JOIN winners USING (id)
UNION ALL
SELECT id, created_at, username, lang, content_txt, hashtags, favourites, reblogs,
    CASE WHEN id IN (SELECT id FROM posts) THEN 'updated' ELSE 'inserted' END
FROM winners
"""


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and edited posts into a copy of the history and return the copy."""
    merged = maintenance.upsert_messages(
        read_repartitioned(spark, data_dir, "post_messages"),
        create_scratch_dir(spark, "merged"),
        read_input(spark, data_dir, "stored_posts"),
    )
    return merged.drop("user_id", "content_html", "msg_offset")


POSTS_DAY_ARCHIVE_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT day, count(*) AS posts_count, count(DISTINCT id) AS n_ids, sum(len)::BIGINT AS n_chars,
    sum(coalesce(len(hashtags), 0))::BIGINT AS n_tags,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM posts GROUP BY day
"""


def posts_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive posts by day, rewrite the latest (possibly partial) day and summarise partitions."""
    posts = read_input(spark, data_dir, "stored_posts")
    archive = maintenance.DailyPostArchive(create_scratch_dir(spark, "archive"))
    archive.write(posts)
    latest_day = collect_scalar(archive.read(spark), F.max("day"))
    if latest_day is not None:
        archive.rewrite_day(posts, latest_day)
    return summarise_day_partitions(archive.read(spark))


DAILY_REPORT_REFRESH_SQL = f"""
WITH {sql.POSTS_CTE}, {sql.MESSAGES_CTE}
SELECT day, lang, count(*) AS posts_count, count(*) FILTER (is_new) AS n_new, avg(len) AS avg_len
FROM (SELECT day, lang, len, false AS is_new FROM posts
      UNION ALL SELECT created_at::DATE, lang, len, true FROM messages)
GROUP BY day, lang
"""


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily language report from the history, merge in topic messages and return it."""
    report = maintenance.DailyLanguageReport(create_scratch_dir(spark, "daily-report"))
    report.build(read_input(spark, data_dir, "stored_posts"))
    report.add(read_repartitioned(spark, data_dir, "post_messages"))
    return report.read(spark)


WINDOW_METRICS_BACKFILL_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT {sql.MINUTE_BOUNDS}, coalesce(lang, 'und') AS lang,
    count(*) AS posts_count, avg(len) AS avg_length
FROM posts WHERE created_at IS NOT NULL GROUP BY ALL
"""


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-minute language metrics from the history and return the serving table."""
    store = FolderStore(spark, create_scratch_dir(spark, "backfill"))
    maintenance.backfill_language_metrics(
        read_input(spark, data_dir, "stored_posts"), store
    )
    return store.read(LANGUAGE_METRICS)


STORED_POSTS_AUDIT_SQL = f"""
WITH {sql.POSTS_CTE},
versions AS (
    SELECT day, id, count(*) AS n FROM (SELECT DISTINCT * FROM posts WHERE id IS NOT NULL)
    GROUP BY ALL),
distinct_rows AS (
    SELECT day, sum(n)::BIGINT AS n_distinct, count(*) FILTER (n > 1) AS n_changed
    FROM versions GROUP BY day)
SELECT posts.day, count(*) AS n_rows, count(*) - count(id) AS n_no_id,
    count(*) - count(username) AS n_no_user, count(*) FILTER (len = 0) AS n_no_text,
    count(*) FILTER (coalesce(lang, '') IN ('', 'und')) AS n_no_lang,
    count(*) FILTER (len(list_filter(hashtags, lambda tag: tag <> '')) < len(hashtags))
        AS n_bad_tags,
    count(id) - coalesce(max(n_distinct), 0) AS n_replayed,
    coalesce(max(n_changed), 0) AS n_changed_ids
FROM posts LEFT JOIN distinct_rows ON posts.day IS NOT DISTINCT FROM distinct_rows.day
GROUP BY posts.day
"""


def stored_posts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate rows in the history per day."""
    return audits.audit_daily_quality(
        read_repartitioned(spark, data_dir, "stored_posts")
    )


COLLECTION_OUTAGES_SQL = f"""
WITH {sql.POSTS_CTE},
counts AS (
    SELECT date_trunc('hour', created_at) AS hour, count(*) AS n
    FROM posts WHERE created_at IS NOT NULL GROUP BY ALL),
days AS (SELECT day, count(*) OVER (PARTITION BY day) AS total FROM posts WHERE day IS NOT NULL),
collected AS (
    SELECT day, row_number() OVER (ORDER BY day) AS place
    FROM (SELECT DISTINCT * FROM days)
    WHERE 4 * total >= (SELECT quantile_disc(total, 0.5) FROM days)),
hours AS (
    SELECT hour, greatest(place, 7) AS last_place
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts)
    ASOF JOIN collected ON hour >= day),
compared AS (
    SELECT hours.hour,
        coalesce((SELECT n FROM counts own WHERE own.hour = hours.hour), 0) AS posts_count,
        quantile_disc(coalesce(n, 0), 0.5) AS usual_count
    FROM hours JOIN collected ON place BETWEEN last_place - 6 AND last_place
    LEFT JOIN counts ON counts.hour = day + hours.hour::TIME
    GROUP BY hours.hour HAVING usual_count >= 5),
sound AS (SELECT hour FROM compared WHERE 4 * posts_count >= usual_count)
SELECT * FROM compared WHERE 4 * posts_count < usual_count
    AND hour BETWEEN (SELECT min(hour) FROM sound) AND (SELECT max(hour) FROM sound)
"""


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that need a backfill because collected post volume fell far below baseline."""
    return detect_outage_hours(read_input(spark, data_dir, "stored_posts"))


SCORE_COVERAGE_SQL = f"""
WITH {sql.SCORES_CTE},
counts AS (
    SELECT id, coalesce(stored.n, 0) AS n_stored, coalesce(scored.n, 0) AS n_scores, n_values
    FROM (SELECT id, count(content_txt) AS n FROM stored_posts GROUP BY id) stored
    FULL JOIN (SELECT id, count(*) AS n, count(DISTINCT prob_pos) AS n_values
               FROM scores GROUP BY id) scored USING (id))
SELECT id, CASE WHEN n_stored > 0 AND n_scores = 0 THEN 'unscored'
                WHEN n_stored = 0 AND n_scores > 0 THEN 'orphan'
                WHEN n_values > 1 THEN 'conflicting'
                WHEN n_scores > n_stored THEN 'doubled' END AS problem, n_stored, n_scores
FROM counts WHERE id IS NOT NULL AND problem IS NOT NULL
"""


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the score table with the history and return the mismatched post ids."""
    return audits.audit_scores(
        read_input(spark, data_dir, "stored_posts"),
        read_input(spark, data_dir, "post_scores"),
    )
