"""Streaming queries that consume all available post messages and return the serving tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators.audits import count_late_messages
from feedtide.plans import shared_sql as sql
from feedtide.plans.training_inputs import save_trained_model
from feedtide.sources.dataset import read_input, read_repartitioned, stream_input
from feedtide.sources.stores import FolderStore, Store
from feedtide.sources.topics import FolderTopic
from feedtide.streaming import hashtags, posts, sentiment, users, windows
from feedtide.streaming.runner import Consumer, StreamRun, await_queries
from feedtide.workspace import create_scratch_dir


def _run_consumer(
    spark: SparkSession, data_dir: str, start: Consumer, order: str | None = None
) -> Store:
    """Run a consumer over ``post_messages`` and return its output store.

    The input files are unordered, so they are replayed through a topic when ``order`` is set.
    """
    scratch_dir = create_scratch_dir(spark, "stream")
    store = FolderStore(spark, f"{scratch_dir}/tables")
    run = StreamRun(f"{scratch_dir}/checkpoints")
    if order is None:
        records = stream_input(spark, data_dir, "post_messages")
    else:
        topic = FolderTopic(f"{scratch_dir}/topic")
        archived_messages = read_input(spark, data_dir, "post_messages")
        if order == "msg_offset":
            topic.append(archived_messages)
        else:
            topic.publish(archived_messages.repartitionByRange(order, "msg_offset"))
        records = topic.subscribe(spark, run.checkpoint_dir)
    await_queries([start(records, store, run)])
    return store


STREAM_POSTS_RAW_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, created_at, username, user_id, lang, content_txt, content_html, hashtags,
    favourites, reblogs
FROM messages
"""


def stream_posts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw post table, which contains every message exactly once."""
    return _run_consumer(spark, data_dir, posts.start_raw_posts).read(posts.RAW_POSTS)


STREAM_MESSAGE_QUARANTINE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_offset, CASE
    WHEN doc IS NULL THEN 'not_object'
    WHEN id IS NULL THEN 'no_id'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN (doc ->> '$.favourites') IS NOT NULL AND favourites IS NULL
        OR (doc ->> '$.reblogs') IS NOT NULL AND reblogs IS NULL
        OR (doc ->> '$.hashtags') IS NOT NULL AND hashtags IS NULL THEN 'bad_field'
    ELSE 'ok' END AS verdict, id
FROM messages
"""


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation result from the valid post and quarantine tables."""
    return posts.read_validation_results(
        _run_consumer(spark, data_dir, posts.start_quarantine)
    )


STREAM_UNIQUE_POSTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, msg_offset, created_at, username, lang, content_txt FROM messages WHERE id IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id)
"""


def stream_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by id, keeping the message with the lowest offset."""
    store = _run_consumer(spark, data_dir, posts.start_unique_posts, order="msg_offset")
    unique_posts = store.read(posts.UNIQUE_POSTS)
    return unique_posts.select(
        "id", "msg_offset", "created_at", "username", "lang", "content_txt"
    )


STREAM_LANG_METRICS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT {sql.MINUTE_BOUNDS}, lang, count(*) AS posts_count, avg(len) AS avg_length
FROM messages WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_lang_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current post count and mean length per minute and language."""
    return _run_consumer(spark, data_dir, windows.start_language_metrics).read(
        windows.LANGUAGE_METRICS
    )


STREAM_USER_AVG_LEN_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT {sql.MINUTE_BOUNDS}, username, avg(len) AS avg_length
FROM messages WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_user_avg_len(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current mean post length per minute and user."""
    return _run_consumer(spark, data_dir, windows.start_user_metrics).read(
        windows.USER_METRICS
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {sql.MESSAGES_CTE},
on_time AS (
    SELECT * FROM messages
    WHERE appended_at BETWEEN created_at AND created_at + INTERVAL 10 MINUTES)
SELECT * FROM (
    SELECT {sql.MINUTE_BOUNDS}, lang, count(*) AS posts_count, avg(len) AS avg_length
    FROM on_time GROUP BY ALL)
WHERE window_end <= (SELECT max(created_at) - INTERVAL 10 MINUTES FROM on_time)
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute language metrics for windows finalised by a 10-minute watermark."""
    store = _run_consumer(
        spark, data_dir, windows.start_closed_windows, order="appended_at"
    )
    return store.read(windows.CLOSED_WINDOWS)


LATE_MESSAGE_AUDIT_SQL = f"""
WITH {sql.MESSAGES_CTE},
behind AS (
    SELECT epoch_us(max(created_at) OVER (ORDER BY msg_offset)) - epoch_us(created_at) AS micros
    FROM messages WHERE created_at <= appended_at),
counts AS (
    SELECT delay_minutes, (SELECT count(*) FROM behind) AS n_messages,
        (SELECT count(*) FROM behind WHERE micros > delay_minutes * 60e6) AS n_late
    FROM unnest([1, 10, 60, 360, 1440]) t(delay_minutes))
SELECT *, n_late / nullif(n_messages, 0) AS late_share FROM counts
"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that each candidate watermark delay would drop."""
    return count_late_messages(read_repartitioned(spark, data_dir, "post_messages"))


STREAM_TRENDING_HASHTAGS_SQL = f"""
WITH {sql.MESSAGES_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, created_at) - to_minutes(back) AS window_start,
        lower(tag) AS hashtag, count(*) AS n
    FROM messages, unnest(hashtags) t(tag), unnest([0, 10, 20, 30, 40, 50]) w(back)
    WHERE created_at IS NOT NULL AND tag <> '' GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag)::INTEGER AS rank,
    hashtag, n
FROM counts QUALIFY rank <= 10
"""


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per one-hour window, sliding every 10 minutes."""
    return hashtags.read_trending(
        _run_consumer(spark, data_dir, hashtags.start_trending)
    )


STREAM_NEW_HASHTAGS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.HASHTAG_USES_CTE}
SELECT lower(tag) AS hashtag, min(msg_offset) AS first_offset,
    first(username ORDER BY msg_offset) AS first_username, count(DISTINCT msg_offset) AS n_messages
FROM messages, unnest(hashtags) t(tag)
WHERE tag <> '' AND lower(tag) NOT IN (SELECT hashtag FROM uses) GROUP BY lower(tag)
"""


def stream_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed hashtags that do not appear in the stored history."""
    history = read_input(spark, data_dir, "stored_posts")
    store = _run_consumer(
        spark, data_dir, partial(hashtags.start_new_hashtags, history=history)
    )
    return store.read(hashtags.NEW_HASHTAGS)


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's heavy-hitter hashtags from a fixed-size summary."""
    return hashtags.read_heavy_hashtags(
        _run_consumer(spark, data_dir, hashtags.start_hashtag_summary)
    )


STREAM_USER_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT username, created_at, len, created_at > INTERVAL 30 MINUTES
        + lag(created_at) OVER (PARTITION BY username ORDER BY created_at) AS after_pause
    FROM messages WHERE username IS NOT NULL AND created_at IS NOT NULL)
SELECT username, min(created_at) AS first_at, max(created_at) AS last_at,
    count(*) AS posts_count, avg(len) AS avg_length
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY username ORDER BY created_at)
          AS pauses
      FROM marked)
GROUP BY username, pauses
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, split on inactivity gaps longer than 30 minutes."""
    return users.read_sessions(_run_consumer(spark, data_dir, users.start_sessions))


STREAM_ACTIVE_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT username, count(*) AS posts_count, avg(len) AS avg_len,
    list(msg_offset ORDER BY msg_offset)[5] AS active_offset,
    list(appended_at ORDER BY msg_offset)[5] AS active_at
FROM messages WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 5
"""


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live active-user report, with the arrival time of each user's fifth post."""
    store = _run_consumer(spark, data_dir, users.start_active_users, order="msg_offset")
    return users.read_active_users(store)


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed posts with a newly trained model and return per-minute sentiment totals."""
    start = partial(
        sentiment.start_live_sentiment, model_dir=save_trained_model(spark, data_dir)
    )
    return sentiment.read_sentiment_windows(_run_consumer(spark, data_dir, start))
