"""Queries on the status feed and on the collector's filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtide.functions.times import parse_iso_timestamp
from feedtide.jobs.ingest import REPLAY_OUTCOMES, replay_dead_letters, run_ingest
from feedtide.operators import filters, statuses
from feedtide.operators.filters import FeedFilter
from feedtide.operators.messages import decode_messages
from feedtide.plans import shared_sql as sql
from feedtide.sources.dataset import read_input, read_repartitioned, stream_input
from feedtide.sources.stores import FolderStore
from feedtide.sources.topics import FolderTopic
from feedtide.streaming.runner import StreamRun
from feedtide.workspace import checkpoint_reliably, create_scratch_dir

_STATUSES = f"""status_docs AS (
    SELECT delivery_id, {sql.to_utc("received_at")} AS received_at, payload,
        {sql.json_object("payload")} AS doc
    FROM status_feed),
typed AS (
    SELECT *, {sql.json_int("favourites_count")} AS favourites,
        {sql.json_int("reblogs_count")} AS reblogs,
        {sql.iso_instant("(doc ->> '$.created_at')")} AS written_at
    FROM status_docs),
statuses AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, '$.tags') <> 'ARRAY'
            OR len(list_filter(json_type(doc, '$.tags[*]'), lambda kind: kind <> 'OBJECT')) > 0
            THEN 'bad_tags'
        WHEN json_type(doc, '$.account') <> 'OBJECT' THEN 'bad_account'
        WHEN json_exists(doc, '$.favourites_count') AND favourites IS NULL
            OR json_exists(doc, '$.reblogs_count') AND reblogs IS NULL THEN 'bad_count'
        WHEN json_type(doc, '$.created_at') = 'VARCHAR' AND written_at IS NULL THEN 'bad_time'
        END AS reason
    FROM typed)"""


def _publish_dead_letters(
    spark: SparkSession, data_dir: str, errors: FolderTopic
) -> None:
    # Checkpoint first; otherwise sorting the records would parse the feed twice.
    errors.append(
        checkpoint_reliably(
            statuses.build_error_records(
                read_repartitioned(spark, data_dir, "status_feed")
            )
        )
    )


def status_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the feed and return the post messages it published."""
    scratch_dir = create_scratch_dir(spark, "ingest")
    post_topic = FolderTopic(f"{scratch_dir}/posts")
    error_topic = FolderTopic(f"{scratch_dir}/errors")
    deliveries = stream_input(spark, data_dir, "status_feed")
    run_ingest(
        deliveries, post_topic, error_topic, StreamRun(f"{scratch_dir}/checkpoints")
    )
    published_df = decode_messages(post_topic.read(spark))
    return published_df.withColumn("created_at", parse_iso_timestamp(col("created_at")))


STATUS_NORMALISE_SQL = f"""
WITH {_STATUSES}
SELECT delivery_id, doc ->> '$.id' AS id, coalesce(written_at, received_at) AS created_at,
    doc ->> '$.account.acct' AS username, doc ->> '$.account.id' AS user_id,
    CASE WHEN json_type(doc, '$.language') = 'VARCHAR' AND (doc ->> '$.language') <> ''
         THEN doc ->> '$.language' ELSE 'und' END AS language,
    CASE WHEN json_type(doc, '$.content') = 'VARCHAR'
         THEN doc ->> '$.content' ELSE '' END AS content_html,
    [coalesce(tag ->> '$.name', '') FOR tag IN json_extract(doc, '$.tags[*]')] AS hashtags,
    coalesce(favourites, 0) AS favourites, coalesce(reblogs, 0) AS reblogs
FROM statuses WHERE reason IS NULL
"""


def status_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid status as a flat, typed record, without applying the feed filter."""
    valid_df = statuses.get_valid_statuses(
        read_repartitioned(spark, data_dir, "status_feed")
    )
    return valid_df.drop("received_at").withColumnRenamed("lang", "language")


def status_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the HTML body of every status to plain text."""
    return statuses.extract_plain_texts(
        read_repartitioned(spark, data_dir, "status_feed")
    )


STATUS_DEAD_LETTERS_SQL = f"""
WITH {_STATUSES}
SELECT delivery_id, received_at, reason, payload FROM statuses WHERE reason IS NOT NULL
"""


def status_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish invalid deliveries to an error topic and read them back."""
    error_topic = FolderTopic(create_scratch_dir(spark, "dead-letters"))
    _publish_dead_letters(spark, data_dir, error_topic)
    return statuses.parse_dead_letters(error_topic.read(spark))


def dead_letter_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters without their invalid fields and return each one's outcome."""
    scratch_dir = create_scratch_dir(spark, "replay")
    post_topic = FolderTopic(f"{scratch_dir}/posts")
    error_topic = FolderTopic(f"{scratch_dir}/errors")
    store = FolderStore(spark, f"{scratch_dir}/tables")
    _publish_dead_letters(spark, data_dir, error_topic)
    replay_dead_letters(
        error_topic, post_topic, store, StreamRun(f"{scratch_dir}/checkpoints")
    )

    published_df = decode_messages(
        post_topic.read(spark), col("msg_offset").alias("delivery_id")
    )
    parsed_df = published_df.withColumn(
        "created_at", parse_iso_timestamp(col("created_at"))
    )
    outcomes = store.read(REPLAY_OUTCOMES).join(parsed_df, "delivery_id", "left")
    return outcomes.drop("user_id", "content_html")


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries rejected, dropped by each default filter, or published per hour."""
    return statuses.compute_hourly_funnel(
        read_repartitioned(spark, data_dir, "status_feed"), FeedFilter.parse()
    )


STATUS_FIELD_CENSUS_SQL = f"""
WITH {_STATUSES},
fields AS (
    SELECT delivery_id, received_at, field.key AS field_name, arg_max(field.type, field.id) AS kind
    FROM status_docs, json_each(doc) field GROUP BY ALL)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields GROUP BY ALL
"""


def status_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields and their JSON types to detect schema drift."""
    return statuses.profile_payload_fields(
        read_repartitioned(spark, data_dir, "status_feed")
    )


KEYWORD_LANGUAGE_FILTER_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT id, created_at, username, coalesce(nullif(lang, ''), 'und') AS lang, content_txt, hashtags
FROM posts
WHERE coalesce(posts.lang, '') IN ('en', 'fr', 'und', '')
    AND (regexp_matches(lower(content_txt), 'data|ai|cloud|spark')
         OR list_has_any([lower(tag) FOR tag IN hashtags], ['data', 'ai', 'cloud', 'spark']))
"""


def keyword_language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts that match the collector's default filter."""
    filtered_df = FeedFilter.parse().apply(read_input(spark, data_dir, "stored_posts"))
    return filtered_df.select(
        "id", "created_at", "username", "lang", "content_txt", "hashtags"
    )


FILTER_PROFILE_MATCHES_SQL = f"""
WITH settings AS (
    SELECT profile_id, {sql.split_comma_list("lower(keywords)")} AS keywords,
        {sql.split_comma_list("langs")} AS langs
    FROM filter_profiles),
matches AS (
    SELECT profile_id, count(*) AS posts_count, count(DISTINCT username) AS users_count
    FROM settings JOIN stored_posts
        ON len(langs) = 0 OR list_contains(langs, coalesce(nullif(lang, ''), 'und'))
    WHERE len(keywords) = 0
        OR len(list_filter(keywords, lambda keyword: contains(lower(content_txt), keyword))) > 0
        OR list_has_any([lower(tag) FOR tag IN hashtags], keywords)
    GROUP BY ALL)
SELECT profile_id, len(keywords)::INTEGER AS n_keywords, len(langs)::INTEGER AS n_langs,
    coalesce(posts_count, 0) AS posts_count, coalesce(users_count, 0) AS users_count
FROM settings LEFT JOIN matches USING (profile_id)
"""


def filter_profile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts and users that match each candidate filter profile."""
    return filters.count_profile_matches(
        read_repartitioned(spark, data_dir, "stored_posts"),
        read_input(spark, data_dir, "filter_profiles"),
    )


KEYWORD_HIT_REPORT_SQL = r"""
WITH hits AS (
    SELECT keyword, contains(lower(content_txt), keyword) AS in_text,
        regexp_matches(lower(content_txt), '\b' || keyword || '\b') AS as_word,
        list_contains([lower(tag) FOR tag IN hashtags], keyword) AS as_hashtag,
        count(*) FILTER (in_text OR as_hashtag) OVER (PARTITION BY row_no) AS n_keywords
    FROM unnest(['data', 'ai', 'cloud', 'spark']) keywords(keyword)
    LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM stored_posts) ON true)
SELECT keyword, count(*) FILTER (in_text) AS n_substring, count(*) FILTER (as_word) AS n_word,
    count(*) FILTER (as_hashtag) AS n_hashtag, count(*) FILTER (in_text OR as_hashtag) AS n_matched,
    count(*) FILTER ((in_text OR as_hashtag) AND n_keywords = 1) AS n_sole
FROM hits GROUP BY keyword
"""


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each default keyword's substring, whole-word, hashtag and exclusive matches."""
    posts = read_repartitioned(spark, data_dir, "stored_posts")
    return filters.count_keyword_hits(posts, FeedFilter.parse().keywords)
