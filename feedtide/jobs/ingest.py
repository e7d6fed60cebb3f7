"""Ingest the status feed into the post and error topics, and replay dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedtide.operators import statuses
from feedtide.operators.filters import DEFAULT_KEYWORDS, DEFAULT_LANGUAGES, FeedFilter
from feedtide.operators.messages import encode_post_message
from feedtide.operators.rows import filter_not_null
from feedtide.schemas import DELIVERY_SCHEMA, LONG, STRING, STRING_ARRAY, make_schema
from feedtide.session import run_concurrently
from feedtide.sources.stores import Store, Table
from feedtide.sources.topics import Topic
from feedtide.streaming.runner import StreamRun, await_queries
from feedtide.workspace import checkpoint_reliably

REPLAY_OUTCOMES = Table(
    "replay_outcomes",
    make_schema(delivery_id=LONG, outcome=STRING, dropped_fields=STRING_ARRAY),
    batched=True,
)
UNREADABLE_DELIVERIES = Table("unreadable_deliveries", DELIVERY_SCHEMA, batched=True)

# Recovered posts keep their original delivery offsets. For topics that do not assign their own
# offsets, a dedicated partition keeps the replayed records in order.
_REPLAY_PARTITION = 1


def run_ingest(
    deliveries: DataFrame,
    post_topic: Topic,
    error_topic: Topic,
    run: StreamRun,
    keywords: str | None = DEFAULT_KEYWORDS,
    languages: str | None = DEFAULT_LANGUAGES,
) -> None:
    """Stream accepted posts to ``post_topic`` and rejected deliveries to ``error_topic``.

    Messages are keyed by post id. ``keywords`` and ``languages`` are comma-separated lists; an
    empty list disables that filter.
    """
    topics = {False: post_topic, True: error_topic}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = checkpoint_reliably(batch_df)

        def publish_to_topic(is_error: bool) -> None:
            topic_records = records.where(col("is_error") == is_error)
            topics[is_error].publish_batch(topic_records, f"ingest-{batch_id}")

        run_concurrently(batch_df.sparkSession, publish_to_topic, topics)

    for topic in topics.values():
        topic.prepare(deliveries.sparkSession)
    ingest_records = statuses.build_ingest_records(
        deliveries, FeedFilter.parse(keywords, languages)
    )
    await_queries([run.each_batch(ingest_records, "ingest", process_batch)])


def replay_dead_letters(
    error_topic: Topic,
    post_topic: Topic,
    store: Store,
    run: StreamRun,
    keywords: str | None = DEFAULT_KEYWORDS,
    languages: str | None = DEFAULT_LANGUAGES,
) -> None:
    """Drop invalid fields from dead letters and publish the posts that then pass the filter.

    Each delivery's outcome is written to ``store``, along with the unmodified unreadable
    deliveries. Progress is checkpointed by ``run``, so later calls process only new errors.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = checkpoint_reliably(batch_df)
        outcome = col("outcome")
        posts = results.where(outcome == statuses.PUBLISHED)
        replay_records = posts.withColumn("partition_no", lit(_REPLAY_PARTITION))
        post_topic.publish_batch(replay_records, f"replay-{batch_id}")
        store.write_batch(REPLAY_OUTCOMES, results, batch_id)
        unreadable = results.where(outcome == statuses.UNREADABLE)
        store.write_batch(UNREADABLE_DELIVERIES, unreadable, batch_id)

    dead_letters = statuses.parse_dead_letters(
        error_topic.subscribe(store.spark, run.checkpoint_dir)
    )
    replayed = statuses.recovered(dead_letters, FeedFilter.parse(keywords, languages))
    await_queries([run.each_batch(replayed, REPLAY_OUTCOMES.name, process_batch)])


def republish_posts(posts: DataFrame, topic: Topic) -> None:
    """Republish every stored post with a non-null id, to backfill a consumer."""
    messages = filter_not_null(posts, "id").select("id", encode_post_message())
    topic.publish(messages.toDF("msg_key", "msg_value"))
