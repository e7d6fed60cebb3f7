"""Ingest topic messages into raw, validated, deduplicated and latest-state post tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.messages import validate_messages, parse_messages
from feedtide.operators.rows import filter_not_null
from feedtide.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    POST_SCHEMA,
    STRING,
    TOPIC_RECORD_SCHEMA,
    extend_schema,
    make_schema,
)
from feedtide.sources.stores import Store, Table
from feedtide.sources.topics import PARTITIONED_RECORD_SCHEMA, to_partitioned_records
from feedtide.streaming.order import OffsetTracker, foreach_ordered_batch
from feedtide.streaming.runner import StreamRun
from feedtide.workspace import checkpoint_reliably

RAW_POSTS = Table("posts_raw", POST_SCHEMA, batched=True)
VALID_POSTS = Table(
    "posts_sound", extend_schema(POST_SCHEMA, msg_offset=LONG), batched=True
)
QUARANTINE = Table(
    "quarantine",
    extend_schema(TOPIC_RECORD_SCHEMA, verdict=STRING, id=STRING),
    batched=True,
)
UNIQUE_POSTS = Table(
    "posts_unique", extend_schema(POST_SCHEMA, msg_offset=LONG), batched=True
)
# Changelog with one row per changed post per batch.
POST_CHANGES = Table(
    "post_changes",
    extend_schema(
        POST_SCHEMA,
        msg_offset=LONG,
        partition_no=INT,
        last_offset=LONG,
        first_offset=LONG,
        n_messages=LONG,
        first_run=INT,
    ),
    batched=True,
)
MESSAGES_WITHOUT_ID = Table(
    "messages_without_id", PARTITIONED_RECORD_SCHEMA, batched=True
)
CONSUMED_MESSAGES = Table(
    "consumed_messages",
    make_schema(msg_offset=LONG, appended_at=TIMESTAMP, run_no=INT, id=STRING),
    batched=True,
)


def start_raw_posts(records: DataFrame, store: Store, run: StreamRun) -> StreamingQuery:
    """Append one row per message, including malformed ones, to the raw post table."""
    return run.into_table(parse_messages(records), store, RAW_POSTS)


def start_consumption_log(
    records: DataFrame, store: Store, run: StreamRun, run_no: int
) -> StreamingQuery:
    """Log which consumer run processed each message, so gaps between runs can be detected."""
    consumed = parse_messages(records, ["id"]).withColumn("run_no", lit(run_no))
    return run.into_table(consumed, store, CONSUMED_MESSAGES)


def start_quarantine(
    records: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Store valid messages as posts; quarantine the rest with their payload and failure reason."""

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        validated = checkpoint_reliably(batch_df)
        is_valid = col("verdict") == "ok"
        store.write_batch(VALID_POSTS, validated.where(is_valid), batch_id)
        store.write_batch(QUARANTINE, validated.where(~is_valid), batch_id)

    return run.each_batch(validate_messages(records), QUARANTINE.name, route_messages)


def read_validation_results(store: Store) -> DataFrame:
    """Return each message's validation result from both outputs of ``start_quarantine``."""
    columns = ["msg_offset", "verdict", "id"]
    valid_posts = store.read(VALID_POSTS).withColumn("verdict", lit("ok"))
    return valid_posts.select(*columns).unionByName(
        store.read(QUARANTINE).select(*columns)
    )


def start_unique_posts(
    records: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Deduplicate posts by id, keeping the first message no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary message within a batch and shuffle all copies of a
    post to one task. Instead, the state holds a message count per id, and updated counts are
    unioned with the batch: an id is new if its count in this batch equals its running total.
    """
    messages = filter_not_null(parse_messages(records), "id")
    ids = filter_not_null(parse_messages(records, ["id"]), "id")
    message_counts = ids.groupBy("id").agg(count("*").alias("n_ever"))

    def append_new_posts(batch_df: DataFrame, batch_id: int) -> None:
        per_id = batch_df.groupBy("id").agg(
            min_by(struct(*UNIQUE_POSTS.schema.names), "msg_offset").alias("first"),
            (count("msg_offset") == F.max("n_ever")).alias("is_new"),
        )
        store.write_batch(
            UNIQUE_POSTS, per_id.where("is_new").select("first.*"), batch_id
        )

    combined = messages.unionByName(message_counts, allowMissingColumns=True)
    return foreach_ordered_batch(
        run, records, combined, UNIQUE_POSTS.name, append_new_posts
    )


def start_current_posts(
    records: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Track the latest message per post, allowing topic partitions to advance independently.

    Records redelivered at the same offset are ignored, and records without an id go to a separate
    table. Each batch writes only its own changes, so its cost does not grow with the table.
    """
    run_no = run.count_start(records.sparkSession, POST_CHANGES.name)
    tracking_cols = dict.fromkeys(
        ("first_offset", "last_offset"), col("partition_offset")
    )
    tracking_cols |= {"n_messages": lit(1), "first_run": lit(run_no)}

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        tracker = OffsetTracker(batch_df.sparkSession, run, POST_CHANGES.name, batch_id)
        new_records = batch_df.where(tracker.is_new())
        tracker.advance(new_records)
        messages = checkpoint_reliably(
            parse_messages(
                new_records.dropDuplicates(["msg_offset"]), kept=new_records.columns
            )
        )
        store.write_batch(
            MESSAGES_WITHOUT_ID, messages.where(col("id").isNull()), batch_id
        )
        changes = _merge_post_changes(
            filter_not_null(messages, "id").withColumns(tracking_cols)
        )
        store.write_batch(POST_CHANGES, changes, batch_id)

    return run.each_batch(
        to_partitioned_records(records), POST_CHANGES.name, write_changes
    )


def read_current_posts(store: Store) -> DataFrame:
    """Return the latest version of each post, with its offset range and message count."""
    return _merge_post_changes(store.read(POST_CHANGES)).drop("msg_offset")


def _merge_post_changes(changes: DataFrame) -> DataFrame:
    latest_cols = [*POST_SCHEMA.names, "msg_offset", "partition_no", "last_offset"]
    per_post = changes.groupBy("id").agg(
        max_by(struct(*latest_cols), "msg_offset").alias("latest"),
        F.min("first_offset").alias("first_offset"),
        F.sum("n_messages").alias("n_messages"),
        F.min("first_run").alias("first_run"),
    )
    return per_post.select("latest.*", "first_offset", "n_messages", "first_run")
