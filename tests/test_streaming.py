"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

import random
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.jobs.maintenance import backfill_language_metrics
from feedtide.operators.messages import key_by_post_id
from feedtide.plans import streams
from feedtide.plans.shared_sql import MESSAGES_CTE
from feedtide.schemas import POST_SCHEMA, TOPIC_RECORD_SCHEMA
from feedtide.sources.dataset import read_input
from feedtide.sources.stores import FolderStore
from feedtide.sources.topics import EARLIEST, LATEST, FolderTopic
from feedtide.streaming import hashtags, posts, users
from feedtide.streaming.runner import StreamRun, await_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    read_input_rows,
    collect_rows,
    fetch_sql_rows,
    create_topic_record,
)


class CrashingStore(FolderStore):
    """Store that fails once after writing to a ``crash_on`` table, before the checkpoint commit."""

    crash_on = ()

    def write_batch(self, table, df, batch_id):
        super().write_batch(table, df, batch_id)
        if self.crash_on == "any" or table in self.crash_on:
            self.crash_on = ()
            raise OSError("lost after writing")


class StreamHarness:
    """Runs streaming queries against a test topic, store and checkpoint directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.topic = FolderTopic(f"{folder}/topic")
        self.store = CrashingStore(spark, f"{folder}/tables")
        self.run = StreamRun(f"{folder}/progress")

    def publish(self, records):
        self.topic.append(create_df(self.spark, TOPIC_RECORD_SCHEMA, records))

    def consume(self, start_query, starting=EARLIEST):
        records_df = self.topic.subscribe(self.spark, self.run.checkpoint_dir, starting)
        query = start_query(records_df, self.store, self.run)
        await_queries([query])
        return query

    def consume_roughly(self, start_query, records):
        """Consume in three runs: the second crashes after a write and the third replays that batch."""
        first_batch, second_batch, third_batch = split_into_batches(records, 3)
        self.publish(first_batch)
        self.consume(start_query)
        self.publish(second_batch)
        self.store.crash_on = "any"
        with pytest.raises(StreamingQueryException, match="lost after writing"):
            self.consume(start_query)
        self.publish(third_batch)
        self.consume(start_query)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_batches(records, n_batches):
    sorted_records = sorted(records, key=lambda record: record["msg_offset"])
    batch_size = -(-len(sorted_records) // n_batches)
    return [
        sorted_records[start : start + batch_size]
        for start in range(0, len(sorted_records), batch_size)
    ]


def table(table_def):
    return lambda store: store.read(table_def)


def create_post_record(offset, **fields):
    return create_topic_record(
        offset, {"id": str(offset), "created_at": timestamp_at()} | fields
    )


ORDER_DEPENDENT_STREAMS = [
    streams.stream_unique_posts,
    streams.stream_closed_windows,
    streams.stream_active_users,
]


def test_current_posts_track_offsets_per_partition_and_ignore_redeliveries(spark, rig):
    rig.topic = FolderTopic(rig.topic.path, partitions=3)
    ids = [None if n % 7 == 0 else f"p{n % 11}" for n in range(60)]
    input_df = create_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [create_post_record(n, id=id_, reblogs=n) for n, id_ in enumerate(ids)],
    )
    records_df = rig.topic.numbered(key_by_post_id(input_df))
    first_batch_df = records_df.where("partition_offset < 2 + 3 * partition_no")
    rig.topic.append(first_batch_df.union(first_batch_df))
    rig.consume(posts.start_current_posts)
    rig.topic.append(records_df)
    rig.store.crash_on = "any"
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        rig.consume(posts.start_current_posts)
    rig.topic.append(first_batch_df)
    rig.consume(posts.start_current_posts)

    next_offsets, expected = Counter(), {}
    for n, id_ in enumerate(ids):
        partition = zlib.crc32(id_.encode()) % 3 if id_ else 0
        offset, next_offsets[partition] = (
            next_offsets[partition],
            next_offsets[partition] + 1,
        )
        first_seen = {
            "first_offset": offset,
            "first_run": 1 if offset < 2 + 3 * partition else 3,
        }
        latest = {
            "id": id_,
            "partition_no": partition,
            "last_offset": offset,
            "reblogs": n,
        }
        expected[id_] = (
            expected.get(id_, first_seen) | latest | {"n_messages": ids.count(id_)}
        )
    assert (
        rig.store.read(posts.MESSAGES_WITHOUT_ID).count()
        == expected.pop(None)["n_messages"]
    )
    assert_same_rows(
        posts.read_current_posts(rig.store).select(*expected["p1"]), expected.values()
    )


def test_new_hashtags_match_sql_after_restarts_and_replays(spark, rig, odd_data):
    history_df = read_input(spark, odd_data, "stored_posts")
    start_query = partial(hashtags.start_new_hashtags, history=history_df)
    rig.consume_roughly(start_query, read_input_rows(odd_data, "post_messages"))
    result_df = rig.store.read(hashtags.NEW_HASHTAGS)
    assert_matches_sql(result_df, odd_data, streams.STREAM_NEW_HASHTAGS_SQL)


@pytest.mark.parametrize(
    ("first_start", "stored"), [(LATEST, ["2"]), (EARLIEST, ["1", "2"])]
)
def test_checkpoint_overrides_starting_position(rig, first_start, stored):
    rig.publish([create_post_record(1)])
    rig.consume(posts.start_raw_posts, first_start)
    rig.publish([create_post_record(2)])
    rig.consume(posts.start_raw_posts, LATEST)
    rig.consume(posts.start_raw_posts, EARLIEST)
    assert (
        sorted(row["id"] for row in collect_rows(rig.store.read(posts.RAW_POSTS)))
        == stored
    )


def test_latest_consumes_messages_newer_than_backlog_by_offset_or_arrival_time(rig):
    rig.publish([create_topic_record(5, {"id": "backlog"}, timestamp_at())])
    rig.consume(posts.start_raw_posts, LATEST)
    rig.publish(
        [
            create_topic_record(6, {"id": "higher"}),
            create_topic_record(1, {"id": "later"}, timestamp_at(hours=1)),
        ]
    )
    rig.consume(posts.start_raw_posts, LATEST)
    stored_rows = collect_rows(rig.store.read(posts.RAW_POSTS))
    assert sorted(row["id"] for row in stored_rows) == ["higher", "later"]


def test_new_checkpoint_does_not_overwrite_earlier_batches(rig, tmp_path):
    rig.publish([create_post_record(1)])
    rig.consume(posts.start_raw_posts)
    rig.topic, rig.run = FolderTopic(f"{tmp_path}/other"), StreamRun(
        f"{tmp_path}/fresh"
    )
    rig.publish([create_post_record(2)])
    rig.consume(posts.start_raw_posts)
    assert sorted(
        row["id"] for row in collect_rows(rig.store.read(posts.RAW_POSTS))
    ) == ["1", "2"]


def test_late_post_merges_two_sessions(rig):
    def ingest_and_get_session_sizes(*minutes):
        rig.publish(
            [
                create_post_record(
                    n, username="ann", created_at=timestamp_at(minutes=n)
                )
                for n in minutes
            ]
        )
        rig.consume(users.start_sessions)
        sessions = collect_rows(users.read_sessions(rig.store).orderBy("first_at"))
        return [session["posts_count"] for session in sessions]

    assert ingest_and_get_session_sizes(5, 65, 96) == [1, 1, 1]
    assert ingest_and_get_session_sizes(35) == [3, 1]


def test_trending_ranking_is_exact_after_every_batch(rig):
    rng, totals = random.Random(3), Counter()
    for offset in range(5):
        tags = rng.choices("abcdef"[offset:], k=6)
        totals.update(tags)
        rig.publish([create_post_record(offset, hashtags=tags)])
        rig.consume(partial(hashtags.start_trending, step="60 minutes", places=2))
        ranking = collect_rows(
            hashtags.read_trending(rig.store, places=2).orderBy("rank")
        )
        expected = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:2]
        assert [(row["hashtag"], row["n"]) for row in ranking] == expected


def test_hashtag_summary_stays_within_size_and_error_bounds(rig):
    rng, n_counters = random.Random(5), 20
    tags = [f"t{int(rng.paretovariate(0.4))}" for _ in range(3000)] + [
        "late_burst"
    ] * 600
    records = [
        create_post_record(start, hashtags=tags[start : start + 30])
        for start in range(0, len(tags), 30)
    ]
    rig.consume_roughly(
        partial(hashtags.start_hashtag_summary, counters=n_counters), records
    )

    summary_rows = collect_rows(rig.store.read_batches(hashtags.HASHTAG_SUMMARY))
    assert (
        max(Counter(row["batch_id"] for row in summary_rows).values()) <= n_counters + 1
    )
    heavy_hitters = collect_rows(hashtags.read_heavy_hashtags(rig.store, min_share=0))
    assert {row["n_total"] for row in heavy_hitters} == {len(tags)}
    estimates = Counter({row["hashtag"]: row["approx_n"] for row in heavy_hitters})
    for hashtag, true_count in Counter(tags).items():
        assert 0 <= true_count - estimates[hashtag] <= len(tags) / (n_counters + 1)


def test_approx_heavy_hashtags_reports_frequent_tags_and_omits_rare_tags(
    spark, any_data
):
    tags_sql = (
        f"WITH {MESSAGES_CTE} SELECT lower(unnest(hashtags)) AS tag FROM messages"
    )
    true_counts = Counter(
        row["tag"] for row in fetch_sql_rows(any_data, tags_sql) if row["tag"]
    )
    rows = collect_rows(streams.approx_heavy_hashtags(spark, any_data))
    heavy_hitters = {row["hashtag"]: row for row in rows}
    assert {
        tag for tag, n in true_counts.items() if n >= 0.005 * true_counts.total()
    } <= heavy_hitters.keys()
    for tag, row in heavy_hitters.items():
        assert row["n_total"] == true_counts.total()
        assert true_counts[tag] >= 0.003 * true_counts.total()
        assert abs(row["approx_n"] - true_counts[tag]) <= 0.001 * true_counts.total()
