"""Test the jobs' use of Kafka connector options and columns against a file-backed fake."""

import json
import time
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from feedtide.cli import main
from feedtide.sources.locations import open_topic
from feedtide.sources.topics import KafkaTopic
from feedtide.streaming.posts import (
    RAW_POSTS,
    read_current_posts,
    start_current_posts,
    start_raw_posts,
)
from feedtide.streaming.runner import StreamRun, run_consumers
from tests.support import collect_rows


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Return a fake broker's directory, with one file per write to a partition (three per topic)."""
    broker_dir = tmp_path / "broker"
    broker_dir.mkdir()

    # Define these classes locally so they are pickled by value for the Python workers.
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return dict.fromkeys("012", 0)

        def read(self, start):
            rows, end = [], {}
            for partition, start_offset in start.items():
                files = sorted(broker_dir.glob(f"{self.topic}.{partition}.*"))
                values = [
                    line for file in files for line in file.read_bytes().splitlines()
                ]
                messages = enumerate(values[start_offset:], start_offset)
                rows += [
                    (None, value, int(partition), offset, datetime.now(UTC))
                    for offset, value in messages
                ]
                end[partition] = len(values)
            return iter(rows), end

        def readBetweenOffsets(self, start, end):
            return (row for row in self.read(start)[0] if row[3] < end[str(row[2])])

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            for row in rows:
                partition = zlib.crc32((row.key or "").encode()) % 3
                Path(
                    broker_dir, f"{self.topic}.{partition}.{time.time_ns()}"
                ).write_bytes(row.value)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            assert self.options["kafka.bootstrap.servers"] == "broker.example:9092"
            return FakeKafkaReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options["topic"])

    def publish(topic, messages, original_publish=KafkaTopic.publish):
        # Spark resolves Python data sources only through the current thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        original_publish(topic, messages)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "publish", publish)
    monkeypatch.setattr(
        "feedtide.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    return broker_dir


def test_statuses_are_ingested_through_kafka_into_store(broker, folders, tmp_path):
    # Synthetic statuses, including a deliberately malformed one.
    statuses = [
        '{"id": 1, "content": "<p>Big data</p>"}',
        '{"id": 2, "content": "other"}',
        "{",
    ]
    (broker / "statuses.0.first").write_text("\n".join(statuses))
    feed_uri, posts_uri, errors_uri = (
        f"kafka://broker.example:9092/{n}" for n in ("statuses", "posts", "bad")
    )

    topic_args = [
        f"--feed={feed_uri}",
        f"--topic={posts_uri}",
        f"--error-topic={errors_uri}",
    ]
    main(["ingest", *topic_args, f"--checkpoints={tmp_path}/ingest"])
    run_consumers(
        open_topic(posts_uri),
        folders,
        StreamRun(f"{tmp_path}/stream"),
        [start_raw_posts],
    )

    stored_df = folders.read(RAW_POSTS).select("id", "content_txt")
    assert collect_rows(stored_df) == [{"id": "1", "content_txt": "Big data"}]
    error = json.loads("".join(file.read_text() for file in broker.glob("bad.*")))
    assert (error["error"], error["payload"]) == ("not_object", "{")


def test_edit_order_is_preserved_across_skewed_partitions(broker, folders, tmp_path):
    feed_uri, posts_uri, errors_uri = (
        f"kafka://broker.example:9092/{n}" for n in ("statuses", "posts", "bad")
    )
    topic_args = [
        f"--feed={feed_uri}",
        f"--topic={posts_uri}",
        f"--error-topic={errors_uri}",
    ]
    run = StreamRun(f"{tmp_path}/stream")
    for start, n_posts in ((0, 7), (21, 2)):
        # Synthetic statuses.
        edits = [
            {"id": n % n_posts + 1, "content": f"data {n}"}
            for n in range(start, start + 21)
        ]
        (broker / f"statuses.0.{start}").write_text("\n".join(map(json.dumps, edits)))
        main(["ingest", *topic_args, f"--checkpoints={tmp_path}/ingest"])
        run_consumers(open_topic(posts_uri), folders, run, [start_current_posts])

    current_posts = collect_rows(read_current_posts(folders).orderBy("id"))
    latest_edits = [f"data {n}" for n in (40, 41, *range(16, 21))]
    assert [row["content_txt"] for row in current_posts] == latest_edits
    assert {row["partition_no"] for row in current_posts} == {0, 1, 2}
