"""Tests for round trips and idempotent writes in stores, topics and files."""

import math
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, raise_error, spark_partition_id

from feedtide.jobs.ingest import republish_posts
from feedtide.operators.messages import parse_messages
from feedtide.schemas import (
    BINARY,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    POST_SCHEMA,
    STRING,
    extend_schema,
    make_schema,
)
from feedtide.sources.csv_files import (
    get_mart_path,
    read_labelled_csv,
    read_mart,
    write_mart,
)
from feedtide.sources.database import SETTINGS_PREFIX, DatabaseStore
from feedtide.sources.dataset import restore_labelled_csv, read_input
from feedtide.sources.files import SharedPath
from feedtide.sources.locations import open_store, open_topic
from feedtide.sources.stores import FolderStore, Table
from feedtide.sources.topics import LATEST, FolderTopic, KafkaTopic
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    read_input_rows,
    collect_rows,
    session_settings,
)

HISTORY_TABLE = Table("history", POST_SCHEMA, batched=True)
COUNTS_TABLE = Table("counts", make_schema(name=STRING, n=LONG), batched=True)
DAILY_TABLE = Table(
    "daily",
    extend_schema(COUNTS_TABLE.schema, start=TIMESTAMP),
    batched=True,
    key=("start", "name"),
)


def create_daily_df(spark, name, n, day):
    return create_df(
        spark,
        DAILY_TABLE.schema,
        [{"name": name, "n": n, "start": timestamp_at(days=day)}],
    )


def counts(spark, **values):
    return create_df(
        spark,
        COUNTS_TABLE.schema,
        [{"name": name, "n": n} for name, n in values.items()],
    )


def pairs(df):
    return sorted((row["name"], row["n"]) for row in collect_rows(df))


@pytest.mark.parametrize("batched", [True, False])
def test_replace_overwrites_existing_rows_and_round_trips_values(
    spark, any_store, odd_data, batched
):
    table = replace(HISTORY_TABLE, batched=batched)
    any_store.replace(table, create_df(spark, POST_SCHEMA, [{"id": "earlier"}]))
    any_store.replace(table, read_input(spark, odd_data, "stored_posts"))
    assert_same_rows(any_store.read(table), read_input_rows(odd_data, "stored_posts"))


def test_write_batch_overwrites_replayed_batch(spark, any_store):
    for batch_id, values in [
        (1, {"a": 1}),
        (2, {"a": 2, "half_done": 0}),
        (2, {"a": 2, "b": 3}),
    ]:
        any_store.write_batch(COUNTS_TABLE, counts(spark, **values), batch_id)
    assert pairs(any_store.read(COUNTS_TABLE)) == [("a", 1), ("a", 2), ("b", 3)]
    assert pairs(any_store.read(replace(COUNTS_TABLE, key=("name",)))) == [
        ("a", 2),
        ("b", 3),
    ]
    assert pairs(any_store.read_batch(COUNTS_TABLE, 1)) == [("a", 1)]
    assert pairs(any_store.read_batch(COUNTS_TABLE, 3)) == []


def test_failed_replace_preserves_existing_rows(spark, any_store):
    any_store.replace(COUNTS_TABLE, counts(spark, a=1))
    failing_df = counts(spark, b=2).withColumn(
        "name", raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        any_store.replace(COUNTS_TABLE, failing_df)
    assert pairs(any_store.read(COUNTS_TABLE)) == [("a", 1)]


def test_database_replace_preserves_existing_rows_after_partial_write(spark, database):
    class FailingStore(DatabaseStore):
        def _send(self, table, encoded_df, mode):
            super()._send(table, encoded_df.limit(1), mode)
            if mode == "append":
                raise OSError("connection lost")

    database.replace(COUNTS_TABLE, counts(spark, a=1))
    with pytest.raises(OSError, match="connection lost"):
        FailingStore(spark, database.url).replace(COUNTS_TABLE, counts(spark, b=2, c=3))
    assert pairs(database.read(COUNTS_TABLE)) == [("a", 1)]


def test_database_round_trips_timestamps_in_jvm_time_zone_with_dst(spark, database):
    time_zone_cls = spark._jvm.java.util.TimeZone
    dst_transitions = [(10, 26, 0), (10, 26, 1), (3, 30, 2)]
    posts = [
        {"created_at": datetime(2025, *transition, 30, 0, 1, UTC)}
        for transition in dst_transitions
    ]
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Paris"))
    try:
        database.replace(HISTORY_TABLE, create_df(spark, POST_SCHEMA, posts))
        assert_same_rows(database.read(HISTORY_TABLE).select("created_at"), posts)
    finally:
        time_zone_cls.setDefault(original_zone)


def test_consolidate_keeps_only_latest_row_per_key(spark, any_store):
    for batch_id, name in enumerate(["a", "a ", "A", None, "a", None]):
        any_store.write_batch(
            DAILY_TABLE, create_daily_df(spark, name, batch_id, 0), batch_id
        )
    latest_rows = collect_rows(any_store.read(DAILY_TABLE))
    any_store.consolidate(DAILY_TABLE)
    assert len(latest_rows) == 4
    assert_same_rows(any_store.read_batches(DAILY_TABLE).drop("batch_id"), latest_rows)


def test_consolidate_compacts_files_and_rewrites_only_changed_days(spark, folders):
    def list_files():
        return set(Path(folders.root).rglob("*.parquet"))

    for batch_id in range(9):
        folders.write_batch(
            DAILY_TABLE, create_daily_df(spark, "a", batch_id, batch_id % 3), batch_id
        )
    folders.consolidate(DAILY_TABLE)
    assert folders.discard_obsolete(DAILY_TABLE) == []
    files_before = list_files()

    folders.write_batch(DAILY_TABLE, create_daily_df(spark, "replayed", 8, 2), 8)
    folders.write_batch(DAILY_TABLE, create_daily_df(spark, "a", 9, 0), 9)
    folders.consolidate(DAILY_TABLE)
    folders.discard_obsolete(DAILY_TABLE)
    assert pairs(folders.read_batches(DAILY_TABLE)) == [("a", 7), ("a", 8), ("a", 9)]
    assert (len(files_before), len(list_files()), len(files_before & list_files())) == (
        3,
        3,
        2,
    )


def test_interrupted_consolidation_leaves_table_unchanged(spark, folders, monkeypatch):
    def fail_create(path, text):
        raise OSError("lost before the last step")

    folders.replace(HISTORY_TABLE, create_df(spark, POST_SCHEMA, [{"id": "1"}] * 2))
    folders.write_batch(
        HISTORY_TABLE,
        create_df(spark, POST_SCHEMA, [{"id": "1"}, {"created_at": timestamp_at()}]),
        1,
    )
    expected = collect_rows(folders.read(HISTORY_TABLE))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="last step"):
        patch.setattr(SharedPath, "create", fail_create)
        folders.consolidate(HISTORY_TABLE)
    assert_same_rows(folders.read(HISTORY_TABLE), expected)
    folders.consolidate(HISTORY_TABLE)
    folders.discard_obsolete(HISTORY_TABLE)
    assert_same_rows(folders.read(HISTORY_TABLE), expected)


def test_obsolete_paths_from_other_runs_are_reported_but_not_deleted(spark, folders):
    external_path = f"{folders.path(DAILY_TABLE)}/batch_id=1"
    create_daily_df(spark, "a", 1, 0).write.parquet(external_path)
    folders.consolidate(DAILY_TABLE)
    assert folders.discard_obsolete(DAILY_TABLE) == [external_path]
    assert (
        pairs(folders.read_batches(DAILY_TABLE))
        == pairs(spark.read.parquet(external_path))
        == [("a", 1)]
    )


def test_folder_store_reads_and_replaces_plain_parquet_directory(spark, folders):
    counts(spark, a=1).write.parquet(folders.path(COUNTS_TABLE))
    assert pairs(folders.read(COUNTS_TABLE)) == [("a", 1)]
    folders.replace(COUNTS_TABLE, counts(spark, b=2))
    assert pairs(folders.read(COUNTS_TABLE)) == [("b", 2)]


def test_missing_table_reads_as_empty_but_read_existing_raises(any_store):
    assert any_store.read(COUNTS_TABLE).isEmpty()
    with pytest.raises(LookupError, match="no table counts"):
        any_store.read_existing(COUNTS_TABLE)


@pytest.mark.parametrize("batched", [True, False], ids=["by shard", "by time"])
def test_database_read_returns_same_rows_for_any_partition_count(
    spark, database, odd_data, batched
):
    table = replace(HISTORY_TABLE, batched=batched)
    database.replace(table, read_input(spark, odd_data, "stored_posts"))
    for n_connections in (1, 7):
        stored_df = DatabaseStore(spark, database.url, connections=n_connections).read(
            table
        )
        assert stored_df.rdd.getNumPartitions() == n_connections
        assert_same_rows(stored_df, read_input_rows(odd_data, "stored_posts"))


def test_database_read_balances_identical_rows_across_partitions(spark, database):
    database.replace(
        HISTORY_TABLE,
        create_df(
            spark, POST_SCHEMA, [{"id": "1", "created_at": timestamp_at()}] * 900
        ),
    )
    partition_sizes = collect_rows(
        database.read(HISTORY_TABLE).groupBy(spark_partition_id()).count()
    )
    assert (
        max(row["count"] for row in partition_sizes) < 1.3 * 900 / database.connections
    )


def test_database_rewrites_batch_when_task_retry_inserts_duplicates(spark, database):
    class TaskRetryStore(DatabaseStore):
        repeats = 1

        def _send(self, table, encoded_df, mode):
            super()._send(table, encoded_df, mode)
            if mode == "append" and self.repeats:
                self.repeats -= 1
                super()._send(table, encoded_df.limit(1), mode)

    TaskRetryStore(spark, database.url).write_batch(
        COUNTS_TABLE, counts(spark, a=1, b=2), 1
    )
    assert pairs(database.read(COUNTS_TABLE)) == [("a", 1), ("b", 2)]


def test_database_replace_preserves_dependent_views(spark, database):
    database.replace(COUNTS_TABLE, counts(spark, a=1))
    database._execute(
        'CREATE VIEW large AS SELECT "name", "n" FROM counts WHERE "n" > 1'
    )
    database.replace(COUNTS_TABLE, counts(spark, a=1, b=2))
    assert pairs(database.read(Table("large", COUNTS_TABLE.schema))) == [("b", 2)]


def test_database_replace_allows_schema_change(spark, database):
    database.replace(Table("counts", make_schema(id=LONG)), spark.range(3))
    database.replace(COUNTS_TABLE, counts(spark, a=1))
    assert pairs(database.read(COUNTS_TABLE)) == [("a", 1)]


def test_database_writes_non_finite_numbers_as_null(spark, database):
    table = Table("numbers", make_schema(value=DOUBLE))
    values = [math.nan, math.inf, -math.inf, 0.1]
    database.replace(
        table, create_df(spark, table.schema, [{"value": value} for value in values])
    )
    assert_same_rows(database.read(table), [{"value": None}] * 3 + [{"value": 0.1}])


def test_postgresql_encoding_keeps_arrays_and_replaces_nul_characters(spark):
    store = DatabaseStore(spark, "jdbc:postgresql://db.example/posts")
    posts_df = create_df(
        spark, POST_SCHEMA, [{"content_txt": "a\0b", "hashtags": ["\0", None]}]
    )
    (row,) = collect_rows(store._encode(HISTORY_TABLE, posts_df, batch_id=1))
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert (row["id"], row["content_txt"], row["hashtags"]) == (
        None,
        f"a{replacement}b",
        [replacement, None],
    )


def test_database_rejects_unsafe_table_names(database):
    with pytest.raises(ValueError, match="plain SQL table name"):
        database.read(replace(COUNTS_TABLE, name="counts; DROP TABLE history"))


def test_open_store_resolves_location_and_reads_session_settings(spark):
    # The username is a dummy value.
    settings = {
        f"{SETTINGS_PREFIX}user": "analyst",
        f"{SETTINGS_PREFIX}connections": "32",
    }
    with session_settings(spark, settings):
        store = open_store(spark, "jdbc:postgresql://db.example/posts")
    assert (store.properties, store.connections) == ({"user": "analyst"}, 32)
    assert store.is_postgresql
    assert open_store(spark, "jdbc:derby:memory:unused").properties == {}
    assert isinstance(open_store(spark, "hdfs://cluster.example/posts"), FolderStore)


def test_open_topic_parses_kafka_url_into_connector_options():
    topic = open_topic("kafka://one:9092,two:9092/new?maxOffsetsPerTrigger=5")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.reader_options(LATEST) == common_options | {
        "subscribe": "new",
        "startingOffsets": LATEST,
    }
    assert topic.writer_options() == common_options | {"topic": "new"}
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic("kafka://a.example:9092")


def test_open_topic_parses_folder_options():
    topic = open_topic("/topics/new?maxFilesPerTrigger=5")
    assert topic == FolderTopic("/topics/new", {"maxFilesPerTrigger": "5"})


def test_kafka_offsets_are_unique_across_partitions_and_ordered_within(spark):
    schema = make_schema(
        partition=INT, offset=LONG, timestamp=TIMESTAMP, key=BINARY, value=BINARY
    )
    kafka_rows = [
        {"partition": p, "offset": o, "value": b"{}"}
        for p, o in [(0, 0), (1, 0), (0, 1)]
    ]
    records = collect_rows(KafkaTopic.as_records(create_df(spark, schema, kafka_rows)))
    offsets = [row["msg_offset"] for row in records]
    assert offsets == sorted(set(offsets))


def test_subscribe_rejects_unknown_starting_position(spark, tmp_path):
    with pytest.raises(ValueError, match="starting must be"):
        FolderTopic(str(tmp_path)).subscribe(spark, str(tmp_path), "newest")


def test_republished_posts_round_trip_through_topic(spark, odd_data, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        republish_posts(read_input(spark, odd_data, "stored_posts"), topic)
    records = collect_rows(topic.read(spark))
    assert len({row["msg_offset"] for row in records}) == len(records)
    assert not any(b"\n" in row["msg_value"] for row in records)

    stored_posts = [
        post
        for post in read_input_rows(odd_data, "stored_posts")
        if post["id"] is not None
    ]
    expected = [
        post | {"lang": "und"} if post["lang"] is None else post
        for post in stored_posts
    ]
    assert_same_rows(
        parse_messages(topic.read(spark)).select(*POST_SCHEMA.names), expected * 2
    )


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, odd_data):
    labelled_df = read_labelled_csv(spark, restore_labelled_csv(spark, odd_data))
    n_rows = len(collect_rows(labelled_df))
    assert labelled_df.count() == n_rows
    for column in labelled_df.columns:
        assert len(collect_rows(labelled_df.select(column))) == n_rows


def test_labelled_csv_splits_records_only_on_line_feed(spark, tmp_path):
    def round_trip_texts(line_ending, *fields, **options):
        content = "".join(f"0,1,d,f,u,{field}{line_ending}" for field in fields)
        (tmp_path / "lines.csv").write_bytes(content.encode())
        return [
            row["text"]
            for row in collect_rows(read_labelled_csv(spark, str(tmp_path), **options))
        ]

    for line_ending in ("\n", "\r\n"):
        fields = "a\rb", '"c\rd"', '"e "', "f ", "", '""', "g\r4,2,d,f,u,h"
        assert round_trip_texts(line_ending, *fields) == [
            "a\rb",
            "c\rd",
            "e ",
            "f ",
            None,
            None,
        ]
    assert round_trip_texts("\n", "a\r", '"b\r"', crlf=False) == ["a\r", "b\r"]


def test_write_mart_writes_single_sorted_csv_and_preserves_special_characters(
    spark, tmp_path
):
    names = [" padded ", 'a,"b"', "two\nlines", "back\\slash", "#hash", "猫", None]
    rows = [{"name": name, "n": n} for n, name in enumerate(names)]
    write_mart(counts(spark, earlier=1), str(tmp_path), COUNTS_TABLE, "n")
    write_mart(
        create_df(spark, COUNTS_TABLE.schema, rows).repartition(3),
        str(tmp_path),
        COUNTS_TABLE,
        desc("n"),
    )

    assert collect_rows(read_mart(spark, str(tmp_path), COUNTS_TABLE)) == rows[::-1]
    (csv_path,) = tmp_path.glob("*/*.csv")
    assert csv_path == Path(get_mart_path(str(tmp_path), COUNTS_TABLE))
    assert csv_path.read_text(encoding="utf-8").startswith("name,n\n")
