"""Jobs are idempotent and leave their tables intact after a partial failure."""

from collections import defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from feedtide.jobs import batch_report, end_to_end, maintenance
from feedtide.ml.scoring import select_post_texts, score_texts
from feedtide.operators.history import get_latest_versions
from feedtide.operators.messages import parse_messages
from feedtide.operators.sentiment import compute_daily_sentiment, label_scores
from feedtide.plans import activity, feed, history, sentiment, shared_sql, streams
from feedtide.schemas import POST_SCHEMA, POST_TEXT_SCHEMA, TOPIC_RECORD_SCHEMA
from feedtide.sources.dataset import restore_labelled_csv, read_input, stream_input
from feedtide.sources.topics import FolderTopic
from feedtide.sources.versions import VersionFolders
from feedtide.streaming import sentiment as live
from feedtide.streaming.posts import RAW_POSTS
from feedtide.streaming.runner import StreamRun, await_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    read_input_rows,
    get_sentiment_label,
    collect_rows,
    create_topic_record,
)

POST_TEXTS_SQL = f"""WITH {shared_sql.POSTS_CTE}
    SELECT id, created_at, username, lang, content_txt AS text FROM posts WHERE text IS NOT NULL"""


@pytest.fixture
def posts(spark, odd_data):
    return read_input(spark, odd_data, "stored_posts")


@pytest.fixture
def records(spark, odd_data):
    return read_input(spark, odd_data, "post_messages")


def list_data_files(base_dir):
    return set(base_dir.glob("*/day=*/*.parquet"))


def get_changed_partitions(base_dir, files_before):
    return {file.parent.name for file in list_data_files(base_dir) ^ files_before}


def assert_labels_match_probabilities(scores):
    for score in scores:
        assert 0 <= score["prob_pos"] <= 1
        assert score["label_bin"] == (score["prob_pos"] > 0.5)
        assert score["label_str"] == get_sentiment_label(score["prob_pos"])


def test_batch_report_rerun_overwrites_previous_output(posts, any_store, odd_data):
    batch_report.run_batch_report(posts, any_store, min_posts=10_000)
    assert any_store.read(batch_report.ACTIVE_USERS).isEmpty()
    batch_report.run_batch_report(posts, any_store)
    overview_df = batch_report.read_report_overview(any_store)
    assert_matches_sql(overview_df, odd_data, activity.BATCH_REPORT_JOB_SQL)


def test_each_report_is_written_with_its_own_schema(spark, posts, folders):
    batch_report.run_batch_report(posts, folders)
    for report in batch_report.REPORTS:
        assert (
            spark.read.parquet(f"{folders.path(report)}/v1/rows").schema
            == report.schema
        )


def test_sentiment_daily_registers_view_sorted_by_day(spark, tiny_data):
    sentiment.sentiment_daily(spark, tiny_data)
    days = [
        row["day"] or date.min
        for row in collect_rows(spark.sql("SELECT * FROM sentiment_daily"))
    ]
    assert len(days) > 1
    assert days == sorted(days)


def aggregate_by_minute(scores):
    probs_by_minute = defaultdict(list)
    for score in scores:
        probs_by_minute[score["created_at"].replace(second=0, microsecond=0)].append(
            score["prob_pos"]
        )
    return [
        {
            "window_start": window_start,
            "n_posts": len(probs),
            "n_pos": sum(get_sentiment_label(p) == "positive" for p in probs),
            "n_neg": sum(get_sentiment_label(p) == "negative" for p in probs),
            "n_neu": sum(get_sentiment_label(p) == "neutral" for p in probs),
            "avg_prob_pos": mean(probs),
        }
        for window_start, probs in probs_by_minute.items()
    ]


def compute_batch_scores(records, model):
    timestamped_df = parse_messages(records).where(col("created_at").isNotNull())
    return collect_rows(score_texts(select_post_texts(timestamped_df), model))


def test_live_sentiment_matches_batch_scoring(spark, sample_data, sentiment_model):
    scores = compute_batch_scores(
        read_input(spark, sample_data, "post_messages"), sentiment_model
    )
    windows_df = streams.stream_sentiment_windows(spark, sample_data)
    assert_same_rows(windows_df.drop("window_end"), aggregate_by_minute(scores))


def test_live_sentiment_resumes_from_checkpoint(
    spark, records, folders, tmp_path, model_dir, sentiment_model
):
    topic = FolderTopic(f"{tmp_path}/topic")
    run = StreamRun(f"{tmp_path}/progress")
    for batch_filter in ("msg_offset < 30000", "msg_offset >= 30000", "false"):
        topic.append(records.where(batch_filter))
        subscription = topic.subscribe(spark, run.checkpoint_dir)
        await_queries(
            [live.start_live_sentiment(subscription, folders, run, model_dir)]
        )
    scores = compute_batch_scores(records, sentiment_model)
    assert_same_rows(folders.read(live.LIVE_SCORES), scores)
    assert_same_rows(
        live.read_sentiment_windows(folders).drop("window_end"),
        aggregate_by_minute(scores),
    )


def assert_daily_overview_matches_published_posts(overview_df, spark, data_dir):
    lengths_by_day = defaultdict(list)
    for post in collect_rows(feed.status_ingest_job(spark, data_dir)):
        lengths_by_day[post["created_at"].date()].append(len(post["content"]))
    rows = collect_rows(overview_df)
    assert sorted(row["day"] for row in rows) == sorted(lengths_by_day)
    for row in rows:
        n_labelled = row["n_pos"] + row["n_neg"] + row["n_neu"]
        assert (
            row["posts_count"]
            == row["n_posts"]
            == n_labelled
            == len(lengths_by_day[row["day"]])
        )
        assert row["avg_len"] == pytest.approx(mean(lengths_by_day[row["day"]]))
        assert 0 <= row["avg_prob_pos"] <= 1


def test_end_to_end_rerun_after_failure_creates_no_duplicates(
    spark, odd_data, tmp_path
):
    deployment = end_to_end.Deployment.in_folder(spark, str(tmp_path))
    feed_stream = stream_input(spark, odd_data, "status_feed")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        end_to_end.run_end_to_end(feed_stream, f"{tmp_path}/missing.csv", deployment)
    for _ in range(2):
        end_to_end.run_end_to_end(
            feed_stream, restore_labelled_csv(spark, odd_data), deployment
        )
    assert_daily_overview_matches_published_posts(
        end_to_end.read_daily_overview(deployment), spark, odd_data
    )


def test_compaction_keeps_rows_intact_quarantines_null_ids_and_is_idempotent(
    posts, folders, odd_data
):
    maintenance.compact_history(posts, folders)
    stored_posts = read_input_rows(odd_data, "stored_posts")
    compacted_df = folders.read(maintenance.COMPACTED_POSTS).drop("n_rows")
    assert all(post in stored_posts for post in collect_rows(compacted_df))
    assert_same_rows(
        get_latest_versions(compacted_df).drop("n_rows"), collect_rows(compacted_df)
    )
    posts_without_id = [post for post in stored_posts if post["id"] is None]
    assert_same_rows(folders.read(maintenance.POSTS_WITHOUT_ID), posts_without_id)


def test_upsert_is_idempotent(posts, records, tmp_path):
    first_df, second_df = (
        maintenance.upsert_messages(records, str(tmp_path), posts) for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), collect_rows(first_df.drop("action")))
    assert second_df.where(col("action") == "inserted").isEmpty()


def test_upsert_ignores_stale_message(spark, tmp_path):
    history_df = create_df(spark, POST_SCHEMA, [{"id": "1", "content_txt": "stored"}])
    for offset, text, expected in [
        (1, "old", "old"),
        (2, "new", "new"),
        (1, "old", "new"),
    ]:
        message_df = create_df(
            spark,
            TOPIC_RECORD_SCHEMA,
            [create_topic_record(offset, {"id": "1", "content": text})],
        )
        (merged_row,) = collect_rows(
            maintenance.upsert_messages(message_df, str(tmp_path), history_df)
        )
        assert merged_row["content_txt"] == expected


def test_failed_upsert_preserves_previous_table_version(
    spark, posts, records, tmp_path
):
    merged_rows = collect_rows(
        maintenance.upsert_messages(records, str(tmp_path), posts)
    )
    versions = VersionFolders(spark, str(tmp_path))
    failing_col = when(col("id") == "3", raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(PySparkException, match="disk full"):
        versions.add(posts.withColumn("id", failing_col).write.parquet)
    assert_same_rows(spark.read.parquet(versions.latest()), merged_rows)

    new_message_df = create_df(
        spark, TOPIC_RECORD_SCHEMA, [create_topic_record(1, {"id": "new"})]
    )
    assert (
        maintenance.upsert_messages(new_message_df, str(tmp_path), posts).count()
        == len(merged_rows) + 1
    )


def test_rewrite_day_overwrites_only_target_partition(spark, posts, tmp_path):
    archive = maintenance.DailyPostArchive(str(tmp_path))
    archive.write(posts)
    files_before = list_data_files(tmp_path)
    archive.rewrite_day(posts.withColumn("lang", lit("revised")), timestamp_at().date())

    assert get_changed_partitions(tmp_path, files_before) == {"day=2025-03-03"}
    archived_rows = collect_rows(archive.read(spark))
    assert len(archived_rows) == posts.count()
    assert all(
        (row["lang"] == "revised") == (row["day"] == timestamp_at().date())
        for row in archived_rows
    )


def test_daily_report_skips_already_processed_messages(
    spark, posts, records, odd_data, tmp_path
):
    report = maintenance.DailyLanguageReport(str(tmp_path))
    report.build(posts)
    report.add(records.where(col("msg_offset") < 30_000))
    report.add(records)
    files_before = list_data_files(tmp_path)
    report.add(records)
    assert not get_changed_partitions(tmp_path, files_before)
    assert_matches_sql(report.read(spark), odd_data, history.DAILY_REPORT_REFRESH_SQL)

    report.add(
        create_df(
            spark,
            TOPIC_RECORD_SCHEMA,
            [create_topic_record(10**6, {"created_at": timestamp_at(days=1)})],
        )
    )
    assert get_changed_partitions(tmp_path, files_before) == {"day=2025-03-04"}


def test_daily_report_deduplicates_by_partition_and_offset_in_any_order(
    spark, tmp_path
):
    report = maintenance.DailyLanguageReport(str(tmp_path))
    report.build(create_df(spark, POST_SCHEMA, []))
    for partition, offsets, n_new in [
        (0, [10, 63], 2),
        (0, [-1, 5, 5, 10], 4),
        (1, [10], 5),
    ]:
        records_df = create_df(
            spark,
            TOPIC_RECORD_SCHEMA,
            [create_topic_record(n, {"created_at": timestamp_at()}) for n in offsets],
        )
        report.add(records_df.withColumn("partition_no", lit(partition)))
        assert [row["n_new"] for row in collect_rows(report.read(spark))] == [n_new]
