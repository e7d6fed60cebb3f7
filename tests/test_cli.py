"""CLI commands read each other's output from the paths given on the command line."""

import csv

import pytest

from feedtide.cli import main
from feedtide.jobs.maintenance import COMPACTED_POSTS, DailyPostArchive
from feedtide.jobs.monitors import LIVE_VIEWS, MONITORS
from feedtide.plans import history, streams
from feedtide.plans.catalogue import get_all_queries
from feedtide.plans.hashtags import TOP_HASHTAGS_SQL
from feedtide.sources.dataset import TABLE_SETTINGS_PREFIX, read_input
from feedtide.sources.topics import FolderTopic
from feedtide.sources.versions import VersionFolders
from feedtide.streaming.posts import RAW_POSTS
from tests.support import assert_matches_sql, session_settings

DAY = "2025-03-04"


def command(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*args, *flags])


def test_live_reports_share_store_and_checkpoint_directory(
    spark, tiny_data, odd_data, folders, model_dir, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.append(read_input(spark, odd_data, "post_messages"))
    paths = {
        "topic": topic.path,
        "destination": folders.root,
        "checkpoints": tmp_path / "done",
    }
    folders.replace(RAW_POSTS, read_input(spark, tiny_data, "stored_posts"))

    command("new-hashtags", source=folders.root, **paths)
    command("monitor", *MONITORS, **paths)
    command("live-sentiment", model=model_dir, **paths)
    command("stream", lateness=10, **paths)
    command("show", "sessions", source=folders.root, output=tmp_path / "sessions")

    assert [
        name for name, read_view in LIVE_VIEWS.items() if read_view(folders).isEmpty()
    ] == []
    sessions = spark.read.parquet(str(tmp_path / "sessions"))
    assert_matches_sql(sessions, odd_data, streams.STREAM_USER_SESSIONS_SQL)


def test_maintenance_commands(spark, odd_data, folders, tmp_path):
    posts = read_input(spark, odd_data, "stored_posts")
    folders.replace(RAW_POSTS, posts)
    source, topic = folders.root, tmp_path / "topic"

    command("compact", source=source, destination=source)
    command("republish", source=source, topic=topic)
    command("upsert", source=source, topic=topic, folder=tmp_path / "merged")
    command("archive", source=source, folder=tmp_path)
    command("archive", source=source, folder=tmp_path, day=DAY)
    command("backfill", source=source, destination=source, first_day=DAY, last_day=DAY)

    merged = spark.read.parquet(
        VersionFolders(spark, str(tmp_path / "merged")).latest()
    )
    assert (
        merged.where("action = 'updated'").count()
        == folders.read(COMPACTED_POSTS).count()
        > 0
    )
    assert DailyPostArchive(str(tmp_path)).read(spark).count() == posts.count()
    single_day_sql = f"FROM ({history.WINDOW_METRICS_BACKFILL_SQL}) WHERE window_start::DATE = '{DAY}'"
    assert_matches_sql(
        LIVE_VIEWS["language-metrics"](folders), odd_data, single_day_sql
    )


def test_list_prints_each_query_and_description_on_one_line(capsys):
    command("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_runs_query_by_name(spark, tiny_data, tmp_path):
    command("query", "top_hashtags", data=tiny_data, output=tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), tiny_data, TOP_HASHTAGS_SQL
    )


def test_query_reads_job_output_tables(spark, odd_data, folders, tmp_path):
    folders.replace(RAW_POSTS, read_input(spark, odd_data, "stored_posts"))
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.append(read_input(spark, odd_data, "post_messages").repartition(3))
    table_paths = {"stored_posts": folders.path(RAW_POSTS), "post_messages": topic.path}
    settings = {
        f"{TABLE_SETTINGS_PREFIX}{name}": path for name, path in table_paths.items()
    }
    with session_settings(spark, dict.fromkeys(settings, "replaced by the command")):
        options = [f"--conf={name}={path}" for name, path in settings.items()]
        command("query", "stream_new_hashtags", *options, output=tmp_path / "result")
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, odd_data, streams.STREAM_NEW_HASHTAGS_SQL)


def test_report_fails_without_writing_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(LookupError, match="no table posts_raw"):
        command(
            "report", source=tmp_path / "mistyped", destination=tmp_path / "reports"
        )
    assert not (tmp_path / "reports").exists()
