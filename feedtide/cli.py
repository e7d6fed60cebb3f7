"""Collect, store, analyse and score social posts with Spark.

A STORE is a folder or a jdbc: URL. A TOPIC is a folder or kafka://host:port/name.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.labels import DEFAULT_BAND, NeutralBand
from feedtide.jobs import maintenance
from feedtide.jobs.batch_report import run_batch_report
from feedtide.jobs.end_to_end import Deployment, read_daily_overview, run_end_to_end
from feedtide.jobs.erasure import erase_accounts
from feedtide.jobs.ingest import replay_dead_letters, republish_posts, run_ingest
from feedtide.jobs.marts import export_marts
from feedtide.jobs.monitors import LIVE_VIEWS, MONITORS
from feedtide.jobs.post_stream import compact_stream_tables, run_post_stream
from feedtide.jobs.score import SCORES, run_incremental_scoring, run_scoring
from feedtide.jobs.train import run_training, run_tuning
from feedtide.jobs.views import define_views
from feedtide.ml.examples import select_binary_examples
from feedtide.ml.model import MODEL_KINDS
from feedtide.operators.activity import MIN_POSTS
from feedtide.operators.filters import DEFAULT_KEYWORDS, DEFAULT_LANGUAGES
from feedtide.operators.history import filter_by_date_range
from feedtide.plans.catalogue import get_all_queries
from feedtide.session import build_session
from feedtide.sources.csv_files import read_labelled_csv
from feedtide.sources.database import DatabaseStore
from feedtide.sources.locations import open_feed, open_store, open_topic
from feedtide.sources.topics import EARLIEST, LATEST
from feedtide.streaming.hashtags import start_new_hashtags
from feedtide.streaming.posts import RAW_POSTS
from feedtide.streaming.runner import Consumer, StreamRun, run_consumers
from feedtide.streaming.sentiment import start_live_sentiment

_Handler = Callable[[SparkSession, Namespace], None]


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "--conf": {
        "type": _parse_spark_conf,
        "action": "append",
        "help": "a Spark setting as NAME=VALUE",
    },
    "--feed": {
        "required": True,
        "help": "folder of Parquet deliveries, or Kafka status topic",
    },
    "--topic": {"required": True, "help": "TOPIC of post messages"},
    "--error-topic": {"required": True, "help": "TOPIC for rejected deliveries"},
    "--checkpoints": {
        "required": True,
        "help": "durable shared folder for the job's progress",
    },
    "--interval": {"help": "keep running, with a batch every e.g. '30 seconds'"},
    "--starting": {
        "choices": [EARLIEST, LATEST],
        "default": EARLIEST,
        "help": "first position",
    },
    "--lateness": {
        "type": _parse_minutes,
        "help": "minutes that a post may be late; bounds the state",
    },
    "--consolidate-every": {
        "type": int,
        "help": "consolidate each table after so many batches",
    },
    "--keywords": {
        "default": DEFAULT_KEYWORDS,
        "help": "comma-separated; empty passes all",
    },
    "--languages": {
        "default": DEFAULT_LANGUAGES,
        "help": "comma-separated; empty passes all",
    },
    "--source": {"required": True, "help": "STORE to read"},
    "--posts-table": {
        "default": RAW_POSTS.name,
        "help": "the post history's table in the source",
    },
    "--scores-table": {"default": SCORES.name, "help": "the score table in the source"},
    "--destination": {"required": True, "help": "STORE to write"},
    "--database": {"required": True, "help": "jdbc: URL of the database"},
    "--requests": {
        "required": True,
        "help": "Parquet table with the user_id of each account",
    },
    "--min-posts": {
        "type": int,
        "default": MIN_POSTS,
        "help": "posts that make a user active",
    },
    "--csv": {"required": True, "help": "CSV file or folder of labelled examples"},
    "--model": {"required": True, "help": "folder of the sentiment model"},
    "--kind": {
        "choices": list(MODEL_KINDS),
        "default": "tfidf",
        "help": "the model to train",
    },
    "--sample-fraction": {
        "type": float,
        "default": 1.0,
        "help": "share of the examples to use",
    },
    "--neutral-low": {
        "type": float,
        "default": DEFAULT_BAND.low,
        "help": "negative up to this",
    },
    "--neutral-high": {
        "type": float,
        "default": DEFAULT_BAND.high,
        "help": "positive from this",
    },
    "--new-only": {
        "action": "store_true",
        "help": "add unscored posts instead of replacing all",
    },
    "--clean": {
        "action": "store_true",
        "help": "score texts without links, mentions and hashtags",
    },
    "--folder": {"required": True, "help": "folder to write"},
    "--day": {"type": date.fromisoformat, "help": "rewrite only this UTC day"},
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC day",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last UTC day",
    },
    "--data": {
        "default": ".",
        "help": "dataset folder with one Parquet table per input",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "monitors": {"nargs": "+", "choices": list(MONITORS)},
    "view": {"choices": list(LIVE_VIEWS)},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "see the command list",
    },
}
_HISTORY_OPTIONS = ("--source", "--posts-table")
_CONSUMER_OPTIONS = (
    "--topic",
    "--destination",
    "--checkpoints",
    "--interval",
    "--starting",
)
_FILTER_OPTIONS = ("--keywords", "--languages")
_NEUTRAL_BAND_OPTIONS = ("--neutral-low", "--neutral-high")

_COMMANDS: dict[str, tuple[_Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Handler], _Handler]:
    """Register a subcommand handler with the given ``_OPTIONS``; its docstring is the help text."""

    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = handler, (*options, "--conf")
        return handler

    return register


def _read_post_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_store(spark, args.source).read_existing(
        replace(RAW_POSTS, name=args.posts_table)
    )


def _consume_topic(spark: SparkSession, args: Namespace, *consumers: Consumer) -> None:
    store = open_store(spark, args.destination)
    run = StreamRun(args.checkpoints, args.interval)
    run_consumers(open_topic(args.topic), store, run, consumers, args.starting)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _print_obsolete_dirs(obsolete_dirs: Sequence[str]) -> None:
    if obsolete_dirs:
        print(
            "These folders hold rows that are no longer served. Remove them:",
            *obsolete_dirs,
            sep="\n",
        )


@_register_command(
    "ingest",
    "--feed",
    "--topic",
    "--error-topic",
    "--checkpoints",
    "--interval",
    *_FILTER_OPTIONS,
)
def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean and filter the status feed, and publish posts and errors."""
    topics = open_topic(args.topic), open_topic(args.error_topic)
    deliveries = open_feed(spark, args.feed, args.checkpoints)
    run = StreamRun(args.checkpoints, args.interval)
    run_ingest(deliveries, *topics, run, args.keywords, args.languages)


@_register_command(
    "replay",
    "--error-topic",
    "--topic",
    "--destination",
    "--checkpoints",
    *_FILTER_OPTIONS,
)
def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Recover posts from the error topic by dropping their invalid fields."""
    topics = open_topic(args.error_topic), open_topic(args.topic)
    store = open_store(spark, args.destination)
    run = StreamRun(args.checkpoints)
    replay_dead_letters(*topics, store, run, args.keywords, args.languages)


@_register_command("stream", *_CONSUMER_OPTIONS, "--lateness", "--consolidate-every")
def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Store posts from the topic and update the per-minute metrics."""
    store = open_store(spark, args.destination)
    run = StreamRun(args.checkpoints, args.interval, args.consolidate_every)
    run_post_stream(open_topic(args.topic), store, run, args.starting, args.lateness)


@_register_command("report", *_HISTORY_OPTIONS, "--destination", "--min-posts")
def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six report tables from the post history."""
    run_batch_report(
        _read_post_history(spark, args),
        open_store(spark, args.destination),
        args.min_posts,
    )


@_register_command("train", "--csv", "--model", "--sample-fraction", "--kind")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the sentiment model, and show its test metrics."""
    model_kind = MODEL_KINDS[args.kind]
    run_training(
        spark, args.csv, args.model, args.sample_fraction, model_kind
    ).metrics().show()


@_register_command(
    "score",
    "--model",
    *_HISTORY_OPTIONS,
    "--destination",
    *_NEUTRAL_BAND_OPTIONS,
    "--new-only",
    "--clean",
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the post history with a saved model."""
    job = run_incremental_scoring if args.new_only else run_scoring
    band = NeutralBand(args.neutral_low, args.neutral_high)
    job(
        args.model,
        _read_post_history(spark, args),
        open_store(spark, args.destination),
        band,
        args.clean,
    )


@_register_command("marts", *_HISTORY_OPTIONS, "--scores-table", "--folder")
def _cmd_marts(spark: SparkSession, args: Namespace) -> None:
    """Export the three CSV marts used by the charts."""
    scores = open_store(spark, args.source).read_existing(
        replace(SCORES, name=args.scores_table)
    )
    export_marts(scores, _read_post_history(spark, args), args.folder)


@_register_command("all", "--feed", "--csv", "--folder", *_FILTER_OPTIONS)
def _cmd_all(spark: SparkSession, args: Namespace) -> None:
    """Run the six jobs above in order, writing all outputs under one folder."""
    deployment = Deployment.in_folder(spark, args.folder)
    deliveries = open_feed(spark, args.feed, deployment.checkpoint_dir)
    run_end_to_end(deliveries, args.csv, deployment, args.keywords, args.languages)
    read_daily_overview(deployment).orderBy("day", ascending=False).show()


@_register_command("tune", "--csv", "--model")
def _cmd_tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the TF-IDF model's regularization by cross-validation and save the best model."""
    run_tuning(
        select_binary_examples(read_labelled_csv(spark, args.csv)), args.model
    ).show()


@_register_command("monitor", "monitors", *_CONSUMER_OPTIONS)
def _cmd_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming monitors on the topic."""
    _consume_topic(
        spark,
        args,
        *[consumer for name, consumer in MONITORS.items() if name in args.monitors],
    )


@_register_command(
    "live-sentiment", "--model", *_NEUTRAL_BAND_OPTIONS, *_CONSUMER_OPTIONS
)
def _cmd_live_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Score posts from the topic as they arrive and update per-minute sentiment totals."""
    band = NeutralBand(args.neutral_low, args.neutral_high)
    _consume_topic(
        spark, args, partial(start_live_sentiment, model_dir=args.model, band=band)
    )


@_register_command("new-hashtags", *_HISTORY_OPTIONS, *_CONSUMER_OPTIONS)
def _cmd_new_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Monitor the topic for hashtags that are not in the post history."""
    _consume_topic(
        spark,
        args,
        partial(start_new_hashtags, history=_read_post_history(spark, args)),
    )


@_register_command("show", "view", "--source", "--output")
def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Read the current state of a live report."""
    _write_or_show(LIVE_VIEWS[args.view](open_store(spark, args.source)), args)


@_register_command("views", "--database")
def _cmd_views(spark: SparkSession, args: Namespace) -> None:
    """Create database views for daily sentiment and the current metrics."""
    define_views(DatabaseStore.configured(spark, args.database))


@_register_command("consolidate", "--destination")
def _cmd_consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact the streaming job's tables and drop superseded windows."""
    _print_obsolete_dirs(compact_stream_tables(open_store(spark, args.destination)))


@_register_command("erase", "--requests", "--destination", "--folder")
def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase accounts from the history and the scores, and rebuild the reports and marts."""
    store = open_store(spark, args.destination)
    requests = spark.read.parquet(args.requests)
    erasure_counts, obsolete_dirs = erase_accounts(store, requests, args.folder)
    erasure_counts.groupBy("table_name").sum("n_erased", "n_kept").show()
    _print_obsolete_dirs(obsolete_dirs)


@_register_command("compact", *_HISTORY_OPTIONS, "--destination")
def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Write the post history deduplicated to one row per post."""
    maintenance.compact_history(
        _read_post_history(spark, args), open_store(spark, args.destination)
    )


@_register_command("upsert", "--topic", *_HISTORY_OPTIONS, "--folder")
def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and edited posts from the topic into a copy of the post history."""
    records = open_topic(args.topic).read(spark)
    maintenance.upsert_messages(records, args.folder, _read_post_history(spark, args))


@_register_command("archive", *_HISTORY_OPTIONS, "--folder", "--day")
def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the post history, partitioned by day."""
    archive = maintenance.DailyPostArchive(args.folder)
    posts = _read_post_history(spark, args)
    if args.day:
        archive.rewrite_day(posts, args.day)
    else:
        archive.write(posts)


@_register_command(
    "backfill", *_HISTORY_OPTIONS, "--destination", "--first-day", "--last-day"
)
def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the per-minute language metrics for a date range from the post history."""
    posts = filter_by_date_range(
        _read_post_history(spark, args), args.first_day, args.last_day
    )
    maintenance.backfill_language_metrics(posts, open_store(spark, args.destination))


@_register_command("republish", *_HISTORY_OPTIONS, "--topic")
def _cmd_republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the post history as messages to backfill a consumer."""
    republish_posts(_read_post_history(spark, args), open_topic(args.topic))


@_register_command("query", "name", "--data", "--output")
def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="feedtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "list", help="List the ready-made queries with their purposes."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        lines = [
            f"{name:28}{inspect.getdoc(query)}\n"
            for name, query in get_all_queries().items()
        ]
        print("".join(lines), end="")
        return
    spark = build_session(f"feedtide {args.command}", settings=dict(args.conf or []))
    args.handler(spark, args)
