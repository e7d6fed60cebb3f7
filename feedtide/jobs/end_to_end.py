"""End-to-end pipeline: ingest, store, report, train, score and export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.batch_report import AVG_LEN_PER_DAY, POSTS_PER_DAY, run_batch_report
from feedtide.jobs.ingest import run_ingest
from feedtide.jobs.marts import DAILY_MART, export_marts
from feedtide.jobs.post_stream import run_post_stream
from feedtide.jobs.score import SCORES, run_scoring
from feedtide.jobs.train import run_training
from feedtide.operators.filters import DEFAULT_KEYWORDS, DEFAULT_LANGUAGES
from feedtide.sources.csv_files import read_mart
from feedtide.sources.stores import FolderStore, Store
from feedtide.sources.topics import FolderTopic, Topic
from feedtide.streaming.posts import RAW_POSTS
from feedtide.streaming.runner import StreamRun


@dataclass(frozen=True)
class Deployment:
    """The topics, store and directories that the jobs use to exchange data."""

    post_topic: Topic
    error_topic: Topic
    store: Store
    checkpoint_dir: str
    model_dir: str
    mart_dir: str

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "Deployment":
        """Create a deployment under one shared directory, with no broker or database."""
        return cls(
            post_topic=FolderTopic(f"{root}/topics/posts"),
            error_topic=FolderTopic(f"{root}/topics/errors"),
            store=FolderStore(spark, f"{root}/tables"),
            checkpoint_dir=f"{root}/checkpoints",
            model_dir=f"{root}/model",
            mart_dir=f"{root}/marts",
        )


def run_end_to_end(
    deliveries: DataFrame,
    labelled_csv_path: str,
    places: Deployment,
    keywords: str | None = DEFAULT_KEYWORDS,
    languages: str | None = DEFAULT_LANGUAGES,
) -> None:
    """Run all stages on the available ``deliveries``, each reading the upstream output.

    The two streams resume from their checkpoints and all later stages overwrite their output, so
    this is safe to rerun after an interruption at any point, or whenever new data arrives.
    """
    store = places.store
    run = StreamRun(places.checkpoint_dir)
    run_ingest(
        deliveries, places.post_topic, places.error_topic, run, keywords, languages
    )
    run_post_stream(places.post_topic, store, run)
    history = store.read(RAW_POSTS)
    run_batch_report(history, store)
    run_training(store.spark, labelled_csv_path, places.model_dir)
    run_scoring(places.model_dir, history, store)
    export_marts(store.read(SCORES), history, places.mart_dir)


def read_daily_overview(places: Deployment) -> DataFrame:
    """Join daily volume from the batch reports with sentiment from the daily mart."""
    store = places.store
    daily_volume = store.read(POSTS_PER_DAY).join(store.read(AVG_LEN_PER_DAY), "day")
    return daily_volume.join(
        read_mart(store.spark, places.mart_dir, DAILY_MART), "day", "left"
    )
