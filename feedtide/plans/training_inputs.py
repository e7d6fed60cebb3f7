"""Shared query helpers for loading a dataset's labelled examples and training a model on them."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.ml.examples import select_binary_examples
from feedtide.ml.model import SentimentModel, save_model
from feedtide.ml.tfidf import TfidfModel
from feedtide.sources.dataset import read_repartitioned
from feedtide.workspace import create_scratch_dir


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid binary examples from ``labelled_posts`` as ``ids``, ``label`` and ``text``."""
    return select_binary_examples(read_repartitioned(spark, data_dir, "labelled_posts"))


def save_trained_model(
    spark: SparkSession, data_dir: str, model_cls: type[SentimentModel] = TfidfModel
) -> str:
    """Train a sentiment model on all of ``labelled_posts``, save it and return its directory."""
    model_dir = create_scratch_dir(spark, "model")
    save_model(spark, model_cls.fit(read_examples(spark, data_dir)), model_dir)
    return model_dir
