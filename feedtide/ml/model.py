"""Sentiment model registry and versioned storage for sharing models between jobs."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from feedtide.ml.classifiers import ClassifierModel, NaiveBayesModel
from feedtide.ml.neural import NeuralModel
from feedtide.ml.tfidf import TfidfModel
from feedtide.sources.files import SharedPath
from feedtide.sources.versions import VersionFolders

# All models implement ``with_probability`` and ``save``. Those in ``MODEL_KINDS`` also have ``fit``.
SentimentModel = TfidfModel | NeuralModel | ClassifierModel

MODEL_KINDS: dict[str, type[SentimentModel]] = {
    "tfidf": TfidfModel,
    "neural": NeuralModel,
    "bayes": NaiveBayesModel,
}


def save_model(spark: SparkSession, model: SentimentModel, folder: str) -> None:
    """Save the model, including its feature stages, as the latest version in ``folder``.

    Readers see the previous version until the write completes, so scoring can run concurrently.
    """
    VersionFolders(spark, folder).add(
        lambda version_path: model.save(spark, version_path)
    )


def load_model(spark: SparkSession, folder: str) -> SentimentModel:
    """Load the latest model from ``folder``, which may also be an unversioned MLlib pipeline."""
    version_path = VersionFolders(spark, folder).latest()
    if SharedPath(spark, f"{version_path or folder}/metadata").exists():
        pipeline = PipelineModel.read().session(spark).load(version_path or folder)
        return (
            TfidfModel(pipeline)
            if TfidfModel.suits(pipeline)
            else ClassifierModel(pipeline)
        )
    if version_path is None:
        raise LookupError(f"{folder} holds no saved model")
    return NeuralModel.load(spark, version_path)
