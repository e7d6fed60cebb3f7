"""Jobs that train and save a sentiment model from a CSV of labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from feedtide.ml.evaluation import compute_classification_metrics
from feedtide.ml.examples import select_binary_examples, clean_examples, split_by_row
from feedtide.ml.model import SentimentModel, save_model
from feedtide.ml.tfidf import TfidfModel
from feedtide.ml.tuning import tune_reg_param
from feedtide.sources.csv_files import read_labelled_csv
from feedtide.workspace import checkpoint_reliably


class TrainingRun:
    """A model fitted on 80% of the examples, with the other 20% held out as a test set."""

    def __init__(
        self,
        examples: DataFrame,
        sample_fraction: float = 1.0,
        kind: type[SentimentModel] = TfidfModel,
    ) -> None:
        split_df = checkpoint_reliably(split_by_row(examples, sample_fraction))
        self._train = split_df.where(col("split") == "train")
        self._test = split_df.where(col("split") == "test")
        self.model = kind.fit(self._train)

    def metrics(self) -> DataFrame:
        """Return one row with the split sizes and the test set's ROC AUC, accuracy and F1."""
        scored = self.model.with_probability(clean_examples(self._test))
        n_train = lit(self._train.count()).cast("long")
        n_test = zeroifnull(F.sum(col("n_pos") + col("n_neg")))
        return compute_classification_metrics(
            scored.withColumn("model_name", lit("new"))
        ).agg(
            (n_train + n_test).alias("n_examples"),
            n_train.alias("n_train"),
            n_test.alias("n_test"),
            *[F.max(metric).alias(metric) for metric in ("auc", "accuracy", "f1")],
        )


def run_training(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    sample_fraction: float = 1.0,
    kind: type[SentimentModel] = TfidfModel,
) -> TrainingRun:
    """Train on ``sample_fraction`` of the examples and replace the model in ``model_dir``."""
    examples = select_binary_examples(read_labelled_csv(spark, csv_path))
    training_run = TrainingRun(examples, sample_fraction, kind)
    save_model(spark, training_run.model, model_dir)
    return training_run


def run_tuning(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace the model in ``model_dir`` with the best candidate and return the tuning report."""
    report, best_model = tune_reg_param(examples)
    save_model(examples.sparkSession, best_model, model_dir)
    return report
