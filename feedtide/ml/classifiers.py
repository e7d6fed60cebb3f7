"""Scoring with any MLlib pipeline that classifies ``text``, and a naive Bayes implementation."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, size, struct, when

from feedtide.ml.tfidf import count_terms, build_term_count_pipeline

# Naive Bayes is overconfident, so it predicts the positive class only above this probability.
BAYES_THRESHOLD = 0.6

_PREDICTION_COLUMNS = ("prediction", "label")


class ClassifierModel:
    """A binary classification pipeline mapping ``text`` to class probabilities and a prediction."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages, including their thresholds, to a new directory in MLlib format."""
        self.pipeline.write().session(spark).save(path)

    def with_probability(
        self, df: DataFrame, text_col: str = "text", output_col: str = "prob_pos"
    ) -> DataFrame:
        """Add the positive-class probability for ``text_col`` and the model's ``prediction``.

        The prediction comes from the pipeline's ``prediction`` column, falling back to ``label``.
        """
        # Nest the input columns in a struct to avoid name collisions with the pipeline's columns.
        nested = df.select(
            struct(*df.columns).alias("_row"), col(text_col).alias("text")
        )
        outputs = self.pipeline.transform(nested)
        prediction_cols = [
            column for column in _PREDICTION_COLUMNS if column in outputs.columns
        ]
        if not prediction_cols:
            raise ValueError(
                "the model yields no prediction, neither so named nor as label"
            )
        if self._probability_column() not in outputs.columns:
            raise ValueError("the model yields no class probabilities")

        probabilities = vector_to_array(self._probability_column())
        positive_prob = when(size(probabilities) == 2, probabilities[1])
        validated_prob = positive_prob.otherwise(
            raise_error("the model does not have exactly two classes")
        )
        prediction = (
            col(prediction_cols[0]).cast("double").cast("int").alias("prediction")
        )
        return outputs.select("_row.*", validated_prob.alias(output_col), prediction)

    def _probability_column(self) -> str:
        stages = [
            stage for stage in self.pipeline.stages if stage.hasParam("probabilityCol")
        ]
        return stages[-1].getProbabilityCol() if stages else "probability"


class NaiveBayesModel(ClassifierModel):
    """Multinomial naive Bayes on hashed term counts, trained in a single pass."""

    @classmethod
    def fit(
        cls, examples: DataFrame, threshold: float = BAYES_THRESHOLD
    ) -> "NaiveBayesModel":
        """Train on ``label`` and ``text``, with add-one smoothing of priors and likelihoods."""
        counts = count_terms(examples, "label")
        if counts.select("label").distinct().count() < 2:
            raise ValueError(
                "there are no labelled examples of both classes to train on"
            )
        estimator = NaiveBayes(
            featuresCol="term_counts", thresholds=[1 - threshold, threshold]
        )
        return cls(
            PipelineModel([*build_term_count_pipeline().stages, estimator.fit(counts)])
        )
