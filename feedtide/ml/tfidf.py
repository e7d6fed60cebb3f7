"""The standard sentiment model: hashed TF-IDF features and logistic regression, from MLlib."""

import functools
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IDFModel,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, lit, struct, unwrap_udt

from feedtide.ml.examples import clean_examples
from feedtide.workspace import checkpoint_reliably

HASH_BUCKETS = 262_144
REG_PARAM = 0.001
MAX_ITERATIONS = 30

# Each task returns a 2 MiB vector per iteration regardless of partition size, so use at most
# one task per core and sum the vectors by tree aggregation with a fan-in of ``_VECTORS_PER_SUM``.
_MIN_EXAMPLES_PER_TASK = 20_000
_VECTORS_PER_SUM = 32


def build_term_count_pipeline() -> PipelineModel:
    """Build the pipeline that hashes ``text`` into a ``term_counts`` vector. It needs no fitting."""
    return PipelineModel(
        [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=True
            ),
            StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True),
            HashingTF(
                inputCol="terms", outputCol="term_counts", numFeatures=HASH_BUCKETS
            ),
        ]
    )


def compute_hashed_term_counts(examples: DataFrame) -> DataFrame:
    """Return each example's term count vector as ascending ``buckets`` and their ``counts``."""
    vectors = build_term_count_pipeline().transform(clean_examples(examples))
    sparse_vectors = vectors.select("ids", unwrap_udt("term_counts").alias("vector"))
    return sparse_vectors.select(
        "ids",
        col("vector.indices").alias("buckets"),
        col("vector.values").cast("array<int>").alias("counts"),
    )


class TfidfModel:
    """An MLlib pipeline that extracts features from ``text`` and applies logistic regression."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline

    @staticmethod
    def suits(pipeline: PipelineModel) -> bool:
        """Return whether ``prediction`` comes from binary logistic regression at threshold 0.5."""
        last_stage = pipeline.stages[-1]
        return (
            isinstance(last_stage, LogisticRegressionModel)
            and last_stage.interceptVector.size == 1
            and not last_stage.isSet("thresholds")
            and (last_stage.getThreshold(), last_stage.getPredictionCol())
            == (0.5, "prediction")
        )

    @classmethod
    def fit(cls, examples: DataFrame, reg_param: float = REG_PARAM) -> "TfidfModel":
        """Train on ``label`` and ``text``. Text is cleaned for training but not at scoring time."""
        return TrainingFeatures(count_terms(examples, "label")).fit(reg_param)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all stages to a new folder in MLlib format."""
        self.pipeline.write().session(spark).save(folder)

    def with_probability(
        self, df: DataFrame, text_col: str = "text", output_col: str = "prob_pos"
    ) -> DataFrame:
        """Add the positive-class probability for ``text_col``, which must be non-null."""
        log_odds = col(output_col) + self.intercept
        return self.with_weight(df, text_col, output_col).withColumn(
            output_col, 1 / (1 + exp(-log_odds))
        )

    def with_weight(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the total contribution of the terms in ``text_col`` to the positive-class log-odds."""
        # Pack the input columns into a struct to avoid name collisions with pipeline columns.
        packed = df.select(
            struct(*df.columns).alias("_row"), col(text_col).alias("text")
        )
        contributions = unwrap_udt("contributions")["values"]
        weight = aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
        return self._contributions.transform(packed).select(
            "_row.*", weight.alias(output_col)
        )

    @property
    def intercept(self) -> float:
        """The log-odds of a text with no known terms."""
        return self.pipeline.stages[-1].intercept

    @functools.cached_property
    def _contributions(self) -> PipelineModel:
        """A pipeline that multiplies each text feature by its coefficient.

        MLlib's classifier stores its coefficients as a sparse vector unless most buckets are used,
        and then scans all of them for every text. A dense vector needs only one lookup per term.
        """
        *feature_stages, classifier = self.pipeline.stages
        product = ElementwiseProduct(
            scalingVec=DenseVector(classifier.coefficients.toArray()),
            inputCol=classifier.getFeaturesCol(),
            outputCol="contributions",
        )
        return PipelineModel([*feature_stages, product])


def count_terms(examples: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the ``term_counts`` of each cleaned text, checkpointed for training."""
    return checkpoint_reliably(
        build_term_count_pipeline()
        .transform(clean_examples(examples))
        .select(*columns, "term_counts")
    )


class TrainingFeatures:
    """TF-IDF features with the IDF fitted on the given ``count_terms`` output, reusable across fits."""

    def __init__(self, counts: DataFrame) -> None:
        n_examples = counts.count()
        if not n_examples:
            raise ValueError("there are no labelled examples to train on")
        n_cores = counts.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = min(n_cores, math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK))
        coalesced = counts.coalesce(self._n_tasks)
        self._weights: IDFModel = IDF(inputCol="term_counts", outputCol="features").fit(
            coalesced
        )
        # Checkpoint to avoid sending the IDF weights to executors on every optimiser iteration.
        self._features = checkpoint_reliably(
            self._weights.transform(counts).select("label", "features")
        )

    def fit(self, reg_param: float = REG_PARAM) -> TfidfModel:
        """Fit an L2-regularised logistic regression with an intercept and standardised features."""
        depth = max(2, math.ceil(math.log(self._n_tasks, _VECTORS_PER_SUM)))
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=MAX_ITERATIONS, aggregationDepth=depth
        )
        classifier = estimator.fit(self._features.coalesce(self._n_tasks))
        return TfidfModel(
            PipelineModel(
                [*build_term_count_pipeline().stages, self._weights, classifier]
            )
        )
