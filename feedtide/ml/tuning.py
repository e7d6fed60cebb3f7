"""Cross-validation for tuning the TF-IDF model's regularisation parameter."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, struct

from feedtide.ml.evaluation import compute_roc_auc
from feedtide.ml.examples import with_folds
from feedtide.ml.tfidf import TfidfModel, TrainingFeatures, count_terms
from feedtide.session import run_concurrently
from feedtide.workspace import checkpoint_reliably

CANDIDATE_REG_PARAMS = (0.001, 0.01, 0.1)


def tune_reg_param(
    examples: DataFrame,
    reg_params: Sequence[float] = CANDIDATE_REG_PARAMS,
    n_folds: int = 3,
) -> tuple[DataFrame, TfidfModel]:
    """Return each candidate's cross-validated ROC AUC and the best model refitted on all examples.

    Texts are hashed once for all fits. IDF weights are fitted once per fold, excluding the held-out
    data, and shared across candidates. Ties are broken in favour of stronger regularisation.
    """
    spark = examples.sparkSession
    counts = count_terms(with_folds(examples, n_folds), "label", "fold", "text")
    training_sets = run_concurrently(
        spark,
        lambda fold: TrainingFeatures(counts.where(col("fold") != fold)),
        range(n_folds),
    )

    def fit_and_score(trial: tuple[int, tuple[int, float]]) -> DataFrame:
        fold, (candidate_id, reg_param) = trial
        candidate_cols = [
            lit(candidate_id).alias("candidate"),
            lit(reg_param).alias("penalty"),
        ]
        model_name = struct(*candidate_cols, "fold").alias("model_name")
        held_out = counts.where(col("fold") == fold).select(model_name, "label", "text")
        return checkpoint_reliably(
            training_sets[fold].fit(reg_param).with_probability(held_out).drop("text")
        )

    trials = itertools.product(range(n_folds), enumerate(reg_params, start=1))
    trial_scores = run_concurrently(
        spark, fit_and_score, trials, at_once=n_folds * len(reg_params)
    )
    candidate_metrics = checkpoint_reliably(
        compute_roc_auc(functools.reduce(DataFrame.unionByName, trial_scores))
        .groupBy("model_name.candidate", "model_name.penalty")
        .agg(
            F.sum(col("n_pos") + col("n_neg")).alias("n_examples"),
            avg("auc").alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
    )
    best = candidate_metrics.orderBy(desc("mean_auc"), desc("penalty")).first()
    report = candidate_metrics.withColumn("chosen", col("candidate") == best.candidate)
    return report, TrainingFeatures(counts).fit(best.penalty)
