"""Exact evaluation metrics computed from rows of ``model_name``, ``label`` and ``prob_pos``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedtide.functions.labels import (
    DECISION_THRESHOLD,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    NeutralBand,
    has_binary_target,
    probability_bin,
    target_label,
)
from feedtide.operators.ordered import with_running
from feedtide.operators.rows import sum_if
from feedtide.schemas import DOUBLE, STRING, make_schema

OUTCOME_SCHEMA = make_schema(model_name=STRING, label=DOUBLE, prob_pos=DOUBLE)

CANDIDATE_BAND_PERCENTS = (2, 10, 20, 40, 60)


def filter_valid_outcomes(holdout: DataFrame) -> DataFrame:
    """Return the holdout rows that have a binary label and a valid probability."""
    valid = holdout.where(has_binary_target() & col("prob_pos").between(0, 1))
    return valid.select("model_name", target_label(), "prob_pos")


def _is_positive() -> Column:
    return col("label") == 1


def _class_counts() -> list[Column]:
    return [
        count_if(_is_positive()).alias("n_pos"),
        count_if(~_is_positive()).alias("n_neg"),
    ]


def compute_roc_auc(outcomes: DataFrame) -> DataFrame:
    """Compute ROC AUC per model, counting tied positive-negative pairs as half correct."""
    return compute_classification_metrics(outcomes).select(
        "model_name", "n_pos", "n_neg", "auc"
    )


def compute_confusion_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and support-weighted F1 per model."""
    positive_flag = _is_positive().cast("int")
    with_counts = outcomes.withColumns(
        {"n_pos": positive_flag, "n_neg": 1 - positive_flag}
    )
    return _with_accuracy_and_f1(
        with_counts.groupBy("model_name").agg(*_confusion_matrix_aggs())
    )


def compute_classification_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute the columns of ``compute_roc_auc`` and ``compute_confusion_metrics`` in one pass.

    AUC uses a running count of lower-scored negatives, so the pairs are never materialised.
    """
    counts_by_score = outcomes.groupBy("model_name", "prob_pos").agg(*_class_counts())
    cumulative = with_running(
        counts_by_score, ["model_name"], "prob_pos", sums=["n_neg"]
    )
    u_statistic = F.sum(col("n_pos") * (col("n_neg_before") + col("n_neg") / 2))
    n_pos, n_neg = F.sum("n_pos"), F.sum("n_neg")
    totals = cumulative.groupBy("model_name").agg(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        try_divide(u_statistic, n_pos.cast("double") * n_neg).alias("auc"),
        *_confusion_matrix_aggs(),
    )
    return _with_accuracy_and_f1(totals)


def _confusion_matrix_aggs() -> list[Column]:
    """Return confusion matrix aggregates for rows with class counts ``n_pos`` and ``n_neg``."""
    predicted_positive = col("prob_pos") > DECISION_THRESHOLD
    return [
        sum_if(predicted_positive, "n_pos").alias("tp"),
        sum_if(predicted_positive, "n_neg").alias("fp"),
        sum_if(~predicted_positive, "n_neg").alias("tn"),
        sum_if(~predicted_positive, "n_pos").alias("fn"),
    ]


def _with_accuracy_and_f1(confusion_matrix: DataFrame) -> DataFrame:
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))

    def weighted_f1(correct: Column, incorrect: Column) -> Column:
        return (correct + incorrect) * zeroifnull(
            try_divide(2 * correct, 2 * correct + fp + fn)
        )

    n = tp + fp + tn + fn
    return confusion_matrix.withColumns(
        {
            "accuracy": (tp + tn) / n,
            "f1": (weighted_f1(tp, fn) + weighted_f1(tn, fp)) / n,
        }
    )


def compute_threshold_curve(outcomes: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curve points per model, at thresholds in steps of 1%.

    Rows are pre-aggregated by the highest threshold they exceed, so only the counts are exploded.
    """
    nearest_pct = rint(col("prob_pos") * 100)
    highest_pct = when(col("prob_pos") > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = outcomes.groupBy("model_name", highest_pct.alias("highest")).agg(
        *_class_counts()
    )
    thresholds = counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
    exceeds_threshold = col("highest") >= col("threshold_pct")
    tp, fp = (sum_if(exceeds_threshold, count_col) for count_col in ("n_pos", "n_neg"))
    return thresholds.groupBy("model_name", "threshold_pct").agg(
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, F.sum("n_pos")).alias("tpr"),
        try_divide(fp, F.sum("n_neg")).alias("fpr"),
        try_divide(tp, tp + fp).alias("ppv"),
    )


def compute_calibration(outcomes: DataFrame) -> DataFrame:
    """Compute the mean probability, positive rate and Brier score per model and 0.1-wide bin."""
    error = col("prob_pos") - col("label")
    return outcomes.groupBy(
        "model_name", probability_bin(col("prob_pos")).alias("bin")
    ).agg(
        count("*").alias("n"),
        avg("prob_pos").alias("avg_prob_pos"),
        avg("label").alias("positive_rate"),
        avg(error * error).alias("brier"),
    )


def sweep_neutral_bands(
    outcomes: DataFrame, band_percents: Sequence[int] = CANDIDATE_BAND_PERCENTS
) -> DataFrame:
    """Compute label counts and non-neutral accuracy per model and neutral band width around 0.5."""
    true_label = when(_is_positive(), POSITIVE).otherwise(NEGATIVE)

    def aggregate_band(percent: int) -> Column:
        label = NeutralBand((100 - percent) / 200, (100 + percent) / 200).label(
            col("prob_pos")
        )
        accuracy = try_divide(count_if(label == true_label), count_if(label != NEUTRAL))
        return struct(
            lit(percent).alias("band_pct"),
            count_if(label == POSITIVE).alias("n_pos"),
            count_if(label == NEGATIVE).alias("n_neg"),
            count_if(label == NEUTRAL).alias("n_neu"),
            accuracy.alias("decided_accuracy"),
        )

    bands = outcomes.groupBy("model_name").agg(
        array(*map(aggregate_band, band_percents)).alias("bands")
    )
    return bands.select("model_name", inline("bands"))
