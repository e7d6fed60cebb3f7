"""Queries that evaluate models on their holdout set scores."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.ml import evaluation
from feedtide.sources.dataset import read_input

_OUTCOMES = """outcomes AS (
    SELECT model_name, target = 4 AS positive, prob_pos FROM holdout_scores
    WHERE target IN (0, 4) AND prob_pos BETWEEN 0 AND 1 AND NOT isnan(prob_pos))"""


def _read_holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_outcomes(
        read_input(spark, data_dir, "holdout_scores")
    )


MODEL_AUC_SQL = f"""
WITH {_OUTCOMES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prob_pos)
        + (count(*) OVER (PARTITION BY model_name, prob_pos) - 1) / 2 AS mid_rank
    FROM outcomes)
SELECT model_name, count(*) FILTER (positive) AS n_pos, count(*) FILTER (NOT positive) AS n_neg,
    (sum(mid_rank) FILTER (positive) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM ranked GROUP BY model_name
"""


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.compute_roc_auc(_read_holdout_outcomes(spark, data_dir))


MODEL_ACCURACY_F1_SQL = f"""
WITH {_OUTCOMES}
SELECT model_name, count(*) FILTER (prob_pos > 0.5 AND positive) AS tp,
    count(*) FILTER (prob_pos > 0.5 AND NOT positive) AS fp,
    count(*) FILTER (prob_pos <= 0.5 AND NOT positive) AS tn,
    count(*) FILTER (prob_pos <= 0.5 AND positive) AS fn, (tp + tn) / count(*) AS accuracy,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
     + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / count(*) AS f1
FROM outcomes GROUP BY model_name
"""


def model_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and class-weighted F1."""
    return evaluation.compute_confusion_metrics(_read_holdout_outcomes(spark, data_dir))


MODEL_THRESHOLD_CURVE_SQL = f"""
WITH {_OUTCOMES}
SELECT model_name, pct::INTEGER AS threshold_pct,
    count(*) FILTER (prob_pos > pct / 100 AND positive) AS tp,
    count(*) FILTER (prob_pos > pct / 100 AND NOT positive) AS fp,
    tp / nullif(count(*) FILTER (positive), 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT positive), 0) AS fpr, tp / nullif(tp + fp, 0) AS ppv
FROM (SELECT *, unnest(range(101)) AS pct FROM outcomes) GROUP BY model_name, pct
"""


def model_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves across decision thresholds."""
    return evaluation.compute_threshold_curve(_read_holdout_outcomes(spark, data_dir))


MODEL_CALIBRATION_SQL = f"""
WITH {_OUTCOMES}
SELECT model_name, least(floor(prob_pos * 10), 9)::INTEGER AS bin, count(*) AS n,
    avg(prob_pos) AS avg_prob_pos, avg(positive::INTEGER) AS positive_rate,
    avg((prob_pos - positive::INTEGER) ** 2) AS brier
FROM outcomes GROUP BY ALL
"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve and Brier score per probability bin."""
    return evaluation.compute_calibration(_read_holdout_outcomes(spark, data_dir))


NEUTRAL_BAND_SWEEP_SQL = f"""
WITH {_OUTCOMES},
banded AS (
    SELECT *, unnest([2, 10, 20, 40, 60]) AS band_pct,
        unnest([0.49, 0.45, 0.40, 0.30, 0.20])::DOUBLE AS low,
        unnest([0.51, 0.55, 0.60, 0.70, 0.80])::DOUBLE AS high
    FROM outcomes)
SELECT model_name, band_pct, count(*) FILTER (prob_pos >= high) AS n_pos,
    count(*) FILTER (prob_pos <= low) AS n_neg, count(*) - n_pos - n_neg AS n_neu,
    count(*) FILTER (CASE WHEN positive THEN prob_pos >= high ELSE prob_pos <= low END)
        / nullif(n_pos + n_neg, 0) AS decided_accuracy
FROM banded GROUP BY model_name, band_pct
"""


def neutral_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each neutral band width, count neutral predictions and compute accuracy on the rest."""
    return evaluation.sweep_neutral_bands(_read_holdout_outcomes(spark, data_dir))
