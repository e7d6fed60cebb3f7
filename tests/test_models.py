"""Test model accuracy on held-out data and the consistency of model reports."""

import functools
import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from feedtide.jobs.train import TrainingRun
from feedtide.ml import layers
from feedtide.ml.classifiers import ClassifierModel
from feedtide.ml.evaluation import compute_classification_metrics
from feedtide.ml.examples import clean_examples, split_by_id, split_by_row
from feedtide.ml.model import load_model, save_model
from feedtide.ml.neural import NeuralModel
from feedtide.ml.scoring import score_texts, compute_term_weights
from feedtide.ml.tfidf import TfidfModel, build_term_count_pipeline
from feedtide.plans.texts import LABELLED_CSV_SCAN_SQL, POST_TOKENS_SQL
from feedtide.plans.training_inputs import read_examples
from feedtide.schemas import DOUBLE, POST_SCHEMA, POST_TEXT_SCHEMA, STRING, make_schema
from tests.support import create_df, collect_rows

EXAMPLE_SCHEMA = make_schema(label=DOUBLE, text=STRING)


def pairwise_auc(rows, probability_col):
    positive, negative = (
        np.array([row[probability_col] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def create_texts_df(spark, *texts):
    return create_df(spark, EXAMPLE_SCHEMA, [{"text": text} for text in texts])


def probabilities(scored_df):
    return [row["prob_pos"] for row in collect_rows(scored_df)]


def test_held_out_and_unsampled_rows_do_not_leak_into_training(spark):
    examples_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [{"label": n % 2, "text": f"word{n}"} for n in range(200)],
    )
    split_rows = collect_rows(split_by_row(examples_df, fraction=0.5))
    train_terms = {row["text"] for row in split_rows if row["split"] == "train"}
    assert 70 <= len(split_rows) <= 130

    model = TrainingRun(examples_df, sample_fraction=0.5).model
    weights = collect_rows(compute_term_weights(examples_df, model, min_examples=1))
    assert {row["term"] for row in weights if abs(row["weight"]) > 1e-9} == train_terms


def test_fit_raises_on_empty_training_set(spark):
    for fit in (TfidfModel.fit, NeuralModel.fit):
        with pytest.raises(ValueError, match="no labelled examples"):
            fit(create_df(spark, EXAMPLE_SCHEMA, []))


def test_single_class_training_gives_probability_one_and_finite_weights(spark):
    examples_df = create_df(spark, EXAMPLE_SCHEMA, [{"label": 1, "text": "good"}] * 3)
    model = TfidfModel.fit(examples_df)
    assert probabilities(model.with_probability(create_texts_df(spark, "bad"))) == [1]
    assert [
        row["weight"]
        for row in collect_rows(
            compute_term_weights(examples_df, model, min_examples=1)
        )
    ] == [0]


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    examples_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [{"label": 1, "text": "good"}, {"label": 0, "text": "bad"}],
    )
    prob_good, prob_bad = probabilities(
        TfidfModel.fit(examples_df).with_probability(examples_df)
    )
    assert prob_bad < 0.5 < prob_good


def test_scoring_ignores_case_word_order_and_stop_words(spark, sentiment_model):
    input_df = create_texts_df(
        spark, "good love", "The LOVE is not good", "sad bad", "", "猫"
    )
    good, reordered, bad, empty, non_latin = probabilities(
        sentiment_model.with_probability(input_df)
    )
    assert good == reordered
    assert bad < empty == non_latin < good


def test_scoring_raises_when_model_has_no_prediction(spark):
    with pytest.raises(ValueError, match="yields no prediction"):
        ClassifierModel(build_term_count_pipeline()).with_probability(
            create_texts_df(spark, "good")
        )


@pytest.mark.parametrize(
    ("learner", "settings", "label_of_good"),
    [
        (DecisionTreeClassifier, {"predictionCol": "label"}, 1),
        (LogisticRegression, {"threshold": 0.9}, 0),
    ],
)
def test_scoring_uses_prediction_of_saved_classifier(
    spark, tmp_path, learner, settings, label_of_good
):
    labelled_rows = [("good", 1)] * 3 + [("good", 0), ("bad", 1)] + [("bad", 0)] * 3
    stages = [
        Tokenizer(inputCol="text", outputCol="id"),
        CountVectorizer(inputCol="id", outputCol="features"),
        learner(labelCol="target", probabilityCol="chances", **settings),
    ]
    examples_df = spark.createDataFrame(
        labelled_rows, "text string, target int"
    ).coalesce(1)
    Pipeline(stages=stages).fit(examples_df).save(str(tmp_path / "model"))
    input_df = create_df(spark, POST_TEXT_SCHEMA, [{"id": "1", "text": "good"}])
    (score,) = collect_rows(
        score_texts(input_df, load_model(spark, str(tmp_path / "model")))
    )
    assert score["prob_pos"] == pytest.approx(0.75, abs=1e-3)
    assert (score["id"], score["label_bin"], score["label_str"]) == (
        "1",
        label_of_good,
        "positive",
    )


def test_scores_and_metrics_match_mllib(spark, tiny_data, sentiment_model):
    examples_df = clean_examples(read_examples(spark, tiny_data))
    scored_df = sentiment_model.with_probability(examples_df)
    predictions_df = sentiment_model.pipeline.transform(examples_df)
    expected = [
        row.probability[1] for row in predictions_df.select("probability").collect()
    ]
    assert probabilities(scored_df) == pytest.approx(expected, abs=1e-12)

    (metrics,) = collect_rows(
        compute_classification_metrics(scored_df.withColumn("model_name", lit("saved")))
    )
    evaluators = {
        "auc": BinaryClassificationEvaluator(numBins=0),
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "f1": MulticlassClassificationEvaluator(metricName="f1"),
    }
    for name, evaluator in evaluators.items():
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df))


def test_clean_option_scores_cleaned_text_and_preserves_original(
    spark, sentiment_model
):
    input_df = create_df(
        spark, POST_TEXT_SCHEMA, [{"text": "good"}, {"text": "good #sad @bad"}]
    )
    untagged, tagged = collect_rows(score_texts(input_df, sentiment_model, clean=True))
    assert (tagged["text"], tagged["prob_pos"]) == (
        "good #sad @bad",
        untagged["prob_pos"],
    )
    assert (
        probabilities(score_texts(input_df, sentiment_model))[1] < untagged["prob_pos"]
    )


def test_load_model_returns_latest_complete_version(spark, sentiment_model, tmp_path):
    class FailingSaveModel(NeuralModel):
        def save(self, spark, path):
            super().save(spark, path)
            raise OSError("lost while saving")

    model_path = str(tmp_path)
    weights = layers.init_weights(0)
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(LookupError, match="no saved model"):
        load_model(spark, model_path)
    save_model(spark, sentiment_model, model_path)
    with pytest.raises(OSError, match="lost while saving"):
        save_model(spark, FailingSaveModel(weights), model_path)
    assert isinstance(load_model(spark, model_path), TfidfModel)
    save_model(spark, NeuralModel(weights), model_path)
    assert np.array_equal(load_model(spark, model_path).weights, weights)
    assert (tmp_path / "notes.txt").exists()


def test_load_model_supports_native_mllib_pipeline(spark, sentiment_model, tmp_path):
    sentiment_model.pipeline.save(str(tmp_path / "plain"))
    assert (
        load_model(spark, str(tmp_path / "plain")).intercept
        == sentiment_model.intercept
    )


def test_term_weight_equals_log_odds_change_per_occurrence(spark, sentiment_model):
    input_df = create_texts_df(spark, "sad love", "sad love love")
    prob_once, prob_twice = probabilities(sentiment_model.with_probability(input_df))
    example_df = create_df(spark, EXAMPLE_SCHEMA, [{"label": 1, "text": "love"}])
    (term_row,) = collect_rows(
        compute_term_weights(example_df, sentiment_model, min_examples=1)
    )
    assert term_row["weight"] == pytest.approx(
        math.log(prob_twice / (1 - prob_twice) * (1 - prob_once) / prob_once)
    )


def test_neural_model_outperforms_tfidf_across_shard_counts(spark):
    split_df = split_by_id(
        read_examples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    )
    train_df, test_df = (
        split_df.where(col("split") == split) for split in ("train", "test")
    )
    models = [
        TfidfModel.fit(train_df),
        *(NeuralModel.fit(train_df, n_shards=n) for n in (8, 64)),
    ]
    model_scores = [
        collect_rows(model.with_probability(clean_examples(test_df)))
        for model in models
    ]
    tfidf_auc, *neural_aucs = (pairwise_auc(rows, "prob_pos") for rows in model_scores)
    assert min(neural_aucs) > tfidf_auc


def test_neural_model_learns_negation_and_round_trips(spark, tmp_path):
    rng = random.Random(1)

    def make_example(label):
        negated = rng.random() < 0.5
        sentiment_word = rng.choice(
            ["good", "nice"] if label != negated else ["bad", "dull"]
        )
        prefix = rng.choices(["the", "film", "was", "so", "today"], k=rng.randrange(4))
        return {
            "label": label,
            "text": " ".join([*prefix, *["not"] * negated, sentiment_word]),
        }

    examples_df = create_df(
        spark, EXAMPLE_SCHEMA, [make_example(n % 2) for n in range(6000)]
    )
    model = NeuralModel.fit(examples_df)
    model.save(spark, str(tmp_path / "model"))
    loaded_model = NeuralModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded_model.weights, model.weights)
    assert np.allclose(
        NeuralModel.fit(examples_df.repartition(3)).weights, model.weights, atol=1e-6
    )

    input_df = create_texts_df(
        spark, "was good", "was not good", "was bad", "was not bad"
    )
    assert [
        round(p) for p in probabilities(loaded_model.with_probability(input_df))
    ] == [1, 0, 0, 1]


def test_training_step_matches_numerical_gradient():
    weights = np.random.default_rng(0).normal(0, 0.3, layers.init_weights(0).shape)
    batch = (np.array([0, 5, 9, 5, 0, 0, 9]), np.array([4, 1, 2]))
    labels = np.array([1, 0, 0])

    def compute_loss(params):
        probs = layers.ForwardPass(layers.views(params), *batch).probabilities
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    updated_weights = weights.copy()
    layers.ForwardPass(layers.views(updated_weights), *batch).learn(labels)
    for row in [0, 5, 9, *range(len(weights) - 1, layers.WORD_BUCKETS, -1)]:
        base_loss = compute_loss(weights)
        weights[row, 3] += 1e-7
        gradient = (compute_loss(weights) - base_loss) / 1e-7
        weights[row, 3] -= 1e-7
        rate = (
            layers.EMBEDDING_RATE if row < layers.WORD_BUCKETS else layers.LEARNING_RATE
        )
        assert (weights[row, 3] - updated_weights[row, 3]) / rate == pytest.approx(
            gradient, abs=1e-5
        )
