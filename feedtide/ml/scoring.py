"""Sentiment scoring for posts, and model diagnostics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count_if, explode, lower

from feedtide.functions.labels import DEFAULT_BAND, NeutralBand
from feedtide.functions.text import strip_links_and_tags, clean_text, extract_terms
from feedtide.ml.model import SentimentModel
from feedtide.ml.tfidf import TfidfModel
from feedtide.operators.rows import filter_not_null
from feedtide.operators.sentiment import label_scores
from feedtide.operators.skew import SkewAwareLookup
from feedtide.schemas import POST_TEXT_SCHEMA, SCORED_POST_SCHEMA


def select_post_texts(posts: DataFrame) -> DataFrame:
    """Return posts with non-null text, projected to ``POST_TEXT_SCHEMA``."""
    with_text = filter_not_null(posts, "content_txt").withColumnRenamed(
        "content_txt", "text"
    )
    return with_text.select(*POST_TEXT_SCHEMA.names)


def find_unscored_texts(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the distinct ``select_post_texts`` rows for ids that have not been scored yet."""
    scored_ids = SkewAwareLookup(
        filter_not_null(scores, "id").select("id").distinct(), "id"
    )
    return scored_ids.join_to(
        select_post_texts(filter_not_null(posts, "id")), "left_anti"
    ).distinct()


def score_texts(
    texts: DataFrame,
    model: SentimentModel,
    band: NeutralBand = DEFAULT_BAND,
    clean: bool = False,
) -> DataFrame:
    """Score and label the output of ``select_post_texts``, in batch or streaming mode.

    Scores the raw text unless ``clean`` is set, which strips links, mentions and hashtags first.
    If the model outputs a ``prediction`` column, it overrides ``label_bin``.
    """
    model_input = texts.withColumn("seen", clean_text("text") if clean else col("text"))
    scores = label_scores(model.with_probability(model_input, "seen"), band)
    if "prediction" in scores.columns:
        scores = scores.withColumn("label_bin", col("prediction"))
    return scores.select(*SCORED_POST_SCHEMA.names)


def compare_raw_and_cleaned_scores(
    posts: DataFrame, model: TfidfModel, band: NeutralBand = DEFAULT_BAND
) -> DataFrame:
    """Score each post with and without training-time text cleaning, and flag label changes."""
    stripped = select_post_texts(posts).select(
        "id", "text", strip_links_and_tags("text").alias("blanked")
    )
    texts = stripped.select(
        "id",
        "text",
        lower("blanked").alias("clean_text"),
        (col("blanked") != col("text")).alias("touched"),
    )
    raw_scores = model.with_probability(texts, "text", "prob_raw").drop("text")
    scores = model.with_probability(raw_scores, "clean_text", "prob_clean")
    label_changed = band.label(col("prob_raw")) != band.label(col("prob_clean"))
    return scores.withColumn("label_changed", label_changed)


def compute_term_weights(
    examples: DataFrame, model: TfidfModel, min_examples: int = 10
) -> DataFrame:
    """Return each frequent term's per-class document frequency and log-odds weight per occurrence.

    The model is linear, so the weight is obtained by scoring the term as a single-word text.
    """
    example_terms = examples.select(
        "label", explode(array_distinct(extract_terms("text"))).alias("term")
    )
    per_term = example_terms.groupBy("term").agg(
        count_if(col("label") == 1).alias("n_pos"),
        count_if(col("label") == 0).alias("n_neg"),
    )
    frequent_terms = per_term.where(col("n_pos") + col("n_neg") >= min_examples)
    return model.with_weight(frequent_terms, "term", "weight")
