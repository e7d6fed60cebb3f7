"""Streaming sentiment scoring of posts, with per-minute aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.labels import DEFAULT_BAND, NeutralBand, label_counts
from feedtide.ml.model import load_model
from feedtide.ml.scoring import select_post_texts, score_texts
from feedtide.operators.activity import METRIC_WINDOW, window_bounds
from feedtide.operators.messages import parse_messages
from feedtide.operators.rows import filter_not_null
from feedtide.schemas import DOUBLE, LONG, SCORED_POST_SCHEMA, extend_schema
from feedtide.sources.stores import Store, Table
from feedtide.streaming.runner import StreamRun
from feedtide.streaming.windows import WINDOW

_COUNT_COLUMNS = ("n_posts", "n_pos", "n_neg", "n_neu")

LIVE_SCORES = Table("live_scores", SCORED_POST_SCHEMA, batched=True)
# Partial aggregates per batch and window.
SENTIMENT_INCREMENTS = Table(
    "sentiment_increments",
    extend_schema(WINDOW, **dict.fromkeys(_COUNT_COLUMNS, LONG), prob_sum=DOUBLE),
    batched=True,
)


def start_live_sentiment(
    records: DataFrame,
    store: Store,
    run: StreamRun,
    model_dir: str,
    band: NeutralBand = DEFAULT_BAND,
) -> StreamingQuery:
    """Append a score for each timestamped post, and per-minute partial aggregates for each batch.

    Aggregates are computed from the written scores, so each post is scored once, the two tables
    stay consistent, and late posts need no streaming state.
    """
    model = load_model(records.sparkSession, model_dir)
    posts = parse_messages(
        records, ["id", "created_at", "username", "lang", "content_txt"]
    )

    def write_scores_and_increments(batch_df: DataFrame, batch_id: int) -> None:
        store.write_batch(LIVE_SCORES, batch_df, batch_id)
        stored_scores = store.read_batch(LIVE_SCORES, batch_id)
        increments = stored_scores.groupBy(window("created_at", METRIC_WINDOW)).agg(
            count("*").alias("n_posts"),
            *label_counts(),
            F.sum("prob_pos").alias("prob_sum"),
        )
        store.write_batch(
            SENTIMENT_INCREMENTS, increments.select(*window_bounds(), "*"), batch_id
        )

    scores = score_texts(
        select_post_texts(filter_not_null(posts, "created_at")), model, band
    )
    return run.each_batch(scores, LIVE_SCORES.name, write_scores_and_increments)


def read_sentiment_windows(store: Store) -> DataFrame:
    """Return current post counts by label and the mean positive probability for each minute."""
    return (
        store.read(SENTIMENT_INCREMENTS)
        .groupBy(*WINDOW.names)
        .agg(
            *[F.sum(column).alias(column) for column in _COUNT_COLUMNS],
            (F.sum("prob_sum") / F.sum("n_posts")).alias("avg_prob_pos"),
        )
    )
