"""A neural sentiment model that captures word order, with data-parallel training on Spark.

Unlike the TF-IDF model it keeps stop words, emoji and non-Latin words, so it can learn "not good".
In each epoch, every shard trains a local copy of the weights on its examples, and Spark averages
each weight row over the shards that updated it (based on McDonald, Hall and Mann, "Distributed
training strategies for the structured perceptron", 2010). The weights have a fixed size of 8 MiB.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    lit,
    pmod,
    regexp_extract_all,
    transform,
)

from feedtide.functions.text import clean_text
from feedtide.ml import layers
from feedtide.ml.examples import SEED, with_random_draw
from feedtide.ml.matrices import average_over_partitions, load_matrix, save_matrix
from feedtide.workspace import checkpoint_reliably

EPOCHS_SETTING = "spark.feedtide.neural.epochs"
DEFAULT_EPOCHS = 4
SHARDS_SETTING = "spark.feedtide.neural.shards"
DEFAULT_SHARDS = 8

_WORD_PATTERN = r"(?U)\w+|[\p{So}!?]"
_TRAINING_BATCH_SIZE = 16
_SCORING_BATCH_SIZE = 64

# Pickle by value so that executors do not need to import this package.
cloudpickle.register_pickle_by_value(layers)


def _hash_tokens(text_col: str) -> Column:
    tokens = regexp_extract_all(clean_text(text_col), lit(_WORD_PATTERN), 0)
    buckets = transform(
        tokens, lambda token: pmod(F.hash(token), layers.WORD_BUCKETS - 1) + 1
    )
    return array_prepend(buckets, layers.START)


@dataclass(frozen=True, eq=False)
class NeuralModel:
    """A trained neural sentiment model, represented by its weight matrix."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        epochs: int | None = None,
        n_shards: int | None = None,
        seed: int = SEED,
    ) -> "NeuralModel":
        """Train on ``label`` and ``text``. The result does not depend on input row order.

        ``epochs`` and ``n_shards`` default to the session config and do not scale with input size.
        More examples mean more gradient steps per shard, while more shards mean fewer.
        """
        conf = examples.sparkSession.conf
        epochs = epochs or int(conf.get(EPOCHS_SETTING, str(DEFAULT_EPOCHS)))
        n_shards = n_shards or int(conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))
        partitioned = with_random_draw(examples, seed).repartition(n_shards, "draw")
        shuffled = partitioned.sortWithinPartitions("draw")
        shards = checkpoint_reliably(
            shuffled.select("label", _hash_tokens("text").alias("buckets"))
        )
        if shards.isEmpty():
            raise ValueError("there are no labelled examples to train on")

        def train_epoch(
            local_weights: np.ndarray, record_batches: Iterator[pa.RecordBatch]
        ) -> None:
            for record_batch in record_batches:
                labels = record_batch["label"].to_numpy()
                token_ids = record_batch["buckets"]
                for batch, forward_pass in layers.iter_forward_passes(
                    layers.views(local_weights), token_ids, _TRAINING_BATCH_SIZE
                ):
                    forward_pass.learn(labels[batch])

        weights = layers.init_weights(seed)
        for _ in range(epochs):
            weights = average_over_partitions(shards, weights, train_epoch)
        return cls(weights)

    def with_probability(
        self, df: DataFrame, text_col: str = "text", output_col: str = "prob_pos"
    ) -> DataFrame:
        """Add the positive-class probability for the cleaned ``text_col``, which must be non-null."""
        # Use double precision so that a text's score is unaffected by other texts in its batch.
        broadcast_weights = df.sparkSession.sparkContext.broadcast(
            self.weights.astype(np.float64)
        )

        @arrow_udf("double")
        def predict_probability(token_ids: pa.Array) -> pa.Array:
            probabilities = np.empty(len(token_ids))
            for batch, forward_pass in layers.iter_forward_passes(
                layers.views(broadcast_weights.value), token_ids, _SCORING_BATCH_SIZE
            ):
                probabilities[batch] = forward_pass.probabilities
            return pa.array(probabilities)

        return df.withColumn(output_col, predict_probability(_hash_tokens(text_col)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights to a new folder as Parquet."""
        save_matrix(spark, self.weights, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeuralModel":
        """Load a saved model from ``folder``."""
        return cls(load_matrix(spark, folder))
