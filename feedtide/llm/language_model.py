"""Text scoring with a causal self-attention model over subword ids, trained on Spark.

The network predicts the class of the next token, and corpus counts give the token's probability
within its class (Goodman, "Classes for fast maximum entropy training", 2001). This yields a
normalized distribution over the full vocabulary at the cost of a small softmax. Training reads
every token: in each round, tasks train local copies of the weights on new texts, and Spark
averages the results.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedtide.llm.arrays import to_binary_array, get_bytes_and_offsets, segment_sums
from feedtide.llm.attention import ModelConfig, ForwardPass, Optimiser, Weights
from feedtide.llm.expressions import coalesce_empty
from feedtide.llm.subwords import SubwordTokenizer
from feedtide.llm.tasks import Batches, Columns, rebatch_by_size, map_column
from feedtide.ml.examples import SEED, uniform
from feedtide.ml.matrices import average_over_partitions, sum_over_partitions
from feedtide.schemas import BINARY, DOUBLE, LONG, make_schema
from feedtide.workspace import checkpoint_reliably

# Larger batches have a higher share of duplicate words, which only need to be encoded once.
_TEXT_BYTES_PER_BATCH = 2**24
_BYTES_PER_BATCH = 2**20
_BLOCKS_PER_BATCH = 768
# Tokens are clustered into classes by their preceding token, hashed into this many buckets.
_N_CONTEXTS = 61
_CLUSTERING_PASSES = 10
# The fraction of the corpus processed grows by this factor between averaging rounds, so the
# replicas start each longer round from weights that have stabilized.
_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class EncodedTexts:
    """Checkpointed rows with ``text`` replaced by its subword ``ids``, packed as bytes."""

    rows: DataFrame
    end_id: int

    @classmethod
    def of(cls, docs: DataFrame, tokenizer: SubwordTokenizer) -> "EncodedTexts":
        """Encode every row once for reuse in later passes. Null text is treated as empty."""
        id_type = np.min_scalar_type(tokenizer.size)

        def encode(texts: pa.Array) -> Columns:
            ids, n_ids = tokenizer.encode(texts)
            return [to_binary_array(ids.astype(id_type), n_ids)]

        texts_df = docs.withColumn("text", coalesce_empty("text"))
        encoded_df = map_column(
            texts_df, "text", encode, make_schema(ids=BINARY), _TEXT_BYTES_PER_BATCH
        )
        return cls(checkpoint_reliably(encoded_df), tokenizer.size)

    def where(self, condition: Column) -> "EncodedTexts":
        """Filter the rows by ``condition``."""
        return EncodedTexts(self.rows.where(condition), self.end_id)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A class-based language model: the network, token classes and within-class probabilities."""

    architecture: ModelConfig
    weights: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: EncodedTexts,
        architecture: ModelConfig = ModelConfig(),
        epochs: int = 1,
        tokens_per_task: int = 4_000_000,
        seed: int = SEED,
    ) -> "LanguageModel":
        """Train on all tokens of ``texts``, ``epochs`` times. Empty input gives a uniform model."""
        end_id = texts.end_id
        context_counts = _count_contexts(texts)
        token_counts = context_counts.sum(axis=1)
        classes = _cluster_tokens(context_counts, architecture.n_classes)
        class_counts = np.bincount(classes, token_counts + 1, architecture.n_classes)
        weights = architecture.initial(
            end_id + 1, class_counts / class_counts.sum(), seed
        )

        def train_partition(
            epochs_elapsed: float, matrix: np.ndarray, batches: Batches
        ) -> None:
            local_weights = architecture.views(matrix)
            optimiser = Optimiser(local_weights, epochs_elapsed * token_counts)
            for batch in rebatch_by_size(batches, "ids", _BYTES_PER_BATCH):
                for forward, targets in _iter_forward_passes(
                    local_weights,
                    *_build_token_blocks(batch["ids"], end_id, local_weights)[:2],
                ):
                    logit_grads = forward.probabilities
                    np.subtract.at(
                        logit_grads.reshape(-1),
                        _flat_target_indices(classes, targets),
                        np.float32(1),
                    )
                    logit_grads[:, targets < 0] = 0
                    optimiser.step(forward, logit_grads)

        for epoch in range(epochs):
            draw = uniform(seed + epoch, "ids")
            for start, end in itertools.pairwise(
                _steps(token_counts.sum(), tokens_per_task)
            ):
                n_tasks = math.ceil(
                    (end - start) * token_counts.sum() / tokens_per_task
                )
                shard_df = texts.rows.select("ids").where(
                    (start <= draw) & (draw < end)
                )
                train = functools.partial(train_partition, epoch + start)
                weights = average_over_partitions(
                    shard_df.coalesce(max(n_tasks, 1)), weights, train
                )
        return cls(
            architecture, weights, classes, (token_counts + 1) / class_counts[classes]
        )

    def score(self, texts: EncodedTexts) -> DataFrame:
        """Replace ``ids`` with ``n_subwords`` and ``score``, the text's log10 probability.

        Both include the end token, so an empty text scores the probability of that token alone.
        Texts are never truncated, and duplicate rows are scored identically.
        """
        broadcast_model = texts.rows.sparkSession.sparkContext.broadcast(
            (self.weights, self.classes, np.log10(self.shares))
        )
        architecture = self.architecture
        end_id = texts.end_id

        def score_batch(ids: pa.Array) -> Columns:
            matrix, classes, in_class_log_probs = broadcast_model.value
            weights = architecture.views(matrix)
            block_scores = [np.zeros(1)]
            inputs, all_targets, n_blocks, n_subwords = _build_token_blocks(
                ids, end_id, weights
            )
            for forward, targets in _iter_forward_passes(weights, inputs, all_targets):
                class_probs = forward.probabilities.take(
                    _flat_target_indices(classes, targets)
                )
                log_probs = (
                    np.log10(class_probs) + in_class_log_probs.take(targets)
                ) * (targets >= 0)
                block_scores.append(
                    log_probs.reshape(architecture.stride, -1).sum(axis=0)[1:]
                )
            return [n_subwords, segment_sums(np.concatenate(block_scores), n_blocks)]

        output_schema = make_schema(n_subwords=LONG, score=DOUBLE)
        return map_column(
            texts.rows, "ids", score_batch, output_schema, _BYTES_PER_BATCH
        )


def _unpack_token_ids(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids, with ``end_id`` after each text, and per-text token counts."""
    data, offsets = get_bytes_and_offsets(ids)
    tokens = data.view(np.min_scalar_type(end_id))
    offsets = offsets.astype(np.int64) // tokens.itemsize
    return np.insert(tokens, offsets[1:], end_id), np.diff(offsets) + 1


def _build_token_blocks(
    ids: pa.Array, end_id: int, weights: Weights
) -> tuple[np.ndarray, ...]:
    """Return input blocks, target blocks (-1 for padding), and per-text block and token counts.

    Each text is prefixed with a block of end tokens so attention windows never span two texts.
    """
    stride = len(weights.position_bias)
    tokens, n_tokens = _unpack_token_ids(ids, end_id)
    n_blocks = -(-n_tokens // stride) + 1
    run_lengths = np.column_stack(
        [np.full_like(n_tokens, stride), n_tokens, -n_tokens % stride]
    )
    is_token = np.tile([False, True, False], len(run_lengths)).repeat(
        run_lengths.ravel()
    )
    targets = np.full(len(is_token), -1, np.int32)
    targets[is_token] = tokens
    inputs = np.roll(targets, 1)
    inputs[inputs < 0] = end_id
    return inputs.reshape(-1, stride), targets.reshape(-1, stride), n_blocks, n_tokens


def _iter_forward_passes(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[ForwardPass, np.ndarray]]:
    """Yield each batch's forward pass and targets. Batches overlap by one block for context."""
    for start in range(0, len(inputs) - 1, _BLOCKS_PER_BATCH - 1):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        batch_targets = targets[batch].T.astype(np.intp, order="C")
        batch_targets[:, 0] = -1
        yield ForwardPass(weights, inputs[batch]), batch_targets.ravel()


def _flat_target_indices(classes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target's class in a batch's flattened probabilities."""
    return classes.take(targets) * len(targets) + np.arange(len(targets))


def _steps(n_tokens: float, tokens_per_task: int) -> list[float]:
    """Return the averaging round boundaries as corpus fractions. The first round fits one task."""
    boundaries = [1.0]
    while boundaries[0] * n_tokens > tokens_per_task:
        boundaries.insert(0, boundaries[0] / _GROWTH_FACTOR)
    return [0.0, *boundaries]


def _count_contexts(texts: EncodedTexts) -> np.ndarray:
    """Count each token's occurrences across all texts, by the bucket of the preceding token."""
    end_id = texts.end_id

    def count_partition(zeros: np.ndarray, batches: Batches) -> np.ndarray:
        counts = np.zeros(zeros.size, np.int64)
        for batch in rebatch_by_size(batches, "ids", _BYTES_PER_BATCH):
            tokens, _ = _unpack_token_ids(batch["ids"], end_id)
            flat_indices = tokens * np.intp(_N_CONTEXTS)
            flat_indices += np.roll(tokens, 1) % _N_CONTEXTS
            np.add.at(counts, flat_indices, 1)
        return counts.reshape(zeros.shape)

    zeros = np.zeros((end_id + 1, _N_CONTEXTS), np.float32)
    return sum_over_partitions(texts.rows.select("ids"), zeros, count_partition).astype(
        np.float64
    )


def _cluster_tokens(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens by context distribution using k-means with Kullback-Leibler divergence."""
    most_frequent = np.argsort(-context_counts.sum(axis=1), kind="stable")[:n_classes]
    centroids = context_counts[most_frequent]
    for _ in range(_CLUSTERING_PASSES):
        smoothed = centroids + 0.5
        classes = (
            context_counts @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(1)
        centroids = np.eye(len(centroids))[classes].T @ context_counts
    return classes
