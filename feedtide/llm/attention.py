"""Forward and backward passes for one layer of sliding-window causal self-attention.

A window is two consecutive blocks of ``stride`` tokens. Only its second block is predicted, so
every token is predicted once, from a context of ``stride + 1`` to ``2 * stride`` tokens.
Windows are batched along the last axis of every array, which keeps NumPy's inner loops long.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 50
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.2
_MOMENTUM, _SQUARES_DECAY = 0.9, 0.99


class Weights(NamedTuple):
    """Views into a model's parameter matrix. ``dense`` covers all non-embedding weights."""

    embedding: np.ndarray
    dense: np.ndarray
    projection: np.ndarray
    position_bias: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: embedding width, attention head size, block size and number of classes."""

    width: int = 16
    head: int = 8
    stride: int = 8
    n_classes: int = 32

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        projection = (3 * self.head, self.width)
        position_bias = (self.stride, 2 * self.stride, 1)
        return [projection, position_bias, (self.n_classes, self.width + self.head + 1)]

    def initial(self, n_tokens: int, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise a parameter matrix that predicts ``class_priors`` for any input."""
        n_rows = n_tokens + math.ceil(sum(map(math.prod, self._shapes)) / self.width)
        params = (
            np.random.default_rng(seed).standard_normal(
                (n_rows, self.width), np.float32
            )
            / 4
        )
        weights = self.views(params)
        weights.position_bias[:] = weights.output[:] = 0
        weights.output[:, -1] = np.log2(np.maximum(class_priors, 1e-9))
        return params

    def views(self, params: np.ndarray) -> Weights:
        """Split a parameter matrix into named weight views."""
        sizes = [math.prod(shape) for shape in self._shapes]
        n_tokens = len(params) - math.ceil(sum(sizes) / self.width)
        dense = params[n_tokens:].reshape(-1)[: sum(sizes)]
        parts = np.split(dense, np.cumsum(sizes)[:-1])
        return Weights(params[:n_tokens], dense, *map(np.reshape, parts, self._shapes))


class ForwardPass:
    """Computes next-token class ``probabilities``, indexed by class, then by position and block.

    ``blocks`` has one block of tokens per row. The first block only provides context for the
    second, so its probabilities are meaningless. They are computed anyway because contiguous
    arrays are faster.
    """

    def __init__(self, weights: Weights, blocks: np.ndarray) -> None:
        self._weights = weights
        self.tokens = blocks.T.astype(np.intp, order="C").ravel()
        (n_blocks, stride), width = blocks.shape, weights.embedding.shape[1]
        self._inputs = weights.embedding.take(self.tokens, axis=0)
        self._features = np.empty(
            (weights.output.shape[1], blocks.size), self._inputs.dtype
        )
        self._features[:width], self._features[-1] = self._inputs.T, 1
        qkv = (weights.projection @ self._features[:width]).reshape(
            3, -1, stride, n_blocks
        )
        self._queries = qkv[0]
        self._keys, self._values = _windows(qkv[1:])

        scores = _dot_products(self._queries, self._keys)
        scores += weights.position_bias
        attention = power_of_two(scores)
        for pos in range(stride):
            attention[pos, stride + pos + 1 :] = 0
        self._attention = _normalise(attention, axis=1)

        attn_output = self._features[width:-1].reshape(self._queries.shape)
        _sum_over_keys(self._attention, self._values, out=attn_output)
        self.probabilities = _normalise(
            power_of_two(weights.output @ self._features), axis=0
        )

    def gradients(self, d_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``d_logits`` and return the dense weight and input embedding gradients."""
        weights = self._weights
        attention = self._attention
        width = self._inputs.shape[1]
        d_features = weights.output[:, :-1].T @ d_logits
        d_attn_output = d_features[width:].reshape(self._queries.shape)
        d_scores = _dot_products(d_attn_output, self._values)
        weighted_means = np.einsum(
            "hn,hn->n", d_features[width:], self._features[width:-1]
        )
        d_scores -= weighted_means.reshape(len(d_scores), 1, -1)
        d_scores *= attention

        d_qkv = np.empty((3, *self._queries.shape), d_logits.dtype)
        _sum_over_keys(d_scores, self._keys, out=d_qkv[0])
        _sum_over_queries(d_scores, self._queries, out=d_qkv[1])
        _sum_over_queries(attention, d_attn_output, out=d_qkv[2])
        d_qkv = d_qkv.reshape(len(weights.projection), -1)

        d_dense = (
            d_qkv @ self._inputs,
            d_scores.sum(axis=2),
            d_logits @ self._features.T,
        )
        d_inputs = weights.projection.T @ d_qkv
        d_inputs += d_features[:width]
        return np.concatenate(d_dense, axis=None), d_inputs


def _windows(blocks: np.ndarray) -> np.ndarray:
    """Prepend the previous block to each block along the position axis, zero-padding the first."""
    *leading_dims, stride, n_blocks = blocks.shape
    windows = np.empty((*leading_dims, 2 * stride, n_blocks), blocks.dtype)
    halves = windows.reshape(*leading_dims, 2, -1)
    flat_blocks = blocks.reshape(*leading_dims, -1)
    halves[..., 0, 1:], halves[..., 1, :] = flat_blocks[..., :-1], flat_blocks
    windows[..., :stride, 0] = 0
    return windows


def _dot_products(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return dot products indexed by (query, key, window), with 0 at causally masked positions."""
    _, stride, n_windows = queries.shape
    products = np.empty((stride, 2 * stride, n_windows), queries.dtype)
    for pos in range(stride):
        n_visible = stride + pos + 1
        np.einsum(
            "hw,hkw->kw",
            queries[:, pos],
            keys[:, :n_visible],
            out=products[pos, :n_visible],
        )
        products[pos, n_visible:] = 0
    return products


def _sum_over_keys(weights: np.ndarray, per_key: np.ndarray, out: np.ndarray) -> None:
    """Write each query's weighted sum over its unmasked key positions to ``out``."""
    stride = len(weights)
    for pos in range(stride):
        n_visible = stride + pos + 1
        np.einsum(
            "kw,hkw->hw",
            weights[pos, :n_visible],
            per_key[:, :n_visible],
            out=out[:, pos],
        )


def _sum_over_queries(
    weights: np.ndarray, per_query: np.ndarray, out: np.ndarray
) -> None:
    """Write each token's weighted sum over attending queries, in both its windows, to ``out``."""
    stride = len(weights)
    next_window_sums = np.empty_like(out)
    for pos in range(stride):
        same_block_operands = weights[pos:, stride + pos], per_query[:, pos:]
        np.einsum("qw,hqw->hw", *same_block_operands, out=out[:, pos])
        np.einsum(
            "qw,hqw->hw", weights[:, pos], per_query, out=next_window_sums[:, pos]
        )
    next_window_sums[..., 0] = 0
    out.reshape(-1)[:-1] += next_window_sums.reshape(-1)[1:]


def _normalise(exp_scores: np.ndarray, axis: int) -> np.ndarray:
    exp_scores *= 1 / exp_scores.sum(axis, keepdims=True)
    return exp_scores


def power_of_two(logits: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** logits`` in place; exact at integers and linear in between.

    Builds the bits of each float directly (Schraudolph, "A fast, compact approximation of the
    exponential function", 1999). Softmax normalises the results, so its output still sums to one.
    """
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    # In [512, 1024) the mantissa acts as a fixed-point number holding the target biased exponent.
    logits += 512 + 127
    bits = logits.view(np.uint32)
    bits <<= 9
    return logits


class Optimiser:
    """Adam for the dense weights and row-wise Adagrad for the embedding."""

    def __init__(self, weights: Weights, initial_accumulator: np.ndarray) -> None:
        self._weights = weights
        self._row_squares = initial_accumulator + 1e-6
        self._steps = 0
        self._mean, self._squares = np.zeros((2, len(weights.dense)))

    def step(self, forward: ForwardPass, d_logits: np.ndarray) -> None:
        """Update the weights in place using the gradients of one batch."""
        d_dense, d_inputs = forward.gradients(d_logits)
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (d_dense - self._mean)
        self._squares += (1 - _SQUARES_DECAY) * (d_dense**2 - self._squares)
        grad_rms = np.sqrt(self._squares / (1 - _SQUARES_DECAY**self._steps)) + 1e-8
        self._weights.dense[:] -= _LEARNING_RATE * self._mean / grad_rms

        in_batch = np.zeros(len(self._row_squares), bool)
        in_batch[forward.tokens] = True
        rows = np.flatnonzero(in_batch)
        token_to_index = np.empty(len(in_batch), np.intp)
        token_to_index[rows] = np.arange(len(rows))
        inverse_indices = token_to_index[forward.tokens]
        d_rows = np.zeros((len(d_inputs), len(rows)), d_inputs.dtype)
        for grad_sums, d_feature in zip(d_rows, d_inputs, strict=True):
            np.add.at(grad_sums, inverse_indices, d_feature)
        accumulator = self._row_squares[rows] + np.einsum(
            "fr,fr->r", d_rows, d_rows
        ) / len(d_rows)
        self._row_squares[rows] = accumulator
        d_rows *= (_EMBEDDING_RATE / np.sqrt(accumulator)).astype(np.float32)
        self._weights.embedding[rows] = (
            self._weights.embedding.take(rows, axis=0) - d_rows.T
        )
