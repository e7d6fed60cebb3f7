"""NumPy forward and backward passes for the neural model, run inside each task.

The network consists of word embeddings, a causal convolution over each word and the two before it,
pooling over the whole text, a hidden layer and a sigmoid output.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BUCKETS = 2**17
# Bucket 0 is the start token of every text and also serves as left padding.
START = 0
WIDTH = 16

LEARNING_RATE = 0.1
# Each word occurs in few batches, so embeddings use a higher learning rate than the shared layers.
EMBEDDING_RATE = 10.0

_WINDOW = 3
_FILTERS = 32
_SHAPES = {
    "embeddings": (WORD_BUCKETS, WIDTH),
    "filters": (_WINDOW * WIDTH, _FILTERS),
    "filter_bias": (_FILTERS,),
    "hidden": (_FILTERS, WIDTH),
    "hidden_bias": (WIDTH,),
    "output": (WIDTH,),
}

Layers = dict[str, np.ndarray]


def views(weights: np.ndarray) -> Layers:
    """Return each layer as a view into the combined weight matrix, which has ``WIDTH`` columns."""
    end_offsets = np.cumsum([math.prod(shape) for shape in _SHAPES.values()])
    # An unpickled array has its own copy of the dtype, which disables NumPy's fast paths.
    parts = np.split(weights.view(weights.dtype.type).reshape(-1), end_offsets[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), parts)
    }


def init_weights(seed: int) -> np.ndarray:
    """Initialise layers randomly and embeddings to zero, so that unseen words carry no signal."""
    weights = np.zeros(sum(map(math.prod, _SHAPES.values())), np.float32).reshape(
        -1, WIDTH
    )
    layers = views(weights)
    rng = np.random.default_rng(seed)
    for name in ("filters", "hidden", "output"):
        layers[name][:] = rng.normal(0, len(layers[name]) ** -0.5, layers[name].shape)
    layers["filter_bias"][:] = 0.01
    return weights


class ForwardPass:
    """Forward pass over a batch of texts, given their concatenated ``buckets`` and lengths."""

    def __init__(
        self, layers: Layers, buckets: np.ndarray, lengths: np.ndarray
    ) -> None:
        starts = np.cumsum(lengths) - lengths
        self._layers = layers
        self._text_of = np.repeat(np.arange(len(lengths)), lengths)
        window_indices = np.arange(len(buckets))[:, None] - np.arange(_WINDOW)
        self._words = buckets[np.maximum(window_indices, starts[self._text_of, None])]
        self._windows = (
            layers["embeddings"].take(self._words, axis=0).reshape(len(buckets), -1)
        )
        self._found = np.maximum(
            self._windows @ layers["filters"] + layers["filter_bias"], 0
        )
        self._scale = lengths[:, None].astype(self._found.dtype) ** -0.5
        self._pooled = np.add.reduceat(self._found, starts) * self._scale
        self._hidden = np.tanh(self._pooled @ layers["hidden"] + layers["hidden_bias"])
        self.probabilities = 1 / (1 + np.exp(-self._hidden @ layers["output"]))

    def learn(self, labels: np.ndarray) -> None:
        """Update the weights in place with one gradient descent step on the mean log loss."""
        layers = self._layers
        grad_logits = ((self.probabilities - labels) / len(labels)).astype(
            self._hidden.dtype
        )
        grad_hidden = np.outer(grad_logits, layers["output"]) * (1 - self._hidden**2)
        grad_pooled = grad_hidden @ layers["hidden"].T * self._scale
        grad_conv = grad_pooled.take(self._text_of, axis=0) * (self._found > 0)
        grad_embeddings = (grad_conv @ layers["filters"].T).ravel()

        layers["output"] -= LEARNING_RATE * (self._hidden.T @ grad_logits)
        layers["hidden"] -= LEARNING_RATE * (self._pooled.T @ grad_hidden)
        layers["hidden_bias"] -= LEARNING_RATE * grad_hidden.sum(axis=0)
        layers["filters"] -= LEARNING_RATE * (self._windows.T @ grad_conv)
        layers["filter_bias"] -= LEARNING_RATE * grad_conv.sum(axis=0)
        # np.subtract.at is much faster on individual elements than on whole rows.
        flat_indices = (self._words.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        np.subtract.at(
            layers["embeddings"].ravel(), flat_indices, EMBEDDING_RATE * grad_embeddings
        )


def iter_forward_passes(
    layers: Layers, texts: pa.ListArray, size: int
) -> Iterator[tuple[slice, ForwardPass]]:
    """Yield the row slice and forward pass for each mini-batch of ``size`` texts."""
    buckets = texts.values.to_numpy()
    offsets = texts.offsets.to_numpy()
    for start in range(0, len(texts), size):
        batch_offsets = offsets[start : start + size + 1]
        forward = ForwardPass(
            layers,
            buckets[batch_offsets[0] : batch_offsets[-1]],
            np.diff(batch_offsets),
        )
        yield slice(start, start + size), forward
