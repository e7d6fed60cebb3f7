"""Binary encoding of vectors with iterative quantisation (ITQ), and multi-index Hamming search.

See Gong and Lazebnik, "Iterative quantization: a Procrustean approach to learning binary codes",
2011, and Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedtide.llm.arrays import segment_ids, concat_ranges

CODE_BITS = 256

_ITERATIONS = 20
# Keep the centre well inside the unit sphere. A centre within a dense cluster would assign
# opposite bits to near neighbours.
_MAX_CENTRE_NORM = 0.85
_MAX_KEY_BITS = 64
_CALIBRATION_PAIRS = 4000


def to_unit_vectors(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    """Return L2-normalised rows, zero-padded or folded to ``dim`` (default: the maximum length)."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    dim = dim or int(lengths.max())
    row_ids = segment_ids(lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    max_abs = np.zeros(len(lengths))
    np.maximum.at(max_abs, row_ids, np.abs(values))
    flat_indices = row_ids * dim + concat_ranges(0, lengths) % dim
    # Scale first to avoid overflow and underflow when the components are squared.
    flat_matrix = np.bincount(
        flat_indices, values / max_abs[row_ids], len(lengths) * dim
    )
    return _l2_normalise(flat_matrix.reshape(-1, dim))


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-100)


@dataclass(frozen=True, eq=False)
class Quantiser:
    """An ITQ encoder, defined by a centre and one projection direction per code bit."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Learn a rotation of the principal axes that minimises the sample's quantisation error.

        Multiple rotations are concatenated if the vectors have fewer than ``CODE_BITS`` dimensions.
        """
        mean = sample.mean(axis=0)
        centre = mean * _MAX_CENTRE_NORM / max(_MAX_CENTRE_NORM, np.linalg.norm(mean))
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        n_rotations = math.ceil(CODE_BITS / axes.shape[1])
        rotated_axes = [
            axes @ learn_rotation(centred @ axes, rng) for _ in range(n_rotations)
        ]
        return cls(centre, np.hstack(rotated_axes)[:, :CODE_BITS])

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a binary code packed into 64-bit words."""
        return _pack_bits((unit_vectors - self.centre) @ self.directions > 0)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        # The small regularisation term keeps the rotation random along zero-variance directions.
        u, _, vt = np.linalg.svd(projected.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True, eq=False)
class HammingTables:
    """The key bitmask of each hash table, and the maximum Hamming distance of a candidate pair."""

    masks: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls,
        bit_flips: np.ndarray,
        n_tables: int,
        min_recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Choose the widest keys that reach ``min_recall`` on the pairs given by ``bit_flips``.

        Keys are substrings of the code; any further tables use substrings of its permutations.
        """
        permutations = np.array([rng.permutation(CODE_BITS) for _ in range(n_tables)])
        permutations[0].sort()
        radius = int(np.bitwise_count(bit_flips).sum(axis=1).max())
        for key_bits in range(_MAX_KEY_BITS, 0, -1):
            perm_ids, substring_ids = np.divmod(
                np.arange(n_tables), CODE_BITS // key_bits
            )
            tables = cls(
                _pack_bits(
                    permutations[perm_ids] // key_bits == substring_ids[:, None]
                ),
                radius,
            )
            if np.mean(tables.first_shared(bit_flips) >= 0) >= min_recall:
                return tables
        return cls(np.zeros_like(bit_flips[:1]), radius)

    def first_shared(self, bit_flips: np.ndarray) -> np.ndarray:
        """Return the first table in which each pair collides, given the XOR of its codes.

        Pairs that never collide or whose Hamming distance exceeds ``radius`` get -1.
        """
        first_table = np.full(len(bit_flips), -1)
        pending = np.flatnonzero(np.bitwise_count(bit_flips).sum(axis=1) <= self.radius)
        words = np.ascontiguousarray(bit_flips[pending].T)
        for table_id, mask in enumerate(self.masks):
            if not len(pending):
                break
            key_differs = np.bitwise_or.reduce(words & mask[:, None]) != 0
            first_table[pending[~key_differs]] = table_id
            pending = pending[key_differs]
            words = words.compress(key_differs, axis=1)
        return first_table


def sample_bit_flips(
    cosine: float, sample: np.ndarray, quantiser: Quantiser, rng: np.random.Generator
) -> np.ndarray:
    """XOR the codes of sampled vectors with those of copies rotated to similarity ``cosine``."""
    anchors, others = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = others + _l2_normalise(rng.standard_normal(anchors.shape))
    orthogonal = _l2_normalise(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    rotated = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    return quantiser.codes(anchors) ^ quantiser.codes(rotated)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
