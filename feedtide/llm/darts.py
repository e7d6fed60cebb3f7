"""Weighted word shingles and their DartMinHash signatures.

Based on Christiani, "DartMinHash: fast sketching for weighted sets", 2020. Each shingle seeds a
Poisson process of hashed points ("darts") in the weight-rank quadrant. A dart hits a text if its
weight is below the shingle's weight in that text. Each dart maps to one signature coordinate,
which keeps the lowest-ranked hit. Two texts then agree in a coordinate with probability equal to
their weighted Jaccard similarity. The cost per text is about one dart per shingle plus k log k,
compared with k hashes per shingle for classic MinHash.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedtide.llm.arrays import (
    segment_ids,
    iter_chunk_slices,
    concat_ranges,
    splitmix64,
    split_words,
    segment_starts,
)

_BYTES_PER_BATCH = 2**21
# The top bits of a hash hold the text's index in its batch, so one sort counts all shingles.
_TEXT_INDEX_BITS = 10
_HASH_BITS = np.uint64(64 - _TEXT_INDEX_BITS)
# A unit cell's dart count is the number of thresholds at or below its hash, which is Poisson(1).
_POISSON_CDF_THRESHOLDS = np.array(
    [
        int(2**64 / math.e * sum(1 / math.factorial(i) for i in range(n)))
        for n in range(1, 16)
    ],
    np.uint64,
)
_NO_HIT = np.iinfo(np.int64).max


class Shingles(NamedTuple):
    """The distinct shingles of multiple texts, concatenated and sorted within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def similarities(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of one text to each of ``candidates``."""
        starts = segment_starts(self.counts)
        sizes = self.counts[candidates]
        query_slice = slice(
            starts[query_idx], starts[query_idx] + self.counts[query_idx]
        )
        candidate_positions = concat_ranges(starts[candidates], sizes)
        hashes = self.hashes[candidate_positions]
        weights = self.weights[candidate_positions]
        query_positions = np.minimum(
            query_slice.start + np.searchsorted(self.hashes[query_slice], hashes),
            query_slice.stop - 1,
        )
        min_weights = np.minimum(self.weights[query_positions], weights) * (
            self.hashes[query_positions] == hashes
        )
        intersection, candidate_totals = np.add.reduceat(
            [min_weights, weights], segment_starts(sizes), axis=1
        )
        return intersection / (
            self.weights[query_slice].sum() + candidate_totals - intersection
        )


def extract_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract shingles of ``width`` words, each weighted by 1 + log(frequency in its text).

    A text with fewer words, including an empty one, yields a single shingle.
    """
    sizes = pc.binary_length(texts).to_numpy() + (_BYTES_PER_BATCH >> _TEXT_INDEX_BITS)
    batches = [
        _extract_shingle_batch(texts[batch_slice], width)
        for batch_slice in iter_chunk_slices(sizes, _BYTES_PER_BATCH)
    ]
    return Shingles(*map(np.concatenate, zip(*batches)))


def _extract_shingle_batch(texts: pa.Array, width: int) -> Shingles:
    words, n_words = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    padded_lengths = np.maximum(n_words, width)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(segment_starts(padded_lengths), n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset, factor in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        window_hashes += padded[offset : offset + len(window_hashes)] * factor

    n_shingles = padded_lengths - width + 1
    keys = window_hashes[
        concat_ranges(segment_starts(padded_lengths), n_shingles)
    ] >> np.uint64(_TEXT_INDEX_BITS)
    keys |= segment_ids(n_shingles).astype(np.uint64) << _HASH_BITS
    keys, frequencies = np.unique(keys, return_counts=True)
    counts = np.bincount((keys >> _HASH_BITS).astype(np.int64))
    return Shingles(
        keys << np.uint64(_TEXT_INDEX_BITS), 1 + np.log(frequencies), counts
    )


def compute_signatures(shingles: Shingles, length: int) -> np.ndarray:
    """Return, per text, one byte of the lowest-ranked hit in each of ``length`` coordinates."""
    n_texts = len(shingles.counts)
    text_idx = segment_ids(shingles.counts)
    n_strips = np.ceil(shingles.weights).astype(np.int64)
    shingle_idx = segment_ids(n_strips)
    strip_offsets = concat_ranges(0, n_strips)
    seeds = splitmix64(shingles.hashes[shingle_idx] + strip_offsets.astype(np.uint64))
    weight_limits, strip_text_idx = (
        shingles.weights[shingle_idx] - strip_offsets,
        text_idx[shingle_idx],
    )

    # This many hits usually fill every coordinate. Texts with unfilled ones get further rounds.
    rank_step = np.ceil(
        length * (math.log(length) + 2) / np.bincount(text_idx, shingles.weights)
    )
    rank_step = rank_step.astype(np.int64)
    min_ranks = np.full(n_texts * length, _NO_HIT)
    next_rank = np.zeros(n_texts, np.int64)
    while (
        is_incomplete := (min_ranks == _NO_HIT).reshape(n_texts, length).any(axis=1)
    ).any():
        seeds, weight_limits, strip_text_idx = (
            column[is_incomplete[strip_text_idx]]
            for column in (seeds, weight_limits, strip_text_idx)
        )
        strip_idx, ranks, darts = _generate_darts(
            seeds, weight_limits, next_rank[strip_text_idx], rank_step[strip_text_idx]
        )
        coordinate = ((darts >> np.uint64(16)) & np.uint64(2**20 - 1)).astype(
            np.int64
        ) % length
        fixed_point_ranks = (ranks << np.uint64(28)) | (darts >> np.uint64(36))
        np.minimum.at(
            min_ranks,
            strip_text_idx[strip_idx] * length + coordinate,
            fixed_point_ranks.view(np.int64),
        )
        next_rank += rank_step
    return min_ranks.astype(np.uint8).reshape(n_texts, length)


def _generate_darts(
    seeds: np.ndarray,
    weight_limits: np.ndarray,
    first_rank: np.ndarray,
    n_ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, integer rank and hash of each dart below its strip's weight limit.

    Each strip is sampled over ``n_ranks`` unit cells starting at ``first_rank``. From the lowest
    bit up, a dart's hash holds 16 bits of weight, 20 of coordinate and 28 of fractional rank.
    """
    strip_idx = segment_ids(n_ranks)
    ranks = concat_ranges(first_rank, n_ranks).astype(np.uint64)
    cell_hashes = splitmix64(seeds[strip_idx] + ranks)
    n_darts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes, "right")
    cell_idx = segment_ids(n_darts)
    darts = splitmix64(
        cell_hashes[cell_idx] + concat_ranges(0, n_darts).astype(np.uint64)
    )
    is_hit = darts.astype(np.uint16) < (weight_limits * 2**16)[strip_idx[cell_idx]]
    cell_idx = cell_idx[is_hit]
    return strip_idx[cell_idx], ranks[cell_idx], darts[is_hit]
