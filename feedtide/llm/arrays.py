"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with one step of the SplitMix64 generator."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a float in [0, 1)."""
    return (hashes >> np.uint64(11)) * 2.0**-53


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - segment_starts(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_starts(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack the bytes of each segment of ``values`` into one binary value."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Iterate over contiguous slices whose size, excluding the last item, is under ``limit``."""
    chunk_starts = np.flatnonzero(np.diff(segment_starts(sizes) // limit, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts``, returning the flattened words and the word count of each text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
