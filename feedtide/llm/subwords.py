"""Encode texts as subword token ids using a tokenizer file in the ``tokenizers`` library format."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedtide.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization; merges never cross a pre-token boundary. The atomic group lets
# all alternatives without a lookahead run as a single automaton instead of backtracking.
_PRETOKENIZE_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Never occurs inside a chunk, because texts are always split between these two characters.
_CHUNK_DELIMITER = "| "


class SubwordTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need the file.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Special token strings are encoded as
    ordinary text. Plain byte-level BPE uses ``tiktoken`` and encodes each distinct word once per
    batch, which produces the same ids about ten times as fast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)
        self._byte_pairs = spark.sparkContext.broadcast(
            _byte_pairs(definition, self.size)
        )
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. ``texts`` must have no nulls."""
        if self._byte_pairs.value is None:
            return self._encode_whole(texts)
        try:
            return self._encode_by_chunks(texts)
        except ValueError:
            # The pattern overflows tiktoken's stack on about a million consecutive spaces.
            return self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition.value)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, n_chunks = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        joined = pc.binary_join(
            to_list_array(dict_array.dictionary, [len(dict_array.dictionary)]),
            _CHUNK_DELIMITER,
        )
        ids = self._byte_pairs.value.encode_to_numpy(
            joined[0].as_py() + _CHUNK_DELIMITER, allowed_special="all"
        )
        is_delimiter = ids == self.size
        ids_per_chunk = to_binary_array(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )
        data, offsets = get_bytes_and_offsets(ids_per_chunk.take(dict_array.indices))
        text_offsets = offsets[np.append(0, np.cumsum(n_chunks))].astype(np.int64)
        return data.view(ids.dtype), np.diff(text_offsets) // ids.itemsize


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline follows visible ASCII, which no pre-token spans."""
    data, offsets = get_bytes_and_offsets(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (before > 0x20) & (before < 0x7F) & ((after == 0x20) | (after == 0x0A))
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, offsets))


def _byte_pairs(definition: str, delimiter_id: int) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not (model.get("dropout") or config["normalizer"])
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        a >= b
        for a, b in itertools.pairwise(model["vocab"][token] for token in merged_tokens)
    ):
        return None

    # The file stores visible bytes as themselves and remaps the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    reachable_tokens = [
        *(token for token in model["vocab"] if len(token) == 1),
        *merged_tokens,
    ]
    ranks = {
        t.translate(byte_decoder).encode("latin-1"): model["vocab"][t]
        for t in reachable_tokens
    }
    special_tokens = {_CHUNK_DELIMITER: delimiter_id}
    return tiktoken.Encoding(
        "chunks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
