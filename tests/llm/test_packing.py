"""Packing preserves every token, respects sequence capacity and outperforms greedy packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtide.llm.packing import assemble_sequences, pack_documents
from feedtide.llm.packing_plan import (
    find_best_configurations,
    plan_sequences,
    solve_relaxation,
)
from feedtide.llm.queries import packed_pieces
from feedtide.llm.subwords import DEFAULT_TOKENIZER_FILE, SubwordTokenizer
from tests.support import assert_same_rows, read_input_rows, collect_rows

TEXT_FRAGMENTS = [*"ab|'s1.!é猫😀 \n\t\r\x00\x1c\x85  　", "  ", "'ll", "<|endoftext|>"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(DEFAULT_TOKENIZER_FILE)


def reference_pieces(doc_id, ids, capacity):
    ends = sorted(range(len(ids), 0, -capacity))
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
        yield dict(
            doc_id=doc_id,
            piece=piece,
            start=start,
            length=end - start,
            ids_crc32=checksum,
        )


def count_contiguous_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
@example([" " * 1_200_000 + "x", "y" * 100_000])
def test_subword_ids_match_tokenizers_library(subwords, encode, texts):
    ids, lengths = subwords.encode(pa.array(["skipped", *texts])[1:])
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [*map(encode, texts)]


def test_supports_other_tokenizer_types(spark):
    name = "word_bpe_49k.json"
    text = "Packing  THESE words"
    ids, _ = SubwordTokenizer(spark, get_tokenizer_path(name)).encode(pa.array([text]))
    assert ids.tolist() == load_reference_encoder(name)(text)


@settings(deadline=None, database=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_piece_counts_match_histogram(histogram):
    planned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 40).items():
        assert sum(configuration) <= 40 and count > 0
        for length in configuration:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_linear_program_finds_optimum_missed_by_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 1100
    assert solve_relaxation(histogram, 100).total() == pytest.approx(900, rel=0.005)
    assert plan_sequences(histogram, 100).total() == 900


def test_pricing_finds_highest_value_configuration_containing_each_length():
    lengths = np.array([3, 4, 7, 9, 20])
    prices = np.random.default_rng(0).random(21)

    def solve_knapsack(capacity):
        return max(
            [
                0,
                *(
                    prices[n] + solve_knapsack(capacity - n)
                    for n in lengths
                    if n <= capacity
                ),
            ]
        )

    for length, configuration in zip(
        lengths, find_best_configurations(prices, lengths)
    ):
        assert length in configuration and sum(configuration) <= 20
        best_value = prices[length] + solve_knapsack(20 - length)
        assert prices[list(configuration)].sum() == pytest.approx(best_value)


def test_large_plan_is_within_tolerance_of_lower_bound():
    rng = random.Random(1)
    histogram = {
        length: int(1e9 * rng.uniform(0.5, 1) / length**0.5) for length in range(1, 513)
    }
    lower_bound = sum(length * count for length, count in histogram.items()) / 512
    assert plan_sequences(histogram, 512).total() <= 1.001 * lower_bound


def test_query_packs_every_piece_of_every_document(spark, sample_data, encode):
    packed_df = packed_pieces(spark, sample_data)
    expected = [
        piece
        for doc in read_input_rows(sample_data, "documents")
        for piece in reference_pieces(doc["doc_id"], [*encode(doc["text"]), 2], 1024)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = [piece["length"] for piece in expected]
    n_sequences = count_contiguous_sequences(collect_rows(packed_df), 1024)
    assert (
        math.ceil(sum(lengths) / 1024)
        <= n_sequences
        <= best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_documents_round_trip_through_packing(
    odd_documents, subwords, encode, as_if_large
):
    packed_df = pack_documents(
        odd_documents, subwords, capacity=64, end_id=7, keep_ids=True
    )
    pieces = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert count_contiguous_sequences(pieces, 64) == len(sequences)

    def unpack_tokens(piece):
        ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")[piece["offset"] :]
        return enumerate(ids[: piece["length"]].tolist(), piece["start"])

    actual = Counter(
        (piece["doc_id"], token) for piece in pieces for token in unpack_tokens(piece)
    )
    encoded = [
        (doc["doc_id"], [*encode(doc["text"]), 7])
        for doc in collect_rows(odd_documents)
    ]
    assert actual == Counter(
        (doc_id, token) for doc_id, ids in encoded for token in enumerate(ids)
    )
    repacked_df = pack_documents(
        odd_documents.repartition(3), subwords, 64, 7, keep_ids=True
    )
    assert_same_rows(repacked_df, pieces)
