"""Test attention model causality, normalisation and training, and exact unigram baseline scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedtide.llm import attention
from feedtide.llm.attention import ModelConfig, ForwardPass, power_of_two
from feedtide.llm.language_model import EncodedTexts, LanguageModel
from feedtide.llm.queries import language_model_scores
from feedtide.llm.word_model import WordModel
from feedtide.schemas import BINARY, LONG, make_schema
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    table,
    split_words,
)
from tests.support import assert_same_rows, read_input_rows, collect_rows

SMALL_ARCHITECTURE = ModelConfig(width=6, head=3, stride=4, n_classes=5)
END_TOKEN_ID = 9


def create_random_network(dtype=np.float32):
    shape = SMALL_ARCHITECTURE.initial(END_TOKEN_ID + 1, np.ones(5), 0).shape
    return np.random.default_rng(1).normal(0, 0.5, shape).astype(dtype)


def create_encoded_texts(spark, texts):
    rows = [(n, bytes(ids)) for n, ids in enumerate(texts)]
    return EncodedTexts(
        table(spark, make_schema(doc_id=LONG, ids=BINARY), rows), END_TOKEN_ID
    )


def collect_scores(model, texts):
    return [row["score"] for row in collect_rows(model.score(texts).orderBy("doc_id"))]


def reference_score(model, ids):
    """Score tokens one at a time, attending to earlier tokens in the current and previous block."""
    weights = SMALL_ARCHITECTURE.views(model.weights)
    total = 0
    padded_ids = [END_TOKEN_ID] * 5 + ids
    for position, token in enumerate([*ids, END_TOKEN_ID]):
        inputs = weights.embedding[padded_ids[position - position % 4 : position + 5]]
        queries, keys, values = np.split(inputs @ weights.projection.T, 3, axis=1)
        attn_weights = power_of_two(
            keys @ queries[-1] + weights.position_bias[position % 4, : len(keys), 0]
        )
        features = np.concatenate(
            [inputs[-1], attn_weights @ values / attn_weights.sum(), [1]],
            dtype=np.float32,
        )
        exp_logits = power_of_two(weights.output @ features)
        token_probs = (exp_logits / exp_logits.sum())[model.classes] * model.shares
        assert token_probs.sum() == pytest.approx(1, abs=1e-5)
        total += math.log10(token_probs[token])
    return total


def reference_word_scores(train_docs, docs):
    counts = Counter(
        token for doc in train_docs for token in [*split_words(doc["text"]), None]
    )
    for doc in docs:
        token_counts = [counts[token] for token in [*split_words(doc["text"]), None]]
        denominator = counts.total() + len(counts) + 1
        yield {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((count + 1) / denominator) for count in token_counts
            ),
        }


def test_power_of_two_approximation_is_within_tolerance():
    logits = np.linspace(-40, 40, 1001, dtype=np.float32)
    assert power_of_two(logits.copy()) == pytest.approx(2**logits, rel=0.062, abs=0)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "power_of_two", np.exp)
    matrix = create_random_network(np.float64)
    rng = np.random.default_rng(2)
    weights = SMALL_ARCHITECTURE.views(matrix)
    blocks = rng.integers(END_TOKEN_ID, size=(4, 4))
    targets = np.eye(5)[:, rng.integers(5, size=16)]

    def compute_loss():
        return -(targets * np.log(ForwardPass(weights, blocks).probabilities)).sum()

    forward = ForwardPass(weights, blocks)
    grads = np.zeros_like(matrix)
    SMALL_ARCHITECTURE.views(grads).dense[:], input_grads = forward.gradients(
        forward.probabilities - targets
    )
    np.add.at(grads, forward.tokens, input_grads.T)
    for index in np.ndindex(matrix.shape):
        base_loss = compute_loss()
        matrix[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grads[index], abs=1e-4
        )
        matrix[index] -= 1e-7


def test_batched_scoring_is_causal_and_scores_each_token_once(spark):
    model = LanguageModel(
        SMALL_ARCHITECTURE,
        create_random_network(),
        np.arange(10) % 5,
        np.repeat([0.3, 0.7], 5),
    )
    rng = random.Random(3)
    texts = [
        rng.choices(range(END_TOKEN_ID), k=length)
        for length in (0, 1, 3, 4, 5, 8, 0, 3500, 7)
    ]
    coalesced_texts = EncodedTexts(
        create_encoded_texts(spark, texts).rows.coalesce(1), END_TOKEN_ID
    )
    expected = [reference_score(model, ids) for ids in texts]
    assert collect_scores(model, coalesced_texts) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "tokens_per_task", [4_000_000, 700_000], ids=["one task", "averaged"]
)
def test_attention_learns_non_adjacent_token_dependencies(spark, tokens_per_task):
    rng = random.Random(4)
    periodic_texts = [rng.choices(range(END_TOKEN_ID), k=3) * 30 for _ in range(40_000)]
    model = LanguageModel.fit(
        create_encoded_texts(spark, periodic_texts[50:]),
        tokens_per_task=tokens_per_task,
    )
    score_per_token = (
        np.mean(collect_scores(model, create_encoded_texts(spark, periodic_texts[:50])))
        / 91
    )
    assert score_per_token > 0.25 * math.log10(1 / END_TOKEN_ID)


def test_empty_training_set_yields_uniform_distribution(spark):
    model = LanguageModel.fit(create_encoded_texts(spark, []))
    assert collect_scores(
        model, create_encoded_texts(spark, [[], [1, 2]])
    ) == pytest.approx([-1, -3], abs=1e-4)
    (row,) = collect_rows(
        WordModel.fit(create_documents_df(spark, [])).score(
            create_documents_df(spark, ["a b"])
        )
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)


def test_word_scores_match_reference_for_lookup_and_join_paths(odd_documents):
    train_df = odd_documents.where(col("doc_id") % 2 == 0)
    expected = list(
        reference_word_scores(collect_rows(train_df), collect_rows(odd_documents))
    )
    scored_df = WordModel.fit(train_df).score(odd_documents, common_words=20)
    assert_same_rows(scored_df.select(*expected[0]), expected)
    assert all(
        row[name] == name
        for row in collect_rows(scored_df)
        for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus"])
def test_query_scores_every_row(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    docs = read_input_rows(data_dir, "documents")

    def is_held_out(doc):
        return (
            doc["doc_id"] is not None
            and zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
        )

    expected = list(
        reference_word_scores([doc for doc in docs if not is_held_out(doc)], docs)
    )
    rows = collect_rows(language_model_scores(spark, data_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(
        row["held_out"] == is_held_out(row) and -math.inf < row["score"] < 0
        for row in rows
    )


def test_model_outperforms_subword_unigram_baseline_on_held_out_documents(
    spark, sample_data, subwords
):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    texts = EncodedTexts.of(docs_df, subwords)
    is_held_out = col("doc_id") % 10 == 0
    train_texts = texts.where(~is_held_out)
    test_texts = texts.where(is_held_out)
    train_ids, test_ids = (
        np.frombuffer(
            b"".join(row["ids"] for row in collect_rows(split.rows)), np.uint16
        )
        for split in (train_texts, test_texts)
    )
    counts = np.bincount(train_ids, minlength=subwords.size) + 1
    unigram_score = np.log10(counts / counts.sum())[test_ids].sum()
    assert (
        sum(collect_scores(LanguageModel.fit(train_texts), test_texts))
        > 0.85 * unigram_score
    )
