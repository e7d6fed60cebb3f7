"""The likelihood-ratio model classifies held-out documents by quality and avoids false rejects."""

import random

import pytest

from feedtide.llm.quality import QualityModel
from feedtide.llm.tables import read_table
from tests.llm.corpus import LABEL_SCHEMA, create_documents_df, generate_text, table
from tests.support import assert_same_rows, read_input_rows, collect_rows

NEUTRAL_MODEL = QualityModel((0.0,))


def numbered(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_held_out_documents_are_classified_correctly(spark, sample_data):
    docs_df, labels_df = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs_df, labels_df.where("doc_id % 2 = 0"))
    scored_by_id = {row["doc_id"]: row for row in collect_rows(model.judge(docs_df))}
    held_out_labels = [
        label for label in read_input_rows(sample_data, "labels") if label["doc_id"] % 2
    ]
    passed_heuristics = [
        label
        for label in held_out_labels
        if not scored_by_id[label["doc_id"]]["base_failed"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            scored_by_id[label["doc_id"]]["kept"]
            for label in passed_heuristics
            if label["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions) > 0


def test_bigrams_detect_shuffled_text(spark, as_if_large):
    rng = random.Random(1)
    clean = [numbered(rng.randrange(30), 40) for _ in range(300)]
    shuffled = [" ".join(rng.sample(text.split(), 40)) for text in clean[:100]]
    docs_df = create_documents_df(spark, clean + shuffled)
    labels_df = table(spark, LABEL_SCHEMA, [(n, int(n < 300)) for n in range(400)])
    accepted_rows = collect_rows(
        QualityModel.fit(docs_df, labels_df, max_examples=150).keep(docs_df)
    )
    assert sorted(row["doc_id"] for row in accepted_rows) == list(range(300))


@pytest.mark.parametrize("qualities", [[], [1] * 20, [0] * 20, [None] * 20])
def test_clean_text_is_accepted_when_training_data_lacks_a_class(spark, qualities):
    docs_df = create_documents_df(
        spark, [generate_text(50, seed) for seed in range(60)]
    )
    model = QualityModel.fit(docs_df, table(spark, LABEL_SCHEMA, enumerate(qualities)))
    assert model.keep(docs_df).count() == 60


def test_heuristic_checks_at_boundary_values(spark):
    expected = {
        numbered(0, 19): (0, True),
        numbered(0, 20): (0, False),
        f"{numbered(0, 7)} {numbered(50, 10)} {numbered(0, 7)}": (0, False),
        f"{numbered(0, 9)} {numbered(50, 42)} {numbered(0, 9)}": (18, False),
        f"{numbered(0, 9)} {numbered(50, 41)} {numbered(0, 9)}": (18, True),
        f"{'again ' * 9}{numbered(0, 30)}": (9, False),
    }
    scored_rows = collect_rows(
        NEUTRAL_MODEL.judge(create_documents_df(spark, expected))
    )
    assert {
        row["text"]: (row["n_repeat_words"], row["base_failed"]) for row in scored_rows
    } == expected


def test_score_equal_to_threshold_passes(spark):
    docs_df = create_documents_df(spark, [numbered(0, 30)])
    assert QualityModel((-0.5,), threshold=-0.5).keep(docs_df).count() == 1
    assert QualityModel((-0.5,), threshold=-0.499).keep(docs_df).count() == 0


def test_accepted_rows_are_unchanged_despite_column_name_collisions(odd_documents):
    docs_df = odd_documents.withColumnsRenamed({"lang": "kept", "n_chars": "Score"})
    predictions = [row["kept"] for row in collect_rows(NEUTRAL_MODEL.judge(docs_df))]
    expected = [
        row
        for row, is_accepted in zip(collect_rows(docs_df), predictions, strict=True)
        if is_accepted
    ]
    assert_same_rows(NEUTRAL_MODEL.keep(docs_df), expected)
    assert all(row["text"] for row in expected)
