"""Test the subword classifier on held-out texts, and the sampling of its training data."""

import pyarrow as pa
import pytest

from starmart.llm.quality_classifier import TrainingConfig, classify, train_classifier
from starmart.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_labels_df,
    generate_text,
    words,
)
from tests.support import rows

FAST_TRAINING = TrainingConfig(buckets=2**14, steps=1_500)


def text_of(seed: int) -> str:
    """Return clean prose for even seeds, or prose corrupted in one of three ways for odd seeds."""
    corrupt = [lambda w: f"{w}###", lambda w: f"{w.upper()}!!", lambda w: f"{w} " * 6][
        seed % 3
    ]
    return (
        " ".join(map(corrupt, words(generate_text(seed, 60))))
        if seed % 2
        else generate_text(seed, 60)
    )


def train_test_classifier(spark, texts: list[str]):
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(len(texts))])
    return train_classifier(
        documents(spark, enumerate(texts)), labels_df, FAST_TRAINING
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_classifier(spark, [*map(text_of, range(120)), None, ""])


def test_classifies_held_out_texts_correctly(model):
    scores = model.probabilities(pa.array(map(text_of, range(1000, 1200))))
    assert scores[1::2].max() < 0.3 and scores[::2].min() > 0.7


def test_score_uses_full_text_and_is_independent_of_batch(model):
    clean_text = text_of(2)
    corrupted_text = text_of(1)
    batch_scores = model.probabilities(
        pa.array(
            [corrupted_text, clean_text, "", f"{clean_text} {corrupted_text * 20}"]
        )
    )
    assert batch_scores[1] == pytest.approx(
        model.probabilities(pa.array([clean_text]))[0]
    )
    assert batch_scores[3] < 0.3


def test_training_is_deterministic(spark, model):
    assert (
        train_test_classifier(spark, [*map(text_of, range(120)), None, ""]).flat
        == model.flat
    ).all()


def test_every_row_is_scored(spark, model):
    scores = classify(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert rows([row[:1] for row in scores]) == rows(
        [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (0, 1, 2)] == [0.5] * 3


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_test_classifier(spark, [])
    assert classify(documents(spark, []), untrained_model).isEmpty()
    assert classify(documents(spark, [(1, "any text")]), untrained_model).collect() == [
        (1, 0.5)
    ]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    base_rows = [(n, f"text {n}") for n in range(200)]
    docs_df = documents(spark, [*base_rows, (1, "a twin"), (None, "no id")])
    labels = [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (999, 1),
    ]
    sample_df = sample_labelled_documents(docs_df, make_labels_df(spark, labels), 9)
    assert rows(sample_df) == [(1, 1, "a twin"), (4, 0, "text 4")]
    assert (
        sample_labelled_documents(
            docs_df, make_labels_df(spark, [(n, 0) for n in range(900)]), 30
        ).count()
        == 30
    )
