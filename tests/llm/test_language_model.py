"""Test the network against numerical gradients and the scores against reference token counts."""

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest

from starmart.llm.gru import END_SYMBOL, Network, NetworkShape
from starmart.llm.language_model import score_documents, train_language_model
from starmart.llm.training import train_and_average_replicas
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_words, generate_text
from tests.support import assert_same_rows

TINY_SHAPE = NetworkShape(classes=3, class_size=2, embedding=3, hidden=4, window=5)


@pytest.fixture
def network():
    num_params = len(Network.unigram(TINY_SHAPE, np.ones(TINY_SHAPE.symbols), 0).flat)
    return Network(TINY_SHAPE, np.random.default_rng(1).normal(0, 0.7, num_params))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (
        *rng.integers(TINY_SHAPE.symbols, size=(2, 5, 3)),
        rng.normal(size=(TINY_SHAPE.hidden, 3)),
    )

    def compute_loss(delta: np.ndarray) -> float:
        return Network(TINY_SHAPE, network.flat + delta).backpropagate(*window)[0]

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(network.flat)) * 1e-6
    ]
    assert network.backpropagate(*window)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_factored_probabilities_sum_to_one(network):
    state = np.zeros((TINY_SHAPE.hidden, 1))
    losses = [
        network.backpropagate(
            np.array([[END_SYMBOL], [a]]), np.array([[a], [b]]), state
        )[0]
        for a, b in product(range(TINY_SHAPE.symbols), repeat=2)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_hidden_state_resets_only_between_documents(network):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, TINY_SHAPE.symbols, size), END_SYMBOL)
        for size in (3, 6_000, 0, 40)
    ]

    def score_in_single_window(sequence: np.ndarray) -> float:
        state = np.zeros((TINY_SHAPE.hidden, 1))
        return -network.backpropagate(
            np.roll(sequence, 1)[:, None], sequence[:, None], state
        )[0]

    batch_scores = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert batch_scores == pytest.approx(list(map(score_in_single_window, sequences)))


def test_tree_aggregation_computes_weighted_average_of_replicas(spark):
    def train(batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        return len(ids), np.array([sum(ids) / max(len(ids), 1)])

    initial_params = np.array([-1.0])
    assert train_and_average_replicas(
        spark.range(0, 101, 1, 40), train, initial_params
    ) == pytest.approx([50])
    assert (
        train_and_average_replicas(spark.range(0), train, initial_params)
        is initial_params
    )


def test_counts_are_exact_for_shortlisted_and_joined_words(spark):
    counts = Counter(
        token for _, text in EDGE_CASE_ROWS for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    given_rows = [*EDGE_CASE_ROWS, (70, "never SEEN " + generate_text(9, 50))]

    def compute_expected_row(doc_id, text):
        tokens = [*lowercase_words(text), None]
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), base_score

    model = train_language_model(documents(spark, EDGE_CASE_ROWS), listed_words=100)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.listed) <= 101 < len(counts)
    scores = score_documents(documents(spark, given_rows), model).collect()
    assert all(-np.inf < row.score < 0 for row in scores)
    expected = sorted(
        (compute_expected_row(*row) for row in given_rows), key=lambda row: row[3]
    )
    assert_same_rows(
        sorted((row[:4] for row in scores), key=lambda row: row[3]), expected
    )


def test_model_learns_word_order(spark):
    sentence = "the cat sat on a mat and slept "
    model = train_language_model(
        documents(spark, [(n, sentence * 20) for n in range(120)])
    )
    held_out = [(0, sentence * 5), (1, " ".join(sorted((sentence * 5).split())))]
    fluent, reordered = sorted(
        score_documents(documents(spark, held_out), model).collect()
    )
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert reordered.score < fluent.base_score < fluent.base_score / 3 < fluent.score


def test_empty_training_set_leaves_all_words_out_of_vocabulary(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -np.inf < row.score < 0
