"""A text classifier on averaged subword embeddings, trained by stochastic gradient descent.

The model is that of Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words,
word pairs and the character n-grams of words are hashed into a table of vectors. A document is the
average of its vectors, and a softmax layer gives the classes. Training runs in tasks, on a bounded
sample; scoring is one pass without a shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    chunks,
    flatten_code_points,
    map_texts,
    concat_ranges,
    segment_sums,
    split_words,
)
from starmart.llm.training import train_and_average_replicas, sample_labelled_documents
from starmart.storage.scratch import drop_staged_table

NUM_CLASSES = 2
CHAR_NGRAM_SIZES = (3, 4)

# Two rows of the table are set apart: one for no feature at all, which stays zero, and one for all
# pairs of a word with itself, which hashing would scatter too thinly to be learnt.
_NOTHING, _DOUBLED_WORD, _FIRST_HASHED = range(3)
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_EXAMPLES_PER_REPLICA = 2_500


@dataclass(frozen=True)
class TrainingConfig:
    """The model's size and how it is fitted."""

    buckets: int = 2**17
    dimensions: int = 8
    #: The most labelled documents that are learnt from.
    max_examples: int = 15_000
    #: Replicas are averaged this many times, and each makes ``steps`` updates in between.
    averagings: int = 2
    steps: int = 8_000
    learning_rate: float = 0.5
    seed: int = 0


class SubwordModel:
    """The table of ``vectors`` and the ``output`` layer, as views of one flat array."""

    def __init__(self, flat: np.ndarray, dimensions: int):
        self.flat = flat
        self.output, self.vectors = np.split(
            flat.reshape(-1, dimensions), [NUM_CLASSES]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of class 1.

        Averaging and the output layer are linear, so the vectors are projected first. Each feature
        is then a single number, and each distinct word is added up once.
        """
        leanings = self.vectors @ (self.output[1] - self.output[0])
        bag = _FeatureBag(texts, len(self.vectors))
        features = bag.totals(np.arange(len(leanings)) != _NOTHING)
        return 0.5 + 0.5 * np.tanh(bag.totals(leanings) / np.maximum(features, 1) / 2)

    def learn(
        self, buckets: np.ndarray, shares: np.ndarray, label: int, rate: float
    ) -> None:
        """One step on one document, given as its distinct buckets and their shares of it."""
        vectors = self.vectors.take(buckets, axis=0)
        average = shares @ vectors
        logits = self.output @ average
        errors = np.exp(logits - logits.max())
        errors /= errors.sum()
        errors[label] -= 1
        # Scaled so that the average moves equally far however many features share it.
        vectors -= np.outer(shares * (rate / (shares @ shares)), errors @ self.output)
        self.vectors[buckets] = vectors
        self.output -= np.outer(
            errors, average * (0.1 * rate / (1 + average @ average))
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model to the documents that have a ``label`` of 0 or 1 by ``doc_id``.

    Without any examples, the model scores every text 0.5.
    """
    flat = np.zeros((NUM_CLASSES + training.buckets) * training.dimensions, np.float32)
    output = SubwordModel(flat, training.dimensions).output
    output[:] = np.linalg.qr(
        np.random.default_rng(training.seed).normal(size=output.T.shape)
    ).Q.T

    sample = sample_labelled_documents(docs, labels, training.max_examples)
    replicas = max(ceil(sample.count() / _EXAMPLES_PER_REPLICA), 1)
    examples = sample.repartition(replicas).sortWithinPartitions("doc_id")
    for done in range(training.averagings):
        train = partial(_train_replica, start=flat, training=training, done=done)
        flat = train_and_average_replicas(examples, train, flat)
    drop_staged_table(sample)
    return SubwordModel(flat, training.dimensions)


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every row, from its whole text.

    A text that is null or has no word gives no evidence and scores 0.5. Repeated rows and null ids
    pass through; other columns are ignored.
    """
    return map_texts(docs, lambda texts: [model.probabilities(texts)], "score double")


class _FeatureBag:
    """The hashed features of a batch of texts."""

    def __init__(self, texts: pa.Array, buckets: int):
        def bucket(hashes: np.ndarray) -> np.ndarray:
            spread = (hashes * _HASH_MULTIPLIER).view(np.uint64) >> 32
            return (spread * (buckets - _FIRST_HASHED) >> 32).astype(
                np.int32
            ) + _FIRST_HASHED

        words, self.places, self.offsets = split_words(texts)
        opening, closing, empty = pa.array(["<", ">", ""], words.type)
        bracketed = pc.binary_join_element_wise(opening, words, closing, empty)
        letters, self.word_offsets = flatten_code_points(bracketed)
        lengths = np.diff(self.word_offsets)
        room = np.repeat(self.word_offsets[1:], lengths) - np.arange(len(letters))

        # One row per n-gram size and one column per letter of a distinct word. No n-gram starts at
        # a word's last letter, so the word's own bucket is kept there.
        self.subwords = np.empty((len(CHAR_NGRAM_SIZES), len(letters)), np.int32)
        grams = np.zeros(len(letters), np.int64)
        for size in range(1, max(CHAR_NGRAM_SIZES) + 1):
            grams = grams * _HASH_MULTIPLIER + np.roll(letters, 1 - size)
            if size in CHAR_NGRAM_SIZES:
                self.subwords[CHAR_NGRAM_SIZES.index(size)] = bucket(grams) * (
                    room >= size
                )
        placed = (room << 21 | letters) * _HASH_MULTIPLIER
        word_hashes = segment_sums(
            (placed ^ placed >> 29) * _HASH_MULTIPLIER, self.word_offsets
        )
        self.subwords[0, self.word_offsets[1:] - 1] = bucket(word_hashes)

        following = np.roll(self.places, -1)
        self.pairs = bucket(
            word_hashes[self.places] * _HASH_MULTIPLIER + word_hashes[following]
        )
        self.pairs[self.places == following] = _DOUBLED_WORD
        self.pairs[self.offsets[self.offsets > 0] - 1] = _NOTHING

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum over its features of a value that is given per bucket."""
        of_words = segment_sums(
            values.take(self.subwords).sum(axis=0), self.word_offsets
        )
        return segment_sums(
            of_words[self.places] + values.take(self.pairs), self.offsets
        )

    def shares(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """One text's distinct buckets, and the share of its features in each."""
        tokens = slice(*self.offsets[text : text + 2])
        starts, ends = (
            self.word_offsets[self.places[tokens] + side] for side in (0, 1)
        )
        features = np.append(
            self.subwords[:, concat_ranges(starts, ends - starts)], self.pairs[tokens]
        )
        buckets, counts = np.unique(features[features != _NOTHING], return_counts=True)
        return buckets, (counts / counts.sum()).astype(np.float32)


def _train_replica(
    batches: Iterable[pa.RecordBatch],
    start: np.ndarray,
    training: TrainingConfig,
    done: int,
) -> tuple[int, np.ndarray]:
    examples = []
    for chunk in chunks(batches):
        bag, labels = (
            _FeatureBag(chunk["text"], training.buckets),
            chunk["label"].to_pylist(),
        )
        examples += [
            (*bag.shares(row), labels[row]) for row in np.diff(bag.offsets).nonzero()[0]
        ]

    model = SubwordModel(start.copy(), training.dimensions)
    random = np.random.default_rng([training.seed, done])
    for step, draw in enumerate(random.permutation(training.steps) if examples else ()):
        progress = (done + step / training.steps) / training.averagings
        model.learn(
            *examples[draw % len(examples)], training.learning_rate * (1 - progress)
        )
    return len(examples), model.flat
