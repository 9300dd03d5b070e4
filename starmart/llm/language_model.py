"""Score documents with a GRU language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end token per document. The network predicts *symbols*
(word classes): each frequent word has a dedicated symbol, and all other words are hashed to shared
symbols by their last two bytes. A symbol's probability is split among its words in proportion to
their smoothed counts, with one extra share for unknown words. This gives every word in the corpus
its own probability while keeping the network small.

All training documents are used for both counting and training. Counts for the most frequent words
are shipped with the scoring tasks and the rest are joined, so the vocabulary size is unbounded.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from starmart.llm.batches import (
    chunks,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    lookup_indices,
    segment_sums,
    split_words,
)
from starmart.llm.documents import text_or_empty
from starmart.llm.gru import Network, NetworkShape
from starmart.llm.training import train_and_average_replicas
from starmart.operators.joins import skew_join
from starmart.storage.scratch import stage

SMOOTHING = 0.5
# The end token is the empty string, which cannot collide with a word.
END_TOKEN = ""
# The single epoch is split into phases of (number of document hash buckets, learning rate).
# Replicas are averaged after each phase. The first is short, to give them a common starting point.
TRAINING_PHASES = ((1, 0.02), (2, 0.01), (5, 0.004))

_MAX_VOCAB_WORD_BYTES = 64
_SCORING_CHUNK_BYTES = 12 * 2**20


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbols: dedicated ones for ``own`` (end token first), then shared ones."""

    own: pa.Array
    shape: NetworkShape

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        indices = lookup_indices(words, self.own)
        return np.where(
            indices < 0, _assign_shared_symbols(words, self.shape), indices
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``counts`` grows with the corpus, so it is kept as a DataFrame."""

    #: ``word`` and ``count`` of every training token.
    counts: DataFrame
    #: In-memory counts for a bounded number of the most frequent tokens.
    listed: pa.Table
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    #: Sum of the smoothed word counts for each symbol.
    symbol_masses: np.ndarray
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    listed_words: int = 2**18,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train on all of ``docs``, including duplicates. Null texts count as empty.

    At most ``listed_words`` counts are collected to the driver. Frequency ties are broken by code
    point order. Empty input produces a model with an empty vocabulary.
    """
    if not 2 <= shape.symbols <= 2**16:
        raise ValueError("a network has from 2 to 65,536 symbols")
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_tokens, shape=shape), "word string, symbol int, count long"
    )
    counts = partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    counts = stage(counts, "word-counts")
    top_words = _collect_top_words(counts, listed_words)
    symbol_totals = counts.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    alphabet, masses = _build_alphabet(top_words, symbol_totals, shape)

    parameters = Network.unigram(shape, masses, seed).flat
    bucket = pmod(xxhash64("doc_id", lit(seed)), sum(n for n, _ in TRAINING_PHASES))
    first_bucket = 0
    for n_buckets, rate in TRAINING_PHASES:
        phase_texts = texts.filter(
            bucket.between(first_bucket, first_bucket + n_buckets - 1)
        ).select("text")
        train_fn = partial(
            _train_replica, alphabet=alphabet, start=parameters, rate=rate
        )
        parameters = train_and_average_replicas(phase_texts, train_fn, parameters)
        first_bucket = first_bucket + n_buckets
    n_tokens, n_distinct = (
        sum(row[column] for row in symbol_totals) for column in (1, 2)
    )
    counts = counts.drop("symbol")
    return LanguageModel(
        counts, top_words, n_tokens, n_distinct, alphabet, masses, parameters
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is
    the smoothed unigram baseline. A null or empty text is scored as a single end token. Duplicate
    rows and null ids are preserved; other columns are ignored.
    """
    score_fn = partial(
        _score_texts,
        listed=model.listed,
        alphabet=model.alphabet,
        masses=model.symbol_masses,
        parameters=model.parameters,
    )
    schema = "n_tokens long, n_listed long, log_counts double, log_rest double, rare array<string>"
    scored = map_texts(docs, score_fn, schema, chunk_bytes=_SCORING_CHUNK_BYTES)
    scored = stage(scored.withColumn("row", monotonically_increasing_id()), "scored")

    rare_words = scored.select("row", explode("rare").alias("word"))
    corrections = (
        skew_join(rare_words, model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            _fixed_point_sum(F.log10(col("count") / SMOOTHING + 1)),
        )
        .toDF("row", "n_rare", "correction")
    )
    log_counts = col("log_counts") + coalesce("correction", lit(0.0))
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log10(total_mass)).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


def _fixed_point_sum(values: Column) -> Column:
    """Sum in fixed-point arithmetic so the result does not depend on row order."""
    return (
        F.sum((values * 2.0**36).cast("long").cast("decimal(20,0)")).cast("double")
        / 2.0**36
    )


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect short words by descending count, dropping any tie group that would exceed ``limit``."""
    short_words = counts.filter(octet_length("word") <= _MAX_VOCAB_WORD_BYTES)
    histogram = (
        short_words.groupBy(col("count").alias("level")).count().orderBy(desc("level"))
    )
    histogram = histogram.limit(limit + 1).toArrow()
    excluded_counts = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    is_top_word = (col("count") > int(excluded_counts.max(initial=0))) | (
        col("word") == END_TOKEN
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return short_words.filter(is_top_word).toArrow().sort_by(sort_keys).combine_chunks()


def _build_alphabet(
    listed: pa.Table, symbol_totals: list, shape: NetworkShape
) -> tuple[Alphabet, np.ndarray]:
    """Assign dedicated symbols to the most frequent words and move their mass to those symbols."""
    words = listed.filter(pc.field("word") != END_TOKEN)["word"][
        : shape.symbols // 2 - 1
    ]
    alphabet = Alphabet(pa.array([END_TOKEN, *words.to_pylist()]), shape)
    masses = np.full(shape.symbols, SMOOTHING)
    masses[len(alphabet.own) : shape.symbols // 2] = 1e-9
    for symbol, n_tokens, n_distinct in symbol_totals:
        masses[symbol] += n_tokens + SMOOTHING * n_distinct
    indices = lookup_indices(listed["word"].combine_chunks(), alphabet.own)
    for index, row in zip(
        indices[indices >= 0], listed.filter(indices >= 0).to_pylist()
    ):
        masses[index] += row["count"]
        masses[row["symbol"]] -= row["count"] + SMOOTHING
    return alphabet, masses


def _assign_shared_symbols(words: pa.Array, shape: NetworkShape) -> np.ndarray:
    """Hash words to upper-half symbols by their suffix, which signals language and punctuation."""
    data, offsets = flatten_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for from_end in (1, 2):
        long_enough = np.flatnonzero(np.diff(offsets) >= from_end)
        suffixes[long_enough] = (
            suffixes[long_enough] * 256 + data[offsets[long_enough + 1] - from_end]
        )
    first_shared = shape.symbols // 2
    return first_shared + (suffixes * 0x9E3779B1 >> 16) % (shape.symbols - first_shared)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each occurrence's index into them, and the per-text offsets."""
    words, indices, offsets = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return (
        tokens,
        np.insert(indices, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(
    batches: Iterable[pa.RecordBatch], shape: NetworkShape
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _SCORING_CHUNK_BYTES):
        tokens, indices, _ = _tokenize(chunk["text"])
        symbols = _assign_shared_symbols(tokens, shape).astype(np.int32)
        yield pa.record_batch(
            {"word": tokens, "symbol": symbols, "count": np.bincount(indices)}
        )


def _train_replica(
    batches: Iterable[pa.RecordBatch],
    alphabet: Alphabet,
    start: np.ndarray,
    rate: float,
) -> tuple[int, np.ndarray]:
    network = Network(alphabet.shape, start.copy())
    tokenized = (_tokenize(chunk["text"]) for chunk in chunks(batches))
    streams = (alphabet.symbols(tokens)[indices] for tokens, indices, _ in tokenized)
    return network.train(streams, rate), network.flat


def _score_texts(
    texts: pa.Array,
    listed: pa.Table,
    alphabet: Alphabet,
    masses: np.ndarray,
    parameters: np.ndarray,
) -> list:
    """Score texts, treating words not in ``listed`` as unknown and returning them as ``rare``."""
    tokens, indices, offsets = _tokenize(texts)
    counts = np.append(listed["count"].to_numpy(), 0)[
        lookup_indices(tokens, listed["word"])
    ]
    symbols = alphabet.symbols(tokens)[indices]
    symbol_log_probs = Network(alphabet.shape, parameters).log_likelihoods(
        symbols, offsets
    ) / log(10)
    is_rare = (counts == 0)[indices]
    rare_counts = segment_sums(is_rare, offsets)
    return [
        np.diff(offsets),
        np.diff(offsets) - rare_counts,
        segment_sums(np.log10(counts + SMOOTHING)[indices], offsets),
        symbol_log_probs - segment_sums(np.log10(masses)[symbols], offsets),
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(rare_counts), tokens.take(indices[is_rare])
        ),
    ]
