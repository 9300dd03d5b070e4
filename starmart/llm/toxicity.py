"""Toxicity scoring based on exact and fuzzy lexicon matches and the context of each match.

A match is *quoted* if it is inside quotation marks or just after a reported-speech word, and
*targeted* if it is near a second-person word. Features are maxima over a sliding window of words,
so a long text neither dilutes abuse nor accumulates isolated matches. The lexicon and the weight of
each match type are learnt from a bounded sample of labelled documents. Scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, log, when

from starmart.llm.batches import (
    chunks,
    split_bytes,
    factorize,
    flatten_bytes,
    map_texts,
    lookup_indices,
    split_words,
)
from starmart.llm.documents import unique_column_name
from starmart.llm.lexicon_automaton import LexiconAutomaton, Term
from starmart.llm.training import sample_labelled_documents
from starmart.storage.scratch import drop_staged_table, stage

# Second-person and reported-speech words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your you're yourself du dich dir dein tu toi vous tú usted eres".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote quoted called word term "
    "sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra"
).split()
CLOSING_MARKS = "\"'“”‘’»"
QUOTATION_MARKS = CLOSING_MARKS + "„«"
SEPARATORS = b".,;:?()[]{}/\\|_-"

CONTEXT_WORDS = 3
QUOTATION_WORDS = 30
WINDOW_WORDS = 200

# Default weights, also used as the prior in training: the intercept, followed by exact, fuzzy,
# targeted and quoted matches.
PRIOR_WEIGHTS = (-4.0, 5.0, 4.0, 4.0, 0.5)

_PRIOR_STRENGTH = 1.0
_STRIP_CHARS = QUOTATION_MARKS + "!¡¿#*$%&<>~^=+`…"
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
_MAX_WORD_LIST = 100_000
_MAX_USES_PER_DOCUMENT = 8
_MIN_TOXIC_DOCUMENTS = 2
_MIN_TOXIC_USES = 3
_MIN_RATE_RATIO = 6
_MAX_CANDIDATES_PER_DOCUMENT = 4


class ToxicityModel:
    """A logistic model over lexicon matches, with an allowlist of fuzzy-match false positives."""

    def __init__(
        self,
        terms: Sequence[Term],
        ordinary_words: Sequence[str] = (),
        weights: Sequence[float] = PRIOR_WEIGHTS,
    ):
        self.terms = list(terms)
        self.weights = np.array(weights)
        self.ordinary_words = pa.array(ordinary_words, pa.string())
        self._automaton = LexiconAutomaton(terms)
        self._term_weights = np.array([term.weight for term in terms])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.features(texts) @ self.weights)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return, per text, an intercept and log1p of each match type's maximum window weight."""
        raw_words, words, token_ids, offsets = _tokenize(texts)
        term_ids, edits = self._automaton.match(words)
        fuzzy_indices = edits.nonzero()[0]
        term_ids[
            fuzzy_indices[
                lookup_indices(words.take(fuzzy_indices), self.ordinary_words) >= 0
            ]
        ] = -1
        hits = (term_ids >= 0)[token_ids].nonzero()[0]
        doc_indices = offsets.searchsorted(hits, "right") - 1
        text_starts = offsets[doc_indices]
        text_ends = offsets[doc_indices + 1]
        quoted, targeted = _detect_hit_contexts(
            raw_words, words, token_ids, hits, text_starts, text_ends
        )
        exact = edits[token_ids[hits]] == 0

        match_types = np.column_stack(
            [exact & ~quoted, ~exact & ~quoted, targeted & ~quoted, quoted]
        )
        prefix_sums = np.cumsum(
            match_types * self._term_weights[term_ids[token_ids[hits]], None], axis=0
        )
        prefix_sums = np.vstack([np.zeros(4), prefix_sums])
        window_ends = hits.searchsorted(
            np.minimum(hits + WINDOW_WORDS, offsets[doc_indices + 1])
        )
        max_window_sums = np.zeros((len(texts), 4))
        np.maximum.at(
            max_window_sums, doc_indices, prefix_sums[window_ends] - prefix_sums[:-1]
        )
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(max_window_sums.round(6))]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents, joined to a ``label`` (1 is toxic) on ``doc_id``.

    Learnt terms are added to ``known_terms``. With no examples, the model has only the known terms
    and the prior weights.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    examples = sample.select("label", "text")
    counts_schema = (
        "text string, is_stem boolean, toxic long, clean long, toxic_documents long"
    )
    form_counts = (
        examples.mapInArrow(_count_forms, counts_schema)
        .groupBy("text", "is_stem")
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean", "toxic_documents"))
        )
        .filter(f"toxic + clean > 1 AND length(text) BETWEEN 1 AND {_MAX_TERM_LENGTH}")
    )
    form_counts = stage(form_counts, "word-forms")
    terms = [*known_terms, *_learn_terms(form_counts, examples.filter("label = 1"))]
    model = ToxicityModel(terms, _find_fuzzy_false_positives(form_counts, terms))

    feature_schema = ", ".join(f"x{i} double" for i in range(len(PRIOR_WEIGHTS)))
    features_df = map_texts(
        examples, lambda texts: model.features(texts).T, feature_schema, keep=["label"]
    )
    targets, *features = (column.to_numpy() for column in features_df.toArrow().columns)
    model.weights = _fit_weights(np.column_stack(features), targets)
    drop_staged_table(form_counts)
    drop_staged_table(sample)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, based only on its full text.

    A null or empty text scores the same as any text with no matches. Duplicate rows and null ids
    pass through; other columns are ignored.
    """
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all input columns."""
    score_col = unique_column_name(docs, "score")
    scored = map_texts(
        docs, lambda texts: [model.scores(texts)], f"{score_col} double", docs.columns
    )
    return scored.filter(col(score_col) < threshold).drop(score_col)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return the raw and normalized vocabulary, each token's index into it, and the text offsets."""
    data, offsets = flatten_bytes(texts)
    space_delimited = data.tobytes().translate(
        bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
    )
    raw_words, token_ids, offsets = split_words(
        split_bytes(space_delimited, offsets).view(pa.large_string())
    )
    return (
        raw_words,
        pc.utf8_lower(pc.utf8_trim(raw_words, _STRIP_CHARS)),
        token_ids,
        offsets,
    )


def _detect_hit_contexts(
    raw_words, words, token_ids, hits, starts, ends
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the quoted and targeted hits. ``starts`` and ``ends`` bound each hit's text."""

    def get_nearest_distances(mask: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distances to the previous and next flagged token in the text, or inf if none."""
        flagged = np.concatenate(
            [[-1], np.asarray(mask)[token_ids].nonzero()[0], [len(token_ids)]]
        )
        prev_pos = flagged[flagged.searchsorted(hits, "right") - 1]
        next_pos = flagged[flagged.searchsorted(hits)]
        prev_dist = np.where(prev_pos >= starts, hits - prev_pos, np.inf)
        return prev_dist, np.where(next_pos < ends, next_pos - hits, np.inf)

    prev_open_dist, _ = get_nearest_distances(
        pc.match_substring_regex(raw_words, f"^[{QUOTATION_MARKS}].|^«")
    )
    prev_close_dist, next_close_dist = get_nearest_distances(
        pc.match_substring_regex(raw_words, f"[{CLOSING_MARKS}]!*$")
    )
    is_quote_open = (prev_open_dist < prev_close_dist) | (prev_close_dist == 0)
    in_quotes = is_quote_open & (
        np.maximum(prev_open_dist, next_close_dist) <= QUOTATION_WORDS
    )
    reported_speech_dist, _ = get_nearest_distances(
        pc.is_in(words, pa.array(REPORTED_SPEECH_WORDS))
    )
    second_person_dist = np.minimum(
        *get_nearest_distances(pc.is_in(words, pa.array(SECOND_PERSON_WORDS)))
    )
    return (
        in_quotes | (reported_speech_dist <= CONTEXT_WORDS),
        second_person_dist <= CONTEXT_WORDS,
    )


def _count_forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each word and stem in toxic and clean documents.

    Within a document, a stem counts once per distinct word with that prefix, up to a cap.
    """
    for chunk in chunks(batches):
        _, words, token_ids, offsets = _tokenize(chunk["text"])
        words, codes = factorize(words)
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        doc_indices, word_ids, _ = _count_distinct_pairs(doc_indices, codes[token_ids])
        for stem_length in (None, *_STEM_LENGTHS):
            forms, codes = factorize(pc.utf8_slice_codeunits(words, 0, stem_length))
            form_doc_indices, form_ids, freqs = _count_distinct_pairs(
                doc_indices, codes[word_ids]
            )
            freqs = freqs.clip(max=_MAX_USES_PER_DOCUMENT)
            is_toxic = chunk["label"].to_numpy()[form_doc_indices]
            doc_counts = {
                "toxic": freqs * is_toxic,
                "clean": freqs * (1 - is_toxic),
                "toxic_documents": is_toxic,
            }
            columns = {
                "text": forms,
                "is_stem": np.full(len(forms), stem_length is not None),
            }
            columns |= {
                name: np.bincount(form_ids, counts).astype(int)
                for name, counts in doc_counts.items()
            }
            has_min_length = pc.greater_equal(pc.utf8_length(forms), stem_length or 0)
            yield pa.record_batch(columns).filter(has_min_length)


def _count_distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple:
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return *np.divmod(pairs, 2**32), counts


def _learn_terms(form_counts: DataFrame, toxic_examples: DataFrame) -> list[Term]:
    """Select forms that are overrepresented in toxic documents and a top match in at least one.

    A form's support is its log-likelihood ratio against the null hypothesis of label independence.
    The top-match condition excludes harmless rare words from a heavily duplicated toxic text.
    """
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = (
        1 + (n or 0) for n in form_counts.agg(F.sum(toxic), F.sum(clean)).first()
    )

    def log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * class_total / (total_toxic + total_clean)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    rows = (
        form_counts.filter(
            f"toxic_documents >= {_MIN_TOXIC_DOCUMENTS} AND toxic >= {_MIN_TOXIC_USES}"
        )
        .filter(toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean)
        .withColumn(
            "support",
            log_likelihood_term(toxic, total_toxic)
            + log_likelihood_term(clean, total_clean),
        )
        .orderBy(desc("support"), "is_stem", length("text").desc(), "text")
        .take(_MAX_WORD_LIST)
    )
    terms = [
        Term(row.text, row.toxic / (row.toxic + row.clean + 1), row.is_stem)
        for row in rows
    ]
    select_candidates = partial(
        _select_candidate_terms,
        terms=terms,
        supports=np.array([row.support for row in rows]),
    )
    candidates = toxic_examples.mapInArrow(select_candidates, "term long").distinct()
    return [terms[row.term] for row in sorted(candidates.collect())]


def _select_candidate_terms(
    batches: Iterable[pa.RecordBatch], terms: list[Term], supports: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's top matches by support, dropping any below half of its highest support."""
    automaton = LexiconAutomaton(terms, fuzzy=False)
    for chunk in chunks(batches):
        _, words, token_ids, offsets = _tokenize(chunk["text"])
        candidates = []
        for matches in np.split(automaton.match(words)[0][token_ids], offsets[1:-1]):
            top_term_ids = np.sort(matches[matches >= 0])[:_MAX_CANDIDATES_PER_DOCUMENT]
            candidates.append(
                top_term_ids[2 * supports[top_term_ids] >= supports[top_term_ids[:1]]]
            )
        yield pa.record_batch({"term": np.concatenate(candidates)})


def _find_fuzzy_false_positives(form_counts: DataFrame, terms: list[Term]) -> list[str]:
    """Return words that fuzzy-match a term but occur in multiple clean documents."""

    def filter_fuzzy_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        return (
            batch.filter(automaton.match(batch["text"])[1] > 0) for batch in batches
        )

    clean_words = form_counts.filter("NOT is_stem AND clean > 1").select(
        "text", "clean"
    )
    false_positives = clean_words.mapInArrow(
        filter_fuzzy_matches, clean_words.schema
    ).orderBy(desc("clean"), "text")
    return [row.text for row in false_positives.take(_MAX_WORD_LIST)]


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior."""
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
