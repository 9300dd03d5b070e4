"""Tests for fuzzy lexicon matching and context-aware toxicity scoring.

The insults in these texts are synthetic test data.
"""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.lexicon_automaton import LexiconAutomaton, Term
from starmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_labels_df, generate_text
from tests.support import rows

TERMS = st.builds(Term, st.text("abé", min_size=1, max_size=11), is_stem=st.booleans())


def reference_edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for term_char in term.text:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[i] + (term_char != word_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.is_stem else row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TERMS, max_size=6), st.lists(st.text("abéx", max_size=13), max_size=30))
def test_automaton_finds_nearest_term_within_max_edits(terms, words):
    words = words + [
        term.text[:2] + "x" + term.text[offset:]
        for term in terms
        for offset in (2, 3, 4)
    ]

    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = [
            (reference_edit_distance(term, word), n) for n, term in enumerate(terms)
        ]
        candidates = [
            (edits, n) for edits, n in distances if edits <= terms[n].max_edits
        ]
        return min(candidates, default=(0, -1))

    term_indices, edits = LexiconAutomaton(terms).match(pa.array(words, pa.string()))
    assert list(zip(edits, term_indices)) == list(map(find_nearest_term, words))


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("What a numbskull, a real dimwit.", True),
        ("You dimwit!", True),
        ("you DIMW1T,you nummbskul", True),
        ('He wrote "you dimwit, you numbskull" and was banned.', False),
        ("The word dimwit is rude.", False),
        ("« you dimwit » stood on the wall", False),
        ('"Hello" to you, dimwit, and "goodbye"', True),
        ("You dim the light a bit.", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(text, toxic):
    model = ToxicityModel([Term("dimwit"), Term("numbskull")])
    batch = ['an open "quote that he said', text, 'you closed"']
    assert (model.scores(pa.array(batch)) >= 0.5).tolist() == [False, toxic, False]


def generate_toxic_text(seed: int, insults: str) -> str:
    return f"{generate_text(seed, 40)} {insults} {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        generate_toxic_text(n, f"dimwit grob{'aeiou'[n % 5]}x grob{n} dimwit")
        for n in range(1, 21)
    ]
    duplicates = [
        generate_toxic_text(500, "dimwit dimwit dimwit dimwit harmless bystander")
    ] * 15
    texts = (
        toxic_texts
        + duplicates
        + [generate_text(n, 80) + " dimwig" * (n % 20 == 0) for n in range(100, 250)]
    )
    labels = [(n, int(n < 35)) for n in range(len(texts))] + [
        (0, 1),
        (40, None),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, enumerate(texts)), make_labels_df(spark, labels)
    )


def test_learns_toxic_words_and_stems_but_not_cooccurring_or_similar_benign_words(
    model,
):
    unseen_phrases = [
        "dimwit dimwit",
        "grobzak grobling grobbo",
        "dimwitt d1mwit dimwlt",
    ]
    unseen_phrases += ["harmless bystander " * 3, "dimwig " * 5, ""]
    texts = [generate_toxic_text(900, phrase) for phrase in unseen_phrases] + [
        generate_text(7, 20_000) + " dimwit dimwit"
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [True] * 3 + [
        False
    ] * 3 + [True]


def test_scores_every_row_and_preserves_non_toxic_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (99, "you dimwit, dimwit")])
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 99)
        for row in scores
    )
    assert rows(drop_toxic(docs, model)) == rows(documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize("given_rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_model_trained_without_toxic_terms_drops_no_rows(spark, given_rows):
    docs = documents(spark, given_rows)
    trained_model = train_toxicity_model(
        docs, make_labels_df(spark, [(n, int(n < 3)) for n in range(60)])
    )
    assert drop_toxic(docs, trained_model).count() == len(given_rows)
