"""Test quality statistics against a Python reference, and filtering on clean and corrupted text."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starmart.llm.quality_rules import js_distance, evaluate_quality
from starmart.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import get_final_plan, rows


def reference_quality_stats(doc_id, text):
    tokens = words(text)
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    stats = (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *stats, base_failed


def test_counts_and_base_rules_match_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        "a b\n\n \n \na b\na b\r\n<#> a b",
        "x x x x",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:16]),
    ]
    given_rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    result_df = evaluate_quality(documents(spark, given_rows))
    expected = [reference_quality_stats(*row) for row in given_rows]
    assert rows(result_df.select(result_df.columns[:7])) == rows(expected)
    assert result_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert not any(
        node in get_final_plan(result_df) for node in ("EvalPython", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_keeps_prose_and_rejects_corrupted_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    sample_words = words(generate_text(99, 400))
    # Deliberately corrupted text: excessive symbols, all caps, and a keyword list.
    corrupted_texts = [
        " ".join(f"{word}$$$" for word in sample_words),
        " ".join(f"{word.upper()}!!" for word in sample_words),
        " ".join(word for word in sample_words if len(word) > 4),
    ]
    given_rows = [(n, generate_text(n, 50 + 20 * n), "en") for n in range(40)]
    given_rows += [(100 + n, text, "en") for n, text in enumerate(corrupted_texts)]
    given_rows += [
        (200, corrupted_texts[2], "rare language"),
        (201, generate_text(201, 3_000), None),
    ]
    results_by_id = {
        row.doc_id: row
        for row in evaluate_quality(documents(spark, given_rows)).collect()
    }
    assert not any(row.base_failed for row in results_by_id.values())
    assert sorted(doc_id for doc_id, row in results_by_id.items() if not row.kept) == [
        100,
        101,
        102,
    ]
    assert (
        results_by_id[200].character_distance is None
        and results_by_id[201].word_distance is None
    )


def test_js_distance_matches_known_values(spark):
    histogram_pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
    ]
    distances = (
        spark.range(1)
        .select(*(js_distance(lit(p), lit(q)) for p, q in histogram_pairs))
        .first()
    )
    assert tuple(distances) == (0, 1, pytest.approx(0.5579230), None)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
