"""Test targets and quotas against reference algorithms, and the mixed corpus against its plan."""

from collections import Counter

import pytest

from starmart.llm.mixing import (
    apportion_blocks,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import get_final_plan, rows

BLOCK = 16
# Sorted by code point, which differs from UTF-16 order for the last two strings.
SOURCES = ["", "B", "a", "blank", "hot", "～", "😀", None]
ROWS = [
    *((doc_id, text and text[:5_000], None, None) for doc_id, text in EDGE_CASE_ROWS),
    *((100 + n, generate_text(n, 5 + n), None, "hot") for n in range(90)),
    *(
        (300 + n, generate_text(n, 40 + n), None, ["", "B", "a", "～", "😀"][n % 5])
        for n in range(40)
    ),
    (400, " ", None, "blank"),
]


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        scale = (budget - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * n
            for s, n in sizes.items()
            if s not in capped and scale * weights[s] > 2 * n
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weight)
                for source, weight in weights.items()
            }
        capped |= newly_capped


def make_mix_plan(docs_df, seed: int = 0):
    sizes_df = compute_document_sizes(docs_df)
    return plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)), 1.5, 2, BLOCK, 50, seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(documents(spark, ROWS))


def test_block_apportionment_matches_sainte_lague_method(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 240.0, "d": 35.0, "e": 1.0}
    block_counts, expected = Counter(), []
    for block_index in range(round(sum(targets.values()) / 10)):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * block_counts[source] + 1)
        )
        expected.append((block_index // 7, next_source, block_counts[next_source]))
        block_counts[next_source] += 1
    sources_df = spark.createDataFrame(
        list(targets.items()), "source string, target double"
    )
    assert rows(apportion_blocks(sources_df, block_words=10, shard_blocks=7)) == rows(
        expected
    )


def test_each_source_is_within_one_block_of_capped_target(mix):
    sizes = Counter()
    for _, text, _, source in set(ROWS):
        sizes[source] += len(words(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}
    targets = redistribute_budget(sizes, weights, 1.5 * sizes.total())
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )

    result_df = mix.words_taken()
    sampled_words = Counter()
    for row in result_df.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=BLOCK)
    assert result_df.count() == len(set(ROWS))
    assert not any(
        node in get_final_plan(result_df) for node in ("EvalPython", "Arrow", "Pandas")
    )


def test_all_shards_but_the_last_are_full(mix):
    *full_sizes, last_size = (
        size for _, size in sorted(mix.quotas.groupBy("shard").sum("blocks").collect())
    )
    assert set(full_sizes) == {50} and 0 < last_size <= 50


def test_mixed_documents_match_planned_word_counts(spark, mix):
    docs_df = documents(spark, ROWS)
    mixed_df = mix.apply(docs_df)
    actual = Counter()
    expected = Counter()
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, *_ in ROWS
        )
        assert (row.n_chars, row.key) == (len(row.text), "extra")
        actual[row.doc_id] += len(words(row.text))
    for row in mix.words_taken().collect():
        expected[row.doc_id] += row.taken
    assert actual == expected


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    reordered_df = documents(spark, ROWS[::-1]).repartition(5)
    assert (
        rows(make_mix_plan(reordered_df).spans)
        == rows(mix.spans)
        != rows(make_mix_plan(reordered_df, 1).spans)
    )


def test_excess_budget_fills_every_weighted_source_to_its_cap(spark):
    sizes_df = compute_document_sizes(
        documents(spark, [(n, "w " * 32, None, s) for n, s in enumerate("abc")])
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0)], "source string, weight double"
    )
    result_df = plan_mix(sizes_df, weights_df, 9, 2, BLOCK).words_taken()
    assert sorted(result_df.select("source", "taken").collect()) == [
        ("a", 64),
        ("b", 0),
        ("c", 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    plan = make_mix_plan(empty_df)
    assert plan.words_taken().isEmpty() and plan.apply(empty_df).isEmpty()
