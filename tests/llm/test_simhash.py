"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from starmart.llm.simhash import (
    build_hamming_ball_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_words, generate_text
from tests.support import rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def group_within_radius(fingerprints, radius: int) -> dict[int, frozenset]:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= radius
        ],
    )


ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, f"{generate_text(n % 3 + 10, 900)} edit{n}") for n in range(30)),
]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_pairwise_comparison(spark, radius):
    rng = random.Random(radius)
    bits = [
        0,
        1,
        5,
        17,
        31,
        32,
        33,
        40,
        47,
        55,
        60,
        61,
        62,
        63,
        *range(20, 20 + 2 * radius),
    ]
    fingerprints = {
        to_signed_int64(sum(rng.getrandbits(1) << bit for bit in bits))
        for _ in range(150)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_hamming_ball_edges(fingerprints_df, radius).collect()
    assert all(0 < hamming_distance(*edge) <= radius for edge in edges)
    assert reference_components(fingerprints, edges) == group_within_radius(
        fingerprints, radius
    )


def test_assigns_fingerprint_and_component_min_id_to_every_row(spark):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    components = group_within_radius({value for _, value in fingerprints}, 2)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, v in fingerprints
                if v in components[value] and doc_id is not None
            ),
            default=None,
        )

    assert any(len(members) > 1 for members in components.values())
    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert rows(find_near_duplicate_groups(documents(spark, ROWS))) == rows(expected)


def test_deduplication_keeps_one_complete_row_per_component(spark):
    docs_df = documents(spark, ROWS)
    fingerprints = {row: fingerprint(row.text) for row in docs_df.collect()}
    components = group_within_radius(set(fingerprints.values()), 2)
    rows_by_id_desc = sorted(
        fingerprints, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )[::-1]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        {components[fingerprints[row]]: row for row in rows_by_id_desc}.values()
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )
