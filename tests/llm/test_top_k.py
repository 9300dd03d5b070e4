"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.llm.top_k import no_random_access, quantize, search_top_k
from tests.support import rows


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, v))
            for vec_id, v in vectors.items()
        }
        del scores[query_id]
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows(results)


def make_quantized_vectors(spark, given_rows, scale: float = 1):
    embeddings_df = spark.createDataFrame(
        list(given_rows), "vec_id long, embedding array<double>"
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "score", "rank", "shard", "id"], lit("extra")
    )
    return quantize(embeddings_df.withColumns(conflicting_columns), scale)


@pytest.mark.parametrize("largest", [2, 40, 10**5, 10**9])
@pytest.mark.parametrize("k", [1, 7, 500])
def test_top_k_is_exact_with_ties_and_large_values(largest, k):
    vectors = np.random.default_rng(k).integers(-largest, largest, (150, 3))
    results = no_random_access(vectors, vectors, np.arange(len(vectors)), k)
    actual = [
        pair for query_ids, top_ids, _ in results for pair in zip(query_ids, top_ids)
    ]
    expected = reference_top_k(dict(enumerate(vectors.tolist())), k)
    assert sorted(actual) == sorted(
        (query_id, vec_id) for query_id, _, vec_id, _ in expected
    )


def test_scan_terminates_early_once_top_k_is_final():
    candidates = np.random.default_rng(0).integers(0, 10, (800, 4))
    candidates[[5, 6]] = 100
    results = no_random_access(np.ones((1, 4), int), candidates, np.array([-1]), 2)
    [(_, top_ids, depth)] = results
    assert top_ids.tolist() == [5, 6] and depth < len(candidates)


def test_sharded_search_returns_global_top_k_of_valid_rows(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(60, 5)).tolist())
    )
    valid_vectors |= {vec_id: [0.5] * 5 for vec_id in range(100, 130)} | {
        -1: [0.0] * 5,
        -2: [3.0],
        -3: [],
    }
    invalid_rows = [
        *enumerate([None, [1.0, None], [math.nan], [-math.inf]], start=200),
        (None, [9.0]),
    ]
    duplicate_id_rows = [(100, [0.5] * 5), (-2, [1.0])]
    vectors_df = make_quantized_vectors(
        spark, [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows], scale=4
    )
    expected = reference_top_k(
        {vec_id: [math.floor(4 * x) for x in v] for vec_id, v in valid_vectors.items()},
        6,
    )
    assert (
        rows(search_top_k(vectors_df, vectors_df, 6, shard_rows=25, block_rows=40))
        == expected
    )


@pytest.mark.parametrize("given_rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, given_rows):
    vectors_df = make_quantized_vectors(spark, given_rows)
    assert search_top_k(vectors_df, vectors_df, 3).collect() == []
