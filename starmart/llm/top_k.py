"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

NRA is described in Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
Each dimension has one candidate list sorted by value, and another sorted by negated value for
queries with a negative weight. The lists are scanned in descending order. An unread value lies
between the list's minimum and the last value read, which bounds each score, and a query terminates
once no candidate outside its top k can reach its k-th lower bound.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Queries in a
block share one scan of a shard's lists, and the per-shard results are merged into a global top-k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    floor,
    isnan,
    isnotnull,
    isnull,
    row_number,
    transform,
)

from starmart.storage.scratch import stage

_QUERY_BATCH_SIZE = 64
# Fraction of the remaining entries left unread after each scan step.
_UNREAD_FRACTION = 1 / 8


def quantize(
    embeddings: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Return a search table of ``vec_id`` and integer ``vector``, computed as ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """

    def is_invalid(x: Column) -> Column:
        return isnull(x) | isnan(x) | (F.abs(x) == float("inf"))

    values = col(column).cast("array<double>")
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & ~exists(values, is_invalid)
    )
    vector = transform(values, lambda x: floor(x * scale))
    by_id = valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return stage(by_id.agg(F.max(vector).alias("vector")), "vectors")


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs must come from ``quantize``. A query never matches its own id, ties go to the
    smaller id, and fewer than ``k`` rows are returned if there are too few candidates. Shorter
    vectors are zero-padded. Scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(ceil(candidates.count() / shard_rows), 1)
    num_blocks = max(ceil(queries.count() / block_rows), 1)

    def group_by_cell(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated = vectors.selectExpr(
            "vec_id AS id",
            "vector AS components",
            f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        # Cells are small but compute-heavy, so set the partition count to prevent AQE coalescing.
        return replicated.repartition(
            num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    shard_top_k = (
        group_by_cell(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_cell(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_cell(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    window_spec = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = shard_top_k.withColumn("rank", row_number().over(window_spec))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def no_random_access(
    queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (query rows, their top-k candidate rows, scan depth) as queries terminate.

    ``excluded`` holds one candidate row to skip per query, or -1. Ties go to the earlier row.
    """
    dtype = _select_exact_dtype(queries, candidates)
    weights = np.hstack([queries, -queries]).clip(0).astype(dtype)
    min_score = np.iinfo(dtype).min if dtype is np.int64 else -np.inf
    all_candidate_rows = np.arange(len(candidates))
    pending_batches = [
        (
            np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries))),
            all_candidate_rows,
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    values = np.hstack([candidates, -candidates]).astype(dtype)
    for depth, min_values, max_values in _sorted_access(values):
        batches, pending_batches = pending_batches, []
        for query_rows, candidate_rows in batches:
            lower, upper = (
                weights[query_rows] @ bound[candidate_rows].T
                for bound in (min_values, max_values)
            )
            is_excluded = candidate_rows == excluded[query_rows, None]
            lower[is_excluded] = min_score
            kth = max(len(candidate_rows) - k, 0)
            can_qualify = (
                upper >= np.partition(lower, kth, axis=1)[:, kth, None]
            ) & ~is_excluded
            if depth == len(candidates):
                outside_top_k = np.argsort(
                    -np.where(can_qualify, lower, min_score + 1), 1, "stable"
                )[:, k:]
                np.put_along_axis(can_qualify, outside_top_k, False, axis=1)

            is_done = np.count_nonzero(can_qualify, axis=1) <= k
            done_rows, columns = can_qualify[is_done].nonzero()
            yield query_rows[is_done][done_rows], candidate_rows[columns], depth
            if not is_done.all():
                pending_batches.append(
                    (
                        query_rows[~is_done],
                        candidate_rows[can_qualify[~is_done].any(axis=0)],
                    )
                )
        if not pending_batches:
            return


def _sorted_access(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each sorted column in steps, yielding the depth and all lower and upper value bounds."""
    sort_indices = np.argsort(-values.T, axis=1)
    sorted_values = np.take_along_axis(values.T, sort_indices, axis=1)
    min_values = np.tile(sorted_values[:, -1], (len(values), 1))
    depth = 0
    while depth < len(values):
        scan_range = slice(
            depth, len(values) - int((len(values) - depth) * _UNREAD_FRACTION)
        )
        np.put_along_axis(
            min_values.T,
            sort_indices[:, scan_range],
            sorted_values[:, scan_range],
            axis=1,
        )
        depth = scan_range.stop
        yield depth, min_values, np.maximum(min_values, sorted_values[:, depth - 1])


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound as an exact integer."""
    max_magnitude = (np.abs(queries * 1.0) @ np.abs(candidates * 1.0).max(axis=0)).max()
    for dtype, bits in ((np.float32, 24), (np.float64, 52), (np.int64, 62)):
        if max_magnitude < 2**bits:
            return dtype
    raise OverflowError("the inner products do not fit 64 bits")


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    vec_ids = shard["id"].to_numpy()
    query_rows = candidate_rows = scores = np.zeros(0, np.int64)
    if len(block) and len(shard):
        vectors = _pad_vectors(
            pa.chunked_array(block["components"].chunks + shard["components"].chunks)
        )
        queries, candidates = np.split(vectors, [len(block)])
        self_matches = np.where(
            np.isin(query_ids, vec_ids), vec_ids.searchsorted(query_ids), -1
        )
        results = [
            matches
            for *matches, _ in no_random_access(queries, candidates, self_matches, k)
        ]
        query_rows, candidate_rows = map(np.concatenate, zip(*results))
        scores = np.einsum("ij,ij->i", queries[query_rows], candidates[candidate_rows])
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "vec_id": vec_ids[candidate_rows],
            "score": scores,
        }
    )


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
