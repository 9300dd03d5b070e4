"""Remove every repeated passage of at least ``min_bytes`` using sharded suffix arrays.

The *anchor* (minimizer) of a ``min_bytes`` window is the minimum hash of its shorter substrings, so
equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
Partitioning segments by anchor therefore co-locates all copies of a window, and no match is missed.

1. Split each text into segments and keep those whose anchor occurs more than once.
2. Deduplicate the segments, keeping a count. If all of an anchor's segments have a count above 1,
   they are already known to be repeats; fetch the segment bytes for the remaining anchors.
3. Build each shard's suffix array by external induced sorting, pruning windows that contain a
   unique substring. A window is repeated if an adjacent suffix matches it in full, or if its
   segment's count is above 1.
4. Join the repeated ranges back to every occurrence and merge them per document.

A skewed anchor with many distinct segments, e.g. at the boundary of a very common passage, is not
sent to a single task. Its segments are processed recursively with longer anchors to split them up.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import (
    byte_lengths,
    chunks,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.documents import (
    content_key,
    unique_column_name,
    text_or_empty,
    with_text,
)
from starmart.llm.external_queue import BLOCK, Workspace, blocks
from starmart.llm.induced_sorting import MAX_PREFIX, build_suffix_array
from starmart.operators.joins import size_aware_join, skew_join
from starmart.storage import files
from starmart.storage.scratch import (
    new_scratch_path,
    eager_shuffle_cleanup,
    drop_staged_table,
    stage,
)

_KEY = "key struct<id: long, digest: long>"
_HASH_BASE = 0x9E3779B97F4A7C15
# Shard alphabet: 0 terminates the shard, 1 terminates a segment, and byte values start at 2.
_SEGMENT_END, _FIRST_BYTE = 1, 2
_MIN_SHARD_BYTES = 2**18
_SPAN_BYTES = 96


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. These do not affect the results."""

    shard_bytes: int = 2 * 2**20
    #: Each array or queue in a task spills to disk above this size.
    memory_bytes: int = 4 * 2**20
    #: An anchor with more distinct segments than this is split using longer anchors.
    max_anchor_segments: int = 1_000


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``min_bytes`` window of the UTF-8 text that also occurs at
    another position, in the same text or another. All copies are removed, so no tie-breaking is
    needed; duplicate rows count as copies of each other. Spans are maximal, sorted, half-open
    ranges ``[start, end)``. Null texts are treated as empty, null ids pass through, and other
    columns are ignored.
    """
    with_spans = _with_repeat_spans(
        docs.select("doc_id", "text"), "spans", min_bytes, sharding
    )
    kept_bytes = array_join(_slice_outside_spans(col("spans")), "").cast("binary")
    n_bytes = octet_length(text_or_empty()).cast("long")
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each document, preserving all columns.

    Partially removed characters are removed entirely, and documents with no text left are dropped.
    Documents without repeats, including those with null or empty text, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")

    def trim_partial_chars(fragment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(fragment), lit("\ufffd"))
        return when(is_valid_utf8(fragment), fragment).otherwise(trimmed)

    has_no_repeats = size(spans_col) == 0
    remaining = array_join(
        transform(_slice_outside_spans(col(spans_col)), trim_partial_chars), ""
    )
    with_spans = _with_repeat_spans(docs, spans_col, min_bytes, sharding)
    cleaned = with_text(
        with_spans, when(has_no_repeats, col("text")).otherwise(remaining)
    )
    return cleaned.filter(has_no_repeats | (col("text") != "")).drop(spans_col)


def _slice_outside_spans(spans: Column) -> Column:
    """Return the text fragments before, between and after the spans."""
    data = text_or_empty().cast("binary")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    return zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )


def _with_repeat_spans(
    docs: DataFrame, output_col: str, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    if not 0 < min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must be from 1 to {MAX_PREFIX}")
    texts = docs.select(
        content_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        text_or_empty().cast("binary").alias("data"),
    )
    anchor_sizes = sorted({ceil(min_bytes * fraction) for fraction in (0.2, 0.92, 1)})
    with eager_shuffle_cleanup(docs.sparkSession):
        ranges = _find_repeated_ranges(texts, min_bytes, anchor_sizes, sharding)
        spans = stage(_merge_spans(ranges), "spans")
    estimated_bytes = (spans.agg(F.sum(size("spans"))).first()[0] or 0) * _SPAN_BYTES
    join_key = unique_column_name(docs, "key")
    keyed = docs.withColumn(join_key, content_key())
    joined = size_aware_join(
        keyed, spans.toDF(join_key, output_col), join_key, estimated_bytes, "left"
    )
    return joined.drop(join_key).withColumn(output_col, coalesce(output_col, array()))


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], sharding: ShardingConfig
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of ranges that together cover all repeated windows."""
    anchor_size, *longer_sizes = anchor_sizes
    segments = texts.mapInArrow(
        partial(_split_into_segments, window=window, anchor_size=anchor_size),
        f"{_KEY}, copies long, start int, length int, anchor long, uses long, digest long",
    )
    segments = stage(segments, "segments")
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    occurrences = skew_join(
        segments.drop("uses"), repeated_anchors, "anchor", "left_semi"
    )
    occurrences = stage(occurrences, "shared-segments")
    drop_staged_table(segments)

    distinct = stage(_deduplicate_segments(occurrences), "distinct-segments")
    ranges = distinct.filter("NOT undecided").selectExpr(
        "key", "0 AS start", "length AS end"
    )
    undecided = stage(
        _with_segment_bytes(distinct.filter("undecided"), texts), "undecided-segments"
    )
    is_skewed = (col("neighbours") > sharding.max_anchor_segments) & lit(
        bool(longer_sizes)
    )
    bytes_by_skew = dict(undecided.groupBy(is_skewed).agg(F.sum("length")).collect())
    if False in bytes_by_skew:
        matches = _search_shards(
            undecided.filter(~is_skewed), bytes_by_skew[False], window, sharding
        )
        ranges = ranges.union(stage(matches, "repeated-windows"))
    if True in bytes_by_skew:
        skewed_segments = undecided.filter(is_skewed).select("key", "copies", "data")
        ranges = ranges.union(
            _find_repeated_ranges(skewed_segments, window, longer_sizes, sharding)
        )

    locations = occurrences.select(
        _segment_key(), expr("key AS owner"), expr("start AS shift")
    )
    return skew_join(locations, ranges, "key").selectExpr(
        "owner AS key", "shift + start AS start", "shift + end AS end"
    )


def _segment_key() -> Column:
    return struct(col("anchor").alias("id"), "digest").alias("key")


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies``, one ``example`` and anchor statistics."""
    distinct = occurrences.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("example")
    )
    anchor_stats = distinct.groupBy("anchor").agg(
        count("*").alias("neighbours"), (F.min("copies") == 1).alias("undecided")
    )
    with_stats = skew_join(distinct, anchor_stats, "anchor")
    return with_stats.select(_segment_key(), "*").drop("anchor", "digest")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    request = struct("key", "copies", "neighbours", "example.start", "length")
    requests = segments.groupBy(col("example.key").alias("owner")).agg(
        collect_list(request).alias("requests")
    )
    source_texts = texts.selectExpr("key AS owner", "data").dropDuplicates(["owner"])
    joined = source_texts.join(requests, "owner").select("data", inline("requests"))
    return joined.withColumn("data", expr("substring(data, start + 1, length)")).drop(
        "start"
    )


def _search_shards(
    segments: DataFrame, total_bytes: int, window: int, sharding: ShardingConfig
) -> DataFrame:
    spark = segments.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES
    )
    num_shards = max(ceil(total_bytes / sharding.shard_bytes), parallelism, 1)
    workspace = Workspace(_get_spill_dir(spark), sharding.memory_bytes)
    search = partial(_find_repeats_in_shard, window=window, workspace=workspace)
    by_anchor = segments.select("key", "copies", "data").repartition(
        num_shards, "key.id"
    )
    return by_anchor.mapInArrow(search, f"{_KEY}, start int, end int")


def _get_spill_dir(spark: SparkSession) -> str | None:
    """Create a spill directory in shared scratch storage, or return None if it is not mounted.

    Tasks cannot memory-map files in a remote store.
    """
    spill_dir = new_scratch_path(spark, "overflow")
    uri = files.resolve_hadoop_path(spark, files.qualify_path(spark, spill_dir))[
        1
    ].toUri()
    if uri.getScheme() != "file":
        return None
    files.make_folder(spark, spill_dir)
    return uri.getPath()


def _merge_spans(ranges: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    hasher = _AnchorHasher(window, anchor_size)
    for chunk in chunks(batches):
        data, offsets = flatten_bytes(chunk["data"])
        segments = [
            hasher.segments(data, offsets, block)
            for block in blocks(len(data) - window + 1)
        ]
        if segments:
            starts, ends, anchors, is_recurring = map(np.concatenate, zip(*segments))
            rows, view = offsets.searchsorted(starts, "right") - 1, data.data
            digests = [
                xxh3_64_intdigest(view[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "copies": chunk["copies"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors,
                    "uses": chunk["copies"].to_numpy()[rows] + is_recurring,
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
            )


class _AnchorHasher:
    """Computes polynomial rolling hashes modulo 2**64 and their sliding-window minima."""

    def __init__(self, window: int, anchor_size: int):
        self.window = window
        self.anchor_size = anchor_size
        self.powers, self.inverse_powers = (
            np.cumprod(np.full(BLOCK + window + 1, base, np.uint64)).view(np.int64)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every substring of length ``anchor_size``."""
        prefix_sums = lengths_to_offsets(data * self.powers[1 : len(data) + 1])
        shifted = prefix_sums[self.anchor_size :] - prefix_sums[: -self.anchor_size]
        return shifted * self.inverse_powers[: len(shifted)]

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each window."""
        width = 1
        target_width = self.window - self.anchor_size + 1
        while step := min(width, target_width - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        return hashes

    def segments(self, data: np.ndarray, offsets: np.ndarray, block: slice) -> tuple:
        """Return segment starts, ends and anchors for the windows that start in ``block``.

        A fourth array flags anchors that recur in the block, as when a segment repeats itself.
        """
        hashes = self.hashes(data[block.start : block.stop + self.window - 1])
        anchors = self.anchors(hashes)
        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        recurring_hashes = low_hashes[1:][low_hashes[1:] == low_hashes[:-1]]
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1 + block.start
        boundaries = np.concatenate(
            [anchor_changes, offsets, offsets - self.window + 1]
        )
        boundaries = np.unique(boundaries.clip(block.start, block.stop))
        text_ends = offsets[offsets.searchsorted(boundaries[:-1], "right")]
        fits_in_text = boundaries[:-1] + self.window <= text_ends
        run_starts = boundaries[:-1][fits_in_text]
        run_ends = boundaries[1:][fits_in_text]

        # Periodic text can keep the same anchor indefinitely, so split runs to bound segment length.
        splits = -((run_starts - run_ends) // self.window)
        starts = np.repeat(run_starts, splits) + self.window * concat_ranges(
            np.zeros_like(splits), splits
        )
        ends = (
            np.minimum(starts + self.window, np.repeat(run_ends, splits))
            + self.window
            - 1
        )
        anchors = anchors[starts - block.start]
        return starts, ends, anchors, np.isin(anchors, recurring_hashes)


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    keys, copies, lengths = [], [], []

    def encode_segments() -> Iterator[np.ndarray]:
        for chunk in chunks(batches):
            # Copy, because a view would keep the whole batch in memory.
            keys.append(pc.take(chunk["key"], np.arange(len(chunk))))
            copies.append(chunk["copies"].to_numpy().copy())
            lengths.append(byte_lengths(chunk["data"]) + 1)
            data, offsets = flatten_bytes(chunk["data"])
            yield np.insert(
                data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEGMENT_END
            )

    text = workspace.concatenate(encode_segments(), np.uint16)
    if not keys:
        return
    is_duplicate = find_duplicate_windows(text, window, workspace)
    all_keys = pa.concat_arrays(keys)
    counts = np.concatenate(copies)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    for block in blocks(len(text)):
        positions = np.arange(block.start, block.stop)
        rows = offsets.searchsorted(positions, "right") - 1
        is_repeated = (is_duplicate[block] | (counts[rows] > 1)) & (
            positions + window < offsets[rows + 1]
        )
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        segment_indices = rows[boundaries[::2]]
        shifts = block.start - offsets[segment_indices]
        yield pa.record_batch(
            {
                "key": all_keys.take(segment_indices),
                "start": (boundaries[::2] + shifts).astype(np.int32),
                "end": (boundaries[1::2] + shifts + window - 1).astype(np.int32),
            }
        )


def find_duplicate_windows(
    text: np.ndarray, window: int, workspace: Workspace
) -> np.ndarray:
    """Return a mask of the shard positions whose window also occurs at another position.

    Every segment in ``text`` is terminated by the symbol 1. The result is undefined for windows
    that contain this terminator.
    """
    is_candidate = _find_candidate_windows(text, window, workspace)

    def get_retained_positions(block: slice) -> np.ndarray:
        positions = np.arange(max(block.start - window, 0), block.stop)
        last_candidate = np.maximum.accumulate(
            np.where(is_candidate[positions], positions, -window - 1)
        )
        return positions[
            (positions - last_candidate <= window) & (positions >= block.start)
        ]

    source_positions = workspace.concatenate(
        map(get_retained_positions, blocks(len(text))), np.int32
    )
    # End each retained range with a segment terminator so that no match spans a gap.
    pruned = workspace.zeros(np.uint16, len(source_positions) + 1)
    for block in blocks(len(source_positions)):
        positions = source_positions[block]
        next_positions = source_positions.take(
            np.arange(block.start, block.stop) + 1, mode="clip"
        )
        pruned[block] = np.where(
            next_positions == positions + 1, text[positions], _SEGMENT_END
        )

    suffix_array, lcp = build_suffix_array(pruned, window, workspace)
    is_duplicate = workspace.zeros(bool, len(text))
    for block in blocks(len(pruned)):
        match_ranks = np.flatnonzero(lcp[block] == window) + block.start
        positions = source_positions[
            suffix_array[np.concatenate([match_ranks - 1, match_ranks])]
        ]
        is_duplicate[positions] = is_candidate[positions]
    return is_duplicate


def _find_candidate_windows(
    text: np.ndarray, window: int, workspace: Workspace
) -> np.ndarray:
    """Flag windows whose half-length substrings all recur, a necessary condition for a repeat.

    Substrings are counted by hash, so collisions can cause false positives but not false negatives.
    """
    hasher = _AnchorHasher(window, ceil(window / 2))
    bits = len(text).bit_length()

    def hash_to_buckets(block: slice, width: int) -> np.ndarray:
        return (
            hasher.hashes(text[block.start : block.stop + width - 1]) >> 64 - bits
            & 2**bits - 1
        )

    bucket_counts = workspace.zeros(np.uint8, 2**bits)
    for block in blocks(len(text) - hasher.anchor_size + 1):
        buckets, counts = np.unique(
            hash_to_buckets(block, hasher.anchor_size), return_counts=True
        )
        bucket_counts[buckets] = np.minimum(bucket_counts[buckets] + counts, 2)
    is_candidate = workspace.zeros(bool, len(text))
    for block in blocks(len(text) - window + 1):
        is_candidate[block] = (
            hasher.anchors(bucket_counts[hash_to_buckets(block, window)]) > 1
        )
    return is_candidate
