"""Test the external queue, suffix array and passage removal against reference implementations."""

import heapq
import os
import random
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import external_queue
from starmart.llm.external_queue import ExternalQueue, Workspace
from starmart.llm.induced_sorting import build_suffix_array
from starmart.llm.repeated_passages import (
    ShardingConfig,
    find_repeats,
    remove_repeats,
    find_duplicate_windows,
)
from starmart.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows


def reference_suffix_array(symbols: list[int], max_prefix: int) -> tuple[list, list]:
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    prefixes = [symbols[start : start + max_prefix] for start in suffix_array]
    return suffix_array, [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def reference_remove_passages(given_rows, window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in given_rows]
    window_counts = Counter(
        t[start : start + window_size]
        for t in texts
        for start in range(len(t) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(given_rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        )
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in runs],
                remaining_bytes,
            )
        )
    return rows(results)


def collect_passage_results(docs_df, *options) -> list[tuple]:
    results = find_repeats(docs_df, *options).collect()
    return rows(
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in results
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_reference(symbols, repeats, max_prefix):
    text = [*symbols * repeats, 0]
    result = build_suffix_array(np.array(text), max_prefix, Workspace())
    assert tuple(array.tolist() for array in result) == reference_suffix_array(
        text, max_prefix
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 6), max_size=3), st.integers(1, 9))))
def test_suffix_array_handles_runs_and_periodic_segments(segments):
    text = [
        *(symbol for pattern, repeats in segments for symbol in pattern * repeats),
        0,
    ]
    result = build_suffix_array(np.array(text), 7, Workspace())
    assert tuple(array.tolist() for array in result) == reference_suffix_array(text, 7)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(2, 4), min_size=1, max_size=12), min_size=1, max_size=4
    ),
    st.lists(
        st.lists(st.integers(0, 60), min_size=1, max_size=8), min_size=1, max_size=6
    ),
    st.integers(1, 14),
    st.sampled_from([5, 23, 1_000]),
)
def test_pruning_unique_spans_keeps_duplicate_detection_exact(
    phrases, segments, window_size, block_size
):
    text = []
    for segment in segments:
        for choice in segment:
            text += (
                phrases[choice % len(phrases)]
                if choice < 40
                else range(choice, 2 * choice - 39)
            )
        text.append(1)
    windows = {
        start: tuple(text[start : start + window_size]) for start in range(len(text))
    }
    window_counts = Counter(windows.values())
    with patch.object(external_queue, "BLOCK", block_size):
        is_duplicate = find_duplicate_windows(
            np.array(text, np.uint16), window_size, Workspace()
        )
    expected = {
        start: window_counts[symbols] > 1
        for start, symbols in windows.items()
        if 1 not in symbols
    }
    assert {start: is_duplicate[start] for start in expected} == expected


def test_suffix_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(external_queue, "BLOCK", 97)
    original_spill = ExternalQueue._spill
    spill_calls = []
    monkeypatch.setattr(
        ExternalQueue, "_spill", lambda queue: spill_calls.append(original_spill(queue))
    )
    text = [*(generate_text(1, 300) * 2 + generate_text(2, 200)).encode(), 0]
    result = build_suffix_array(
        np.array(text), 200, Workspace(str(tmp_path), memory_bytes=512)
    )
    assert tuple(array.tolist() for array in result) == reference_suffix_array(
        text, 200
    )
    assert len(spill_calls) > 100
    assert list(tmp_path.iterdir()) == []


def test_queue_pops_in_order_across_spills(tmp_path):
    rng = np.random.default_rng(0)
    queue = ExternalQueue(Workspace(str(tmp_path), memory_bytes=100_000))
    heap = []
    for keys in np.array_split(rng.permutation(120_000), 200):
        queue.push(np.array([np.sort(keys), -np.sort(keys)]))
        for key in keys.tolist():
            heapq.heappush(heap, key)
        smallest = queue.peek(int(rng.integers(1, 900)))
        queue.pop(smallest.shape[1])
        assert (
            smallest[0].tolist()
            == (-smallest[1]).tolist()
            == [heapq.heappop(heap) for _ in smallest[0]]
        )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = generate_text(7, 100).encode("ascii", "ignore").decode()
    boundary_texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"({passage[-200:]})",
        passage[-200:],
    ]
    given_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*boundary_texts, "ab" * 100 + "a", "xy" * 101], start=100),
    ]
    assert collect_passage_results(
        documents(spark, given_rows)
    ) == reference_remove_passages(given_rows, 200)


def test_matches_reference_with_skewed_anchors_small_shards_and_shuffle_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(40)))

    given_rows = [
        (n, f"{generate_noise()} a footer seen everywhere {generate_noise()}")
        for n in range(300)
    ]
    sharding = ShardingConfig(
        shard_bytes=8_000, memory_bytes=4_000, max_anchor_segments=2
    )
    assert collect_passage_results(
        documents(spark, given_rows), 30, sharding
    ) == reference_remove_passages(given_rows, 30)


def test_removal_preserves_columns_and_character_boundaries(spark):
    # The passages end mid-character: é and è share their first UTF-8 byte.
    texts = [
        "A shared passage é!",
        "B shared passage è?",
        *["a whole copy"] * 2,
        None,
        "",
        "own",
    ]
    docs_df = documents(spark, enumerate(texts))
    cleaned_df = remove_repeats(docs_df, 10)
    assert cleaned_df.columns == docs_df.columns
    assert rows(cleaned_df.select("doc_id", "text", "n_chars", "spans")) == [
        (0, "A!", 2, "extra"),
        (1, "B?", 2, "extra"),
        (4, None, None, "extra"),
        (5, "", None, "extra"),
        (6, "own", 3, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_passage_results(documents(spark, [])) == []
