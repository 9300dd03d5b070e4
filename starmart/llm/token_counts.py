"""Exact byte-level BPE token counts, with a fast path for single-token strings.

A vocabulary entry does not always encode to itself, because the merges may produce other tokens.
The merges are therefore applied once to the vocabulary to find the entries that encode to a single
token. Pre-tokens that match one of these count as 1, and only the remaining distinct pre-tokens are
merged. The job runs in a single pass without a shuffle.
"""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.batches import (
    byte_lengths,
    split_bytes,
    factorize,
    flatten_bytes,
    flatten_code_points,
    map_texts,
    lookup_indices,
    segment_sums,
)

# English contraction suffixes that the byte-level split pattern keeps with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE JSON file.

    No tokens are added and there is no padding or truncation. A special token in the text counts as
    one token, and null or empty texts have 0 tokens. Duplicate rows and null ids pass through;
    other columns are ignored.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    return map_texts(
        docs,
        lambda texts: (byte_lengths(texts), counter.count(texts)),
        "n_bytes long, n_tokens long",
    )


class TokenCounter:
    """Counts tokens using a tokenizer's merge table and its precomputed single-token strings."""

    def __init__(self, spec: dict):
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64
        )
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        alphabet = _build_byte_alphabet()
        self.byte_tokens = np.array([vocab[char] for char in alphabet], np.int64)
        self.splitter = PreTokenizer()

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self.special_pattern = "|".join(map(re.escape, reversed(special_tokens)))

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        decoded = [
            bytes(map(char_to_byte.get, token))
            for token in vocab
            if token not in special_tokens
        ]
        strings = pa.array(decoded, pa.large_binary())
        self.whole_tokens = strings.filter(self.merged_lengths(strings) == 1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.special_pattern:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self.special_pattern)
        return (
            segment_sums(
                self._count_ordinary(parts.flatten()) + 1, parts.offsets.to_numpy()
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self.splitter.split(texts)
        distinct, indices = factorize(pre_tokens)
        needs_merging = lookup_indices(distinct, self.whole_tokens) < 0
        counts = np.ones(len(distinct), np.int64)
        counts[needs_merging] = self.merged_lengths(distinct.filter(needs_merging))
        return segment_sums(counts[indices], offsets)

    def merged_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return the BPE token count per string. Each pass applies a string's lowest-rank merge."""
        data, offsets = flatten_bytes(strings)
        tokens = self.byte_tokens[data]
        string_indices = np.repeat(
            np.arange(len(strings), dtype=np.int32), np.diff(offsets)
        )
        lengths = np.zeros(len(strings), np.int64)
        while len(tokens):
            starts = np.flatnonzero(np.diff(string_indices, prepend=-1))
            token_counts = np.diff(starts, append=len(tokens))
            lengths[string_indices[starts]] = token_counts

            ranks = np.append(
                self.pairs.get_indexer(tokens[:-1] << 32 | tokens[1:]), -1
            )
            ranks[ranks < 0] = _NO_MERGE
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), token_counts)
            is_active = min_ranks != _NO_MERGE
            merge_positions = _drop_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[merge_positions] = self.merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            tokens = tokens[is_active]
            string_indices = string_indices[is_active]
        return lengths


class PreTokenizer:
    """Implements the byte-level split pattern as vectorized rules on adjacent characters."""

    def __init__(self):
        self.kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a binary array, along with each text's offsets into it."""
        code_points, offsets = flatten_code_points(texts)
        classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True

        # A run of one character class is a pre-token. The last whitespace character before it is a
        # separate pre-token, unless it is a space, which is prepended to the run.
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        data, _ = flatten_bytes(texts)
        split_points = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return split_bytes(data, byte_offsets[split_points]), np.searchsorted(
            split_points, offsets
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.flatnonzero(
            np.bincount(code_points[self.kinds[code_points] == _UNSEEN])
        ):
            self.kinds[code_point] = _classify_character(chr(code_point))
        return self.kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def _build_byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normaliser or prefix, is supported"
        )
