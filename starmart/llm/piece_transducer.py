"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

Three transducers are cascaded. The *normaliser* rewrites spaces. The *lexicon* is the Kleene
closure of the piece trie, with byte-fallback arcs for out-of-vocabulary characters. The *grammar*
weights each piece given the previous one. Composing them with a text gives a lattice, and the
encoding is its shortest path in the tropical semiring (min, +).

In a unigram model, a piece's weight is its negative log probability. BPE scores are only merge
priorities, so minimising their sum does not give the BPE encoding. However, a piece sequence is
the BPE encoding if and only if each adjacent pair encodes to itself (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A BPE piece therefore has weight 0 if it is compatible with
the previous piece, and infinite weight otherwise.
"""

import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import (
    split_bytes,
    factorize,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    segment_sums,
    slice_by_size,
)
from starmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)

_NO_MERGE = np.iinfo(np.int32).max
_LATTICE_BYTES = 2**18
_CACHE_BYTES = 16 * 2**20
_SMALL_BATCH_PAIRS = 32
# Matches the surrogates that Python's ``surrogateescape`` emits for invalid UTF-8 bytes.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _IntHashTable:
    """An integer hash table with vectorised lookups."""

    def __init__(self, entries: dict[int, int], default: int):
        self.keys = pd.Index(list(entries), dtype=np.int64)
        self.values = np.array([*entries.values(), default], np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


class Encoder:
    """Encodes texts as piece ids."""

    def __init__(self, model: PieceModel):
        self.rewrites = _build_normaliser_rules(model)
        vocab = {
            _piece_to_bytes(p, ""): i
            for i, p in enumerate(model.pieces)
            if p.kind == NORMAL
        }
        self.grammar = _MergeGrammar(model) if model.is_bpe else _UnigramGrammar(model)
        self.lengths = np.array(
            [len(_piece_to_bytes(piece, "")) for piece in model.pieces]
        )
        byte_to_id = {
            _piece_to_bytes(p, ""): i
            for i, p in enumerate(model.pieces)
            if p.kind == BYTE
        }
        self.byte_pieces = np.array(
            [byte_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self.characters = [ord(p.decode()) for p in vocab if len(p.decode()) == 1]

        transitions: dict[int, int] = {}
        outputs = {}
        self.never_joined = np.ones((256, 256), bool)
        self.never_joined[:, 0x80:0xC0] = False
        for piece_bytes, piece_id in vocab.items():
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            outputs[node] = piece_id
        for pair in {
            pair for piece_bytes in vocab for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            self.never_joined[pair] = False
        self.moves = _IntHashTable(transitions, -1)
        self.outputs = np.array(
            [outputs.get(node, -1) for node in range(len(transitions) + 1)], np.int32
        )
        self.known_units = pa.array([], pa.large_binary())
        self.known_paths = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of piece ids for each text.

        Every lattice path passes through any byte boundary that no piece spans. Texts are split
        into units at these boundaries, and the shortest path is computed once per distinct unit.
        """
        for pattern, replacement in self.rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.never_joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = is_boundary.nonzero()[0]
        units, unit_indices = factorize(split_bytes(data, boundaries))
        paths = self._paths_of(units).take(unit_indices)
        text_offsets = paths.offsets.take(boundaries.searchsorted(offsets))
        return pa.LargeListArray.from_arrays(text_offsets, paths.values)

    def _paths_of(self, units: pa.Array) -> pa.Array:
        """Return each unit's shortest path, using a size-limited cache shared across batches."""
        indices = lookup_indices(units, self.known_units).copy()
        uncached = units.filter(indices < 0)
        indices[indices < 0] = len(self.known_units) + np.arange(len(uncached))
        slices = slice_by_size(pc.binary_length(uncached).to_numpy(), _LATTICE_BYTES)
        new_paths = [self._shortest_paths(uncached[start:end]) for start, end in slices]
        paths = pa.concat_arrays([self.known_paths, *new_paths])
        if paths.nbytes <= _CACHE_BYTES:
            self.known_units, self.known_paths = (
                pa.concat_arrays([self.known_units, uncached]),
                paths,
            )
        return paths.take(indices)

    def _shortest_paths(self, units: pa.Array) -> pa.Array:
        """Run a Viterbi search over all unit lattices at once, relaxing arcs from left to right.

        A lattice state is a byte position plus the last piece on the best path to it. No further
        history is needed: unigram weights ignore it, and under BPE only one path reaches a position.
        """
        data, offsets = flatten_bytes(units)
        depths, starts, pieces = self._compose(units)
        cost = np.full(len(data) + 1, np.inf, np.float32)
        last_piece = np.zeros(len(data) + 1, np.int32)
        bounds = np.flatnonzero(np.diff(depths, prepend=-1, append=-1)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            sources = starts[start:end]
            labels = pieces[start:end]
            targets = sources + self.lengths[labels]
            new_costs = self.grammar.weights[labels] + (cost[sources] if start else 0)
            improved = (new_costs < cost[targets]).nonzero()[0]
            if start:
                previous = last_piece[sources[improved]]
                improved = improved[self.grammar.may_follow(previous, labels[improved])]
            cost[targets[improved]], last_piece[targets[improved]] = (
                new_costs[improved],
                labels[improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        on_path[offsets] = True
        positions = offsets[1:]
        while len(positions):
            positions = positions - self.lengths[last_piece[positions]]
            positions = positions[~on_path[positions]]
            on_path[positions] = True
        path_offsets = lengths_to_offsets(segment_sums(on_path[1:], offsets))
        return pa.LargeListArray.from_arrays(path_offsets, last_piece[1:][on_path[1:]])

    def _compose(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lattice arc's depth in its unit, start offset and piece id, sorted by depth."""
        data, offsets = flatten_bytes(units)
        sizes = np.diff(offsets)
        depth = concat_ranges(np.zeros_like(sizes), sizes)
        unit_end = np.repeat(offsets[1:], sizes)
        is_lead_byte = data & 0xC0 != 0x80
        has_piece = np.isin(
            flatten_code_points(units.view(pa.large_string()))[0], self.characters
        )
        fallbacks = (~has_piece[np.cumsum(is_lead_byte) - 1]).nonzero()[0]
        arcs = [(fallbacks, self.byte_pieces[data[fallbacks]])]

        starts = is_lead_byte.nonzero()[0]
        nodes, step = np.zeros(len(starts), np.int32), 0
        while len(starts):
            nodes = self.moves[nodes.astype(np.int64) << 8 | data[starts + step]]
            matched = (nodes >= 0).nonzero()[0]
            starts = starts[matched]
            nodes = nodes[matched]
            step = step + 1
            terminal = (self.outputs[nodes] >= 0).nonzero()[0]
            arcs.append((starts[terminal], self.outputs[nodes[terminal]]))
            in_bounds = (starts + step < unit_end[starts]).nonzero()[0]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        starts, pieces = map(np.concatenate, zip(*arcs))
        order = depth.astype(np.min_scalar_type(sizes.max()))[starts].argsort(
            kind="stable"
        )
        return depth[starts[order]], starts[order], pieces[order]


class Decoder:
    """Decodes piece ids to texts by inverting the lexicon and stripping the added leading space."""

    def __init__(self, model: PieceModel):
        surfaces = [
            _piece_to_bytes(piece, model.unknown_surface) for piece in model.pieces
        ]
        strip_leading_space = model.adds_leading_space or model.squeezes_spaces
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and piece.kind == NORMAL
                else surface
            )
            for surface, piece in zip(surfaces, model.pieces)
        ]
        self.size = len(surfaces)
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.is_visible = np.array([piece.kind != CONTROL for piece in model.pieces])
        self.unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of piece ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        visible = np.append(self.is_visible[ids], True).nonzero()[0]
        first_visible = visible[visible.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self.size
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        encoded = split_bytes(data, piece_offsets[offsets])
        try:
            return encoded.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in encoded.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped],
                pa.string(),
            )


class _UnigramGrammar:
    def __init__(self, model: PieceModel):
        self.weights = -np.array([piece.score for piece in model.pieces], np.float32)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.ones(len(left), bool)


class _MergeGrammar:
    """Checks whether adjacent pieces are compatible, i.e. BPE does not merge across their boundary.

    As a piece is built from its characters, merges replace its first and last symbols with longer
    ones. Each edge symbol lasts until merging reaches a certain rank, its *expiry rank*. Two pieces
    are compatible unless the symbols at their boundary can merge before either expires.
    """

    def __init__(self, model: PieceModel):
        self.ids = {p.text: i for i, p in enumerate(model.pieces) if p.kind == NORMAL}
        ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )[1].tolist()
        self.ranks = {text: ranks[piece_id] for text, piece_id in self.ids.items()}
        pair_ranks = {
            self.ids[text[:split]] << 32 | self.ids[text[split:]]: rank
            for text, rank in self.ranks.items()
            for split in range(1, len(text))
            if text[:split] in self.ids and text[split:] in self.ids
        }
        self.pair_ranks = _IntHashTable(pair_ranks, _NO_MERGE)
        self.verdicts: dict[tuple[bytes, bytes], np.ndarray] = {}

        histories = [
            self._edge_histories(i, piece) for i, piece in enumerate(model.pieces)
        ]
        is_reachable = [
            prefixes[-1][0] == piece_id
            for piece_id, (prefixes, _) in enumerate(histories)
        ]
        self.weights = np.where(is_reachable, 0, np.inf).astype(np.float32)
        self.fronts, self.backs = (
            (
                lengths_to_offsets(list(map(len, side))),
                *np.array(list(chain.from_iterable(side))).T.copy(),
            )
            for side in zip(*histories)
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces encodes to itself."""
        if len(left) > _SMALL_BATCH_PAIRS or len(self.verdicts) > 2**16:
            return self._stay_apart(left, right)
        # Cache small batches, because the tail of a very long unit repeats the same few checks.
        cache_key = left.tobytes(), right.tobytes()
        if cache_key not in self.verdicts:
            self.verdicts[cache_key] = self._stay_apart(left, right)
        return self.verdicts[cache_key]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        suffix_offsets, suffixes, suffix_expiries = self.backs
        prefix_offsets, prefixes, prefix_expiries = self.fronts
        is_compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        suffix_idx = suffix_offsets[left]
        prefix_idx = prefix_offsets[right]
        while len(pairs):
            rank = self.pair_ranks[suffixes[suffix_idx] << 32 | prefixes[prefix_idx]]
            left_expiry = suffix_expiries[suffix_idx]
            right_expiry = prefix_expiries[prefix_idx]
            # When ranks tie, the leftmost merge is applied first.
            unmerged = (rank >= left_expiry) | (rank > right_expiry)
            finished = np.minimum(left_expiry, right_expiry) == _NO_MERGE
            is_compatible[pairs[unmerged & finished]] = True
            active = (unmerged & ~finished).nonzero()[0]
            advance_left = left_expiry <= right_expiry
            suffix_idx = (suffix_idx + advance_left)[active]
            prefix_idx = (prefix_idx + ~advance_left)[active]
            pairs = pairs[active]
        return is_compatible

    def _edge_histories(self, piece_id: int, piece: Piece) -> tuple[list, list]:
        """Merge a piece in isolation and return its prefix and suffix (symbol, expiry rank) lists."""
        if piece.kind != NORMAL:
            return [(piece_id, _NO_MERGE)], [(piece_id, _NO_MERGE)]
        symbols = list(piece.text)
        prefixes = [[symbols[0], 0]]
        suffixes = [[symbols[-1], 0]]
        while True:
            merge_ranks = [
                self.ranks.get(a + b, _NO_MERGE) for a, b in zip(symbols, symbols[1:])
            ]
            rank = min(merge_ranks, default=_NO_MERGE)
            for history in (prefixes, suffixes):
                history[-1][1] = max(history[-1][1], rank)
            if rank == _NO_MERGE:
                return tuple(
                    [(self.ids[s], expiry) for s, expiry in history]
                    for history in (prefixes, suffixes)
                )
            idx = merge_ranks.index(rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            if idx == 0:
                prefixes.append([symbols[0], 0])
            if idx == len(symbols) - 1:
                suffixes.append([symbols[-1], 0])


def _build_normaliser_rules(model: PieceModel) -> list[tuple[str, str]]:
    """Build the (pattern, replacement) rules. A plain space represents the model's space marker."""
    collapse_spaces = model.squeezes_spaces
    return [
        *[("^ +", ""), ("  +", " ")] * collapse_spaces,
        (SPACE_MARK, " "),
        *[(" +$", "")] * collapse_spaces,
        *[("(?s)^(.)", r" \1")] * model.adds_leading_space,
    ]


def _piece_to_bytes(piece: Piece, unknown_surface: str) -> bytes:
    """Return a piece's surface form as bytes."""
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    special_surfaces = {CONTROL: "", UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.kind, piece.text.replace(SPACE_MARK, " ")
    ).encode()
