"""Fuzzy-match words against a lexicon in a single pass over their characters.

The matcher is a Levenshtein automaton intersected with the lexicon's trie. Each state is the set of
trie nodes reachable from the input so far, with their minimum edit distances. The DFA is built
lazily, so after warm-up each character costs one table lookup regardless of lexicon size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.batches import flatten_code_points

_DEAD, _START, _UNKNOWN = 0, 1, -1


@dataclass(frozen=True)
class Term:
    """A lowercase word or prefix-matched stem, with a severity weight from 0 to 1."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance. Short terms must match exactly to avoid false positives."""
        effective_length = len(self.text) - 2 * self.is_stem
        return (effective_length >= 5) + (effective_length >= 9)


class LexiconAutomaton:
    """Matches each word to the closest term by edit distance, breaking ties by lexicon order."""

    def __init__(self, terms: Sequence[Term], fuzzy: bool = True):
        chars = sorted({char for term in terms for char in term.text})
        # Character ids start at 1; 0 is reserved for characters that appear in no term.
        self._letter_numbers = np.zeros(ord(max(chars, default="a")) + 2, np.int32)
        self._letter_numbers[list(map(ord, chars))] = np.arange(1, len(chars) + 1)

        self._children: list[dict[int, int]] = [{}]
        self._budgets = [0]
        self._endings: dict[int, list[tuple[int, int]]] = {}
        # Each stem links to an extra node with a self-loop on every character.
        self._stem_nodes: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._add_to_trie(term_id, term, term.max_edits if fuzzy else 0)

        self._states: list[dict[int, int]] = []
        self._state_numbers: dict[frozenset, int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._moves = np.full((64, len(chars) + 1), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (-1 if none) and the edit distance for each word."""
        code_points, offsets = flatten_code_points(words)
        lengths = np.diff(offsets)
        states = np.full(len(words), _START, np.int32)
        active, position = lengths.nonzero()[0], 0
        while len(active):
            char_ids = self._letter_numbers.take(
                code_points[offsets[active] + position], mode="clip"
            )
            states[active] = self._advance(states[active], char_ids)
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        edits, term_ids = np.array(self._verdicts)[states].T
        return term_ids, edits

    def _add_to_trie(self, term_id: int, term: Term, max_edits: int) -> None:
        path = [0]
        for char_id in self._letter_numbers[list(map(ord, term.text))].tolist():
            path.append(self._follow(self._children[path[-1]], char_id))
        if term.is_stem:
            path.append(self._follow(self._stem_nodes, path[-1]))
            self._stem_nodes[path[-1]] = path[-1]
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._endings.setdefault(path[-1], []).append((term_id, max_edits))

    def _follow(self, edges: dict[int, int], label: int) -> int:
        if label not in edges:
            edges[label] = len(self._children)
            self._children.append({})
            self._budgets.append(0)
        return edges[label]

    def _advance(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, char_ids] == _UNKNOWN
        for transition in np.unique(
            states[uncached].astype(np.int64) << 32 | char_ids[uncached]
        ).tolist():
            state, char_id = divmod(transition, 2**32)
            frontier = []
            for node, edits in self._states[state].items():
                frontier.append((node, edits + (self._stem_nodes.get(node) != node)))
                frontier += [
                    (child, edits + (label != char_id))
                    for label, child in self._children[node].items()
                ]
            next_state = self._state_of(frontier)
            self._moves[state, char_id] = next_state
        return self._moves[states, char_ids]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state for these (node, edits) pairs, closed over deletions and stem links."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
                frontier.append((self._stem_nodes.get(node, node), edits))
        state_id = self._state_numbers.setdefault(
            frozenset(min_edits.items()), len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(min_edits)
            matches = (
                (edits, term_id)
                for node, edits in min_edits.items()
                for term_id, max_edits in self._endings.get(node, ())
                if edits <= max_edits
            )
            self._verdicts.append(min(matches, default=(0, -1)))
            if state_id == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
        return state_id
