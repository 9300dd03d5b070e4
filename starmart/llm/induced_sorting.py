"""Build the suffix array and longest common prefix (LCP) array of a shard by external induced sorting.

This is SA-IS (Nong, Zhang and Chan, 2009) with priority queues in place of buckets, following
Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix
is *S-type* if it sorts before the next suffix and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix, or seed, is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted,
one ascending and one descending pass induce the order of all other suffixes. The LMS suffixes are
sorted by ranking the LMS substrings and recursing on those ranks.

Queues and arrays spill to disk. Unlike in the paper, a tuple does not carry the symbols that
precede it: they are read from the memory-mapped text.
"""

from collections.abc import Callable, Iterator

import numpy as np

from starmart.llm.batches import concat_ranges
from starmart.llm.external_queue import BLOCK, ExternalQueue, Workspace, blocks, merged

MAX_SYMBOLS = 2**31
MAX_PREFIX = 2**15 - 2

# Queue tuples are bit-packed: key = (symbol, preloaded flag, insertion order), payload = (position, LCP).
_SYMBOL_SHIFT = 33
_GIVEN_SHIFT = 32
_PLACE_SHIFT = 16
_ARRIVAL_MASK = 2**_GIVEN_SHIFT - 1
_MAX_SYMBOL_VALUE = 2**30 - 1

SuffixArrayWithLcp = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, max_prefix: int, workspace: Workspace
) -> SuffixArrayWithLcp:
    """Return the suffix array and the LCP of each suffix with its predecessor in that array.

    ``text`` must contain positive integers followed by a single 0 sentinel. LCP values are capped
    at ``max_prefix`` symbols.
    """
    if len(text) >= MAX_SYMBOLS or not 0 < max_prefix <= MAX_PREFIX:
        raise ValueError("the text or the prefix length is out of range")
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int16)
    level = _RecursionLevel(text, workspace)
    return level.induce(level.sorted_seeds(max_prefix), max_prefix)


class _RecursionLevel:
    """One SA-IS recursion level: a text with each suffix classified as S-type or L-type."""

    def __init__(self, text: np.ndarray, workspace: Workspace):
        self.text, self.workspace = text, workspace
        self.alphabet = int(text.max()) + 1
        # Each entry is 2 * symbol, with the low bit set for S-type suffixes.
        self.marked = workspace.zeros(np.min_scalar_type(2 * self.alphabet), len(text))
        self.marked[-1] = 1
        for block in reversed(list(blocks(len(text) - 1))):
            symbols = text[block].astype(np.int64)
            next_symbols = text[block.start + 1 : block.stop + 1]
            run_ends = np.flatnonzero(symbols != next_symbols)
            is_s_type = np.append(
                symbols[run_ends] < next_symbols[run_ends], self.marked[block.stop] & 1
            )
            run_lengths = np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            self.marked[block] = 2 * symbols + np.repeat(is_s_type, run_lengths)
        self.run_starts = self._all_places(self._run_starts_among)

    def sorted_seeds(self, max_prefix: int) -> SuffixArrayWithLcp:
        """Return the LMS positions in suffix order, with their LCP values."""
        lms_positions = self._all_places(self._seeds_among)
        order, ranks = self._name_stretches(lms_positions)
        lcp = self.workspace.zeros(np.int16, len(lms_positions))
        if ranks[order[-1]] < len(lms_positions) - 1:
            order, lcp = build_suffix_array(ranks, max_prefix, self.workspace)

        # Convert each LCP from ranks to symbols, then extend it into the first differing LMS substring.
        positions = self.workspace.zeros(np.int32, len(lms_positions))
        positions[0] = lms_positions[-1]
        for predecessors in blocks(len(lms_positions) - 1):
            block = slice(predecessors.start + 1, predecessors.stop + 1)
            positions[block] = lms_positions[order[block]]
            known_lcp = lms_positions[order[block] + lcp[block]] - positions[block]
            lcp[block] = self._match(
                positions[predecessors], positions[block], known_lcp, max_prefix
            )
        return positions, lcp

    def induce(
        self, lms_suffixes: SuffixArrayWithLcp, max_prefix: int
    ) -> SuffixArrayWithLcp:
        """Induce the full suffix order from the LMS suffixes. A ``max_prefix`` of 0 skips the LCPs."""
        ascending_pass = self._sweep(lms_suffixes, False, max_prefix)
        l_suffixes = self._reversed(
            (positions[induced], lcp[induced])
            for positions, lcp, induced in ascending_pass
        )
        descending_pass = self._sweep(l_suffixes, True, max_prefix)
        return self._reversed((positions, lcp) for positions, lcp, _ in descending_pass)

    def _all_places(self, filter_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        position_blocks = (
            np.arange(block.start, block.stop) for block in blocks(len(self.text))
        )
        return self.workspace.concatenate(map(filter_fn, position_blocks), np.int32)

    def _run_starts_among(self, positions: np.ndarray) -> np.ndarray:
        repeats = positions[
            self.text[positions] == self.text.take(positions + 1, mode="wrap")
        ]
        return repeats[self.text[repeats] != self.text[repeats - 1]]

    def _seeds_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[self.marked[positions] & 1 > self.marked[positions - 1] & 1]

    def _name_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS indices sorted by LMS substring, and the rank of each substring."""
        suffixes, _ = self.induce(
            (lms_positions, self.workspace.zeros(np.int16, len(lms_positions))), 0
        )
        lms_indices = self.workspace.zeros(np.int32, len(self.text) // 2 + 1)
        for block in blocks(len(lms_positions)):
            lms_indices[lms_positions[block] // 2] = np.arange(block.start, block.stop)
        lms_blocks = (
            self._seeds_among(suffixes[block]) for block in blocks(len(suffixes))
        )
        order = self.workspace.concatenate(
            (lms_indices[positions // 2] for positions in lms_blocks), np.int32
        )

        ranks = self.workspace.zeros(np.int32, len(lms_positions))
        for block in blocks(len(lms_positions) - 1):
            neighbours = order[block.start : block.stop + 1]
            starts = lms_positions[neighbours]
            lengths = lms_positions.take(neighbours + 1, mode="clip") - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            lcp = self._match(starts[:-1], starts[1:], np.zeros_like(limits), limits)
            ranks[neighbours[1:]] = ranks[neighbours[0]] + np.cumsum(lcp < lengths[1:])
        return order, ranks

    def _sweep(
        self, preloaded: SuffixArrayWithLcp, descending: bool, max_prefix: int
    ) -> Iterator[tuple]:
        """Pop suffixes in order, pushing each one's text predecessor if it comes later in this pass.

        Yields batches of positions, LCP values and a mask of the induced (not preloaded) suffixes.
        """
        flip_mask = _MAX_SYMBOL_VALUE if descending else 0
        queue = ExternalQueue(self.workspace)
        for block in blocks(len(preloaded[0])):
            positions = preloaded[0][block].astype(np.int64)
            buckets = (
                self.text[positions].astype(np.int64) ^ flip_mask
            ) << _SYMBOL_SHIFT
            keys = buckets | 1 << _GIVEN_SHIFT | np.arange(block.start, block.stop)
            queue.push(
                merged(
                    [np.array([keys, positions << _PLACE_SHIFT | preloaded[1][block]])]
                )
            )

        induced_lcp = _InducedLcp(self.alphabet, max_prefix, self.workspace)
        n_popped = 0
        count = 0
        last_tuple = np.full((2, 1), -1)
        while (batch := queue.peek(2 * count + 256)).size:
            sources, keys, count = self._pushes(
                batch[0], batch[1] >> _PLACE_SHIFT, descending
            )
            if unrolled := self._unroll_runs(
                batch, sources, keys, descending, max_prefix
            ):
                batch, keys, count = unrolled
            else:
                batch = batch[:, :count]
                keys = keys[: sources.searchsorted(count)]
            queue.pop(count)
            positions = batch[1] >> _PLACE_SHIFT
            keys = np.sort(keys)
            sources = keys & _ARRIVAL_MASK
            # The text is treated as circular, so the suffix at position 0 induces the sentinel.
            payloads = positions[sources] - 1
            payloads[payloads < 0] = len(self.text) - 1
            payloads <<= _PLACE_SHIFT

            lcp = np.minimum(batch[1].astype(np.int16), max_prefix)
            if max_prefix:
                self._mend_seams(
                    np.concatenate([last_tuple, batch], axis=1), lcp, max_prefix
                )
                symbols = keys >> _SYMBOL_SHIFT ^ flip_mask
                payloads |= induced_lcp.of_pushes(lcp, n_popped, sources, symbols)
            queue.push(np.array([keys + n_popped, payloads]))
            n_popped = n_popped + len(positions)
            last_tuple = batch[:, -1:]
            yield positions, lcp, batch[0] & 1 << _GIVEN_SHIFT == 0

    def _pushes(
        self, popped_keys: np.ndarray, positions: np.ndarray, descending: bool
    ) -> tuple:
        """Return the inducing indices, the induced keys and how many tuples precede all those keys."""
        preceding = self.marked[positions - 1]
        sources = (preceding & 1 == descending).nonzero()[0]
        symbols = preceding[sources].astype(np.int64) >> 1
        keys = (symbols ^ _MAX_SYMBOL_VALUE * descending) << _SYMBOL_SHIFT | sources
        if not len(keys):
            return sources, keys, len(positions)
        return sources, keys, popped_keys.searchsorted(keys.min() | _ARRIVAL_MASK)

    def _unroll_runs(
        self, batch, sources, keys, descending: bool, max_prefix: int
    ) -> tuple | None:
        """Expand runs of a repeated symbol in bulk instead of passing each suffix through the queue.

        Within a bucket, suffixes sort by depth in their run, then by the order of the run ends.
        This requires all of the bucket's tuples, so the last bucket of a batch is deferred.
        Returns the expanded batch, the keys to push and the number of queue tuples consumed.
        """
        run_sources = sources[(keys ^ batch[0, sources]) >> _SYMBOL_SHIFT == 0]
        if not len(run_sources):
            return None
        positions = batch[1] >> _PLACE_SHIFT
        groups = batch[0] >> _GIVEN_SHIFT
        starts = positions.copy()
        run_indices = (
            self.run_starts.searchsorted(positions[run_sources].astype(np.int32)) - 1
        )
        starts[run_sources] = self.run_starts[run_indices]
        count = groups.searchsorted(
            groups[self._pushes(batch[0], starts, descending)[2] - 1]
        )
        lengths = (positions - starts + 1)[:count]
        if not count < lengths.sum() <= BLOCK:
            return None

        ends = np.repeat(np.arange(count), lengths)
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        order = (groups[ends] << _GIVEN_SHIFT | depths).argsort(kind="stable")
        ends, depths = ends[order], depths[order]
        suffixes = positions[ends] - depths
        lcp = batch[1, ends].astype(np.int16)
        # The LCP of two suffixes at the same depth is that depth plus the LCP of their run ends.
        interior = depths.nonzero()[0]
        end_lcp = np.minimum.reduceat(batch[1, : count + 1].astype(np.int16), ends + 1)[
            interior - 1
        ]
        known_lcp = depths[interior] + end_lcp * (ends[interior] > ends[interior - 1])
        lcp[interior] = self._match(
            suffixes[interior - 1], suffixes[interior], known_lcp, max_prefix
        )
        payloads = suffixes << _PLACE_SHIFT | lcp

        sources, keys, _ = self._pushes(batch[0], starts[ends], descending)
        is_run_start = (depths == lengths[ends] - 1)[sources]
        return np.array([batch[0, ends], payloads]), keys[is_run_start], count

    def _mend_seams(self, tuples: np.ndarray, lcp: np.ndarray, max_prefix: int) -> None:
        """Recompute the LCP at each boundary between a bucket's induced and preloaded suffixes."""
        groups = tuples[0] >> _GIVEN_SHIFT
        boundaries = (groups[1:] ^ groups[:-1] == 1).nonzero()[0]
        if len(boundaries):
            left = tuples[1, boundaries] >> _PLACE_SHIFT
            right = tuples[1, boundaries + 1] >> _PLACE_SHIFT
            lcp[boundaries] = self._match(
                left, right, np.ones_like(boundaries), max_prefix
            )

    def _match(self, left, right, known_lcp: np.ndarray, limit) -> np.ndarray:
        """Return the LCP of each pair of positions, extending ``known_lcp`` up to ``limit``."""
        lcp = np.minimum(known_lcp, limit)
        remaining = limit - lcp
        active = remaining.nonzero()[0]
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcp[active] += 1
            remaining[active] -= 1
            active = active[remaining[active] > 0]
        return lcp

    def _reversed(self, batches: Iterator[SuffixArrayWithLcp]) -> SuffixArrayWithLcp:
        """Store a pass in reverse order, shifting each LCP value to the other suffix of its pair."""
        positions = self.workspace.zeros(np.int32, len(self.text))
        lcp = self.workspace.zeros(np.int16, len(self.text) + 1)
        start = len(self.text)
        for batch_positions, batch_lcp in batches:
            start, end = start - len(batch_positions), start
            positions[start:end] = batch_positions[::-1]
            lcp[start + 1 : end + 1] = batch_lcp[::-1]
        return positions[start:], lcp[start:-1]


class _InducedLcp:
    """Computes LCP values for induced suffixes. For two suffixes pushed consecutively to the same
    bucket, the LCP is 1 plus the minimum LCP popped between the two pushes."""

    def __init__(self, alphabet: int, max_prefix: int, workspace: Workspace):
        self.max_prefix = max_prefix
        # Both arrays hold 1-based pop indices: the last pop that pushed each symbol, and the last
        # pop whose LCP was at most each length.
        self.last_push = workspace.zeros(np.int32, alphabet if max_prefix else 0)
        self.last_at_most = np.zeros(max_prefix + 1, np.int32)

    def of_pushes(self, lcp, n_popped: int, sources, symbols) -> np.ndarray:
        """Return the LCPs of the suffixes induced by ``sources``, which must be sorted by symbol."""
        min_lcp = np.zeros(len(sources), np.int16)
        if len(sources):
            min_lcp[1:] = np.minimum.reduceat(
                np.concatenate([lcp, lcp[:1]]), sources + 1
            )[:-1]
            boundaries = (symbols[1:] != symbols[:-1]).nonzero()[0]
            bucket_starts = np.concatenate([[0], boundaries + 1])
            bucket_ends = np.concatenate([boundaries, [-1]])
            prev_push = self.last_push[symbols[bucket_starts]]
            min_before_batch = self.last_at_most.searchsorted(prev_push, "right")
            min_in_batch = np.minimum.accumulate(lcp)[sources[bucket_starts]]
            min_lcp[bucket_starts] = np.where(
                prev_push > 0, np.minimum(min_before_batch, min_in_batch), -1
            )
            self.last_push[symbols[bucket_ends]] = n_popped + 1 + sources[bucket_ends]
        pop_indices = np.arange(n_popped + 1, n_popped + 1 + len(lcp), dtype=np.int32)
        np.maximum.at(self.last_at_most, lcp, pop_indices)
        np.maximum.accumulate(self.last_at_most, out=self.last_at_most)
        return np.minimum(min_lcp + 1, self.max_prefix)
