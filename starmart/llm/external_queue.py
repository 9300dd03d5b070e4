"""Task-local data structures that spill to disk: memory-mapped arrays and a priority queue."""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

# Long arrays are processed this many entries at a time.
BLOCK = 2**17

_HEAD_CAPACITY = 2**14
_SAMPLE_STEP = 64
_MAX_IN_MEMORY_RUNS = 12


def blocks(length: int) -> Iterator[slice]:
    """Split ``length`` entries into consecutive slices of at most ``BLOCK`` entries."""
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


@dataclass(frozen=True)
class Workspace:
    """Allocator that spills arrays and queues larger than ``memory_bytes`` to ``folder``.

    If ``folder`` is None, everything stays in memory. Spill files are anonymous, so they are
    deleted when their arrays are freed, even if the task is killed.
    """

    folder: str | None = None
    memory_bytes: int = 16 * 2**20

    def zeros(self, dtype: type, *shape: int) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill to disk."""
        if (
            self.folder is None
            or prod(shape) * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the arrays, holding only one input array at a time."""
        buffer, size = np.zeros(0, dtype), 0
        for array in arrays:
            if size + len(array) > len(buffer):
                old_buffer = buffer
                buffer = self.zeros(dtype, 2 * size + len(array))
                buffer[:size] = old_buffer[:size]
            buffer[size : size + len(array)] = array
            size += len(array)
        return buffer[:size]


class ExternalQueue:
    """A priority queue of (key, payload) tuples, batched as the columns of 2-row arrays.

    Implemented as a sequence heap. The smallest tuples are kept in a sorted head buffer and the
    rest in sorted runs, which are merged and spilled when they exceed the workspace's memory limit.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._head = np.empty((2, 0), np.int64)
        self._head_limit = -1
        self._fresh: list[np.ndarray] = []
        self._held: list[np.ndarray] = []
        self._spilled: list[np.ndarray] = []
        self._bytes_in_memory = 0

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples that are already sorted by key. Keys must be unique and non-negative."""
        head_count = tuples[0].searchsorted(self._head_limit, "right")
        if head_count:
            self._head = merged([self._head, tuples[:, :head_count]])
        if head_count < tuples.shape[1]:
            self._fresh.append(tuples[:, head_count:])
            self._bytes_in_memory += tuples.nbytes
        if self._bytes_in_memory > self._workspace.memory_bytes:
            self._spill()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the smallest tuples in order; empty only if the queue is."""
        if not self._head.size:
            self._refill()
        return self._head[:, :count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by the last ``peek``."""
        self._head = self._head[:, count:]

    def _spill(self) -> None:
        run = merged(self._held + self._fresh)
        self._spilled.append(self._workspace.zeros(np.int64, *run.shape))
        self._spilled[-1][:] = run
        self._held, self._fresh, self._bytes_in_memory = [], [], 0

    def _refill(self) -> None:
        if self._fresh:
            self._held, self._fresh = [*self._held, merged(self._fresh)], []
        if len(self._held) > _MAX_IN_MEMORY_RUNS:
            self._held.sort(key=np.size, reverse=True)
            self._held[_MAX_IN_MEMORY_RUNS // 3 :] = [
                merged(self._held[_MAX_IN_MEMORY_RUNS // 3 :])
            ]
        if not self._held and not self._spilled:
            return

        samples = [
            run[0, :_HEAD_CAPACITY:_SAMPLE_STEP] for run in self._held + self._spilled
        ]
        run_ends = [run[0, :_HEAD_CAPACITY][-1:] for run in self._held + self._spilled]
        sampled_keys = np.sort(np.concatenate(samples + run_ends))
        self._head_limit = sampled_keys[: _HEAD_CAPACITY // _SAMPLE_STEP][-1]
        prefixes = []
        for runs in (self._held, self._spilled):
            splits = [run[0].searchsorted(self._head_limit, "right") for run in runs]
            prefixes += [run[:, :split] for run, split in zip(runs, splits)]
            runs[:] = [
                run[:, split:]
                for run, split in zip(runs, splits)
                if split < run.shape[1]
            ]
        self._head = merged(prefixes)
        self._bytes_in_memory = sum(run.nbytes for run in self._held)


def merged(runs: list[np.ndarray]) -> np.ndarray:
    """Merge the runs into a single run sorted by key."""
    tuples = np.concatenate(runs, axis=1)
    return tuples.take(tuples[0].argsort(kind="stable"), axis=1)
