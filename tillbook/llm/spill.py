"""Arrays and a priority queue that spill to disk when they exceed a task's memory limit.

Like Spark's own spill files, these live in the executor's local directories, belong to one task attempt and are not
needed for retries. They are anonymous, so the operating system reclaims them when the task releases them or dies.
"""

import math
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_INDEX_BITS = 24


@dataclass(frozen=True)
class ScratchSpace:
    """Per-task memory limits: arrays over ``array_bytes`` spill to disk, and ``chunk`` items are processed at once."""

    array_bytes: int = 16 * 2**20
    chunk: int = 2**17

    def __post_init__(self):
        if not 0 < self.chunk <= 2 ** (_INDEX_BITS - 3):
            raise ValueError(f"A chunk has 1 to {2 ** (_INDEX_BITS - 3)} items")

    def zeros(self, length: int, dtype: type = np.int64) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with _open_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def collect(self, parts: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate arrays of 64-bit integers."""
        builder = AppendOnlyArray(self, np.int64)
        for part in parts:
            builder.append(part)
        return builder.finish()

    def chunks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.chunk, length))
            for start in range(0, length, self.chunk)
        )


class AppendOnlyArray:
    """Builds an array of unknown length sequentially, spilling to disk as needed."""

    def __init__(self, scratch: ScratchSpace, dtype: type):
        self._limit = scratch.array_bytes
        self._dtype = dtype
        self._buffer, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        self._buffer += np.ascontiguousarray(values, self._dtype).data
        if len(self._buffer) > self._limit:
            self._file = self._file or _open_spill_file()
            self._file.write(self._buffer)
            self._buffer.clear()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._buffer, self._dtype)
        with self._file as file:
            file.write(self._buffer)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class SpillingPriorityQueue:
    """A priority queue of integer key-value pairs with bulk push and pop. Equal keys are popped in FIFO order.

    The smallest keys, up to a threshold, are kept in a sorted in-memory front buffer. Other pairs are buffered and
    then stored as a sorted run. When the front buffer is empty, it is refilled by merging the heads of all runs.
    ``capacity`` is the total number of pairs pushed over the queue's lifetime.
    """

    def __init__(self, capacity: int, scratch: ScratchSpace):
        self._store = scratch.zeros(2 * capacity).reshape(2, capacity)
        self._stored = 0
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []
        self._arrivals: list[tuple[np.ndarray, np.ndarray]] = []
        self._arrived = 0
        self._buffer_size = scratch.chunk
        # Balance insert cost, which grows with the front buffer, against refill cost, which grows with the
        # number of runs (each refill adds one).
        self._front_size = min(scratch.chunk, 16 * math.isqrt(capacity) + 1)
        self._keys = self._values = np.empty(0, np.int64)
        self._limit = np.iinfo(np.int64).min

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add pairs, which must already be sorted by key."""
        split = keys.searchsorted(self._limit)
        if split:
            positions = self._keys.searchsorted(keys[:split], "right") + np.arange(
                split
            )
            is_existing = np.ones(len(self._keys) + split, bool)
            is_existing[positions] = False
            merged_keys, merged_values = np.empty((2, len(is_existing)), np.int64)
            merged_keys[positions], merged_keys[is_existing] = keys[:split], self._keys
            merged_values[positions], merged_values[is_existing] = (
                values[:split],
                self._values,
            )
            self._keys, self._values = merged_keys, merged_values
        self._arrivals.append((keys[split:], values[split:]))
        self._arrived += len(keys) - split
        if self._arrived >= self._buffer_size:
            self._store_run()

    def peek(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` of the smallest pairs in order. The result is empty only if the queue is."""
        if not len(self._keys):
            self._refill()
        return self._keys[:count], self._values[:count]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` pairs returned by the last :meth:`peek`."""
        self._keys, self._values = self._keys[count:], self._values[count:]

    def _store_run(self) -> None:
        if self._arrived:
            keys, values = self._store[:, self._stored : self._stored + self._arrived]
            keys[:], values[:] = _merge_by_key(self._arrivals)
            self._runs.append((keys, values))
        self._stored, self._arrivals, self._arrived = (
            self._stored + self._arrived,
            [],
            0,
        )

    def _refill(self) -> None:
        self._store_run()
        if not self._runs:
            return
        size = tie_budget = self._front_size
        # Sample each run at exponentially growing offsets, weighting each sample by the key count up to the next.
        weights = 2 ** np.arange(size.bit_length() + 1)
        offsets = weights - 1
        samples = [keys[offsets[: len(keys).bit_length()]] for keys, _ in self._runs]
        sample_keys, sample_weights = _merge_by_key(
            [(sample, weights[: len(sample)]) for sample in samples]
        )
        self._limit = limit = sample_keys[
            min(sample_weights.cumsum().searchsorted(size), len(sample_keys) - 1)
        ]
        # Fewer than ``size`` keys are below the limit. Also take up to ``size`` keys equal to it, oldest runs first.
        heads, tails = [], []
        for keys, values in self._runs:
            if keys[0] <= limit:
                ties_start, ties_end = keys.searchsorted((limit, limit + 1)).tolist()
                split = min(ties_end, ties_start + tie_budget)
                tie_budget -= split - ties_start
                heads.append((keys[:split], values[:split]))
                keys, values = keys[split:], values[split:]
            if len(keys):
                tails.append((keys, values))
        self._runs, (self._keys, self._values) = tails, _merge_by_key(heads)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of up to a few chunks of keys, several times faster via a vectorised plain sort."""
    packed = (keys << _INDEX_BITS) + np.arange(len(keys))
    packed.sort()
    return packed & (2**_INDEX_BITS - 1)


def _merge_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*parts))
    order = stable_argsort(keys)
    return keys[order], values[order]


def _open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in the first spill directory that Spark gives its Python workers."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )
