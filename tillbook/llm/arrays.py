"""NumPy and Arrow helpers for working on many texts at once inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Work arrays are some tens of times larger than their text, so Arrow batches are handled in slices of this size.
SLICE_BYTES = 2 * 2**20


class WordBatch(NamedTuple):
    """The words of several texts in one array; those of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that, unlike its id, is the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.ids]


def split_words(texts: pa.Array) -> WordBatch:
    """Split at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    part_bounds = lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    encoded = words.filter(is_word).dictionary_encode()
    bounds = part_bounds - np.flatnonzero(~is_word).searchsorted(part_bounds)
    return WordBatch(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, and where each begins and the last one ends. No byte is copied."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`joined_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of about ``SLICE_BYTES`` each."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def iter_slices_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Runs of items whose sizes add up to less than ``target`` plus the size of the last one."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that covers it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, concatenated."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The 64-bit hash of a sequence, from the hashes of its beginning and of its last item."""
    # The increment, shifts and multipliers of the SplitMix64 generator.
    mixed = earlier * np.uint64(0x9E3779B97F4A7C15) + later
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
