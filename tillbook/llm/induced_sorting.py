"""Suffix array and LCP (longest common prefix) array construction for one shard, by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). An *LMS* (leftmost
S-type) position is one where the symbols stop decreasing and will next increase. Given the sorted LMS suffixes, an
ascending pass induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes. The LMS
suffixes are sorted by ranking the LMS substrings and recursing on the ranks.

Each pass pops (first symbol, position, LCP) tuples from a disk-backed priority queue. Unlike in the paper, a tuple
does not store the preceding symbols: they are read from the memory-mapped text. No step holds more than one chunk of
any large array in memory.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tillbook.llm.arrays import is_run_start
from tillbook.llm.spill import ScratchSpace, SpillingPriorityQueue, stable_argsort

# A queue entry packs the LCP into these low bits and the suffix position into the high bits.
_PREFIX_BITS = 8
MAX_LCP = 2**_PREFIX_BITS - 1
_NOT_INDUCED = np.iinfo(np.int64).max

# Chunks of (positions, LCPs), where each LCP is relative to the preceding suffix.
type Suffixes = Iterable[tuple[np.ndarray, np.ndarray | int]]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, scratch: ScratchSpace
) -> Suffixes:
    """Return all suffixes of ``text`` in ascending order. Symbols must be less than ``alphabet_size``.

    LCP values are capped at ``MAX_LCP``.
    """
    if not len(text):
        return ()
    lms_positions = scratch.collect(_iter_lms_positions(text, scratch))
    ranks, num_ranks = _rank_lms_substrings(text, alphabet_size, lms_positions, scratch)
    reduced = (
        sort_suffixes(ranks, num_ranks, scratch)
        if num_ranks < len(ranks)
        else _sort_by_unique_rank(ranks, scratch)
    )
    return _induced_sort(
        text,
        alphabet_size,
        _map_to_lms_suffixes(text, lms_positions, reduced),
        scratch,
        with_prefixes=True,
    )


def _iter_lms_positions(
    text: np.ndarray, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield the LMS positions in text order. The last is the end of the text, a sentinel smaller than any symbol."""
    run_starts = np.empty(0, np.int64)
    for chunk in scratch.chunks(len(text) - 1):
        run_starts = np.append(
            run_starts[-1:],
            np.flatnonzero(text[chunk] != text[1:][chunk]) + chunk.start + 1,
        )
        is_descent = text[run_starts] < text[run_starts - 1]
        yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
    yield np.array([len(text)])


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    scratch: ScratchSpace,
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks."""
    num_lms = len(lms_positions) - 1
    lms_ordinals = scratch.zeros(len(text), np.min_scalar_type(num_lms).type)
    for chunk in scratch.chunks(num_lms):
        lms_ordinals[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1

    # Inducing from unsorted LMS positions sorts all suffixes up to their next LMS position.
    unsorted_lms = ((lms_positions[chunk], 0) for chunk in scratch.chunks(num_lms))
    ranks = scratch.zeros(num_lms, lms_ordinals.dtype.type)
    num_ranks = 0
    starts = lengths = np.zeros(1, np.int64)
    for positions, _ in _induced_sort(
        text, alphabet_size, unsorted_lms, scratch, with_prefixes=False
    ):
        ordinals = lms_ordinals[positions]
        lms_idx = np.flatnonzero(ordinals)
        ordinals = ordinals[lms_idx]
        starts = np.append(starts[-1], positions[lms_idx])
        lengths = np.append(lengths[-1], lms_positions[ordinals] - starts[1:] + 1)
        compare_lengths = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
        is_new = (
            _common_prefix_lengths(text, starts[:-1], starts[1:], compare_lengths)
            < lengths[1:]
        )
        ranks[ordinals - 1] = num_ranks + np.cumsum(is_new) - 1
        num_ranks += int(is_new.sum())
    return ranks, num_ranks


def _sort_by_unique_rank(ranks: np.ndarray, scratch: ScratchSpace) -> Suffixes:
    order = scratch.zeros(len(ranks))
    for chunk in scratch.chunks(len(ranks)):
        order[ranks[chunk]] = np.arange(chunk.start, chunk.stop)
    return ((order[chunk], 0) for chunk in scratch.chunks(len(ranks)))


def _map_to_lms_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, reduced: Suffixes
) -> Suffixes:
    """Map reduced suffixes back to LMS suffixes. Each LCP covers the matching LMS substrings plus part of the next."""
    positions = lms_positions[-1:]
    for lms_idx, reduced_lcp in reduced:
        positions = np.append(positions[-1], lms_positions[lms_idx])
        base_lcp = lms_positions[lms_idx + reduced_lcp] - positions[1:]
        extra_lcp = _common_prefix_lengths(
            text,
            positions[:-1] + base_lcp,
            positions[1:] + base_lcp,
            MAX_LCP - base_lcp,
        )
        yield positions[1:], np.minimum(base_lcp + extra_lcp, MAX_LCP)


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    lms_suffixes: Suffixes,
    scratch: ScratchSpace,
    with_prefixes: bool,
) -> Suffixes:
    def run_pass(
        seeds: Suffixes, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lcp_inducer = (
            _PrefixInducer(text, alphabet_size, scratch) if with_prefixes else None
        )
        return _induction_pass(
            text,
            seeds,
            direction,
            SpillingPriorityQueue(len(text) + 1, scratch),
            lcp_inducer,
        )

    l_type_entries = scratch.collect(
        entries[keys & 1 == 0] for keys, entries in run_pass(lms_suffixes, 1)
    )
    descending = scratch.collect(
        entries
        for _, entries in run_pass(_reverse_entries(l_type_entries, scratch), -1)
    )
    return _reverse_entries(descending, scratch)


def _reverse_entries(entries: np.ndarray, scratch: ScratchSpace) -> Suffixes:
    """Unpack queue entries in reverse order, shifting the LCPs by one so each still refers to the preceding suffix."""
    lcp = np.zeros(1, np.int64)
    for chunk in scratch.chunks(len(entries)):
        reversed_entries = entries[::-1][chunk]
        lcp = np.append(lcp[-1], reversed_entries & MAX_LCP)
        yield reversed_entries >> _PREFIX_BITS, lcp[:-1]


def _induction_pass(
    text: np.ndarray,
    seeds: Suffixes,
    direction: int,
    queue: SpillingPriorityQueue,
    lcp_inducer: "_PrefixInducer | None",
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pop and yield suffixes in order, pushing the suffix one position earlier unless its key has already been passed.

    A key is twice the first symbol, negated in a descending pass. Seed suffixes add one to their key, because they
    follow the induced suffixes with the same first symbol.
    """

    def get_keys(positions: np.ndarray) -> np.ndarray:
        return np.multiply(text.take(positions), 2 * direction, dtype=np.int64)

    if direction > 0:
        queue.push(np.array([-1]), np.array([len(text) << _PREFIX_BITS]))
    for positions, lcp in seeds:
        keys = get_keys(positions) + 1
        order = stable_argsort(keys)
        queue.push(keys[order], (positions << _PREFIX_BITS | lcp)[order])

    keys, entries = queue.peek(1)
    while len(keys):
        prev_positions = (entries >> _PREFIX_BITS) - 1
        induced_keys = get_keys(prev_positions)
        can_induce = (induced_keys >= keys) & (prev_positions >= 0)
        # Pop a batch, stopping at the first suffix that must come after one induced by this batch.
        count = int(
            (
                np.minimum.accumulate(np.where(can_induce, induced_keys, _NOT_INDUCED))
                < keys
            ).argmax()
        ) or len(keys)
        keys = keys[:count]
        entries = entries[:count]
        sources = can_induce[:count].nonzero()[0]
        sources = sources[stable_argsort(induced_keys[sources])]
        new_keys = induced_keys[sources]
        new_entries = prev_positions[sources] << _PREFIX_BITS
        if lcp_inducer:
            new_entries |= lcp_inducer.advance(
                keys, entries, sources, np.abs(new_keys) >> 1
            )
        queue.drop(count)
        queue.push(new_keys, new_entries)
        yield keys, entries
        keys, entries = queue.peek(count + count // 2 + 512)


class _PrefixInducer:
    """Computes the LCP values of induced suffixes during one pass.

    The LCP of two adjacent suffixes with the same first symbol is one more than the LCP of the suffixes that induced
    them, which is the range minimum over the LCPs popped between those two.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self._text = text
        self._time = 1
        self._symbol_times = scratch.zeros(alphabet_size)
        self._prefix_times = np.zeros(MAX_LCP + 1, np.int64)
        self._last_key, self._last_entry = _NOT_INDUCED, 0

    def advance(
        self,
        keys: np.ndarray,
        entries: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Record a popped batch and return the LCPs of the suffixes induced from ``entries[sources]`` by ``symbols``."""
        self._mend_seams(keys, entries)
        padded_lcp = np.zeros(len(entries) + 1, np.uint8)
        padded_lcp[:-1] = lcp = entries & MAX_LCP
        source_lcp = np.empty(len(sources), np.int64)
        if len(sources):
            source_lcp[1:] = np.minimum.reduceat(padded_lcp, sources + 1)[:-1]
            # Compare each symbol's first suffix in this batch with its last suffix from an earlier batch, if any.
            bucket_starts = is_run_start(symbols).nonzero()[0]
            last_seen = self._symbol_times[symbols[bucket_starts]]
            prior_min_lcp = np.maximum.accumulate(self._prefix_times).searchsorted(
                last_seen, "right"
            )
            min_lcp = np.minimum(
                prior_min_lcp, np.minimum.accumulate(padded_lcp)[sources[bucket_starts]]
            )
            source_lcp[bucket_starts] = np.where(last_seen > 0, min_lcp, -1)
            self._symbol_times[symbols] = self._time + sources
        self._prefix_times[lcp] = np.arange(self._time, self._time + len(entries))
        self._time += len(entries)
        return np.minimum(source_lcp + 1, MAX_LCP)

    def _mend_seams(self, keys: np.ndarray, entries: np.ndarray) -> None:
        """Recompute the LCP from the text at each boundary between induced and seed suffixes in the same bucket."""
        boundaries = (
            np.concatenate(([self._last_key], keys[:-1])) ^ keys == 1
        ).nonzero()[0]
        if len(boundaries):
            left = (
                np.where(boundaries > 0, entries[boundaries - 1], self._last_entry)
                >> _PREFIX_BITS
            )
            right = entries[boundaries] >> _PREFIX_BITS
            entries[boundaries] = right << _PREFIX_BITS | _common_prefix_lengths(
                self._text, left, right, MAX_LCP
            )
        self._last_key, self._last_entry = keys[-1], entries[-1]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of positions, capped at ``limit``."""
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    lcp = np.zeros(len(left), np.int64)
    active = (limit > 0).nonzero()[0]
    depth = 0
    while len(active):
        active = active.compress(
            text[depth:].take(left[active]) == text[depth:].take(right[active])
        )
        depth += 1
        lcp[active] = depth
        active = active.compress(limit[active] > depth)
    return lcp
