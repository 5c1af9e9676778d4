"""Tests for the priority queue, suffix array and substring deduplication against reference implementations."""

import heapq
import random
import tracemalloc
from itertools import count, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tillbook.llm.induced_sorting import MAX_LCP, sort_suffixes
from tillbook.llm.spill import ScratchSpace, SpillingPriorityQueue
from tillbook.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_bytes

DISK_SCRATCH = ScratchSpace(array_bytes=0, chunk=16)


def reference_suffix_dedup(texts, min_length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = [True] * min_length
            seen.add(data[start : start + min_length])
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield len(data), [(run[0], run[-1] + 1) for run in removed_runs], retained_bytes


@pytest.mark.parametrize("scratch", [ScratchSpace(), DISK_SCRATCH])
def test_queue_pop_order_matches_stable_heap(scratch):
    rng = random.Random(1)
    sequence_numbers = count()
    heap = []
    queue = SpillingPriorityQueue(10_000, scratch)
    for step in range(600):
        pairs = sorted(
            (rng.randrange(-20, 20), next(sequence_numbers))
            for _ in range(rng.randrange(30) if step < 200 else 0)
        )
        queue.push(*np.array(pairs, np.int64).reshape(-1, 2).T)
        for pair in pairs:
            heapq.heappush(heap, pair)
        popped = list(zip(*queue.peek(rng.randrange(1, 20))))
        assert bool(popped) == bool(heap) and popped == [
            heapq.heappop(heap) for _ in popped
        ]
        queue.drop(len(popped))
    assert not heap


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=90).map(bytes),
    st.integers(1, 5),
    st.booleans(),
)
@example(b"mississippi", 40, True)
@example(b"b" + b"a" * 300, 3, False)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, on_disk):
    text = pattern * repeats
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        min(len(commonprefix([text[a:], text[b:]])), MAX_LCP)
        for a, b in pairwise([len(text), *suffix_array])
    ]
    chunks = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, DISK_SCRATCH if on_disk else ScratchSpace()
    )
    assert [pair for chunk in chunks for pair in zip(*chunk)] == list(
        zip(suffix_array, lcp_array)
    )


def test_sort_peak_memory_is_a_fraction_of_suffix_array_size():
    text = np.frombuffer(generate_text(1, 200_000).encode(), np.uint8)
    tracemalloc.start()
    num_suffixes = sum(
        len(positions)
        for positions, _ in sort_suffixes(text, 256, ScratchSpace(2**15, 2**12))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_suffixes == len(text) and peak_bytes < 8 * len(text) / 4


@pytest.mark.parametrize(
    "search",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(9),
        SuffixDedupConfig(
            block_bytes=3000, hot_anchor_count=20, scratch=ScratchSpace(0, 512)
        ),
    ],
)
def test_dedup_matches_sequential_reference(spark, search):
    base = generate_text(1, 400)
    phrase = generate_text(2, 40)
    accented_text = "é" * 30 + generate_text(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 6, 1),
        base,
        replace_random_words(base, 30, 2),
        "a" * 500,
        "ab" * 200,
        generate_text(4, 9) * 7,
    ]
    texts += [
        f"<{phrase[:99]}>",
        f"({phrase[:99]})",
        f"[{phrase[:100]}]",
        f"{{{phrase[:100]}}}",
    ]
    texts += [
        "ũ" + accented_text,
        accented_text,
        generate_text(5, 30)[:60],
        generate_text(5, 30)[60:120],
        generate_text(5, 30),
    ]
    texts += [
        f"{generate_text(seed, 8, 3)} {phrase[120:200]} {generate_text(-seed * 99, 8, 3)}"
        for seed in range(10, 50)
    ]
    result = collect_sorted_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), search)
    )
    actual = [(row.n_bytes, list(map(tuple, row.removed)), row.kept) for row in result]
    assert actual == list(reference_suffix_dedup(texts, search.length))


def test_dedup_keeps_one_duplicate_and_orders_null_ids_last(spark):
    text = generate_text(1, 50)
    result = remove_repeated_bytes(
        make_documents_df(spark, [text] * 3, [None, 7, 7])
    ).collect()
    assert len(result) == 3 and [
        (row.doc_id, row.kept) for row in result if row.kept
    ] == [(7, text.encode())]


def test_dedup_keeps_one_duplicate_across_blocks(spark):
    text = generate_text(1, 50)
    result = remove_repeated_bytes(
        make_documents_df(spark, [text] * 90, [7] * 90),
        SuffixDedupConfig(block_bytes=2000),
    ).collect()
    assert sorted(row.kept for row in result) == [b""] * 89 + [text.encode()]
