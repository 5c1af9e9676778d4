"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)
from tillbook.llm.linking import BLOCK_ROWS, find_roots
from tillbook.llm.minhash import HammingIndex
from tillbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_components,
)


def reference_connected_components(num_nodes, has_edge):
    labels = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_shingles(text, size):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 12])
def test_groups_match_all_pairs_comparison(spark, block_rows):
    base = generate_text(1, 120)
    chain = [generate_text(2, 100)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 4, step))
    exactly_80_percent = ["a b c d e f", "A b c d e", "p q r s t", "p q r s"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *chain, *exactly_80_percent]
    texts += [replace_random_words(base, seed % 14, seed) for seed in range(90)]
    texts += [
        generate_text(3, 20_000),
        replace_random_words(generate_text(3, 20_000), 50, 1),
        *(generate_text(seed, 50) for seed in range(10, 30)),
    ]
    shingles = [get_shingles(text, 2) for text in texts]
    expected = reference_connected_components(
        len(shingles),
        lambda a, b: 0
        < 4 * len(shingles[a] | shingles[b])
        <= 5 * len(shingles[a] & shingles[b]),
    )

    result = collect_sorted_by_id(
        group_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(2, block_rows=block_rows)
        )
    )
    assert [tuple(row) for row in result] == [
        (n, len(shingles[n]), root, n == root) for n, root in enumerate(expected)
    ]


def test_finds_all_pairs_within_max_hamming_distance(spark):
    index, rng, signatures = (
        HammingIndex(bits=4, chunks=5, chunk_symbols=5, chunk_errors=2),
        random.Random(1),
        [],
    )
    for _ in range(40):
        original = np.array([rng.randrange(16) for _ in range(index.symbols)], np.uint8)
        # Worst case: mismatches are spread evenly across chunks, and the distance is at or just above the maximum.
        positions = [
            chunk * 5 + offset
            for chunk in range(5)
            for offset in rng.sample(range(5), 3)
        ]
        mutated = original.copy()
        mutated[rng.sample(positions, index.max_distance + rng.randrange(2))] ^= 1
        signatures += [original, mutated]
    expected = reference_connected_components(
        80, lambda a, b: (signatures[a] != signatures[b]).sum() <= index.max_distance
    )

    signatures_df = spark.createDataFrame(
        list(enumerate(map(bytes, signatures))), "node bigint, signature binary"
    )
    components = dict(find_hamming_components(signatures_df, index).collect())
    assert [components.get(node, node) for node in range(80)] == expected and 40 < len(
        set(expected)
    ) < 80


def test_signature_distance_reflects_jaccard_similarity():
    index = HammingIndex()
    rng = np.random.default_rng(1)
    distances = []
    for _ in range(2000):
        shingles = rng.integers(2**64, size=100, dtype=np.uint64)
        left, right = (
            np.frombuffer(index.signature(subset), np.uint8)
            for subset in (shingles[:90], shingles[10:])
        )
        distances.append((left != right).sum())
    assert np.mean(distances) == pytest.approx(38.25, abs=0.5) and np.std(
        distances
    ) == pytest.approx(5.5, abs=0.4)


def test_finds_connected_components_per_tile():
    rng = np.random.default_rng(2)
    tiles, adjacency = np.sort(rng.integers(6, size=200)), rng.random((200, 200)) < 0.02
    adjacency |= adjacency.T
    roots = find_roots(
        tiles, np.zeros(200, bool), lambda left, right: adjacency[left, right]
    )
    assert roots.tolist() == reference_connected_components(
        200, lambda a, b: tiles[a] == tiles[b] and adjacency[a, b]
    )


def test_keeps_smallest_id_per_group(spark, join_strategy):
    base = generate_text(1, 400)
    texts = [
        base,
        replace_random_words(base, 1, 1),
        base,
        base,
        None,
        "",
        generate_text(2, 9),
    ]
    ids = [8, 4, None, 8, 1, 2, None]
    result = collect_sorted_by_id(
        drop_near_duplicates(make_documents_df(spark, texts, ids))
    )
    assert [tuple(row) for row in result] == [
        (1, None),
        (2, ""),
        (4, texts[1]),
        (None, texts[6]),
    ]


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(percent=60)
