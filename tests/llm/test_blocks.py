"""Tests for single-hop and multi-hop aggregation of corpus-wide counts, checked against local counts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tillbook.llm import blocks
from tillbook.llm.arrays import split_words


@pytest.mark.parametrize("fanout, hops", [(4096, 1), (6, 2), (3, 3)])
def test_totals_are_exact_and_fanout_is_bounded(spark, monkeypatch, fanout, hops):
    def count_words(block, _responses):
        return np.unique(
            split_words(block["text"].combine_chunks()).hashes(), return_counts=True
        )

    def list_words(block, responses):
        hashes = split_words(block["text"].combine_chunks()).hashes()
        word_indices = np.unique(hashes, return_inverse=True)[1]
        [(totals, shared)] = blocks.decode_responses(responses)
        return {
            "block": np.full(len(hashes), block["block"][0].as_py()),
            "word": " ".join(block["text"].to_pylist()).split(),
            "total": totals[word_indices],
            "shared": shared[word_indices],
        }

    monkeypatch.setattr(blocks, "MAX_FANOUT", fanout)
    texts = [f"everywhere {generate_text(seed, 20, 2000)}" for seed in range(200)]
    text_blocks = blocks.TextBlocks(make_documents_df(spark, texts), block_bytes=400)
    requests = text_blocks.ask(count_words)
    schema = "block bigint, word string, total bigint, shared boolean"
    rows = text_blocks.apply(list_words, schema, blocks.answer(requests)).collect()

    totals = Counter(" ".join(texts).split())
    blocks_per_word = Counter(word for _, word in {row[:2] for row in rows})
    assert len(requests) == hops and Counter(row.word for row in rows) == totals
    assert all(
        (row.total, row.shared) == (totals[row.word], blocks_per_word[row.word] > 1)
        for row in rows
    )
    assert tuple(blocks.aggregate_totals(requests).first()) == (
        totals.total(),
        len(totals),
    )
    for hop_df in requests:
        fan_in, fan_out = map(Counter, zip(*hop_df.select("shard", "block").collect()))
        assert max(fan_out.values()) <= fanout and max(fan_in.values()) <= 3 * fanout
