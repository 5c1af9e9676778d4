"""Tests for token counting and sequence packing against the tokenizers library run on unchunked text."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tillbook.llm.packing import (
    TokenEncoder,
    MixtureConfig,
    assemble_sequences,
    pack_documents,
)
from tillbook.llm.token_counts import TokenCounter, count_merges, count_tokens
from tillbook.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, ChunkCache, read_tokenizer

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sa1.éß東",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(read_tokenizer(), np.dtype("<u4"))


@pytest.fixture(scope="module")
def sourced(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 6000),
        *(generate_text(seed, rng.randrange(150)) for seed in range(1, 200)),
    ]
    rows = [
        (doc_id, text, rng.choice(["web", "web", "books", None]))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(2)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_counts_and_ids_match_reference_tokenizer(
    counter, encoder, encode, texts
):
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]
    packed_ids = encoder.encode(pa.array(texts), 0)["ids"].to_pylist()
    assert list(map(ids_of, packed_ids)) == [[*encode(text), 0] for text in texts]


def test_counts_tokens_in_edge_case_and_long_texts(spark, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "ab" * 50_000, " " * 5000]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(count_tokens(make_documents_df(spark, texts)))
    ] == [len(encode(t)) for t in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


def test_cache_returns_correct_values_when_capacity_is_exceeded():
    cache = ChunkCache(lambda chunks: list(map(len, chunks)), capacity=4)
    for count in (3, 60, 9):
        assert cache.lookup([b"x" * size for size in range(count)]) == list(
            range(count)
        )


def test_packing_round_trips_documents_and_fills_sequences(sourced, encode):
    packed_df = pack_documents(
        sourced, MixtureConfig(sequence_tokens=100, packet_tokens=8, cycles_per_task=37)
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 100, padding_id=7).collect()
    }
    reconstructed = {}
    expected = {row.doc_id: [*encode(row.text), 0] for row in sourced.collect()}
    for segment in packed_df.orderBy("start").collect():
        token_ids = reconstructed.setdefault(segment.doc_id, [])
        assert (segment.start, segment.doc_tokens) == (
            len(token_ids),
            len(expected[segment.doc_id]),
        )
        assert (
            ids_of(segment.ids)
            == ids_of(sequences[segment.sequence_id].ids)[segment.offset :][
                : segment.length
            ]
        )
        token_ids += ids_of(segment.ids)
    assert reconstructed == expected

    num_full_sequences, remainder = divmod(sum(map(len, expected.values())), 100)
    assert [
        sum(sequences[sequence_id].lengths) for sequence_id in range(len(sequences))
    ] == [100] * num_full_sequences + [remainder]
    assert set(ids_of(sequences[num_full_sequences].ids)[remainder:]) == {7}


def test_sequences_match_mixture_weights_regardless_of_task_size(sourced):
    weights = {"web": 0.2, "books": 0.5}
    parallel, sequential = (
        pack_documents(
            sourced, MixtureConfig(weights, 128, 3, cycles_per_task=cycles)
        ).collect()
        for cycles in (5, 10**4)
    )

    def map_token_positions(segments):
        return {
            (segment.sequence_id, segment.offset + index): (
                segment.doc_id,
                segment.start + index,
            )
            for segment in segments
            for index in range(segment.length)
        }

    assert map_token_positions(parallel) == map_token_positions(sequential)
    token_counts = Counter()
    for segment in parallel:
        token_counts[segment.source, segment.sequence_id] += segment.length
    for source, weight in (weights | {None: 0.3}).items():
        tokens_per_sequence = [
            token_counts[source, sequence_id] for sequence_id in range(100)
        ]
        assert all(abs(count - 128 * weight) <= 6 for count in tokens_per_sequence)
        assert abs(sum(tokens_per_sequence) - 12_800 * weight) <= 6


def test_rejects_invalid_mixture_weights(sourced):
    with pytest.raises(ValueError, match="at most 1"):
        MixtureConfig({"web": 0.7, "books": 0.7})
    with pytest.raises(ValueError, match="no room"):
        pack_documents(sourced, MixtureConfig({"web": 0.5, "books": 0.5}))
