"""Tests for scores from the distributed automaton, checked against a local smoothed n-gram model."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)
from tillbook.llm.language_model import SmoothingConfig, score_documents

END_TOKEN = " "


def tokens_of(text):
    return [END_TOKEN, *split_on_whitespace(ascii_lower(text)), END_TOKEN]


class ReferenceLanguageModel:
    def __init__(self, texts, smoothing):
        self.smoothing, self.counts = smoothing, Counter()
        for tokens in map(tokens_of, texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(0, end - smoothing.order), end)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        prior_weight = (
            self.smoothing.strength * max(context_count, 1) ** self.smoothing.growth
        )
        return (self.counts[ngram] + prior_weight * self.probability(ngram[1:])) / (
            context_count + prior_weight
        )

    def score(self, text, order):
        tokens = tokens_of(text)
        ngrams = (
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.probability(ngram)) for ngram in ngrams)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000, 40),
        *(generate_text(seed % 45, seed, 8 + seed % 45) for seed in range(70)),
    ]
    model = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4],
        SmoothingConfig(order),
    )
    scored = score_documents(
        make_documents_df(spark, texts),
        F.col("doc_id") % 4 == 0,
        SmoothingConfig(order),
        block_bytes=2500,
    )
    for row, text in zip(collect_sorted_by_id(scored), texts, strict=True):
        tokens = tokens_of(text)[1:]
        in_vocab_count = sum((token,) in model.counts for token in tokens)
        assert row[1:5] == (
            row.doc_id % 4 == 0,
            len(tokens),
            in_vocab_count,
            model.total,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (model.score(text, 1), model.score(text, order)), rel=1e-10
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [generate_text(seed, 40, 5) for seed in range(9)], SmoothingConfig()
    )
    for context in [
        (),
        (END_TOKEN,),
        (END_TOKEN, "wa"),
        ("wa", "wb"),
        ("unseen", "wb"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_fluent_held_out_text_scores_higher_than_scrambled(spark):
    texts = ["the cat sat on the mat", "mat the on sat cat the"]
    texts += ["the cat sat on the rug", "a dog sat on the mat"] * 20
    fluent, scrambled, *_ = collect_sorted_by_id(
        score_documents(make_documents_df(spark, texts), F.col("doc_id") < 2)
    )
    assert fluent.score > fluent.base_score == pytest.approx(scrambled.base_score)
    assert scrambled.score < fluent.base_score


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_documents(make_documents_df(spark, ["a b", None]), F.lit(True))
    assert [row[2:] for row in collect_sorted_by_id(scored)] == [
        (3, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]


def test_counts_every_duplicate_row_across_blocks(spark):
    texts = [generate_text(1, 30, 9), *[generate_text(2, 20, 9)] * 60]
    model = ReferenceLanguageModel(texts, SmoothingConfig())
    scored = score_documents(
        make_documents_df(spark, texts, [1, *[None] * 60]),
        F.lit(False),
        block_bytes=500,
    )
    assert [row.score for row in collect_sorted_by_id(scored)] == pytest.approx(
        [model.score(text, 3) for text in texts], rel=1e-10
    )


def test_multi_hop_aggregation_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.blocks.MAX_FANOUT", 3)
    texts = [generate_text(seed % 30, 40, 25) for seed in range(40)]
    model = ReferenceLanguageModel(texts, SmoothingConfig())
    scored = score_documents(
        make_documents_df(spark, texts), F.lit(False), block_bytes=400
    )
    assert [row.score for row in collect_sorted_by_id(scored)] == pytest.approx(
        [model.score(text, 3) for text in texts], rel=1e-10
    )
