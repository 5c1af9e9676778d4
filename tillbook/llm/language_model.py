"""Score documents with an n-gram language model of the corpus, represented as a weighted automaton with failure arcs.

The automaton follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003). Every history seen in training is a state. Each observed n-gram is an arc weighted by its smoothed probability,
and a failure arc with the backoff weight leads to the history without its first word.

N-grams are not pruned, so the model grows with the corpus and stays distributed. Each block of documents receives the
global counts of the n-grams it contains, builds the part of the automaton reachable from its texts, and traverses it.
Counts are aggregated one order at a time: an n-gram can occur in another block only if both its prefix and suffix
(n-1)-grams do, so all other n-grams use the block's local count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    split_words,
)
from tillbook.llm.blocks import (
    BLOCK_BYTES,
    CountResponse,
    TextBlocks,
    answer,
    aggregate_totals,
    decode_responses,
)
from tillbook.llm.documents import Columns, document_id, sanitized_text

# The end token is represented by a space, which can never be a word.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
_ROOT_STATE = 0
_LANE_TOKENS = 128
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for an interpolated ``order``-gram model: P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a).

    This is Witten-Bell smoothing with the number of distinct continuations of a history estimated by Heaps' law,
    a = ``strength`` * c(h) ** ``growth``. Unigram probabilities are (c + 1) / (N + V + 1), for N training tokens and
    vocabulary size V, which reserves one count for out-of-vocabulary words. Each state's probabilities sum to one.
    """

    order: int = 3
    strength: float = 5.0
    growth: float = 0.75

    def __post_init__(self):
        if self.order < 1 or self.strength <= 0:
            raise ValueError("The order and the strength must be positive")

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    held_out: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, and score every row.

    Text is split on ASCII whitespace, with A to Z lower-cased and an end token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N), ``base_score`` (the unigram
    log10 probability) and ``score`` (the log10 probability under the full model).

    Null or empty text has only the end token. Every row is counted and scored, including duplicates and rows with a
    null id; other columns are dropped. With no training rows, every token is out of vocabulary and all scores are 0.
    N-grams are identified by 64-bit hashes.
    """
    input_df = docs.select(
        document_id(),
        sanitized_text(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = TextBlocks(input_df, block_bytes)
    unigram_requests = blocks.ask(_build_count_request)
    responses = answer(unigram_requests)
    for _ in range(1, smoothing.order):
        responses = answer(blocks.ask(_build_count_request, responses), responses)
    corpus_stats = (
        aggregate_totals(unigram_requests)
        .select(F.struct("total", "distinct"))
        .scalar()
    )
    return blocks.apply(
        _make_scorer(smoothing),
        _SCORES_SCHEMA,
        responses.withColumn("corpus", corpus_stats),
    )


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one order.

    ``history`` and ``suffix`` index into the next lower order: the n-gram without its last or first word, respectively.
    """

    fingerprints: np.ndarray
    counts: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    maybe_elsewhere: np.ndarray


class BackoffAutomaton:
    """Weighted automaton over the n-grams of one block. State 0 is the empty history, and arc labels are word ids."""

    def __init__(
        self,
        orders: list[Ngrams],
        unigram_probs: np.ndarray,
        smoothing: SmoothingConfig,
    ):
        self._labels = len(unigram_probs)
        self._memory = len(orders) - 1
        state_offsets = lengths_to_offsets(
            [1, *(len(ngrams.counts) for ngrams in orders)]
        )
        word_ids = np.arange(self._labels)
        probs = unigram_probs
        end_token_id = orders[0].fingerprints.searchsorted(_END_TOKEN_HASH)
        # The root has an arc for every word. Arcs for out-of-vocabulary words loop back to the root.
        targets = np.where(
            (orders[0].counts > 0) & (len(orders) > 1),
            state_offsets[1] + word_ids,
            _ROOT_STATE,
        )
        arcs = [(word_ids, targets, probs)]
        failure_arcs = [([_ROOT_STATE], [1.0])]
        for order, (lower_order, ngrams) in enumerate(zip(orders, orders[1:]), start=2):
            backoff_mass = smoothing.reserve(lower_order.counts)
            total_mass = lower_order.counts + backoff_mass
            failure_arcs.append(
                (
                    state_offsets[order - 2] + lower_order.suffix,
                    backoff_mass / total_mass,
                )
            )

            history = ngrams.history
            suffix = ngrams.suffix
            seen = np.flatnonzero(ngrams.counts)
            probs = (
                ngrams.counts + backoff_mass[history] * probs[suffix]
            ) / total_mass[history]
            word_ids = word_ids[suffix]
            targets = targets[suffix]
            if order < len(orders):
                # An end token always leads to its unigram state, which is the start state for the next text.
                targets = np.where(
                    word_ids == end_token_id,
                    targets,
                    state_offsets[order] + np.arange(len(word_ids)),
                )
            sources = state_offsets[order - 1] + history[seen]
            arcs.append(
                (sources * self._labels + word_ids[seen], targets[seen], probs[seen])
            )

        keys, self._targets, weights = map(np.concatenate, zip(*arcs))
        self._failures, backoffs = map(np.concatenate, zip(*failure_arcs))
        self._arcs = pd.Index(keys)
        self._weights = np.log10(weights)
        self._backoffs = np.log10(backoffs)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        To vectorize with NumPy, the tokens are split into lanes that advance in lockstep. A state depends on at most
        order - 1 words, so each lane recovers its exact start state by first reading that many preceding tokens.
        """
        padded = np.pad(tokens, (self._memory, -len(tokens) % _LANE_TOKENS))
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        log_probs = [
            self._advance(states, padded[lane_starts + step])
            for step in range(self._memory + _LANE_TOKENS)
        ]
        return np.column_stack(log_probs[self._memory :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._labels + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights


class _TokenStream:
    """A block's texts as a single token stream with a leading end token, plus its n-grams up to ``max_order``.

    Counts are global for the orders covered by ``answers``, and local to the block for the next order.
    """

    def __init__(self, block: pa.Table, answers: list[CountResponse], max_order: int):
        words = split_words(pc.ascii_lower(block["text"].combine_chunks()))
        self.lengths = np.diff(words.bounds) + 1
        self.orders: list[Ngrams] = []
        hashes = fingerprints = np.insert(words.hashes(), words.bounds, _END_TOKEN_HASH)
        max_order_at = np.append(1, concat_ranges(2, self.lengths))
        is_training = np.append(
            False, np.repeat(~block["held_out"].to_numpy(), self.lengths)
        )
        ngram_id_at = np.zeros(len(hashes), np.int32)
        is_shared = np.ones(1, bool)
        for order in range(1, max_order + 1):
            if order > 1:
                fingerprints = combine_hashes(np.roll(fingerprints, 1), hashes)
            ends = np.flatnonzero(max_order_at >= order)
            unique_hashes, ngram_ids = np.unique(
                fingerprints[ends], return_inverse=True
            )
            history, suffix = np.empty((2, len(unique_hashes)), np.int32)
            history[ngram_ids], suffix[ngram_ids] = (
                ngram_id_at[ends - 1],
                ngram_id_at[ends],
            )
            counts = np.bincount(
                ngram_ids[is_training[ends]], minlength=len(unique_hashes)
            )
            requested_ids = np.flatnonzero(is_shared[history] & is_shared[suffix])
            self.orders.append(
                Ngrams(unique_hashes, counts, history, suffix, requested_ids)
            )
            ngram_id_at[ends], is_shared = ngram_ids, np.zeros(len(unique_hashes), bool)
            if order <= len(answers):
                counts[requested_ids], is_shared[requested_ids] = answers[order - 1]
            if order == 1:
                self.words = ngram_ids


def _build_count_request(
    block: pa.Table, answers: list[CountResponse]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _TokenStream(block, answers, len(answers) + 1).orders[-1]
    return (
        ngrams.fingerprints[ngrams.maybe_elsewhere],
        ngrams.counts[ngrams.maybe_elsewhere],
    )


def _make_scorer(smoothing: SmoothingConfig) -> Callable[[pa.Table, pa.Table], Columns]:
    def score_block(block: pa.Table, responses: pa.Table) -> Columns:
        tokens = _TokenStream(block, decode_responses(responses), smoothing.order)
        corpus_stats = responses["corpus"][0].as_py()
        unigram_counts = tokens.orders[0].counts
        unigram_probs = (unigram_counts + 1) / (
            corpus_stats["total"] + corpus_stats["distinct"] + 1
        )
        automaton = BackoffAutomaton(tokens.orders, unigram_probs, smoothing)
        doc_starts = 1 + lengths_to_offsets(tokens.lengths)[:-1]
        return {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[tokens.words], doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block), corpus_stats["total"]),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[tokens.words], doc_starts
            ),
            "score": np.add.reduceat(automaton.traverse(tokens.words), doc_starts),
        }

    return score_block
