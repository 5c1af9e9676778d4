"""Quality filtering on text statistics, using two heuristic rules and boosted trees trained on labelled documents."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    WordBatch,
    to_byte_buffer,
    offsets_to_parent_indices,
    split_words,
)
from tillbook.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from tillbook.llm.documents import Columns, annotate_documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 20_000

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint). With -1 a higher value
# never raises the score, with 1 it never lowers it, and 0 is unconstrained.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "stop_share": ("n_stops", "n_words", 0),
    "digit_share": ("n_digits", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "symbol_share": ("n_symbols", "n_words", -1),
    "exclamation_share": ("n_exclamations", "n_words", -1),
    "repeated_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "distinct_word_share": ("n_distinct_words", "n_words", 1),
}
STATISTICS = sorted({name for *ratio, _ in FEATURES.values() for name in ratio})
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a classifier for ``quality`` (0 or 1) on up to ``max_rows`` labelled documents, sampled by ``doc_id`` hash.

    Only their statistics are collected to the driver. Label rows with nulls are ignored, and the lowest label is
    used when an id has several. With no labelled documents, the model accepts everything.
    """
    deduped_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = annotate_documents(labelled, statistics, _STATISTICS_SCHEMA)
    # Duplicate ids can fan out the join, so reapply the limit. Sorting keeps training deterministic.
    columns = ["doc_id", "quality", *STATISTICS]
    sample = examples.select(*columns).orderBy(*columns).limit(max_rows).toArrow()
    features = _build_feature_matrix(
        {name: sample[name].to_numpy() for name in STATISTICS}
    )
    constraints = [constraint for *_, constraint in FEATURES.values()]
    return fit_boosted_trees(
        features, (sample["quality"].to_numpy() > 0).astype(float), constraints, config
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, min_probability: float = 0.5
) -> DataFrame:
    """Add the :func:`statistics` columns, the model's ``quality_probability``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than 20 words or over 30 percent of its words are in repeated
    n-grams. It is kept if it passes both rules and scores at least ``min_probability``. Null and empty texts have no
    words, so they fail. Rows are scored independently, regardless of id, with no shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        counts = statistics(texts)
        return counts | {
            "quality_probability": model.probability(_build_feature_matrix(counts))
        }

    scored = annotate_documents(
        docs, score_batch, f"{_STATISTICS_SCHEMA}, quality_probability double"
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    is_accepted = ~base_failed & (F.col("quality_probability") >= min_probability)
    return scored.withColumns({"base_failed": base_failed, "kept": is_accepted})


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``kept``, unchanged."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("record")), model, min_probability
    )
    return scored.where("kept").select("record.*")


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts over each full text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any 8-gram that occurs more
    than once, including its first occurrence.
    """
    data, offsets = to_byte_buffer(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(offsets))

    def in_byte_range(low: str, high: str) -> np.ndarray:
        return (data >= ord(low)) & (data <= ord(high))

    words = split_words(texts)
    word_parents = offsets_to_parent_indices(words.bounds)
    word_ids, distinct_word_counts = _assign_per_text_ids(
        words.ids, word_parents, len(texts)
    )

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    line_parents = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(line_parents, minlength=len(texts))
    return {
        "n_words": np.diff(words.bounds),
        "n_distinct_words": distinct_word_counts,
        "n_repeat_words": _count_repeated_words(
            words._replace(ids=word_ids), word_parents
        ),
        "word_chars": np.diff(offsets)
        - count_bytes(
            (data == ord(" "))
            | in_byte_range("\t", "\r")
            | in_byte_range("\x80", "\xbf")
        ),
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _assign_per_text_ids(line_ids, line_parents, len(texts))[1],
        "n_symbols": count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_capitals": count_bytes(in_byte_range("A", "Z")),
        "n_digits": count_bytes(in_byte_range("0", "9")),
        "n_stops": count_bytes(data == ord(".")),
        "n_exclamations": count_bytes(data == ord("!")),
    }


def _assign_per_text_ids(
    ids: np.ndarray, parent_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Remap ids so that no two texts share one, returning the new ids and the distinct count per text."""
    new_ids, unique_keys = pd.factorize(ids.astype(np.int64) * texts + parent_indices)
    return new_ids, np.bincount(unique_keys % texts, minlength=texts)


def _count_repeated_words(words: WordBatch, parent_indices: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Word ids must not be shared across texts.

    N-grams are extended one word at a time and assigned collision-free ids. Each step prunes those that occur once.
    """
    starts = np.flatnonzero(
        np.arange(len(parent_indices)) + REPEAT_WINDOW_WORDS
        <= words.bounds[parent_indices + 1]
    )
    ngram_ids = np.zeros(len(starts), np.int64)
    for step in range(REPEAT_WINDOW_WORDS):
        ngram_ids = (
            pd.factorize(ngram_ids * len(parent_indices) + words.ids[starts + step])[0]
            if step
            else words.ids[starts]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    newly_covered = np.minimum(
        np.diff(starts, append=len(parent_indices)), REPEAT_WINDOW_WORDS
    )
    return np.bincount(
        parent_indices[starts], newly_covered, len(words.bounds) - 1
    ).astype(np.int64)


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )
