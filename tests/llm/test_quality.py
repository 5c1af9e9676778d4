"""Tests for document statistics, checked against reference counts, and for boosted trees on held-out rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tillbook.llm.boosting import fit_boosted_trees
from tillbook.llm.documents import load_documents, load_labels
from tillbook.llm.quality import score_quality, statistics, train_quality_model

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = [
    "a ",
    "a b c d ",
    "a a a a a ",
    "\n",
    "\r\n",
    " ",
    "é#",
    "\x0b",
    "<|> ",
    "x\n",
]


def counted_plainly(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_statistics_match_reference_counts(texts):
    stats = statistics(pa.array(texts))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(counted_plainly, texts)
    )


def test_falls_back_to_base_rules_without_labels(spark):
    repeated_text = f"{generate_text(1, 15)} and {generate_text(1, 15)} "
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        repeated_text + generate_text(3, 68),
        generate_text(2, 20),
        repeated_text + generate_text(3, 69),
        generate_text(4, 400_000),
    ]
    docs = make_documents_df(spark, texts)
    model = train_quality_model(
        docs,
        spark.createDataFrame([(1, None), (None, 0)], "doc_id bigint, quality int"),
    )
    result = collect_sorted_by_id(score_quality(docs, model).drop("text"))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == list(
        map(counted_plainly, texts)
    )
    assert (
        [row.kept for row in result]
        == [not row.base_failed for row in result]
        == [False] * 9 + [True] * 3
    )


def test_monotonic_constraints_hold_despite_conflicting_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    signal = np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1])
    model = fit_boosted_trees(features, (signal > 0).astype(float), [1, -1, 0])

    def get_probability_deltas(feature):
        grid = [
            np.where(np.arange(3) == feature, value, features[:200])
            for value in np.linspace(0, 1, 40)
        ]
        return np.diff([model.probability(rows) for rows in grid], axis=0)

    assert get_probability_deltas(0).min() >= 0 < get_probability_deltas(0).max()
    assert get_probability_deltas(1).max() <= 0 > get_probability_deltas(1).min()
    assert get_probability_deltas(2).min() < 0 < get_probability_deltas(2).max()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(2).random((4000, 2))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:3000], labels[:3000].astype(float), [0, 0])
    assert ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_held_out_predictions_match_labels(spark, data_dir):
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_rows=150)
    scored = score_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rate = dict(
        scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.1
