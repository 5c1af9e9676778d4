"""Tests that duplicate rows are distributed like distinct rows, regardless of partitioning."""

from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tillbook.llm.blocks import TextBlocks
from tillbook.llm.draws import ROW_BYTES, assign_random_keys


def make_docs_with_duplicates(spark, repeated_text):
    """Create a DataFrame with 300 distinct rows, 300 copies of one row and 300 rows with a null id."""
    texts = [f"text {i}" for i in range(300)] + [repeated_text] * 600
    return make_documents_df(spark, texts, [*range(300), *[7] * 300, *[None] * 300])


def test_random_keys_are_unique_and_independent_of_partitioning(spark, join_strategy):
    docs = make_docs_with_duplicates(spark, None)
    keyed = assign_random_keys(docs)
    rows_by_key = dict(keyed.rows.collect())
    assert (
        Counter(rows_by_key.values()) == Counter(docs.collect())
        and keyed.row_count == 900
    )
    assert sorted(keyed.tally.collect()) == [(key, 1) for key in sorted(rows_by_key)]
    assert dict(assign_random_keys(docs.repartition(5)).rows.collect()) == rows_by_key


def test_duplicates_within_byte_tolerance_share_a_key(spark):
    keyed = assign_random_keys(
        make_documents_df(spark, ["éé"] * 3, [1] * 3), tolerated_bytes=100
    )
    assert [row.copies for row in keyed.tally.collect()] == [3]
    assert (keyed.row_count, keyed.size) == (3, 3 * (4 + ROW_BYTES))


def test_blocks_have_bounded_size_and_preserve_texts(spark):
    docs = make_docs_with_duplicates(spark, "").unionByName(
        make_documents_df(spark, EDGE_CASE_TEXTS[1:])
    )
    blocks_df = TextBlocks(docs, block_bytes=1000).apply(
        lambda block, _: {"texts": [block["text"].to_pylist()]}, "texts array<string>"
    )
    blocks = [row.texts for row in blocks_df.collect()]
    assert Counter(text for block in blocks for text in block) == Counter(
        row.text for row in docs.collect()
    )
    assert max(map(len, blocks)) < 2 * 1000 / ROW_BYTES
