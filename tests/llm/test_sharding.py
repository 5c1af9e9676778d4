"""Tests that the external shuffle is lossless, balanced, deterministic and uniform, and uses no Python UDFs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tillbook.llm.offsets import with_start_offsets
from tillbook.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_written_shards_contain_every_row_exactly_once(spark, folder):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS + ["copy"] * 1500)
    written_rows = write_shards(docs_df, folder, 16).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        map(tuple, docs_df.collect())
    )
    assert_balanced_and_contiguous(written_rows, 16)


@pytest.mark.parametrize("ids", [[3, None, 3], [5] * 200 + [None] * 9])
def test_assigns_unique_slots_for_small_or_duplicate_input(spark, ids):
    rows = shuffle_into_shards(
        make_documents_df(spark, ["x"] * len(ids), ids), 7, bucket_rows=4
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert_balanced_and_contiguous(rows, 7)


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs_df = make_documents_df(spark, [None] * 1200, [*range(800), *[None] * 400])
    rows = shuffle_into_shards(docs_df, 8, bucket_rows=32).collect()
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id is None)
    assert len(duplicates_per_shard) == 8 and max(duplicates_per_shard.values()) < 80


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, ["text"] * 300)
    baseline, repartitioned, reseeded = (
        sorted(shuffle_into_shards(df, 4, seed, bucket_rows=16).collect())
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded


def test_positions_match_in_memory_fisher_yates(spark):
    size, seed = 50, F.lit(9)
    position_col = fisher_yates_position(F.col("id"), F.lit(size).cast("bigint"), seed)
    rows = (
        spark.range(size)
        .select(F.pmod(F.xxhash64(seed, "id"), F.col("id") + 1), position_col)
        .collect()
    )
    items = list(range(size))
    for step, (swap_index, _) in enumerate(rows):
        items[step], items[swap_index] = items[swap_index], items[step]
    assert [position for _, position in rows] == [
        items.index(item) for item in range(size)
    ]


def test_all_permutations_are_equally_likely(spark):
    position_cols = [
        fisher_yates_position(F.lit(index).cast("bigint"), F.lit(3), F.col("id"))
        for index in range(3)
    ]
    permutation_counts = Counter(spark.range(6000).select(*position_cols).collect())
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_query_plan_has_no_python_udfs(spark):
    plan = get_query_plan(
        shuffle_into_shards(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), 2
        )
    )
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]


def test_multilevel_start_offsets_match_prefix_sums(spark):
    cells = [(key, cell, cell % 7) for key in "ab" for cell in range(0, 60, 3)]
    sizes_df = spark.createDataFrame(cells, "key string, cell bigint, size bigint")
    for row in with_start_offsets(sizes_df, ["key"], cells=60, fanout=4).collect():
        assert row.start == sum(
            size for key, cell, size in cells if key == row.key and cell < row.cell
        )
