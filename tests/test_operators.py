"""Tests comparing joins, ranking, percentiles, sampling, components, fuzzy matching and formatting to brute force."""

import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.builders import day, get_query_plan, table, values
from tests.comparison import assert_same_rows
from tillbook.functions.periods import (
    RELATIVE_PERIODS,
    Period,
    month_start,
    resolve_period,
)
from tillbook.operators.bloom import SIZE_LIMIT_SETTING, apply_bloom_filter
from tillbook.operators.components import connected_components
from tillbook.operators.grouping import add_age_group
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.ranking import preview_rows, rank_all, top_k, top_k_per_group
from tillbook.operators.sampling import stratified_sample
from tillbook.operators.shaping import mask_columns, result_records
from tillbook.operators.sketches import frequent_items
from tillbook.operators.spelling import find_nearest_entries
from tillbook.schema import SchemaError
from tillbook.session import default_settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_matches_plain_join(spark, join_strategy):
    facts_df = table(
        spark, "k string, n int", [("hot", 1)] * 50 + [("a", 2), ("b", 3), (None, 4)]
    ).repartition(4)
    lookup = LookupTable(
        table(
            spark,
            "k string, v int",
            [("hot", 7), ("a", 8), ("a", 9), (None, 0), ("z", 1)],
        ),
        ["k"],
    )
    matched_rows = [("hot", 1, 7)] * 50 + [("a", 2, 8), ("a", 2, 9), (None, 4, 0)]

    assert_same_rows(lookup.join(facts_df).collect(), matched_rows)
    assert_same_rows(
        lookup.join(facts_df, "left").collect(), [*matched_rows, ("b", 3, None)]
    )
    assert_same_rows(
        lookup.join(facts_df, "left_semi").collect(),
        [("hot", 1)] * 50 + [("a", 2), (None, 4)],
    )
    assert_same_rows(lookup.join(facts_df, "left_anti").collect(), [("b", 3)])
    assert ("BroadcastHashJoin" in get_query_plan(lookup.join(facts_df))) == (
        join_strategy == "broadcast"
    )


def test_lookup_broadcast_threshold_accounts_for_long_values(spark):
    wide_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 10_000))
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        assert "Broadcast" not in get_query_plan(
            LookupTable(wide_df, ["id"]).join(spark.range(10))
        )
        assert "Broadcast" in get_query_plan(
            LookupTable(wide_df.drop("text"), ["id"]).join(spark.range(10))
        )


def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(60_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    with default_settings(spark, NO_COALESCING | {BROADCAST_LIMIT_SETTING: "-1"}):
        joined_df = LookupTable(spark.range(60_000), ["id"]).join(facts_df)
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 40)
    filtered_df = apply_bloom_filter(df, keys_df, ["id"], 5000)
    assert (
        filtered_df.filter("id % 40 = 0").count() == 5000 and filtered_df.count() < 7000
    )
    assert "SortMergeJoin" not in get_query_plan(filtered_df)
    with default_settings(spark, {SIZE_LIMIT_SETTING: "1"}):
        assert (
            apply_bloom_filter(df, keys_df, ["id"], 5000).filter("id % 40 = 0").count()
            == 5000
        )


def test_lookup_matches_equal_inner_join(spark, join_strategy):
    lookup = LookupTable(
        table(spark, "key string, value int", [("a", 1), (None, 2), ("", 3)]), ["key"]
    )
    facts_df = table(spark, "key string", zip(["a", "a", None, "b", ""]))
    assert values(lookup.matches(facts_df)) == [(None, 2), ("", 3), ("a", 1), ("a", 1)]


def test_top_k_per_group_limits_before_shuffle_for_large_k(spark):
    ranked_df = top_k_per_group(
        spark.range(5000).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        "id",
        [],
        2000,
    )
    assert ranked_df.count() == 4000 and "2000, Partial" in get_query_plan(ranked_df)


def test_preview_returns_first_rows_ordered_by_selected_columns(spark):
    df = table(
        spark,
        "a string, b int, c int",
        [(None, 0, 0), ("b", 1, 0), ("a", 2, 0), ("a", 1, 0)],
    )
    assert list(map(tuple, preview_rows(df, ["a", "b"], 3).collect())) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_rank_all_assigns_global_ranks_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (f"k{i:04}", rng.choice([None, 5, 5, 5, rng.randrange(100)]))
        for i in range(2000)
    ]
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    with default_settings(spark, NO_COALESCING):
        ranked_df = rank_all(
            table(spark, "k string, v int", rows).repartition(5), "v", ["k"]
        )
        assert [tuple(row) for row in ranked_df.collect()] == [
            (rank, *row) for rank, row in enumerate(expected, 1)
        ]
    assert ranked_df.rdd.getNumPartitions() > 1


def test_top_k_breaks_ties_by_key_and_puts_nulls_last(spark):
    scores = [(1, "b", 5), (1, "a", 5), (1, "c", None), (2, "d", None), (1, "e", 9)]
    scores_df = table(spark, "g int, k string, v int", scores)
    assert [row["k"] for row in top_k(scores_df, "v", ["k"], 2).collect()] == ["e", "a"]
    ranked_df = top_k_per_group(scores_df, ["g"], "v", ["k"], 2)
    assert values(ranked_df, "g", "position", "k") == [
        (1, 1, "e"),
        (1, 2, "a"),
        (2, 1, "d"),
    ]


def test_exact_percentiles_match_nearest_rank_method(spark, join_strategy):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-9000, 40_000) for _ in range(size)]
        for size in (1, 2, 19, 20, 21, 100, 500)
    }
    groups |= {None: [7] * 60 + [2**62, -(2**62)]}
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ] + [(0, None)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *[
                sorted(group_values)[(percentile * len(group_values) + 99) // 100 - 1]
                for percentile in percentiles.values()
            ],
        )
        for key, group_values in groups.items()
    ]
    result_df = exact_percentiles(
        table(spark, "k int, v bigint", rows), ["k"], "v", percentiles
    )
    assert_same_rows(result_df.collect(), expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, join_strategy):
    stratum_sizes = {"big": 30_001, "round": 200, "tiny": 1, None: 101}
    df = table(
        spark,
        "s string, n int",
        [
            (stratum, n or None)
            for stratum, size in stratum_sizes.items()
            for n in range(size)
        ],
    )
    sample = values(stratified_sample(df.union(df), ["s"], one_in=100, seed=1))

    assert Counter(stratum for stratum, _ in set(sample)) == {
        "big": 301,
        "round": 2,
        "tiny": 1,
        None: 2,
    }
    assert len(sample) == 306
    assert (
        values(stratified_sample(df.orderBy(F.desc("n")), ["s"], 100, seed=1)) == sample
    )
    assert values(stratified_sample(df, ["s"], 100, seed=2)) != sample
    tercile_counts = Counter(
        (n or 0) // 10_001 for stratum, n in sample if stratum == "big"
    )
    assert all(
        abs(count - 100) < 4 * math.sqrt(100) for count in tercile_counts.values()
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_frequent_items_stay_within_error_bound_on_sketch_overflow(spark, partitions):
    item_col = (
        F.when(F.col("id") < 1200, -1)
        .when(F.col("id") % 10 == 0, -2)
        .otherwise(F.col("id"))
    )
    estimated_counts = dict(
        values(
            frequent_items(
                spark.range(100_000, numPartitions=partitions),
                item_col,
                share=0.01,
                error=0.002,
            )
        )
    )
    assert estimated_counts == {
        -1: pytest.approx(1200, abs=200),
        -2: pytest.approx(9880, abs=200),
    }


def test_connected_components_match_breadth_first_search(spark, join_strategy):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2200)] + [
        (5000, 5000),
        (5001, None),
        (1, 0),
        (1, 0),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(160)
    ]

    neighbours, expected = defaultdict(set), {}
    for src, dst in edges:
        if dst not in (src, None):
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    for start in sorted(neighbours):
        frontier = {start} - expected.keys()
        while frontier:
            expected |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - expected.keys()
            )
    assert values(
        connected_components(table(spark, "a int, b int", edges), "a", "b")
    ) == sorted(expected.items())


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_nearest_entries_match_brute_force(spark, max_distance):
    rng = random.Random(5)

    def generate_words(count: int) -> set[str]:
        return {
            "".join(rng.choices("abAé\U0001f381", k=rng.randrange(9)))
            for _ in range(count)
        }

    texts = generate_words(500)
    entries = generate_words(25)
    nearest_by_text = {
        text: min(
            (edit_distance(text.lower(), entry.lower()), entry) for entry in entries
        )
        for text in texts
    }
    expected = [
        (text, entry, distance)
        for text, (distance, entry) in nearest_by_text.items()
        if distance <= max_distance
    ]
    vocabulary_df = table(spark, "w string", zip(entries))
    result_df = find_nearest_entries(
        table(spark, "w string", zip(texts)), vocabulary_df, "w", max_distance
    )
    assert_same_rows(result_df.collect(), expected)


def test_result_records_are_compact_json_with_string_values(spark):
    text = 'tab\t line\n "quoted" back\\slash / é \U0001f381'
    df = table(
        spark,
        "a string, b decimal(10,2), c date, d int",
        [(text, Decimal("5"), day("2024-01-05"), None)],
    )
    expected = {"sum(x.y)": text, "B": "5.00", "b": "2024-01-05", "": ""}
    assert values(result_records(df.toDF(*expected)), "record") == [
        json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
    ]


def test_duplicate_column_name_keeps_first_position_and_last_value(spark):
    assert values(
        result_records(spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a")), "record"
    ) == ['{"a":"3","b":"2"}']


def test_masking_preserves_length_and_fully_masks_short_ids(spark):
    expected = {
        "CUST-1234": "*****1234",
        "abcd": "****",
        "": "",
        "\U0001f381éabc": "*éabc",
        None: None,
    }
    df = table(
        spark,
        "original string, id string, age int",
        [(text, text, 30) for text in expected],
    )
    assert dict(values(mask_columns(df, drop=["age"], mask=["id"]))) == expected
    with pytest.raises(SchemaError, match="agee"):
        mask_columns(df, drop=["agee"])


def test_add_age_group_assigns_expected_groups(spark):
    expected = {
        -1: "18-24",
        24: "18-24",
        25: "25-34",
        44: "35-44",
        54: "45-54",
        55: "55+",
        None: "55+",
    }
    assert (
        dict(values(add_age_group(table(spark, "age int", zip(expected))))) == expected
    )


@pytest.mark.parametrize(
    ("name", "as_of", "first", "last"),
    [
        ("this_month", "2024-02-10", "2024-02-01", "2024-02-29"),
        ("last_month", "2025-01-31", "2024-12-01", "2024-12-31"),
        ("this_quarter", "2024-09-30", "2024-07-01", "2024-09-30"),
        ("last_quarter", "2024-03-31", "2023-10-01", "2023-12-31"),
        ("this_year", "2024-01-01", "2024-01-01", "2024-12-31"),
        ("last_year", "2024-12-31", "2023-01-01", "2023-12-31"),
    ],
)
def test_relative_periods_match_for_python_values_and_columns(
    spark, name, as_of, first, last
):
    period = Period.relative(name, day(as_of))
    assert (period.first_day, period.last_day) == (day(first), day(last))
    resolved_period = resolve_period(F.lit(name), F.lit(day(as_of)))
    result_df = spark.range(1).select(
        month_start(resolved_period["period_start"]), resolved_period["period_months"]
    )
    assert values(result_df) == [(day(first), RELATIVE_PERIODS[name].months)]
