"""Tests for benchmark overlap, checked against brute-force n-gram matching. The benchmark items are synthetic."""

import re

import pytest
from pyspark import SparkConf

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    ascii_lower,
    generate_text,
)
from tillbook.llm import decontamination, queries
from tillbook.llm.decontamination import (
    PATTERN_BYTES,
    drop_contaminated,
    find_benchmark_overlap,
)

LONG_ITEM = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM),
    (9, "Two words"),
    (3, "la la la"),
    (4, None),
    (5, "?!"),
    (None, "été"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


def overlap_by_trying_everything(text):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item_words = tokenize(item)
        size = min(10, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("pattern_bytes", [PATTERN_BYTES, 1000])
def test_overlap_matches_brute_force(spark, benchmark, pattern_bytes):
    words = LONG_ITEM.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 9000)} {LONG_ITEM.upper()} two-words",
    ]
    texts += [" ".join(words[:9]), ",\n".join(words[5:15])]
    texts += [
        "la la la la la, x la la",
        "xtwo words two wordsx",
        " ".join([*words[:14], "gap", *words[15:]]),
    ]
    result = collect_sorted_by_id(
        find_benchmark_overlap(
            make_documents_df(spark, texts), benchmark, pattern_bytes=pattern_bytes
        )
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in result] == list(
        map(overlap_by_trying_everything, texts)
    )


@pytest.mark.parametrize(
    "changes, mebibytes",
    [
        ({}, 40),
        ({"executor.pyspark.memory": "32768"}, 81),
        ({"task.cpus": "4"}, 163),
        ({"driver.memory": "2GB"}, 20),
        ({"executor.memory": "512m"}, 4),
    ],
)
def test_automaton_size_scales_with_available_memory(changes, mebibytes):
    settings = {
        "master": "yarn",
        "driver.memory": "16g",
        "executor.memory": "32g",
        "executor.cores": "4",
    } | changes
    conf = SparkConf(loadDefaults=False).setAll(
        [(f"spark.{key}", value) for key, value in settings.items()]
    )
    assert decontamination.get_max_pattern_bytes(conf, 400) // 2**20 == mebibytes


def test_large_benchmark_takes_one_pass_if_memory_allows(spark, monkeypatch):
    high_memory_conf = SparkConf(loadDefaults=False).setAll(
        [("spark.driver.memory", "16g"), ("spark.executor.memory", "16g")]
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "getConf",
        lambda: high_memory_conf.set("spark.executor.cores", "4"),
    )
    passes, scanner = [], decontamination._scanner
    monkeypatch.setattr(
        decontamination,
        "_scanner",
        lambda patterns: passes.append(patterns) or scanner(patterns),
    )
    items = [(seed, generate_text(seed, 100)) for seed in range(900)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    clean_df = drop_contaminated(
        make_documents_df(spark, ["clean", items[-1][1]]).coalesce(1), benchmark
    )
    assert [row.text for row in clean_df.collect()] == ["clean"]
    assert (
        len(passes) == 1
        and passes[0].selectExpr("sum(octet_length(pattern))").first()[0]
        > PATTERN_BYTES
    )


def test_span_offsets_refer_to_original_text(spark, benchmark):
    text = "Straße 😀: TWO -- words! and la la\nLA la."
    (row,) = find_benchmark_overlap(
        make_documents_df(spark, [text]), benchmark
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "TWO -- words",
        "la la\nLA la",
    ]


def test_drops_only_contaminated_documents(spark, benchmark):
    docs = make_documents_df(spark, [None, "clean", LONG_ITEM])
    assert [
        row.text for row in collect_sorted_by_id(drop_contaminated(docs, benchmark))
    ] == [None, "clean"]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_overlap(spark, data_dir)
    assert not result.filter("contaminated").isEmpty()
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, data_dir)
