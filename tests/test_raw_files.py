"""Tests for reading, publishing and auditing raw CSV directories. The malformed lines are synthetic."""

import csv
import gzip
import io
import os
import random

import pytest

from tests.builders import CSV_HEADER, make_csv_line, table, values, write_files
from tests.comparison import assert_same_rows
from tests.metrics import measured
from tillbook.plans.crawl import crawl_raw_zone
from tillbook.quality.raw_files import (
    bad_lines,
    infer_column_types,
    infer_table_types,
    schema_drift,
)
from tillbook.session import default_settings
from tillbook.sources.raw_csv import combine_csv_schemas, read_lines, read_raw_csv

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def test_columns_are_matched_by_normalised_name(spark, tmp_path, join_strategy):
    files = {
        "2024/01/plain.csv": ["a,b c", "1,2"],
        "2024/01/reordered (1)+%é.CSV": ['\ufeff"B C", A\t,Extra', "4,3,x"],
        "2024/02/twice.csv": ["a,a", "5,6"],
        "no-header-only.csv": ["a,unused"],
    }
    combined_df = combine_csv_schemas(spark, write_files(tmp_path, files))
    assert combined_df.columns == ["file_path", "a", "b_c", "extra", "unused"]
    assert values(combined_df) == [
        ("2024/01/plain.csv", "1", "2", None, None),
        ("2024/01/reordered (1)+%é.CSV", "3", "4", "x", None),
        ("2024/02/twice.csv", "5", None, None, None),
    ]


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"b,a\n2,1\n"))
    assert values(read_raw_csv(spark, str(tmp_path), ["a", "b"])) == [
        ("a.csv.gz", "1", "2")
    ]


def test_excluded_suffixes_are_case_sensitive(spark, tmp_path):
    names = ["a.csv.tmp", "b.log", "c_$folder$", "d.TMP", "e.txt", "f.log.csv"]
    raw_dir = write_files(
        tmp_path, {name: [CSV_HEADER, make_csv_line()] for name in names}
    )
    assert values(read_raw_csv(spark, raw_dir), "file_path") == [
        "d.TMP",
        "e.txt",
        "f.log.csv",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lines_are_parsed_or_reported_as_malformed(spark, tmp_path, line_end):
    lines = [
        "a,b",
        ' 1 ,"x, ""y"""',
        '"open,2',
        "",
        '"",',
        "short",
        "1,2,",
        "a,b",
        'in"side,2',
        '"a" ,2',
        "#3,\\",
    ]
    raw_dir = write_files(
        tmp_path, {"good.csv": lines, "void.csv": ['a,"b', "1,2"]}, line_end
    )

    assert values(read_raw_csv(spark, raw_dir, ["a", "b"]), "a", "b") == [
        (None, None),
        (" 1 ", 'x, "y"'),
        ("#3", "\\"),
        ("a", "b"),
    ]
    assert values(bad_lines(read_lines(spark, raw_dir))) == [
        ("good.csv", 3, "bad_quoting", '"open,2'),
        ("good.csv", 6, "too_few_fields", "short"),
        ("good.csv", 7, "too_many_fields", "1,2,"),
        ("good.csv", 9, "bad_quoting", 'in"side,2'),
        ("good.csv", 10, "bad_quoting", '"a" ,2'),
        ("void.csv", 2, "bad_quoting", "1,2"),
    ]


def test_hidden_files_are_read_and_checked_for_schema_drift(spark, tmp_path):
    names = [
        "2024/12/a.csv",
        "2024/12/_b.csv",
        "_late/c.csv",
        ".d.csv",
        "x[1]{y}/e.csv",
        "_k=v/f.csv",
    ]
    raw_dir = write_files(tmp_path, {name: ["a,extra", f"{name},1"] for name in names})
    write_files(raw_dir, {"_SUCCESS": [], "_g.tmp": ["a", "1"]})
    assert values(read_raw_csv(spark, raw_dir, ["a"])) == [
        (name, name) for name in sorted(names)
    ]
    assert values(schema_drift(spark, raw_dir, expected=["a"]), "file_path") == sorted(
        names
    )


def test_single_column_file_preserves_whitespace_values(spark, tmp_path):
    raw_dir = write_files(
        tmp_path,
        {"one.csv": ["a", "  ", "", "\t", "x"], "two.csv": ["a,b", "  ", "y,"]},
    )
    assert values(read_raw_csv(spark, raw_dir, ["a"]), "a") == ["\t", "  ", "x", "y"]


@pytest.mark.parametrize("name", ["large.csv", "_large.csv"])
def test_file_split_across_partitions_matches_csv_module(spark, tmp_path, name):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('ab ,"\\é\t', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(2000)
    ]
    records += [['"' * 20_000, "a," * 20_000, "end"], ["x", "y", "z"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["x", "y", "z"], *records])
    lines = buffer.getvalue().splitlines()
    raw_dir = write_files(tmp_path, {name: lines})

    with default_settings(spark, TINY_SPLITS):
        parsed_df = read_raw_csv(spark, raw_dir, ["x", "y", "z"]).drop("file_path")
        assert parsed_df.rdd.getNumPartitions() > 5
        assert_same_rows(
            parsed_df.collect(),
            [[field or None for field in record] for record in records],
        )
        assert values(read_lines(spark, raw_dir), "line_no", "line_text") == list(
            enumerate(lines, 1)
        )


def test_crawl_detects_added_modified_and_deleted_files(spark, tmp_path, database):
    def crawl():
        result = crawl_raw_zone(spark, raw_dir, database)
        return (
            values(result.table.read(), "transaction_id", "raw_year", "raw_month"),
            result,
        )

    raw_dir = write_files(
        tmp_path / "raw zone",
        {
            "2024/01/a.csv": [CSV_HEADER, make_csv_line("A")],
            "2024/01/b.csv": [CSV_HEADER, make_csv_line("B")],
            "manual/m.csv": [CSV_HEADER, make_csv_line("M")],
        },
    )
    initial_rows = [("A", 2024, 1), ("B", 2024, 1), ("M", None, None)]
    assert crawl()[0] == initial_rows
    assert crawl()[0] == initial_rows

    write_files(
        raw_dir,
        {"2024/02/c.csv": [CSV_HEADER + ",Cashier Note", make_csv_line("C") + ",ok"]},
    )
    os.utime(f"{raw_dir}/2024/02/c.csv", (1, 1))
    rows, result = crawl()
    assert rows == sorted(
        [*initial_rows, ("C", 2024, 2)]
    ) and result.partitions.added == {(2024, 2)}
    assert values(result.table.read(), "cashier_note") == [None, None, None, "ok"]

    write_files(
        raw_dir,
        {"2024/01/a.csv": [CSV_HEADER, make_csv_line("A2"), make_csv_line("A3")]},
    )
    os.remove(f"{raw_dir}/manual/m.csv")
    rows, result = crawl()
    assert rows == [("A2", 2024, 1), ("A3", 2024, 1), ("B", 2024, 1), ("C", 2024, 2)]
    assert result.partitions.dropped == {(None, None)}


def test_incremental_crawl_skips_already_ingested_files(spark, tmp_path, database):
    ingested_file = tmp_path / "older.csv.gz"
    ingested_file.write_bytes(gzip.compress(b"a\n1\n"))
    os.utime(ingested_file, (1000, 1000))
    crawl_raw_zone(spark, str(tmp_path), database)

    ingested_file.write_bytes(b"x" * ingested_file.stat().st_size)
    os.utime(ingested_file, (1000, 1000))
    write_files(tmp_path, {"newer.csv": ["a", "2"], "back-filled.csv": ["a", "3"]})
    os.utime(tmp_path / "back-filled.csv", (1, 1))
    assert values(crawl_raw_zone(spark, str(tmp_path), database).table.read(), "a") == [
        "1",
        "2",
        "3",
    ]


def test_crawl_handles_reserved_empty_and_special_character_column_names(
    spark, tmp_path, database
):
    raw_dir = write_files(
        tmp_path, {"a.csv": ['file_path,raw_year,"it\'s, (a.b) `c`",', "1,2,3,4"]}
    )
    published_df = crawl_raw_zone(spark, raw_dir, database).table.read()
    assert published_df.first().asDict() == {
        "file_path": "a.csv",
        "_delivered_": "4",
        "_delivered_file_path": "1",
        "it's,_(a.b)_`c`": "3",
        "_delivered_raw_year": "2",
        "raw_year": None,
        "raw_month": None,
    }


def test_schema_drift_ignores_column_order_case_and_padding(spark, tmp_path):
    files = {
        "same.csv": [" B ,a"],
        "renamed.csv": ["a,b  c,b  c"],
        "broken.csv": ['"a,b'],
        "ignored.log": ["x"],
    }
    assert values(
        schema_drift(spark, write_files(tmp_path, files), expected=["a", "b"])
    ) == [
        ("broken.csv", "a", "missing"),
        ("broken.csv", "b", "missing"),
        ("renamed.csv", "b", "missing"),
        ("renamed.csv", "b__c", "added"),
    ]


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path, join_strategy):
    lines = [
        "whole,large,mixed,day,impossible,empty,whole",
        " +1 ,1,1,2024-02-29,2024-01-01,,x",
        '"-2",2147483648,2024-01-01, 2024-01-01 ,2023-02-29,  ,x',
        "ignored,line",
    ]
    inferred_df = infer_column_types(
        read_lines(spark, write_files(tmp_path, {"a.csv": lines, "b.csv": ["only"]}))
    )
    assert values(inferred_df, "column_name", "inferred_type", "value_count") == [
        ("day", "date", 2),
        ("empty", "string", 0),
        ("impossible", "string", 2),
        ("large", "decimal", 2),
        ("mixed", "string", 2),
        ("only", "string", 0),
        ("whole", "int", 2),
    ]


def test_infers_types_for_all_table_columns(spark):
    df = table(
        spark, "a string, b string, c string", [("1", "1", None), (" 2", ".5", "")]
    )
    assert values(infer_table_types(df)) == [
        ("a", "int", 2),
        ("b", "decimal", 2),
        ("c", "string", 0),
    ]


def test_crawl_writes_partitions_without_in_memory_sort(spark, database, tmp_path):
    raw_dir = write_files(
        tmp_path, {f"2024/0{month}/a.csv": ["a,b", *["1,2"] * 100] for month in (1, 2)}
    )
    with measured(spark) as metrics:
        published_table = crawl_raw_zone(spark, raw_dir, database).table
    assert values(published_table.read().groupBy("raw_month").count()) == [
        (1, 100),
        (2, 100),
    ]
    assert metrics.written_rows >= 200 and metrics.writing_task_bytes == 0
