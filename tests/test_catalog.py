"""Tests for registering processed directories as catalog tables and keeping them in sync."""

import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    get_parquet_mtimes,
    get_query_plan,
    make_sale_row,
    make_sales_df,
    values,
    write_files,
)
from tillbook.operators.filters import filter_period
from tillbook.plans.crawl import crawl_processed_zone, partition_totals
from tillbook.reports.sales import category_sales_month
from tillbook.schema import (
    PARTITION_KEYS,
    PROCESSED_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    SchemaError,
)
from tillbook.sources.catalog import CatalogTable, PartitionChanges
from tillbook.sources.parquet import (
    build_partition_filter,
    read_processed,
    write_partitioned,
)

NO_CHANGES = PartitionChanges(frozenset(), frozenset())


@pytest.fixture
def stored(spark, folder) -> Path:
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", "2024-01-05"),
        make_sale_row("B", "2024-01-06"),
        make_sale_row("C", "2024-02-07"),
    )
    write_partitioned(sales_df, folder)
    return Path(folder)


def write_external_data(spark, path: Path, transaction_id: str) -> str:
    make_sales_df(spark, make_sale_row(transaction_id)).drop(
        *PARTITION_KEYS
    ).write.parquet(str(path))
    return str(path)


def test_crawl_reads_zero_padded_partitions_and_ignores_marker_files(
    spark, stored, database
):
    (stored / "year=2024/month=1").rename(stored / "year=2024/month=01")
    marker_files = [
        "_metadata",
        "_common_metadata",
        "_SUCCESS",
        "part.crc",
        "orders_metadata",
    ]
    write_files(
        stored,
        {
            f"year=2024/month=2/day={day}/{name}": ["marker"]
            for name in marker_files
            for day in (7, 8)
        },
    )

    crawl_result = crawl_processed_zone(spark, str(stored), database)
    assert values(
        partition_totals(crawl_result.table), "partition_name", "row_count"
    ) == [
        ("year=2024/month=1/day=5", 1),
        ("year=2024/month=1/day=6", 1),
        ("year=2024/month=2/day=7", 1),
    ]
    recrawl_result = crawl_processed_zone(spark, str(stored), database)
    assert (recrawl_result.columns_added, recrawl_result.partitions) == ([], NO_CHANGES)


def test_truncated_file_fails_read_even_with_marker_files(spark, stored, database):
    write_files(
        stored,
        {
            "orders_metadata": ["marker"],
            "year=2024/month=2/day=7/orders_metadata": ["marker"],
        },
    )
    crawl_result = crawl_processed_zone(spark, str(stored), database)
    assert (crawl_result.markers_hidden, crawl_result.table.read().count()) == (
        1,
        3,
    ) and (stored / "orders_metadata").exists()

    data_file = stored / min(get_parquet_mtimes(str(stored)))
    data_file.write_bytes(data_file.read_bytes()[:100])
    spark.catalog.refreshTable(crawl_result.table.name)
    with pytest.raises(Py4JJavaError):
        crawl_result.table.read().count()


def test_incremental_crawl_reads_only_new_footers(spark, stored, database):
    old_file = stored / min(get_parquet_mtimes(str(stored)))
    crawl_processed_zone(spark, str(stored), database)
    old_file.write_text("reading this file would fail")
    os.utime(old_file, (1000, 1000))
    write_external_data(spark, stored / "year=2024/month=3/day=1", "D")
    assert crawl_processed_zone(spark, str(stored), database).partitions.added == {
        (2024, 3, 1)
    }


def test_changing_table_location_requires_repoint_flag(
    spark, stored, tmp_path, database
):
    crawl_processed_zone(spark, str(stored), database)
    write_partitioned(make_sales_df(spark, make_sale_row("Z")), str(tmp_path / "other"))
    with pytest.raises(SchemaError, match="already stands for"):
        crawl_processed_zone(spark, str(tmp_path / "other"), database)
    crawl_result = crawl_processed_zone(
        spark, str(tmp_path / "other"), database, repoint=True
    )
    assert values(crawl_result.table.read(), "transaction_id") == ["Z"]


def test_reads_data_files_without_parquet_extension(spark, stored):
    for data_file, new_name in zip(
        sorted(get_parquet_mtimes(str(stored))), ["000000_0", "data", "c"], strict=True
    ):
        (stored / data_file).rename((stored / data_file).with_name(new_name))
    assert values(read_processed(spark, str(stored)), "transaction_id") == [
        "A",
        "B",
        "C",
    ]


def test_crawl_rejects_duplicate_partition_directories(spark, stored, database):
    write_external_data(spark, stored / "year=2024/month=1/day=05", "D")
    with pytest.raises(SchemaError, match="are one partition"):
        crawl_processed_zone(spark, str(stored), database)


def test_crawl_rejects_type_mismatch_before_registering_table(spark, folder, database):
    write_partitioned(
        make_sales_df(spark, make_sale_row()).withColumn("age", F.lit("30")), folder
    )
    with pytest.raises(SchemaError, match="age is string, not int"):
        crawl_processed_zone(spark, folder, database)
    assert spark.catalog.listTables(database) == []


def test_schema_evolution_adds_columns_without_rewriting_partitions(
    spark, stored, database
):
    crawl_processed_zone(spark, str(stored), database)
    mtimes_before = get_parquet_mtimes(str(stored))
    evolved_df = make_sales_df(
        spark, make_sale_row("D", "2024-01-05"), make_sale_row("E", "2024-03-01")
    ).withColumn("till", F.lit(7))
    write_partitioned(evolved_df, str(stored))

    crawl_result = crawl_processed_zone(spark, str(stored), database)
    assert (crawl_result.columns_added, crawl_result.partitions.added) == (
        ["till"],
        {(2024, 3, 1)},
    )
    assert dict(values(crawl_result.table.read(), "transaction_id", "till")) == dict(
        A=None, B=None, C=None, D=7, E=7
    )
    assert mtimes_before.items() <= get_parquet_mtimes(str(stored)).items()


def test_sync_adds_new_partitions_and_drops_missing_or_empty_ones(
    spark, stored, tmp_path, database
):
    table = crawl_processed_zone(spark, str(stored), database).table
    (stored / "year=2024/month=2").rename(tmp_path / "archive")
    next((stored / "year=2024/month=1/day=6").glob("*.parquet")).unlink()
    write_partitioned(
        make_sales_df(spark, make_sale_row("D", "2024-03-01")), str(stored)
    )
    mtimes_before = get_parquet_mtimes(str(stored))

    assert table.sync_partitions() == PartitionChanges(
        {(2024, 3, 1)}, {(2024, 1, 6), (2024, 2, 7)}
    )
    assert table.sync_partitions() == NO_CHANGES
    assert (
        values(table.read(), "transaction_id") == ["A", "D"]
        and get_parquet_mtimes(str(stored)) == mtimes_before
    )


def test_set_partition_adds_or_updates_location_and_persists_after_sync(
    spark, stored, tmp_path, database
):
    table = crawl_processed_zone(spark, str(stored), database).table
    mtimes_before = get_parquet_mtimes(str(stored))
    new_location = write_external_data(spark, tmp_path / "it's new", "N")
    corrected_location = write_external_data(spark, tmp_path / "fixed", "A2")
    for _ in range(2):
        table.set_partition({"year": 2024, "month": 9, "day": 9}, new_location)
        table.set_partition({"day": 5, "month": 1, "year": 2024}, corrected_location)
        assert table.sync_partitions() == NO_CHANGES
        assert values(table.read(), "transaction_id", "day") == [
            ("A2", 5),
            ("B", 6),
            ("C", 7),
            ("N", 9),
        ]
    assert get_parquet_mtimes(str(stored)) == mtimes_before
    with pytest.raises(SchemaError, match="partitioned by"):
        table.set_partition({"year": 2024}, new_location)


def test_register_does_not_replace_managed_table(spark, stored, database):
    spark.range(3).write.saveAsTable(f"{database}.precious")
    with pytest.raises(SchemaError, match="not an external table"):
        CatalogTable(spark, database, "precious").register(
            str(stored), PROCESSED_SCHEMA, PARTITION_KEYS
        )
    assert spark.table(f"{database}.precious").count() == 3


def test_registers_csv_files_with_same_schema_in_place(spark, tmp_path, database):
    raw_dir = write_files(
        tmp_path,
        {
            "2024/01/a.csv": [CSV_HEADER, make_csv_line("A")],
            "2024/01/a.log": [CSV_HEADER, make_csv_line("L")],
        },
    )
    table = CatalogTable(spark, database, "raw")
    options = {
        "header": "true",
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.csv",
    }
    table.register(raw_dir, RAW_TRANSACTION_SCHEMA, file_format="csv", options=options)
    assert values(table.read(), "transaction_id") == ["A"]


def test_period_filters_prune_partitions(spark, stored):
    next((stored / "year=2024/month=2/day=7").glob("*.parquet")).write_text(
        "reading this file would fail"
    )
    sales_df = read_processed(spark, str(stored), PROCESSED_SCHEMA)
    assert values(
        filter_period(sales_df, 2024, month=(None, 1), day=(6, None)), "transaction_id"
    ) == ["B"]
    assert values(
        sales_df.filter(build_partition_filter(PARTITION_KEYS, [(2024, 1, 5)])),
        "transaction_id",
    ) == ["A"]

    report_df = category_sales_month(sales_df, 2024, 1)
    assert values(report_df) == [("Books", 20)]
    assert (
        "ReadSchema: struct<product_category:string,total_amount:decimal(10,2)>"
        in get_query_plan(report_df)
    )
