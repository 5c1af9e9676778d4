"""Tests for compaction, type repair and file validation. The corrupt files are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import get_parquet_mtimes, make_sale_row, make_sales_df, values
from tests.metrics import measured
from tillbook.plans import maintenance
from tillbook.plans.maintenance import compact_partitions, repair_column_types
from tillbook.quality.stored_files import unreadable_files
from tillbook.schema import PROCESSED_SCHEMA, IntegrityError
from tillbook.sources.parquet import read_processed, write_partitioned


def test_compaction_preserves_duplicates_nulls_and_added_columns(
    spark, folder, tmp_path
):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A"),
        make_sale_row("B", "2024-01-16", amount=None, gender=None),
    )
    for batch_df in (
        sales_df,
        sales_df,
        sales_df.filter("day = 15").withColumn("till", F.lit(7)),
    ):
        write_partitioned(batch_df, folder)
    mtimes = get_parquet_mtimes(folder)
    target = str(tmp_path / "compacted")

    report_df = compact_partitions(spark, folder, target)
    assert values(report_df) == [
        (2024, 1, 15, 3, 30, 3, 1),
        (2024, 1, 16, 2, None, 2, 1),
    ]
    assert values(read_processed(spark, target)) == values(
        read_processed(spark, folder)
    )
    assert get_parquet_mtimes(folder) == mtimes


def test_compaction_splits_large_partition_of_identical_rows_evenly(
    spark, folder, tmp_path
):
    duplicates_df = (
        make_sales_df(spark, make_sale_row())
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000))))
        .drop("copy")
    )
    write_partitioned(duplicates_df, folder)
    total_bytes = sum(
        Path(folder, file).stat().st_size for file in get_parquet_mtimes(folder)
    )
    target = tmp_path / "compacted"

    assert values(
        compact_partitions(spark, folder, str(target), file_bytes=total_bytes // 3 + 1),
        "files_after",
    ) == [3]
    assert all(
        800 < pq.read_metadata(file).num_rows < 1200
        for file in target.rglob("*.parquet")
    )


def test_compaction_does_not_sort_partition_in_memory(spark, folder, tmp_path):
    write_partitioned(
        make_sales_df(
            spark,
            *(make_sale_row(f"T{n}", f"2024-01-0{n % 3 + 1}") for n in range(300)),
        ),
        folder,
    )
    with measured(spark) as metrics:
        report_df = compact_partitions(spark, folder, str(tmp_path / "compacted"))
    assert values(report_df, "row_count", "files_after") == [(100, 1)] * 3
    assert (metrics.written_rows, metrics.writing_task_bytes) == (300, 0)


def test_compaction_handles_empty_folder(spark, tmp_path):
    assert (
        values(compact_partitions(spark, str(tmp_path), str(tmp_path / "compacted")))
        == []
    )


def test_compaction_detects_changed_value(spark, folder, tmp_path, monkeypatch):
    def read_with_corruption(session, path, schema=None):
        df = read_processed(session, path, schema)
        return (
            df
            if path == folder
            else df.withColumn("gender", F.lit(None).cast("string"))
        )

    write_partitioned(make_sales_df(spark, make_sale_row()), folder)
    monkeypatch.setattr(maintenance, "read_processed", read_with_corruption)
    with pytest.raises(IntegrityError):
        compact_partitions(spark, folder, str(tmp_path / "compacted"))


def test_type_repair_handles_mixed_schemas_in_one_partition(spark, folder, tmp_path):
    type_overrides_by_id = {
        " A ": {"age": "string", "total_amount": "string"},
        "B": {"quantity": "bigint"},
        "C": {},
    }
    expected = []
    for transaction_id, type_overrides in type_overrides_by_id.items():
        rows = [
            make_sale_row(transaction_id, amount="-0.07", age=-1),
            make_sale_row(transaction_id, amount=None, age=None),
        ] * 2
        casts = {
            name: F.col(name).cast(data_type)
            for name, data_type in type_overrides.items()
        }
        write_partitioned(make_sales_df(spark, *rows).withColumns(casts), folder)
        expected += rows
    target = str(tmp_path / "repaired")

    assert values(
        repair_column_types(spark, folder, target),
        "column_name",
        "found_type",
        "declared_type",
    ) == [
        ("age", "string", "int"),
        ("quantity", "bigint", "int"),
        ("total_amount", "string", "decimal(10,2)"),
    ]
    repaired_df = read_processed(spark, target).select(*PROCESSED_SCHEMA.names)
    assert repaired_df.schema == PROCESSED_SCHEMA and values(repaired_df) == values(
        make_sales_df(spark, *expected)
    )
    assert Decimal("-0.07") in values(repaired_df, "total_amount")


def test_type_repair_reads_uniform_and_mixed_schema_partitions_together(
    spark, folder, tmp_path
):
    string_age_df = make_sales_df(
        spark, make_sale_row("A", "2024-01-01"), make_sale_row("B", "2024-01-02")
    ).withColumn("age", F.lit("41"))
    write_partitioned(string_age_df, folder)
    write_partitioned(
        make_sales_df(
            spark, make_sale_row("C", "2024-01-02"), make_sale_row("D", "2024-01-03")
        ),
        folder,
    )
    Path(folder, "year=2024/month=1/day=1/load_metadata").write_text(
        "a marker, not data"
    )

    target = str(tmp_path / "repaired")
    assert repair_column_types(spark, folder, target, paths_at_once=3).count() == 2
    assert values(read_processed(spark, target), "day", "age") == [
        (1, 41),
        (2, 30),
        (2, 41),
        (3, 30),
    ]


def test_unreadable_files_are_detected_by_content(spark, folder):
    write_partitioned(make_sales_df(spark, make_sale_row()), folder)
    (valid_file,) = Path(folder).rglob("*.parquet")
    valid_bytes = valid_file.read_bytes()
    partition_folder = valid_file.parent
    contents = {
        "half.parquet": valid_bytes[: len(valid_bytes) // 2],
        "pages.parquet": valid_bytes[:4] + bytes(200) + valid_bytes[204:],
        "text.parquet": b"plain text",
        "zero.parquet": b"",
        "corrupt.parquet": valid_bytes,
        "notes.txt": b"not checked",
    }
    for name, content in contents.items():
        (partition_folder / name).write_bytes(content)
    pq.write_table(
        pq.read_schema(valid_file).empty_table(), partition_folder / "hollow.parquet"
    )
    Path(folder, "stray.parquet").write_bytes(b"outside every partition")
    mtimes = get_parquet_mtimes(folder)

    prefix = "year=2024/month=1/day=15"
    assert dict(values(unreadable_files(spark, folder))) == {
        **{
            f"{prefix}/{name}.parquet": "corrupt"
            for name in ("half", "pages", "text", "zero")
        },
        f"{prefix}/hollow.parquet": "no_rows",
        "stray.parquet": "corrupt",
    }
    assert get_parquet_mtimes(folder) == mtimes
