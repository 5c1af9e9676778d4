"""Tests for batch loads, nightly refreshes and corrections, including failure recovery."""

import os
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    get_parquet_mtimes,
    day,
    make_raw_row,
    make_raw_df,
    make_sale_row,
    make_sales_df,
    table,
    values,
    write_files,
)
from tests.interruptions import Stopped, fail_on_move
from tillbook.plans.conformed import publish_conformed_table, standardize_values
from tillbook.plans.corrections import (
    MergeReport,
    deduplicate_folder,
    deduplicate_table,
    reload_period,
    repair_misplaced_rows,
    upsert_corrections,
)
from tillbook.plans.crawl import crawl_processed_zone, crawl_raw_zone
from tillbook.plans.dashboards import publish_report_pack
from tillbook.plans.load import run_etl
from tillbook.plans.maintenance import compact_partitions, repair_column_types
from tillbook.plans.nightly import nightly_refresh
from tillbook.plans.queries import load_row_count
from tillbook.quality.audit import BAD_LINES, HEADER_DRIFT, REJECTED_ROWS, read_audit
from tillbook.schema import VOCABULARY_SCHEMA, IntegrityError, SchemaError
from tillbook.sources.commits import SUPERSEDED_FOLDER, CommitLog
from tillbook.sources.parquet import read_processed, write_partitioned


def read_transaction_ids(spark, folder: str) -> list[str]:
    return values(read_processed(spark, folder), "transaction_id")


def test_load_appends_snappy_partitions_with_all_source_columns(
    spark, folder, database
):
    raw_df = make_raw_df(
        spark,
        make_raw_row("A"),
        make_raw_row("A"),
        make_raw_row("B", date="2024-02-01"),
        make_raw_row("C", date="n/a"),
    )
    raw_df.withColumn(" Cashier Note", F.lit(" hi ")).write.saveAsTable(
        f"{database}.raw"
    )

    assert run_etl(spark, database, "raw", folder) == 2
    files = sorted(get_parquet_mtimes(folder))
    assert [file.rpartition("/")[0] for file in files] == [
        "year=2024/month=1/day=15",
        "year=2024/month=2/day=1",
    ]
    assert (
        pq.read_metadata(Path(folder, files[0])).row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert (
        values(read_processed(spark, folder), "cashier_note", "source_file")
        == [("hi", "a.csv")] * 2
    )

    run_etl(spark, database, "raw", folder)
    assert read_transaction_ids(spark, folder) == ["A", "A", "B", "B"]


def test_dry_run_counts_rows_to_load(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        make_raw_row("A"),
        make_raw_row(" A "),
        make_raw_row("B", total_amount="void"),
        make_raw_row("C", date="n/a"),
    )
    raw_df.write.parquet(str(tmp_path / "raw_zone.parquet"))
    assert values(load_row_count(spark, str(tmp_path))) == [(2,)]


def test_lineage_uses_first_source_file_for_duplicates(spark, folder, database):
    make_raw_df(
        spark, make_raw_row(source_file="b.csv"), make_raw_row(source_file="a.csv ")
    ).write.saveAsTable(f"{database}.raw")
    run_etl(spark, database, "raw", folder, processed_date=day("2025-01-13"))
    assert values(read_processed(spark, folder), "processed_date", "data_source") == [
        (day("2025-01-13"), "a.csv")
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder):
    skewed_df = spark.range(1_200_000, numPartitions=12).select(
        F.md5(F.col("id").cast("string")).alias("text"),
        F.least(F.col("id") % 6, F.lit(3)).alias("key"),
    )
    assert write_partitioned(skewed_df, folder, ["key"]) == 1_200_000
    assert sum(file.startswith("key=3/") for file in get_parquet_mtimes(folder)) > 1


def test_commit_is_atomic_on_failure_at_any_step(spark, tmp_path):
    initial_df = make_sales_df(
        spark,
        make_sale_row("old", "2024-01-01"),
        make_sale_row("gone", "2024-01-02"),
        make_sale_row("kept", "2024-01-03"),
    )
    updates_df = make_sales_df(
        spark,
        make_sale_row("new", "2024-01-01"),
        make_sale_row("added", "2024-01-03"),
        make_sale_row("late", "2024-02-01"),
    )
    for step in count():
        folder = str(tmp_path / str(step))
        write_partitioned(initial_df, folder)
        move_counter = count()
        try:
            with fail_on_move(lambda target: next(move_counter) == step):
                CommitLog(spark, folder).commit(
                    "test", updates_df, replace=[(2024, 1, 1), (2024, 1, 2)]
                )
            break
        except Stopped:
            is_committed = CommitLog(spark, folder).latest("test") is not None
        assert is_committed == (step > 0)
        assert read_transaction_ids(spark, folder) == (
            ["added", "kept", "late", "new"]
            if is_committed
            else ["gone", "kept", "old"]
        )
    assert step > 5


def test_nightly_refresh_loads_each_file_once(spark, tmp_path, folder, database):
    write_partitioned(make_sales_df(spark, make_sale_row("A")), folder)
    raw_folder = write_files(
        tmp_path / "raw",
        {
            "2024/01/a.csv": [
                CSV_HEADER,
                make_csv_line("A"),
                make_csv_line("B"),
                make_csv_line("B"),
            ]
        },
    )
    initial_run = nightly_refresh(spark, raw_folder, folder, database)
    assert (
        initial_run.rows_loaded,
        values(initial_run.table.read(), "transaction_id"),
    ) == (2, ["A", "A", "B"])

    noop_run = nightly_refresh(spark, raw_folder, folder, database)
    assert (noop_run.rows_loaded, noop_run.partitions_added) == (0, 0)

    write_files(
        raw_folder,
        {
            "2024/02/b.csv": [
                CSV_HEADER + ",Till",
                make_csv_line("C", date="2023-12-31") + ",7",
            ]
        },
    )
    incremental_run = nightly_refresh(spark, raw_folder, folder, database)
    assert (
        incremental_run.rows_loaded,
        incremental_run.partitions_added,
        incremental_run.columns_added,
    ) == (1, 1, ["till"])
    assert values(
        incremental_run.table.read().filter("year = 2023"), "transaction_id", "till"
    ) == [("C", "7")]


def test_redelivered_file_loads_only_new_records(spark, tmp_path, folder, database):
    raw_folder = write_files(
        tmp_path / "raw",
        {"a.csv": [CSV_HEADER, make_csv_line("A"), make_csv_line("B")]},
    )
    nightly_refresh(spark, raw_folder, folder, database)
    os.utime(f"{raw_folder}/a.csv", (1, 1))
    assert nightly_refresh(spark, raw_folder, folder, database).rows_loaded == 0

    extended_lines = [
        CSV_HEADER,
        make_csv_line("A"),
        make_csv_line("B"),
        make_csv_line("C", date="2024-02-02"),
    ]
    write_files(
        raw_folder,
        {"a.csv": extended_lines, "other.csv": [CSV_HEADER, make_csv_line("A")]},
    )
    with patch(
        "tillbook.sources.listing.walk_files",
        side_effect=AssertionError("The processed folder was listed"),
    ):
        report = nightly_refresh(spark, raw_folder, folder, database)
    assert values(report.table.read(), "transaction_id") == ["A", "A", "B", "C"]


def test_audit_counts_each_line_once_across_retries_and_redeliveries(
    spark, tmp_path, folder, database
):
    write_partitioned(
        make_sales_df(spark, make_sale_row("A"), make_sale_row("A")), folder
    )
    lines = [
        CSV_HEADER,
        make_csv_line("A"),
        make_csv_line("B"),
        make_csv_line("B"),
        "",
        "cut,short",
        CSV_HEADER,
        make_csv_line("", date="n/a"),
    ]
    lines_with_source = [
        CSV_HEADER + ",Data Source",
        make_csv_line("B") + ",web",
        make_csv_line("C", total_amount="0") + ", app",
    ]
    files = {
        "a.csv": lines,
        "b.csv": lines_with_source,
        "header.csv": ["transaction_id,note"],
    }
    raw_folder = write_files(tmp_path / "raw", files)
    audit_folder = str(tmp_path / "audit")

    def run_refresh():
        return nightly_refresh(
            spark, raw_folder, folder, database, day("2025-01-13"), audit_folder
        )

    with pytest.raises(Stopped), fail_on_move(
        lambda target: target.endswith("audit.done")
    ):
        run_refresh()
    write_files(raw_folder, files)
    processed_df = run_refresh().table.read().filter("processed_date = '2025-01-13'")

    assert values(processed_df, "transaction_id", "data_source") == [
        ("A", "a.csv"),
        ("B", "a.csv"),
        ("C", "app"),
    ]
    assert values(
        read_audit(spark, audit_folder).drop("processed_date", "checksum", "load_id")
    ) == [
        ("a.csv", 7, 1, 1, 2, 1, 2, 1, 20, 0, 0),
        ("b.csv", 2, 0, 0, 0, 1, 1, 0, None, 1, 0),
        ("header.csv", 0, 0, 0, 0, 0, 0, 0, None, 1, 8),
    ]
    assert values(read_audit(spark, audit_folder, BAD_LINES), "line_no", "reason") == [
        (6, "too_few_fields")
    ]
    assert values(read_audit(spark, audit_folder, REJECTED_ROWS), "reasons") == [
        "bad_date",
        "missing_transaction_id,bad_date",
    ]
    added_columns_df = read_audit(spark, audit_folder, HEADER_DRIFT).filter(
        "change = 'added'"
    )
    assert values(added_columns_df, "column_name") == ["data_source", "note"]


def test_nightly_refresh_writes_nothing_on_row_count_mismatch(
    spark, tmp_path, folder, database
):
    raw_folder = write_files(
        tmp_path / "raw", {"a.csv": [CSV_HEADER, make_csv_line("A")]}
    )
    os.utime(f"{raw_folder}/a.csv", (1, 1))
    crawl_raw_zone(spark, raw_folder, database)
    write_files(
        raw_folder, {"a.csv": [CSV_HEADER, make_csv_line("A").replace(",", ";")]}
    )
    os.utime(f"{raw_folder}/a.csv", (1, 1))
    with pytest.raises(IntegrityError, match="a.csv"):
        nightly_refresh(
            spark, raw_folder, folder, database, audit_folder=str(tmp_path / "audit")
        )
    assert get_parquet_mtimes(folder) == {}


def test_temporarily_missing_file_is_not_reloaded(spark, tmp_path, folder, database):
    raw_folder = write_files(
        tmp_path / "raw", {"a.csv": [CSV_HEADER, make_csv_line("A")]}
    )
    nightly_refresh(spark, raw_folder, folder, database)
    Path(raw_folder, "a.csv").rename(tmp_path / "away.csv")
    nightly_refresh(
        spark,
        write_files(raw_folder, {"b.csv": [CSV_HEADER, make_csv_line("B")]}),
        folder,
        database,
    )
    (tmp_path / "away.csv").rename(Path(raw_folder, "a.csv"))
    assert values(
        nightly_refresh(spark, raw_folder, folder, database).table.read(),
        "transaction_id",
    ) == ["A", "B"]


def test_rewritten_folder_can_replace_original(spark, tmp_path, folder, database):
    raw_folder = write_files(
        tmp_path / "raw", {"a.csv": [CSV_HEADER, make_csv_line("A")]}
    )
    nightly_refresh(spark, raw_folder, folder, database)
    for rewrite in (compact_partitions, repair_column_types, deduplicate_folder):
        source_folder = folder
        folder = str(tmp_path / rewrite.__name__)
        rewrite(spark, source_folder, folder)
    crawl_processed_zone(spark, folder, database, repoint=True)
    write_files(
        raw_folder,
        {
            "a.csv": [CSV_HEADER, make_csv_line("A")],
            "b.csv": [CSV_HEADER, make_csv_line("B")],
        },
    )
    assert values(
        nightly_refresh(spark, raw_folder, folder, database).table.read(),
        "transaction_id",
    ) == ["A", "B"]


@pytest.mark.parametrize(
    "step", ["crawl.cleared", "nightly.staged", "day=16", "nightly.done"]
)
def test_nightly_refresh_recovers_after_failure(
    spark, tmp_path, folder, database, step
):
    lines = [CSV_HEADER, make_csv_line("A"), make_csv_line("B", date="2024-01-16")]
    raw_folder = write_files(tmp_path / "raw", {"2024/01/a.csv": lines})
    with pytest.raises(Stopped), fail_on_move(lambda target: target.endswith(step)):
        nightly_refresh(spark, raw_folder, folder, database)
    assert not spark.catalog.tableExists(f"{database}.processed_zone")
    assert values(
        nightly_refresh(spark, raw_folder, folder, database).table.read(),
        "transaction_id",
    ) == ["A", "B"]


def test_nightly_refresh_reports_missing_column_and_writes_nothing(
    spark, tmp_path, folder, database
):
    raw_folder = write_files(
        tmp_path / "raw",
        {"a.csv": [CSV_HEADER.replace("total_amount", "sum"), make_csv_line()]},
    )
    with pytest.raises(SchemaError, match="total_amount"):
        nightly_refresh(spark, raw_folder, folder, database)
    assert get_parquet_mtimes(folder) == {}


def test_upsert_replaces_all_duplicates_and_skips_unaffected_partitions(
    spark, folder, join_strategy
):
    existing_df = make_sales_df(
        spark,
        make_sale_row("moves", "2024-01-01"),
        make_sale_row("moves", "2024-01-02"),
        *[make_sale_row("neighbour", "2024-01-02", data_source="web")] * 2,
        make_sale_row("resent", "2024-01-15"),
        *[make_sale_row("doubled", "2024-01-20")] * 2,
    )
    write_partitioned(existing_df.withColumn("till", F.lit(7)), folder)
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(folder).items()
        if "day=15" in file
    }
    corrections_df = make_raw_df(
        spark,
        make_raw_row("moves", date="2024-01-09"),
        make_raw_row(
            "moves",
            date="2024-03-03",
            total_amount="void",
            delivery_date=day("2024-03-04"),
        ),
        make_raw_row("resent"),
        make_raw_row("doubled", date="2024-01-20"),
        make_raw_row("new"),
    )

    assert upsert_corrections(corrections_df, folder) == MergeReport(
        inserted=1, replaced=2, unchanged=1, partitions_rewritten=3
    )
    assert values(
        read_processed(spark, folder),
        "transaction_id",
        "day",
        "total_amount",
        "data_source",
        "till",
    ) == [
        ("doubled", 20, 10, None, None),
        ("moves", 3, None, None, None),
        *[("neighbour", 2, 10, "web", 7)] * 2,
        ("new", 15, 10, None, None),
        ("resent", 15, 10, None, 7),
    ]
    mtimes = get_parquet_mtimes(folder)
    assert (
        unaffected_mtimes.items() <= mtimes.items()
        and not Path(folder, "year=2024/month=1/day=1").exists()
    )
    assert len(list(Path(folder, SUPERSEDED_FOLDER).rglob("*.parquet"))) == 3

    assert upsert_corrections(corrections_df, folder) == MergeReport(
        inserted=0, replaced=0, unchanged=4, partitions_rewritten=0
    )
    assert get_parquet_mtimes(folder) == mtimes


def test_upsert_accepts_crawled_table_and_preserves_new_columns(
    spark, tmp_path, folder, database
):
    write_partitioned(
        make_sales_df(spark, make_sale_row("A"), make_sale_row("B")), folder
    )
    files = {
        "2024/01/t_20240116.csv": [CSV_HEADER, make_csv_line("A", total_amount="1")],
        "2024/01/t_20240117.csv": [
            CSV_HEADER + ",Note",
            make_csv_line("A", total_amount="2") + ",",
            make_csv_line("B") + ",ok",
        ],
    }
    crawled_df = crawl_raw_zone(
        spark, write_files(tmp_path / "raw", files), database
    ).table.read()
    assert upsert_corrections(crawled_df, folder, day("2024-02-01")).replaced == 2
    processed_df = read_processed(spark, folder)
    assert values(processed_df, "transaction_id", "total_amount", "note") == [
        ("A", 2, None),
        ("B", 10, "ok"),
    ]
    assert set(values(processed_df, "processed_date", "data_source")) == {
        (day("2024-02-01"), "2024/01/t_20240117.csv")
    }


def test_repair_moves_misplaced_rows_to_correct_partitions_after_failure(
    spark, folder, database
):
    misplaced_rows = [make_sale_row("M", "2024-01-02", day=9)] * 2 + [
        make_sale_row("N", "2024-03-01", month=1, day=5)
    ]
    write_partitioned(
        make_sales_df(
            spark,
            *misplaced_rows,
            *(make_sale_row("S", f"2024-01-0{n}", "1") for n in (1, 2, 5)),
        ),
        folder,
    )
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(folder).items()
        if "day=1/" in file or "day=2/" in file
    }
    with pytest.raises(Stopped), fail_on_move(
        lambda target: target.endswith(".staged")
    ):
        repair_misplaced_rows(spark, folder, database)

    assert values(repair_misplaced_rows(spark, folder, database).drop("year")) == [
        (1, 1, 1, 0, 0, 1, 1),
        (1, 2, 1, 0, 2, 3, 21),
        (1, 5, 2, 1, 0, 1, 1),
        (1, 9, 2, 2, 0, 0, None),
        (3, 1, 0, 0, 1, 1, 10),
    ]
    mtimes = get_parquet_mtimes(folder)
    assert (
        unaffected_mtimes.items() <= mtimes.items()
        and spark.sql(f"SHOW PARTITIONS {database}.processed_zone").count() == 4
    )
    assert set(values(repair_misplaced_rows(spark, folder, database), "moved_in")) == {
        0
    }
    assert get_parquet_mtimes(folder) == mtimes


def test_conformed_table_standardizes_values_and_lists_changed_columns(
    spark, folder, database
):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", gender=" m ", age=0, product_category="boks"),
        *[make_sale_row("B", gender=None, age=None)] * 2,
        make_sale_row("C", gender="FEMALE\t", age=999, product_category="Groceries"),
    )
    vocabulary_df = table(spark, VOCABULARY_SCHEMA, [("Books",)])
    columns = ("gender", "age", "product_category", "in_vocabulary")
    conformed_df = publish_conformed_table(
        sales_df, vocabulary_df, database, folder
    ).read()
    assert values(conformed_df, "transaction_id", *columns, "changed_columns") == [
        ("A", "Male", None, "Books", True, "gender,age,product_category"),
        *[("B", None, None, "Books", True, "")] * 2,
        ("C", None, 999, "Groceries", False, "gender"),
    ]
    assert set(
        values(standardize_values(conformed_df, vocabulary_df), "changed_columns")
    ) == {""}


def test_interrupted_upsert_loses_no_rows(spark, folder):
    write_partitioned(
        make_sales_df(
            spark, make_sale_row("A", amount="1"), make_sale_row("B", amount="2")
        ),
        folder,
    )
    corrections_df = make_raw_df(spark, make_raw_row("A", total_amount="3"))
    with pytest.raises(Stopped), fail_on_move(
        lambda target: target.endswith(".cleared")
    ):
        upsert_corrections(corrections_df, folder)
    upsert_corrections(corrections_df, folder)
    assert values(read_processed(spark, folder), "transaction_id", "total_amount") == [
        ("A", 3),
        ("B", 2),
    ]


def test_upsert_inserts_into_empty_target(spark, folder):
    assert (
        upsert_corrections(make_raw_df(spark, make_raw_row("A")), folder).inserted == 1
    )
    assert read_transaction_ids(spark, folder) == ["A"]


def test_reload_overwrites_only_requested_date_range(spark, folder):
    existing_rows = [
        make_sale_row("before", "2024-01-09"),
        make_sale_row("A", "2024-01-10"),
        make_sale_row("stale", "2024-01-11"),
    ] * 2
    write_partitioned(make_sales_df(spark, *existing_rows), folder)
    Path(folder, "year=2024/month=1").rename(Path(folder, "year=2024/month=01"))
    raw_df = make_raw_df(
        spark,
        make_raw_row("A", date="2024-01-10"),
        make_raw_row("B", date="2024-01-12"),
        make_raw_row("first seen earlier", date="2024-01-01"),
        make_raw_row("first seen earlier", date="2024-01-12"),
    )
    for _ in range(2):
        assert reload_period(raw_df, folder, day("2024-01-10"), day("2024-01-12")) == 2
        assert read_transaction_ids(spark, folder) == ["A", "B", "before", "before"]
    with pytest.raises(ValueError, match="before the first day"):
        reload_period(raw_df, folder, day("2024-01-12"), day("2024-01-10"))


def test_deduplication_writes_only_to_new_folder(spark, folder):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", "2024-02-01"),
        make_sale_row("A"),
        make_sale_row("A", data_source="web"),
        make_sale_row(""),
    )
    assert deduplicate_table(sales_df, folder) == 2
    deduplicated_df = read_processed(spark, folder)
    assert values(
        deduplicated_df, "transaction_id", "month", "data_source", "copies"
    ) == [
        ("", 1, None, 1),
        ("A", 1, "web", 3),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        deduplicate_table(deduplicated_df, folder)


def test_report_pack_overwrites_existing_rows(spark, folder, database):
    publish_report_pack(
        make_sales_df(spark, make_sale_row("A", "2023-05-01"), make_sale_row("B")),
        folder,
        database,
    )
    report_table = publish_report_pack(
        make_sales_df(
            spark, make_sale_row("B"), make_sale_row("C", amount="30", gender=None)
        ),
        folder,
        database,
    )
    assert values(
        report_table.read(),
        "year",
        "dimension",
        "group_value",
        "transactions",
        "customers",
        "revenue_share",
    ) == [
        (2024, "age_group", "25-34", 2, 1, 1.0),
        (2024, "gender", None, 1, 1, 0.75),
        (2024, "gender", "Female", 1, 1, 0.25),
        (2024, "product_category", "Books", 2, 1, 1.0),
        (2024, "total", "total", 2, 1, 1.0),
    ]
