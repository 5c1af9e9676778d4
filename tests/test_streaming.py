"""Tests that streaming jobs produce the same tables regardless of batching, interruptions and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    get_parquet_mtimes,
    day,
    parse_timestamp,
    make_raw_row,
    make_raw_df,
    make_sale_row,
    make_sales_df,
    table,
    values,
    write_files,
)
from tests.interruptions import fail_on_move
from tillbook.plans.corrections import MergeReport, upsert_corrections
from tillbook.schema import REQUESTS_SCHEMA, IntegrityError
from tillbook.sources.parquet import read_processed, write_partitioned
from tillbook.streaming.incremental import (
    incremental_load,
    merge_raw_folder,
    get_new_transactions,
)
from tillbook.streaming.summaries import (
    stream_customer_totals,
    stream_daily_sales,
    stream_quality_monitor,
    stream_request_rates,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


def write_delivery(spark, inbox: str, date: str, *rows: dict) -> None:
    write_partitioned(
        make_raw_df(spark, *[row | {"delivery_date": day(date)} for row in rows]),
        inbox,
        ["delivery_date"],
    )


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_incremental_load_appends_new_transactions_exactly_once(
    spark, inbox, folder, tmp_path
):
    checkpoint_dir = tmp_path / "bookmark"

    def load() -> int:
        return incremental_load(spark, inbox, folder, str(checkpoint_dir))

    write_partitioned(
        make_sales_df(spark, make_sale_row("stored", "2020-01-01", "1")), folder
    )
    initial_mtimes = get_parquet_mtimes(folder)
    write_delivery(
        spark,
        inbox,
        "2024-01-16",
        make_raw_row("stored"),
        make_raw_row("A", total_amount="9"),
        make_raw_row("B", date="n/a"),
    )
    write_delivery(spark, inbox, "2024-01-17", make_raw_row("A", total_amount="2"))
    assert (load(), load()) == (1, 0)

    write_delivery(
        spark,
        inbox,
        "2024-01-18",
        make_raw_row("A", date="2001-01-01"),
        make_raw_row("B", date="1970-01-01"),
    )
    with pytest.raises(StreamingQueryException), fail_on_move(
        lambda target: "year=1970" in target
    ):
        load()
    load()
    remove_last_commit(checkpoint_dir)
    assert load() == 0

    rows = values(
        read_processed(spark, folder), "transaction_id", "year", "total_amount"
    )
    assert rows == [("A", 2024, 9), ("B", 1970, 10), ("stored", 2020, 1)]
    assert initial_mtimes.items() <= get_parquet_mtimes(folder).items()


def test_skips_existing_ids_even_when_target_has_duplicates(spark, join_strategy):
    existing_df = make_sales_df(spark, *[make_sale_row("A")] * 20, make_sale_row(""))
    new_df = get_new_transactions(
        make_raw_df(spark, make_raw_row("A"), make_raw_row(" "), make_raw_row("a")),
        existing_df,
    )
    assert values(new_df, "transaction_id") == ["a"]


def test_incremental_load_parses_csv_like_the_crawler(spark, inbox, folder, tmp_path):
    def load() -> int:
        return incremental_load(
            spark, inbox, folder, str(tmp_path / "bookmark"), "csv", day("2025-01-13")
        )

    quoted_line = make_csv_line("A", product_category='"Bed, ""Bath"""')
    files = {
        "a b.csv": [CSV_HEADER, quoted_line],
        "b.csv.tmp": [CSV_HEADER, make_csv_line("B")],
    }
    write_files(f"{inbox}/delivery_date=2024-01-16", files)
    assert load() == 1
    assert values(read_processed(spark, folder), "product_category", "source_file") == [
        ('Bed, "Bath"', "a b.csv")
    ]

    reordered_header = (
        CSV_HEADER.replace("gender,age", "age,gender").replace("_", " ").title()
        + ",Till"
    )
    decimal_comma_line = make_csv_line("D", price_per_unit="4,99", total_amount="4,99")
    file_name = "2024/12/transactions_20241223.csv"
    write_files(
        inbox,
        {
            file_name: [
                reordered_header,
                make_csv_line("C", gender="41", age="Male") + ",7",
                decimal_comma_line + ",7",
            ]
        },
    )
    assert (load(), load()) == (1, 0)
    loaded_df = read_processed(spark, folder).filter("transaction_id = 'C'")
    assert values(loaded_df, "age", "gender", "till", "delivery_date") == [
        (41, "Male", "7", day("2024-12-24"))
    ]
    assert values(loaded_df, "processed_date", "data_source") == [
        (day("2025-01-13"), file_name)
    ]


def test_daily_sales_deduplicate_transactions_and_include_late_data(
    spark, inbox, folder
):
    zero_amount_row = make_raw_row("N", date="2023-05-05", total_amount="0")
    write_delivery(
        spark,
        inbox,
        "2024-01-16",
        make_raw_row("A"),
        make_raw_row("A", total_amount="4"),
        zero_amount_row,
    )
    stream_daily_sales(spark, inbox, folder)
    old_partition_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(folder).items()
        if "year=2023" in file
    }

    write_delivery(
        spark,
        inbox,
        "2024-06-01",
        make_raw_row("A", date="2024-01-01"),
        make_raw_row("B"),
    )
    with pytest.raises(StreamingQueryException), fail_on_move(
        lambda target: target == "year=2024/month=1"
    ):
        stream_daily_sales(spark, inbox, folder)
    expected = [
        (day("2023-05-05"), "Books", 1, None),
        (day("2024-01-15"), "Books", 2, 14),
    ]
    assert values(stream_daily_sales(spark, inbox, folder)) == expected

    remove_last_commit(Path(folder, "_bookmark"))
    assert values(stream_daily_sales(spark, inbox, folder)) == expected
    assert (
        old_partition_mtimes
        and old_partition_mtimes.items() <= get_parquet_mtimes(folder).items()
    )


def test_customer_totals_count_duplicate_rows_but_not_replayed_batches(
    spark, inbox, folder
):
    write_partitioned(
        make_sales_df(
            spark,
            make_sale_row("A", "2024-03-01"),
            make_sale_row("B", customer_id="C2", amount=None),
        ),
        inbox,
    )
    stream_customer_totals(spark, inbox, folder, max_files_per_batch=1)
    remove_last_commit(Path(folder, "_bookmark"))

    write_partitioned(
        make_sales_df(
            spark,
            make_sale_row("C"),
            make_sale_row("C"),
            make_sale_row("D", "2019-01-01"),
        ),
        inbox,
    )
    assert values(stream_customer_totals(spark, inbox, folder)) == [
        (2019, "C1", 1, 10, day("2019-01-01")),
        (2024, "C1", 3, 30, day("2024-03-01")),
        (2024, "C2", 1, None, day("2024-01-15")),
    ]


def test_customer_totals_append_small_batches_and_compact_later(spark, inbox, folder):
    def append_and_aggregate(*customers: str) -> list:
        write_partitioned(
            make_sales_df(
                spark, *[make_sale_row(customer_id=customer) for customer in customers]
            ),
            inbox,
        )
        return values(
            stream_customer_totals(spark, inbox, folder, fold_every=3),
            "customer_id",
            "transactions",
        )

    append_and_aggregate("C1", "C2")
    initial_mtimes = get_parquet_mtimes(folder)
    assert (
        append_and_aggregate("C1") == [("C1", 2), ("C2", 1)]
        and initial_mtimes.items() < get_parquet_mtimes(folder).items()
    )
    assert (
        append_and_aggregate("C1") == [("C1", 3), ("C2", 1)]
        and read_processed(spark, folder).count() == 2
    )


def test_customer_totals_raise_on_rewritten_partitions(spark, inbox, folder, tmp_path):
    write_partitioned(
        make_sales_df(spark, make_sale_row("A"), make_sale_row("B")), inbox
    )
    stream_customer_totals(spark, inbox, folder)
    upsert_corrections(make_raw_df(spark, make_raw_row("A", total_amount="15")), inbox)
    with pytest.raises(IntegrityError, match="rebuild"):
        stream_customer_totals(spark, inbox, folder)
    assert values(
        stream_customer_totals(spark, inbox, str(tmp_path / "anew")),
        "transactions",
        "spending",
    ) == [(2, 25)]


def test_redelivered_csv_file_is_not_counted_twice(spark, inbox, folder):
    file_name = "2024/12/transactions_20241223.csv"
    for lines in (
        [make_csv_line("A")],
        [make_csv_line("A"), make_csv_line("B", date="n/a")],
    ):
        write_files(inbox, {file_name: [CSV_HEADER, *lines]})
        metrics_df = stream_quality_monitor(spark, inbox, folder, file_format="csv")
    assert values(metrics_df) == [(day("2024-12-24"), file_name, 2, 1, 0.5, True)]


def test_merge_prefers_latest_file_regardless_of_arrival_order(
    spark, inbox, folder, database, tmp_path
):
    def merge(processed_date: str = "2025-01-13") -> MergeReport:
        return merge_raw_folder(
            spark,
            inbox,
            folder,
            database,
            str(tmp_path / "bookmark"),
            day(processed_date),
        )[1]

    write_partitioned(
        make_sales_df(
            spark,
            make_sale_row("A", "2024-01-01"),
            *[make_sale_row("S", "2023-05-05")] * 2,
        ),
        folder,
    )
    old_partition_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(folder).items()
        if "year=2023" in file
    }
    newer_files = {
        "2024/12/t_20241224.csv": [
            CSV_HEADER + ",Till",
            make_csv_line("A", total_amount="7") + ", 3 ",
        ]
    }
    older_files = {
        "2024/12/_t_20241223.csv": [
            CSV_HEADER + ",data_source",
            make_csv_line("A", age="1") + ",",
            make_csv_line("B") + ",web",
        ]
    }
    write_files(inbox, newer_files)
    with pytest.raises(StreamingQueryException), fail_on_move(
        lambda target: target.endswith("upsert.cleared")
    ):
        merge()
    write_files(inbox, older_files)
    assert merge() == MergeReport(
        inserted=1, replaced=0, unchanged=1, partitions_rewritten=0
    )

    mtimes = get_parquet_mtimes(folder)
    write_files(inbox, newer_files | older_files)
    assert (merge("2025-02-02").unchanged, merge().unchanged) == (2, 0)
    assert (
        old_partition_mtimes.items()
        <= mtimes.items()
        == get_parquet_mtimes(folder).items()
    )
    merged_df = spark.table(f"{database}.processed_zone")
    assert values(
        merged_df,
        "transaction_id",
        "total_amount",
        "processed_date",
        "data_source",
        "till",
    ) == [
        ("A", 7, day("2025-01-13"), "2024/12/t_20241224.csv", "3"),
        ("B", 10, day("2025-01-13"), "web", None),
        *[("S", 10, None, None, None)] * 2,
    ]
    assert spark.sql(f"SHOW PARTITIONS {database}.processed_zone").count() == 2


def test_alert_fires_above_five_percent_rejected_and_can_clear(spark, inbox, folder):
    write_delivery(
        spark,
        inbox,
        "2024-01-16",
        make_raw_row(None, date=None),
        *[make_raw_row()] * 18,
    )
    metrics_df = stream_quality_monitor(spark, inbox, folder)
    assert values(metrics_df, "row_count", "rejected_rows", "alert") == [(19, 1, True)]
    write_delivery(spark, inbox, "2024-01-16", make_raw_row(" "))
    assert values(stream_quality_monitor(spark, inbox, folder)) == [
        (day("2024-01-16"), "a.csv", 20, 1, 0.05, False)
    ]


def test_request_rates_accumulate_across_batches_by_wall_clock_hour(
    spark, inbox, folder
):
    def write_requests(*requests: tuple[str, str | None]) -> None:
        rows = [
            {"submitted_at": parse_timestamp(timestamp), "stakeholder_email": email}
            for timestamp, email in requests
        ]
        table(spark, REQUESTS_SCHEMA, rows).coalesce(1).write.parquet(
            inbox, mode="append"
        )

    write_requests(
        *[("2024-03-10 02:59:59", " A@Shop.example")] * 5, ("2024-12-31 23:00:00", "É")
    )
    write_requests(("2024-03-10 02:00:00", None))
    assert values(
        stream_request_rates(spark, inbox, folder), "request_count", "over_limit"
    ) == [(1, False), (5, False)]
    write_requests(
        ("2024-03-10 02:00:00", "a@shop.example"), ("2024-03-10 02:00:00", "  ")
    )
    assert values(stream_request_rates(spark, inbox, folder)) == [
        ("a@shop.example", parse_timestamp("2024-03-10 02:00:00"), 6, True),
        ("É", parse_timestamp("2024-12-31 23:00:00"), 1, False),
    ]
