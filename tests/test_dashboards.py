"""Tests for shuffle volume and partition sizing in the monthly reports, using synthetic sales data."""

from tests.builders import make_sale_row, make_sales_df, values
from tests.metrics import measured
from tillbook.reports.findings import monthly_report_pack
from tillbook.sources import parquet
from tillbook.workspace import materialize_to_folder


def test_sales_are_shuffled_once_for_all_dimensions(spark):
    sales_df = make_sales_df(
        spark, *(make_sale_row(customer_id=f"C{n}") for n in range(5000))
    )
    with measured(spark) as metrics:
        assert (
            values(monthly_report_pack(sales_df), "customers", "revenue_share")
            == [(5000, 1)] * 4
        )
    assert 5000 <= metrics.shuffled_rows < 7500


def test_shuffle_partition_count_scales_with_input_size(spark, folder, monkeypatch):
    monkeypatch.setattr(parquet, "_STORED_BYTES_PER_TASK", 1)
    sales_df = materialize_to_folder(make_sales_df(spark, make_sale_row()), folder)
    assert (
        parquet.estimate_shuffle_partitions(sales_df.union(sales_df))
        >= 2 * parquet.estimate_shuffle_partitions(sales_df) - 1
        > 1000
    )
