"""Tests for computing multiple reports in one batch. All sales and requests are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.builders import day, make_sale_row, make_sales_df, table
from tests.comparison import assert_matches_sql
from tests.metrics import measured
from tillbook.questions import figures, queries
from tillbook.questions.custom import LABELS
from tillbook.schema import (
    DETAILED_REQUESTS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDERS_TABLE,
    PROCESSED_TABLE,
)

NEW_YEAR = day("2024-01-01")


def write_input_tables(spark, input_dir, sales_rows, order_lines, report_specs) -> str:
    requests = [
        dict(zip(LABELS, (True, *labels)), request_id=i)
        for i, labels in enumerate(report_specs)
    ]
    tables = {
        PROCESSED_TABLE: make_sales_df(spark, *sales_rows),
        ORDERS_TABLE: table(spark, ORDER_LINES_SCHEMA, order_lines),
        "detailed_requests": table(spark, DETAILED_REQUESTS_SCHEMA, requests),
    }
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), input_dir / f"{table_name}.parquet")
    return str(input_dir)


def test_customers_are_not_shuffled_once_per_period(spark, tmp_path):
    sales_rows = [
        make_sale_row(f"T{n}", "2024-01-02", str(n % 97), customer_id=f"C{n}")
        for n in range(10_000)
    ]
    report_specs = [
        (
            PROCESSED_TABLE,
            measure,
            dimension,
            "total",
            "none",
            day("2024-01-02"),
            NEW_YEAR + dt.timedelta(days),
            top_n,
        )
        for measure, dimension, top_n in [
            ("customers", "gender", 0),
            ("revenue", "customer_id", 2),
        ]
        for days in range(1, 31)
    ]
    input_dir = write_input_tables(spark, tmp_path, sales_rows, [], report_specs)
    with measured(spark) as metrics:
        results_df = queries.run_custom_reports(spark, input_dir)
    assert_matches_sql(results_df, queries.RUN_CUSTOM_REPORTS_SQL, input_dir)
    assert 0 < metrics.shuffled_rows + metrics.written_rows < 4 * len(sales_rows)


@pytest.mark.parametrize("crowded_rows", [300, 10**6])
def test_distinct_counts_and_customer_rankings_are_exact(
    spark, tmp_path, monkeypatch, crowded_rows
):
    monkeypatch.setattr(figures, "_CROWDED_ROWS", crowded_rows)
    choice = random.Random(7).choice
    customer_ids = ["shared"] * 60 + [
        "",
        "é",
        "Z",
        "z",
        "\uffff",
        "😀",
        *(f"C{n}" for n in range(150)),
    ]
    sales_rows = [
        make_sale_row(
            date=str(NEW_YEAR + dt.timedelta(choice(range(-40, 70)))),
            amount=choice([None, "-3.10", "0", "0.10", "0.20", "7"]),
            customer_id=choice(customer_ids),
            gender=choice([None, "", "Female", "Male"]),
            age=choice([None, 20, 31, 60]),
            product_category=choice(["Books", "Toys"]),
            quantity=choice([None, 1, 2]),
            price_per_unit=choice([None, Decimal("0.10"), Decimal("0.30")]),
        )
        | choice([{}] * 20 + [{"month": 1}, {"month": 13}])
        for _ in range(2000)
    ]
    order_lines = [
        row
        | {"sales_amount": row["total_amount"], "region": row["gender"]}
        | {"order_id": choice([None, 0, choice(range(200)), choice(range(200))])}
        | choice([{}] * 10 + [{"customer_id": None}, {"date": None}])
        for row in sales_rows
    ]
    periods = [
        "2024-01-01 2024-01-31",
        "2023-12-01 2024-02-29",
        "2024-01-10 2024-01-12",
        "2023-12-20 2024-02-03",
    ]
    report_specs = []
    for table_name, dimension in (
        (PROCESSED_TABLE, "gender"),
        (ORDERS_TABLE, "region"),
    ):
        supported_measures = [
            measure
            for measure, spec in figures.MEASURES.items()
            if spec.only_in in (None, table_name)
        ]
        groupings = [
            ("customer_id", "total"),
            ("customer_id", dimension),
            (dimension, "month"),
            ("total", "total"),
        ]
        for sort_measure, grouping, filter_label, period, top_n in product(
            supported_measures, groupings, ["none", f"{dimension}="], periods, [3, -2]
        ):
            report_specs.append(
                (
                    table_name,
                    ",".join([sort_measure, *supported_measures]),
                    *grouping,
                    filter_label,
                    *map(day, period.split()),
                    top_n,
                )
            )
        for grouping, top_n in product(
            [("customer_id", "total"), (dimension, "customer_id")], [0, 1, 5000]
        ):
            report_specs.append(
                (
                    table_name,
                    ",".join(supported_measures),
                    *grouping,
                    "none",
                    *map(day, periods[1].split()),
                    top_n,
                )
            )
    input_dir = write_input_tables(
        spark, tmp_path, sales_rows, order_lines, report_specs
    )
    assert_matches_sql(
        queries.run_custom_reports(spark, input_dir),
        queries.RUN_CUSTOM_REPORTS_SQL,
        input_dir,
    )
