"""Tests for data quality audits of raw and processed rows."""

import string
from decimal import Decimal

import pytest

from tests.brute_force import edit_distance, sigma_clip
from tests.builders import (
    day,
    make_raw_row,
    make_raw_df,
    make_sale_row,
    make_sales_df,
    table,
    values,
)
from tests.comparison import assert_same_rows, fetch_rows
from tillbook.quality import loads, queries
from tillbook.quality.outliers import amount_outlier_limits
from tillbook.quality.stored_rows import amount_mismatch_audit, quality_report
from tillbook.schema import VOCABULARY_SCHEMA, IntegrityError


def test_rejected_rows_preserve_raw_values_and_list_all_reasons(spark, folder):
    raw_df = make_raw_df(
        spark,
        make_raw_row(None, date=" 2024-02-30 ", customer_id=None, total_amount=None),
        make_raw_row(" B ", date=None),
        make_raw_row("accepted", customer_id=" ", total_amount="void"),
    )
    assert values(
        loads.quarantine_rejected_rows(raw_df, folder),
        "transaction_id",
        "date",
        "reasons",
    ) == [
        (
            None,
            " 2024-02-30 ",
            "missing_transaction_id,bad_date,missing_customer_id,missing_total_amount",
        ),
        (" B ", None, "missing_date"),
    ]


def test_quarantine_detects_rows_dropped_without_rejection_reason(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(loads, "clean_transactions", lambda raw_df: raw_df.limit(0))
    with pytest.raises(IntegrityError):
        loads.quarantine_rejected_rows(make_raw_df(spark, make_raw_row()), folder)


def test_reconciliation_counts_all_rows_by_exact_file_name(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row("A", source_file="b.csv"),
        *[make_raw_row("A", source_file="a.csv ")] * 2,
        make_raw_row("B", source_file="a.csv", total_amount="0"),
        make_raw_row(None, source_file="c.csv"),
    )
    assert values(loads.reconcile_load(raw_df)) == [
        ("a.csv", 1, 0, 0, 1, None),
        ("a.csv ", 2, 0, 1, 1, 10),
        ("b.csv", 1, 0, 1, 0, None),
        ("c.csv", 1, 1, 0, 0, None),
    ]


def test_conflicting_duplicates_use_null_safe_comparison_of_cleaned_values(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row("same", quantity="+2", age=None),
        make_raw_row("same", total_amount=" 10.001", age="unknown"),
        *[make_raw_row("differs", gender=None, age=None)] * 2,
        make_raw_row("differs", age=None, total_amount="11"),
    )
    assert values(loads.conflicting_duplicates(raw_df)) == [
        ("differs", 3, 2, "gender,total_amount")
    ]


def test_late_arrivals_are_reported_per_delivery_date(spark):
    dates = [
        "2024-01-15",
        " 2024-01-15",
        "2024-01-14",
        "2024-01-16",
        "2024-01-17",
        "n/a",
        None,
    ]
    undated_row = make_raw_row(date="", delivery_date=day("2024-01-17"))
    assert values(
        loads.late_arrival_report(
            make_raw_df(
                spark, undated_row, *[make_raw_row(date=date) for date in dates]
            )
        )
    ) == [
        (day("2024-01-16"), 7, 5, 1, 1, 4, 2),
        (day("2024-01-17"), 1, 0, 0, 0, 0, None),
    ]


def test_quality_report_includes_all_rules_for_empty_table(spark):
    report_df = quality_report(
        make_sales_df(spark), table(spark, VOCABULARY_SCHEMA, [])
    )
    assert values(report_df, "violations", "total_rows") == [(0, 0)] * 12


def test_expected_amount_does_not_overflow(spark):
    max_quantity = 2**31 - 1
    max_price = Decimal("99999999.99")
    sales_df = make_sales_df(
        spark,
        make_sale_row(quantity=max_quantity, price_per_unit=max_price),
        make_sale_row(),
        make_sale_row(quantity=None, amount="1"),
    )
    audit_df = amount_mismatch_audit(sales_df)
    assert values(audit_df, "expected_amount", "difference") == [
        (max_quantity * max_price, 10 - max_quantity * max_price)
    ]


def test_unknown_category_suggestions_match_brute_force(spark, data_dir):
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    entries = [entry for (entry,) in fetch_rows(data_dir, "FROM category_vocabulary")]
    unknown_categories_sql = """SELECT product_category, count(*), sum(total_amount)
                 FROM processed_zone ANTI JOIN category_vocabulary USING (product_category) GROUP BY ALL"""
    expected = []
    for row in fetch_rows(data_dir, unknown_categories_sql):
        lowercase_category = row[0].translate(lowercase_map)
        distance, entry = min(
            (edit_distance(lowercase_category, entry.translate(lowercase_map)), entry)
            for entry in entries
        )
        expected.append(
            (*row, entry, distance) if distance <= 2 else (*row, None, None)
        )
    assert_same_rows(
        queries.match_unknown_categories(spark, data_dir).collect(), expected
    )


def test_outlier_limits_match_in_memory_sigma_clipping_per_category(spark, data_dir):
    amounts_sql = "SELECT product_category, list(total_amount) FROM processed_zone WHERE total_amount > 0 GROUP BY ALL"
    expected = [
        (category, *sigma_clip(amounts))
        for category, amounts in fetch_rows(data_dir, amounts_sql)
    ]
    assert_same_rows(queries.amount_outlier_limits(spark, data_dir).collect(), expected)


def test_outlier_limits_handle_boundary_values_and_max_passes(spark, join_strategy):
    amounts_by_category = {
        "constant": ["7"] * 5,
        "exactly three deviations": ["99999990"] * 9 + ["99999999"],
        "just beyond": ["1"] * 10 + ["2"],
        "one more each pass": ["1"] * 40 + ["1.01", "1.1", "2", "100", "90000000"],
    }
    rows = [
        make_sale_row(product_category=category, amount=amount)
        for category, amounts in amounts_by_category.items()
        for amount in amounts
    ]
    rows += [
        make_sale_row(product_category="nothing positive", amount=amount)
        for amount in ("0", "-1", None)
    ]
    expected = [
        (category, *sigma_clip(list(map(Decimal, amounts)), max_passes=3))
        for category, amounts in amounts_by_category.items()
    ]
    assert [row[1] for row in expected] == [0, 0, 1, 3]
    assert_same_rows(
        amount_outlier_limits(make_sales_df(spark, *rows), max_passes=3).collect(),
        expected,
    )
