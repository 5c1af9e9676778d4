"""Tests for cleaning and deduplicating raw rows."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import day, get_query_plan, make_raw_row, make_raw_df, table, values
from tillbook.operators.cleaning import (
    clean_transactions,
    is_rejected,
    normalize_columns,
)
from tillbook.operators.dedup import (
    dedup_by_key,
    deduplicate_keep_earliest,
    deduplicate_keep_latest,
)
from tillbook.plans.load import prepare_load
from tillbook.schema import REQUIRED_COLUMNS, TRANSACTION, SchemaError

DROPPED = "dropped"


def get_cleaned_values(spark, column: str, raw_values) -> dict:
    """Map each raw value of ``column`` to its cleaned value, or to ``DROPPED`` if its row is rejected."""
    rows = [
        make_raw_row(str(index), **{column: raw_value})
        for index, raw_value in enumerate(raw_values)
    ]
    cleaned_by_id = dict(
        values(clean_transactions(make_raw_df(spark, *rows)), "transaction_id", column)
    )
    return {
        raw_value: cleaned_by_id.get(str(index), DROPPED)
        for index, raw_value in enumerate(raw_values)
    }


def test_accepts_only_valid_zero_padded_iso_dates(spark):
    invalid_dates = [
        "2024-1-5",
        "2024-02-30",
        "2023-02-29",
        "2024-01-15 10:00:00",
        "2024-01-15\n",
        "\t2024-01-15",
    ]
    invalid_dates += [
        "01/15/2024",
        "20240115",
        "0000-01-01",
        "+2024-01-15",
        "２０２４-01-15",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid_dates, DROPPED) | {
        " 2024-02-29  ": day("2024-02-29"),
        "1582-10-10": day("1582-10-10"),
        "9999-12-31": day("9999-12-31"),
    }
    assert get_cleaned_values(spark, "date", expected) == expected


def test_invalid_amounts_become_null_without_dropping_rows(spark):
    invalid_amounts = [
        "abc",
        "NaN",
        "1e3",
        "$4.99",
        "4,99",
        "",
        "  ",
        ".",
        "5\n",
        "\t5",
        "0",
        "-5",
        "0.004",
    ]
    invalid_amounts += ["100000000", "99999999.995", "9" * 60]
    rounded_amounts = {
        "0.25": "0.25",
        "1.005": "1.01",
        "+3": "3",
        "7.": "7",
        ".5": "0.5",
        " 8 ": "8",
    }
    rounded_amounts |= {
        "99999999.994": "99999999.99",
        "1.004" + "9" * 50: "1.00",
        "0" * 50 + "2": "2",
    }
    expected = dict.fromkeys(invalid_amounts) | {
        raw_value: Decimal(amount) for raw_value, amount in rounded_amounts.items()
    }
    assert get_cleaned_values(spark, "total_amount", [*expected, None]) == expected | {
        None: DROPPED
    }


def test_quantity_must_be_positive_integer_but_age_has_no_range_check(spark):
    quantities = {"+3": 3, "007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2.0", "two", "0", "-1", "2147483648"]
    )
    assert get_cleaned_values(spark, "quantity", quantities) == quantities
    ages = {"-1": -1, "0": 0, "999": 999, "٣": None, None: None}
    assert get_cleaned_values(spark, "age", ages) == ages


def test_only_spaces_are_trimmed_and_blank_keys_are_kept(spark):
    expected = {
        "  Toys ": "Toys",
        "\tToys": "\tToys",
        "Toys\xa0": "Toys\xa0",
        "   ": "",
        None: DROPPED,
    }
    assert get_cleaned_values(spark, "product_category", expected) == expected


def test_column_names_are_normalized(spark):
    raw_df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF(" Transaction ID\t", "Total  Amount", "Note.`x`")
    )
    assert normalize_columns(raw_df).columns == [
        "transaction_id",
        "total__amount",
        "note.`x`",
    ]


def test_schema_error_lists_colliding_and_missing_columns(spark):
    raw_df = make_raw_df(spark, make_raw_row())
    with pytest.raises(SchemaError, match="Colliding columns: age"):
        clean_transactions(raw_df.withColumn(" Age", F.lit("1")))
    with pytest.raises(SchemaError, match="Missing columns: date, quantity"):
        clean_transactions(raw_df.drop("date", "quantity"))


def test_typed_input_without_demographics_conforms_to_schema(spark):
    typed_columns = {
        "date": F.to_date("date"),
        "quantity": F.lit(2).cast("bigint"),
        "total_amount": F.lit(0.25),
    }
    cleaned_df = clean_transactions(
        make_raw_df(spark, make_raw_row())
        .withColumns(typed_columns)
        .drop("gender", "age")
    )
    assert [field.dataType for field in cleaned_df.schema][:9] == [
        field.dataType for field in TRANSACTION
    ]
    assert values(cleaned_df, "gender", "age", "quantity", "total_amount") == [
        (None, None, 2, Decimal("0.25"))
    ]


def test_is_rejected_matches_rows_dropped_by_cleaning(spark):
    rows = [
        make_raw_row(**{column: raw_value}, source_file=f"{column}{raw_value}")
        for column in REQUIRED_COLUMNS
        for raw_value in (None, "")
    ]
    raw_df = make_raw_df(spark, *rows)
    assert values(raw_df.filter(~is_rejected()), "source_file") == values(
        clean_transactions(raw_df), "source_file"
    )


def test_dedup_keeps_entire_first_row_ordered_by_typed_values(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row("numbers", age="100", total_amount="1.00"),
        make_raw_row("numbers", age="9", total_amount="2.00"),
        make_raw_row("nulls", total_amount="0"),
        make_raw_row(" nulls ", total_amount="3.00"),
        make_raw_row("incomplete", date="2024-01-01", customer_id=None),
        make_raw_row("incomplete", total_amount="4.00"),
        make_raw_row("", customer_id="\U0001f381", total_amount="5.00"),
        make_raw_row("  ", customer_id="\uff21", total_amount="6.00"),
    )
    expected = [("", 30, 6), ("incomplete", 30, 4), ("nulls", 30, 3), ("numbers", 9, 2)]
    assert (
        values(prepare_load(raw_df), "transaction_id", "age", "total_amount")
        == expected
    )


def test_dedup_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", *"abcdef"]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", "x"]),
        )
        for _ in range(40)
    ]
    expected = set()
    for key in {row[0] for row in rows}:
        duplicates = [row for row in rows if row[0] == key]
        expected.add(
            (
                *min(
                    duplicates,
                    key=lambda row: [(value is None, value) for value in row],
                ),
                len(duplicates),
            )
        )
    for num_partitions in (1, 7):
        repartitioned_df = table(spark, "k string, a int, b string", rows).repartition(
            num_partitions
        )
        assert (
            set(values(dedup_by_key(repartitioned_df, ["k"], count_as="copies")))
            == expected
        )


def test_dedup_preserves_extra_columns_of_any_type(spark):
    raw_df = make_raw_df(
        spark, make_raw_row(age="40"), make_raw_row(age="20")
    ).withColumns(
        {
            "Till.Note": F.concat(F.lit(" n"), "age"),
            "tags": F.create_map(F.lit("age"), "age"),
        }
    )
    assert values(prepare_load(raw_df), "`till.note`", "tags.age") == [("n20", "20")]


def test_dedup_orders_by_delivery_date_before_column_values(spark):
    deliveries = [
        ("2024-01-17", "50"),
        ("2024-01-17", "40"),
        ("2024-01-18", "10"),
        ("2024-01-19", "60"),
    ]
    cleaned_df = clean_transactions(
        make_raw_df(
            spark,
            *[
                make_raw_row(delivery_date=day(date), age=age)
                for date, age in deliveries
            ],
        )
    )
    assert values(deduplicate_keep_earliest(cleaned_df), "age") == [40]
    assert values(deduplicate_keep_latest(cleaned_df), "age") == [60]


def test_dedup_uses_partial_aggregation_before_shuffle(spark):
    plan = get_query_plan(
        prepare_load(make_raw_df(spark, make_raw_row(), make_raw_row()))
    )
    assert (
        "partial_min" in plan
        and plan.count("hashpartitioning") == 1
        and "Window" not in plan
    )
