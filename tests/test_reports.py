"""Tests for reports against hand-computed results, and for the error bounds of approximate queries."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import (
    day,
    parse_timestamp,
    get_query_plan,
    make_sale_row,
    make_sales_df,
    table,
    values,
)
from tests.comparison import fetch_rows
from tillbook.operators.queries import TRANSACTION_COLUMNS_SQL
from tillbook.reports import customers, findings, operations, queries, sales, trends
from tillbook.schema import (
    ORDER_LINES_SCHEMA,
    QUERY_RUNS_SCHEMA,
    REQUESTS_SCHEMA,
    WALK_IN_CUSTOMER,
)


@pytest.fixture(scope="module")
def large_data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def make_run_row(run_id: int, started_at: str, **overrides) -> dict:
    return {
        "run_id": run_id,
        "started_at": parse_timestamp(started_at),
        "db": "shop",
        "statement_hash": "h",
        "state": "SUCCEEDED",
    } | overrides


def test_null_amounts_are_counted_but_not_averaged(spark):
    rows = [make_sale_row(amount=amount) for amount in ("1.00", "0.01", None)]
    sales_df = make_sales_df(spark, *rows, make_sale_row(amount=None, gender=None))
    assert values(sales.gender_summary(sales_df, 2024)) == [
        (None, 1, None, None),
        ("Female", 3, Decimal("1.01"), 0.505),
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    overrides = {
        "customer_id": "C2",
        "gender": "Male",
        "age": 50,
        "product_category": "Toys",
    }
    return make_sales_df(
        spark,
        make_sale_row("T0", "2023-12-31", "1000"),
        make_sale_row("T1", "2024-01-01", "1"),
        *[make_sale_row("T2", "2024-03-31", "2", age=33)] * 2,
        make_sale_row("T3", "2024-04-01", "40", **overrides),
        make_sale_row("T4", "2024-04-30", None, **overrides | {"age": None}),
        make_sale_row("T5", "2024-06-30", "7", gender=None),
    )


@pytest.mark.parametrize(
    ("report", "arguments", "expected"),
    [
        (sales.category_sales_from_month, (2024, 3), [("Books", 11), ("Toys", 40)]),
        (sales.category_sales_from_month, (2024, 5), [("Books", 7)]),
        (sales.category_avg_age, (2024,), [("Books", 31.5), ("Toys", 50)]),
        (
            sales.gender_avg_spend,
            (2024,),
            [(None, 1, 7), ("Female", 3, 5 / 3), ("Male", 2, 40)],
        ),
        (
            sales.gender_category_patterns,
            (2024,),
            [
                (None, "Books", 1, 7),
                ("Female", "Books", 3, 5 / 3),
                ("Male", "Toys", 2, 40),
            ],
        ),
        (
            sales.gender_revenue_month_range,
            (2024, 3, 4),
            [("Female", 2, 4), ("Male", 2, 40)],
        ),
        (sales.category_sales_last_month, (day("2024-01-31"),), [("Books", 1000)]),
        (sales.top_categories_this_quarter, (day("2024-05-05"), 1), [("Toys", 40)]),
        (
            sales.top_categories_this_quarter,
            (day("2024-04-01"),),
            [("Books", 7), ("Toys", 40)],
        ),
        (sales.gender_sales_this_month, (day("2024-06-01"),), [(None, 7)]),
        (
            customers.top_customers_by_value,
            (2024,),
            [("C1", 3, 12, 3), ("C2", 2, 40, 40)],
        ),
        (customers.top_customers_by_value, (2024, 1), [("C2", 2, 40, 40)]),
        (customers.top_customers_month, (2024, 3), [("C1", 4)]),
    ],
)
def test_reports_match_hand_computed_results(ledger, report, arguments, expected):
    assert values(report(ledger, *arguments)) == expected


def test_cohorts_count_returning_customers(spark):
    sales_rows = [
        make_sale_row(date="2023-12-31", customer_id=customer_id)
        for customer_id in ("C1", "C2", "", WALK_IN_CUSTOMER)
    ]
    sales_rows += [make_sale_row(date="2024-02-01", amount="3")] * 2 + [
        make_sale_row(date="2024-02-02", customer_id="C3")
    ]
    assert values(
        customers.customer_cohort_retention(make_sales_df(spark, *sales_rows))
    ) == [
        (day("2023-12-01"), 0, 2, 2, 1.0, 20),
        (day("2023-12-01"), 2, 1, 2, 0.5, 6),
        (day("2024-02-01"), 0, 1, 1, 1.0, 10),
    ]


def test_regional_sales_count_distinct_orders_and_deduct_refunds(spark):
    order_lines = [
        (1, "C1", 8, 2024),
        (1, "C1", -3, 2024),
        (2, None, 1, 2024),
        (None, "C1", 1, 2024),
        (3, "C2", 9, 2023),
    ]
    rows = [
        (order_id, None, "North", "Books", Decimal(amount), customer_id, year, 5)
        for order_id, customer_id, amount, year in order_lines
    ]
    report_df = sales.region_category_sales(
        table(spark, ORDER_LINES_SCHEMA, rows), 2024
    )
    assert values(report_df) == [(5, "North", "Books", 2, 1, 7)]


def test_query_run_health_deduplicates_runs(spark):
    outcomes = [
        (1, "SUCCEEDED", 10, 5),
        (1, "SUCCEEDED", 10, 5),
        (2, "FAILED", 20, None),
        (3, "CANCELLED", 300_000, None),
    ]
    runs = [
        (
            run_id,
            None,
            parse_timestamp("2024-01-01"),
            "db",
            "h",
            state,
            duration_ms,
            100,
            row_count,
        )
        for run_id, state, duration_ms, row_count in outcomes
    ]
    health_df = operations.query_run_health(table(spark, QUERY_RUNS_SCHEMA, runs))
    assert values(health_df) == [
        (day("2024-01-01"), "db", 3, 1, 1 / 3, 1, 20, 300_000, 300, 5)
    ]


def test_reports_handle_empty_period(spark):
    sales_df = make_sales_df(spark, make_sale_row())
    assert values(sales.record_count(sales_df, 1999)) == [(0,)]
    assert values(sales.total_sales_this_month(sales_df, day("1999-01-01"))) == [
        (None,)
    ]
    assert values(sales.category_sales_year(sales_df, 1999)) == []
    assert values(findings.yearly_findings(sales_df, 1999, ["gender"])) == [
        ("gender", 0, *[None] * 7)
    ]
    assert (
        values(
            trends.period_overview(sales_df, day("1999-01-01")),
            "transactions",
            "total_sales",
        )
        == [(0, None)] * 4
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.category_performance,
        queries.age_group_revenue,
        queries.monthly_demographics,
    ],
)
def test_ranked_reports_sort_by_revenue_descending_nulls_last(spark, data_dir, query):
    revenues = [row["revenue"] for row in query(spark, data_dir).collect()]
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
    )


def test_findings_break_top_and_bottom_ties_by_smallest_key(spark):
    amounts = {"b": "5", "a": "5", "d": "-5", "c": "-5", "no amount": None}
    sales_df = make_sales_df(
        spark,
        *[
            make_sale_row(customer_id=customer_id, amount=amount)
            for customer_id, amount in amounts.items()
        ],
    )
    assert values(findings.yearly_findings(sales_df, 2024, ["customer_id"])) == [
        ("customer_id", 4, 0, "a", 5, None, "c", -5, None)
    ]


def test_growth_is_null_when_prior_period_is_missing_or_zero(spark):
    amounts = {
        "2023-01-09": "5",
        "2023-12-09": "0",
        "2024-01-09": "10",
        "2024-03-09": "20",
        "2024-04-09": "10",
    }
    growth_df = trends.monthly_category_growth(
        make_sales_df(spark, *[make_sale_row("T", *entry) for entry in amounts.items()])
    )
    assert values(
        growth_df.filter("year = 2024"),
        "month",
        "previous_month_revenue",
        "month_growth",
        "year_growth",
    ) == [
        (1, 0, None, 1.0),
        (3, None, None, None),
        (4, 20, -0.5, None),
    ]


def test_daily_moving_average_spans_years_but_ytd_total_resets(spark):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", "2023-12-26", "70"),
        make_sale_row("B", "2024-01-02", "7"),
    )
    trend = {
        row[0]: row[1:]
        for row in values(trends.daily_sales_trend(sales_df, 2023, 2024))
    }
    assert len(trend) == 365 + 366
    assert trend[day("2023-12-31")] == (0, 0, 10.0, 70)
    assert trend[day("2024-01-01")] == (0, 0, 10.0, 0)
    assert trend[day("2024-01-02")] == (1, 7, 1.0, 7)


def test_profile_selects_latest_non_null_gender_and_age_independently(spark):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", "1969-12-31", gender="Male", age=99),
        make_sale_row("B", "2024-02-01", gender="", age=None),
        make_sale_row("B", "2024-02-01", gender="Female", age=None),
        make_sale_row("C", "2024-03-01", gender=None, age=-1),
        make_sale_row("C", "2024-03-01", gender=None, age=-5),
        make_sale_row("D", "2024-04-01", gender=None, age=None),
        make_sale_row("E", customer_id="C2", amount=None, gender=None, age=None),
        make_sale_row("F", customer_id=WALK_IN_CUSTOMER),
        make_sale_row("G", customer_id=""),
    )
    assert values(customers.customer_profiles(sales_df)) == [
        ("C1", "Female", -1, day("1969-12-31"), day("2024-04-01"), 4, 60, True),
        ("C2", None, None, day("2024-01-15"), day("2024-01-15"), 1, None, False),
    ]


def test_cross_database_sales_match_customers_with_null_amounts(spark):
    sales_df = make_sales_df(
        spark,
        make_sale_row(customer_id="both", amount=None),
        make_sale_row(customer_id="retail"),
    )
    order_lines = [
        {"customer_id": customer_id, "sales_amount": Decimal(-3), "year": 2024}
        for customer_id in ("both", "", None)
    ]
    assert values(
        customers.cross_database_customer_sales(
            sales_df, table(spark, ORDER_LINES_SCHEMA, order_lines), 2024
        )
    ) == [
        ("", None, -3, -3, "orders_only"),
        ("both", None, -3, -3, "both"),
        ("retail", 10, None, 10, "retail_only"),
    ]


def test_customer_ids_link_transitively_excluding_blank_and_walk_in_ids(spark):
    id_pairs = [
        ("1", "c"),
        ("1 ", " b"),
        ("2", "b"),
        ("2", "d"),
        ("3", "d"),
        ("3", WALK_IN_CUSTOMER),
    ]
    id_pairs += [
        ("4", WALK_IN_CUSTOMER),
        ("4", "a"),
        (" ", "a"),
        (" ", "b"),
        (None, "a"),
        (None, "b"),
        ("2", None),
    ]
    linked_df = customers.link_customer_ids(
        table(spark, "transaction_id string, customer_id string", id_pairs)
    )
    assert values(linked_df) == [("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]


def test_top_customers_are_limited_before_the_shuffle(spark, data_dir):
    assert "row_number(), 5, Partial" in get_query_plan(
        queries.top_customers_per_category(spark, data_dir)
    )


def test_request_latency_rounds_down_and_ignores_daylight_saving(spark):
    submitted_at = parse_timestamp("2024-03-10 01:59:59")
    requests_df = table(
        spark,
        REQUESTS_SCHEMA,
        [{"request_id": i, "submitted_at": submitted_at} for i in range(1, 5)],
    )
    runs = [
        make_run_row(2, "2024-03-10 03:00:00", request_id=1, duration_ms=5),
        make_run_row(2, "2024-03-10 03:00:00", request_id=1, duration_ms=5),
        make_run_row(3, "2024-03-10 03:00:00", request_id=1, duration_ms=1),
        make_run_row(4, "2024-03-10 01:59:58.999500", request_id=2, duration_ms=0),
        make_run_row(5, "2024-03-10 04:00:00", request_id=3, state="succeeded"),
    ]
    assert values(
        operations.request_outcomes(requests_df, table(spark, QUERY_RUNS_SCHEMA, runs))
    ) == [
        (1, 2, "answered", 2, 3_601_005),
        (2, 1, "answered", 4, -1),
        (3, 1, "failed", None, None),
        (4, 0, "never_run", None, None),
    ]


def test_result_cache_expires_daily_at_3am(spark):
    runs = [
        make_run_row(1, "2024-03-09 03:00:00", scanned_bytes=1),
        make_run_row(2, "2024-03-10 02:59:59", scanned_bytes=10),
        make_run_row(4, "2024-03-10 03:00:00", scanned_bytes=1000, duration_ms=7),
        make_run_row(3, "2024-03-10 03:00:00", scanned_bytes=100),
    ]
    assert values(
        operations.result_cache_savings(table(spark, QUERY_RUNS_SCHEMA, runs * 2))
    ) == [("shop", "h", 4, 2, 1010, 7)]


def test_active_customer_estimates_are_within_five_percent(spark, large_data_dir):
    exact_sql = """SELECT year, month, product_category, count(*), count(DISTINCT customer_id) FROM processed_zone
               GROUP BY GROUPING SETS ((year, month, product_category), (year, product_category))"""
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05, abs=2))
        for row in fetch_rows(large_data_dir, exact_sql)
    }
    assert {
        row[:3]: row[3:]
        for row in values(queries.approx_active_customers(spark, large_data_dir))
    } == expected


def test_percentile_estimates_are_within_rank_error_bounds(spark, large_data_dir):
    exact_sql = """SELECT product_category, list(total_amount ORDER BY total_amount) FROM processed_zone
               WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_category = dict(fetch_rows(large_data_dir, exact_sql))
    percentile_rows = values(queries.approx_amount_percentiles(spark, large_data_dir))
    assert len(percentile_rows) == len(amounts_by_category)
    for category, count, *estimates in percentile_rows:
        amounts = amounts_by_category[category]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * count - 1


def test_frequent_customers_include_all_heavy_hitters_within_error_bounds(
    spark, large_data_dir
):
    counts = dict(
        fetch_rows(
            large_data_dir,
            "SELECT customer_id, count(*) FROM processed_zone GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    estimates = dict(values(queries.approx_frequent_customers(spark, large_data_dir)))
    heavy_hitters = {
        customer_id for customer_id, count in counts.items() if count >= 0.002 * total
    }
    assert {WALK_IN_CUSTOMER} < heavy_hitters <= estimates.keys()
    for customer_id, estimate in estimates.items():
        assert (
            counts[customer_id] >= 0.001 * total
            and abs(estimate - counts[customer_id]) <= 0.0005 * total
        )


def test_stratified_sample_represents_every_category_and_month(spark, large_data_dir):
    population = set(
        fetch_rows(
            large_data_dir, f"SELECT {TRANSACTION_COLUMNS_SQL} FROM processed_zone"
        )
    )
    sample = values(queries.sample_transactions(spark, large_data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= population

    population_counts, sample_counts = (
        Counter(row[5] for row in rows) for rows in (population, sample)
    )
    assert sample_counts == {
        category: math.ceil(count / 100)
        for category, count in population_counts.items()
    }
    monthly_population_counts, monthly_sample_counts = (
        Counter((row[5], row[1].replace(day=1)) for row in rows)
        for rows in (population, sample)
    )
    for (category, month), count in monthly_population_counts.items():
        expected = sample_counts[category] * count / population_counts[category]
        assert (
            abs(monthly_sample_counts[category, month] - expected)
            <= 5 * math.sqrt(expected) + 5
        )
