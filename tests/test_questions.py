"""Tests for answering stakeholder requests. All requests and email addresses are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    parse_timestamp,
    make_sale_row,
    make_sales_df,
    table,
    values,
)
from tests.comparison import fetch_rows
from tests.metrics import measured
from tillbook.learning.routing import RequestRouter
from tillbook.plans.crawl import crawl_processed_zone
from tillbook.plans.sql_runner import prepare_query
from tillbook.questions import queries
from tillbook.questions.custom import LABELS, RESULTS, run_custom_reports
from tillbook.questions.free_text import answer_free_text_requests, canonical_values
from tillbook.questions.intents import parse_intents
from tillbook.questions.labelled import OUTBOX, SET_ASIDE, answer_requests
from tillbook.questions.narrative import SECTIONS
from tillbook.schema import (
    DETAILED_REQUESTS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDERS_DATABASE,
    ORDERS_TABLE,
    PROCESSED_TABLE,
    REQUESTS_SCHEMA,
    RETAIL_DATABASE,
    VOCABULARY_SCHEMA,
)
from tillbook.sources.catalog import create_scratch_database
from tillbook.sources.parquet import write_partitioned
from tillbook.sources.tables import load_sales, load_table, publish_table

SUBMITTED_AT = parse_timestamp("2024-08-15 09:00:00")
EMAIL_ADDRESS = "someone@shop.example"

DIMENSION_VALUES = {
    "product_category": ["Electronics", "Books", "Café & Deli"],
    "region": ["North"],
}
YEAR = "2024-01-01 2024-12-31"
JULY = "2024-07-01 2024-07-31"
AUGUST = "2024-08-01 2024-08-31"
THIRD_QUARTER = "2024-07-01 2024-09-30"

# Maps each question to its expected date range, measures, dimensions, filter value and top-N limit, where present.
QUESTIONS = {
    "Show me sales by gender for this month": f"{AUGUST} revenue gender",
    "What are our top 5 product categories by revenue this quarter?": f"{THIRD_QUARTER} revenue product_category 5",
    "Average customer age by product category": f"{YEAR} avg_age product_category",
    "Total sales for this month": f"{AUGUST} revenue",
    "Top 5 customers by spending last month": f"{JULY} revenue customer_id 5",
    "Gender-based purchasing patterns by product category": f"{YEAR} transactions,avg_spend gender product_category",
    "How many transactions per age group in December?": "2024-12-01 2024-12-31 transactions age_group",
    "May I have the units sold in Q1 2024": "2024-01-01 2024-03-31 units",
    "Revenue by region for May 2024": "2024-05-01 2024-05-31 revenue region",
    "Average order per region and category in 2023": "2023-01-01 2023-12-31 avg_spend region product_category",
    "takings by kind of goods for the month just closed": f"{JULY} revenue product_category",
    "Total sales of Electronics last month": f"{JULY} revenue Electronics",
    "Sales by category from January to March 2024": "2024-01-01 2024-03-31 revenue product_category",
    "Sales by category in November last year": "2023-11-01 2023-11-30 revenue product_category",
    "Sales in the fourth quarter of last year": "2023-10-01 2023-12-31 revenue",
    "Total sales on 2024-03-15": "2024-03-15 2024-03-15 revenue",
    "Average price by category this year": f"{YEAR} avg_price product_category",
    "Sales by age group and category this year": f"{YEAR} revenue age_group product_category",
    "Top 5 customers per category this year": f"{YEAR} revenue customer_id product_category 5",
    "Bottom 5 categories by revenue this quarter": f"{THIRD_QUARTER} revenue product_category -5",
    "Compare sales by category 2023 vs 2024": "2023-01-01 2024-12-31 revenue product_category year",
    "Top 2000 customers": f"{YEAR} revenue customer_id 2000",
    "Order count and unique buyers in the North region yesterday": "2024-08-14 2024-08-14 orders,customers North",
    "Turnover for ages 55+ by month, November through February 2024": "2023-11-01 2024-02-29 revenue month 55+",
    "the three weakest accounts for CAFÉ & DELI on 3 July": "2024-07-03 2024-07-03 revenue customer_id Café & Deli -3",
    "sles forwomen lsat month\n\n> what about profit in 2019?": f"{JULY} revenue Female",
}


def make_requests_df(spark, *texts: str | None, address: str | None = EMAIL_ADDRESS):
    return table(
        spark,
        REQUESTS_SCHEMA,
        [(i, SUBMITTED_AT, text, address) for i, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def router(spark, data_dir) -> RequestRouter:
    return RequestRouter.train(load_table(spark, data_dir, "stakeholder_requests"))


def test_labelled_requests_are_answered_or_quarantined(spark, database, tmp_path):
    sales_rows = [
        make_sale_row("A", "2023-12-31", gender=None),
        make_sale_row("B", "2023-12-01", gender="Male"),
    ]
    sales_rows += [make_sale_row("C", "2024-01-01", amount=None)]
    make_sales_df(spark, *sales_rows).write.saveAsTable(f"{database}.{PROCESSED_TABLE}")
    new_year = parse_timestamp("2024-01-01 00:00:00")
    requests = [
        (1, new_year, "by gender", f" {EMAIL_ADDRESS} ", "gender", "last_month"),
        (2, new_year, "in all", EMAIL_ADDRESS, "total", "this_quarter"),
        (3, new_year, "  ", None, "total", "this_year"),
        (4, new_year, "whatever", EMAIL_ADDRESS, "Gender", None),
    ]
    answer_requests(table(spark, REQUESTS_SCHEMA, requests), database, str(tmp_path))

    assert values(
        spark.read.parquet(str(tmp_path / OUTBOX)).drop(
            "label_dimension", "label_period"
        )
    ) == [
        (1, EMAIL_ADDRESS, "by gender", 2, 20, "", 10),
        (2, EMAIL_ADDRESS, "in all", 0, None, None, None),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / SET_ASIDE)), "request_id", "reasons"
    ) == [
        (3, "missing_request_text,missing_stakeholder_email"),
        (4, "unknown_dimension,unknown_period"),
    ]


def test_prunes_partitions_outside_requested_months(spark, database, folder, tmp_path):
    write_partitioned(
        make_sales_df(
            spark, make_sale_row("A", "2024-08-01"), make_sale_row("B", "2024-07-01")
        ),
        folder,
    )
    crawl_processed_zone(spark, folder, database)
    next(Path(folder).glob("*/month=7/*/*.parquet")).write_text(
        "reading this file would fail"
    )

    requests_df = table(
        spark,
        REQUESTS_SCHEMA,
        [(1, SUBMITTED_AT, "in all", EMAIL_ADDRESS, "total", "this_month")],
    )
    assert values(
        answer_requests(requests_df, database, str(tmp_path)), "total_sales"
    ) == [10]


def test_parses_questions_into_intents(spark, router):
    actual = {}
    for row in parse_intents(
        make_requests_df(spark, *QUESTIONS), router, DIMENSION_VALUES
    ).collect():
        fields = (
            row.first_day,
            row.last_day,
            ",".join(row.measures or ()),
            row.dimension,
            row.split,
            row.filter_value,
        )
        non_default_fields = [
            str(field) for field in (*fields, row.top) if field not in ("total", 0)
        ]
        actual[row.request_text] = row.reasons or " ".join(non_default_fields)
    assert actual == QUESTIONS


def test_invalid_requests_are_declined_with_reason(spark, router):
    expected_reasons = {
        None: "missing_request_text",
        "Is the car park open on Sunday": "not_a_sales_question",
        "x' OR '1'='1": "not_a_sales_question",
        "Sales by weather this month": "unknown_breakdown",
        "Sales by gender last week": "unknown_period",
        "Average age by region": "measure_not_recorded",
        "sales per customer last quarter'; DROP TABLE processed_zone; --": "unknown_words",
        "Sales of Furniture last month": "unknown_words",
        "Sales by category without Books": "unknown_words",
        "Sales over 100 by gender": "unknown_words",
        "Sales of Books for women": "several_filters",
        "Sales by gender, age group and category": "too_many_breakdowns",
        "Sales by gender and kind of goods": "unknown_breakdown",
        "Sales in January and March": "unknown_period",
        "Sales before March 2024": "unknown_period",
        "Sales in the last 3 months": "unknown_period",
        "Sales on 2024-02-30": "unknown_period",
        "Top 10 transactions": "unknown_ranking",
    }
    declined_df = parse_intents(
        make_requests_df(spark, *expected_reasons), router, DIMENSION_VALUES
    )
    assert dict(values(declined_df, "request_text", "reasons")) == expected_reasons
    assert set(values(declined_df, "sql_text")) == {None}
    invalid_email_df = parse_intents(
        make_requests_df(spark, "Total sales", address="someone at shop.example"),
        router,
        DIMENSION_VALUES,
    )
    assert values(invalid_email_df, "reasons") == ["invalid_stakeholder_email"]


def test_unsupported_predicted_dimension_is_declined(spark):
    examples = [
        ("sales by the weather outside", "weather"),
        ("sales by gender", "gender"),
    ] * 50
    training_df = table(
        spark,
        REQUESTS_SCHEMA,
        [{"request_text": text, "label_dimension": label} for text, label in examples],
    )
    declined_df = parse_intents(
        make_requests_df(spark, "sales by the weather outside"),
        RequestRouter.train(training_df),
        DIMENSION_VALUES,
    )
    assert values(declined_df, "reasons") == ["unknown_breakdown"]


def test_router_learns_rare_phrases_despite_class_imbalance(spark):
    examples = [
        ("sales by gender last month", "gender"),
        ("sales by category", "product_category"),
    ] * 10_000
    examples += [("sales by generation cohort bracketing", "age_group")] * 40
    # Repeat the synthetic typos because real typos also recur.
    examples += [
        ("sles by gender lsat month", "gender"),
        ("sales of furniture", "product_category"),
    ] * 4
    training_df = table(
        spark,
        REQUESTS_SCHEMA,
        [{"request_text": text, "label_dimension": label} for text, label in examples],
    )
    expected = {
        "sales by generation cohort bracketing": ("", "age_group"),
        "sles by gender lsat month": ("", "gender"),
        "sales of furniture": ("unknown_words", None),
    }
    intents = parse_intents(
        make_requests_df(spark, *expected),
        RequestRouter.train(training_df),
        DIMENSION_VALUES,
    ).collect()
    assert {
        row.request_text: (row.reasons, row.dimension) for row in intents
    } == expected


def test_stored_results_match_direct_sql_execution(spark, data_dir, router, tmp_path):
    sales_df = load_sales(spark, data_dir)
    order_lines_df = load_table(spark, data_dir, ORDERS_TABLE)
    answers = answer_free_text_requests(
        make_requests_df(spark, *QUESTIONS),
        sales_df,
        order_lines_df,
        str(tmp_path),
        router,
    ).collect()
    stored_results = spark.read.parquet(str(tmp_path / RESULTS)).collect()
    publish_table(
        spark,
        data_dir,
        PROCESSED_TABLE,
        create_scratch_database(spark, RETAIL_DATABASE),
    )
    publish_table(
        spark, data_dir, ORDERS_TABLE, create_scratch_database(spark, ORDERS_DATABASE)
    )

    assert [answer.status for answer in answers] == ["answered"] * len(QUESTIONS)
    for answer in answers:
        rows = prepare_query(spark, answer.sql_text, answer.database).collect()
        expected = {
            (*row[:2], name): row[name] and float(row[name])
            for row in rows
            for name in row.__fields__[2:]
        }
        actual = {
            tuple(row[1:4]): row.value
            for row in stored_results
            if row.statement_id == answer.statement_id
        }
        assert actual == pytest.approx(expected, abs=1e-6), answer.sql_text
        assert len(answer.key_findings) < 5000
        if " DESC " in answer.sql_text:
            assert (
                answer.top_group
                == f"{rows[0].group_value} / {rows[0].split_value}".removesuffix(
                    " / total"
                )
            )


def test_detailed_request_intents_match_labels(spark, data_dir, router):
    requests_df = load_table(spark, data_dir, "detailed_requests").withColumn(
        "stakeholder_email", F.lit(EMAIL_ADDRESS)
    )
    dimension_values = canonical_values(
        load_sales(spark, data_dir), load_table(spark, data_dir, ORDERS_TABLE)
    )
    rows = parse_intents(requests_df, router, dimension_values).collect()

    def intent_to_labels(row) -> tuple:
        filter_label = (
            "none"
            if row.filter_column == "total"
            else f"{row.filter_column}={row.filter_value}"
        )
        measures = ",".join(row.measures or ())
        return (
            True,
            row.table,
            measures,
            row.dimension,
            row.split,
            filter_label,
            row.first_day,
            row.last_day,
            row.top,
        )

    labelled_rows = [(row, tuple(row[name] for name in LABELS)) for row in rows]
    matches = [
        intent_to_labels(row) == labels
        for row, labels in labelled_rows
        if None not in labels
    ]
    declined = [row.reasons != "" for row in rows if row.label_answerable is False]
    assert sum(matches) >= 0.94 * len(matches) and sum(declined) >= 0.85 * len(declined)


def test_custom_reports_are_run_or_quarantined(
    spark, database, tmp_path, join_strategy
):
    sales_rows = [
        make_sale_row("A", amount="5", gender=None),
        make_sale_row("B", amount="5", customer_id="C2"),
        make_sale_row("C", customer_id="C2"),
    ]
    sales_rows += [
        make_sale_row("D", amount=None, gender="Male"),
        make_sale_row("misfiled", "2024-02-01", "100", month=1, gender="Other"),
    ]
    make_sales_df(spark, *sales_rows).write.saveAsTable(f"{database}.{PROCESSED_TABLE}")
    default_labels = (
        True,
        PROCESSED_TABLE,
        "revenue",
        "total",
        "total",
        "none",
        day("2024-01-01"),
        day("2024-01-31"),
        0,
    )
    label_overrides = [
        {"measures": "revenue,customers,revenue"},
        {"last_day": day("2024-01-30")},
        {"dimension": "gender", "top": -2},
        {
            "dimension": "gender",
            "split": "customer_id",
            "measures": "transactions,avg_spend",
            "top": 1,
        },
        {"filter": "gender=Male"},
        {"filter": "gender=' OR 1=1 --"},
        {"measures": "orders", "dimension": "region", "filter": "year=2024"},
        {"table": "raw_zone"},
        {"top": None},
        {"answerable": False},
    ]
    requests = [
        dict(zip(LABELS, default_labels), request_id=i)
        | {f"label_{name}": value for name, value in overrides.items()}
        for i, overrides in enumerate(label_overrides)
    ]
    results_df = run_custom_reports(
        table(spark, DETAILED_REQUESTS_SCHEMA, requests),
        str(tmp_path),
        {PROCESSED_TABLE: database},
    )
    assert values(results_df) == [
        (0, "total", "total", "customers", 2),
        (0, "total", "total", "revenue", 120),
        (1, "total", "total", "revenue", 20),
        (2, "total", "", "revenue", 5),
        (2, "total", "Female", "revenue", 15),
        (3, "C1", "", "avg_spend", 5),
        (3, "C1", "", "transactions", 1),
        (3, "C2", "Female", "avg_spend", 7.5),
        (3, "C2", "Female", "transactions", 2),
        (4, "total", "total", "revenue", None),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / SET_ASIDE)), "request_id", "reasons"
    ) == [
        (6, "unknown_measure,unknown_breakdown,unknown_filter"),
        (7, "unknown_table"),
        (8, "missing_label"),
        (9, "not_answerable"),
    ]


def test_summary_includes_metrics_insights_and_data_quality_notes(
    spark, router, tmp_path
):
    sales_df = make_sales_df(
        spark,
        make_sale_row("A", "2024-06-01", "1000"),
        make_sale_row("A2", "2024-06-30", "1000"),
        make_sale_row("B", "2024-07-31", "1200.50", product_category="Toys & <Games>"),
        make_sale_row("C", "2024-07-02", "299.50"),
        make_sale_row("D", "2024-07-02", None, product_category=""),
    )
    refunds = [
        (1, day(f"{year}-07-02"), "North", None, Decimal(-5), None, year, 7)
        for year in (2023, 2024)
    ]
    order_lines_df = table(spark, ORDER_LINES_SCHEMA, refunds)
    texts = [
        "<b>Sales</b> by category last month",
        "Total sales in 2019",
        "Hello",
        "Sales by region",
    ]
    answers_df = answer_free_text_requests(
        make_requests_df(spark, *texts), sales_df, order_lines_df, str(tmp_path), router
    )
    answered, no_data, declined, partial = answers_df.orderBy("request_id").collect()

    assert answered.subject == "Sales by product category, July 2024"
    assert [answered[section] for section in SECTIONS] == [
        "Sales in July 2024: $1,500.00, from 3 transactions. That is 25.0% less than in June 2024.",
        "Highest of 2 groups: Toys & <Games> ($1,200.50); Books ($299.50). Toys & <Games> accounts for 80.0%."
        " Lowest: Books ($299.50). The figure for June 2024 was $2,000.00.",
        "Check whether the drop is seasonal before changing plans."
        " Results depend heavily on Toys & <Games>; give it priority in planning.",
        "The stored sales run from 2024-07-02 to 2024-07-31."
        " Rows without an amount: 1 (33.3%). Rows that name no group and are shown as (not given): 1.",
    ]
    assert (
        "&lt;b&gt;Sales" in answered.html_body and "<Games>" not in answered.html_body
    )
    assert (no_data.status, no_data.executive_summary) == (
        "no_data",
        "No figures are stored for 2019.",
    )
    assert (declined.status, declined.reasons, declined.sql_text) == (
        "declined",
        "not_a_sales_question",
        None,
    )
    assert (
        "-$5.00" in partial.executive_summary
        and "current year" in partial.executive_summary
    )
    assert "2024-07-02" in partial.data_quality_notes
    assert (
        "2023" not in partial.executive_summary
        and "Only part of the period" in partial.actionable_insights
    )


def test_requests_can_filter_on_any_category_or_region(spark, router, tmp_path):
    rare_amounts = {
        "Rare Books": "1",
        "Women's\\Hats": "2",
        "Sales": "3",
        '12" Vinyl': "4",
        "BOOKS": "5",
    }
    common_sales_df = make_sales_df(spark, make_sale_row("A")).crossJoin(
        spark.range(5000).select()
    )
    sales_df = common_sales_df.union(
        make_sales_df(
            spark,
            *(
                make_sale_row(
                    category, amount=rare_amounts[category], product_category=category
                )
                for category in rare_amounts
            ),
        )
    )
    order_values = [("Zone B", "Kites", 6), ("Kites", "Books", 7)]
    order_lines = [
        (1, day("2024-07-02"), region, category, Decimal(amount), None, 2024, 7)
        for region, category, amount in order_values
    ]
    expected = {
        "Sales of Books": ("answered", 50_000),
        "Sales of rare boks": ("answered", 1),
        "Sales of women's hats": ("answered", 2),
        "Revenue for category Sales": ("answered", 3),
        'Top 2 customers for 12" vinyl': ("answered", 4),
        "Sales for category Kites": ("answered", 6),
        "Sales in Zone B": ("answered", 6),
        "Sales in the Kites region": ("answered", 7),
        "Sales of Luggage": ("no_data", None),
        "Sales of Furniture": ("declined", None),
    }
    answers = answer_free_text_requests(
        make_requests_df(spark, *expected),
        sales_df,
        table(spark, ORDER_LINES_SCHEMA, order_lines),
        str(tmp_path),
        router,
        vocabulary=table(spark, VOCABULARY_SCHEMA, [("Luggage",)]),
    )
    answers = dict(zip(expected, answers.orderBy("request_id").collect()))
    assert {
        text: (row.status, row.overall_value) for text, row in answers.items()
    } == expected
    assert r"= 'Women\'s\\Hats' " in answers["Sales of women's hats"].sql_text
    assert answers['Top 2 customers for 12" vinyl'].sql_text.endswith("LIMIT 2")


def test_free_text_answers_match_labelled_answers(spark, data_dir):
    answers = {
        row.request_id: row
        for row in queries.answer_free_text_requests(spark, data_dir).collect()
    }
    assert [(len(answers),)] == fetch_rows(
        data_dir, "SELECT count(*) FROM stakeholder_requests"
    )

    matches = [
        (answer.group_count, answer.overall_value, answer.top_group, answer.top_value)
        == tuple(expected)
        for request_id, *expected in fetch_rows(data_dir, queries.ANSWER_REQUESTS_SQL)
        if (answer := answers[request_id]).reasons != "invalid_stakeholder_email"
    ]
    assert sum(matches) >= 0.92 * len(matches)


def test_queries_with_same_sort_order_reuse_aggregates(spark, router, tmp_path):
    sales_df = make_sales_df(
        spark,
        *(
            make_sale_row(date="2024-08-01", amount=str(n), customer_id=f"C{n}")
            for n in range(2000)
        ),
    )
    requests_df = make_requests_df(
        spark, *(f"top {n} customers this month" for n in range(2, 8))
    )
    with measured(spark) as metrics:
        answers_df = answer_free_text_requests(
            requests_df,
            sales_df,
            table(spark, ORDER_LINES_SCHEMA, []),
            str(tmp_path),
            router,
        )
    assert (
        values(answers_df, "group_count", "top_group", "top_value")
        == [(2000, "C1999", 1999)] * 6
    )
    assert spark.read.parquet(str(tmp_path / RESULTS)).count() == sum(range(2, 8))
    assert 2000 <= metrics.written_rows < 4000
