"""Tests for the machine learning models, evaluated on held-out data."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    parse_timestamp,
    make_raw_row,
    make_raw_df,
    make_sale_row,
    make_sales_df,
    table,
    values,
)
from tests.comparison import fetch_rows
from tillbook.learning import queries
from tillbook.learning.categories import suggest_categories, train_category_model
from tillbook.learning.classifier import TermClassifier
from tillbook.learning.forecast import forecast_daily_sales
from tillbook.learning.routing import classify_requests
from tillbook.learning.segments import segment_customers
from tillbook.schema import REQUESTS_SCHEMA, VOCABULARY_SCHEMA, WALK_IN_CUSTOMER
from tillbook.sources.tables import load_sales, load_table


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    rows = np.array(
        values(queries.customer_segments(spark, data_dir).drop("customer_id")),
        dtype=float,
    )
    points = np.column_stack([rows[:, 0], np.log(rows[:, 1]), np.log1p(rows[:, 2])])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = rows[:, 3].astype(int)

    rng, costs = np.random.default_rng(8), []
    for _ in range(30):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(60):
            labels = squared_distances(points, labels).argmin(axis=1)
        costs.append(squared_distances(points, labels).min(axis=1).sum())

    distances = squared_distances(points, segments)
    assert set(segments) == set(range(5))
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert distances[np.arange(len(points)), segments].sum() <= 1.1 * min(costs)


def test_segmentation_handles_identical_customers_and_empty_input(spark):
    sales_df = make_sales_df(
        spark,
        make_sale_row(customer_id="a", amount="-5"),
        make_sale_row(customer_id="b", amount=None),
        make_sale_row(customer_id=WALK_IN_CUSTOMER, date="2024-01-18"),
    )
    assert values(segment_customers(sales_df)) == [("a", 3, 1, 0, 0), ("b", 3, 1, 0, 0)]
    assert values(segment_customers(make_sales_df(spark))) == []


def test_routing_is_accurate_on_holdout_requests(spark, data_dir, folder):
    requests_df = load_table(spark, data_dir, "stakeholder_requests")
    routed_df, accuracy = classify_requests(requests_df, queries.HOLDOUT_START, folder)
    holdout_rows = fetch_rows(
        data_dir,
        "SELECT request_id FROM stakeholder_requests WHERE submitted_at >= '2024-10-01' ORDER BY 1",
    )
    assert values(routed_df, "request_id") == [
        request_id for (request_id,) in holdout_rows
    ]

    labeled_df = routed_df.filter(
        "trim(request_text) != '' AND label_period IS NOT NULL"
    )
    eval_pairs = values(labeled_df, "label_period", "predicted_period")
    assert accuracy["label_period"] == pytest.approx(
        np.mean([label == predicted for label, predicted in eval_pairs])
    )
    assert min(accuracy.values()) >= 0.93


def test_routing_ignores_case_whitespace_and_holdout_labels(spark, folder):
    train_ts = parse_timestamp("2024-09-30 23:59:59")
    holdout_ts = parse_timestamp("2024-10-01 00:00:00")
    rows = [
        (1, train_ts, "sales per shopper", "a", "customer_id"),
        (2, train_ts, "sales by gender", "a", "gender"),
    ]
    holdout_texts = ["per shopper", " PER\t\n Shopper ", None]
    rows += [
        (request_id, holdout_ts, text, "a", "total")
        for request_id, text in enumerate(holdout_texts, 3)
    ]
    routed_df, _ = classify_requests(
        table(spark, REQUESTS_SCHEMA, rows), holdout_ts.date(), folder
    )
    predictions = values(
        routed_df, "request_id", "predicted_dimension", "predicted_period"
    )
    assert predictions[:2] == [(3, "customer_id", None), (4, "customer_id", None)]
    assert predictions[2][1] in ("customer_id", "gender")


def test_classifier_does_not_truncate_vocabulary(spark):
    train_df = spark.range(70_000).selectExpr(
        "array(string(id)) AS terms", "string(id % 2) AS label"
    )
    predictions_df = TermClassifier.train(train_df, F.col("terms"), "label").predict(
        train_df, F.col("terms"), "predicted"
    )
    assert predictions_df.filter("predicted = label").count() == 70_000


def test_forecast_uses_full_sales_history(spark):
    monday_rows = [
        make_sale_row("T", str(day("2024-09-30") - dt.timedelta(weeks=week)))
        for week in range(8)
    ]
    sales_df = make_sales_df(spark, *monday_rows, make_sale_row("T", "2023-10-04"))
    vocabulary_df = table(spark, VOCABULARY_SCHEMA, [("Books",)])
    forecasts = dict(
        values(
            forecast_daily_sales(sales_df, vocabulary_df, day("2024-10-01"), 7),
            "date",
            "forecast_revenue",
        )
    )
    assert (
        forecasts[day("2024-10-07")]
        > forecasts[day("2024-10-02")]
        > forecasts[day("2024-10-03")]
        == 0
    )


@pytest.mark.parametrize("first_day", ["2024-04-01", "2024-08-01", "2024-10-01"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, first_day):
    start_date = day(first_day)
    vocabulary_df = load_table(spark, data_dir, "category_vocabulary")
    daily_revenue_sql = "SELECT (product_category, date), coalesce(sum(total_amount), 0) FROM processed_zone GROUP BY 1"
    revenue = Counter(dict(fetch_rows(data_dir, daily_revenue_sql)))
    forecasts = values(
        forecast_daily_sales(load_sales(spark, data_dir), vocabulary_df, start_date)
    )

    assert len(forecasts) == vocabulary_df.count() * 28
    model_error = naive_error = 0
    for category, date, actual, forecast in forecasts:
        assert actual == revenue[category, date] and forecast >= 0
        model_error += abs(forecast - float(actual))
        naive_error += abs(
            float(
                revenue[
                    category,
                    start_date + dt.timedelta((date - start_date).days % 7 - 7),
                ]
                - actual
            )
        )
    assert model_error < naive_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start_date = day("2024-10-01")
    dates = [start_date + dt.timedelta(offset) for offset in range(-182, 0)]
    rows = [
        make_sale_row("T", str(date), "30" if date.weekday() == 5 else "10")
        for date in dates
    ]
    rows += [
        make_sale_row("typo", "2024-09-25", "1000"),
        make_sale_row("future", "2024-10-02", "5000"),
    ]
    rows += [make_sale_row("new", "2024-10-02", product_category="Toys")]
    vocabulary_df = table(spark, VOCABULARY_SCHEMA, zip(["Books", "Toys"]))
    forecast_df = forecast_daily_sales(
        make_sales_df(spark, *rows), vocabulary_df, start_date, days=7
    )
    assert [row[-1] for row in values(forecast_df)] == pytest.approx(
        [10, 10, 10, 10, 30, 10, 10] + [0] * 7, rel=0.3
    )


def test_forecast_handles_category_with_two_weeks_of_history(spark):
    sales_df = make_sales_df(
        spark,
        *[
            make_sale_row("T", f"2024-09-{day_of_month}")
            for day_of_month in range(17, 31)
        ],
    )
    forecast_df = forecast_daily_sales(
        sales_df,
        table(spark, VOCABULARY_SCHEMA, [("Books",)]),
        day("2024-10-01"),
        days=7,
    )
    assert values(forecast_df, "forecast_revenue") == pytest.approx([10] * 7)


def test_category_suggestions_beat_majority_class_baseline(spark, data_dir):
    known_categories = {
        category for (category,) in fetch_rows(data_dir, "FROM category_vocabulary")
    }
    suggestions = values(
        queries.suggest_categories(spark, data_dir),
        "product_category",
        "suggested_category",
    )
    eval_pairs = [
        (actual, suggested)
        for actual, suggested in suggestions
        if actual in known_categories
    ]
    ((_, majority_count),) = Counter(actual for actual, _ in eval_pairs).most_common(1)

    assert [(len(suggestions),)] == fetch_rows(
        data_dir, "SELECT count(*) FROM raw_zone"
    )
    assert {suggested for _, suggested in suggestions} <= known_categories
    assert sum(
        actual == suggested for actual, suggested in eval_pairs
    ) >= majority_count + 0.25 * len(eval_pairs)


def test_category_suggestions_use_only_feature_columns(spark):
    sales_df = make_sales_df(
        spark,
        make_sale_row(product_category="Books"),
        make_sale_row(product_category="Jewelry", price_per_unit=Decimal(900)),
        *[make_sale_row(product_category="Jewlery", price_per_unit=Decimal(900))] * 5,
    )
    raw_df = make_raw_df(
        spark,
        make_raw_row("1", price_per_unit=" 900.00 ", product_category="Books"),
        make_raw_row("2", product_category=None),
        make_raw_row("3", price_per_unit="$900", quantity="0", age="old", gender=None),
        make_raw_row("4", price_per_unit=None, quantity=None, age=None, gender=None),
    )
    model = train_category_model(
        sales_df, table(spark, VOCABULARY_SCHEMA, zip(["Books", "Jewelry"]))
    )
    suggestions = dict(
        values(
            suggest_categories(raw_df, model), "transaction_id", "suggested_category"
        )
    )
    assert (suggestions["1"], suggestions["2"]) == ("Jewelry", "Books") and suggestions[
        "3"
    ] == suggestions["4"] is not None

    untrained_model = train_category_model(
        sales_df, table(spark, VOCABULARY_SCHEMA, [])
    )
    assert (
        values(suggest_categories(raw_df, untrained_model), "suggested_category")
        == [None] * 4
    )
