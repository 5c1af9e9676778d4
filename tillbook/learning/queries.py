"""Queries that train and apply the models on the tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import categories, forecast, routing, segments
from tillbook.sources.tables import load_raw, load_sales, load_table
from tillbook.workspace import new_scratch_path

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = dt.date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each identified customer to one of five segments."""
    return segments.segment_customers(load_sales(spark, data_dir))


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the report dimension and period for each request in the holdout set."""
    requests = load_table(spark, data_dir, "stakeholder_requests")
    predictions, _ = routing.classify_requests(
        requests, HOLDOUT_START, new_scratch_path(spark, "request-model")
    )
    return predictions.select("request_id", *routing.PREDICTION_COLUMNS.values())


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per category."""
    vocabulary = load_table(spark, data_dir, "category_vocabulary")
    return forecast.forecast_daily_sales(
        load_sales(spark, data_dir), vocabulary, HOLDOUT_START
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product category for each raw row."""
    vocabulary = load_table(spark, data_dir, "category_vocabulary")
    model = categories.train_category_model(load_sales(spark, data_dir), vocabulary)
    suggestions = categories.suggest_categories(load_raw(spark, data_dir), model)
    return suggestions.select(
        "transaction_id", "source_file", "product_category", "suggested_category"
    )
