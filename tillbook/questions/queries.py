"""Queries that answer the stakeholder requests in a data directory. Output is written to the shared workspace.

Each ``*_SQL`` constant is the equivalent DuckDB query; the tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.queries import AGE_GROUP_SQL, REVENUE_SQL
from tillbook.questions import custom, free_text, labelled
from tillbook.schema import ORDERS_TABLE, PROCESSED_TABLE
from tillbook.sources.catalog import create_scratch_database
from tillbook.sources.tables import load_sales, load_table, publish_table
from tillbook.workspace import new_scratch_path


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics for every valid labelled request."""
    database = create_scratch_database(spark)
    publish_table(spark, data_dir, PROCESSED_TABLE, database)
    requests = load_table(spark, data_dir, "stakeholder_requests")
    answers = labelled.answer_requests(
        requests, database, new_scratch_path(spark, "answers")
    )
    return answers.select(
        "request_id", "group_count", "total_sales", "top_group", "top_sales"
    )


ANSWER_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT request_id, label_dimension AS dimension,
           CASE label_period WHEN 'this_month' THEN date_trunc('month', submitted_at)
                WHEN 'last_month' THEN date_trunc('month', submitted_at) - INTERVAL 1 MONTH
                WHEN 'this_quarter' THEN date_trunc('quarter', submitted_at)
                WHEN 'this_year' THEN date_trunc('year', submitted_at) END AS opens,
           opens + to_months(CASE label_period WHEN 'this_year' THEN 12 WHEN 'this_quarter' THEN 3
                                  ELSE 1 END) AS closes
    FROM stakeholder_requests
    WHERE trim(request_text, ' ') <> '' AND trim(stakeholder_email, ' ') <> '' AND opens IS NOT NULL
      AND label_dimension IN ('gender', 'product_category', 'customer_id', 'age_group', 'total')),
sums AS (
    SELECT dimension, opens, closes,
           CASE dimension WHEN 'gender' THEN coalesce(gender, '') WHEN 'customer_id' THEN customer_id
                WHEN 'product_category' THEN product_category WHEN 'total' THEN 'total'
                ELSE {AGE_GROUP_SQL} END AS label,
           {REVENUE_SQL} AS sales
    FROM (SELECT DISTINCT dimension, opens, closes FROM asked)
    JOIN processed_zone ON make_date(year, month, 1) >= opens AND make_date(year, month, 1) < closes
    WHERE total_amount IS NOT NULL GROUP BY ALL),
figures AS (
    SELECT dimension, opens, closes, count(*) AS group_count, sum(sales)::DECIMAL(20,2) AS total_sales,
           first(label ORDER BY sales DESC, label) AS top_group, max(sales) AS top_sales
    FROM sums GROUP BY ALL)
SELECT request_id, coalesce(group_count, 0) AS group_count, total_sales, top_group, top_sales
FROM asked LEFT JOIN figures USING (dimension, opens, closes)
"""


def answer_free_text_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL, metrics and a narrative summary from each request's text."""
    return free_text.answer_free_text_requests(
        load_table(spark, data_dir, "stakeholder_requests"),
        load_sales(spark, data_dir),
        load_table(spark, data_dir, ORDERS_TABLE),
        new_scratch_path(spark, "answers"),
        vocabulary=load_table(spark, data_dir, "category_vocabulary"),
    )


def run_custom_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report defined by each detailed request's labels and return the full results."""
    databases = dict.fromkeys(
        (PROCESSED_TABLE, ORDERS_TABLE), create_scratch_database(spark)
    )
    for table, database in databases.items():
        publish_table(spark, data_dir, table, database)
    requests = load_table(spark, data_dir, "detailed_requests")
    return custom.run_custom_reports(
        requests, new_scratch_path(spark, "reports"), databases
    )


RUN_CUSTOM_REPORTS_SQL = f"""
WITH facts AS (
    SELECT 'processed_zone' AS label_table, *, total_amount AS amount, {AGE_GROUP_SQL} AS age_group FROM processed_zone
    UNION ALL BY NAME SELECT 'sales_data' AS label_table, *, sales_amount AS amount FROM sales_data),
labelled AS (
    SELECT *, [coalesce(label, '') FOR label IN ['total', product_category, customer_id, year::VARCHAR,
                                                month::VARCHAR, gender, age_group, region]] AS labels
    FROM facts),
asked AS (
    SELECT *, string_split(label_measures, ',') AS measures, split_part(label_filter, '=', 1) AS filter_column,
           ['total', 'product_category', 'customer_id', 'year', 'month', 'gender', 'age_group', 'region'] AS names,
           if(label_table = 'sales_data', ['region'], ['gender', 'age_group']) AS own
    FROM detailed_requests
    WHERE label_answerable AND label_top IS NOT NULL
      AND list_contains(names[:5] || own, label_dimension) AND list_contains(names[:5] || own, label_split)
      AND (label_filter = 'none' OR '=' IN label_filter AND list_contains(own || ['product_category'], filter_column))
      AND list_has_all(['revenue', 'avg_spend', 'customers'] || if(label_table = 'sales_data', ['orders'],
                       ['transactions', 'units', 'avg_price', 'avg_age']), measures)),
grouped AS (
    SELECT request_id, measures, label_top, labels[list_position(names, label_split)] AS split_value,
           labels[list_position(names, label_dimension)] AS group_value,
           MAP {{'revenue': sum(amount)::DOUBLE, 'avg_spend': sum(amount * 100)::BIGINT / (100 * count(amount)),
                'customers': count(DISTINCT customer_id), 'transactions': count(*), 'units': sum(quantity),
                'avg_price': sum(price_per_unit * 100)::BIGINT / (100 * count(price_per_unit)),
                'avg_age': sum(age) / count(age), 'orders': count(DISTINCT order_id)}} AS figures
    FROM asked JOIN labelled USING (label_table)
    WHERE if(day(label_first_day) = 1 AND label_last_day = last_day(label_last_day),
             try(make_date(year, month, 1)), date) BETWEEN label_first_day AND label_last_day
      AND (label_filter = 'none' OR label_filter = filter_column || '=' || labels[list_position(names, filter_column)])
    GROUP BY ALL),
kept AS (
    SELECT * FROM grouped QUALIFY label_top = 0 OR abs(label_top) >= row_number() OVER (
        PARTITION BY request_id, split_value
        ORDER BY sign(label_top) * figures[measures[1]] DESC NULLS LAST, group_value))
SELECT request_id, split_value, group_value, measure, figures[measure] AS value
FROM (SELECT *, unnest(list_distinct(measures)) AS measure FROM kept)
"""
