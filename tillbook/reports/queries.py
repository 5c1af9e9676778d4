"""Entry points that run the reports on the tables in a data directory. Default periods are based on the year 2024.

Each ``*_SQL`` constant is the equivalent DuckDB query; the tests compare the two results.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.queries import AGE_GROUP_SQL, REVENUE_SQL
from tillbook.reports import customers, estimates, findings, operations, sales, trends
from tillbook.schema import ORDERS_TABLE
from tillbook.sources.tables import load_raw, load_sales, load_table
from tillbook.workspace import new_scratch_path, materialize_to_folder

YEAR = 2024
MID_JANUARY = dt.date(YEAR, 1, 15)
MID_AUGUST = dt.date(YEAR, 8, 15)
NEXT_JANUARY = dt.date(YEAR + 1, 1, 15)

_MEAN_AMOUNT = "sum(total_amount)::DOUBLE / count(total_amount)"
_IDENTIFIED = "customer_id NOT IN ('', 'CUST-00000000')"


def _sales_sql(key: str, months: str) -> str:
    return f"""SELECT {key}, {REVENUE_SQL} AS total_sales
    FROM processed_zone WHERE year = {YEAR} AND {months} GROUP BY ALL"""


def record_count(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count the rows stored for the year."""
    return sales.record_count(load_sales(spark, data_dir), year)


RECORD_COUNT_SQL = (
    f"SELECT count(*) FILTER (year = {YEAR}) AS total_records FROM processed_zone"
)


def category_sales_year(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return sales per category for the year."""
    return sales.category_sales_year(load_sales(spark, data_dir), year)


CATEGORY_SALES_YEAR_SQL = _sales_sql("product_category", "true")


def category_sales_month(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = 1
) -> DataFrame:
    """Return sales per category for the given month."""
    return sales.category_sales_month(load_sales(spark, data_dir), year, month)


CATEGORY_SALES_MONTH_SQL = _sales_sql("product_category", "month = 1")


def category_sales_from_month(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_month: int = 1
) -> DataFrame:
    """Return sales per category from ``first_month`` to the end of the year."""
    return sales.category_sales_from_month(
        load_sales(spark, data_dir), year, first_month
    )


CATEGORY_SALES_FROM_MONTH_SQL = _sales_sql("product_category", "month >= 1")


def category_sales_last_month(
    spark: SparkSession, data_dir: str, as_of: dt.date = NEXT_JANUARY
) -> DataFrame:
    """Return sales per category for the calendar month before ``as_of``."""
    return sales.category_sales_last_month(load_sales(spark, data_dir), as_of)


CATEGORY_SALES_LAST_MONTH_SQL = _sales_sql("product_category", "month = 12")


def category_performance(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return transaction count, units, revenue and mean price per category, ordered by revenue descending."""
    return sales.category_performance(load_sales(spark, data_dir), year)


CATEGORY_PERFORMANCE_SQL = f"""
SELECT product_category, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
       {REVENUE_SQL} AS revenue, sum(price_per_unit)::DOUBLE / count(price_per_unit) AS avg_price
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL ORDER BY revenue DESC NULLS LAST
"""


def category_avg_age(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the mean customer age per category."""
    return sales.category_avg_age(load_sales(spark, data_dir), year)


CATEGORY_AVG_AGE_SQL = f"""
SELECT product_category, sum(age)::DOUBLE / count(age) AS avg_age
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL
"""


def top_categories_this_quarter(
    spark: SparkSession, data_dir: str, as_of: dt.date = MID_AUGUST
) -> DataFrame:
    """Return the top five categories by revenue for the quarter containing ``as_of``."""
    return sales.top_categories_this_quarter(load_sales(spark, data_dir), as_of)


TOP_CATEGORIES_THIS_QUARTER_SQL = f"""
SELECT product_category, {REVENUE_SQL} AS revenue FROM processed_zone
WHERE year = {YEAR} AND month IN (7, 8, 9) GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5
"""


def total_sales_this_month(
    spark: SparkSession, data_dir: str, as_of: dt.date = MID_AUGUST
) -> DataFrame:
    """Return total sales for the month containing ``as_of``."""
    return sales.total_sales_this_month(load_sales(spark, data_dir), as_of)


TOTAL_SALES_THIS_MONTH_SQL = f"""
SELECT {REVENUE_SQL} AS total_sales FROM processed_zone WHERE year = {YEAR} AND month = 8
"""


def gender_sales_this_month(
    spark: SparkSession, data_dir: str, as_of: dt.date = MID_AUGUST
) -> DataFrame:
    """Return sales per gender for the month containing ``as_of``."""
    return sales.gender_sales_this_month(load_sales(spark, data_dir), as_of)


GENDER_SALES_THIS_MONTH_SQL = _sales_sql("gender", "month = 8")


def gender_summary(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return transaction count, revenue and mean transaction amount per gender."""
    return sales.gender_summary(load_sales(spark, data_dir), year)


GENDER_SUMMARY_SQL = f"""
SELECT gender, count(*) AS transaction_count, {REVENUE_SQL} AS revenue, {_MEAN_AMOUNT} AS avg_transaction
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL
"""


def gender_revenue_month_range(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    first_month: int = 1,
    last_month: int = 3,
) -> DataFrame:
    """Return transaction count and revenue per gender from ``first_month`` to ``last_month`` inclusive."""
    return sales.gender_revenue_month_range(
        load_sales(spark, data_dir), year, first_month, last_month
    )


GENDER_REVENUE_MONTH_RANGE_SQL = f"""
SELECT gender, count(*) AS transactions, {REVENUE_SQL} AS revenue
FROM processed_zone WHERE year = {YEAR} AND month IN (1, 2, 3) GROUP BY ALL
"""


def gender_avg_spend(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return transaction count and mean spend per gender."""
    return sales.gender_avg_spend(load_sales(spark, data_dir), year)


GENDER_AVG_SPEND_SQL = f"""
SELECT gender, count(*) AS transactions, {_MEAN_AMOUNT} AS avg_spend
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL
"""


def gender_category_patterns(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return transaction count and mean spend per gender and category."""
    return sales.gender_category_patterns(load_sales(spark, data_dir), year)


GENDER_CATEGORY_PATTERNS_SQL = f"""
SELECT gender, product_category, count(*) AS transactions, {_MEAN_AMOUNT} AS avg_spend
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL
"""


def age_group_revenue(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return transaction count and revenue per age band, ordered by revenue descending."""
    return sales.age_group_revenue(load_sales(spark, data_dir), year)


AGE_GROUP_REVENUE_SQL = f"""
SELECT {AGE_GROUP_SQL} AS age_group, count(*) AS transactions, {REVENUE_SQL} AS revenue
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL ORDER BY revenue DESC NULLS LAST
"""


def monthly_demographics(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = 12
) -> DataFrame:
    """Return the month's sales metrics by gender and category, ordered by revenue descending."""
    return sales.monthly_demographics(load_sales(spark, data_dir), year, month)


DEMOGRAPHICS_OF_ALL_MONTHS_SQL = f"""
SELECT year, month, gender, product_category, {REVENUE_SQL} AS revenue, count(*) AS transaction_count,
       sum(age)::DOUBLE / count(age) AS avg_customer_age
FROM processed_zone WHERE year = {YEAR} AND month BETWEEN 1 AND 12 GROUP BY ALL
"""
MONTHLY_DEMOGRAPHICS_SQL = f"""
SELECT * FROM ({DEMOGRAPHICS_OF_ALL_MONTHS_SQL}) WHERE month = 12 ORDER BY revenue DESC NULLS LAST
"""


def region_category_sales(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the ordering system's sales metrics for the year by month, region and category."""
    return sales.region_category_sales(load_table(spark, data_dir, ORDERS_TABLE), year)


REGION_CATEGORY_SALES_SQL = f"""
SELECT month, region, product_category, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customers, sum(sales_amount)::DECIMAL(20,2) AS total_sales
FROM sales_data WHERE year = {YEAR} GROUP BY ALL
"""


def top_customers_by_value(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the year's top ten customers by value."""
    return customers.top_customers_by_value(load_sales(spark, data_dir), year)


TOP_CUSTOMERS_BY_VALUE_SQL = f"""
SELECT customer_id, count(DISTINCT transaction_id) AS total_transactions, {REVENUE_SQL} AS customer_value,
       {_MEAN_AMOUNT} AS avg_transaction
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 LIMIT 10
"""


def top_customers_month(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = 12
) -> DataFrame:
    """Return the top five customers by spend for the given month."""
    return customers.top_customers_month(load_sales(spark, data_dir), year, month)


TOP_CUSTOMERS_MONTH_SQL = f"""
SELECT customer_id, {REVENUE_SQL} AS spending FROM processed_zone
WHERE year = {YEAR} AND month = 12 GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5
"""


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend for each month and category."""
    return customers.top_customers_per_category(load_sales(spark, data_dir))


TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
SELECT year, month, product_category,
       (row_number() OVER (PARTITION BY year, month, product_category
                           ORDER BY spending DESC NULLS LAST, customer_id))::INT AS position,
       customer_id, spending
FROM (SELECT year, month, product_category, customer_id, {REVENUE_SQL} AS spending
      FROM processed_zone GROUP BY ALL)
QUALIFY position <= 5
"""


def customer_ranking(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Rank all of the year's customers by value."""
    return customers.customer_ranking(load_sales(spark, data_dir), year)


CUSTOMER_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_value DESC NULLS LAST, customer_id) AS position, *
FROM (SELECT customer_id, {REVENUE_SQL} AS customer_value
      FROM processed_zone WHERE year = {YEAR} GROUP BY ALL)
ORDER BY position
"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per identified customer."""
    return customers.customer_profiles(load_sales(spark, data_dir))


CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id,
       first(gender ORDER BY date DESC, gender DESC) FILTER (gender IS NOT NULL) AS gender,
       first(age ORDER BY date DESC, age DESC) FILTER (age IS NOT NULL) AS age,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT transaction_id) AS total_transactions,
       {REVENUE_SQL} AS customer_value, count(DISTINCT gender) > 1 AS gender_conflict
FROM processed_zone WHERE {_IDENTIFIED} GROUP BY customer_id
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first-purchase month."""
    return customers.customer_cohort_retention(load_sales(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM processed_zone WHERE {_IDENTIFIED}),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, {REVENUE_SQL} AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def cross_database_customer_sales(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each customer's sales for the year across the retail and ordering databases."""
    order_lines = load_table(spark, data_dir, ORDERS_TABLE)
    return customers.cross_database_customer_sales(
        load_sales(spark, data_dir), order_lines, year
    )


CROSS_DATABASE_CUSTOMER_SALES_SQL = f"""
WITH retail AS (
    SELECT customer_id, {REVENUE_SQL} AS retail_sales FROM processed_zone WHERE year = {YEAR} GROUP BY ALL),
ordered AS (
    SELECT customer_id, sum(sales_amount)::DECIMAL(20,2) AS order_sales
    FROM sales_data WHERE year = {YEAR} AND customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, retail_sales, order_sales,
       (coalesce(retail_sales, 0) + coalesce(order_sales, 0))::DECIMAL(20,2) AS combined_sales,
       CASE WHEN ordered.customer_id IS NULL THEN 'retail_only'
            WHEN retail.customer_id IS NULL THEN 'orders_only' ELSE 'both' END AS found_in
FROM retail FULL JOIN ordered USING (customer_id)
"""


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that share a transaction id across the processed and raw zones."""
    columns = ["transaction_id", "customer_id"]
    processed = load_sales(spark, data_dir)
    raw = load_raw(spark, data_dir)
    return customers.link_customer_ids(
        processed.select(*columns).union(raw.select(*columns))
    )


LINK_CUSTOMER_IDS_SQL = f"""
WITH RECURSIVE trimmed AS (
    SELECT trim(transaction_id, ' ') AS transaction_id, trim(customer_id, ' ') AS customer_id
    FROM processed_zone
    UNION SELECT trim(transaction_id, ' '), trim(customer_id, ' ') FROM raw_zone),
sightings AS (SELECT * FROM trimmed WHERE transaction_id <> '' AND {_IDENTIFIED}),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM sightings a JOIN sightings b USING (transaction_id) WHERE a.customer_id <> b.customer_id),
reach(customer_id, origin) AS (
    SELECT one, one FROM links
    UNION SELECT other, origin FROM reach JOIN links ON one = customer_id WHERE origin < other)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY ALL)
"""


def period_overview(
    spark: SparkSession, data_dir: str, as_of: dt.date = MID_JANUARY
) -> DataFrame:
    """Summarize sales for this month, last month, this quarter and this year, relative to ``as_of``."""
    return trends.period_overview(load_sales(spark, data_dir), as_of)


PERIOD_OVERVIEW_SQL = f"""
SELECT period, first_day, last_day, count(year) AS transactions, {REVENUE_SQL} AS total_sales
FROM (VALUES ('this_month', DATE '{YEAR}-01-01', DATE '{YEAR}-01-31'),
             ('last_month', DATE '{YEAR - 1}-12-01', DATE '{YEAR - 1}-12-31'),
             ('this_quarter', DATE '{YEAR}-01-01', DATE '{YEAR}-03-31'),
             ('this_year', DATE '{YEAR}-01-01', DATE '{YEAR}-12-31')) AS periods(period, first_day, last_day)
LEFT JOIN processed_zone ON make_date(year, month, 1) BETWEEN first_day AND last_day
GROUP BY ALL
"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return trends.monthly_category_growth(load_sales(spark, data_dir))


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT year, month, product_category, year * 12 + month AS number, {REVENUE_SQL} AS revenue
    FROM processed_zone GROUP BY ALL)
SELECT t.year, t.month, t.product_category, t.revenue,
       m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
       (t.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS month_growth,
       (t.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth
FROM monthly t
LEFT JOIN monthly m ON m.product_category = t.product_category AND m.number = t.number - 1
LEFT JOIN monthly y ON y.product_category = t.product_category AND y.number = t.number - 12
"""


def daily_sales_trend(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return sales for every day of the year, with a 7-day moving average and a year-to-date total."""
    return trends.daily_sales_trend(load_sales(spark, data_dir), year)


DAILY_SALES_TREND_SQL = f"""
WITH daily AS (
    SELECT moment::DATE AS date, count(year) AS transactions,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
    FROM generate_series(DATE '{YEAR - 1}-12-26', DATE '{YEAR}-12-31', INTERVAL 1 DAY) AS days(moment)
    LEFT JOIN processed_zone ON processed_zone.date = moment::DATE GROUP BY 1),
averaged AS (
    SELECT *, (sum(revenue) OVER (ORDER BY date ROWS 6 PRECEDING))::DOUBLE / 7 AS revenue_7d_avg FROM daily)
SELECT *, (sum(revenue) OVER (ORDER BY date))::DECIMAL(20,2) AS revenue_ytd
FROM averaged WHERE year(date) = {YEAR}
"""


def key_findings(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the year's total sales with the top and bottom category and customer."""
    return findings.yearly_findings(load_sales(spark, data_dir), year)


KEY_FINDINGS_SQL = f"""
WITH sums AS (
    SELECT dimension, label, {REVENUE_SQL} AS sales
    FROM (UNPIVOT processed_zone ON product_category, customer_id INTO NAME dimension VALUE label)
    WHERE year = {YEAR} AND total_amount IS NOT NULL GROUP BY ALL)
SELECT dimension, count(sales) AS group_count, sum(sales)::DECIMAL(20,2) AS total_sales,
       first(label ORDER BY sales DESC, label) AS top_group, max(sales) AS top_sales,
       max(sales)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS top_share,
       first(label ORDER BY sales, label) AS bottom_group, min(sales) AS bottom_sales,
       min(sales)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS bottom_share
FROM (VALUES ('product_category'), ('customer_id')) AS dimensions(dimension)
LEFT JOIN sums USING (dimension) GROUP BY dimension
"""


def query_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the query service's daily health metrics per database."""
    return operations.query_run_health(load_table(spark, data_dir, "query_runs"))


QUERY_RUN_HEALTH_SQL = """
SELECT started_at::DATE AS run_date, db, count(*) AS runs, count(*) FILTER (state = 'SUCCEEDED') AS succeeded,
       succeeded / runs AS success_rate, count(*) FILTER (duration_ms >= 300000) AS timed_out,
       list(duration_ms ORDER BY duration_ms NULLS LAST)[(50 * count(duration_ms) + 99) // 100] AS p50_ms,
       list(duration_ms ORDER BY duration_ms NULLS LAST)[(95 * count(duration_ms) + 99) // 100] AS p95_ms,
       sum(scanned_bytes)::BIGINT AS scanned_bytes, sum(rows_returned)::BIGINT AS rows_returned
FROM (SELECT DISTINCT * FROM query_runs) GROUP BY 1, 2
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each stakeholder request."""
    requests = load_table(spark, data_dir, "stakeholder_requests")
    return operations.request_outcomes(
        requests, load_table(spark, data_dir, "query_runs")
    )


REQUEST_OUTCOMES_SQL = """
WITH counted AS (SELECT request_id, count(DISTINCT run_id) AS attempts FROM query_runs GROUP BY ALL),
answers AS (
    SELECT * FROM query_runs WHERE state = 'SUCCEEDED'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY started_at, run_id) = 1)
SELECT request_id, coalesce(attempts, 0) AS attempts,
       CASE WHEN run_id IS NOT NULL THEN 'answered' WHEN attempts > 0 THEN 'failed'
            ELSE 'never_run' END AS outcome,
       run_id AS answer_run_id,
       floor((epoch_us(started_at) - epoch_us(submitted_at)) / 1000)::BIGINT + duration_ms AS wait_ms
FROM stakeholder_requests LEFT JOIN counted USING (request_id) LEFT JOIN answers USING (request_id)
"""


def result_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runs, bytes and time that a result cache would have saved per repeated statement."""
    return operations.result_cache_savings(load_table(spark, data_dir, "query_runs"))


RESULT_CACHE_SAVINGS_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY db, statement_hash, (started_at - INTERVAL 3 HOUR)::DATE
                                 ORDER BY started_at, run_id) > 1 AS avoidable
    FROM (SELECT DISTINCT * FROM query_runs)
    WHERE state = 'SUCCEEDED' AND db IS NOT NULL AND statement_hash IS NOT NULL)
SELECT db, statement_hash, count(*) AS runs, count(*) FILTER (avoidable) AS avoidable_runs,
       coalesce(sum(scanned_bytes) FILTER (avoidable), 0)::BIGINT AS saved_bytes,
       coalesce(sum(duration_ms) FILTER (avoidable), 0)::BIGINT AS saved_ms
FROM marked GROUP BY 1, 2 HAVING avoidable_runs > 0
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category by month and by year, using materialized monthly sketches."""
    sketches = estimates.monthly_customer_sketches(load_sales(spark, data_dir))
    return estimates.approx_active_customers(
        materialize_to_folder(sketches, new_scratch_path(spark, "customer-sketches"))
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles per category."""
    return estimates.approx_amount_percentiles(load_sales(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer ids account for at least 0.2 percent of the rows."""
    return estimates.approx_frequent_customers(load_sales(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one percent sample of distinct transactions, stratified by category."""
    return estimates.sample_transactions(load_sales(spark, data_dir))
