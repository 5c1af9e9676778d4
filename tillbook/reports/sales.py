"""Standard sales reports. Each takes the processed table and filters it by its partition keys.

Rows are not deduplicated. Grouping uses exact string matches, and a null gender forms its own group.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import mean, money_sum, row_count
from tillbook.operators.cleaning import add_absent_columns
from tillbook.operators.filters import Bounds, filter_period, filter_relative_period
from tillbook.operators.grouping import add_age_group, aggregate
from tillbook.operators.ranking import sort_by_measure, top_k
from tillbook.schema import LINEAGE, PARTITION_KEYS


def record_count(sales: DataFrame, year: int) -> DataFrame:
    """Count the rows stored for a year. Useful as a smoke test that the table is queryable."""
    return aggregate(filter_period(sales, year), [], total_records=row_count())


def category_sales_year(sales: DataFrame, year: int) -> DataFrame:
    """Return sales per product category for a full year."""
    return _total_sales_by(filter_period(sales, year), "product_category")


def category_sales_month(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Return sales per product category for one month."""
    return _total_sales_by(filter_period(sales, year, month), "product_category")


def category_sales_from_month(
    sales: DataFrame, year: int, first_month: int
) -> DataFrame:
    """Return sales per product category from ``first_month`` through the end of the year."""
    return _total_sales_by(
        filter_period(sales, year, (first_month, None)), "product_category"
    )


def category_sales_last_month(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Return sales per product category for the previous calendar month, relative to ``as_of``."""
    return _total_sales_by(
        filter_relative_period(sales, "last_month", as_of), "product_category"
    )


def category_performance(sales: DataFrame, year: int) -> DataFrame:
    """Return transaction count, units, revenue and unweighted average price per category, highest revenue first."""
    report = aggregate(
        filter_period(sales, year),
        ["product_category"],
        transaction_count=row_count(),
        total_quantity=F.sum("quantity"),
        revenue=money_sum(),
        avg_price=mean("price_per_unit"),
    )
    return sort_by_measure(report, "revenue", ["product_category"])


def category_avg_age(sales: DataFrame, year: int) -> DataFrame:
    """Return customer age per category, averaged over transactions, so frequent buyers carry more weight."""
    return aggregate(
        filter_period(sales, year), ["product_category"], avg_age=mean("age")
    )


def top_categories_this_quarter(
    sales: DataFrame, as_of: dt.date, n: int = 5
) -> DataFrame:
    """Return the top ``n`` categories by revenue for the quarter containing ``as_of``."""
    quarter = filter_relative_period(sales, "this_quarter", as_of)
    return top_k(
        aggregate(quarter, ["product_category"], revenue=money_sum()),
        "revenue",
        ["product_category"],
        n,
    )


def total_sales_this_month(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Return one row with total sales for the month containing ``as_of``. The total is null if there are no sales."""
    return _total_sales_by(filter_relative_period(sales, "this_month", as_of))


def gender_sales_this_month(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Return sales per gender for the month containing ``as_of``."""
    return _total_sales_by(filter_relative_period(sales, "this_month", as_of), "gender")


def gender_summary(sales: DataFrame, year: int) -> DataFrame:
    """Return transaction count, revenue and average transaction value per gender."""
    return aggregate(
        filter_period(sales, year),
        ["gender"],
        transaction_count=row_count(),
        revenue=money_sum(),
        avg_transaction=mean("total_amount"),
    )


def gender_revenue_month_range(
    sales: DataFrame, year: int, first_month: int, last_month: int
) -> DataFrame:
    """Return transaction count and revenue per gender over an inclusive range of months."""
    period_sales = filter_period(sales, year, (first_month, last_month))
    return aggregate(
        period_sales, ["gender"], transactions=row_count(), revenue=money_sum()
    )


def gender_avg_spend(sales: DataFrame, year: int) -> DataFrame:
    """Return transaction count and average spend per gender."""
    return _spend_stats_by(filter_period(sales, year), "gender")


def gender_category_patterns(sales: DataFrame, year: int) -> DataFrame:
    """Return transaction count and average spend per gender and category."""
    return _spend_stats_by(filter_period(sales, year), "gender", "product_category")


def age_group_revenue(sales: DataFrame, year: int) -> DataFrame:
    """Return transaction count and revenue per age group, highest revenue first."""
    with_age_group = add_age_group(filter_period(sales, year))
    report = aggregate(
        with_age_group, ["age_group"], transactions=row_count(), revenue=money_sum()
    )
    return sort_by_measure(report, "revenue", ["age_group"])


def monthly_demographics(sales: DataFrame, year: int, month: Bounds) -> DataFrame:
    """Return revenue, transaction count and average age per month, gender and category, highest revenue first."""
    keys = ["year", "month", "gender", "product_category"]
    report = aggregate(
        filter_period(sales, year, month),
        keys,
        revenue=money_sum(),
        transaction_count=row_count(),
        avg_customer_age=mean("age"),
    )
    return sort_by_measure(report, "revenue", keys)


def monthly_demographics_template(table: str) -> str:
    """Return :func:`monthly_demographics` as a saved query on a catalog table, parameterized by year and month."""
    return f"""
        SELECT year, month, gender, product_category,
               sum(total_amount) AS revenue, count(*) AS transaction_count, avg(age) AS avg_customer_age
        FROM {table}
        WHERE year = :year AND month = :month
        GROUP BY ALL
    """


def daily_totals(sales: DataFrame) -> DataFrame:
    """Return row count and revenue per daily partition."""
    return aggregate(sales, PARTITION_KEYS, row_count=row_count(), revenue=money_sum())


def monthly_category_totals(sales: DataFrame) -> DataFrame:
    """Return transaction count, units and revenue per month and category, for review after a load."""
    return aggregate(
        sales,
        ["year", "month", "product_category"],
        transaction_count=row_count(),
        total_quantity=F.sum("quantity"),
        revenue=money_sum(),
    )


def channel_sales(sales: DataFrame) -> DataFrame:
    """Return row count, revenue and latest processed date per month and data source."""
    return aggregate(
        add_absent_columns(sales, LINEAGE),
        ["year", "month", "data_source"],
        row_count=row_count(),
        revenue=money_sum(),
        last_processed=F.max("processed_date"),
    )


def region_category_sales(order_lines: DataFrame, year: int) -> DataFrame:
    """Aggregate order lines into distinct orders, customers and sales net of refunds per month, region and category."""
    return aggregate(
        filter_period(order_lines, year),
        ["month", "region", "product_category"],
        order_count=F.count_distinct("order_id"),
        customers=F.count_distinct("customer_id"),
        total_sales=money_sum("sales_amount"),
    )


def _total_sales_by(sales: DataFrame, *keys: str) -> DataFrame:
    return aggregate(sales, keys, total_sales=money_sum())


def _spend_stats_by(sales: DataFrame, *keys: str) -> DataFrame:
    return aggregate(
        sales, keys, transactions=row_count(), avg_spend=mean("total_amount")
    )
