"""Sales trend reports. All windows run over daily or monthly aggregates, so the date range bounds their size."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, coalesce_zero, safe_divide, row_count
from tillbook.functions.periods import STANDARD_PERIODS, Period, month_index
from tillbook.operators.grouping import aggregate
from tillbook.schema import MONEY_TOTAL

AVERAGE_DAYS = 7


def period_overview(
    sales: DataFrame, as_of: dt.date, periods: Sequence[str] = STANDARD_PERIODS
) -> DataFrame:
    """Return one row per named period with its date range, transaction count and sales, using a single scan."""
    periods_by_name = {name: Period.relative(name, as_of) for name in periods}
    filtered = sales.filter(
        reduce(or_, (period.condition() for period in periods_by_name.values()))
    )
    monthly = aggregate(
        filtered, ["year", "month"], rows=row_count(), amount=money_sum()
    )

    def summarize_period(name: str, period: Period) -> Column:
        in_period = period.condition()
        return F.struct(
            F.lit(name).alias("period"),
            F.lit(period.first_day).alias("first_day"),
            F.lit(period.last_day).alias("last_day"),
            F.coalesce(F.sum(F.when(in_period, F.col("rows"))), F.lit(0)).alias(
                "transactions"
            ),
            money_sum(F.when(in_period, F.col("amount"))).alias("total_sales"),
        )

    overview = aggregate(
        monthly,
        [],
        periods=F.array(
            *[summarize_period(*entry) for entry in periods_by_name.items()]
        ),
    )
    return overview.select(F.inline("periods"))


def monthly_category_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth.

    Range frames over the month index make a month without sales yield null instead of an earlier month's revenue.
    """
    monthly = aggregate(
        sales, ["year", "month", "product_category"], revenue=money_sum()
    )
    window = Window.partitionBy("product_category").orderBy(
        month_index(F.col("year"), F.col("month"))
    )

    def growth_rate(baseline_col: str) -> Column:
        return safe_divide(F.col("revenue") - F.col(baseline_col), F.col(baseline_col))

    return monthly.withColumns(
        {
            "previous_month_revenue": F.max("revenue").over(
                window.rangeBetween(-1, -1)
            ),
            "previous_year_revenue": F.max("revenue").over(
                window.rangeBetween(-12, -12)
            ),
        }
    ).withColumns(
        {
            "month_growth": growth_rate("previous_month_revenue"),
            "year_growth": growth_rate("previous_year_revenue"),
        }
    )


def daily_sales_trend(
    sales: DataFrame, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Return one row per day in the given years, with a seven-day moving average and year-to-date revenue.

    Days without sales count as 0. At the start of a year, the moving average includes days from the previous year.
    """
    last_year = first_year if last_year is None else last_year
    lookback = dt.timedelta(AVERAGE_DAYS - 1)
    filtered = sales.filter(
        F.col("date").between(
            dt.date(first_year, 1, 1) - lookback, dt.date(last_year, 12, 31)
        )
    )
    daily = aggregate(filtered, ["date"], transactions=row_count(), revenue=money_sum())

    year = F.col("report_year")
    days = F.sequence(
        F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), lookback.days),
        F.make_date(year, F.lit(12), F.lit(31)),
    )
    years = sales.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    date_spine = years.select(F.col("id").cast("int").alias("report_year")).withColumn(
        "date", F.explode(days)
    )
    series = date_spine.join(daily, "date", "left").withColumns(
        {
            "transactions": F.coalesce("transactions", F.lit(0)),
            "revenue": coalesce_zero(F.col("revenue")),
        }
    )

    window = Window.partitionBy(year).orderBy("date")
    in_year = F.year("date") == year
    moving_sum = F.sum("revenue").over(
        window.rowsBetween(-lookback.days, Window.currentRow)
    )
    ytd_sum = F.sum(F.when(in_year, F.col("revenue"))).over(window)
    return (
        series.withColumns(
            {
                "revenue_7d_avg": safe_divide(moving_sum, F.lit(AVERAGE_DAYS)),
                "revenue_ytd": ytd_sum.cast(MONEY_TOTAL),
            }
        )
        .filter(in_year)
        .drop("report_year")
    )
