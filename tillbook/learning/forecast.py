"""Daily revenue forecasts per product category."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, coalesce_zero
from tillbook.operators.grouping import aggregate
from tillbook.workspace import checkpoint

DAYS_PER_WEEK = 7
# Weekly seasonality is stable and needs a long history to estimate; the level drifts, so its weights decay faster.
PATTERN_HALF_LIFE_WEEKS = 26
LEVEL_HALF_LIFE_WEEKS = 3
# Daily revenue is capped at this multiple of the category's daily median.
SPIKE_FACTOR = 5


def forecast_daily_sales(
    sales: DataFrame, vocabulary: DataFrame, start_date: dt.date, days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue for ``days`` days from ``start_date`` for each category in the vocabulary.

    The forecast is the category's median weekly revenue times the weekday's average share of weekly revenue.
    Both are weighted with exponential decay over all weeks from the category's first sale to ``start_date``.
    Using the median and capping daily revenue keeps promotions and data entry errors from skewing the forecast.

    The first aggregation reduces the data to one row per category and day. All windows are partitioned by category.
    """
    end_date = start_date + dt.timedelta(days - 1)
    by_category = Window.partitionBy("product_category")
    daily = aggregate(
        sales.filter(F.col("date") <= end_date),
        ["product_category", "date"],
        revenue=money_sum(),
    )
    daily = checkpoint(daily.join(vocabulary, "product_category", "left_semi"))

    age = F.floor((F.datediff(F.lit(start_date), "date") - 1) / DAYS_PER_WEEK)
    history = (
        daily.filter((F.col("date") < start_date) & (F.col("revenue") > 0))
        .withColumns(
            {
                "age": age,
                "revenue": F.least(
                    "revenue", SPIKE_FACTOR * F.median("revenue").over(by_category)
                ),
            }
        )
        .withColumn(
            "week_revenue",
            F.sum("revenue").over(Window.partitionBy("product_category", "age")),
        )
    )
    weighted_share = (
        _decay_weight(F.col("age"), PATTERN_HALF_LIFE_WEEKS)
        * F.col("revenue")
        / F.col("week_revenue")
    )
    shares = aggregate(
        history,
        ["product_category", F.weekday("date").alias("weekday")],
        share=F.sum(weighted_share),
    )
    shares = shares.withColumn(
        "share", F.try_divide("share", F.sum("share").over(by_category))
    )

    # Weeks without sales have no row and would sort last, but still count toward the total weight (a geometric series).
    weeks = history.select("product_category", "age", "week_revenue").distinct()
    cumsum = F.sum(_decay_weight(F.col("age"), LEVEL_HALF_LIFE_WEEKS)).over(
        by_category.orderBy(F.desc("week_revenue"))
    )
    tail_decay = _decay_weight(
        F.max("age").over(by_category) + 1, LEVEL_HALF_LIFE_WEEKS
    )
    total_weight = (1 - tail_decay) / (
        1 - _decay_weight(F.lit(1), LEVEL_HALF_LIFE_WEEKS)
    )
    median_candidates = weeks.withColumn(
        "reaches_half", cumsum * 2 >= total_weight
    ).filter("reaches_half")
    levels = aggregate(
        median_candidates, ["product_category"], level=F.max("week_revenue")
    )

    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("date")
    date_spine = vocabulary.select("product_category", dates).withColumn(
        "weekday", F.weekday("date")
    )
    return (
        date_spine.join(daily, ["product_category", "date"], "left")
        .join(shares, ["product_category", "weekday"], "left")
        .join(levels, "product_category", "left")
        .select(
            "product_category",
            "date",
            coalesce_zero(F.col("revenue")).alias("actual_revenue"),
            F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def _decay_weight(age: Column, half_life: int) -> Column:
    return F.pow(0.5, age / half_life)
