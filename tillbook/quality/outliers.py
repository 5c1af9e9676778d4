"""Per-category outlier limits for transaction totals, computed by sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.workspace import materialize

# Prevents floating-point error from clipping a value that lies exactly on the limit.
_TOLERANCE = 1e-9


def amount_outlier_limits(
    sales_df: DataFrame, num_stddevs: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Remove outliers until convergence or ``max_passes``, and return each category's remaining amount range.

    An amount is an outlier if its logarithm is more than ``num_stddevs`` standard deviations from the mean
    of its category's remaining log amounts. The table is scanned once to build a histogram of distinct amounts.
    A category's inliers always form an interval, so each pass keeps only one row of state per category.
    """
    if num_stddevs < 1:
        raise ValueError(
            "With less than one deviation a category could lose all its rows"
        )
    positive_df = sales_df.filter(F.col("total_amount") > 0)
    histogram_df = materialize(
        aggregate(
            positive_df, ["product_category", "total_amount"], rows=row_count()
        ).withColumn("log_amount", F.log("total_amount"))
    )
    initial_limits_df = aggregate(
        histogram_df,
        ["product_category"],
        all_rows=F.sum("rows"),
        passes=F.lit(0),
        kept_rows=F.sum("rows"),
        low_amount=F.min("total_amount"),
        high_amount=F.max("total_amount"),
        center=_weighted_mean(F.col("log_amount")),
        spread=F.lit(float("inf")),
    )
    # The spread starts at infinity, so the first pass clips nothing and only computes the standard deviation.
    limits = _clip_outliers(
        histogram_df, LookupTable(initial_limits_df, ["product_category"]), num_stddevs
    )
    for iteration in range(1, max_passes + 1):
        limits = _clip_outliers(histogram_df, limits, num_stddevs)
        if limits.rows.filter(F.col("passes") == iteration).isEmpty():
            break

    return limits.rows.select(
        "product_category",
        F.col("passes").alias("rounds"),
        "kept_rows",
        (F.col("all_rows") - F.col("kept_rows")).alias("outlier_rows"),
        "low_amount",
        "high_amount",
    )


def _clip_outliers(
    histogram_df: DataFrame, limits: LookupTable, num_stddevs: float
) -> LookupTable:
    """Run one sigma-clipping pass and recompute the statistics of the inliers.

    Moments are centered on the previous mean to avoid catastrophic cancellation in the variance.
    """
    deviation = F.col("log_amount") - F.col("center")
    inliers_df = limits.join(histogram_df).filter(
        F.col("total_amount").between(F.col("low_amount"), F.col("high_amount"))
        & (F.abs(deviation) <= F.col("spread") * num_stddevs + _TOLERANCE)
    )
    mean_shift = _weighted_mean(deviation)
    updated_limits_df = aggregate(
        inliers_df,
        ["product_category", "all_rows"],
        passes=F.max("passes") + (F.sum("rows") < F.max("kept_rows")).cast("int"),
        kept_rows=F.sum("rows"),
        low_amount=F.min("total_amount"),
        high_amount=F.max("total_amount"),
        center=F.max("center") + mean_shift,
        spread=F.sqrt(
            F.greatest(
                _weighted_mean(deviation * deviation) - mean_shift * mean_shift,
                F.lit(0.0),
            )
        ),
    )
    return LookupTable(updated_limits_df, ["product_category"])


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("rows")) / F.sum("rows")
