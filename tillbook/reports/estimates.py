"""Approximate reports for exploring tables where repeated exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.sampling import stratified_sample
from tillbook.operators.sketches import (
    approx_quantiles,
    build_hll_sketch,
    frequent_items,
)
from tillbook.schema import TRANSACTION_COLUMNS


def monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a transaction count and customer HLL sketch per month and category, compact enough to store."""
    group_keys = ["year", "month", "product_category"]
    return aggregate(
        sales,
        group_keys,
        transactions=row_count(),
        customer_sketch=build_hll_sketch("customer_id"),
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category and month, with yearly rollup rows that have a null month.

    Uses only the output of :func:`monthly_customer_sketches`. A customer active in several months counts once per year.
    """
    with_rollup_rows = sketches.withColumn(
        "month", F.explode(F.array("month", F.lit(None)))
    )
    return aggregate(
        with_rollup_rows,
        ["year", "month", "product_category"],
        transactions=F.sum("transactions"),
        approx_customers=F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")),
    )


def approx_amount_percentiles(
    sales: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the transaction amount per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = approx_quantiles(
        sales, ["product_category"], "total_amount", quantiles, rank_error
    )
    return estimates.withColumnRenamed("value_count", "amount_count")


def approx_frequent_customers(
    sales: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find ids that skew customer reports: all with at least ``min_support`` of the rows, none with under half that."""
    heavy_hitters = frequent_items(
        sales, F.col("customer_id"), share=0.75 * min_support, error=min_support / 5
    )
    return heavy_hitters.withColumnRenamed("item", "customer_id")


def sample_transactions(
    sales: DataFrame, one_in_n: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic stratified sample of distinct transactions, with at least one row per category."""
    return stratified_sample(
        sales.select(*TRANSACTION_COLUMNS), ["product_category"], one_in_n, seed
    )
