"""Metrics for summaries and dashboards."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, safe_divide, row_count
from tillbook.operators.filters import filter_period
from tillbook.operators.grouping import add_age_group, aggregate, stack_dimensions
from tillbook.sources.parquet import estimate_shuffle_partitions


def key_findings(
    report: DataFrame, key: str, measure: str, per: Sequence[str] = ()
) -> DataFrame:
    """Summarize a report of amounts by ``key``: group count, total, and the top and bottom groups with their shares.

    Groups with a null measure are ignored, and ties go to the smaller key for both top and bottom. The result
    has one row, or one per combination of the ``per`` columns.
    """

    def first_by(sort_key: Column) -> Column:
        return F.min(
            F.struct(
                sort_key.alias("rank"),
                F.col(key).alias("group"),
                F.col(measure).alias("sales"),
            )
        )

    summary = aggregate(
        report.filter(F.col(measure).isNotNull()),
        per,
        group_count=row_count(),
        total_sales=money_sum(measure),
        top=first_by(-F.col(measure)),
        bottom=first_by(F.col(measure)),
    )
    top_bottom_cols = {}
    for prefix in ("top", "bottom"):
        top_bottom_cols[f"{prefix}_group"] = F.col(f"{prefix}.group")
        top_bottom_cols[f"{prefix}_sales"] = F.col(f"{prefix}.sales")
        top_bottom_cols[f"{prefix}_share"] = safe_divide(
            F.col(f"{prefix}.sales"), F.col("total_sales")
        )
    return summary.withColumns(top_bottom_cols).drop("top", "bottom")


def yearly_findings(
    sales: DataFrame,
    year: int,
    dimensions: Sequence[str] = ("product_category", "customer_id"),
) -> DataFrame:
    """Compute :func:`key_findings` for a year's sales, returning one row per dimension."""

    def summarize_dimension(dimension: str) -> DataFrame:
        report = aggregate(filter_period(sales, year), [dimension], sales=money_sum())
        return key_findings(report, dimension, "sales").select(
            F.lit(dimension).alias("dimension"), "*"
        )

    return reduce(DataFrame.unionByName, map(summarize_dimension, dimensions))


def monthly_report_pack(sales: DataFrame) -> DataFrame:
    """Transactions, customers, revenue and revenue share per month, in total and by each standard dimension.

    All dimensions come from one scan. Customers are counted exactly, by summing per customer first. The rows are
    shuffled once, by month and customer, before they are repeated per dimension. So a dominant month or category is
    spread over all tasks, and a task holds the same number of customers however large the table is.
    """
    dimensions = ["gender", "product_category", "age_group"]
    month_keys = ["year", "month"]
    group_keys = ["year", "month", "dimension", "group_value"]
    total_aggs = {
        "transactions": F.sum("transactions"),
        "revenue": money_sum("revenue"),
    }

    projected = add_age_group(sales).select(
        *month_keys, "customer_id", "total_amount", *dimensions
    )
    repartitioned = projected.repartition(
        estimate_shuffle_partitions(sales), *month_keys, "customer_id"
    )
    unpivoted = stack_dimensions(
        repartitioned,
        {"total": F.lit("total")} | {name: F.col(name) for name in dimensions},
    )
    per_customer = aggregate(
        unpivoted,
        [*group_keys, "customer_id"],
        transactions=row_count(),
        revenue=money_sum(),
    )
    report = aggregate(
        per_customer, group_keys, customers=F.count("customer_id"), **total_aggs
    )

    month_total = F.max(F.when(F.col("dimension") == "total", F.col("revenue"))).over(
        Window.partitionBy(*month_keys)
    )
    share = safe_divide(F.col("revenue"), month_total)
    return report.select(
        *group_keys,
        "transactions",
        "customers",
        "revenue",
        share.alias("revenue_share"),
    )
