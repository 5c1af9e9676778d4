"""Customer-level reports.

Each report starts with a map-side aggregation per customer, so hot keys such as the walk-in
account do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.demographics import is_identified_customer
from tillbook.functions.measures import (
    mean,
    money_sum,
    coalesce_zero,
    safe_divide,
    row_count,
)
from tillbook.functions.periods import month_index_from_date, month_start
from tillbook.operators.components import connected_components
from tillbook.operators.dedup import find_conflicting_duplicates
from tillbook.operators.filters import filter_period
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.operators.ranking import rank_all, top_k, top_k_per_group
from tillbook.schema import MONEY_TOTAL
from tillbook.workspace import materialize


def top_customers_by_value(sales: DataFrame, year: int, n: int = 10) -> DataFrame:
    """Return the year's top ``n`` customers by value, with their distinct transaction count and mean spend.

    The distinct count shuffles transaction ids, so it is computed only for the top customers.
    """
    year_sales = filter_period(sales, year)
    totals = aggregate(
        year_sales,
        ["customer_id"],
        customer_value=money_sum(),
        avg_transaction=mean("total_amount"),
    )
    top_n = LookupTable(
        top_k(totals, "customer_value", ["customer_id"], n), ["customer_id"]
    )
    metrics = aggregate(
        top_n.join(year_sales),
        totals.columns,
        total_transactions=F.count_distinct("transaction_id"),
    )
    report = metrics.select(
        "customer_id", "total_transactions", "customer_value", "avg_transaction"
    )
    return top_k(report, "customer_value", ["customer_id"], n)


def top_customers_month(
    sales: DataFrame, year: int, month: int, n: int = 5
) -> DataFrame:
    """Return the top ``n`` customers by spend for the given month."""
    spending = aggregate(
        filter_period(sales, year, month), ["customer_id"], spending=money_sum()
    )
    return top_k(spending, "spending", ["customer_id"], n)


def top_customers_per_category(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` customers by spend for each month and category."""
    group_keys = ["year", "month", "product_category"]
    spending = aggregate(sales, [*group_keys, "customer_id"], spending=money_sum())
    top_n = top_k_per_group(spending, group_keys, "spending", ["customer_id"], n)
    return top_n.select(*group_keys, "position", "customer_id", "spending")


def customer_ranking(sales: DataFrame, year: int) -> DataFrame:
    """Rank all of the year's customers by value, highest first."""
    totals = aggregate(
        filter_period(sales, year), ["customer_id"], customer_value=money_sum()
    )
    return rank_all(totals, "customer_value", ["customer_id"])


def customer_profiles(sales: DataFrame) -> DataFrame:
    """Return one row per identified customer: latest non-null gender and age, lifetime metrics and a conflict flag.

    Gender and age are resolved independently. Ties on the latest date are broken by taking the greatest value.
    """

    def latest_non_null(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("last_date", column)))[
            column
        ]

    identified_sales = sales.filter(is_identified_customer(F.col("customer_id")))
    # Min/max on strings and structs forces a sort-based aggregation, so pre-aggregate the dates and amounts first.
    pre_aggregated = aggregate(
        identified_sales,
        ["customer_id", "gender", "age"],
        first_date=F.min("date"),
        last_date=F.max("date"),
        amount=money_sum(),
    )
    profiles = aggregate(
        pre_aggregated,
        ["customer_id"],
        gender=latest_non_null("gender"),
        age=latest_non_null("age"),
        first_date=F.min("first_date"),
        last_date=F.max("last_date"),
        customer_value=money_sum("amount"),
        gender_conflict=~F.min("gender").eqNullSafe(F.max("gender")),
    )
    # Count separately to keep the other aggregates out of the transaction id shuffle.
    counts = aggregate(
        identified_sales,
        ["customer_id"],
        total_transactions=F.count_distinct("transaction_id"),
    )
    metric_cols = ["first_date", "last_date", "total_transactions", "customer_value"]
    return profiles.join(counts, "customer_id").select(
        "customer_id", "gender", "age", *metric_cols, "gender_conflict"
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first-purchase month.

    Both windows run over monthly totals, so each partition has at most one row per calendar month.
    """
    monthly_activity = aggregate(
        sales.filter(is_identified_customer(F.col("customer_id"))),
        ["customer_id", month_index_from_date(F.col("date")).alias("active_month")],
        revenue=money_sum(),
    ).withColumn(
        "first_month", F.min("active_month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity = aggregate(
        monthly_activity,
        [
            month_start(F.col("first_month")).alias("cohort_month"),
            (F.col("active_month") - F.col("first_month")).alias("months_since"),
        ],
        active_customers=row_count(),
        revenue=money_sum("revenue"),
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    retention = safe_divide(F.col("active_customers"), F.col("cohort_size"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        retention.alias("retention"),
        "revenue",
    )


def cross_database_customer_sales(
    sales: DataFrame, order_lines: DataFrame, year: int
) -> DataFrame:
    """Return each customer's sales in the retail and ordering systems, and which systems the customer appears in.

    The two tables are unioned and then aggregated, which takes one shuffle and no join.
    """

    def normalize(df: DataFrame, amount_col: str, is_retail: bool) -> DataFrame:
        filtered = filter_period(df, year).filter(F.col("customer_id").isNotNull())
        return filtered.select(
            "customer_id",
            F.col(amount_col).alias("amount"),
            F.lit(is_retail).alias("is_retail"),
        )

    combined = normalize(sales, "total_amount", True).unionByName(
        normalize(order_lines, "sales_amount", False)
    )
    retail = F.col("is_retail")
    amount = F.col("amount")
    retail_sales = money_sum(F.when(retail, amount))
    order_sales = money_sum(F.when(~retail, amount))
    return aggregate(
        combined,
        ["customer_id"],
        retail_sales=retail_sales,
        order_sales=order_sales,
        combined_sales=(coalesce_zero(retail_sales) + coalesce_zero(order_sales)).cast(
            MONEY_TOTAL
        ),
        found_in=F.when(F.bool_and(retail), "retail_only")
        .when(F.bool_or(retail), "both")
        .otherwise("orders_only"),
    )


def link_customer_ids(transactions: DataFrame) -> DataFrame:
    """Group customer ids that share a transaction id, directly or transitively, into connected components.

    Returns each linked ``customer_id`` with ``group_id`` (the group's smallest id) and ``group_size``. Ids are
    linked to the smallest id on their transaction instead of pairwise, so the edge count grows linearly.
    """
    id_pairs = transactions.select(
        *[F.trim(name).alias(name) for name in ("transaction_id", "customer_id")]
    ).filter(
        (F.col("transaction_id") != "") & is_identified_customer(F.col("customer_id"))
    )
    conflicts = materialize(find_conflicting_duplicates(id_pairs).distinct())
    min_ids = LookupTable(
        aggregate(conflicts, ["transaction_id"], anchor=F.min("customer_id")),
        ["transaction_id"],
    )

    components = connected_components(min_ids.join(conflicts), "customer_id", "anchor")
    component_sizes = LookupTable(
        aggregate(components, ["component"], group_size=row_count()), ["component"]
    )
    return component_sizes.join(components).toDF(
        "customer_id", "group_id", "group_size"
    )
