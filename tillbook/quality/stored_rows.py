"""Data quality checks on the values in the processed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, row_count
from tillbook.functions.text import is_blank
from tillbook.operators.grouping import aggregate
from tillbook.operators.spelling import find_nearest_entries
from tillbook.schema import GENDERS, POSITIVE_MEASURES
from tillbook.workspace import checkpoint

# Enough precision to hold the maximum quantity times the maximum price without overflow.
_PRODUCT_TYPE = "decimal(22,2)"


def _row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule, keyed by rule name."""
    return {
        **{
            f"null_{name}": F.col(name).isNull()
            for name in ("gender", "age", *POSITIVE_MEASURES)
        },
        **{
            f"blank_{name}": is_blank(F.col(name))
            for name in ("transaction_id", "customer_id", "product_category")
        },
        "invalid_gender": ~F.col("gender").isin(*GENDERS),
        "non_positive_age": F.col("age") <= 0,
    }


def quality_report(sales_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return one row per data quality rule with its ``violations`` and the ``total_rows`` checked.

    Counts are pre-aggregated by category, so only one row per category is joined to the vocabulary.
    """
    rules = _row_rules()
    category_counts_df = aggregate(
        sales_df,
        ["product_category"],
        rows=row_count(),
        **{name: F.count_if(rule) for name, rule in rules.items()},
    ).join(
        vocabulary_df.select("product_category", F.lit(True).alias("known")),
        "product_category",
        "left",
    )
    distinct_count_df = aggregate(
        sales_df, [], distinct_ids=F.count_distinct("transaction_id")
    )

    violations = {
        **{name: F.sum(name) for name in rules},
        "repeated_transaction_id": F.sum("rows") - F.sum("distinct_ids"),
        "unknown_category": F.sum(F.when(F.col("known").isNull(), F.col("rows"))),
    }
    totals_df = aggregate(
        category_counts_df.unionByName(distinct_count_df, allowMissingColumns=True),
        [],
        total_rows=F.sum("rows"),
        **violations,
    )
    return (
        totals_df.fillna(0)
        .unpivot("total_rows", list(violations), "rule", "violations")
        .select("rule", "violations", "total_rows")
    )


def match_unknown_categories(
    sales_df: DataFrame, vocabulary_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each category missing from the vocabulary, with its row count, revenue and closest fuzzy match."""
    category_totals_df = aggregate(
        sales_df, ["product_category"], row_count=row_count(), revenue=money_sum()
    )
    unknown_df = checkpoint(
        category_totals_df.join(vocabulary_df, "product_category", "left_anti")
    )
    suggestions_df = find_nearest_entries(
        unknown_df, vocabulary_df, "product_category", max_distance
    )
    return unknown_df.join(suggestions_df, "product_category", "left")


def amount_mismatch_audit(sales_df: DataFrame) -> DataFrame:
    """Return the rows whose total does not equal quantity times unit price. The load does not recompute totals."""
    expected_amount = (F.col("quantity") * F.col("price_per_unit")).cast(_PRODUCT_TYPE)
    return sales_df.filter(F.col("total_amount") != expected_amount).select(
        "transaction_id",
        "date",
        "product_category",
        *POSITIVE_MEASURES,
        expected_amount.alias("expected_amount"),
        (F.col("total_amount") - expected_amount)
        .cast(_PRODUCT_TYPE)
        .alias("difference"),
    )
