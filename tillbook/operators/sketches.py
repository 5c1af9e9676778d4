"""Approximate aggregations using mergeable sketches, for cases where exact results need a large shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The count error of a frequent-items sketch tracking m items is at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values in ``column``.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute ``value_count`` and one column per named quantile for each group, ignoring nulls.

    Each estimate is an actual value from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    summary_df = aggregate(
        df.filter(F.col(column).isNotNull()),
        keys,
        value_count=row_count(),
        values=F.percentile_approx(
            column, list(quantiles.values()), math.ceil(1 / rank_error)
        ),
    )
    quantile_columns = [
        F.col("values")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select(*keys, "value_count", *quantile_columns)


def frequent_items(
    df: DataFrame, item: Column, share: float, error: float
) -> DataFrame:
    """Find heavy hitters: values of ``item`` with an estimated relative frequency of at least ``share``.

    Returns ``item`` and ``approx_rows``. Each estimate is accurate to within ``error`` times the row count,
    regardless of input order. Runs in a single pass and shuffles only fixed-size sketches.
    """
    if not 0 < error < share:
        raise ValueError("The error must be above 0 and below the share")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error)
    max_results = min(max_items_tracked, math.ceil(1 / (share - error)))

    partial_df = aggregate(
        df.select(
            item.alias("item"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        ),
        ["merge_group"],
        sketch=F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})"),
        total=row_count(),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged_df = aggregate(
        partial_df,
        [F.lit(True).alias("everything")],
        sketch=F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
        total=F.sum("total"),
    )
    return (
        merged_df.select(
            "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
        )
        .filter(F.col("count") >= F.col("total") * share)
        .select("item", F.col("count").alias("approx_rows"))
    )
