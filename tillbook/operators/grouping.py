"""Aggregation helpers and running totals that parallelize within large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.demographics import age_group


def aggregate(
    rows: DataFrame, by: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Compute the named measures per group. With no grouping keys, return exactly one row."""
    return rows.groupBy(*by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def add_age_group(rows: DataFrame) -> DataFrame:
    """Add an ``age_group`` column by bucketing ``age``."""
    return rows.withColumn("age_group", age_group())


def stack_dimensions(rows: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per dimension, adding ``dimension`` and ``group_value`` columns."""
    dimension_structs = [
        F.struct(F.lit(dimension).alias("dimension"), expr.alias("group_value"))
        for dimension, expr in dimensions.items()
    ]
    return rows.select("*", F.inline(F.array(*dimension_structs)))


def add_bucket_positions(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative row counts to a per-group histogram.

    ``histogram_df`` has one row per group and ``bucket``, with a count in ``bucket_rows``. Adds
    ``rows_before``, the row count of the group's preceding buckets, and ``group_rows``, the group total.
    This is the first step in selecting a group's k-th row without a full sort: only the bucket containing
    position k needs to be searched.
    """
    group_window = Window.partitionBy(*keys).orderBy("bucket")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "rows_before": F.sum("bucket_rows").over(cumulative_window)
            - F.col("bucket_rows"),
            "group_rows": F.sum("bucket_rows").over(full_window),
        }
    )
