"""Exact percentiles of integer columns, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import add_bucket_positions, aggregate
from tillbook.operators.joins import LookupTable

# Each bucket covers 2**12 consecutive values, which limits how much of a group a single task sorts.
_BUCKET_BITS = 12


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute one column per named percentile for each group, using the nearest rank ``ceil(percent * n / 100)``.

    Nulls are ignored and all-null groups are omitted. A coarse histogram locates the buckets containing
    the target ranks; per-value counts are computed for those buckets only.
    """
    values_df = df.filter(F.col(column).isNotNull()).select(
        *keys,
        F.col(column).alias("value"),
        F.shiftright(column, _BUCKET_BITS).alias("bucket")
    )
    histogram_df = add_bucket_positions(
        aggregate(values_df, [*keys, "bucket"], bucket_rows=row_count()), keys
    )
    target_buckets = LookupTable(
        histogram_df.filter(
            F.array_contains(
                F.array(*map(_contains_percentile, percentiles.values())), True
            )
        ).select(
            *keys,
            "bucket",
            F.col("rows_before").alias("offset"),
            F.col("group_rows").alias("total")
        ),
        [*keys, "bucket"],
    )

    bucket_keys = [*keys, "offset", "total"]
    value_counts_df = aggregate(
        target_buckets.join(values_df),
        [*bucket_keys, F.col("value").alias("bucket")],
        bucket_rows=row_count(),
    )
    cumulative_df = add_bucket_positions(value_counts_df, bucket_keys).withColumns(
        {
            "rows_before": F.col("rows_before") + F.col("offset"),
            "group_rows": F.col("total"),
        }
    )
    agg_exprs = {
        name: F.max(F.when(_contains_percentile(percent), F.col("bucket")))
        for name, percent in percentiles.items()
    }
    return aggregate(cumulative_df, keys, **agg_exprs)


def _contains_percentile(percent: int) -> Column:
    """Check whether a bucket contains the percentile, using integer arithmetic to avoid rounding errors."""
    target = F.col("group_rows") * percent
    return (F.col("rows_before") * 100 < target) & (
        target <= (F.col("rows_before") + F.col("bucket_rows")) * 100
    )
