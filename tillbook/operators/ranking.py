"""Sorting and top-k. Ties are always broken by key, so results are deterministic."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID in the rest.
_ROW_INDEX_BITS = 33
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, then ``keys`` ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, keys)]


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``keys``."""
    return df.orderBy(*ranking_order(measure, keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with no extra rows for ties. Each task keeps ``n`` rows, avoiding a full sort."""
    return sort_by_measure(df, measure, keys).limit(n)


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``position`` column.

    Spark applies the window group limit before the shuffle, so a large group is never sent whole to one task. By
    default this only applies to limits up to 1000, so the session's threshold is raised for a larger ``n``.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get(_GROUP_LIMIT_SETTING)):
        conf.set(_GROUP_LIMIT_SETTING, min(n, 2**31 - 1))
    position = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*ranking_order(measure, keys))
    )
    return df.withColumn("position", position).filter(F.col("position") <= n)


def rank_all(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending and prepend a 1-based ``position`` column.

    An unpartitioned window would send every row to one task. Instead, the data is range-partitioned and each
    partition numbers its rows from an offset given by the preceding partitions. The checkpoint fixes the range
    boundaries, which Spark determines by sampling. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(sort_by_measure(df, measure, keys))
    row_counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    # A single string literal, constant-folded into an array, is much faster to build than one literal per partition.
    partition_offsets = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )

    position = F.get(partition_offsets, F.spark_partition_id()) + index_in_partition()
    return sorted_df.select(position.alias("position"), "*")


def index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)


def preview_rows(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Select ``columns`` and return the first ``n`` rows ordered by them."""
    return df.select(*columns).orderBy(*map(F.asc_nulls_last, columns)).limit(n)
