"""Distributed prefix sums for data too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 4096


def with_start_offsets(
    sizes: DataFrame, keys: Sequence[str], cells: int, fanout: int = FANOUT
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size``, partitioned by ``keys`` and ordered by ``cell``.

    ``cell`` must be in ``[0, cells)`` and keys must not be null. Each window covers a section of at most ``fanout``
    consecutive cells, and section offsets are computed recursively from the section totals.
    """
    sectioned = sizes.withColumn("section", F.expr(f"cell div {fanout}"))
    section_window = Window.partitionBy(*keys, "section").orderBy("cell")
    start = F.sum("size").over(section_window) - F.col("size")
    if cells > fanout:
        section_sizes = sectioned.groupBy(*keys, F.col("section").alias("cell")).agg(
            F.sum("size").alias("size")
        )
        section_starts = with_start_offsets(
            section_sizes, keys, math.ceil(cells / fanout), fanout
        ).select(
            *keys, F.col("cell").alias("section"), F.col("start").alias("section_start")
        )
        sectioned = sectioned.join(section_starts, [*keys, "section"])
        start += F.col("section_start")
    return sectioned.select(*sizes.columns, start.alias("start"))
