"""Aggregates with the output types that reports require. All of them support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY_TOTAL


def row_count() -> Column:
    """Count all rows, including those containing nulls."""
    return F.count(F.lit(1))


def money_sum(amount: Column | str = "total_amount") -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(total: Column) -> Column:
    """Replace a null monetary total with 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: Column | str) -> Column:
    """Return the unrounded mean of the non-null values.

    ``avg`` would limit a decimal mean to six decimal places. Dividing the exact sum also makes the result
    independent of how the rows are partitioned.
    """
    return safe_divide(F.sum(column), F.count(column))
