"""Date filters applied to the partition keys to enable partition pruning."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import Period

# An exact value, or inclusive (lower, upper) bounds where None means unbounded.
Bounds = int | tuple[int | None, int | None]
UNBOUNDED: Bounds = (None, None)


def filter_period(
    df: DataFrame, year: Bounds, month: Bounds = UNBOUNDED, day: Bounds = UNBOUNDED
) -> DataFrame:
    """Filter on ``year``, ``month`` and ``day``, applying each column's bounds independently."""
    for key, bounds in (("year", year), ("month", month), ("day", day)):
        if isinstance(bounds, int):
            df = df.filter(F.col(key) == bounds)
            continue
        lower, upper = bounds
        if lower is not None:
            df = df.filter(F.col(key) >= lower)
        if upper is not None:
            df = df.filter(F.col(key) <= upper)
    return df


def filter_relative_period(df: DataFrame, period: str, as_of: dt.date) -> DataFrame:
    """Filter to a full calendar period, such as ``last_month``, relative to ``as_of``."""
    return df.filter(Period.relative(period, as_of).condition())
