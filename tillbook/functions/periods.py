"""Calendar periods resolved relative to a reference date. Never reads the system clock."""

import calendar
import datetime as dt
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import map_lookup


class RelativePeriod(NamedTuple):
    """A period of ``months`` months, offset ``back`` periods before the current one."""

    months: int
    back: int


RELATIVE_PERIODS = {
    "this_month": RelativePeriod(months=1, back=0),
    "last_month": RelativePeriod(months=1, back=1),
    "this_quarter": RelativePeriod(months=3, back=0),
    "last_quarter": RelativePeriod(months=3, back=1),
    "this_year": RelativePeriod(months=12, back=0),
    "last_year": RelativePeriod(months=12, back=1),
}
# Periods available in the request form and the period overview.
STANDARD_PERIODS = ("this_month", "last_month", "this_quarter", "this_year")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months within a single year."""

    year: int
    first_month: int
    last_month: int

    @classmethod
    def relative(cls, name: str, as_of: dt.date) -> "Period":
        """Resolve ``name`` relative to ``as_of``. Returns the full period, including days after ``as_of``."""
        if name not in RELATIVE_PERIODS:
            raise ValueError(
                f"Unknown period {name!r}; choose from {', '.join(RELATIVE_PERIODS)}"
            )
        months, periods_back = RELATIVE_PERIODS[name]
        current_period = (as_of.year * 12 + as_of.month - 1) // months
        year, month_offset = divmod((current_period - periods_back) * months, 12)
        return cls(year, month_offset + 1, month_offset + months)

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.first_month, 1)

    @property
    def last_day(self) -> dt.date:
        return dt.date(
            self.year,
            self.last_month,
            calendar.monthrange(self.year, self.last_month)[1],
        )

    def condition(self) -> Column:
        """Return a predicate on the partition columns. Unlike a ``date`` filter, it enables partition pruning."""
        return (F.col("year") == self.year) & F.col("month").between(
            self.first_month, self.last_month
        )


def month_index(year: Column, month: Column) -> Column:
    """Return the months since January of year 0, so consecutive months differ by 1 across year boundaries."""
    return year * 12 + month - 1


def month_index_from_date(date: Column) -> Column:
    """Return the :func:`month_index` of a date or timestamp."""
    return month_index(F.year(date), F.month(date))


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def period_start(index: Column, months: Column) -> Column:
    """Return the first :func:`month_index` of the period of length ``months`` that contains ``index``."""
    return index - F.pmod(index, months)


def resolve_period(name: Column, as_of: Column) -> Column:
    """Resolve a period name to a struct of ``period_start`` and ``period_months``.

    Column equivalent of :meth:`Period.relative`. Returns null for an unknown name.
    """
    months = map_lookup(
        name, {key: period.months for key, period in RELATIVE_PERIODS.items()}
    )
    periods_back = map_lookup(
        name, {key: period.back for key, period in RELATIVE_PERIODS.items()}
    )
    start = period_start(month_index_from_date(as_of), months) - periods_back * months
    return F.when(months.isNotNull(), period_struct(start, months))


def period_struct(start: Column, months: Column | int) -> Column:
    """Build the struct for a period of ``months`` months beginning at month index ``start``."""
    return F.struct(
        start.cast("int").alias("period_start"), F.lit(months).alias("period_months")
    )
