"""Strict casts from raw strings to dates and numbers.

Spark's casts are lenient: they accept tabs, exponents, unpadded dates and trailing times. Each
cast here therefore validates the format first and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

# ``\z`` rather than ``$``, which would also match before a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PATTERNS_BY_TYPE = {
    IntegerType: INTEGER_PATTERN,
    LongType: INTEGER_PATTERN,
    DecimalType: DECIMAL_PATTERN,
    DateType: DATE_PATTERN,
}


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or overflows. Decimals round half up."""
    pattern = _PATTERNS_BY_TYPE.get(type(data_type))
    converted = text.try_cast(data_type)
    return converted if pattern is None else F.when(text.rlike(pattern), converted)


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exact ``yyyy-MM-dd`` format, returning null for anything else."""
    return strict_cast(text, DateType())
