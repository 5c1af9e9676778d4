"""Row hashes and table checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[Column], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``.

    Spark's hash functions skip nulls, so a null flag is hashed with each value to distinguish (null, 1) from (1, null).
    """
    return F.xxhash64(
        F.lit(seed), *[expr for column in columns for expr in (column.isNull(), column)]
    )


def content_checksum(columns: Sequence[Column]) -> Column:
    """Return an order-independent aggregate checksum of all rows, including duplicates."""
    return F.sum(row_hash(columns).cast("decimal(28,0)"))
