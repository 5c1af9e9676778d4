"""Skew-aware joins between a large fact table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillbook.functions.measures import row_count
from tillbook.functions.text import named
from tillbook.operators.bloom import apply_bloom_filter
from tillbook.operators.sketches import frequent_items
from tillbook.workspace import checkpoint, materialize

BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at a few thousand.
HOT_KEY_MIN_SHARE = 0.001
HOT_KEY_SALT_BUCKETS = 512

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class LookupTable:
    """A checkpointed lookup table that selects a join strategy based on its estimated size.

    Tables up to ``spark.tillbook.broadcastBytes`` are broadcast, which avoids shuffling the other side.
    Otherwise both sides are shuffled, and hot keys are salted to spread their rows across tasks.
    Join keys are compared with null-safe equality.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        metrics = Observation()
        total_bytes = F.sum(_estimate_row_bytes(rows)).alias("bytes")
        self.keys = tuple(keys)
        self.rows = checkpoint(
            rows.observe(metrics, row_count().alias("rows"), total_bytes)
        )
        self.row_count: int = metrics.get["rows"]
        broadcast_threshold = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.is_broadcast: bool = (metrics.get["bytes"] or 0) <= broadcast_threshold

    def join(self, facts_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts_df`` to this table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_broadcast:
            return _join_on(facts_df, F.broadcast(self.rows), self.keys, how)

        key_hash = F.xxhash64(*map(named, self.keys))
        hot_hashes = [
            row["item"]
            for row in frequent_items(
                facts_df, key_hash, HOT_KEY_MIN_SHARE, HOT_KEY_MIN_SHARE / 2
            ).collect()
        ]
        salt_buckets = F.when(
            key_hash.isin(hot_hashes), HOT_KEY_SALT_BUCKETS
        ).otherwise(1)
        # Salt by partition ID: unlike a hash it spreads identical rows, and it is stable across task retries.
        salted_df = facts_df.withColumn("_salt", F.spark_partition_id() % salt_buckets)
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        return _join_on(
            salted_df, replicated_df.hint("merge"), (*self.keys, "_salt"), how
        ).drop("_salt")

    def matches(self, facts_df: DataFrame) -> DataFrame:
        """Run an inner :meth:`join` optimized for low match rates, such as all stored IDs against one day's.

        ``facts_df`` is scanned once, and shuffle volume scales with this table rather than with ``facts_df``.
        """
        if not self.is_broadcast:
            facts_df = materialize(
                apply_bloom_filter(facts_df, self.rows, self.keys, self.row_count)
            )
        return self.join(facts_df)


def _join_on(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in bytes when held in a hash table."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)).cast(
        "bigint"
    )
    for field in rows.schema:
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType)):
            row_bytes += F.coalesce(
                F.octet_length(named(field.name).cast("string")), F.lit(0)
            )
    return row_bytes
