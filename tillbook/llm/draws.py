"""Seeded random keys for distributing rows evenly, using only Spark expressions.

Hashing id and text is deterministic across task retries, but it sends duplicate rows to the same partition. This causes
skew when they make up much of a table, such as all rows with null id and text. Duplicates are therefore salted with a
sequence number, which is assigned without moving them to a single partition.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.offsets import with_start_offsets
from tillbook.operators.joins import LookupTable
from tillbook.workspace import materialize

# Estimated per-row overhead, so that rows with empty text still count towards the size.
ROW_BYTES = 16


class RandomKeys(NamedTuple):
    """``rows`` holds each input row as a ``record`` struct with its 64-bit random key, ``draw``.

    ``tally`` holds the row count (``copies``) per ``draw`` and can be read without scanning any text.
    """

    rows: DataFrame
    tally: DataFrame
    row_count: int
    size: int


def assign_random_keys(
    docs: DataFrame, seed: int = 0, tolerated_bytes: int = 0
) -> RandomKeys:
    """Assign a random key to every row. Keys depend on ids, texts and ``seed``, but not on the partitioning.

    Rows with the same id and text, including nulls, get distinct keys unless their total size is at most
    ``tolerated_bytes``. Only the rows that need salting are materialized and shuffled here.
    """
    text = F.col("text").cast("string")
    key = F.xxhash64(F.lit(seed), "doc_id", text).alias("draw")
    row_size = F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES
    key_stats = materialize(
        docs.groupBy(key).agg(
            F.count(F.lit(1)).alias("copies"), F.sum(row_size).alias("size")
        )
    )
    is_skewed = (F.col("copies") > 1) & (F.col("size") > tolerated_bytes)
    row_count, total_bytes, num_skewed = key_stats.agg(
        F.sum("copies"), F.sum("size"), F.count_if(is_skewed)
    ).first()

    keyed_df = docs.select(key, F.struct("*").alias("record"))
    key_counts = key_stats.filter(~is_skewed).drop("size")
    if num_skewed:
        skewed_keys = LookupTable(key_stats.filter(is_skewed).select("draw"), ["draw"])
        salted_df = _rehash_duplicate_keys(skewed_keys.join(keyed_df, "left_semi"))
        keyed_df = skewed_keys.join(keyed_df, "left_anti").unionByName(salted_df)
        key_counts = key_counts.unionByName(
            salted_df.select("draw", F.lit(1).alias("copies"))
        )
    return RandomKeys(keyed_df, key_counts, row_count or 0, total_bytes or 0)


def _rehash_duplicate_keys(df: DataFrame) -> DataFrame:
    """Number each key's rows from 1, partition by partition, and rehash the key with that number as a salt."""
    staged_df = materialize(
        df.withColumns(
            {"cell": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    num_partitions = staged_df.agg(F.max("cell")).first()[0] + 1
    offsets = with_start_offsets(
        staged_df.groupBy("draw", "cell").agg(F.count(F.lit(1)).alias("size")),
        ["draw"],
        num_partitions,
    )
    salt = F.col("start") + F.row_number().over(
        Window.partitionBy("draw", "cell").orderBy("serial")
    )
    numbered_df = staged_df.join(offsets, ["draw", "cell"]).withColumn("number", salt)
    return numbered_df.select(F.xxhash64("draw", "number").alias("draw"), "record")
