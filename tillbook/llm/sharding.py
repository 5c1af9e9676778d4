"""Two-pass external shuffle of a corpus into training shards, using only native Spark expressions.

The first pass distributes records uniformly into small buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus (Rao 1961,
Sandelius 1962), which is then split into shards with equal row counts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.draws import assign_random_keys
from tillbook.llm.offsets import with_start_offsets
from tillbook.workspace import parquet_writer


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to new ``shard=N`` partitions and return the rows read back.

    Every file is sorted by ``slot``. Fails if ``output_dir`` already exists.
    """
    shuffled_df = shuffle_into_shards(docs, num_shards, seed)
    parquet_writer(shuffled_df.sortWithinPartitions("shard", "slot")).partitionBy(
        "shard"
    ).save(output_dir)
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(output_dir)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_rows: int = 512,
    bucket_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (contiguous per shard) columns. Shard sizes differ by at most one row.

    The order depends only on ids, texts and ``seed``, so it is deterministic across task retries and partitionings.
    On average, buckets hold at most ``bucket_rows`` rows and ``bucket_bytes`` of text. Duplicate texts, null ids,
    null texts and duplicate rows are shuffled like any other row and each get a slot. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df, counts_df, num_rows, total_bytes = assign_random_keys(docs, seed)
    num_buckets = max(
        1, math.ceil(num_rows / bucket_rows), math.ceil(total_bytes / bucket_bytes)
    )

    bucket = F.pmod("draw", F.lit(num_buckets)).alias("cell")
    offsets_df = with_start_offsets(
        counts_df.groupBy(bucket).agg(F.sum("copies").alias("size")), [], num_buckets
    )
    row_index = (
        F.row_number().over(Window.partitionBy("cell").orderBy("draw", "record.doc_id"))
        - 1
    )
    indexed_df = (
        keyed_df.select("*", bucket)
        .join(offsets_df, "cell")
        .withColumn("index", row_index.cast("bigint"))
    )
    shuffled_index = fisher_yates_position(
        F.col("index"), F.col("size"), F.col("start"), F.lit(seed)
    )
    shuffled_df = indexed_df.select(
        "record", (F.col("start") + shuffled_index).alias("position")
    )

    # Shard s starts at position ceil(s * num_rows / num_shards).
    shard_sql = f"(position * {num_shards}) div {max(num_rows, 1)}"
    slot = F.expr(
        f"position - (({shard_sql}) * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    record = (
        F.col("record")
        .withField("shard", F.expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return shuffled_df.select(record.alias("record")).select("record.*")


def fisher_yates_position(index: Column, size: Column, *seeds: Column) -> Column:
    """Return the final position of the item at ``index`` after a Fisher-Yates shuffle of ``size`` items.

    Step ``i`` swaps position ``i`` with a random position from 0 to ``i``. Spark arrays are immutable, so each
    item's position is tracked through the swaps instead: the item moves to the swap target of its own step, and
    moves again whenever a later step targets its current position.
    """

    def get_swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(*seeds, step), step + 1)

    def apply_swap(position: Column, step: Column) -> Column:
        return F.when(get_swap_target(step) == position, step).otherwise(position)

    later_steps = F.slice(F.sequence(index, size - 1), 2, size.cast("int"))
    return F.aggregate(later_steps, get_swap_target(index), apply_swap)
