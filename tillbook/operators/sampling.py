"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.hashing import row_hash
from tillbook.functions.measures import row_count
from tillbook.functions.text import named
from tillbook.operators.grouping import add_bucket_positions, aggregate
from tillbook.operators.joins import LookupTable

# Each stratum is split into 2**14 hash buckets, so tasks sort individual buckets rather than a whole stratum.
_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / one_in)`` of the ``n`` distinct rows in each stratum.

    Rows with the lowest seeded hash of their values are selected, so the sample does not depend on row
    order or partitioning. A histogram of the hashes locates the bucket where each stratum's quota is reached.
    Later buckets are filtered out, and the remaining rows are ranked only within their own bucket.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    columns = [named(name) for name in df.columns]
    sample_hash = row_hash(columns, seed)
    bucketed_df = df.withColumn(
        "bucket", F.shiftright(sample_hash, 64 - _BUCKET_BITS).cast("int")
    )

    # Count distinct rows by a 128-bit fingerprint so that only candidate rows are shuffled in full.
    fingerprints_df = bucketed_df.select(
        *strata,
        "bucket",
        sample_hash.alias("_lot"),
        row_hash(columns, seed + 1).alias("_check"),
    )
    counts_df = aggregate(
        fingerprints_df.distinct(), [*strata, "bucket"], bucket_rows=row_count()
    )
    histogram_df = add_bucket_positions(counts_df, strata)
    remaining_quota = F.expr(f"(group_rows + {one_in - 1}) div {one_in} - rows_before")
    candidate_buckets = LookupTable(
        histogram_df.select(*strata, "bucket", remaining_quota.alias("_places")).filter(
            F.col("_places") > 0
        ),
        [*strata, "bucket"],
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "bucket").orderBy(sample_hash, *columns)
    )
    ranked_df = candidate_buckets.join(bucketed_df).distinct().withColumn("_rank", rank)
    return ranked_df.filter(F.col("_rank") <= F.col("_places")).select(*columns)
