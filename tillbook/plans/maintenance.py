"""Maintenance jobs that rewrite a processed folder to a new location: file compaction and column type repair.

The record of loaded raw files is carried over, so the new folder can replace the old one.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.hashing import content_checksum
from tillbook.functions.measures import money_sum, row_count
from tillbook.functions.text import named
from tillbook.operators.cleaning import cast_to_schema
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.quality.stored_files import file_schemas, mistyped_columns
from tillbook.schema import DATE_PARTS, PARTITION_KEYS, PROCESSED_SCHEMA, IntegrityError
from tillbook.session import default_settings
from tillbook.sources.commits import CommitLog
from tillbook.sources.listing import parent_folder, extract_partition_values
from tillbook.sources.parquet import (
    UNSORTED_WRITES,
    empty_table,
    list_data_files,
    read_files,
    read_processed,
    estimate_shuffle_partitions,
    write_partitioned,
)
from tillbook.workspace import checkpoint, parquet_writer, materialize_to_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 * 2**20
# Limit the batch size because Spark's reader takes its paths as an in-memory list.
PATHS_AT_ONCE = 50_000
TYPE_REPORT = "_reports/mistyped_columns"

_COMPACTION_REPORT = "year int, month int, day int, row_count bigint, revenue decimal(20,2), files_before bigint, files_after bigint"


def compact_partitions(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact ``source`` into the new folder ``target``, writing one file per ``file_bytes`` of each partition.

    The output is validated against the source by row count and checksum. Returns ``row_count``, ``revenue``,
    ``files_before`` and ``files_after`` per partition.
    """
    keys = list(PARTITION_KEYS)
    source_commit_log = CommitLog(spark, source)
    source_stats = LookupTable(
        _count_files_per_partition(spark, source, "files_before"), keys
    )
    if source_stats.row_count == 0:
        return empty_table(spark, StructType.fromDDL(_COMPACTION_REPORT))
    source_df = read_processed(spark, source)
    columns = [named(name) for name in source_df.columns]
    metrics = [
        row_count().alias("row_count"),
        content_checksum(columns).alias("checksum"),
    ]

    observation = Observation()
    salted_df = source_df.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    repartitioned_df = _repartition_by_file_size(
        salted_df.observe(observation, *metrics), source_stats, file_bytes
    )
    with default_settings(spark, UNSORTED_WRITES):
        parquet_writer(repartitioned_df.select(*columns)).partitionBy(*keys).save(
            target
        )

    target_df = read_processed(spark, target, source_df.schema)
    totals_df = checkpoint(
        target_df.groupBy(*keys).agg(*metrics, money_sum().alias("revenue"))
    )
    target_metrics = tuple(
        totals_df.agg(
            F.coalesce(F.sum("row_count"), F.lit(0)), F.sum("checksum")
        ).first()
    )
    # Metrics observed during the write avoid a second source scan, unless re-executed tasks inflated them.
    matches_observed = target_metrics[0] > 0 and target_metrics == tuple(
        observation.get.values()
    )
    if not matches_observed and target_metrics != tuple(
        source_df.agg(*metrics).first()
    ):
        raise IntegrityError(f"{target} does not hold the same rows as {source}")
    CommitLog(spark, target).take_over(source_commit_log)

    target_stats_df = _count_files_per_partition(spark, target, "files_after")
    return (
        totals_df.join(source_stats.rows, keys)
        .join(target_stats_df, keys)
        .select(*StructType.fromDDL(_COMPACTION_REPORT).names)
    )


def repair_column_types(
    spark: SparkSession, source: str, target: str, paths_at_once: int = PATHS_AT_ONCE
) -> DataFrame:
    """Copy ``source`` to the new folder ``target``, casting inconsistent column types to the declared schema.

    Files are grouped by footer schema and each group is cast separately. Unparseable numeric strings become
    null, as in a regular load; nothing else changes. Row counts must match for every partition.
    The report of mistyped files and columns is written under ``target/_reports`` and returned.
    """
    source_commit_log = CommitLog(spark, source)
    schemas_df = checkpoint(file_schemas(spark, source))
    parquet_writer(empty_table(spark, PROCESSED_SCHEMA)).partitionBy(
        *PARTITION_KEYS
    ).save(target)
    for batch in _iter_path_batches(schemas_df, paths_at_once):
        cast_dfs = [
            cast_to_schema(read_files(spark, source, paths), PROCESSED_SCHEMA)
            for paths in batch
        ]
        rows_written = write_partitioned(_union(cast_dfs), target)
        log.info(
            "Copied %d rows with %d different file schemas from %s",
            rows_written,
            len(cast_dfs),
            source,
        )
    _check_partition_counts(spark, source, target)
    CommitLog(spark, target).take_over(source_commit_log)
    return materialize_to_folder(
        mistyped_columns(schemas_df), f"{target}/{TYPE_REPORT}"
    )


def _count_files_per_partition(
    spark: SparkSession, folder: str, count_as: str
) -> DataFrame:
    files_df = list_data_files(spark, folder)
    return aggregate(
        files_df,
        extract_partition_values(PARTITION_KEYS),
        **{count_as: row_count()},
        _bytes=F.sum("bytes"),
    )


def _repartition_by_file_size(
    rows: DataFrame, partition_sizes: LookupTable, file_bytes: int
) -> DataFrame:
    """Distribute each table partition's rows across one task per output file.

    A partition gets consecutive task IDs, so its files never collide in one task. Rows are salted with ``_place``,
    a hash of their source position, which spreads duplicate rows and is deterministic across retries. The task
    count is high enough that each task handles either few files, which it writes unsorted, or few rows.
    """
    total_bytes = partition_sizes.rows.agg(F.sum("_bytes")).first()[0]
    num_tasks = max(estimate_shuffle_partitions(rows), total_bytes // file_bytes + 1)
    file_index = F.pmod("_place", F.ceil(F.col("_bytes") / file_bytes))
    task_id = F.pmod(F.hash(*PARTITION_KEYS) + file_index, F.lit(num_tasks)).cast("int")
    return partition_sizes.join(rows, "left").repartitionById(num_tasks, task_id)


def _iter_path_batches(schemas_df: DataFrame, size: int) -> Iterator[list[list[str]]]:
    """Yield up to ``size`` paths at a time, grouped by schema: partition folders, or files if schemas are mixed."""
    files_df = schemas_df.select(
        "file_path",
        parent_folder().alias("partition"),
        F.xxhash64("column_types").alias("schema"),
    )
    partitions_df = aggregate(
        files_df, ["partition"], is_mixed=F.min("schema") != F.max("schema")
    )
    path_expr = F.when(F.col("is_mixed"), F.col("file_path")).otherwise(
        F.col("partition")
    )
    paths_df = (
        LookupTable(partitions_df, ["partition"])
        .join(files_df)
        .select("schema", path_expr.alias("path"))
        .distinct()
    )
    for batch in batched(paths_df.orderBy("path").toLocalIterator(), size):
        yield [
            [path for _, path in group]
            for _, group in groupby(sorted(batch), itemgetter(0))
        ]


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _check_partition_counts(spark: SparkSession, source: str, target: str) -> None:
    """Check that per-partition row counts match, using Parquet footers without reading column data."""
    signed_dfs = [
        read_processed(spark, folder, DATE_PARTS).withColumn("sign", F.lit(sign))
        for folder, sign in ((source, -1), (target, 1))
    ]
    mismatch = (
        aggregate(_union(signed_dfs), PARTITION_KEYS, surplus=F.sum("sign"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch is not None:
        raise IntegrityError(
            f"The row counts of {source} and {target} differ, for example in {mismatch}"
        )
