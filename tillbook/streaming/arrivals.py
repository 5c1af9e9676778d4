"""Streaming file sources and helpers for running streams with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.cleaning import add_absent_columns
from tillbook.schema import RAW_SCHEMA, RAW_TRANSACTION_SCHEMA
from tillbook.sources.commits import CommitLog
from tillbook.sources.listing import (
    FILE_LIST_SCHEMA,
    find_new_or_changed_files,
    build_suffix_exclusion_glob,
)
from tillbook.sources.parquet import MARKER_ENDINGS, read_processed
from tillbook.sources.raw_csv import (
    EXCLUDED_SUFFIXES,
    delivery_date,
    list_raw_files,
    read_records,
)
from tillbook.workspace import materialize

_DISCOVERY = "discovery"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the data files that arrive in ``folder``, using an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    reader.option(
        "pathGlobFilter",
        build_suffix_exclusion_glob(MARKER_ENDINGS + EXCLUDED_SUFFIXES),
    )
    # By default Spark ignores files over a week older than the newest one, which would skip a restored backlog.
    reader.option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(folder)


def read_raw_listing_stream(
    spark: SparkSession, raw_folder: str, checkpoint_dir: str
) -> DataFrame:
    """Stream the listing of new or modified files at any depth under ``raw_folder``.

    Spark's file source lists on a single node, skips some file names and never revisits a path. Instead, the executors
    list the files, as in the crawler, and changes are appended to a log under ``checkpoint_dir``, which is streamed.
    """
    log_dir = f"{checkpoint_dir}/arrivals"
    schema = StructType.fromDDL(f"{FILE_LIST_SCHEMA}, listing int")
    commit_log = CommitLog(spark, log_dir, ["listing"])
    latest_commit = commit_log.latest(_DISCOVERY)
    changes_df = materialize(
        find_new_or_changed_files(
            list_raw_files(spark, raw_folder), read_processed(spark, log_dir, schema)
        )
    )
    if latest_commit is None or not changes_df.isEmpty():
        batch_id = 0 if latest_commit is None else latest_commit.batch_id + 1
        commit_log.commit(
            _DISCOVERY,
            changes_df.withColumn("listing", F.lit(batch_id)),
            batch_id=batch_id,
        )
    return read_file_stream(spark, log_dir, schema).drop("listing")


def process_new_deliveries(
    spark: SparkSession,
    folder: str,
    file_format: str,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass the raw transactions delivered since the last checkpoint to ``write_batch`` via :func:`run_available_now`.

    CSV files may be in any subdirectory and are read exactly as in the crawler, including extra columns. Records get
    their file's path as ``source_file`` and a ``delivery_date`` from
    :func:`tillbook.sources.raw_csv.delivery_date`. Files in other formats must have the raw table's schema
    and be partitioned by ``delivery_date=yyyy-MM-dd``.

    Deliveries must arrive atomically and in order. Micro-batches have no size limit, so a delivery is never split.
    """

    def process_csv_batch(files_df: DataFrame, batch_id: int) -> None:
        source_file = F.regexp_replace("file_path", "^delivery_date=[^/]*/", "")
        lineage_columns = {
            "source_file": source_file,
            "delivery_date": delivery_date(F.col("file_path")),
        }
        records_df = read_records(
            files_df.withColumns(lineage_columns),
            folder,
            file_columns=list(lineage_columns),
        )
        write_batch(
            add_absent_columns(records_df.drop("file_path"), RAW_TRANSACTION_SCHEMA),
            batch_id,
        )

    if file_format == "csv":
        run_available_now(
            read_raw_listing_stream(spark, folder, checkpoint_dir),
            checkpoint_dir,
            process_csv_batch,
        )
    else:
        run_available_now(
            read_file_stream(spark, folder, RAW_SCHEMA, file_format),
            checkpoint_dir,
            write_batch,
        )


def run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all data that arrived since the last checkpoint to ``write_batch``, then stop.

    The last micro-batch is replayed after a failure, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
