"""Incrementally load deliveries into the processed folder by appending new transactions or upserting corrections."""

import datetime as dt
import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.text import named
from tillbook.operators.cleaning import (
    add_absent_columns,
    add_date_parts,
    clean_transactions,
    add_source_lineage,
)
from tillbook.operators.dedup import dedup_by_key, deduplicate_keep_earliest
from tillbook.operators.joins import LookupTable
from tillbook.plans.corrections import MergeReport, merge_transactions
from tillbook.plans.crawl import refresh_processed_table
from tillbook.schema import (
    LINEAGE,
    PARTITION_KEYS,
    PROCESSED_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.commits import CommitLog
from tillbook.sources.parquet import (
    get_distinct_partitions,
    build_partition_filter,
    read_processed,
)
from tillbook.sources.raw_csv import extract_file_date_stamp, read_records
from tillbook.streaming.arrivals import (
    run_available_now,
    process_new_deliveries,
    read_raw_listing_stream,
)
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["transaction_id"]


def incremental_load(
    spark: SparkSession,
    raw_folder: str,
    target: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    processed_date: dt.date | None = None,
) -> int:
    """Append transactions from new deliveries to the processed folder and return the appended row count.

    ``checkpoint_path`` tracks the files already read. Existing rows are never updated and late data is always
    accepted. Duplicates can arrive at any time, so a watermark cannot bound the deduplication state. Batches
    are deduplicated against the target instead, which also makes replays idempotent. Lineage columns are
    added if ``processed_date`` is given.
    """
    appended_counts = []

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log = CommitLog(batch_df.sparkSession, target)
        new_df = get_new_transactions(
            batch_df, read_processed(batch_df.sparkSession, target, PROCESSED_SCHEMA)
        )
        output_df = add_source_lineage(add_date_parts(new_df), processed_date)
        appended_counts.append(
            commit_log.commit("incremental", output_df, batch_id=batch_id).row_count
        )
        log.info(
            "Batch %d appended %d transactions to %s",
            batch_id,
            appended_counts[-1],
            target,
        )

    process_new_deliveries(
        spark, raw_folder, file_format, checkpoint_path, append_batch
    )
    return sum(appended_counts)


def get_new_transactions(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest delivered version, cleaned, of each transaction whose id is not in ``existing_df``.

    Only the id column of ``existing_df`` is read, and it is filtered by the incoming ids during the scan, so the
    shuffle size scales with the delivery. Duplicate ids are removed before the shuffle.
    """
    incoming_df = materialize(
        deduplicate_keep_earliest(clean_transactions(deliveries_df))
    )
    existing_ids_df = LookupTable(
        incoming_df.select(*_KEY_COLUMNS), _KEY_COLUMNS
    ).matches(existing_df.select(*_KEY_COLUMNS))
    return incoming_df.join(existing_ids_df.distinct(), _KEY_COLUMNS, "left_anti")


def merge_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    target: str,
    database: str,
    checkpoint_path: str,
    processed_date: dt.date,
) -> tuple[CatalogTable, MergeReport]:
    """Upsert new CSV files from a raw folder into the processed folder and refresh its catalog table.

    For each transaction, the version from the file with the latest
    :func:`tillbook.sources.raw_csv.extract_file_date_stamp` replaces the existing row. Extra source columns are
    preserved and lineage columns are added. Each stored row records its ``file_path``, so a late-arriving older
    file cannot revert a correction: the result is independent of arrival order, restarts and re-uploaded files.
    """
    table, _ = refresh_processed_table(spark, target, database)
    reports = [MergeReport(0, 0, 0, 0)]

    def merge_batch(files_df: DataFrame, _batch_id: int) -> None:
        session = files_df.sparkSession
        commit_log = CommitLog(session, target)
        existing_df = read_processed(session, target, table.read().schema)
        raw_df = add_absent_columns(
            read_records(files_df, raw_folder),
            StructType([*RAW_TRANSACTION_SCHEMA, *LINEAGE]),
        )
        latest_df, affected_partitions_df = _find_newer_versions(
            clean_transactions(raw_df).drop("processed_date", *PARTITION_KEYS),
            existing_df,
        )
        upserts_df = add_source_lineage(add_date_parts(latest_df), processed_date)
        reports.append(
            merge_transactions(
                upserts_df,
                affected_partitions_df,
                commit_log,
                upserts_df.drop("processed_date").columns,
            )
        )
        refresh_processed_table(spark, target, database)

    run_available_now(
        read_raw_listing_stream(spark, raw_folder, checkpoint_path),
        checkpoint_path,
        merge_batch,
    )
    return table, MergeReport(*map(sum, zip(*map(astuple, reports))))


def _find_newer_versions(
    cleaned_df: DataFrame, existing_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return incoming rows that supersede all other versions, and the existing partitions containing incoming ids."""
    base_columns = [*TRANSACTION_COLUMNS, "file_path", "data_source"]
    extra_columns = sorted(
        set(cleaned_df.columns) - set(base_columns),
        key=lambda name: (name != "cashier_note", name),
    )
    columns = [named(name) for name in base_columns + extra_columns]
    newest_first = [
        -F.coalesce(
            extract_file_date_stamp(F.col("file_path")).try_cast("int"), F.lit(0)
        )
    ]
    incoming_df = materialize(
        dedup_by_key(cleaned_df.select(*columns), prefer=newest_first)
    )

    matched_df = materialize(
        LookupTable(incoming_df.select(*_KEY_COLUMNS), _KEY_COLUMNS).matches(
            add_absent_columns(existing_df, incoming_df.schema)
        )
    )
    existing_versions_df = matched_df.filter(F.col("file_path").isNotNull()).withColumn(
        "data_source", F.nullif("data_source", "file_path")
    )
    # An exact tie resolves to the incoming row, which the merge then treats as unchanged.
    versions_df = incoming_df.select("*", F.lit(False).alias("_stored")).union(
        existing_versions_df.select(*columns, F.lit(True))
    )
    latest_df = (
        dedup_by_key(versions_df, prefer=newest_first)
        .filter(~F.col("_stored"))
        .drop("_stored")
    )
    return latest_df, existing_df.filter(
        build_partition_filter(
            PARTITION_KEYS, get_distinct_partitions(matched_df, PARTITION_KEYS)
        )
    )
