"""Nightly job: catalog new CSV files, load them exactly once, reconcile line counts and refresh the table."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.hashing import row_hash
from tillbook.operators.cleaning import (
    add_absent_columns,
    require_columns,
    add_source_lineage,
)
from tillbook.operators.joins import LookupTable
from tillbook.plans.crawl import RawCrawlResult, crawl_raw_zone, refresh_processed_table
from tillbook.plans.load import prepare_load
from tillbook.quality.audit import LoadAudit, publish_audits
from tillbook.schema import (
    REQUIRED_COLUMNS,
    POSITIVE_MEASURES,
    PROCESSED_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.commits import Commit, CommitLog
from tillbook.sources.listing import find_new_or_changed_files
from tillbook.sources.parquet import (
    get_distinct_partitions,
    build_partition_filter,
    read_processed,
)
from tillbook.sources.raw_csv import (
    RAW_PARTITION_KEYS,
    add_raw_partition_columns,
    read_lines,
)
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

_NIGHTLY_LOAD_JOB = "nightly"


@dataclass(frozen=True)
class NightlyReport:
    """Summary of a nightly run."""

    table: CatalogTable
    rows_loaded: int
    partitions_added: int
    columns_added: list[str]


def nightly_refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    database: str,
    processed_date: dt.date | None = None,
    audit_folder: str | None = None,
) -> NightlyReport:
    """Load all unprocessed raw files as a single batch and publish the result.

    IDs are deduplicated only within the batch, so a transaction that is already stored is appended again. If a file is
    touched, appended to or edited, only records not previously ingested from that path are loaded.

    Lineage columns are added if ``processed_date`` is given. If ``audit_folder`` is given, the
    :class:`tillbook.quality.audit.LoadAudit` tables are written there, and the load is committed only if the counts
    reconcile. A required column missing from all new files then causes rejected rows; without an audit, the run fails.

    Load state is committed together with the data, so the run can be interrupted at any point and restarted.
    New partitions and columns are registered in the catalog only after the load succeeds.
    """
    commit_log = CommitLog(spark, processed_folder)
    raw_crawl = crawl_raw_zone(spark, raw_folder, database)
    commit = _load_new_files(
        raw_crawl,
        raw_folder,
        commit_log,
        processed_date,
        audited=audit_folder is not None,
    )
    if audit_folder is not None:
        publish_audits(spark, commit_log, _NIGHTLY_LOAD_JOB, audit_folder)
    table, columns_added = refresh_processed_table(spark, processed_folder, database)

    counts = (
        (0, 0) if commit is None else (commit.row_count, commit.new_partition_count)
    )
    report = NightlyReport(table, *counts, columns_added)
    log.info(
        "Loaded %d rows and added %d partitions",
        report.rows_loaded,
        report.partitions_added,
    )
    return report


def _load_new_files(
    raw_crawl: RawCrawlResult,
    raw_folder: str,
    commit_log: CommitLog,
    processed_date: dt.date | None,
    audited: bool,
) -> Commit | None:
    spark = raw_crawl.files.sparkSession
    loaded_files_df = commit_log.source_files(_NIGHTLY_LOAD_JOB)
    new_files = LookupTable(
        find_new_or_changed_files(raw_crawl.files, loaded_files_df), ["file_path"]
    )
    if new_files.row_count == 0:
        return None
    partitions = get_distinct_partitions(
        add_raw_partition_columns(new_files.rows), RAW_PARTITION_KEYS
    )
    raw_df = (
        raw_crawl.table.read()
        .filter(build_partition_filter(RAW_PARTITION_KEYS, partitions))
        .drop(*RAW_PARTITION_KEYS)
    )
    if not audited:
        require_columns(raw_df, REQUIRED_COLUMNS + POSITIVE_MEASURES)
    records_df = add_absent_columns(
        new_files.join(raw_df, "left_semi"), RAW_TRANSACTION_SCHEMA
    )

    new_records_df = records_df.withColumn("_record_hash", _record_hash())
    if not new_files.join(loaded_files_df, "left_semi").isEmpty():
        loaded_hashes_df = new_files.join(
            commit_log.receipts(_NIGHTLY_LOAD_JOB), "left_semi"
        ).distinct()
        join_keys = ["file_path", "_record_hash"]
        new_records_df = LookupTable(loaded_hashes_df.toDF(*join_keys), join_keys).join(
            new_records_df, "left_anti"
        )
    output_df = add_source_lineage(
        prepare_load(new_records_df.drop("_record_hash")), processed_date
    )

    load_state = {
        "source_files": new_files.join(loaded_files_df, "left_anti").unionByName(
            new_files.rows
        ),
        "receipts": new_records_df.select(
            "file_path", F.col("_record_hash").alias("record_hash")
        ),
    }
    if not audited:
        return commit_log.commit(_NIGHTLY_LOAD_JOB, output_df, **load_state)
    output_df = materialize(output_df)
    stored_df = read_processed(spark, commit_log.root, PROCESSED_SCHEMA)
    audit = LoadAudit(
        read_lines(spark, raw_folder, new_files.rows),
        records_df,
        output_df,
        stored_df,
        processed_date,
    )
    return commit_log.commit(
        _NIGHTLY_LOAD_JOB,
        output_df,
        attachments=audit.tables,
        check_row_count=audit.check,
        **load_state
    )


def _record_hash() -> Column:
    return row_hash([F.col(name) for name in TRANSACTION_COLUMNS])
