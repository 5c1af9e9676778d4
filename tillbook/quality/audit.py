"""Audit trail for the daily load, reconciling every line of every raw file."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.hashing import content_checksum
from tillbook.functions.measures import money_sum, row_count
from tillbook.operators.cleaning import is_rejected
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.quality import raw_files
from tillbook.quality.loads import rejected_rows
from tillbook.schema import RAW_TRANSACTION_SCHEMA, IntegrityError
from tillbook.session import run_jobs_concurrently
from tillbook.sources.commits import Commit, CommitLog
from tillbook.sources.parquet import read_processed
from tillbook.workspace import materialize

ACCOUNTS = "accounts"
BAD_LINES = "bad_lines"
REJECTED_ROWS = "rejected_rows"
HEADER_DRIFT = "header_drift"

_LINE_COUNTS = (
    "lines_read",
    "empty_lines",
    "bad_lines",
    "rows_rejected",
    "rows_duplicate",
    "rows_loaded",
)
# Audit table schemas. ACCOUNTS is published last, so a load's presence there marks its audit as complete.
_COLUMNS = {
    BAD_LINES: "file_path string, line_no bigint, reason string, line_text string",
    REJECTED_ROWS: f"file_path string, {', '.join(f'{name} string' for name in RAW_TRANSACTION_SCHEMA.names)}, reasons string",
    HEADER_DRIFT: "file_path string, column_name string, change string",
    ACCOUNTS: (
        f"file_path string, processed_date date, {', '.join(f'{name} bigint' for name in _LINE_COUNTS)},"
        " rows_already_stored bigint, amount_loaded decimal(20,2), columns_added bigint, columns_missing bigint,"
        " checksum decimal(38,0)"
    ),
}
_JOB = "audit"


class LoadAudit:
    """The audit ``tables`` for one load: malformed lines, rejected rows, header drift and per-file reconciliation.

    Each line after the header is counted exactly once, as empty, bad, rejected, duplicate or loaded.
    ``rows_already_stored`` counts the loaded rows whose ID is already in ``existing_df``. ``lines_df`` and ``records``
    come from separate reads of the files, so :meth:`check` also detects a file that changed between them.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        records: DataFrame,
        loaded_df: DataFrame,
        existing_df: DataFrame,
        processed_date: dt.date | None,
    ):
        self.tables = {
            BAD_LINES: materialize(raw_files.bad_lines(lines_df)),
            REJECTED_ROWS: rejected_rows(records),
            HEADER_DRIFT: raw_files.header_drift(lines_df),
        }
        is_data_line = F.col("line_no") > 1
        drift_counts = {
            f"columns_{change}": F.count_if(F.col("change") == change)
            for change in ("added", "missing")
        }
        loaded_ids = LookupTable(
            loaded_df.select("transaction_id", "file_path"), ["transaction_id"]
        )
        aggregations = [
            (self.tables[BAD_LINES], {"bad_lines": row_count()}),
            (
                records,
                {"records": row_count(), "rows_rejected": F.count_if(is_rejected())},
            ),
            (loaded_df, {"rows_loaded": row_count(), "amount_loaded": money_sum()}),
            (
                loaded_ids.matches(existing_df.select("transaction_id")).distinct(),
                {"rows_already_stored": row_count()},
            ),
            (self.tables[HEADER_DRIFT], drift_counts),
        ]
        summary_df = aggregate(
            lines_df,
            ["file_path"],
            lines_read=F.count_if(is_data_line),
            empty_lines=F.count_if(is_data_line & (F.col("line_text") == "")),
            checksum=content_checksum([F.col("line_no"), F.col("line_text")]),
        )
        for df, measures in aggregations:
            summary_df = summary_df.join(
                aggregate(df, ["file_path"], **measures), "file_path", "full"
            )
        summary_df = summary_df.fillna(
            0, [name for name, dtype in summary_df.dtypes if dtype == "bigint"]
        ).withColumns(
            {
                "processed_date": F.lit(processed_date).cast("date"),
                "rows_duplicate": F.col("records")
                - F.col("rows_rejected")
                - F.col("rows_loaded"),
            }
        )
        self.tables[ACCOUNTS] = materialize(
            summary_df.select(*StructType.fromDDL(_COLUMNS[ACCOUNTS]).names)
        )

    def check(self, rows_written: int) -> None:
        """Raise :class:`IntegrityError` unless each file's counts reconcile and the loaded total is ``rows_written``."""
        has_mismatch = F.expr(
            f"{_LINE_COUNTS[0]} != {' + '.join(_LINE_COUNTS[1:])} OR rows_duplicate < 0"
        )
        first_mismatch = F.min(F.when(has_mismatch, F.col("file_path")))
        mismatched_file, rows_loaded = (
            self.tables[ACCOUNTS].agg(first_mismatch, F.sum("rows_loaded")).first()
        )
        if mismatched_file is not None:
            raise IntegrityError(
                f"The lines of {mismatched_file} don't add up; it may have changed during the run"
            )
        if (rows_loaded or 0) != rows_written:
            raise IntegrityError(
                f"{rows_written} rows were written, but the audit accounts for {rows_loaded}"
            )


def publish_audits(
    spark: SparkSession, load_log: CommitLog, job: str, audit_folder: str
) -> None:
    """Copy any unpublished audits committed with the loads of ``job`` to ``audit_folder``.

    Files already audited with the same path and checksum are skipped, so a re-upload creates no duplicate records.
    """
    audit_logs = {
        name: CommitLog(spark, f"{audit_folder}/{name}", ["load_id"])
        for name in _COLUMNS
    }
    published_ids = {commit.batch_id for commit in audit_logs[ACCOUNTS].since()}

    def publish_table(name: str, load: Commit, new_files: LookupTable) -> None:
        latest_commit = audit_logs[name].latest(_JOB)
        if latest_commit is None or latest_commit.batch_id != _load_id(load):
            audit_df = new_files.join(load_log.attachment(load, name), "left_semi")
            audit_logs[name].commit(
                _JOB,
                audit_df.withColumn("load_id", F.lit(_load_id(load))),
                batch_id=_load_id(load),
            )

    for load in load_log.since(job=job):
        if (
            _load_id(load) not in published_ids
            and (summary_df := load_log.attachment(load, ACCOUNTS)) is not None
        ):
            unpublished_df = summary_df.join(
                read_audit(spark, audit_folder), ["file_path", "checksum"], "left_anti"
            )
            new_files = LookupTable(unpublished_df.select("file_path"), ["file_path"])
            run_jobs_concurrently(
                spark,
                [
                    partial(publish_table, name, load, new_files)
                    for name in _COLUMNS
                    if name != ACCOUNTS
                ],
            )
            publish_table(ACCOUNTS, load, new_files)


def read_audit(
    spark: SparkSession, audit_folder: str, table: str = ACCOUNTS
) -> DataFrame:
    """Read an audit table across all runs. Rows from the same run share a ``load_id``."""
    return read_processed(
        spark,
        f"{audit_folder}/{table}",
        StructType.fromDDL(f"{_COLUMNS[table]}, load_id bigint"),
    )


def _load_id(load: Commit) -> int:
    """Derive a load ID from the random staging folder name, so it is unique across processed folders."""
    return int(load.staging[-15:], 16)
