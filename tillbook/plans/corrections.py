"""Correction jobs for stored transactions: upserts, date-range reloads, partition repair and deduplication.

After changing a folder, call :func:`tillbook.plans.crawl.refresh_processed_table` to update its catalog table.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.hashing import row_hash
from tillbook.functions.measures import money_sum, row_count
from tillbook.functions.text import named
from tillbook.operators.cleaning import (
    add_absent_columns,
    add_date_parts,
    clean_transactions,
    require_columns,
    add_source_lineage,
)
from tillbook.operators.dedup import dedup_by_key, deduplicate_keep_latest
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.plans.crawl import crawl_processed_zone, refresh_processed_table
from tillbook.plans.load import prepare_load
from tillbook.schema import PARTITION_KEYS, PROCESSED_SCHEMA, PROCESSED_TABLE
from tillbook.sources.catalog import check_types
from tillbook.sources.commits import CommitLog
from tillbook.sources.filesystem import Folder
from tillbook.sources.parquet import (
    limit_listing_parallelism,
    get_distinct_partitions,
    build_partition_filter,
    read_processed,
    write_partitioned,
)
from tillbook.sources.raw_csv import RAW_PARTITION_KEYS, delivery_date
from tillbook.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

_KEY = ("transaction_id",)
# Ingestion metadata is excluded from change detection: resending a transaction in another file is not a correction.
_DELIVERY_COLUMNS = ("file_path", "source_file", "delivery_date", "processed_date")


@dataclass(frozen=True)
class MergeReport:
    """Counts of inserted, replaced and unchanged transactions, and of partitions rewritten by a merge."""

    inserted: int
    replaced: int
    unchanged: int
    partitions_rewritten: int


def upsert_corrections(
    raw_df: DataFrame, folder: str, processed_date: dt.date | None = None
) -> MergeReport:
    """Upsert raw rows into the processed folder, replacing all stored rows for an ID with its latest delivery.

    Rows need a ``delivery_date``, or a ``file_path`` that :func:`tillbook.sources.raw_csv.delivery_date` can
    parse it from. Extra columns are preserved, and lineage columns are added if ``processed_date`` is given. The merge
    is idempotent: repeating it with the same input modifies no files, and the next run completes an interrupted one.
    """
    spark = raw_df.sparkSession
    commit_log = CommitLog(spark, folder)
    has_data = bool(Folder(spark, folder).glob(f"{PARTITION_KEYS[0]}=*"))
    stored_df = read_processed(spark, folder, None if has_data else PROCESSED_SCHEMA)
    cleaned_df = clean_transactions(raw_df).drop(*RAW_PARTITION_KEYS)
    if "delivery_date" not in cleaned_df.columns and "file_path" in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn(
            "delivery_date", delivery_date(F.col("file_path"))
        )
    incoming_df = add_date_parts(
        deduplicate_keep_latest(require_columns(cleaned_df, ["delivery_date"]))
    )
    compare_cols = [
        name for name in incoming_df.columns if name not in _DELIVERY_COLUMNS
    ]
    return merge_transactions(
        add_source_lineage(incoming_df, processed_date),
        stored_df,
        commit_log,
        compare_cols,
    )


def merge_transactions(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    commit_log: CommitLog,
    compare_cols: list[str],
) -> MergeReport:
    """Upsert ``incoming_df`` (one row per ID) into a folder, replacing all ``stored_df`` rows with the same ID.

    An ID that is stored exactly once and matches on ``compare_cols`` is left unchanged. Only partitions containing
    replaced rows are rewritten; partitions that only receive rows have new files appended.
    """
    check_types(incoming_df.schema, stored_df.schema)
    corrections_df = materialize(incoming_df)
    stored_df = add_absent_columns(stored_df, incoming_df.schema)
    matches_df = materialize(
        _find_stored_matches(stored_df, corrections_df, compare_cols)
    )
    stale_df = matches_df.filter(~F.col("unchanged"))
    replaced_ids = LookupTable(stale_df.select(*_KEY).distinct(), _KEY)
    unchanged_ids = LookupTable(matches_df.filter("unchanged").select(*_KEY), _KEY)
    stale_partitions = get_distinct_partitions(stale_df, PARTITION_KEYS)
    inserted_count = (
        corrections_df.count() - replaced_ids.row_count - unchanged_ids.row_count
    )
    report = MergeReport(
        inserted_count,
        replaced_ids.row_count,
        unchanged_ids.row_count,
        len(stale_partitions),
    )

    if report.inserted or report.replaced:
        retained_df = replaced_ids.join(
            stored_df.filter(build_partition_filter(PARTITION_KEYS, stale_partitions)),
            "left_anti",
        )
        merged_df = retained_df.unionByName(
            unchanged_ids.join(corrections_df, "left_anti"), allowMissingColumns=True
        )
        commit_log.commit("upsert", merged_df, replace=stale_partitions)
    log.info("Merged into %s: %s", commit_log.root, report)
    return report


def reload_period(
    raw_df: DataFrame,
    folder: str,
    start_date: dt.date,
    end_date: dt.date,
    processed_date: dt.date | None = None,
) -> int:
    """Overwrite the partitions from ``start_date`` to ``end_date`` (inclusive) with a fresh load of ``raw_df``.

    Deduplication runs before the date filter, so an ID whose first version falls outside the range is
    excluded. Days with no rows in the load end up empty. Lineage columns are added if ``processed_date``
    is given. Returns the number of rows written.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last day {end_date} is before the first day {start_date}"
        )
    days = (
        start_date + dt.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    in_range_df = prepare_load(raw_df.drop(*RAW_PARTITION_KEYS)).filter(
        F.col("date").between(start_date, end_date)
    )
    output_df = add_source_lineage(in_range_df, processed_date)
    commit = CommitLog(raw_df.sparkSession, folder).commit(
        "reload", output_df, replace=[(day.year, day.month, day.day) for day in days]
    )
    log.info(
        "Reloaded %s to %s in %s with %d rows",
        start_date,
        end_date,
        folder,
        commit.row_count,
    )
    return commit.row_count


def repair_misplaced_rows(
    spark: SparkSession, folder: str, database: str, table: str = PROCESSED_TABLE
) -> DataFrame:
    """Move misplaced rows to the partition matching their ``date`` so that partition filters do not miss them.

    Partitions containing misplaced rows are rewritten, those that only receive rows have new files appended, and the
    rest are untouched. Rows with a null date are not moved. The catalog table is refreshed, and the next run completes
    an interrupted one. Returns ``rows_before``, ``moved_out`` and ``moved_in`` per partition, along with ``rows_after``
    and ``revenue`` queried from the repaired table.
    """
    keys = list(PARTITION_KEYS)
    commit_log = CommitLog(spark, folder)
    catalog_table = crawl_processed_zone(spark, folder, database, table).table
    stored_df = read_processed(spark, folder, catalog_table.read().schema)
    is_misplaced = F.col("date").isNotNull() & ~F.expr(
        " AND ".join(f"{key} <=> {key}(date)" for key in keys)
    )
    before_df = materialize(
        aggregate(stored_df, [*keys, "date"], rows_before=row_count())
    )
    affected_partitions = get_distinct_partitions(before_df.filter(is_misplaced), keys)
    if affected_partitions:
        affected_df = stored_df.filter(
            build_partition_filter(keys, affected_partitions)
        )
        repaired_df = affected_df.withColumns(
            {key: F.expr(f"coalesce({key}(date), {key})") for key in keys}
        )
        commit_log.commit("refile", repaired_df, replace=affected_partitions)
        refresh_processed_table(spark, folder, database, table)

    moved_out_df = before_df.withColumn(
        "moved_out", F.when(is_misplaced, F.col("rows_before"))
    )
    moved_in_df = add_date_parts(before_df.filter(is_misplaced)).withColumnRenamed(
        "rows_before", "moved_in"
    )
    after_df = aggregate(
        catalog_table.read(), keys, rows_after=row_count(), revenue=money_sum()
    )
    metrics_df = moved_out_df.unionByName(
        moved_in_df, allowMissingColumns=True
    ).unionByName(after_df, allowMissingColumns=True)
    count_exprs = {
        name: F.nvl(F.sum(name), F.lit(0))
        for name in ("rows_before", "moved_out", "moved_in", "rows_after")
    }
    with limit_listing_parallelism(spark):
        return checkpoint(
            aggregate(metrics_df, keys, **count_exprs, revenue=money_sum("revenue"))
        )


def deduplicate_table(stored_df: DataFrame, new_folder: str) -> int:
    """Write one row per transaction, with a ``copies`` count, to a new folder and return the number of rows written."""
    schema_cols = [name for name in PROCESSED_SCHEMA.names if name in stored_df.columns]
    extra_cols = [
        name for name in stored_df.columns if name not in (*schema_cols, "copies")
    ]
    deduplicated_df = dedup_by_key(
        stored_df.select(*map(named, schema_cols + extra_cols)), count_as="copies"
    )
    return write_partitioned(deduplicated_df, new_folder, append=False)


def deduplicate_folder(spark: SparkSession, folder: str, new_folder: str) -> int:
    """Run :func:`deduplicate_table` on a processed folder and carry over its load state so ``new_folder`` can replace it."""
    commit_log = CommitLog(spark, folder)
    rows_written = deduplicate_table(read_processed(spark, folder), new_folder)
    CommitLog(spark, new_folder).take_over(commit_log)
    return rows_written


def _find_stored_matches(
    stored_df: DataFrame, corrections_df: DataFrame, compare_cols: list[str]
) -> DataFrame:
    """Return one row per matched ID and partition, flagged ``unchanged`` if stored once with identical content."""
    content_hash = row_hash([named(name) for name in compare_cols])
    incoming_hashes = LookupTable(
        corrections_df.select(*_KEY, content_hash.alias("delivered")), _KEY
    )
    matched_df = incoming_hashes.matches(
        stored_df.select(*_KEY, *PARTITION_KEYS, content_hash.alias("stored"))
    )

    # This aggregation leaves at most one row per ID and day, regardless of how many duplicates are stored.
    partition_matches_df = aggregate(
        matched_df,
        [*_KEY, *PARTITION_KEYS],
        copies=row_count(),
        equal=F.bool_and(F.col("stored") == F.col("delivered")),
    )
    is_unique = F.sum("copies").over(Window.partitionBy(*_KEY)) == 1
    return partition_matches_df.select(
        *_KEY, *PARTITION_KEYS, (is_unique & F.col("equal")).alias("unchanged")
    )
