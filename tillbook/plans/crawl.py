"""Crawlers that register the raw and processed folders as catalog tables and keep them in sync."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.cleaning import require_columns
from tillbook.operators.joins import LookupTable
from tillbook.reports.sales import daily_totals
from tillbook.schema import (
    PARTITION_KEYS,
    PROCESSED_SCHEMA,
    PROCESSED_TABLE,
    RAW_TABLE,
    STORED_COLUMNS,
)
from tillbook.sources.catalog import (
    CatalogTable,
    PartitionChanges,
    check_types,
    create_database,
)
from tillbook.sources.commits import CommitLog
from tillbook.sources.filesystem import Folder, Partition, parallel_map
from tillbook.sources.listing import (
    find_new_or_changed_files,
    has_suffix,
    list_files,
    extract_partition_values,
)
from tillbook.sources.parquet import (
    MARKER_ENDINGS,
    limit_listing_parallelism,
    get_distinct_partitions,
    build_partition_filter,
    read_files,
    read_processed,
)
from tillbook.sources.probes import column_types, probe_files
from tillbook.sources.raw_csv import (
    RAW_PARTITION_KEYS,
    list_raw_files,
    add_raw_partition_columns,
    read_records,
)
from tillbook.workspace import checkpoint

log = logging.getLogger(__name__)

_RAW_CRAWL_JOB = "crawl"
_MARKER_BATCH_SIZE = 1000
# Table properties: the last commit synced to the table, and the modification time of the newest crawled file.
_LAST_COMMIT = "tillbook.last_commit"
_NEWEST_FILE = "tillbook.newest_file_micros"


@dataclass(frozen=True)
class RawCrawlResult:
    """The raw catalog table, its current source files and its partition changes."""

    table: CatalogTable
    files: DataFrame
    partitions: PartitionChanges


@dataclass(frozen=True)
class ProcessedCrawlResult:
    """The processed catalog table and the changes made by the crawl."""

    table: CatalogTable
    columns_added: list[str]
    partitions: PartitionChanges
    markers_hidden: int


def crawl_raw_zone(
    spark: SparkSession,
    raw_folder: str,
    database: str,
    table: str = RAW_TABLE,
    table_folder: str | None = None,
) -> RawCrawlResult:
    """Publish the CSV files under ``raw_folder`` as one all-text table, partitioned by their folders.

    A CSV table cannot bind differing headers by name, so the records are kept as Parquet in
    ``table_folder``, by default in the database's own folder. A rerun parses only new and changed files,
    and takes the rows of changed and vanished files out of the table.
    """
    create_database(spark, database)
    table_folder = (
        table_folder or f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    )
    commit_log = CommitLog(spark, table_folder, RAW_PARTITION_KEYS)
    files_df = checkpoint(list_raw_files(spark, raw_folder))
    crawled_df = commit_log.source_files(_RAW_CRAWL_JOB)
    pending_df = find_new_or_changed_files(files_df, crawled_df)
    stale_df = add_raw_partition_columns(
        find_new_or_changed_files(crawled_df, files_df)
    )
    stale_partitions = get_distinct_partitions(stale_df, RAW_PARTITION_KEYS)

    last_commit = commit_log.latest(_RAW_CRAWL_JOB)
    if last_commit is None or stale_partitions or not pending_df.isEmpty():
        records_df = read_records(
            add_raw_partition_columns(pending_df),
            raw_folder,
            file_columns=RAW_PARTITION_KEYS,
        )
        if last_commit is not None:
            stored_df = read_processed(spark, table_folder, last_commit.schema)
            affected_df = stored_df.filter(
                build_partition_filter(RAW_PARTITION_KEYS, stale_partitions)
            )
            retained_df = LookupTable(stale_df.select("file_path"), ["file_path"]).join(
                affected_df, "left_anti"
            )
            records_df = retained_df.unionByName(records_df, allowMissingColumns=True)
        last_commit = commit_log.commit(
            _RAW_CRAWL_JOB, records_df, replace=stale_partitions, source_files=files_df
        )

    catalog_table = CatalogTable(spark, database, table)
    is_registered = catalog_table.is_stored_in(table_folder)
    before = _list_catalog_partitions(catalog_table) if is_registered else frozenset()
    if not is_registered or sync_from_commits(catalog_table, commit_log) is None:
        catalog_table.register(table_folder, last_commit.schema, RAW_PARTITION_KEYS)
        partition_folders = Folder(spark, table_folder).partition_folders(
            RAW_PARTITION_KEYS
        )
        catalog_table.update_partitions(
            [name for (name,) in partition_folders.values()], ()
        )
        catalog_table.set_properties({_LAST_COMMIT: last_commit.name})
    after = _list_catalog_partitions(catalog_table)
    return RawCrawlResult(
        catalog_table, files_df, PartitionChanges(after - before, before - after)
    )


def crawl_processed_zone(
    spark: SparkSession,
    folder: str,
    database: str,
    table: str = PROCESSED_TABLE,
    all_footers: bool = False,
    repoint: bool = False,
) -> ProcessedCrawlResult:
    """Register a processed folder as an external table, or update the existing table.

    The schema is inferred from the Parquet footers and must be compatible with the declared schema. Columns found only
    in newer files are added to the table and read as null in older files. The folder is listed once. Later crawls read
    only the footers of files in new partitions or modified since the last crawl, unless ``all_footers`` is set.

    A table treats every visible file in a partition as data, so marker files there, such as ``orders_metadata``, are
    hidden with a dot prefix. Corrupt data files are never skipped and always cause queries to fail.
    """
    catalog_table = CatalogTable(spark, database, table, repoint)
    last_commit = CommitLog(spark, folder).last_name()
    is_registered = catalog_table.is_stored_in(folder)
    is_marker = has_suffix(MARKER_ENDINGS)
    if not Folder(spark, folder).exists():
        columns_added = catalog_table.register(folder, PROCESSED_SCHEMA, PARTITION_KEYS)
        return ProcessedCrawlResult(
            catalog_table, columns_added, catalog_table.sync_partitions(), 0
        )

    observation = Observation()
    is_partition_marker = is_marker & F.col("file_path").contains("/")
    metrics = (
        F.count_if(is_partition_marker).alias("markers"),
        F.max("modified_micros").alias("newest"),
    )
    files_df = checkpoint(list_files(spark, folder).observe(observation, *metrics))
    if observation.get["markers"]:
        _hide_marker_files(files_df.filter(is_partition_marker), Folder(spark, folder))
        log.warning(
            "Renamed %d marker files in the partitions of %s to hidden names",
            observation.get["markers"],
            folder,
        )

    data_files_df = pending_df = files_df.filter(~is_marker)
    if is_registered and not all_footers:
        catalog_partitions = LookupTable(
            catalog_table.list_partitions(), PARTITION_KEYS
        )
        joined_df = catalog_partitions.join(
            data_files_df.select("*", *extract_partition_values(PARTITION_KEYS)), "left"
        )
        watermark = int(catalog_table.properties().get(_NEWEST_FILE, 0))
        pending_df = joined_df.filter(
            F.col("partition_name").isNull() | (F.col("modified_micros") >= watermark)
        )
    schema = _merge_file_schemas(
        pending_df, folder, () if is_registered else STORED_COLUMNS
    )
    columns_added = catalog_table.register(
        folder, schema if is_registered or schema else PROCESSED_SCHEMA, PARTITION_KEYS
    )
    result = ProcessedCrawlResult(
        catalog_table,
        columns_added,
        catalog_table.sync_partitions(data_files_df),
        observation.get["markers"],
    )
    catalog_table.set_properties(
        {_LAST_COMMIT: last_commit, _NEWEST_FILE: str(observation.get["newest"] or 0)}
    )
    log.info(
        "Crawled %s into %s; new columns: %s",
        folder,
        catalog_table.name,
        ", ".join(columns_added) or "none",
    )
    return result


def refresh_processed_table(
    spark: SparkSession, folder: str, database: str, table: str = PROCESSED_TABLE
) -> tuple[CatalogTable, list[str]]:
    """Sync a table with its folder's commit log and return the table and the added columns.

    The folder is listed only if the table has never been crawled.
    """
    catalog_table = CatalogTable(spark, database, table)
    columns_added = (
        sync_from_commits(catalog_table, CommitLog(spark, folder))
        if catalog_table.is_stored_in(folder)
        else None
    )
    if columns_added is None:
        columns_added = crawl_processed_zone(
            spark, folder, database, table
        ).columns_added
    return catalog_table, columns_added


def sync_from_commits(table: CatalogTable, commit_log: CommitLog) -> list[str] | None:
    """Apply the schema and partition changes committed since the last sync and return the added columns.

    Returns ``None`` if the table has no last synced commit recorded.
    """
    last_commit = table.properties().get(_LAST_COMMIT)
    columns_added = []
    if last_commit is None:
        return None
    for commit in commit_log.since(last_commit):
        columns_added += table.merge_new_columns(commit.schema)
        table.update_partitions(
            commit.written_folders,
            set(commit.replaced_folders) - set(commit.written_folders),
        )
        table.set_properties({_LAST_COMMIT: commit.name})
    return columns_added


def partition_totals(table: CatalogTable) -> DataFrame:
    """Return the current row count and revenue for each partition registered in the catalog."""
    daily_df = daily_totals(table.read())
    totals_df = (
        table.list_partitions()
        .join(daily_df, list(PARTITION_KEYS), "left")
        .fillna(0, ["row_count"])
    )
    with limit_listing_parallelism(totals_df.sparkSession):
        return checkpoint(totals_df.select("partition_name", *daily_df.columns))


def sync_report(table: CatalogTable) -> DataFrame:
    """Sync a processed table with its folders and compare the catalog partitions before and after.

    Returns each partition with its ``change`` (``added``, ``dropped`` or ``kept``) and current ``row_count``.
    """
    before_df = checkpoint(
        table.list_partitions().select(*PARTITION_KEYS, F.lit(True).alias("was_listed"))
    )
    table.sync_partitions()
    joined_df = before_df.join(partition_totals(table), list(PARTITION_KEYS), "full")
    change = (
        F.when(F.isnull("was_listed"), "added")
        .when(F.isnull("row_count"), "dropped")
        .otherwise("kept")
    )
    return joined_df.select(
        *PARTITION_KEYS, change.alias("change"), "row_count"
    ).fillna(0, ["row_count"])


def _list_catalog_partitions(table: CatalogTable) -> frozenset[Partition]:
    return frozenset(tuple(values) for _, *values in table.list_partitions().collect())


def _hide_marker_files(markers_df: DataFrame, folder: Folder) -> None:
    def hide_file(path: str) -> None:
        parent, _, name = path.rpartition("/")
        folder.move(path, f"{parent}/.{name}.{uuid.uuid4().hex}")

    for batch in batched(markers_df.toLocalIterator(), _MARKER_BATCH_SIZE):
        parallel_map(hide_file, [marker["file_path"] for marker in batch])


def _merge_file_schemas(
    files_df: DataFrame, folder: str, required_cols: Sequence[str]
) -> StructType:
    """Return the merged schema of the files, reading footers on the executors and sampling one file per schema."""
    footers_df = probe_files(
        files_df.select("file_path"), folder, column_types, "footer"
    )
    sample_paths = [
        path
        for _, path in footers_df.groupBy("footer").agg(F.min("file_path")).collect()
    ]
    if not sample_paths:
        return StructType()
    schema = require_columns(
        read_files(files_df.sparkSession, folder, sample_paths, merge_schemas=True),
        required_cols,
    ).schema
    check_types(schema, PROCESSED_SCHEMA)
    return schema
