"""Publish reports as catalog tables for dashboards."""

from pyspark.sql import DataFrame

from tillbook.reports.findings import monthly_report_pack
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.commits import CommitLog
from tillbook.sources.filesystem import Folder

REPORT_PACK_TABLE = "monthly_reports"
_KEYS = ("year",)


def publish_report_pack(
    sales_df: DataFrame, folder: str, database: str, table: str = REPORT_PACK_TABLE
) -> CatalogTable:
    """Build the monthly reports for all months and overwrite the table with them."""
    spark = sales_df.sparkSession
    report_df = monthly_report_pack(sales_df)
    commit_log = CommitLog(spark, folder, _KEYS)
    commit_log.commit(
        "reports", report_df, replace=Folder(spark, folder).partition_folders(_KEYS)
    )

    catalog_table = CatalogTable(spark, database, table)
    catalog_table.register(folder, report_df.schema, _KEYS)
    catalog_table.sync_partitions()
    return catalog_table
