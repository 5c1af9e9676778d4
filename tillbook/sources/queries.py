"""Queries that apply the readers, writers and catalog operations to the tables in a data directory.

Output is written to the shared working directory. Each ``*_SQL`` constant is the equivalent DuckDB query; the
tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.measures import money_sum, row_count
from tillbook.operators import filters
from tillbook.operators.grouping import aggregate
from tillbook.operators.queries import REVENUE_SQL, STORED_COLUMNS_SQL
from tillbook.reports.queries import YEAR
from tillbook.schema import ORDERS_TABLE, PROCESSED_SCHEMA, RAW_TABLE, STORED_COLUMNS
from tillbook.sources import catalog, parquet, raw_csv, results
from tillbook.sources.tables import load_sales, load_table, publish_table
from tillbook.workspace import new_scratch_path

ORDER_PARTITION_KEYS = ("year", "month")

RAW_FOLDERS_SQL = """
try_cast(regexp_extract(file_path, '^([0-9]{4})/([0-9]{2})/', 1) AS INT) AS raw_year,
try_cast(regexp_extract(file_path, '^([0-9]{4})/([0-9]{2})/', 2) AS INT) AS raw_month
"""


def store_sales(spark: SparkSession, data_dir: str) -> str:
    """Store the processed table, unchanged, in a new folder partitioned by day, and return that folder."""
    folder = new_scratch_path(spark, "processed")
    parquet.write_partitioned(load_sales(spark, data_dir), folder)
    return folder


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table through the catalog."""
    database = catalog.create_scratch_database(spark)
    publish_table(spark, data_dir, RAW_TABLE, database)
    return catalog.read_table(spark, database, RAW_TABLE)


READ_TABLE_SQL = "SELECT * FROM raw_zone"


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines after a round trip through folders partitioned by month."""
    order_lines_df = load_table(spark, data_dir, ORDERS_TABLE)
    folder = new_scratch_path(spark, "orders")
    parquet.write_partitioned(order_lines_df, folder, ORDER_PARTITION_KEYS)
    return parquet.read_processed(spark, folder, order_lines_df.schema)


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order lines as a partitioned external table and read it."""
    return _orders_table(spark, data_dir).read()


ORDER_LINES_SQL = "SELECT * FROM sales_data"


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions registered in the catalog for the order lines table."""
    return _orders_table(spark, data_dir).list_partitions()


LIST_PARTITIONS_SQL = """
SELECT DISTINCT 'year=' || year || '/month=' || month AS partition_name, year, month FROM sales_data
"""


def read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table partitioned by day and read it back."""
    return parquet.read_processed(spark, store_sales(spark, data_dir), PROCESSED_SCHEMA)


READ_PROCESSED_SQL = "SELECT * FROM processed_zone"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales from the 15th onward for each month of the first quarter, using partition pruning."""
    sales_df = read_processed(spark, data_dir)
    return filters.filter_period(sales_df, YEAR, month=(1, 3), day=(15, None)).select(
        *STORED_COLUMNS
    )


FILTER_PERIOD_SQL = f"""
SELECT {STORED_COLUMNS_SQL} FROM processed_zone WHERE year = {YEAR} AND month IN (1, 2, 3) AND day >= 15
"""


def raw_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's line count, with the year and month parsed from its path."""
    line_counts_df = aggregate(
        load_table(spark, data_dir, "raw_lines"), ["file_path"], line_count=row_count()
    )
    return raw_csv.add_raw_partition_columns(line_counts_df)


RAW_PATH_PARTITIONS_SQL = f"""
SELECT file_path, count(*) AS line_count, {RAW_FOLDERS_SQL} FROM raw_lines GROUP BY file_path
"""


def write_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the year's sales by customer and category, write the result to CSV and read it back."""
    sales_df = filters.filter_period(load_sales(spark, data_dir), YEAR)
    result_df = aggregate(
        sales_df,
        ["customer_id", "product_category"],
        transactions=row_count(),
        revenue=money_sum(),
    )
    path = results.write_result(
        result_df, new_scratch_path(spark, "results"), "customer-category-sales"
    )
    return results.read_result(spark, path, result_df.schema)


WRITE_RESULT_SQL = f"""
SELECT customer_id, product_category, count(*) AS transactions, {REVENUE_SQL} AS revenue
FROM processed_zone WHERE year = {YEAR} GROUP BY ALL
"""


def _orders_table(spark: SparkSession, data_dir: str) -> catalog.CatalogTable:
    order_lines_df = load_table(spark, data_dir, ORDERS_TABLE)
    folder = new_scratch_path(spark, "orders")
    parquet.write_partitioned(order_lines_df, folder, ORDER_PARTITION_KEYS)
    table = catalog.CatalogTable(
        spark, catalog.create_scratch_database(spark), ORDERS_TABLE
    )
    table.register(folder, order_lines_df.schema, ORDER_PARTITION_KEYS)
    table.sync_partitions()
    return table
