"""Load and register the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.sources.catalog import CatalogTable, is_scratch_database

TABLE_SCHEMAS = {
    schema.PROCESSED_TABLE: schema.PROCESSED_SCHEMA,
    schema.RAW_TABLE: schema.RAW_SCHEMA,
    schema.ORDERS_TABLE: schema.ORDER_LINES_SCHEMA,
    "raw_lines": schema.RAW_LINES_SCHEMA,
    "stakeholder_requests": schema.REQUESTS_SCHEMA,
    "detailed_requests": schema.DETAILED_REQUESTS_SCHEMA,
    "query_runs": schema.QUERY_RUNS_SCHEMA,
    "saved_queries": schema.SAVED_QUERIES_SCHEMA,
    "category_vocabulary": schema.VOCABULARY_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which is either a single file or an optionally partitioned directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed transactions."""
    return load_table(spark, data_dir, schema.PROCESSED_TABLE)


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions awaiting ingestion."""
    return load_table(spark, data_dir, schema.RAW_TABLE)


def publish_table(
    spark: SparkSession, data_dir: str, table_name: str, database: str
) -> CatalogTable:
    """Register a table in the catalog at its current location, without copying data.

    An existing table with a different location is replaced only in this application's scratch databases.
    """
    table = CatalogTable(
        spark, database, table_name, repoint=is_scratch_database(spark, database)
    )
    table.register_as_found(table_path(data_dir, table_name))
    return table
