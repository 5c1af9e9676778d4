"""Entry points that run each job against the tables in a data folder and return its output.

Output is written to the shared scratch folder. Each ``*_SQL`` constant is the equivalent DuckDB query; the
tests compare the two results.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.queries import (
    AGE_GROUP_SQL,
    CLEANED_RAW_SQL,
    COPY_ORDER_SQL,
    REVENUE_SQL,
    STORED_COLUMNS_SQL,
)
from tillbook.plans import conformed, corrections, crawl, dashboards, load, sql_runner
from tillbook.reports.queries import YEAR
from tillbook.reports.sales import monthly_demographics_template
from tillbook.schema import (
    ORDERS_DATABASE,
    ORDERS_TABLE,
    PROCESSED_SCHEMA,
    PROCESSED_TABLE,
    RAW_TABLE,
    RETAIL_DATABASE,
    STORED_COLUMNS,
)
from tillbook.sources.catalog import is_scratch_database, create_scratch_database
from tillbook.sources.parquet import read_processed
from tillbook.sources.queries import store_sales
from tillbook.sources.tables import load_raw, load_sales, load_table, publish_table
from tillbook.workspace import new_scratch_path, materialize_to_folder

LOAD_DAY = dt.date(2025, 1, 13)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table into an empty folder."""
    return _load_raw_table(spark, data_dir).select(*STORED_COLUMNS)


RUN_ETL_SQL = f"""
SELECT {STORED_COLUMNS_SQL} FROM ({CLEANED_RAW_SQL})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) = 1
"""


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, adding the load date and source file as lineage columns."""
    return _load_raw_table(spark, data_dir, processed_date=LOAD_DAY)


ADD_LINEAGE_SQL = f"""
SELECT {STORED_COLUMNS_SQL}, DATE '{LOAD_DAY}' AS processed_date, trim(source_file, ' ') AS data_source
FROM ({CLEANED_RAW_SQL})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}, data_source) = 1
"""


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the raw table would write (dry run)."""
    return aggregate(
        load.prepare_load(load_raw(spark, data_dir)), [], row_count=row_count()
    )


LOAD_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({RUN_ETL_SQL})"


def crawl_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed table from its daily partition folders and return per-partition totals."""
    database = create_scratch_database(spark, RETAIL_DATABASE)
    folder = store_sales(spark, data_dir)
    is_scratch = is_scratch_database(spark, database)
    return crawl.partition_totals(
        crawl.crawl_processed_zone(spark, folder, database, repoint=is_scratch).table
    )


CRAWL_PROCESSED_ZONE_SQL = f"""
SELECT 'year=' || year || '/month=' || month || '/day=' || day AS partition_name, year, month, day,
       count(*) AS row_count, {REVENUE_SQL} AS revenue
FROM processed_zone GROUP BY ALL
"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the processed table with one row per transaction."""
    folder = new_scratch_path(spark, "deduplicated")
    corrections.deduplicate_table(load_sales(spark, data_dir), folder)
    return read_processed(
        spark,
        folder,
        StructType([*PROCESSED_SCHEMA, StructField("copies", LongType())]),
    )


DEDUP_BY_KEY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM processed_zone
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY {COPY_ORDER_SQL}, year, month, day, processed_date NULLS LAST, data_source NULLS LAST) = 1
"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table into a copy of the processed table."""
    folder = store_sales(spark, data_dir)
    corrections.upsert_corrections(load_raw(spark, data_dir), folder)
    return read_processed(spark, folder, PROCESSED_SCHEMA).select(*STORED_COLUMNS)


UPSERT_CORRECTIONS_SQL = f"""
WITH latest AS (
    SELECT {STORED_COLUMNS_SQL} FROM ({CLEANED_RAW_SQL})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_date DESC, {COPY_ORDER_SQL}) = 1)
SELECT * FROM latest
UNION ALL SELECT {STORED_COLUMNS_SQL} FROM processed_zone ANTI JOIN latest USING (transaction_id)
"""


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables in the retail and orders databases and run every saved query against them."""
    _publish_databases(spark, data_dir)
    return sql_runner.run_saved_queries(
        load_table(spark, data_dir, "saved_queries"), new_scratch_path(spark, "results")
    )


def log_query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved query and append the runs to a copy of the query log."""
    _publish_databases(spark, data_dir)
    saved_queries_df = load_table(spark, data_dir, "saved_queries")
    log_folder = new_scratch_path(spark, "query-log")
    materialize_to_folder(load_table(spark, data_dir, "query_runs"), log_folder)
    return sql_runner.log_saved_queries(
        saved_queries_df, new_scratch_path(spark, "results"), log_folder
    )


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed table with standardized gender, age and category values."""
    sales_df = load_sales(spark, data_dir)
    vocabulary_df = load_table(spark, data_dir, "category_vocabulary")
    database = create_scratch_database(spark)
    folder = new_scratch_path(spark, "conformed")
    table = conformed.publish_conformed_table(sales_df, vocabulary_df, database, folder)
    return table.read().select(
        *PROCESSED_SCHEMA.names, "in_vocabulary", "changed_columns"
    )


# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
STANDARDIZE_VALUES_SQL = """
WITH pairs AS (
    SELECT found.product_category, entry.product_category AS suggestion,
           [string_split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            FOR text IN [found.product_category, entry.product_category]] AS letters,
           [array_to_string([chr(list_position(flatten(letters), letter)) FOR letter IN word], '')
            FOR word IN letters] AS renamed
    FROM (SELECT DISTINCT product_category FROM processed_zone) found
    JOIN category_vocabulary entry ON abs(length(found.product_category) - length(entry.product_category)) <= 2),
nearest AS (
    SELECT product_category,
           first(suggestion ORDER BY suggestion <> product_category, levenshtein(renamed[1], renamed[2]), suggestion)
               AS suggestion
    FROM pairs WHERE levenshtein(renamed[1], renamed[2]) <= 2 GROUP BY ALL),
standard AS (
    SELECT *, CASE WHEN lower(trim(gender, ' ')) IN ('m', 'male') THEN 'Male'
                   WHEN lower(trim(gender, ' ')) IN ('f', 'female') THEN 'Female' END AS new_gender
    FROM processed_zone LEFT JOIN nearest USING (product_category))
SELECT * EXCLUDE (suggestion, new_gender) REPLACE (
           new_gender AS gender, CASE WHEN age > 0 THEN age END AS age,
           coalesce(suggestion, product_category) AS product_category),
       suggestion IS NOT NULL AS in_vocabulary,
       concat_ws(',', CASE WHEN new_gender IS DISTINCT FROM gender THEN 'gender' END, CASE WHEN age <= 0 THEN 'age' END,
                 CASE WHEN suggestion <> product_category THEN 'product_category' END) AS changed_columns
FROM standard
"""


def run_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved demographics report for each month of the year."""
    table = publish_table(
        spark, data_dir, PROCESSED_TABLE, create_scratch_database(spark)
    )
    monthly_params = [{"year": YEAR, "month": month} for month in range(1, 13)]
    return sql_runner.run_template(
        spark, monthly_demographics_template(table.name), monthly_params
    )


def scheduled_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly reports as a table for dashboards."""
    sales_df = load_sales(spark, data_dir)
    folder = new_scratch_path(spark, "reports")
    reports_df = dashboards.publish_report_pack(
        sales_df, folder, create_scratch_database(spark)
    ).read()
    return reports_df.select("year", *reports_df.drop("year").columns)


SCHEDULED_REPORT_PACK_SQL = f"""
WITH stacked AS (
    SELECT year, month, customer_id, total_amount,
           unnest(['total', 'gender', 'product_category', 'age_group']) AS dimension,
           unnest(['total', gender, product_category, {AGE_GROUP_SQL}]) AS group_value
    FROM processed_zone),
months AS (SELECT year, month, sum(total_amount)::DOUBLE AS month_revenue FROM processed_zone GROUP BY ALL)
SELECT year, month, dimension, group_value, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, {REVENUE_SQL} AS revenue,
       sum(total_amount)::DOUBLE / nullif(max(month_revenue), 0) AS revenue_share
FROM stacked JOIN months USING (year, month) GROUP BY ALL
"""


def _publish_databases(spark: SparkSession, data_dir: str) -> None:
    database_by_table = {
        PROCESSED_TABLE: RETAIL_DATABASE,
        RAW_TABLE: RETAIL_DATABASE,
        ORDERS_TABLE: ORDERS_DATABASE,
    }
    for table, database in database_by_table.items():
        publish_table(spark, data_dir, table, create_scratch_database(spark, database))


def _load_raw_table(
    spark: SparkSession, data_dir: str, processed_date: dt.date | None = None
) -> DataFrame:
    database = create_scratch_database(spark)
    folder = new_scratch_path(spark, "processed")
    publish_table(spark, data_dir, RAW_TABLE, database)
    load.run_etl(spark, database, RAW_TABLE, folder, processed_date)
    return read_processed(spark, folder, PROCESSED_SCHEMA)
