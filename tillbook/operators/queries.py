"""Queries that apply individual operators to the tables in a data directory.

Each ``*_SQL`` constant is the equivalent DuckDB query; the tests compare the two results. The SQL fragments
at the top are shared with the other query modules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import mean, money_sum, row_count
from tillbook.operators import cleaning, grouping, ranking, shaping
from tillbook.schema import PARTITION_KEYS, TRANSACTION_COLUMNS
from tillbook.sources.tables import load_raw, load_sales


def date_sql(expr: str) -> str:
    """Return DuckDB SQL that strictly parses a ``yyyy-MM-dd`` date."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def integer_sql(expr: str) -> str:
    """Return DuckDB SQL that parses a 32-bit integer."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def is_decimal_sql(expr: str) -> str:
    """Return a DuckDB predicate that matches a number with an optional decimal point."""
    return f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"


def money_sql(expr: str) -> str:
    """Return DuckDB SQL that parses a monetary amount, rounded to cents."""
    return (
        f"CASE WHEN {is_decimal_sql(expr)} THEN try_cast({expr} AS DECIMAL(10,2)) END"
    )


def cleaned_sql(source: str) -> str:
    """Return DuckDB SQL that cleans ``source`` and adds date parts, without deduplicating."""
    return f"""
    SELECT * REPLACE (
               {integer_sql("age")} AS age,
               nullif(greatest({integer_sql("quantity")}, 0), 0) AS quantity,
               nullif(greatest({money_sql("price_per_unit")}, 0), 0)::DECIMAL(10,2) AS price_per_unit,
               nullif(greatest({money_sql("total_amount")}, 0), 0)::DECIMAL(10,2) AS total_amount),
           {DATE_PARTS_SQL}
    FROM (SELECT * REPLACE ({date_sql("date")} AS date) FROM (SELECT * REPLACE ({TRIMMED_SQL}) FROM {source}))
    WHERE {HAS_MANDATORY_VALUES_SQL}"""


TRANSACTION_COLUMNS_SQL = ", ".join(TRANSACTION_COLUMNS)
STORED_COLUMNS_SQL = f"{TRANSACTION_COLUMNS_SQL}, year, month, day"
COPY_ORDER_SQL = ", ".join(f"{name} NULLS LAST" for name in TRANSACTION_COLUMNS[1:])
TRIMMED_SQL = ", ".join(f"trim({name}, ' ') AS {name}" for name in TRANSACTION_COLUMNS)
DATE_PARTS_SQL = (
    "year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day"
)
REVENUE_SQL = "sum(total_amount)::DECIMAL(20,2)"
HAS_MANDATORY_VALUES_SQL = """transaction_id IS NOT NULL AND date IS NOT NULL AND customer_id IS NOT NULL
    AND product_category IS NOT NULL AND total_amount IS NOT NULL"""
AGE_GROUP_SQL = """CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
    WHEN age < 55 THEN '45-54' ELSE '55+' END"""
CLEANED_RAW_SQL = cleaned_sql("raw_zone")


def trim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with leading and trailing spaces trimmed."""
    return cleaning.trim_values(load_raw(spark, data_dir))


TRIM_VALUES_SQL = f"SELECT * REPLACE ({TRIMMED_SQL}, trim(source_file, ' ') AS source_file) FROM raw_zone"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed raw rows with the ``date`` column parsed."""
    return cleaning.parse_date(trim_values(spark, data_dir))


PARSE_DATE_SQL = (
    f"SELECT * REPLACE ({date_sql('date')} AS date) FROM ({TRIM_VALUES_SQL})"
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have no nulls in required columns."""
    return cleaning.drop_null_keys(parse_date(spark, data_dir))


DROP_NULL_KEYS_SQL = (
    f"SELECT * FROM ({PARSE_DATE_SQL}) WHERE {HAS_MANDATORY_VALUES_SQL}"
)


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows cast to the transaction schema."""
    return cleaning.cast_to_schema(trim_values(spark, data_dir))


CAST_TO_SCHEMA_SQL = f"""
SELECT * REPLACE ({integer_sql("age")} AS age, {integer_sql("quantity")} AS quantity,
                  {money_sql("price_per_unit")} AS price_per_unit,
                  {money_sql("total_amount")} AS total_amount)
FROM ({PARSE_DATE_SQL})
"""


def null_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed raw rows with zero and negative measures set to null."""
    return cleaning.null_non_positive(cast_to_schema(spark, data_dir))


NULL_NON_POSITIVE_SQL = f"""
SELECT * REPLACE (CASE WHEN quantity > 0 THEN quantity END AS quantity,
                  CASE WHEN price_per_unit > 0 THEN price_per_unit END AS price_per_unit,
                  CASE WHEN total_amount > 0 THEN total_amount END AS total_amount)
FROM ({CAST_TO_SCHEMA_SQL})
"""


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with their date partition keys."""
    return cleaning.add_date_parts(parse_date(spark, data_dir))


ADD_DATE_PARTS_SQL = f"SELECT *, {DATE_PARTS_SQL} FROM ({PARSE_DATE_SQL})"


def add_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed transaction with the customer's age group."""
    return grouping.add_age_group(
        load_sales(spark, data_dir).select("transaction_id", "customer_id", "age")
    )


ADD_AGE_GROUP_SQL = f"SELECT transaction_id, customer_id, age, {AGE_GROUP_SQL} AS age_group FROM processed_zone"


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and age group, covering each aggregate type."""
    return grouping.aggregate(
        grouping.add_age_group(load_sales(spark, data_dir)),
        ["year", "month", "age_group"],
        transactions=row_count(),
        customers=F.count_distinct("customer_id"),
        units=F.sum("quantity"),
        revenue=money_sum(),
        avg_transaction=mean("total_amount"),
    )


MONTHLY_TOTALS_SQL = f"""
SELECT year, month, {AGE_GROUP_SQL} AS age_group, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units, {REVENUE_SQL} AS revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_transaction
FROM processed_zone GROUP BY ALL
"""


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten processed transactions by ``total_amount``."""
    keys = ["transaction_id", "date", "customer_id", "product_category"]
    return ranking.top_k(
        load_sales(spark, data_dir).select(*keys, "total_amount"),
        "total_amount",
        keys,
        10,
    )


LARGEST_TRANSACTIONS_SQL = """
SELECT transaction_id, date, customer_id, product_category, total_amount
FROM processed_zone ORDER BY total_amount DESC NULLS LAST, 1, 2, 3, 4 LIMIT 10
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the processed table."""
    return ranking.preview_rows(
        load_sales(spark, data_dir), [*PARTITION_KEYS, "transaction_id"]
    )


PREVIEW_ROWS_SQL = (
    "SELECT year, month, day, transaction_id FROM processed_zone ORDER BY ALL LIMIT 5"
)


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each processed transaction as a JSON object with string values."""
    return shaping.result_records(
        load_sales(spark, data_dir).select(*TRANSACTION_COLUMNS)
    )


RESULT_RECORDS_SQL = f"""
SELECT json_object({", ".join(f"'{name}', coalesce({name}::VARCHAR, '')" for name in TRANSACTION_COLUMNS)}
       )::VARCHAR AS record
FROM processed_zone
"""


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shareable extract with demographic columns dropped and customer IDs masked."""
    transactions_df = load_sales(spark, data_dir).select(*TRANSACTION_COLUMNS)
    return shaping.mask_columns(
        transactions_df, drop=["gender", "age"], mask=["customer_id"]
    )


MASK_COLUMNS_SQL = """
SELECT transaction_id, date,
       CASE WHEN length(customer_id) <= 4 THEN repeat('*', length(customer_id))
            ELSE repeat('*', length(customer_id) - 4) || right(customer_id, 4) END AS customer_id,
       product_category, quantity, price_per_unit, total_amount
FROM processed_zone
"""
