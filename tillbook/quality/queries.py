"""Entry points that run the data quality checks on the tables in a data directory.

Each ``*_SQL`` constant is the equivalent DuckDB query; the tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.queries import (
    CLEANED_RAW_SQL,
    COPY_ORDER_SQL,
    date_sql,
    integer_sql,
    is_decimal_sql,
)
from tillbook.quality import loads, outliers, raw_files, stored_rows
from tillbook.schema import NON_KEY_COLUMNS, RAW_SCHEMA
from tillbook.sources.tables import load_raw, load_sales, load_table
from tillbook.workspace import new_scratch_path

_SALE_DAY = date_sql("trim(date, ' ')")
_CSV_FIELD = """("([^"]|"")*"|[^",]*)"""

# CTEs that parse raw_lines as CSV: ``headers`` has one row per file and ``body`` has the data lines.
RAW_FILES_SQL = rf"""
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           CASE WHEN is_header THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END AS text
    FROM raw_lines WHERE NOT regexp_matches(file_path, '([.]tmp|[.]log|_[$]folder[$])$')),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(text || ',', '{_CSV_FIELD},', 1)] END AS fields
    FROM lines),
headers AS (
    SELECT file_path,
           [replace(lower(regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
            FOR field IN fields] AS names
    FROM parsed WHERE is_header),
body AS (SELECT * FROM parsed JOIN headers USING (file_path) WHERE NOT is_header AND line_text <> '')
"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows that the load rejects, with their rejection reasons."""
    return loads.quarantine_rejected_rows(
        load_raw(spark, data_dir), new_scratch_path(spark, "rejected-rows")
    )


QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT *, concat_ws(',', CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
                    CASE WHEN date IS NULL THEN 'missing_date' WHEN {_SALE_DAY} IS NULL THEN 'bad_date' END,
                    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
                    CASE WHEN product_category IS NULL THEN 'missing_product_category' END,
                    CASE WHEN total_amount IS NULL THEN 'missing_total_amount' END) AS reasons
FROM raw_zone WHERE reasons <> ''
"""


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each file's row count into rejected, duplicate and loaded rows."""
    return loads.reconcile_load(load_raw(spark, data_dir))


RECONCILE_LOAD_SQL = f"""
WITH accepted AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}, source_file) AS place
    FROM ({CLEANED_RAW_SQL}))
SELECT source_file, rows_read, rows_read - count(place) AS rows_rejected,
       count(*) FILTER (place > 1) AS rows_duplicate, count(*) FILTER (place = 1) AS rows_loaded,
       (sum(total_amount) FILTER (place = 1))::DECIMAL(20,2) AS amount_loaded
FROM (SELECT source_file, count(*) AS rows_read FROM raw_zone GROUP BY ALL)
LEFT JOIN accepted USING (source_file) GROUP BY source_file, rows_read
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that have duplicates with conflicting values."""
    return loads.conflicting_duplicates(load_raw(spark, data_dir))


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in NON_KEY_COLUMNS
)
CONFLICTING_DUPLICATES_SQL = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT ({", ".join(NON_KEY_COLUMNS)})) AS versions,
       concat_ws(',', {_DIFFERING}) AS differing_columns
FROM ({CLEANED_RAW_SQL}) GROUP BY transaction_id HAVING versions > 1
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving rows per delivery."""
    return loads.late_arrival_report(load_raw(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT delivery_date, count(*) AS row_count, count(sale_day) AS dated_rows,
       count(*) FILTER (delivery_date - sale_day > 1) AS late_rows,
       count(*) FILTER (delivery_date < sale_day) AS future_rows,
       count(DISTINCT sale_day) AS partitions_touched, max(delivery_date - sale_day)::INT AS max_lag_days
FROM (SELECT delivery_date, {_SALE_DAY} AS sale_day FROM raw_zone) GROUP BY ALL
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule in the processed table."""
    vocabulary_df = load_table(spark, data_dir, "category_vocabulary")
    return stored_rows.quality_report(load_sales(spark, data_dir), vocabulary_df)


QUALITY_REPORT_SQL = """
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) - count(gender) AS null_gender, count(*) - count(age) AS null_age,
           count(*) - count(quantity) AS null_quantity,
           count(*) - count(price_per_unit) AS null_price_per_unit,
           count(*) - count(total_amount) AS null_total_amount,
           count(*) FILTER (trim(transaction_id, ' ') = '') AS blank_transaction_id,
           count(*) FILTER (trim(customer_id, ' ') = '') AS blank_customer_id,
           count(*) FILTER (trim(stored.product_category, ' ') = '') AS blank_product_category,
           count(*) - count(DISTINCT transaction_id) AS repeated_transaction_id,
           count(*) FILTER (gender NOT IN ('Male', 'Female')) AS invalid_gender,
           count(*) - count(known.product_category) AS unknown_category,
           count(*) FILTER (age <= 0) AS non_positive_age
    FROM processed_zone AS stored LEFT JOIN category_vocabulary AS known USING (product_category))
SELECT rule, violations, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule VALUE violations)
"""


def match_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown category to its closest vocabulary entry."""
    vocabulary_df = load_table(spark, data_dir, "category_vocabulary")
    return stored_rows.match_unknown_categories(
        load_sales(spark, data_dir), vocabulary_df
    )


def amount_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed rows whose total does not equal quantity times unit price."""
    return stored_rows.amount_mismatch_audit(load_sales(spark, data_dir))


AMOUNT_MISMATCH_AUDIT_SQL = """
SELECT transaction_id, date, product_category, quantity, price_per_unit, total_amount,
       (quantity * price_per_unit::DECIMAL(22,2))::DECIMAL(22,2) AS expected_amount,
       (total_amount - expected_amount)::DECIMAL(22,2) AS difference
FROM processed_zone WHERE total_amount <> expected_amount
"""


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category outlier limits for transaction totals."""
    return outliers.amount_outlier_limits(load_sales(spark, data_dir))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed raw CSV lines."""
    return raw_files.quarantine_csv_lines(
        load_table(spark, data_dir, "raw_lines"), new_scratch_path(spark, "bad-lines")
    )


QUARANTINE_CSV_LINES_SQL = f"""
WITH {RAW_FILES_SQL}
SELECT file_path, line_no,
       CASE WHEN fields IS NULL OR names IS NULL THEN 'bad_quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
       line_text
FROM body WHERE reason IS NOT NULL
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each raw file."""
    return raw_files.infer_column_types(load_table(spark, data_dir, "raw_lines"))


_INFERRED_TYPE = f"""
CASE count(cell) WHEN 0 THEN 'string' WHEN count({integer_sql("cell")}) THEN 'int'
     WHEN count(*) FILTER ({is_decimal_sql("cell")}) THEN 'decimal'
     WHEN count({date_sql("cell")}) THEN 'date' ELSE 'string' END"""
INFER_COLUMN_TYPES_SQL = f"""
WITH {RAW_FILES_SQL},
file_columns AS (SELECT DISTINCT file_path, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_path, column_name, nullif(trim(fields[list_position(names, column_name)], ' '), '') AS cell
    FROM file_columns LEFT JOIN (SELECT * FROM body WHERE len(fields) = len(names)) USING (file_path))
SELECT file_path, column_name, {_INFERRED_TYPE} AS inferred_type, count(cell) AS value_count
FROM cells GROUP BY 1, 2
"""


def infer_table_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the raw table from all of its values."""
    return raw_files.infer_table_types(load_raw(spark, data_dir))


INFER_TABLE_TYPES_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT nullif(trim(COLUMNS(*)::VARCHAR, ' '), '') FROM raw_zone)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT column_name, {_INFERRED_TYPE} AS inferred_type, count(cell) AS value_count
FROM (SELECT unnest({RAW_SCHEMA.names}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY 1
"""
