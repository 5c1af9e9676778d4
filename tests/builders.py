"""Builders for small test DataFrames and folders. All people, addresses and sales in the tests are synthetic."""

import datetime as dt
import io
from collections.abc import Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import PROCESSED_SCHEMA, RAW_SCHEMA, TRANSACTION_COLUMNS

CSV_HEADER = ",".join(TRANSACTION_COLUMNS)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_row(transaction_id: str | None = "T1", **overrides) -> dict:
    """Return a valid raw row with the given overrides."""
    return {
        "transaction_id": transaction_id,
        "date": "2024-01-15",
        "customer_id": "C1",
        "gender": "Female",
        "age": "30",
        "product_category": "Books",
        "quantity": "2",
        "price_per_unit": "5.00",
        "total_amount": "10.00",
        "source_file": "a.csv",
        "delivery_date": day("2024-01-16"),
    } | overrides


def make_sale_row(
    transaction_id: str = "T1",
    date: str = "2024-01-15",
    amount: str | None = "10.00",
    **overrides
) -> dict:
    """Return the processed form of :func:`make_raw_row` with the given overrides."""
    sale_date = day(date)
    return {
        "transaction_id": transaction_id,
        "date": sale_date,
        "customer_id": "C1",
        "gender": "Female",
        "age": 30,
        "product_category": "Books",
        "quantity": 2,
        "price_per_unit": Decimal("5.00"),
        "total_amount": None if amount is None else Decimal(amount),
        "year": sale_date.year,
        "month": sale_date.month,
        "day": sale_date.day,
    } | overrides


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, RAW_SCHEMA, rows)


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, PROCESSED_SCHEMA, rows)


def make_csv_line(transaction_id: str = "T1", **overrides) -> str:
    row = make_raw_row(transaction_id, **overrides)
    return ",".join(row[name] for name in TRANSACTION_COLUMNS)


def write_files(
    root: Path | str, files: Mapping[str, list[str]], line_end: str = "\n"
) -> str:
    """Write each list of lines to a text file under ``root`` and return ``root``."""
    for name, lines in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(root)


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file in the partitions of ``folder``, keyed by relative path."""
    files = Path(folder).glob("*=*/**/*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several or all columns, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
