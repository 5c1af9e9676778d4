"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    columns = [
        (name, dtype.lower())
        for name, dtype, *_ in fetch_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_same_rows(result.collect(), fetch_rows(data_dir, sql))


def assert_same_rows(actual: list, expected: list) -> None:
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_key
    )
    missing = sorted((expected_counts - actual_counts).elements(), key=_non_float_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for row, other in zip(unexpected, missing):
        assert len(row) == len(other) and all(
            map(_is_close, row, other)
        ), f"{row} should be {other}"


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12)
    return value == other
