"""Checks on raw CSV files: schema drift, malformed lines and inconsistent column types.

Functions that take ``lines_df`` expect the ``file_path``, ``line_no`` and ``line_text`` columns
returned by :func:`tillbook.sources.raw_csv.read_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillbook.functions.csv_syntax import parse_header, split_record, unquote
from tillbook.functions.measures import row_count
from tillbook.functions.parsing import DECIMAL_PATTERN, strict_cast, strict_date
from tillbook.functions.text import named
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.sources.raw_csv import is_data_file, list_raw_files, read_headers
from tillbook.workspace import materialize_to_folder

# One bit flag per candidate type, in order of preference. Values that match none fall back to string.
_TYPE_BITS = {"int": 1, "decimal": 2, "date": 4}


def schema_drift(
    spark: SparkSession, folder: str, expected: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return each raw file's ``added`` and ``missing`` columns relative to ``expected``. Only headers are read."""
    return _compute_header_drift(
        read_headers(list_raw_files(spark, folder), folder), expected
    )


def header_drift(
    lines_df: DataFrame, expected: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Compute :func:`schema_drift` for files already read into ``lines_df``."""
    return _compute_header_drift(
        lines_df.filter(F.col("line_no") == 1).withColumn(
            "names", parse_header(F.col("line_text"))
        ),
        expected,
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines with a ``reason``. A malformed header invalidates every record in its file."""
    field_count_diff = F.array_size("fields") - F.col("field_count")
    reason = F.when(F.col("surplus") > 0, "too_many_fields").when(
        F.col("surplus") < 0, "too_few_fields"
    )
    return (
        _parse_records(lines_df, _extract_headers(lines_df))
        .withColumn("surplus", field_count_diff)
        .filter(~F.col("surplus").eqNullSafe(0))
        .select(
            "file_path",
            "line_no",
            reason.otherwise("bad_quoting").alias("reason"),
            "line_text",
        )
    )


def quarantine_csv_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write the :func:`bad_lines` to a new folder and return them."""
    return materialize_to_folder(bad_lines(lines_df), folder)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-empty values for each file and column.

    Every value is checked, because a single incompatible value is enough to break a typed read downstream.
    """
    headers = _extract_headers(lines_df)
    valid_fields = F.when(
        F.array_size("fields") == F.col("field_count"), F.col("fields")
    )
    values_df = (
        _parse_records(lines_df, headers)
        .select("file_path", F.posexplode(valid_fields).alias("position", "field"))
        .select("file_path", "position", F.trim(unquote(F.col("field"))).alias("value"))
    )
    profiles_df = _profile_value_types(values_df, ["file_path", "position"])

    columns_df = headers.rows.select(
        "file_path", "names", F.posexplode("names").alias("position", "column_name")
    ).filter(F.array_position("names", F.col("column_name")) == F.col("position") + 1)
    return columns_df.join(profiles_df, ["file_path", "position"], "left").select(
        "file_path", "column_name", *_inferred_type_columns()
    )


def infer_table_types(df: DataFrame) -> DataFrame:
    """Infer types like :func:`infer_column_types`, but for a table such as the published raw table."""
    string_values = F.array(
        *[F.trim(named(name).cast("string")) for name in df.columns]
    )
    profiles_df = _profile_value_types(
        df.select(F.posexplode(string_values).alias("position", "value")), ["position"]
    )
    columns_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    return columns_df.join(profiles_df, "position", "left").select(
        "column_name", *_inferred_type_columns()
    )


def _compute_header_drift(headers_df: DataFrame, expected: Sequence[str]) -> DataFrame:
    actual_names = F.coalesce("names", F.array().cast("array<string>"))
    expected_names = F.lit(list(expected))

    def tag_changes(columns: Column, change: str) -> Column:
        return F.transform(
            columns,
            lambda name: F.struct(
                name.alias("column_name"), F.lit(change).alias("change")
            ),
        )

    drift = F.concat(
        tag_changes(F.array_except(actual_names, expected_names), "added"),
        tag_changes(F.array_except(expected_names, actual_names), "missing"),
    )
    return headers_df.select("file_path", F.inline(drift))


def _profile_value_types(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's non-empty values and compute a bitmask of the types compatible with all of them."""
    value = F.col("value")
    type_mask = (
        F.when(
            strict_cast(value, IntegerType()).isNotNull(),
            _TYPE_BITS["int"] | _TYPE_BITS["decimal"],
        )
        .when(value.rlike(DECIMAL_PATTERN), _TYPE_BITS["decimal"])
        .when(strict_date(value).isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )
    return aggregate(
        values_df.filter(value != ""),
        keys,
        value_count=row_count(),
        fits=F.bit_and(type_mask),
    )


def _inferred_type_columns() -> list[Column]:
    candidates = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return [
        F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    ]


def _extract_headers(lines_df: DataFrame) -> LookupTable:
    """Build a lookup of each data file's header line number, column names and field count."""
    first_lines_df = aggregate(
        lines_df.filter(is_data_file()),
        ["file_path"],
        header=F.min(F.struct("line_no", "line_text")),
    )
    headers_df = first_lines_df.select(
        "file_path",
        F.col("header.line_no").alias("header_no"),
        parse_header(F.col("header.line_text")).alias("names"),
    )
    return LookupTable(
        headers_df.withColumn("field_count", F.array_size("names")), ["file_path"]
    )


def _parse_records(lines_df: DataFrame, headers: LookupTable) -> DataFrame:
    """Split the non-empty lines after each header into ``fields``."""
    data_lines_df = headers.join(lines_df).filter(
        (F.col("line_no") > F.col("header_no")) & (F.col("line_text") != "")
    )
    return data_lines_df.withColumn("fields", split_record(F.col("line_text")))
