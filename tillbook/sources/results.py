"""Write and read query results as RFC 4180 CSV with a lossless round trip.

Following PostgreSQL, null is written as an empty field and an empty string as ``""``. There is no null sentinel,
so no string value can be mistaken for null.
"""

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.csv_syntax import unquote
from tillbook.functions.text import format_template, named
from tillbook.operators.ranking import index_in_partition
from tillbook.sources.filesystem import Folder, parallel_map

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Single-column files are read back with wholetext, so keep them small.
_SINGLE_COLUMN_FILE_ROWS = 100_000


def result_folder(output_folder: str, query_id: int | str) -> str:
    """Validate ``query_id`` and return the path of its result directory."""
    if not re.fullmatch(r"[A-Za-z0-9-][\w.-]*", str(query_id)):
        raise ValueError(f"The query id {query_id!r} cannot name a folder")
    return f"{output_folder}/{query_id}"


def write_result(result_df: DataFrame, output_folder: str, query_id: int | str) -> str:
    """Write a full query result to its own directory in parallel and return the path.

    An existing result is never overwritten. Nested and binary values are cast to strings, and duplicate column
    names get a numeric suffix. In a single-column result, null is written as a blank line.
    """
    path = result_folder(output_folder, query_id)
    if Folder(result_df.sparkSession, path).glob("{_SUCCESS,[!_.]*}"):
        raise FileExistsError(f"{path} already holds a result")

    csv_schema = _build_storage_schema(result_df.schema)
    csv_df = result_df.toDF(*csv_schema.names).select(
        *[named(field.name).cast(field.dataType) for field in csv_schema]
    )
    # Append mode lets a retry reuse the empty directory left by a failed attempt.
    if len(csv_schema) > 1:
        csv_df.write.options(**_CSV_OPTIONS).csv(path, mode="append")
    else:
        _write_single_column(csv_df, path)
    return path


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result written by :func:`write_result`, given its original ``schema``."""
    csv_schema = _build_storage_schema(schema)
    if len(csv_schema) == 1:
        return (
            _read_single_column(spark, path)
            .select(F.col("value").cast(csv_schema[0].dataType))
            .toDF(*schema.names)
        )
    # Spark reads any value equal to nullValue as null, so use a sentinel that cannot occur in the data.
    csv_df = (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, nullValue=uuid.uuid4().hex)
    )
    return csv_df.toDF(*schema.names)


def _write_single_column(df: DataFrame, path: str) -> None:
    """Write single-column CSV with the text writer, because Spark's CSV writer and reader both skip blank lines."""

    def encode_field(text: Column) -> Column:
        quoted = format_template('"{}"', F.replace(text, F.lit('"'), F.lit('""')))
        return F.when(text.rlike('[",\r\n]|^\\s*\\z'), quoted).otherwise(
            F.nvl(text, F.lit(""))
        )

    (column,) = df.schema
    value = named(column.name)
    header = encode_field(F.lit(column.name))
    if isinstance(column.dataType, TimestampType):
        value = F.date_format(value, _CSV_OPTIONS["timestampFormat"])
    needs_header = index_in_partition() % _SINGLE_COLUMN_FILE_ROWS == 0
    observation = Observation()
    line = F.concat_ws(
        "\n", F.when(needs_header, header), encode_field(value.cast("string"))
    )
    # Observing first also stops the optimizer from indexing literal rows at planning time, before they are partitioned.
    lines_df = df.observe(observation, F.count(F.lit(1)).alias("rows")).select(line)
    lines_df.write.option("maxRecordsPerFile", _SINGLE_COLUMN_FILE_ROWS).mode(
        "append"
    ).text(path)

    folder = Folder(df.sparkSession, path)
    if observation.get["rows"]:
        parallel_map(
            lambda name: folder.move(name, name.removesuffix(".txt") + ".csv"),
            folder.glob("part-*.txt"),
        )
    else:
        df.limit(0).write.options(**_CSV_OPTIONS).csv(path, mode="append")


def _read_single_column(spark: SparkSession, path: str) -> DataFrame:
    fields = F.regexp_extract_all("value", F.lit('("(?:[^"]++|"")*+"|[^"\n]*+)\n'), 1)
    records_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(fields).alias("line", "field")
    )
    return records_df.filter("line > 0").select(
        F.when(F.col("field") != "", unquote(F.col("field"))).alias("value")
    )


def _build_storage_schema(schema: StructType) -> StructType:
    types = [
        field.dataType if isinstance(field.dataType, _CSV_TYPES) else StringType()
        for field in schema
    ]
    return StructType(
        [
            StructField(*column)
            for column in zip(_deduplicate_column_names(schema.names), types)
        ]
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names (case-insensitive), which Spark rejects on write."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())
