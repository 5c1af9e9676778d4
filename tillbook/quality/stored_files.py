"""File-level checks on the Parquet files in a processed folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.schema import PROCESSED_SCHEMA
from tillbook.sources.parquet import list_data_files
from tillbook.sources.probes import (
    HEALTHY,
    column_types,
    parquet_health,
    probe_files,
    walk_files,
)


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrupt or empty ``.parquet`` files, with ``problem`` set to ``corrupt`` or ``no_rows``."""
    files_df = (
        walk_files(spark, folder)
        .select("file_path")
        .filter(F.col("file_path").endswith(".parquet"))
    )
    return probe_files(files_df, folder, parquet_health, "problem").filter(
        F.col("problem") != HEALTHY
    )


def file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data file's schema as ``column_types``, a JSON map of column name to type. Only footers are read."""
    return probe_files(
        list_data_files(spark, folder).select("file_path"),
        folder,
        column_types,
        "column_types",
    )


def mistyped_columns(
    schemas_df: DataFrame, expected_schema: StructType = PROCESSED_SCHEMA
) -> DataFrame:
    """Return the columns in the :func:`file_schemas` output whose type differs from ``expected_schema``."""
    expected_types = F.map_from_arrays(
        F.lit(expected_schema.names),
        F.lit([field.dataType.simpleString() for field in expected_schema]),
    )
    actual_types = F.explode(F.from_json("column_types", "map<string,string>")).alias(
        "column_name", "found_type"
    )
    return (
        schemas_df.select("file_path", actual_types)
        .withColumn("declared_type", F.try_element_at(expected_types, "column_name"))
        .filter(F.col("found_type") != F.col("declared_type"))
    )
