"""Batch load from the raw table into date-partitioned Parquet."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.text import named
from tillbook.operators.cleaning import (
    add_date_parts,
    add_lineage,
    clean_transactions,
    require_columns,
)
from tillbook.operators.dedup import dedup_by_key
from tillbook.sources.catalog import read_table
from tillbook.sources.parquet import write_partitioned

log = logging.getLogger(__name__)


def prepare_load(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate raw transactions and add their partition columns."""
    return (
        raw_df.transform(clean_transactions)
        .transform(dedup_by_key)
        .transform(add_date_parts)
    )


def run_etl(
    spark: SparkSession,
    database: str,
    source_table: str,
    output_folder: str,
    processed_date: dt.date | None = None,
    origin_column: str = "source_file",
) -> int:
    """Append a raw catalog table, with all its columns, to the processed folder and return the loaded row count.

    If ``processed_date`` is given, it is added to each row along with a ``data_source`` taken from
    ``origin_column``. IDs are deduplicated only within the batch, so a rerun appends every row again;
    use the nightly refresh or the incremental load for idempotent runs.
    """
    output_df = prepare_load(read_table(spark, database, source_table))
    if processed_date is not None:
        output_df = add_lineage(
            require_columns(output_df, [origin_column]),
            processed_date,
            named(origin_column),
        )
    rows_written = write_partitioned(output_df, output_folder)
    log.info(
        "Loaded %d cleaned rows from %s.%s into %s",
        rows_written,
        database,
        source_table,
        output_folder,
    )
    return rows_written
