"""Conformed copy of the processed table, applying the documented value standards that the load does not enforce."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import ascii_lower, list_flags, named, map_lookup
from tillbook.operators.joins import LookupTable
from tillbook.quality.stored_rows import match_unknown_categories
from tillbook.schema import GENDERS, PARTITION_KEYS
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.parquet import write_partitioned

log = logging.getLogger(__name__)

CONFORMED_TABLE = "processed_zone_conformed"


def standardize_values(sales_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Standardize ``gender``, ``age`` and ``product_category`` without dropping rows.

    Gender is matched case-insensitively by name or initial. Unrecognized genders and non-positive ages become null.
    Misspelled categories are fuzzy-matched to the vocabulary; unmatched ones are left as is, with ``in_vocabulary``
    set to false. ``changed_columns`` lists the modified columns. Standardizing the values is idempotent.
    """
    unknown_categories_df = match_unknown_categories(sales_df, vocabulary_df).select(
        "product_category",
        F.col("suggestion").alias("_suggestion"),
        F.col("suggestion").isNull().alias("_unmatched"),
    )
    gender_mapping = {
        variant.lower(): gender for gender in GENDERS for variant in (gender, gender[0])
    }
    standardized_columns = {
        "gender": map_lookup(ascii_lower(F.trim("gender")), gender_mapping),
        "age": F.when(F.col("age") > 0, F.col("age")),
        "product_category": F.coalesce("_suggestion", "product_category"),
    }
    changed_columns = list_flags(
        {
            name: ~expr.eqNullSafe(F.col(name))
            for name, expr in standardized_columns.items()
        }
    )
    audit_columns = {
        "in_vocabulary": ~F.col("_unmatched").eqNullSafe(True),
        "changed_columns": changed_columns,
    }
    select_exprs = (
        {name: named(name) for name in sales_df.columns}
        | standardized_columns
        | audit_columns
    )
    joined_df = LookupTable(unknown_categories_df, ["product_category"]).join(
        sales_df, "left"
    )
    return joined_df.select(*[expr.alias(name) for name, expr in select_exprs.items()])


def publish_conformed_table(
    sales_df: DataFrame,
    vocabulary_df: DataFrame,
    database: str,
    output_dir: str,
    table: str = CONFORMED_TABLE,
) -> CatalogTable:
    """Write :func:`standardize_values` to a new folder, partitioned by day, and publish it."""
    conformed_df = standardize_values(sales_df, vocabulary_df)
    rows_written = write_partitioned(conformed_df, output_dir, append=False)
    catalog_table = CatalogTable(sales_df.sparkSession, database, table)
    catalog_table.register(output_dir, conformed_df.schema, PARTITION_KEYS)
    catalog_table.sync_partitions()
    log.info("Published %d conformed rows as %s", rows_written, catalog_table.name)
    return catalog_table
