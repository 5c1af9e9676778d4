"""Serialization and masking of results for consumers outside the data team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import mask_text, named
from tillbook.operators.cleaning import require_columns


def result_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``record`` column, with values as strings and nulls as empty strings.

    A duplicate column name keeps the position of its first occurrence and the value of its last.
    """
    positional_df = df.toDF(
        *[f"column_{position}" for position in range(len(df.columns))]
    )
    column_mapping = dict(zip(df.columns, positional_df.columns))
    fields = [
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias(name)
        for name, source in column_mapping.items()
    ]
    return positional_df.select(F.to_json(F.struct(*fields)).alias("record"))


def mask_columns(
    df: DataFrame, drop: Sequence[str] = (), mask: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns in ``drop`` and mask all but the last four characters of those in ``mask``.

    Unknown column names raise an error, since a typo would otherwise leak the real column.
    """
    require_columns(df, [*drop, *mask])
    return df.withColumns(
        {name: mask_text(named(name).cast("string")) for name in mask}
    ).drop(*drop)
