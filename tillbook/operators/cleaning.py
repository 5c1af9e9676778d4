"""Row-level cleaning of raw transactions. None of these transformations shuffle."""

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillbook.functions.parsing import strict_cast, strict_date
from tillbook.functions.text import list_flags, named
from tillbook.schema import (
    LINEAGE,
    REQUIRED_COLUMNS,
    POSITIVE_MEASURES,
    TRANSACTION,
    TRANSACTION_COLUMNS,
    SchemaError,
)


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Strip and lowercase column names, and replace spaces with underscores.

    Raises :class:`SchemaError` if two columns normalize to the same name.
    """
    original_names = defaultdict(list)
    for name in rows.columns:
        original_names[name.strip().lower().replace(" ", "_")].append(name)
    collisions = [
        f"{name} (from {sources})"
        for name, sources in original_names.items()
        if len(sources) > 1
    ]
    if collisions:
        raise SchemaError(f"Colliding columns: {'; '.join(collisions)}")
    return rows.toDF(*original_names)


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise :class:`SchemaError` listing the columns in ``names`` that are missing."""
    missing = [name for name in dict.fromkeys(names) if name not in rows.columns]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
    return rows


def add_absent_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``rows`` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def trim_values(rows: DataFrame, exact: Sequence[str] = ()) -> DataFrame:
    """Trim spaces from all string columns except those in ``exact``. Tabs and other whitespace are preserved."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: F.trim(named(name)) for name in string_columns if name not in exact}
    )


def cast_to_schema(rows: DataFrame, schema: StructType = TRANSACTION) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types; values that cannot be cast become null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    cast_exprs = {}
    for field in schema:
        if field.name in source_types and source_types[field.name] != field.dataType:
            value = named(field.name)
            is_string = isinstance(source_types[field.name], StringType)
            cast_exprs[field.name] = (
                strict_cast(value, field.dataType)
                if is_string
                else value.try_cast(field.dataType)
            )
    return rows.withColumns(cast_exprs)


def parse_date(rows: DataFrame, column: str = "date") -> DataFrame:
    """Parse ``column`` as a date; strings that are not valid ``yyyy-MM-dd`` dates become null."""
    return cast_to_schema(rows, StructType([StructField(column, DateType())]))


def drop_null_keys(
    rows: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any ``required`` column. Empty strings do not count as null."""
    return rows.dropna(subset=list(required))


def null_non_positive(
    rows: DataFrame, columns: Sequence[str] = POSITIVE_MEASURES
) -> DataFrame:
    """Replace zero and negative values in numeric ``columns`` with null, without dropping rows."""
    return rows.withColumns(
        {name: F.when(named(name) > 0, named(name)) for name in columns}
    )


def add_date_parts(rows: DataFrame, column: str = "date") -> DataFrame:
    """Derive the partition keys ``year``, ``month`` and ``day`` from a date column."""
    date_col = named(column)
    return rows.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def add_lineage(
    rows: DataFrame, processed_date: dt.date, data_source: Column | str
) -> DataFrame:
    """Add lineage columns for the load date and source. ``data_source`` is a string literal or an expression."""
    return rows.withColumns(
        {"processed_date": F.lit(processed_date), "data_source": F.lit(data_source)}
    )


def add_source_lineage(rows: DataFrame, processed_date: dt.date | None) -> DataFrame:
    """Apply :func:`add_lineage` using each row's ``data_source``, falling back to its file. No-op without a date."""
    if processed_date is None:
        return rows
    source_columns = [
        name
        for name in ("data_source", "file_path", "source_file")
        if name in rows.columns
    ]
    return add_lineage(
        rows, processed_date, F.coalesce(*source_columns, F.lit(None).cast("string"))
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean raw rows and cast them to the transaction schema, without deduplicating.

    Required columns are null-checked before the numeric casts, so a sale with an invalid amount is kept
    with a null amount. Transaction columns come first, followed by any extra source columns.
    ``file_path`` is file metadata rather than source data, so it is not trimmed.
    """
    cleaned_df = (
        raw.transform(normalize_columns)
        .transform(require_columns, REQUIRED_COLUMNS + POSITIVE_MEASURES)
        .transform(add_absent_columns, TRANSACTION)
        .transform(trim_values, exact=["file_path"])
        .transform(parse_date)
        .transform(drop_null_keys)
        .transform(cast_to_schema, StructType([*TRANSACTION, *LINEAGE]))
        .transform(null_non_positive)
    )
    extra_columns = [
        named(name) for name in cleaned_df.columns if name not in TRANSACTION_COLUMNS
    ]
    return cleaned_df.select(*TRANSACTION_COLUMNS, *extra_columns)


def rejection_reasons() -> Column:
    """List the reasons :func:`clean_transactions` drops a raw row, or return an empty string if it is kept."""
    flags = {}
    for name in REQUIRED_COLUMNS:
        flags[f"missing_{name}"] = F.col(name).isNull()
        if name == "date":
            flags["bad_date"] = (
                F.col(name).isNotNull() & strict_date(F.trim(name)).isNull()
            )
    return list_flags(flags)


def is_rejected() -> Column:
    """Return a predicate matching the raw rows that :func:`clean_transactions` drops."""
    return rejection_reasons() != ""
