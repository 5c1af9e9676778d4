"""Deterministic deduplication by key and detection of conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillbook.functions.hashing import row_hash
from tillbook.functions.measures import row_count
from tillbook.functions.text import named
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable


def dedup_by_key(
    rows: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    prefer: Sequence[Column] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``prefer`` and then by the non-key columns in schema order.

    Ordering is ascending with nulls last. ``count_as`` names an optional column with the row count per key.

    Implemented as an aggregation, so each task reduces its duplicates to one row before the shuffle and a
    key with billions of duplicates does not cause skew.
    """
    non_key_fields = [field for field in rows.schema if field.name not in keys]
    sortable = [field.name for field in non_key_fields if _is_sortable(field.dataType)]
    unsortable = [field.name for field in non_key_fields if field.name not in sortable]
    sort_key = _nulls_last_sort_key([*prefer, *map(named, sortable)])

    agg_exprs = [
        F.min(sort_key).alias("_first"),
        *[F.min_by(named(name), sort_key).alias(name) for name in unsortable],
    ]
    select_exprs = {name: named(name) for name in rows.columns}
    for position, name in enumerate(sortable, start=len(prefer)):
        select_exprs[name] = F.col(f"_first.value_{position}")
    if count_as is not None:
        agg_exprs.append(row_count().alias(count_as))
        select_exprs[count_as] = named(count_as)

    deduped_df = rows.groupBy(*map(named, keys)).agg(*agg_exprs)
    return deduped_df.select(*[expr.alias(name) for name, expr in select_exprs.items()])


def deduplicate_keep_earliest(cleaned_df: DataFrame) -> DataFrame:
    """Keep the row with the earliest ``delivery_date`` for each transaction."""
    return dedup_by_key(cleaned_df, prefer=[F.col("delivery_date")])


def deduplicate_keep_latest(cleaned_df: DataFrame) -> DataFrame:
    """Keep the row with the latest ``delivery_date`` for each transaction."""
    return dedup_by_key(cleaned_df, prefer=[-F.unix_date("delivery_date")])


def find_conflicting_duplicates(
    rows: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Return all rows for keys whose duplicates differ in any non-key column.

    Conflicts are rare, and detecting them shuffles only the key and two hashes of the non-key columns.
    """
    content_hash = row_hash([named(name) for name in rows.columns if name not in keys])
    hashed_df = rows.select(*keys, content_hash.alias("_content"))
    flagged_df = aggregate(
        hashed_df, keys, _differs=F.min("_content") != F.max("_content")
    )
    return LookupTable(flagged_df.filter("_differs").select(*keys), keys).join(
        rows, "left_semi"
    )


def _nulls_last_sort_key(columns: Sequence[Column]) -> Column:
    """Build a nulls-last struct sort key. Structs sort nulls first, so an is-null flag precedes each column."""
    fields = []
    for position, column in enumerate(columns):
        fields += [
            column.isNull().alias(f"null_{position}"),
            column.alias(f"value_{position}"),
        ]
    return F.struct(*fields)


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
