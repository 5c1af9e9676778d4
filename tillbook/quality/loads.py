"""Load diagnostics for raw data: rejected rows, duplicates and late-arriving records."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, row_count
from tillbook.functions.parsing import strict_date
from tillbook.functions.text import list_flags
from tillbook.operators.cleaning import (
    clean_transactions,
    is_rejected,
    rejection_reasons,
)
from tillbook.operators.dedup import dedup_by_key, find_conflicting_duplicates
from tillbook.operators.grouping import aggregate
from tillbook.schema import NON_KEY_COLUMNS, TRANSACTION_COLUMNS, IntegrityError
from tillbook.workspace import materialize_to_folder

# Each day's file is expected to arrive the following day.
NORMAL_LAG_DAYS = 1


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that a load rejects, unmodified, with all their rejection ``reasons``."""
    return raw_df.withColumn("reasons", rejection_reasons()).filter(
        F.col("reasons") != ""
    )


def quarantine_rejected_rows(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write the :func:`rejected_rows` to a new folder for upstream correction, and return them.

    Raises :class:`IntegrityError` unless the rejected rows plus those accepted by cleaning equal the input count.
    """
    input_metrics = Observation()
    quarantine_metrics = Observation()
    rejected_df = rejected_rows(
        raw_df.observe(input_metrics, row_count().alias("rows"))
    )
    quarantine_df = materialize_to_folder(
        rejected_df.observe(quarantine_metrics, row_count().alias("rows")), folder
    )

    input_count = input_metrics.get["rows"]
    rejected_count = quarantine_metrics.get["rows"]
    accepted_count = clean_transactions(raw_df).count()
    if accepted_count + rejected_count != input_count:
        raise IntegrityError(
            f"{accepted_count} accepted and {rejected_count} rejected rows are not {input_count} rows"
        )
    return quarantine_df


def reconcile_load(raw_df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Break down each file's row count into rejected, duplicate and loaded rows.

    When identical duplicates span several files, the loaded row is attributed to the first file by name.
    """
    read_counts_df = aggregate(
        raw_df,
        [file_column],
        rows_read=row_count(),
        rows_rejected=F.count_if(is_rejected()),
    )
    # Wrap the file name in a struct so cleaning does not trim it and the join key still matches.
    tagged_df = raw_df.select(
        *TRANSACTION_COLUMNS, F.struct(file_column).alias("origin")
    )
    loaded_totals_df = aggregate(
        dedup_by_key(clean_transactions(tagged_df)),
        [F.col("origin")[file_column].alias(file_column)],
        rows_loaded=row_count(),
        amount_loaded=money_sum(),
    )
    duplicate_count = F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")
    summary_df = read_counts_df.join(loaded_totals_df, file_column, "left").fillna(
        0, ["rows_loaded"]
    )
    return summary_df.select(
        file_column,
        "rows_read",
        "rows_rejected",
        duplicate_count.alias("rows_duplicate"),
        "rows_loaded",
        "amount_loaded",
    )


def conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the transactions whose duplicates conflict after cleaning, with the columns that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, row_count() - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    conflicts_df = find_conflicting_duplicates(
        clean_transactions(raw_df).select(*TRANSACTION_COLUMNS)
    )
    versions_df = aggregate(conflicts_df, TRANSACTION_COLUMNS, copies=row_count())
    return aggregate(
        versions_df,
        ["transaction_id"],
        copies=F.sum("copies"),
        versions=row_count(),
        differing_columns=list_flags(
            {name: has_conflict(name) for name in NON_KEY_COLUMNS}
        ),
    )


def late_arrival_report(raw_df: DataFrame) -> DataFrame:
    """Count late-arriving rows, future-dated rows and affected date partitions per delivery."""
    date_counts_df = aggregate(
        raw_df, ["delivery_date", F.trim("date").alias("date")], rows=row_count()
    )
    lag_df = date_counts_df.withColumn(
        "lag", F.datediff("delivery_date", strict_date(F.col("date")))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    # Each date has only one valid string representation, so counting valid strings counts distinct dates.
    return aggregate(
        lag_df,
        ["delivery_date"],
        row_count=F.sum("rows"),
        dated_rows=count_rows_where(F.col("lag").isNotNull()),
        late_rows=count_rows_where(F.col("lag") > NORMAL_LAG_DAYS),
        future_rows=count_rows_where(F.col("lag") < 0),
        partitions_touched=F.count("lag"),
        max_lag_days=F.max("lag"),
    )
