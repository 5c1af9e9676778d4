"""Summary tables that are updated incrementally as files arrive.

Late data is always accepted, so there is no watermark. Where the key space grows over time, Spark's state would
therefore be unbounded; those jobs keep their totals only in the summary table and read back just the
partitions affected by a batch. Each job stores its streaming checkpoint (``bookmark``) inside its table's
folder, so the two stay in sync.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import money_sum, safe_divide, row_count
from tillbook.functions.text import ascii_lower
from tillbook.operators.cleaning import clean_transactions, is_rejected
from tillbook.operators.dedup import dedup_by_key
from tillbook.operators.grouping import aggregate
from tillbook.schema import (
    PROCESSED_SCHEMA,
    RAW_SCHEMA,
    REQUESTS_SCHEMA,
    IntegrityError,
)
from tillbook.session import default_settings
from tillbook.sources.commits import CommitLog
from tillbook.sources.filesystem import Folder
from tillbook.sources.parquet import (
    get_distinct_partitions,
    empty_table,
    build_partition_filter,
    read_processed,
)
from tillbook.streaming.arrivals import (
    run_available_now,
    process_new_deliveries,
    read_file_stream,
)
from tillbook.streaming.incremental import get_new_transactions
from tillbook.workspace import materialize

ALERT_THRESHOLD_PERCENT = 5
MAX_REQUESTS_PER_HOUR = 5
COMPACTION_INTERVAL_BATCHES = 30

_JOB = "summary"
# The default state store keeps all state on the heap. RocksDB spills to disk and checkpoints only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class SummaryTable:
    """A partitioned table with one row per key, to which each streaming batch is applied exactly once.

    ``partitions`` are computed from the keys and ``derived`` columns from the measures. A batch's values
    are added to the existing values if ``additive`` is set, and overwrite them otherwise.
    """

    folder: str
    keys: Sequence[str]
    partitions: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)
    additive: bool = True

    @property
    def bookmark(self) -> str:
        return f"{self.folder}/_bookmark"

    def read(self, spark: SparkSession, updates_df: DataFrame) -> DataFrame:
        """Read the table. ``updates_df`` is used only for its schema and may be a streaming DataFrame."""
        return self._stored(spark, updates_df).select(
            *updates_df.columns, *self.derived
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's keys and measures into the affected partitions."""
        # Materialize even a replayed batch: a stateful stream commits its state only when the batch is consumed.
        updates_df = materialize(updates_df)
        commit_log = CommitLog(
            updates_df.sparkSession, self.folder, list(self.partitions)
        )
        if not commit_log.has_batch(_JOB, batch_id):
            self._store(updates_df, batch_id, commit_log)

    def _store(
        self, updates_df: DataFrame, batch_id: int, commit_log: CommitLog
    ) -> None:
        spark = updates_df.sparkSession
        partition_keys = list(self.partitions)
        affected_partitions = get_distinct_partitions(
            updates_df.withColumns(dict(self.partitions)), partition_keys
        )
        existing_df = (
            self._stored(spark, updates_df)
            .filter(build_partition_filter(partition_keys, affected_partitions))
            .select(*updates_df.columns)
        )
        merged_df = (
            self._add(existing_df, updates_df)
            if self.additive
            else self._replace(existing_df, updates_df)
        )
        commit_log.commit(
            _JOB,
            self._completed(merged_df),
            replace=affected_partitions,
            batch_id=batch_id,
        )

    def _add(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        measures = [
            column for column in updates_df.schema if column.name not in self.keys
        ]
        sums = {
            column.name: F.sum(column.name).cast(column.dataType) for column in measures
        }
        return aggregate(existing_df.unionByName(updates_df), self.keys, **sums)

    def _replace(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            existing_df[key].eqNullSafe(updates_df[key]) for key in self.keys
        ]
        return existing_df.join(updates_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        return df.withColumns({**self.derived, **self.partitions})

    def _stored(self, spark: SparkSession, updates_df: DataFrame) -> DataFrame:
        return read_processed(spark, self.folder, self._completed(updates_df).schema)


@dataclass(frozen=True)
class ChangeLogTable(SummaryTable):
    """A merge-on-read table for summaries with too many keys to rewrite partitions on every batch.

    Each batch appends the new values of its changed keys, with its id in the ``batch`` column. Use :meth:`read` to
    get the latest row per key. Every ``fold_every`` batches, the affected partitions are compacted to those rows.
    """

    fold_every: int = COMPACTION_INTERVAL_BATCHES

    def read(self, spark: SparkSession, updates_df: DataFrame) -> DataFrame:
        return self._latest(self._stored(spark, self._numbered(updates_df, 0))).select(
            *updates_df.columns, *self.derived
        )

    def _store(
        self, updates_df: DataFrame, batch_id: int, commit_log: CommitLog
    ) -> None:
        output_df = self._completed(self._numbered(updates_df, batch_id))
        partitions_to_compact = []
        if (batch_id + 1) % self.fold_every == 0:
            partitions_to_compact = get_distinct_partitions(
                output_df, list(self.partitions)
            )
            existing_df = self._stored(output_df.sparkSession, output_df).filter(
                build_partition_filter(list(self.partitions), partitions_to_compact)
            )
            output_df = self._latest(existing_df.unionByName(output_df))
        commit_log.commit(
            _JOB, output_df, replace=partitions_to_compact, batch_id=batch_id
        )

    def _numbered(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        return updates_df.withColumn("batch", F.lit(batch_id).cast("bigint"))

    def _latest(self, df: DataFrame) -> DataFrame:
        return dedup_by_key(df, self.keys, prefer=[-F.col("batch")])


def stream_daily_sales(
    spark: SparkSession,
    raw_folder: str,
    summary_folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Update and return the transaction count and revenue per day and category, directly from raw deliveries.

    Each transaction is counted once, using its earliest delivered version. Counted transactions are recorded in
    a ledger partitioned by batch, so a replayed batch aggregates the same rows as its first attempt.
    """
    table = SummaryTable(
        summary_folder, ["date", "product_category"], _month_partition_columns("date")
    )
    ledger_folder = f"{summary_folder}/_ledger/rows"
    ledger_columns = ["transaction_id", *table.keys, "total_amount"]

    def aggregate_sales(transactions_df: DataFrame) -> DataFrame:
        return aggregate(
            transactions_df, table.keys, transactions=row_count(), revenue=money_sum()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        ledger_projection = [*ledger_columns, F.lit(batch_id).alias("batch")]
        schema = clean_transactions(batch_df).select(*ledger_projection).schema
        ledger = CommitLog(session, ledger_folder, ["batch"])
        if not ledger.has_batch(_JOB, batch_id):
            new_df = get_new_transactions(
                batch_df, read_processed(session, ledger_folder, schema)
            )
            ledger.commit(_JOB, new_df.select(*ledger_projection), batch_id=batch_id)
        ledger_batch_df = read_processed(session, ledger_folder, schema).filter(
            F.col("batch") == batch_id
        )
        table.apply(aggregate_sales(ledger_batch_df), batch_id)

    process_new_deliveries(
        spark, raw_folder, file_format, table.bookmark, process_batch
    )
    return table.read(spark, aggregate_sales(empty_table(spark, PROCESSED_SCHEMA)))


def stream_customer_totals(
    spark: SparkSession,
    processed_folder: str,
    summary_folder: str,
    max_files_per_batch: int | None = None,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> DataFrame:
    """Update and return every customer's yearly totals from the files appended to a processed folder.

    Running totals are kept in Spark's streaming state, one entry per customer and year, and each batch emits
    those that changed. Every new file is aggregated, so if an upsert, reload or repair has rewritten partitions,
    the job raises :class:`IntegrityError` to avoid double counting. To recover, rebuild in a new ``summary_folder``.
    """
    table = ChangeLogTable(
        summary_folder,
        ["year", "customer_id"],
        {"year": F.col("year")},
        fold_every=fold_every,
    )
    _require_append_only_source(
        CommitLog(spark, processed_folder), Folder(spark, table.bookmark)
    )
    sales_df = read_file_stream(
        spark,
        processed_folder,
        PROCESSED_SCHEMA,
        max_files_per_batch=max_files_per_batch,
    )
    totals_df = aggregate(
        sales_df,
        table.keys,
        transactions=row_count(),
        spending=money_sum(),
        last_date=F.max("date"),
    )
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        run_available_now(totals_df, table.bookmark, table.apply, output_mode="update")
    return table.read(spark, totals_df)


def stream_quality_monitor(
    spark: SparkSession,
    raw_folder: str,
    summary_folder: str,
    alert_percent: int = ALERT_THRESHOLD_PERCENT,
    file_format: str = "parquet",
) -> DataFrame:
    """Update and return rejected row counts per delivered file, flagging reject rates above ``alert_percent``."""
    total_count = F.col("row_count")
    rejected_count = F.col("rejected_rows")
    table = SummaryTable(
        summary_folder,
        ["delivery_date", "source_file"],
        _month_partition_columns("delivery_date"),
        derived={
            "reject_rate": safe_divide(rejected_count, total_count),
            "alert": rejected_count * 100 > total_count * alert_percent,
        },
        # CSV files are always read in full, so a redelivered file's counts overwrite the previous ones.
        additive=file_format != "csv",
    )

    def aggregate_quality_metrics(deliveries_df: DataFrame) -> DataFrame:
        return aggregate(
            deliveries_df,
            table.keys,
            row_count=row_count(),
            rejected_rows=F.count_if(is_rejected()),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(aggregate_quality_metrics(batch_df), batch_id)

    process_new_deliveries(
        spark, raw_folder, file_format, table.bookmark, process_batch
    )
    return table.read(spark, aggregate_quality_metrics(empty_table(spark, RAW_SCHEMA)))


def stream_request_rates(
    spark: SparkSession,
    requests_folder: str,
    summary_folder: str,
    limit: int = MAX_REQUESTS_PER_HOUR,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return request counts per sender and hour, flagging senders that exceed ``limit``."""
    day_partition_columns = _month_partition_columns("hour_start") | {
        "day": F.dayofmonth("hour_start")
    }
    table = SummaryTable(
        summary_folder,
        ["sender", "hour_start"],
        day_partition_columns,
        {"over_limit": F.col("request_count") > limit},
    )
    # Build the timestamp from its parts, since date_trunc would convert through the session time zone.
    timestamp_parts = [
        extract_part("submitted_at")
        for extract_part in (F.year, F.month, F.dayofmonth, F.hour)
    ]
    requests_df = read_file_stream(
        spark, requests_folder, REQUESTS_SCHEMA, max_files_per_batch=max_files_per_batch
    ).select(
        ascii_lower(F.trim("stakeholder_email")).alias("sender"),
        F.make_timestamp_ntz(*timestamp_parts, F.lit(0), F.lit(0)).alias("hour_start"),
    )

    def aggregate_requests(df: DataFrame) -> DataFrame:
        return aggregate(
            df.filter(F.col("sender") != ""), table.keys, request_count=row_count()
        )

    run_available_now(
        requests_df,
        table.bookmark,
        lambda batch_df, batch_id: table.apply(aggregate_requests(batch_df), batch_id),
    )
    return table.read(spark, aggregate_requests(requests_df))


def _require_append_only_source(
    source_log: CommitLog, checkpoint_folder: Folder
) -> None:
    """Raise :class:`IntegrityError` if any source partitions were replaced since the stream first ran."""
    if not checkpoint_folder.exists("source_commit"):
        temp_file = f"source_commit.{uuid.uuid4().hex}"
        checkpoint_folder.write_text(temp_file, source_log.last_name())
        checkpoint_folder.move(temp_file, "source_commit")
    for commit in source_log.since(checkpoint_folder.read_text("source_commit")):
        if commit.replaced_folders:
            raise IntegrityError(
                f"{commit.name} rewrote counted rows in {source_log.root}; rebuild in a new folder"
            )


def _month_partition_columns(column: str) -> dict[str, Column]:
    return {"year": F.year(column), "month": F.month(column)}
