"""Run ad hoc and saved Spark SQL queries with read-only enforcement."""

import datetime as dt
import hashlib
import logging
import re
import secrets
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.functions.measures import row_count
from tillbook.functions.text import quote_name
from tillbook.operators.shaping import result_records
from tillbook.schema import QUERY_RUNS_SCHEMA
from tillbook.session import create_isolated_session, run_jobs_concurrently
from tillbook.sources.commits import STAGING_FOLDER
from tillbook.sources.filesystem import Folder
from tillbook.sources.parquet import read_processed
from tillbook.sources.results import read_result, write_result
from tillbook.workspace import checkpoint, parquet_writer

log = logging.getLogger(__name__)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
CANCELLED = "CANCELLED"
QUERY_TIMEOUT_SECONDS = 300
# Maximum number of statements held on the driver, and of results unioned into one plan, per batch.
STATEMENT_BATCH_SIZE = 100
# Run log schema: the columns the monitoring reports read, plus the run's saved query ID, if any.
RUN_LOG = StructType([StructField("query_id", LongType()), *QUERY_RUNS_SCHEMA])

# Query plan nodes that run an external script or call an arbitrary Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]*\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
_DOLLAR_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_TEMPLATE_TOKEN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)|(?P<quoted>\b[rR]'[^']*'|'(?:\\.|''|[^'\\])*'|"(?:\\.|""|[^"\\])*"|`[^`]*`)"""
    rf"|{_DOLLAR_PLACEHOLDER.pattern}",
    re.DOTALL,
)


class QueryRejectedError(ValueError):
    """Raised before execution when the SQL is not a single read-only query that is valid in its database."""


@dataclass(frozen=True)
class QueryOutcome:
    """The final state of a query run, with either its persisted ``result`` and ``location`` or an ``error``."""

    query_id: int | str
    state: str
    duration_ms: int
    started_at: dt.datetime
    database: str | None
    statement_hash: str | None
    request_id: int | None
    scanned_bytes: int
    result: DataFrame | None = None
    row_count: int | None = None
    location: str | None = None
    error: str | None = None
    # Random, so concurrent runners can share a log without coordinating on a sequence.
    run_id: int = field(default_factory=lambda: secrets.randbits(63))


def prepare_query(
    spark: SparkSession,
    text: str | None,
    database: str | None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Validate a statement and return its lazy DataFrame, or raise :class:`QueryRejectedError`.

    Names resolve against ``database`` in an isolated session, so the caller's current database is
    unchanged. Validation only blocks writes; read access is governed by storage permissions.
    """
    return _validate_query(_create_database_session(spark, database), text, parameters)


def run_sql(
    spark: SparkSession,
    text: str | None,
    database: str | None,
    output_folder: str,
    query_id: int | str | None = None,
    timeout_seconds: float | None = QUERY_TIMEOUT_SECONDS,
    log_folder: str | None = None,
    request_id: int | None = None,
) -> QueryOutcome:
    """Run one query and write its full result as CSV under ``output_folder/query_id``.

    Rejections, failures and timeouts are reported in the outcome rather than raised. If ``log_folder`` is set,
    every run is also appended to the run log there. ``scanned_bytes`` is the total size of the files selected by the
    query's scans after partition pruning.
    """
    query_id = uuid.uuid4().hex if query_id is None else query_id
    started_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    timer_start = time.monotonic()
    write_metrics = Observation()
    scanned_bytes = 0
    with _cancel_on_timeout(spark, timeout_seconds) as timed_out:
        try:
            result_df = prepare_query(spark, text, database)
            scanned_bytes = _scanned_bytes(result_df)
            location = write_result(
                result_df.observe(write_metrics, row_count().alias("rows")),
                output_folder,
                query_id,
            )
            stored_df = read_result(spark, location, result_df.schema)
            state, details = SUCCEEDED, {
                "result": stored_df,
                "row_count": write_metrics.get["rows"],
                "location": location,
            }
        except (
            QueryRejectedError,
            FileExistsError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            state, details = CANCELLED if timed_out.is_set() else FAILED, {
                "error": _summarize_error(error)
            }

    duration_ms = int((time.monotonic() - timer_start) * 1000)
    statement_hash = None if text is None else hashlib.sha256(text.encode()).hexdigest()
    outcome = QueryOutcome(
        query_id,
        state,
        duration_ms,
        started_at,
        database,
        statement_hash,
        request_id,
        scanned_bytes,
        **details,
    )
    log.info(
        "Query %s %s in %d ms: %s",
        query_id,
        state,
        duration_ms,
        outcome.error or outcome.location,
    )
    if log_folder is not None:
        _append_to_log(spark, [outcome], log_folder)
    return outcome


def run_saved_queries(
    queries_df: DataFrame,
    output_folder: str,
    timeout_seconds: float | None = QUERY_TIMEOUT_SECONDS,
    at_once: int = STATEMENT_BATCH_SIZE,
) -> DataFrame:
    """Run saved queries, given as rows of ``query_id``, ``db`` and ``query_text``, concurrently in batches.

    Returns ``query_id``, ``state``, ``record`` and ``error`` with one row per result row. A query that fails
    or returns no rows produces a single row with a null record.
    """
    spark = queries_df.sparkSession

    def outcome_to_records(outcome: QueryOutcome) -> DataFrame:
        records_df = (
            result_records(outcome.result)
            if outcome.row_count
            else spark.sql("SELECT string(NULL) AS record")
        )
        return records_df.select(
            F.lit(outcome.query_id).cast("bigint").alias("query_id"),
            F.lit(outcome.state).alias("state"),
            "record",
            F.lit(outcome.error).cast("string").alias("error"),
        )

    empty_df = spark.createDataFrame(
        [], "query_id bigint, state string, record string, error string"
    ).limit(0)
    outcomes = chain.from_iterable(
        _run_in_batches(queries_df, output_folder, timeout_seconds, at_once)
    )
    return _union_in_batches(
        chain([empty_df], map(outcome_to_records, outcomes)), at_once
    )


def log_saved_queries(
    queries_df: DataFrame,
    output_folder: str,
    log_folder: str,
    timeout_seconds: float | None = QUERY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Run saved queries like :func:`run_saved_queries`, log each run, and return the new run log entries."""
    spark = queries_df.sparkSession
    batches = _run_in_batches(
        queries_df, output_folder, timeout_seconds, STATEMENT_BATCH_SIZE
    )
    appended_dfs = (
        _append_to_log(spark, outcomes, log_folder).select("run_id")
        for outcomes in batches
    )
    run_ids_df = _union_in_batches(
        chain([spark.range(0).toDF("run_id")], appended_dfs), STATEMENT_BATCH_SIZE
    )
    return (
        read_run_log(spark, log_folder)
        .join(run_ids_df, "run_id", "left_semi")
        .select(*RUN_LOG.names)
    )


def read_run_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read all logged runs with the schema expected by the reports in :mod:`tillbook.reports.operations`."""
    return read_processed(spark, log_folder, RUN_LOG)


def run_template(
    spark: SparkSession,
    template: str,
    bindings: Iterable[Mapping[str, Any]],
    at_once: int = STATEMENT_BATCH_SIZE,
) -> DataFrame:
    """Run a parameterized query once per set of bindings and union the results.

    Placeholders are written ``:name``, ``${name}`` or ``'${name}'``. Spark binds each value as a literal, which prevents
    SQL injection. A placeholder that is unbound or embedded in a longer quoted string raises an error that names it.
    """
    text = _TEMPLATE_TOKEN.sub(_to_named_parameter, template)
    return _union_in_batches(
        (_validate_query(spark, text, parameters) for parameters in bindings), at_once
    )


def _to_named_parameter(part: re.Match) -> str:
    placeholder = None if part["comment"] else _DOLLAR_PLACEHOLDER.search(part[0])
    if placeholder is None:
        return part[0]
    if part[0] not in (placeholder[0], f"'{placeholder[0]}'", f'"{placeholder[0]}"'):
        raise QueryRejectedError(
            f"The placeholder {placeholder[1]} is only part of {part[0]}; join it to the rest with ||"
        )
    return f":{placeholder[1]}"


def _run_in_batches(
    queries_df: DataFrame,
    output_folder: str,
    timeout_seconds: float | None,
    batch_size: int,
) -> Iterator[list[QueryOutcome]]:
    spark = queries_df.sparkSession
    for batch in batched(
        queries_df.select("query_text", "db", "query_id").toLocalIterator(), batch_size
    ):
        jobs = [
            partial(run_sql, spark, text, db, output_folder, query_id, timeout_seconds)
            for text, db, query_id in batch
        ]
        yield run_jobs_concurrently(spark, jobs)


def _union_in_batches(dfs: Iterable[DataFrame], batch_size: int) -> DataFrame:
    """Union any number of DataFrames, checkpointing each full batch to keep the query plan small."""
    unions = [
        (
            checkpoint(reduce(DataFrame.union, batch))
            if len(batch) == batch_size
            else reduce(DataFrame.union, batch)
        )
        for batch in batched(dfs, max(batch_size, 2))
    ]
    if not unions:
        raise ValueError("At least one set of values is needed")
    return unions[0] if len(unions) == 1 else _union_in_batches(unions, batch_size)


def _append_to_log(
    spark: SparkSession, outcomes: Sequence[QueryOutcome], log_folder: str
) -> DataFrame:
    rows = [
        vars(outcome)
        | {"db": outcome.database, "rows_returned": outcome.row_count}
        | {"query_id": outcome.query_id if isinstance(outcome.query_id, int) else None}
        for outcome in outcomes
    ]
    runs_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(RUN_LOG)), RUN_LOG
    ).coalesce(1)
    # Concurrent appends to one folder would share temporary files, so write to staging and move the file into place.
    folder = Folder(spark, log_folder)
    staging_dir = f"{STAGING_FOLDER}/{uuid.uuid4().hex}"
    parquet_writer(runs_df).save(folder.path(staging_dir))
    for file in folder.glob(f"{staging_dir}/*.parquet"):
        folder.move(file, file.removeprefix(f"{staging_dir}/"))
    return runs_df


def _scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the files the query scans. Plans with AQE off, as it hides the scans until execution."""
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_value = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
    finally:
        conf.set(aqe_key, original_value)

    def to_list(scala_seq: Any) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    leaves = [
        leaf
        for subplan in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(subplan.collectLeaves())
    ]
    scans = [
        leaf
        for leaf in leaves
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(scan.selectedPartitions().totalFileSize() for scan in scans)


def _create_database_session(spark: SparkSession, database: str | None) -> SparkSession:
    if not database:
        raise QueryRejectedError("No database was named")
    session = create_isolated_session(spark)
    # Disable variable substitution so a statement cannot read config values or environment variables through ${...}.
    session.conf.set("spark.sql.variable.substitute", "false")
    try:
        session.catalog.setCurrentDatabase(quote_name(database))
    except PySparkException as error:
        raise QueryRejectedError(f"Unknown database {database!r}") from error
    return session


def _validate_query(
    session: SparkSession, text: str | None, parameters: Mapping[str, Any] | None
) -> DataFrame:
    if text is None or not text.strip():
        raise QueryRejectedError("The query text is empty")
    sql_args = dict(parameters or {})
    if any(isinstance(value, Column) for value in sql_args.values()):
        raise QueryRejectedError(
            "Parameter values must be plain values, not expressions"
        )
    try:
        # spark.sql executes commands eagerly. DESCRIBE QUERY accepts only a single query and does not execute it.
        # A single word would parse as a column of a table named QUERY, which gives a different output schema.
        if (
            "data_type"
            not in session.sql(f"DESCRIBE QUERY {text}", args=sql_args).columns
        ):
            raise QueryRejectedError("Not a query")
        result_df = session.sql(text, args=sql_args)
    except PySparkException as error:
        raise QueryRejectedError(
            f"Not a valid read-only query: {_summarize_error(error)}"
        ) from error
    if _EXTERNAL_CODE_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise QueryRejectedError("A query may not run scripts or call Java methods")
    return result_df


@contextmanager
def _cancel_on_timeout(
    spark: SparkSession, seconds: float | None
) -> Iterator[threading.Event]:
    """Cancel this thread's Spark jobs after ``seconds``. Yields an event that is set on timeout."""
    sc = spark.sparkContext
    tag = f"query-{uuid.uuid4().hex}"
    timed_out = threading.Event()
    finished = threading.Event()

    def run_watchdog() -> None:
        # A query can launch several jobs in sequence, so keep cancelling until it finishes.
        while not finished.wait(0.2 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=run_watchdog, daemon=True).start()
    try:
        yield timed_out
    finally:
        finished.set()
        sc.removeJobTag(tag)


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting query plans and stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return next(iter(message.strip().splitlines()), type(error).__name__)
