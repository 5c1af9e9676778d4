"""Command-line interface. Each function in :data:`COMMANDS` is a subcommand, and its parameters are the options."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import queries as learning_queries
from tillbook.learning.routing import RequestRouter
from tillbook.plans import corrections, crawl, dashboards, maintenance, sql_runner
from tillbook.plans.conformed import publish_conformed_table
from tillbook.plans.load import run_etl
from tillbook.plans.nightly import nightly_refresh
from tillbook.quality import queries as quality_queries
from tillbook.quality import raw_files, stored_files
from tillbook.questions import custom, free_text, labelled
from tillbook.reports import queries as report_queries
from tillbook.reports.operations import query_run_health
from tillbook.schema import (
    DETAILED_REQUESTS_SCHEMA,
    ORDERS_DATABASE,
    ORDERS_TABLE,
    PROCESSED_TABLE,
    RAW_TABLE,
    RETAIL_DATABASE,
)
from tillbook.session import build_session
from tillbook.sources.catalog import CatalogTable, read_table
from tillbook.sources.raw_csv import read_lines
from tillbook.sources.results import write_result
from tillbook.streaming import summaries
from tillbook.streaming.incremental import incremental_load, merge_raw_folder


def nightly(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    database: str = RETAIL_DATABASE,
    processed_date: dt.date | None = None,
    audit_folder: str | None = None,
) -> str:
    """Catalog new CSV files, load them once, reconcile their line counts and refresh the processed table."""
    stats = nightly_refresh(
        spark,
        raw_folder,
        folder,
        database,
        processed_date,
        audit_folder or f"{folder}/_audit",
    )
    return f"{stats.rows_loaded} rows loaded, {stats.partitions_added} partitions added"


def load(
    spark: SparkSession,
    folder: str,
    database: str = RETAIL_DATABASE,
    raw_table: str = RAW_TABLE,
    processed_date: dt.date | None = None,
    origin_column: str = "source_file",
) -> str:
    """Clean a raw table and append it to the processed folder."""
    rows_loaded = run_etl(
        spark, database, raw_table, folder, processed_date, origin_column
    )
    _sync_catalog(spark, database, folder, crawl.crawl_processed_zone)
    return f"{rows_loaded} rows loaded"


def incremental(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    bookmark: str,
    file_format: str = "csv",
    database: str = RETAIL_DATABASE,
    processed_date: dt.date | None = None,
) -> str:
    """Append transactions from new deliveries, skipping those already loaded."""
    rows_appended = incremental_load(
        spark, raw_folder, folder, bookmark, file_format, processed_date
    )
    _sync_catalog(spark, database, folder)
    return f"{rows_appended} rows appended"


def merge(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    bookmark: str,
    processed_date: dt.date,
    database: str = RETAIL_DATABASE,
) -> str:
    """Merge new and corrected transactions from new CSV files into the processed table."""
    _, stats = merge_raw_folder(
        spark, raw_folder, folder, database, bookmark, processed_date
    )
    return f"{stats.inserted} inserted, {stats.replaced} replaced, {stats.unchanged} unchanged"


def crawl_raw(
    spark: SparkSession, raw_folder: str, database: str = RETAIL_DATABASE
) -> DataFrame:
    """Register a folder of CSV files as the raw table."""
    return crawl.crawl_raw_zone(spark, raw_folder, database).table.list_partitions()


def crawl_processed(
    spark: SparkSession, folder: str, database: str = RETAIL_DATABASE
) -> DataFrame:
    """Register the processed folder as a table, or update the table's schema and partitions."""
    return crawl.crawl_processed_zone(spark, folder, database).table.list_partitions()


def upsert(
    spark: SparkSession,
    folder: str,
    database: str = RETAIL_DATABASE,
    raw_table: str = RAW_TABLE,
    processed_date: dt.date | None = None,
) -> str:
    """Upsert new and corrected transactions into the processed folder."""
    stats = corrections.upsert_corrections(
        read_table(spark, database, raw_table), folder, processed_date
    )
    _sync_catalog(spark, database, folder)
    return f"{stats.inserted} inserted, {stats.replaced} replaced, {stats.unchanged} unchanged"


def reload(
    spark: SparkSession,
    folder: str,
    first_day: dt.date,
    last_day: dt.date,
    database: str = RETAIL_DATABASE,
    raw_table: str = RAW_TABLE,
    processed_date: dt.date | None = None,
) -> str:
    """Reload a date range from the raw table, overwriting the existing rows."""
    raw_df = read_table(spark, database, raw_table)
    rows_reloaded = corrections.reload_period(
        raw_df, folder, first_day, last_day, processed_date
    )
    _sync_catalog(spark, database, folder)
    return f"{rows_reloaded} rows reloaded"


def refile(
    spark: SparkSession, folder: str, database: str = RETAIL_DATABASE
) -> DataFrame:
    """Move rows to their correct date partitions and list the partitions that changed."""
    return corrections.repair_misplaced_rows(spark, folder, database).filter(
        "moved_out + moved_in > 0"
    )


def standardize(
    spark: SparkSession,
    vocabulary: str,
    output_folder: str,
    database: str = RETAIL_DATABASE,
) -> DataFrame:
    """Publish a copy of the processed table with standardized genders, ages and categories (per a Parquet vocabulary)."""
    sales_df = read_table(spark, database, PROCESSED_TABLE)
    return publish_conformed_table(
        sales_df, spark.read.parquet(vocabulary), database, output_folder
    ).read()


def deduplicate(spark: SparkSession, folder: str, new_folder: str) -> str:
    """Write a deduplicated copy of the processed folder, with one row per transaction."""
    return f"{corrections.deduplicate_folder(spark, folder, new_folder)} rows kept"


def compact(spark: SparkSession, folder: str, new_folder: str) -> DataFrame:
    """Write a compacted copy of the processed folder, with fewer, larger files."""
    return maintenance.compact_partitions(spark, folder, new_folder)


def repair_types(spark: SparkSession, folder: str, new_folder: str) -> DataFrame:
    """Write a copy of the processed folder with columns cast to their declared types."""
    return maintenance.repair_column_types(spark, folder, new_folder)


def check_files(spark: SparkSession, folder: str) -> DataFrame:
    """List Parquet files with no readable rows."""
    return stored_files.unreadable_files(spark, folder)


def check_headers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List CSV headers with schema drift (extra or missing columns)."""
    return raw_files.schema_drift(spark, raw_folder)


def check_types(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Infer the column types of each CSV file."""
    return raw_files.infer_column_types(read_lines(spark, raw_folder))


def check_lines(spark: SparkSession, raw_folder: str, output_folder: str) -> DataFrame:
    """Quarantine malformed CSV lines."""
    return raw_files.quarantine_csv_lines(read_lines(spark, raw_folder), output_folder)


def daily_sales(
    spark: SparkSession, raw_folder: str, output_folder: str, file_format: str = "csv"
) -> DataFrame:
    """Update the daily sales summary with new deliveries."""
    return summaries.stream_daily_sales(spark, raw_folder, output_folder, file_format)


def alerts(
    spark: SparkSession, raw_folder: str, output_folder: str, file_format: str = "csv"
) -> DataFrame:
    """Check new deliveries and list the files whose row rejection rate exceeds the alert threshold."""
    return summaries.stream_quality_monitor(
        spark, raw_folder, output_folder, file_format=file_format
    ).filter("alert")


def sql(
    spark: SparkSession,
    query: str,
    output_folder: str,
    database: str = RETAIL_DATABASE,
    timeout_seconds: float = sql_runner.QUERY_TIMEOUT_SECONDS,
    log_folder: str | None = None,
    request_id: int | None = None,
) -> DataFrame:
    """Run a read-only query, save the full result and log the run."""
    log_folder = log_folder or f"{output_folder}/_log"
    outcome = sql_runner.run_sql(
        spark,
        query,
        database,
        output_folder,
        None,
        timeout_seconds,
        log_folder,
        request_id,
    )
    if outcome.state != sql_runner.SUCCEEDED:
        raise SystemExit(f"{outcome.state}: {outcome.error}")
    print(f"Stored in {outcome.location}")
    return outcome.result


def sql_health(spark: SparkSession, log_folder: str) -> DataFrame:
    """Show the daily success rate, run times and data scanned for logged queries."""
    return query_run_health(sql_runner.read_run_log(spark, log_folder))


def report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_folder: str | None = None,
    year: int | None = None,
    month: int | None = None,
    first_month: int | None = None,
    last_month: int | None = None,
    as_of: dt.date | None = None,
) -> DataFrame | str:
    """Run a named report, audit or model on the tables in a data folder, for the given or default period."""
    reports = {
        function_name: function
        for module in (report_queries, quality_queries, learning_queries)
        for function_name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not function_name.startswith("_")
    }
    if name not in reports:
        raise SystemExit(
            f"Unknown report {name!r}; choose from {', '.join(sorted(reports))}"
        )
    options = {
        "year": year,
        "month": month,
        "first_month": first_month,
        "last_month": last_month,
        "as_of": as_of,
    }
    period_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    accepted_params = list(inspect.signature(reports[name]).parameters)[2:]
    if period_kwargs.keys() - accepted_params:
        raise SystemExit(
            f"The period of {name} is set by: {', '.join(accepted_params).replace('_', '-') or 'nothing'}"
        )
    result_df = reports[name](spark, data_dir, **period_kwargs)
    return (
        result_df
        if output_folder is None
        else f"Stored in {write_result(result_df, output_folder, name)}"
    )


def custom_report(
    spark: SparkSession,
    first_day: dt.date,
    last_day: dt.date,
    output_folder: str,
    source: str = PROCESSED_TABLE,
    measures: str = "revenue",
    by: str = "total",
    split: str = "total",
    only: str = "none",
    top: int = 0,
    database: str | None = None,
) -> DataFrame:
    """Run a report for any period, with up to two dimensions, a filter like gender=Female, and a top or bottom N."""
    request = (
        0,
        None,
        None,
        None,
        True,
        source,
        measures,
        by,
        split,
        only,
        first_day,
        last_day,
        top,
    )
    requests_df = spark.createDataFrame([request], DETAILED_REQUESTS_SCHEMA)
    result_df = custom.run_custom_reports(
        requests_df, output_folder, {source: database} if database else None
    )
    if rejected_row := spark.read.parquet(
        f"{output_folder}/{labelled.SET_ASIDE}"
    ).first():
        raise SystemExit(f"The report cannot be run: {rejected_row['reasons']}")
    return result_df.drop("request_id")


def custom_reports(spark: SparkSession, requests: str, output_folder: str) -> DataFrame:
    """Run all reports specified by the labels in a Parquet file or folder of detailed requests."""
    return custom.run_custom_reports(spark.read.parquet(requests), output_folder)


def report_pack(
    spark: SparkSession, output_folder: str, database: str = RETAIL_DATABASE
) -> DataFrame:
    """Publish the monthly reports as a table for dashboards."""
    return dashboards.publish_report_pack(
        read_table(spark, database, PROCESSED_TABLE), output_folder, database
    ).read()


def answer(
    spark: SparkSession,
    requests: str,
    output_folder: str,
    database: str = RETAIL_DATABASE,
) -> DataFrame:
    """Answer the labelled stakeholder requests in a Parquet file or folder."""
    return labelled.answer_requests(
        spark.read.parquet(requests), database, output_folder
    )


def train_router(spark: SparkSession, requests: str, model_folder: str) -> str:
    """Train the request router for answer-text on a team's labelled requests in a Parquet file or folder."""
    RequestRouter.train(spark.read.parquet(requests)).save(spark, model_folder)
    return f"Stored in {model_folder}"


def answer_text(
    spark: SparkSession,
    requests: str,
    output_folder: str,
    model_folder: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Answer the free-text requests in a Parquet file or folder. A Parquet vocabulary adds categories with no sales."""
    requests_df = spark.read.parquet(requests)
    router = RequestRouter.load(spark, model_folder) if model_folder else None
    sales_df = read_table(spark, RETAIL_DATABASE, PROCESSED_TABLE)
    order_lines_df = read_table(spark, ORDERS_DATABASE, ORDERS_TABLE)
    vocabulary_df = spark.read.parquet(vocabulary) if vocabulary else None
    answers_df = free_text.answer_free_text_requests(
        requests_df,
        sales_df,
        order_lines_df,
        output_folder,
        router,
        vocabulary=vocabulary_df,
    )
    return answers_df.select("request_id", "status", "reasons", "subject")


COMMANDS = (
    nightly,
    load,
    incremental,
    merge,
    crawl_raw,
    crawl_processed,
    upsert,
    reload,
    refile,
    standardize,
    deduplicate,
    compact,
    repair_types,
    check_files,
    check_headers,
    check_types,
    check_lines,
    daily_sales,
    alerts,
    sql,
    sql_health,
    report,
    custom_report,
    custom_reports,
    report_pack,
    answer,
    train_router,
    answer_text,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its message or the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    tables = options.pop("table")
    num_rows = options.pop("show")
    repoint = options.pop("repoint")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"tillbook {command.__name__}"
    )
    for name, folder in tables:
        database, _, table = name.rpartition(".")
        catalog_table = CatalogTable(spark, database or RETAIL_DATABASE, table, repoint)
        catalog_table.register_as_found(folder, merge_schemas=True)
    result = command(spark, **options)
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
    else:
        print(result)


def _sync_catalog(
    spark: SparkSession,
    database: str,
    folder: str,
    refresh: Callable = crawl.refresh_processed_table,
) -> None:
    """Refresh the processed table's schema and partitions if its location is the modified ``folder``."""
    if CatalogTable(spark, database, PROCESSED_TABLE).is_stored_in(folder):
        refresh(spark, folder, database)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Load, audit and report on retail transactions."
    )
    parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="publish Parquet data under this name first, for sessions without a lasting catalog",
    )
    parser.add_argument(
        "--repoint",
        action="store_true",
        help="let --table replace a table over another folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_arg_converter(parameter.annotation),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def _get_arg_converter(annotation: type) -> Callable[[str], object]:
    arg_type = next(iter(get_args(annotation)), annotation)
    return dt.date.fromisoformat if arg_type is dt.date else arg_type
