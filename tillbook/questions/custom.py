"""Custom reports with a date range, a value filter, multiple measures, two dimensions and top/bottom-N ranking."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.hashing import row_hash
from tillbook.functions.text import list_flags
from tillbook.operators.cleaning import require_columns
from tillbook.operators.joins import LookupTable
from tillbook.questions import figures
from tillbook.questions.figures import (
    DIMENSIONS,
    FILTER_COLUMNS,
    MEASURES,
    REPORT_COLUMNS,
    SOURCES,
    TOTAL,
)
from tillbook.questions.labelled import SET_ASIDE
from tillbook.schema import DETAILED_REQUESTS_SCHEMA, PROCESSED_SCHEMA, PROCESSED_TABLE
from tillbook.sources.catalog import read_table
from tillbook.sources.parquet import empty_table
from tillbook.workspace import checkpoint, materialize_to_folder

RESULTS = "results"
LABELS = tuple(
    name for name in DETAILED_REQUESTS_SCHEMA.names if name.startswith("label_")
)


def run_custom_reports(
    requests: DataFrame, output_folder: str, databases: Mapping[str, str] | None = None
) -> DataFrame:
    """Run the report defined by each request's labels, then write and return the full results.

    The labels specify a table, comma-separated measures, a group-by dimension, a split dimension, a filter (``none`` or
    ``column=value``), the first and last day, and a limit per split (N for the top N groups, -N for the bottom N, 0 for
    all). Labels are only compared with known names and data values, never executed as SQL. ``databases`` overrides the
    default database per table.

    Results are written to ``output_folder/results``, with one ``value`` per ``request_id``, ``split_value``,
    ``group_value`` and ``measure``. Invalid requests are written to ``output_folder/set_aside`` with their ``reasons``.
    """
    spark = requests.sparkSession
    parsed = require_columns(requests, ["request_id", *LABELS]).withColumns(
        _report_columns()
    )
    validated = parsed.withColumn("reasons", list_flags(_validation_checks()))
    materialize_to_folder(
        validated.filter(F.col("reasons") != "").select(*requests.columns, "reasons"),
        f"{output_folder}/{SET_ASIDE}",
    )

    valid_requests = validated.filter(F.col("reasons") == "").withColumn(
        "report_id", row_hash(list(map(F.col, REPORT_COLUMNS)))
    )
    reports = checkpoint(valid_requests.select("report_id", *REPORT_COLUMNS).distinct())
    tables = {PROCESSED_TABLE: empty_table(spark, PROCESSED_SCHEMA)} | {
        name: read_table(
            spark, (databases or {}).get(name, SOURCES[name].database), name
        )
        for (name,) in reports.select("table").distinct().collect()
    }
    results = figures.run_reports(reports, tables, "report_id")
    request_results = LookupTable(
        valid_requests.select("report_id", "request_id"), ["report_id"]
    ).join(results)
    sorted_results = request_results.select(
        "request_id", *results.columns[1:]
    ).sortWithinPartitions("request_id")
    return materialize_to_folder(sorted_results, f"{output_folder}/{RESULTS}")


def _report_columns() -> dict[str, Column]:
    is_unfiltered = F.col("label_filter") == "none"
    filter_parts = F.split("label_filter", "=", 2)
    return {
        **{
            name: F.col(f"label_{name}")
            for name in ("table", "dimension", "split", "first_day", "last_day", "top")
        },
        "measures": F.array_distinct(F.split("label_measures", ",")),
        "filter_column": F.when(is_unfiltered, TOTAL).when(
            F.get(filter_parts, 0).isin(*FILTER_COLUMNS), F.get(filter_parts, 0)
        ),
        "filter_value": F.when(is_unfiltered, TOTAL).otherwise(F.get(filter_parts, 1)),
    }


def _validation_checks() -> dict[str, Column]:
    has_all_labels = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LABELS))
    table = F.col("table")
    has_valid_table = has_all_labels & table.isin(*SOURCES)
    has_valid_filter = (
        figures.is_available_in_table(F.array("filter_column"), DIMENSIONS, table)
        & F.col("filter_value").isNotNull()
    )
    return {
        "not_answerable": ~F.col("label_answerable"),
        "missing_label": ~has_all_labels & ~F.col("label_answerable").eqNullSafe(False),
        "unknown_table": has_all_labels & ~has_valid_table,
        "unknown_measure": has_valid_table
        & ~figures.is_available_in_table(F.col("measures"), MEASURES, table),
        "unknown_breakdown": has_valid_table
        & ~figures.is_available_in_table(
            F.array("dimension", "split"), DIMENSIONS, table
        ),
        "unknown_filter": has_valid_table & ~has_valid_filter,
        "empty_period": F.col("last_day") < F.col("first_day"),
    }
