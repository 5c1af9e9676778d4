"""Answer requests that have been manually labelled with a dimension and a period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import STANDARD_PERIODS, month_start, resolve_period
from tillbook.functions.text import is_blank, list_flags
from tillbook.operators.cleaning import require_columns
from tillbook.operators.joins import LookupTable
from tillbook.questions.figures import TOTAL, group_totals, scope_id
from tillbook.reports.findings import key_findings
from tillbook.schema import PROCESSED_TABLE, REQUESTS_SCHEMA
from tillbook.sources.catalog import read_table
from tillbook.workspace import materialize_to_folder

LABEL_DIMENSIONS = ("gender", "product_category", "customer_id", "age_group", "total")
OUTBOX, SET_ASIDE = "outbox", "set_aside"


def missing_field_checks() -> dict[str, Column]:
    """Return checks that flag a blank value in either required request field."""
    return {
        f"missing_{name}": is_blank(F.col(name))
        for name in ("request_text", "stakeholder_email")
    }


def answer_requests(
    requests: DataFrame, database: str, output_folder: str
) -> DataFrame:
    """Compute each request's key metrics, write them out for mailing, and return the stored answers.

    Answers are written to ``output_folder/outbox`` with their recipient and question. Invalid requests are
    written to ``output_folder/set_aside`` with their ``reasons``. No email is sent. Periods are resolved
    relative to each request's submission time.
    """
    checks = missing_field_checks() | {
        "unknown_dimension": _is_null_or_not_in("label_dimension", LABEL_DIMENSIONS),
        "unknown_period": _is_null_or_not_in("label_period", STANDARD_PERIODS),
    }
    checked = require_columns(requests, REQUESTS_SCHEMA.names).withColumn(
        "reasons", list_flags(checks)
    )
    materialize_to_folder(
        checked.filter(F.col("reasons") != ""), f"{output_folder}/{SET_ASIDE}"
    )

    period = resolve_period(F.col("label_period"), F.col("submitted_at"))
    valid_requests = checked.filter(F.col("reasons") == "").withColumns(
        {
            "table": F.lit(PROCESSED_TABLE),
            "dimension": F.col("label_dimension"),
            **dict.fromkeys(("split", "filter_column", "filter_value"), F.lit(TOTAL)),
            "first_day": month_start(period["period_start"]),
            "last_day": month_start(period["period_start"] + period["period_months"])
            - 1,
            "measures": F.lit(["revenue"]),
        }
    )
    totals = group_totals(
        valid_requests,
        {PROCESSED_TABLE: read_table(requests.sparkSession, database, PROCESSED_TABLE)},
    )
    findings = LookupTable(
        key_findings(totals, "group_value", "amount", per=["scope_id"]), ["scope_id"]
    )

    answers = findings.join(
        valid_requests.withColumn("scope_id", scope_id()), "left"
    ).select(
        "request_id",
        F.trim("stakeholder_email").alias("recipient"),
        "request_text",
        "label_dimension",
        "label_period",
        F.coalesce("group_count", F.lit(0)).alias("group_count"),
        "total_sales",
        "top_group",
        "top_sales",
    )
    return materialize_to_folder(answers, f"{output_folder}/{OUTBOX}")


def _is_null_or_not_in(column: str, allowed_values: tuple[str, ...]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)
