"""Answer free-text questions with a SQL statement, a stored result and a text summary.

Equivalent questions share one statement. All statements are evaluated in a batch from shared aggregates,
which returns the same rows as running each ``sql_text`` but avoids a table scan per statement.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import month_index_from_date
from tillbook.functions.text import format_template, is_blank
from tillbook.learning.routing import RequestRouter
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.operators.ranking import top_k_per_group
from tillbook.questions import figures
from tillbook.questions.custom import RESULTS
from tillbook.questions.figures import TOTAL, is_whole_months
from tillbook.questions.intents import INTENT_COLUMNS, parse_intents
from tillbook.questions.labelled import OUTBOX
from tillbook.questions.names import build_name_table
from tillbook.questions.narrative import (
    SECTIONS,
    build_narrative,
    format_measure,
    format_group_label,
    render_html_message,
)
from tillbook.schema import ORDERS_TABLE, PROCESSED_TABLE
from tillbook.session import run_jobs_concurrently
from tillbook.workspace import checkpoint, materialize, materialize_to_folder

# Default and maximum number of groups listed in a summary. The stored result always includes all requested groups.
DEFAULT_LEADERS, MAX_LEADERS = 3, 10
# A period is considered complete if its first and last sale span at least this fraction of its days.
MIN_COVERAGE = 0.9
_VALUE_TYPE = "decimal(26,6)"
# Values that differ by more than this tolerance remain distinct when cast to _VALUE_TYPE.
_VALUE_MARGIN = 1e-5


def answer_free_text_requests(
    requests: DataFrame,
    sales: DataFrame,
    order_lines: DataFrame,
    output_folder: str,
    router: RequestRouter | None = None,
    values: Mapping[str, Sequence[str]] | None = None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Answer each request from its text, write one row per request to the outbox, and return those rows.

    ``status`` is ``answered``, ``no_data`` if the period has no data, or ``declined`` with ``reasons``.
    Full results are written to ``output_folder/results``, keyed by ``statement_id``. If no ``router`` is given,
    one is trained on the labelled requests. ``values`` lists the categories and regions that questions may
    reference, and defaults to the :func:`canonical_values` of the tables and the category ``vocabulary``.
    No messages are sent.
    """
    spark = requests.sparkSession
    tables = {PROCESSED_TABLE: sales, ORDERS_TABLE: order_lines}
    setup_jobs = [
        lambda: router or RequestRouter.train(requests),
        lambda: values or canonical_values(sales, order_lines, vocabulary),
    ]
    intents = parse_intents(requests, *run_jobs_concurrently(spark, setup_jobs))
    parsed_requests = materialize(intents.withColumn("statement_id", F.md5("sql_text")))
    statements = (
        parsed_requests.filter(F.col("reasons") == "")
        .select("statement_id", *INTENT_COLUMNS)
        .distinct()
    )

    reports = checkpoint(_with_comparison_statements(statements))
    totals = materialize(figures.group_totals(reports, tables))
    results = figures.report_results(
        reports.filter(F.col("role") == "asked"), totals, "statement_id"
    )

    def write_outbox() -> DataFrame:
        narratives = build_narrative(
            checkpoint(_compute_summary_metrics(reports, totals))
        )
        metric_columns = ("group_count", "overall", "top_group", "top_value")
        summaries = narratives.select(
            "statement_id", *metric_columns, "subject", *SECTIONS
        )
        return materialize_to_folder(
            _build_messages(
                LookupTable(summaries, ["statement_id"]).join(parsed_requests, "left")
            ),
            f"{output_folder}/{OUTBOX}",
        )

    return run_jobs_concurrently(
        spark,
        [
            write_outbox,
            lambda: materialize_to_folder(results, f"{output_folder}/{RESULTS}"),
        ],
    )[0]


def canonical_values(
    sales: DataFrame, order_lines: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return the canonical spelling of every category and region, however rare, using :func:`build_name_table`."""

    def select_values(
        df: DataFrame, table: str | None, column: str = "product_category"
    ) -> DataFrame:
        return df.select(F.lit(table).cast("string"), F.lit(column), column).toDF(
            "table", "column", "value"
        )

    values = select_values(sales, PROCESSED_TABLE).union(
        select_values(order_lines, ORDERS_TABLE)
    )
    if vocabulary is not None:
        values = values.union(select_values(vocabulary, None))
    return checkpoint(
        build_name_table(
            values.union(select_values(order_lines, ORDERS_TABLE, "region"))
        )
    )


def _with_comparison_statements(statements: DataFrame) -> DataFrame:
    """Expand each statement into roles: ``asked``, ``overall`` (grand total) and ``previous`` (prior-period total)."""
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    role = F.col("role")
    month_aligned_start = F.add_months(
        first_day,
        month_index_from_date(first_day) - month_index_from_date(last_day) - 1,
    )
    previous_start = F.when(is_whole_months(), month_aligned_start).otherwise(
        first_day - (F.datediff(last_day, first_day) + 1)
    )
    return statements.withColumn(
        "role", F.explode(F.lit(["asked", "overall", "previous"]))
    ).withColumns(
        {
            **{
                name: F.when(role == "asked", F.col(name)).otherwise(TOTAL)
                for name in ("dimension", "split")
            },
            "first_day": F.when(role == "previous", previous_start).otherwise(
                first_day
            ),
            "last_day": F.when(role == "previous", first_day - 1).otherwise(last_day),
        }
    )


def _compute_summary_metrics(reports: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row of summary metrics per statement. ``measure`` is the first requested measure.

    Statements with the same ranking share a single pass over its groups.
    """
    statements = figures.with_ranking(reports.filter(F.col("role") == "asked"))
    comparison_values = figures.group_values(
        reports.filter(F.col("role") != "asked").drop("sql_text"), totals
    )
    comparisons = materialize(
        comparison_values.withColumn("value", F.col("values")[0].cast(_VALUE_TYPE))
    )
    is_complete = (
        F.datediff("last_date", "first_date") + 1
        >= (F.datediff("last_day", "first_day") + 1) * MIN_COVERAGE
    )
    stats_columns = (
        "row_count",
        "amount_rows",
        "age_rows",
        "first_date",
        "last_date",
        "values",
    )
    overall = comparisons.filter(F.col("role") == "overall").select(
        "statement_id",
        *stats_columns,
        F.col("value").alias("overall"),
        is_complete.alias("is_complete"),
    )
    previous = comparisons.filter((F.col("role") == "previous") & is_complete).select(
        "statement_id",
        F.col("value").alias("previous"),
        F.col("first_day").alias("previous_first_day"),
    )

    group_name = F.concat_ws(
        " / ", "group_value", F.when(F.col("split") != TOTAL, F.col("split_value"))
    )
    unrounded_value = figures.measure_value(F.col("measure"))
    scored_groups = figures.group_scores(statements, totals).withColumns(
        {"name": group_name, "exact": unrounded_value}
    )
    ranked = top_k_per_group(
        scored_groups, ["ranking_id"], "merit", ["name"], MAX_LEADERS
    )
    ranked = LookupTable(
        statements.select("ranking_id", "statement_id", "top"), ["ranking_id"]
    ).join(ranked)
    top_groups = ranked.filter(
        F.col("position")
        <= F.nvl(F.abs(F.nullif("top", F.lit(0))), F.lit(DEFAULT_LEADERS))
    )
    entry = format_template(
        "{} ({})",
        format_group_label(F.col("name")),
        format_measure(F.col("exact").cast(_VALUE_TYPE)),
    )
    sorted_entries = F.array_sort(
        F.collect_list(F.struct("position", entry.alias("entry")))
    )
    top_group_lists = aggregate(
        top_groups,
        ["statement_id"],
        leaders=F.array_join(sorted_entries["entry"], "; "),
    )

    summary = statements.join(
        _top_and_bottom_groups(scored_groups), "ranking_id", "left"
    )
    for metrics in (overall, previous, top_group_lists):
        summary = summary.join(metrics, "statement_id", "left")
    return summary


def _top_and_bottom_groups(groups: DataFrame) -> DataFrame:
    """Return each ranking's counts and top and bottom group. Only groups near the min or max are compared by name."""
    unrounded_value = F.col("exact")
    ranking_stats = aggregate(
        groups,
        ["ranking_id"],
        group_count=F.count(unrounded_value),
        unnamed_rows=F.sum(F.when(is_blank(F.col("group_value")), F.col("row_count"))),
        highest=F.max(unrounded_value),
        lowest=F.min(unrounded_value),
    )
    stats_lookup = LookupTable(ranking_stats, ["ranking_id"])
    is_extreme = (unrounded_value >= F.col("highest") - _VALUE_MARGIN) | (
        unrounded_value <= F.col("lowest") + _VALUE_MARGIN
    )

    def first_by(sort_key: Column) -> Column:
        return F.min(F.struct(sort_key.alias("rank"), "name", "value"))

    top = first_by(-F.col("value"))
    bottom = first_by(F.col("value"))
    extremes = aggregate(
        stats_lookup.join(groups)
        .filter(is_extreme)
        .withColumn("value", unrounded_value.cast(_VALUE_TYPE)),
        ["ranking_id"],
        top_group=top["name"],
        top_value=top["value"],
        bottom_group=bottom["name"],
        bottom_value=bottom["value"],
    )
    return stats_lookup.rows.drop("highest", "lowest").join(
        extremes, "ranking_id", "left"
    )


def _build_messages(answers: DataFrame) -> DataFrame:
    is_declined = F.col("reasons") != ""
    status = (
        F.when(is_declined, "declined")
        .when(F.col("overall").isNull(), "no_data")
        .otherwise("answered")
    )
    default_period_note = F.when(
        F.col("period_assumed"), " No period was named, so the current year is shown."
    ).otherwise("")
    return answers.withColumn(
        "executive_summary", F.concat("executive_summary", default_period_note)
    ).select(
        "request_id",
        F.trim("stakeholder_email").alias("recipient"),
        status.alias("status"),
        F.when(is_declined, F.col("reasons")).alias("reasons"),
        "database",
        "sql_text",
        "statement_id",
        F.when(~is_declined, F.coalesce("group_count", F.lit(0))).alias("group_count"),
        F.col("overall").alias("overall_value"),
        "top_group",
        "top_value",
        "subject",
        *SECTIONS,
        render_html_message().alias("html_body"),
    )
