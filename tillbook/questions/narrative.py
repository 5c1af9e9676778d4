"""Generate narrative text from a query's metrics. Sentences with null inputs are omitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.demographics import OLDEST_BAND
from tillbook.functions.measures import safe_divide
from tillbook.functions.text import escape_html, format_template, map_lookup
from tillbook.questions.figures import DIMENSIONS, MEASURES, TOTAL, is_whole_months
from tillbook.schema import WALK_IN_CUSTOMER

# Maps each answer section's column name to its heading.
SECTIONS = {
    "executive_summary": "Executive Summary",
    "key_findings": "Key Findings",
    "actionable_insights": "Actionable Insights",
    "data_quality_notes": "Data Quality Notes",
}
NOTABLE_CHANGE_THRESHOLD = 0.1
DOMINANT_SHARE_THRESHOLD = 0.3


def build_narrative(metrics: DataFrame) -> DataFrame:
    """Add ``subject`` and the :data:`SECTIONS` text columns to ``metrics``, which has one row per query."""
    filter_value = F.when(F.col("filter_column") != TOTAL, F.col("filter_value"))
    is_additive = F.col("measure").isin(
        [name for name, measure in MEASURES.items() if measure.is_additive]
    )
    context = metrics.withColumns(
        {
            "what": F.concat_ws(" for ", _measure_attribute("wording"), filter_value),
            "period": _format_period(F.col("first_day"), F.col("last_day")),
            "previous_period": _format_period(
                F.col("previous_first_day"), F.col("first_day") - 1
            ),
            "change": F.when(
                F.col("is_complete"),
                safe_divide(F.col("overall") - F.col("previous"), F.abs("previous")),
            ),
            "top_share": F.when(
                is_additive, safe_divide(F.col("top_value"), F.col("overall"))
            ),
        }
    )
    display_names = {
        name: dimension.wording
        for name, dimension in DIMENSIONS.items()
        if name != TOTAL
    }
    dimension_text = F.concat_ws(
        " and ",
        map_lookup(F.col("dimension"), display_names),
        map_lookup(F.col("split"), display_names),
    )
    breakdown = F.when(dimension_text == "", DIMENSIONS[TOTAL].wording).otherwise(
        format_template("by {}", dimension_text)
    )
    sections = dict(
        zip(
            SECTIONS,
            (
                _summary_section(),
                _findings_section(),
                _insights_section(),
                _quality_notes_section(),
            ),
        )
    )
    subject = format_template("{} {}, {}", F.col("what"), breakdown, F.col("period"))
    return context.withColumns({"subject": subject, **sections}).select(
        *metrics.columns, "subject", *SECTIONS
    )


def format_measure(value: Column, measure: Column | None = None) -> Column:
    """Format ``value`` for a measure, e.g. ``$1,234.50``. Defaults to the row's ``measure`` column."""
    digits = F.call_function(
        "format_number", F.abs(value), _measure_attribute("decimals", measure)
    )
    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        _measure_attribute("unit", measure),
        digits,
    )


def format_group_label(group: Column) -> Column:
    """Return the group label, or a placeholder if it is blank."""
    return F.when(F.trim(group) == "", "(not given)").otherwise(group)


def render_html_message() -> Column:
    """Render the question and its answer as an HTML fragment, with all text escaped."""
    sections_template = "".join(
        f"<h3>{heading}</h3><p>{{}}</p>" for heading in SECTIONS.values()
    )
    escaped_fields = [
        escape_html(F.col(name))
        for name in ("subject", "request_text", *SECTIONS, "sql_text")
    ]
    return format_template(
        "<h2>{}</h2><blockquote>{}</blockquote>" + sections_template + "<pre>{}</pre>",
        *escaped_fields,
    )


def _summary_section() -> Column:
    def format_secondary_measure(measure: Column, value: Column) -> Column:
        sentence = format_template(
            "{}: {}.",
            _measure_attribute("wording", measure),
            format_measure(value, measure),
        )
        return F.when(measure != F.col("measure"), sentence)

    change = F.col("change")
    return _join_sentences(
        format_template(
            "{} in {}: {}, from {} transactions.",
            F.col("what"),
            F.col("period"),
            format_measure(F.col("overall")),
            _format_count(F.col("row_count")),
        ),
        format_template(
            "That is {} {} than in {}.",
            _format_percent(F.abs(change)),
            F.when(change < 0, "less").otherwise("more"),
            F.col("previous_period"),
        ),
        F.zip_with("measures", "values", format_secondary_measure),
        otherwise=format_template("No figures are stored for {}.", F.col("period")),
    )


def _findings_section() -> Column:
    has_multiple_groups = F.col("group_count") > 1
    is_ascending = F.col("top") < 0
    rank_label = F.when(is_ascending, "Lowest").otherwise("Highest")
    lowest = format_template(
        "Lowest: {} ({}).",
        format_group_label(F.col("bottom_group")),
        format_measure(F.col("bottom_value")),
    )
    return _join_sentences(
        F.when(
            has_multiple_groups,
            format_template(
                "{} of {} groups: {}.",
                rank_label,
                _format_count(F.col("group_count")),
                F.col("leaders"),
            ),
        ),
        F.when(
            has_multiple_groups,
            format_template(
                "{} accounts for {}.",
                format_group_label(F.col("top_group")),
                _format_percent(F.col("top_share")),
            ),
        ),
        F.when(has_multiple_groups & ~is_ascending, lowest),
        format_template(
            "The figure for {} was {}.",
            F.col("previous_period"),
            format_measure(F.col("previous")),
        ),
        otherwise=F.lit("There is nothing to compare."),
    )


def _insights_section() -> Column:
    top_group = F.col("top_group")
    change = F.col("change")
    is_walk_in_top = (F.col("dimension") == "customer_id") & (
        top_group == WALK_IN_CUSTOMER
    )
    is_actionable = (
        ~F.col("dimension").isin(TOTAL, "gender", "year", "month") & ~is_walk_in_top
    )
    is_dominant = (F.col("top_share") >= DOMINANT_SHARE_THRESHOLD) & is_actionable
    return _join_sentences(
        F.when(
            F.col("overall").isNull(),
            "Ask again once this period has been loaded, or name an earlier one.",
        ),
        F.when(
            ~F.col("is_complete"),
            "Only part of the period is stored; don't judge it against whole ones.",
        ),
        F.when(
            change <= -NOTABLE_CHANGE_THRESHOLD,
            "Check whether the drop is seasonal before changing plans.",
        ),
        F.when(
            change >= NOTABLE_CHANGE_THRESHOLD,
            "Find out what drove the rise and whether it can be repeated.",
        ),
        F.when(
            is_dominant,
            format_template(
                "Results depend heavily on {}; give it priority in planning.",
                format_group_label(top_group),
            ),
        ),
        F.when(
            is_walk_in_top,
            "The top account is the shared walk-in account; aim offers at the customers after it.",
        ),
        otherwise=F.lit("Nothing stands out that calls for action."),
    )


def _quality_notes_section() -> Column:
    row_count = F.col("row_count")
    missing_amounts = row_count - F.col("amount_rows")
    missing_ages = row_count - F.col("age_rows")
    missing_groups = F.col("unnamed_rows")
    age_rule = F.when(
        F.col("dimension") == "age_group", f"count as {OLDEST_BAND}"
    ).when(F.col("measure") == "avg_age", "are left out of the average")
    return _join_sentences(
        format_template(
            "The stored sales run from {} to {}.",
            F.col("first_date"),
            F.col("last_date"),
        ),
        F.when(
            missing_amounts > 0,
            format_template(
                "Rows without an amount: {} ({}).",
                _format_count(missing_amounts),
                _format_percent(missing_amounts / row_count),
            ),
        ),
        F.when(
            missing_ages > 0,
            format_template(
                "Rows that have no age and {}: {}.",
                age_rule,
                _format_count(missing_ages),
            ),
        ),
        F.when(
            missing_groups > 0,
            format_template(
                "Rows that name no group and are shown as (not given): {}.",
                _format_count(missing_groups),
            ),
        ),
        otherwise=F.lit("The table has no rows for this period."),
    )


def _join_sentences(*sentences: Column, otherwise: Column) -> Column:
    text = F.concat_ws(" ", *sentences)
    return F.when(text != "", text).otherwise(otherwise)


def _measure_attribute(attribute: str, measure: Column | None = None) -> Column:
    values_by_measure = {
        name: getattr(definition, attribute) for name, definition in MEASURES.items()
    }
    return map_lookup(
        F.col("measure") if measure is None else measure, values_by_measure
    )


def _format_period(start: Column, end: Column) -> Column:
    """Format a calendar month, quarter or year by name, and any other period as a range."""
    units = {
        "month": (1, "MMMM yyyy"),
        "quarter": (3, "QQQ yyyy"),
        "year": (12, "yyyy"),
    }
    calendar_labels = [
        F.when(
            (F.trunc(start, unit) == start) & (F.add_months(start, months) == end + 1),
            F.date_format(start, pattern),
        )
        for unit, (months, pattern) in units.items()
    ]
    month_range = F.when(
        is_whole_months(),
        format_template(
            "{} to {}", *(F.date_format(day, "MMMM yyyy") for day in (start, end))
        ),
    )
    return F.coalesce(
        *calendar_labels,
        month_range,
        F.when(start == end, start.cast("string")),
        format_template("{} to {}", start, end),
    )


def _format_count(number: Column) -> Column:
    return F.format_number(number, 0)


def _format_percent(share: Column) -> Column:
    return format_template("{}%", F.format_number(share * 100, 1))
