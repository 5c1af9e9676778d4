"""Parse free-text questions into report intents and generate the corresponding SQL.

Typos are corrected first. Standard phrasing is then matched by :mod:`tillbook.questions.wording`, and a model trained
on labelled requests handles team-specific phrasing. Every word must be recognised by one of the two: a question with
unrecognised words is rejected with a reason rather than partially answered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import month_start, resolve_period
from tillbook.functions.text import format_template, list_flags, map_lookup
from tillbook.learning.routing import RequestRouter
from tillbook.operators.joins import LookupTable
from tillbook.operators.spelling import correct_spelling
from tillbook.questions import wording
from tillbook.questions.figures import (
    DIMENSIONS,
    MEASURES,
    REPORT_COLUMNS,
    SOURCES,
    TOTAL,
    is_available_in_table,
    is_whole_months,
)
from tillbook.questions.labelled import missing_field_checks
from tillbook.questions.names import (
    name_table_from_values,
    name_vocabulary,
    tag_names,
    typed_words,
)
from tillbook.schema import ORDERS_TABLE, PROCESSED_TABLE
from tillbook.workspace import checkpoint

MIN_CONFIDENCE = 0.99
# Minimum number of labelled requests containing a word for it to enter the team vocabulary, regardless of corpus size.
MIN_WORD_EXAMPLES = 3
# Words in at least this share of labelled requests are common, and are accepted even if the model predicts nothing.
COMMON_WORD_MIN_SHARE = 0.005

# The parameters that define a query, plus the generated SQL.
INTENT_COLUMNS = (*REPORT_COLUMNS, "database", "sql_text")

_EMAIL_PATTERN = r"^[^@\s]++@[^@\s.]++(\.[^@\s.]++)++\z"
_QUOTES_AND_MARKUP = r"(?m)^>.*$|</?\w+>"
_MAX_LIMIT = 2**31 - 1


def parse_intents(
    requests: DataFrame,
    router: RequestRouter,
    values: DataFrame | Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add the :data:`INTENT_COLUMNS`. For rejected requests they are null, and ``reasons`` lists the failed checks.

    ``values`` holds the queryable values of ``product_category`` and ``region``, as lists or as the output of
    :func:`tillbook.questions.names.build_name_table`. A month or quarter without a year defaults to the submission
    year. ``period_assumed`` flags questions that specify no period and default to that whole year. Each distinct
    question text is parsed once per submission date.
    """
    stripped_text = F.regexp_replace("request_text", _QUOTES_AND_MARKUP, " ")
    normalized = requests.withColumns(
        {"typed": typed_words(stripped_text), "asked_on": F.to_date("submitted_at")}
    )
    names = (
        values
        if isinstance(values, DataFrame)
        else checkpoint(name_table_from_values(requests.sparkSession, values))
    )
    tagged = _tag_questions(
        normalized.select("typed", "asked_on").distinct(), names, router
    )
    mentions = checkpoint(
        router.predict(tagged, MIN_CONFIDENCE).withColumns(_extract_mentions())
    )
    report_specs = checkpoint(
        _with_period(mentions)
        .withColumns(_report_columns())
        .withColumn("table", _table())
    )
    databases = {name: source.database for name, source in SOURCES.items()}
    intents = report_specs.select(
        "typed",
        "asked_on",
        list_flags(_rejection_checks()).alias("doubts"),
        "period_assumed",
        *REPORT_COLUMNS,
        map_lookup(F.col("table"), databases).alias("database"),
        _build_sql_text().alias("sql_text"),
    )

    email = F.trim("stakeholder_email")
    field_errors = list_flags(
        missing_field_checks()
        | {"invalid_stakeholder_email": (email != "") & ~email.rlike(_EMAIL_PATTERN)}
    )
    parse_errors = F.when(F.trim("request_text") != "", F.col("doubts"))
    reasons = F.concat_ws(
        ",", F.nullif(field_errors, F.lit("")), F.nullif(parse_errors, F.lit(""))
    )
    checked = (
        LookupTable(intents, ["typed", "asked_on"])
        .join(normalized)
        .withColumn("reasons", reasons)
    )
    intent_columns = [
        F.when(F.col("reasons") == "", F.col(name)).alias(name)
        for name in ("period_assumed", *INTENT_COLUMNS)
    ]
    return checked.select(*requests.columns, "reasons", *intent_columns)


def _tag_questions(
    questions: DataFrame, names: DataFrame, router: RequestRouter
) -> DataFrame:
    """Add ``tagged``, the untagged words as ``request_text``, and the ``telling``, ``rare`` and ``unknown`` word arrays."""
    spark = questions.sparkSession
    rules = wording.RewriteRules()
    rule_words = _array_literal(rules.known_words())
    rule_vocabulary = spark.range(1).select(
        F.explode(rule_words).alias("word"), F.lit(0).alias("weight")
    )
    repartitioned = checkpoint(
        questions.repartition(spark.sparkContext.defaultParallelism, "typed")
    )
    vocabulary = _with_learned_words(
        rule_vocabulary.unionByName(name_vocabulary(names)), router
    )
    corrected = correct_spelling(repartitioned, "typed", vocabulary, "words")
    name_tagged = tag_names(
        corrected.withColumn("tagged", F.array_join("words.word", " ")),
        "tagged",
        names,
        rule_words,
    )
    tagged = checkpoint(name_tagged.withColumn("tagged", rules.tagged(F.col("tagged"))))

    untagged_words = F.regexp_extract_all("tagged", F.lit(r"(?<= )[^A-Z ]\S*"), 0)
    team_words = F.filter("words", lambda word: word.weight > 0)["word"]
    min_common_weight = (
        vocabulary.filter(F.col("share") >= COMMON_WORD_MIN_SHARE)
        .agg(F.min("weight"))
        .scalar()
    )
    common_words = F.filter("words", lambda word: word.weight >= F.col("habit_weight"))[
        "word"
    ]
    return (
        tagged.withColumn("habit_weight", min_common_weight)
        .withColumn("request_text", F.array_join(untagged_words, " "))
        .withColumn(
            "telling",
            F.array_except(untagged_words, _array_literal(wording.STOP_WORDS)),
        )
        .withColumn(
            "unknown",
            F.array_except(
                "telling",
                F.array_except(team_words, _array_literal(wording.CONDITION_WORDS)),
            ),
        )
        .withColumn("rare", F.array_except("telling", common_words))
        .drop("words", "habit_weight")
    )


def _with_learned_words(vocabulary: DataFrame, router: RequestRouter) -> DataFrame:
    """Add learned words to ``vocabulary``, excluding recurring typos of known or common words so they get corrected."""
    learned = checkpoint(router.word_counts())
    is_common = F.col("share") >= COMMON_WORD_MIN_SHARE
    trusted = vocabulary.unionByName(
        learned.filter(is_common), allowMissingColumns=True
    )
    candidates = learned.filter(
        ~is_common
        & (F.col("weight") >= MIN_WORD_EXAMPLES)
        & ~F.col("word").rlike(r"\d")
    )
    corrected = correct_spelling(
        candidates.withColumn("typed", F.col("word")), "typed", trusted, "read"
    )
    return checkpoint(
        trusted.unionByName(
            corrected.filter(F.col("read")[0].weight.isNull()).drop("typed", "read")
        )
    )


def _extract_mentions() -> dict[str, Column]:
    """Return the tag values and model predictions as columns, so that each is extracted only once."""

    def extract_tags(prefix: str) -> Column:
        return F.array_distinct(
            F.regexp_extract_all("tagged", F.lit(rf" {prefix}:(\S+)"), 1)
        )

    # The model sees only untagged words, so its prediction is used only if they include more than stop words.
    has_team_phrasing = (F.size("telling") > 0) & (F.size("unknown") == 0)
    predicted_dimension = F.col("predicted_dimension")
    return {
        "named_measures": extract_tags("M"),
        "named_dimensions": extract_tags("D"),
        "filters": extract_tags("F"),
        "tops": extract_tags("T"),
        "points": extract_tags("P"),
        "ranked": F.nullif(F.regexp_extract("tagged", r" T:\S+ D:(\S+)", 1), F.lit("")),
        "is_range": F.col("tagged").rlike(wording.RANGE_PATTERN),
        "is_comparison": F.col("tagged").rlike(wording.COMPARISON_PATTERN),
        "learned_dimension": F.when(
            has_team_phrasing & predicted_dimension.isin(*DIMENSIONS),
            predicted_dimension,
        ),
        "learned_period": F.when(
            has_team_phrasing & (F.size(extract_tags("P")) == 0),
            F.col("predicted_period"),
        ),
    }


def _with_period(questions: DataFrame) -> DataFrame:
    """Add ``first_day`` from the first period mentioned and ``last_day`` from the last. Invalid dates become null."""
    default_points = F.array(F.nvl("learned_period", F.lit("this_year")))
    explicit_points = F.when(F.col("is_comparison"), F.sort_array("points")).otherwise(
        F.col("points")
    )
    parsed = F.transform(
        F.when(F.size("points") > 0, explicit_points).otherwise(default_points),
        _parse_period_tag,
    )
    start = F.element_at("parsed", 1)
    end = F.element_at("parsed", -1)

    # An endpoint without a year inherits the other endpoint's, offset by one if the range crosses a year boundary.
    year_offset = (start.month > end.month).cast("int")
    end_year = F.coalesce(end.year, start.year + year_offset, F.year("asked_on"))

    def to_start_date(point: Column, year: Column) -> Column:
        return format_template(
            "{}-{}-{}", year, point.month, F.nvl(point.day, F.lit(1))
        ).try_cast("date")

    last_period_start = to_start_date(end, end_year)
    return questions.withColumn("parsed", parsed).withColumns(
        {
            "first_day": to_start_date(
                start, F.nvl(start.year, end_year - year_offset)
            ),
            "last_day": F.nvl2(
                end.day,
                last_period_start,
                F.add_months(last_period_start, end.months) - 1,
            ),
            "period_assumed": (F.size("points") == 0)
            & F.col("learned_period").isNull(),
        }
    )


def _parse_period_tag(point: Column) -> Column:
    """Parse a period tag into its optional ``day`` and ``year``, its first ``month`` and its length in ``months``."""

    def parse_field(index: int, names: Sequence[str] = ()) -> Column:
        text = F.split_part(point, F.lit(":"), F.lit(index))
        candidates = [_try_cast_number(text, "int")]
        if names:
            candidates.append(
                F.nullif(F.array_position(_array_literal(names), text), F.lit(0)).cast(
                    "int"
                )
            )
        return F.coalesce(*candidates)

    month = parse_field(2, [name[:3] for name in wording.MONTH_NAMES])
    quarter = parse_field(3, wording.ORDINALS)
    relative_period = resolve_period(point, F.col("asked_on"))
    relative_start = month_start(relative_period["period_start"])
    return F.struct(
        parse_field(1).alias("day"),
        F.coalesce(month, quarter * 3 - 2, F.month(relative_start), F.lit(1)).alias(
            "month"
        ),
        F.coalesce(parse_field(4), F.year(relative_start)).alias("year"),
        F.coalesce(
            F.when(month >= 0, 1).when(quarter > 0, 3),
            relative_period["period_months"],
            F.lit(12),
        ).alias("months"),
    )


def _report_columns() -> dict[str, Column]:
    learned_dimension = F.when(
        F.size("named_dimensions") == 0, F.nullif("learned_dimension", F.lit(TOTAL))
    )
    dimensions = F.concat(
        "named_dimensions",
        F.array(learned_dimension, F.when(F.col("is_comparison"), "year")),
    )
    breakdowns = F.array_distinct(
        F.array_compact(F.array_prepend(dimensions, F.col("ranked")))
    )

    filter_parts = F.split(F.get("filters", 0), ":")
    top = F.get("tops", 0)
    limit_text = F.ltrim(top, F.lit("-"))
    limit = F.least(
        F.coalesce(
            _try_cast_number(limit_text, "double"),
            map_lookup(limit_text, wording.NUMBER_WORDS),
        ),
        F.lit(_MAX_LIMIT),
    )
    return {
        "breakdowns": breakdowns,
        "dimension": F.nvl(F.get(breakdowns, 0), F.lit(TOTAL)),
        "split": F.nvl(F.get(breakdowns, 1), F.lit(TOTAL)),
        "filter_column": F.nvl(F.get(filter_parts, 0), F.lit(TOTAL)),
        "filter_value": F.nvl(
            F.unhex(F.get(filter_parts, 1)).cast("string"), F.lit(TOTAL)
        ),
        "filter_table": F.get(filter_parts, 2),
        "measures": F.when(
            F.size("named_measures") > 0, F.col("named_measures")
        ).otherwise(F.lit(["revenue"])),
        "top": F.when(top.isNull(), 0)
        .when(top.startswith("-"), -limit)
        .otherwise(limit)
        .cast("int"),
    }


def _table() -> Column:
    """Select the first table with all requested fields, or null. Prefer a table that alone contains the filter value."""
    columns = F.array_append("breakdowns", F.col("filter_column"))

    def supports_report(table: str) -> Column:
        return is_available_in_table(
            F.col("measures"), MEASURES, F.lit(table)
        ) & is_available_in_table(columns, DIMENSIONS, F.lit(table))

    preferred = F.when(
        (F.col("filter_table") == ORDERS_TABLE) & supports_report(ORDERS_TABLE),
        ORDERS_TABLE,
    )
    return preferred.when(supports_report(PROCESSED_TABLE), PROCESSED_TABLE).when(
        supports_report(ORDERS_TABLE), ORDERS_TABLE
    )


def _rejection_checks() -> dict[str, Column]:
    point_count = F.size("points")
    learned_dimension = F.col("learned_dimension")
    tagged = F.col("tagged")
    is_sales_question = (F.size("named_measures") > 0) | (
        (F.size("breakdowns") > 0) & ((point_count > 0) | (F.col("top") != 0))
    )
    is_sales_question |= learned_dimension.isNotNull() & ~F.col("period_assumed")

    # Phrasing that implies a breakdown beyond the named dimensions must not be silently ignored.
    has_named_dimension = F.size("named_dimensions") > 0
    has_unresolved_breakdown = tagged.contains(" BY ") & (
        has_named_dimension | learned_dimension.isNull() | (learned_dimension == TOTAL)
    )
    has_dimension_conflict = (
        has_named_dimension
        & (learned_dimension != TOTAL)
        & ~F.array_contains("named_dimensions", learned_dimension)
    )

    compares_years = F.col("is_comparison") & F.forall(
        "points", lambda point: point.startswith(":::")
    )
    is_single_period = F.when(
        point_count == 2, F.col("is_range") | compares_years
    ).otherwise((point_count < 2) & ~tagged.rlike(wording.OPEN_PERIOD_PATTERN))
    has_unresolved_period = (
        F.arrays_overlap("telling", _array_literal(wording.PERIOD_WORDS))
        & F.col("learned_period").isNull()
    )
    is_valid_range = (F.col("first_day") <= F.col("last_day")).eqNullSafe(True)
    checks = {
        "unknown_breakdown": (
            has_unresolved_breakdown | has_dimension_conflict
        ).eqNullSafe(True),
        "too_many_breakdowns": F.size("breakdowns") > 2,
        "unknown_period": ~is_single_period | has_unresolved_period | ~is_valid_range,
        "unknown_ranking": (F.size("tops") > 1)
        | ((F.size("tops") == 1) & F.col("ranked").isNull()),
        "several_filters": F.size("filters") > 1,
        "measure_not_recorded": F.col("table").isNull(),
    }
    has_unknown_words = (F.size("unknown") > 0) | F.col("request_text").rlike(r"\d")
    has_unknown_words |= (
        (F.size("rare") > 0)
        & learned_dimension.isNull()
        & F.col("learned_period").isNull()
    )
    checks["unknown_words"] = (
        has_unknown_words & ~checks["unknown_breakdown"] & ~checks["unknown_period"]
    )
    return {"not_a_sales_question": ~is_sales_question} | {
        name: is_sales_question & check for name, check in checks.items()
    }


def _build_sql_text() -> Column:
    """Build a report's SQL from fixed fragments, dates, numbers and names. The question text is never interpolated."""
    labels = {name: dimension.label for name, dimension in DIMENSIONS.items()}
    measure_exprs = {
        name: f"{measure.over_rows} AS {name}" for name, measure in MEASURES.items()
    }
    amount = map_lookup(
        F.col("table"), {name: source.amount for name, source in SOURCES.items()}
    )
    select_list = F.array_join(
        F.transform("measures", lambda name: map_lookup(name, measure_exprs)), ", "
    )

    start, end = F.col("first_day"), F.col("last_day")
    single_year_filter = format_template(
        "year = {} AND month BETWEEN {} AND {}",
        F.year(start),
        F.month(start),
        F.month(end),
    )
    multi_year_filter = format_template(
        "year * 100 + month BETWEEN {} AND {}",
        *(F.date_format(day, "yyyyMM") for day in (start, end)),
    )
    date_filter = format_template("date BETWEEN DATE '{}' AND DATE '{}'", start, end)
    period_filter = (
        F.when(~is_whole_months(), date_filter)
        .when(F.year(start) == F.year(end), single_year_filter)
        .otherwise(multi_year_filter)
    )
    escaped_value = F.regexp_replace("filter_value", r"[\\']", r"\\$0")
    value_filter = format_template(
        " AND {} = '{}'", map_lookup(F.col("filter_column"), labels), escaped_value
    )
    base_query = format_template(
        "SELECT {} AS split_value, {} AS group_value, {} FROM {} WHERE {}{} GROUP BY 1, 2",
        map_lookup(F.col("split"), labels),
        map_lookup(F.col("dimension"), labels),
        F.replace(select_list, F.lit("{amount}"), amount),
        F.col("table"),
        period_filter,
        F.when(F.col("filter_column") != TOTAL, value_filter).otherwise(""),
    )

    top = F.col("top")
    direction = F.when(top < 0, "ASC").otherwise("DESC")
    order_by = format_template(
        "ORDER BY {} {} NULLS LAST, group_value", F.get("measures", 0), direction
    )
    top_per_split_template = (
        "SELECT * EXCEPT (place) FROM (SELECT *, row_number() OVER (PARTITION BY split_value {}) AS place FROM ({}))"
        " WHERE place <= {} {}"
    )
    return (
        F.when(top == 0, format_template("{} {}", base_query, order_by))
        .when(
            F.col("split") == TOTAL,
            format_template("{} {} LIMIT {}", base_query, order_by, F.abs(top)),
        )
        .otherwise(
            format_template(
                top_per_split_template, order_by, base_query, F.abs(top), order_by
            )
        )
    )


def _try_cast_number(text: Column, data_type: str) -> Column:
    """Cast ``text`` to a number, or null. Skip text without digits, since each failed cast costs an exception."""
    return F.when(text.rlike(r"\d"), text.try_cast(data_type))


def _array_literal(words: Sequence[str]) -> Column:
    """Build an array literal. Constant-folding one split string is far faster than passing Spark a literal per word."""
    return F.split(F.lit(" ".join(words)), " ")
