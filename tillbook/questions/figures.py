"""Dimension and measure definitions, and the shared aggregates used to compute reports in a batch.

A *scope* is a table, a period, at most one value filter and up to two dimensions. A *report* adds the requested
``measures`` and a ``top`` limit. Running one query per report would scan the tables once per report. Instead, rows are
pre-aggregated by month or day and by dimension values, then rolled up to each scope. Scopes that differ only in period
and filter value have the same query *shape* and share their partial aggregates.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.demographics import AGE_GROUP_EXPRESSION
from tillbook.functions.hashing import row_hash
from tillbook.functions.measures import row_count
from tillbook.functions.periods import month_index, month_index_from_date
from tillbook.functions.text import map_lookup
from tillbook.operators.cleaning import add_absent_columns
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import HOT_KEY_MIN_SHARE, LookupTable
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.sketches import frequent_items
from tillbook.questions import tallies
from tillbook.schema import (
    MONEY_TOTAL,
    ORDER_LINES_SCHEMA,
    ORDERS_DATABASE,
    ORDERS_TABLE,
    PROCESSED_SCHEMA,
    PROCESSED_TABLE,
    RETAIL_DATABASE,
)
from tillbook.workspace import checkpoint, materialize, estimate_task_count

# Sentinel meaning "grand total" as a dimension, and "no filter" as a filter column and value.
TOTAL = "total"


@dataclass(frozen=True)
class Source:
    """The database and amount column of a sales table."""

    database: str
    amount: str


@dataclass(frozen=True)
class Dimension:
    """A group-by dimension. ``label`` is the SQL expression for its value; ``only_in`` restricts it to one table."""

    label: str
    wording: str
    only_in: str | None = None


@dataclass(frozen=True)
class Measure:
    """A metric, defined both as a SQL aggregate over source rows and in terms of :func:`group_totals` columns.

    ``total`` names the aggregate column. Means divide it by ``known``, the column holding the non-null row count.
    """

    wording: str
    over_rows: str
    total: str
    known: str = "row_count"
    decimals: int = 0
    unit: str = ""
    is_additive: bool = False
    is_mean: bool = False
    only_in: str | None = None

    @property
    def over_totals(self) -> str:
        """SQL over the group totals. Means use integer cents, which are exact as doubles, so equal means tie."""
        return (
            f"try_divide(double({self.total} * 100), {self.known} * 100)"
            if self.is_mean
            else self.total
        )


SOURCES = {
    PROCESSED_TABLE: Source(RETAIL_DATABASE, "total_amount"),
    ORDERS_TABLE: Source(ORDERS_DATABASE, "sales_amount"),
}
DIMENSIONS = {
    TOTAL: Dimension(f"'{TOTAL}'", "overall"),
    "product_category": Dimension("coalesce(product_category, '')", "product category"),
    "customer_id": Dimension("coalesce(customer_id, '')", "customer"),
    "year": Dimension("string(year)", "year"),
    "month": Dimension("string(month)", "month"),
    "gender": Dimension("coalesce(gender, '')", "gender", PROCESSED_TABLE),
    "age_group": Dimension(AGE_GROUP_EXPRESSION, "age group", PROCESSED_TABLE),
    "region": Dimension("coalesce(region, '')", "region", ORDERS_TABLE),
}
FILTER_COLUMNS = ("product_category", "gender", "age_group", "region")
MEASURES = {
    "revenue": Measure(
        "Sales", "sum({amount})", "amount", "amount_rows", 2, "$", is_additive=True
    ),
    "avg_spend": Measure(
        "Average spend", "avg({amount})", "amount", "amount_rows", 2, "$", is_mean=True
    ),
    "customers": Measure("Customers", "count(DISTINCT customer_id)", "customers"),
    "transactions": Measure(
        "Transactions",
        "count(*)",
        "row_count",
        is_additive=True,
        only_in=PROCESSED_TABLE,
    ),
    "units": Measure(
        "Units sold",
        "sum(quantity)",
        "units",
        "unit_rows",
        is_additive=True,
        only_in=PROCESSED_TABLE,
    ),
    "avg_price": Measure(
        "Average price",
        "avg(price_per_unit)",
        "price_sum",
        "price_rows",
        2,
        "$",
        is_mean=True,
        only_in=PROCESSED_TABLE,
    ),
    "avg_age": Measure(
        "Average age",
        "avg(age)",
        "age_sum",
        "age_rows",
        1,
        is_mean=True,
        only_in=PROCESSED_TABLE,
    ),
    "orders": Measure(
        "Orders", "count(DISTINCT order_id)", "orders", only_in=ORDERS_TABLE
    ),
}

SCOPE_COLUMNS = (
    "table",
    "dimension",
    "split",
    "filter_column",
    "filter_value",
    "first_day",
    "last_day",
)
REPORT_COLUMNS = (*SCOPE_COLUMNS, "measures", "top")

_COUNTED_IDS = {"customers": "customer_id", "orders": "order_id"}
# Maps each sum column to its non-null count column.
_SUMS = {
    "amount": "amount_rows",
    "units": "unit_rows",
    "price_sum": "price_rows",
    "age_sum": "age_rows",
}
# Summed as integer cents, which is as exact as decimal arithmetic and much cheaper.
_MONEY_SUMS = ("amount", "price_sum")
_SHAPE = ("clock", "dimension", "split", "filter_column")
_CELL = (*_SHAPE, "filter_value", "split_value", "group_value", "time")
# Hot key threshold: an ID with this many rows, such as a shared account, would skew its bucket.
_CROWDED_ROWS = 100_000


def scope_id() -> Column:
    return row_hash([F.col(name) for name in SCOPE_COLUMNS])


def is_whole_months() -> Column:
    """Check if the period is whole months, and so filtered on partition keys ``year`` and ``month``, not ``date``."""
    return (F.dayofmonth("first_day") == 1) & (
        F.col("last_day") == F.last_day("last_day")
    )


def is_available_in_table(
    names: Column, definitions: Mapping[str, Dimension | Measure], table: Column
) -> Column:
    """Check if ``table`` supports every dimension or measure in the ``names`` array."""
    supported = {
        source: [
            name
            for name, definition in definitions.items()
            if definition.only_in in (None, source)
        ]
        for source in SOURCES
    }
    conditions = [
        (table == source)
        & (F.size(F.array_except(names, F.lit(supported[source]))) == 0)
        for source in SOURCES
    ]
    return reduce(or_, conditions).eqNullSafe(True)


def measure_value(name: Column) -> Column:
    """Evaluate the named measure as a double on a :func:`group_totals` row."""
    values = {
        key: F.expr(measure.over_totals).cast("double")
        for key, measure in MEASURES.items()
    }
    return F.coalesce(*[F.when(name == key, value) for key, value in values.items()])


def group_totals(reports: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the aggregates that ``reports`` need per ``scope_id``, ``split_value`` and ``group_value``.

    Only the required periods and columns are read. Distinct counts avoid joining IDs to scopes by counting the
    occurrences in a period that have no previous occurrence of the same ID within that period.
    """
    months = F.sequence(
        month_index_from_date(F.col("first_day")),
        month_index_from_date(F.col("last_day")),
    )
    scopes = _distinct_scopes(reports).withColumn("slot", F.explode(months))
    scope_lookup = LookupTable(scopes, ["table", *_SHAPE, "filter_value", "slot"])
    partials = _union(
        [
            partial_df.withColumn("table", F.lit(table))
            for table, shapes in _collect_query_shapes(scope_lookup.rows).items()
            for partial_df in _partial_aggregates(tables[table], table, shapes)
        ]
    )
    time, period_start = F.col("time"), F.col("first")
    month_key = F.when(F.col("clock") == "month_time", time).otherwise(
        month_index_from_date(F.date_from_unix_date(time))
    )
    is_included = time.between(period_start, F.col("last")) & (
        F.isnull("gap") | (time - F.col("gap") < period_start)
    )
    totals = aggregate(
        scope_lookup.join(partials.withColumn("slot", month_key)).filter(is_included),
        ["scope_id", "split_value", "group_value"],
        **_rollup_aggregates(),
        **{
            name: F.sum(F.when(F.col(f"counts_{name}"), F.nvl(name, F.lit(0))))
            for name in _COUNTED_IDS
        },
    )
    return _from_cents(totals)


def group_values(reports: DataFrame, totals: DataFrame) -> DataFrame:
    """Join the distinct ``reports`` to their groups and add a ``values`` array in the order of ``measures``."""
    groups = LookupTable(reports.withColumn("scope_id", scope_id()), ["scope_id"]).join(
        totals
    )
    return groups.withColumn("values", F.transform("measures", measure_value))


def with_ranking(reports: DataFrame) -> DataFrame:
    """Add the ``measure`` to rank by (the first), its ``sign`` (-1 for bottom-N) and a ``ranking_id``."""
    with_sort_order = reports.withColumns(
        {
            "measure": F.col("measures")[0],
            "sign": F.when(F.col("top") < 0, -1).otherwise(1),
        }
    )
    return with_sort_order.withColumn(
        "ranking_id", row_hash([scope_id(), F.col("measure"), F.col("sign")])
    )


def group_scores(reports: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each group's score (``merit``) once per ranking, even if several ``reports`` share that ranking."""
    rankings = with_ranking(reports).select(
        "ranking_id", scope_id().alias("scope_id"), "split", "measure", "sign"
    )
    return _with_score(LookupTable(rankings.distinct(), ["scope_id"]).join(totals))


def run_reports(
    reports: DataFrame, tables: Mapping[str, DataFrame], report_key: str
) -> DataFrame:
    """Compute :func:`report_results` from the source tables. Customer rankings shuffle only top-N candidates."""
    is_customer_ranking = (
        (F.col("dimension") == "customer_id")
        & (F.col("split") != "customer_id")
        & (F.col("top") != 0)
    )
    other_reports = reports.filter(~is_customer_ranking)
    results = [
        report_results(
            other_reports, materialize(group_totals(other_reports, tables)), report_key
        )
    ]
    for (table,) in (
        reports.filter(is_customer_ranking).select("table").distinct().collect()
    ):
        top_n_reports = reports.filter(is_customer_ranking & (F.col("table") == table))
        results.append(
            materialize(
                _keep_top(
                    top_n_reports,
                    _top_customer_candidates(top_n_reports, tables[table], table),
                    report_key,
                )
            )
        )
    return _union(results)


def report_results(reports: DataFrame, totals: DataFrame, report_key: str) -> DataFrame:
    """Return the ``abs(top)`` highest-scoring groups per report and ``split_value``, with one row per ``measure``.

    A ``top`` of 0 returns all groups. Nulls rank last and ties are broken by ascending ``group_value``.
    """
    unranked_reports = reports.filter(F.col("top") == 0).select(
        report_key, "measures", scope_id().alias("scope_id")
    )
    top_n_reports = reports.filter(F.col("top") != 0)
    top_n_results = _keep_top(
        top_n_reports, group_scores(top_n_reports, totals), report_key
    )
    return _explode_measures(
        LookupTable(unranked_reports, ["scope_id"]).join(totals), report_key
    ).unionByName(top_n_results)


def max_top_n(reports: DataFrame) -> int:
    """Return the largest ``abs(top)`` in ``reports``, or 0 if there is none."""
    return reports.agg(F.max(F.abs(F.col("top").cast("bigint")))).first()[0] or 0


def _with_score(groups: DataFrame) -> DataFrame:
    return groups.withColumn("merit", measure_value(F.col("measure")) * F.col("sign"))


def _keep_top(
    top_n_reports: DataFrame, scores: DataFrame, report_key: str
) -> DataFrame:
    ranked = top_k_per_group(
        scores,
        ["ranking_id", "split_value"],
        "merit",
        ["group_value"],
        max_top_n(top_n_reports),
    )
    report_lookup = LookupTable(
        with_ranking(top_n_reports).select("ranking_id", report_key, "measures", "top"),
        ["ranking_id"],
    )
    return _explode_measures(
        report_lookup.join(ranked).filter(
            F.col("position") <= F.abs(F.col("top").cast("bigint"))
        ),
        report_key,
    )


def _explode_measures(groups: DataFrame, report_key: str) -> DataFrame:
    exploded = groups.withColumn("measure", F.explode("measures")).withColumn(
        "value", measure_value(F.col("measure"))
    )
    return exploded.select(report_key, "split_value", "group_value", "measure", "value")


def _distinct_scopes(
    reports: DataFrame, *extra_keys: str, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate scopes and add their time grain (``clock``) and ``first`` and ``last`` month or day index."""
    count_flags = {
        f"counts_{name}": F.bool_or(F.array_contains("measures", name))
        for name in _COUNTED_IDS
    }
    bounds = {
        bound: F.when(
            is_whole_months(), month_index_from_date(F.col(f"{bound}_day"))
        ).otherwise(F.unix_date(f"{bound}_day"))
        for bound in ("first", "last")
    }
    grain = F.when(is_whole_months(), "month_time").otherwise("day_time")
    scopes = aggregate(
        reports, [*SCOPE_COLUMNS, *extra_keys], **count_flags, **extra_aggs
    )
    return scopes.withColumns({"scope_id": scope_id(), "clock": grain, **bounds})


def _collect_query_shapes(scopes: DataFrame) -> dict[str, list[dict]]:
    """Collect each table's query shapes and their time ranges. The fixed set of dimensions bounds the result size."""
    count_flags = {
        f"counts_{name}": F.bool_or(f"counts_{name}") for name in _COUNTED_IDS
    }
    range_aggs = {
        "first": F.min("first"),
        "last": F.max("last"),
        "longest": F.max(F.col("last") - F.col("first") + 1),
    }
    shapes_by_table: dict[str, list[dict]] = {}
    for shape in aggregate(
        scopes, ["table", *_SHAPE], **range_aggs, **count_flags
    ).collect():
        shapes_by_table.setdefault(shape.table, []).append(shape.asDict())
    empty_shape = (
        dict.fromkeys(_SHAPE, TOTAL)
        | dict.fromkeys(count_flags)
        | {"clock": "month_time", "first": 1, "last": 0}
    )
    return shapes_by_table or {PROCESSED_TABLE: [empty_shape]}


def _select_facts(rows: DataFrame, table: str, shapes: Sequence[dict]) -> DataFrame:
    """Filter to the shapes' time ranges and select both time indexes, labels, values to sum and IDs to count."""
    month = month_index(F.col("year"), F.col("month"))
    time_filters = dict.fromkeys(("month_time", "day_time"), F.lit(False))
    for grain in {shape["clock"] for shape in shapes}:
        start = min(shape["first"] for shape in shapes if shape["clock"] == grain)
        end = max(shape["last"] for shape in shapes if shape["clock"] == grain)
        if grain == "month_time":
            time_filters[grain] = month.between(start, end) & F.col("month").between(
                1, 12
            )
        else:
            time_filters[grain] = F.col("date").between(
                *(F.date_from_unix_date(F.lit(bound)) for bound in (start, end))
            )
    filtered = rows.filter(reduce(or_, time_filters.values()))
    sum_inputs = (
        _to_cents(SOURCES[table].amount),
        F.col("quantity"),
        _to_cents("price_per_unit"),
        F.col("age"),
    )
    needs_count = {
        column: any(shape[f"counts_{name}"] for shape in shapes)
        for name, column in _COUNTED_IDS.items()
    }
    return add_absent_columns(
        add_absent_columns(filtered, PROCESSED_SCHEMA), ORDER_LINES_SCHEMA
    ).select(
        "date",
        F.when(time_filters["month_time"], month).alias("month_time"),
        F.when(time_filters["day_time"], F.unix_date("date")).alias("day_time"),
        *(
            F.expr(DIMENSIONS[name].label).alias(f"{name}_label")
            for name in _required_dimensions(shapes)
        ),
        *(column.alias(name) for name, column in zip(_SUMS, sum_inputs)),
        *(
            F.when(F.lit(is_needed), F.col(column)).alias(column)
            for column, is_needed in needs_count.items()
        ),
    )


def _partial_aggregates(
    rows: DataFrame, table: str, shapes: Sequence[dict]
) -> Iterator[DataFrame]:
    """Yield sums per shape, group and ``time``, then separate ID counts by ``gap`` since the previous occurrence."""
    customer_shapes = [
        shape for shape in shapes if "customer_id" in _required_dimensions([shape])
    ]
    null_id_counts = dict.fromkeys(("gap", *_COUNTED_IDS), F.lit(None).cast("bigint"))
    if customer_shapes:
        yield _partial_sums(rows, table, customer_shapes).withColumns(null_id_counts)
    if other_shapes := [shape for shape in shapes if shape not in customer_shapes]:
        yield aggregate(
            _partial_sums(rows, table, other_shapes), _CELL, **_rollup_aggregates()
        ).withColumns(null_id_counts)
    for name, id_column in _COUNTED_IDS.items():
        if count_shapes := [shape for shape in shapes if shape[f"counts_{name}"]]:
            occurrences = _count_id_occurrences(
                _select_facts(rows, table, count_shapes), id_column, count_shapes
            )
            yield aggregate(occurrences, [*_CELL, "gap"], **{name: F.sum("ids")})


def _partial_sums(rows: DataFrame, table: str, shapes: Sequence[dict]) -> DataFrame:
    """Aggregate by ``time`` and all dimension labels, then replicate the sums for each shape."""
    grains = sorted({shape["clock"] for shape in shapes})
    time_keys = F.array(
        *(
            F.struct(F.lit(grain).alias("own_clock"), F.col(grain).alias("time"))
            for grain in grains
        )
    )
    sums = aggregate(
        _select_facts(rows, table, shapes)
        .select("*", F.inline(time_keys))
        .filter(F.col("time").isNotNull()),
        [
            "own_clock",
            "time",
            *(f"{name}_label" for name in _required_dimensions(shapes)),
        ],
        first_date=F.min("date"),
        last_date=F.max("date"),
        row_count=row_count(),
        **{name: F.sum(name) for name in _SUMS},
        **{count_column: F.count(name) for name, count_column in _SUMS.items()},
    )

    def resolve_label(shape_field: str) -> Column:
        names = sorted({shape[shape_field] for shape in shapes})
        return F.coalesce(
            *[
                F.when(F.col(shape_field) == name, F.col(f"{name}_label"))
                for name in names
            ]
        )

    label_fields = {
        "filter_value": "filter_column",
        "split_value": "split",
        "group_value": "dimension",
    }
    sums_by_shape = sums.select("*", F.inline(_shape_array(shapes))).filter(
        F.col("clock") == F.col("own_clock")
    )
    return sums_by_shape.withColumns(
        {column: resolve_label(field) for column, field in label_fields.items()}
    ).select(*_CELL, *_rollup_aggregates())


def _count_id_occurrences(
    facts: DataFrame, id_column: str, shapes: Sequence[dict]
) -> DataFrame:
    """Run :func:`tillbook.questions.tallies.count_id_occurrences` per bucket, sharing one shuffle across all shapes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from tallies.count_id_occurrences(
                pa.Table.from_batches(partition_batches).combine_chunks(),
                id_column,
                shapes,
            )

    label_columns = [f"{name}_label" for name in _required_dimensions(shapes)]
    occurrences = facts.filter(F.col(id_column).isNotNull()).select(
        id_column, "month_time", "day_time", *label_columns
    )
    num_buckets, is_hot_key = _plan_buckets(occurrences, F.col(id_column))
    if is_hot_key is not None:
        occurrences = occurrences.filter(~is_hot_key).unionByName(
            occurrences.filter(is_hot_key).distinct()
        )
    schema = "shape long, time long, gap long, ids long, filter_value string, split_value string, group_value string"
    counts = occurrences.repartitionById(
        num_buckets, _hash_bucket(F.col(id_column), num_buckets)
    ).mapInArrow(count_partition, schema)
    shape = _shape_array(shapes)[F.col("shape")]
    return counts.withColumns(
        {"time": F.col("time").cast("int"), **{name: shape[name] for name in _SHAPE}}
    )


def _top_customer_candidates(
    top_n_reports: DataFrame, rows: DataFrame, table: str
) -> DataFrame:
    """Return :func:`group_scores` for each bucket's top customers and for hot keys, which are aggregated separately."""
    max_limit = F.max(F.abs(F.col("top").cast("bigint")))
    measure_fields = {
        field: map_lookup(
            F.col("measure"),
            {name: getattr(measure, field) for name, measure in MEASURES.items()},
        )
        for field in ("total", "known", "is_mean")
    }
    rankings = checkpoint(
        _distinct_scopes(
            with_ranking(top_n_reports),
            "ranking_id",
            "measure",
            "sign",
            length=max_limit,
        )
    )
    num_buckets, is_hot_key = _plan_buckets(
        rows, F.expr(DIMENSIONS["customer_id"].label)
    )
    hot_key_scores = []
    if is_hot_key is not None:
        hot_key_scores.append(
            group_scores(
                top_n_reports,
                materialize(
                    group_totals(top_n_reports, {table: rows.filter(is_hot_key)})
                ),
            )
        )
        rows = rows.filter(~is_hot_key)

    scaled_columns = {
        name: F.col(name).cast("bigint") * 100
        for name in _SUMS
        if name not in _MONEY_SUMS
    }
    facts = (
        _select_facts(rows, table, _collect_query_shapes(rankings)[table])
        .drop("date")
        .withColumns(scaled_columns)
    )
    cogroup_inputs = (
        facts.withColumn(
            "bucket", _hash_bucket(F.col("customer_id_label"), num_buckets)
        ),
        rankings.withColumns(measure_fields).withColumn(
            "bucket", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        ),
    )
    grouped_facts, grouped_rankings = (
        df.repartitionById(num_buckets, "bucket").groupBy("bucket")
        for df in cogroup_inputs
    )
    totals_schema = ", ".join(
        f"{name} long" for name in ("row_count", *_SUMS, *_SUMS.values(), *_COUNTED_IDS)
    )
    candidates = grouped_facts.cogroup(grouped_rankings).applyInArrow(
        lambda bucket_facts, bucket_rankings: tallies.select_top_customers(
            bucket_facts.combine_chunks(), bucket_rankings, _SUMS, _COUNTED_IDS
        ),
        f"ranking_id long, split_value string, group_value string, {totals_schema}",
    )
    unscaled_sums = {
        name: F.expr(name if name in _MONEY_SUMS else f"{name} div 100")
        for name in _SUMS
    }
    sums = {
        name: F.when(F.col(count_column) > 0, unscaled_sums[name])
        for name, count_column in _SUMS.items()
    }
    ranking_lookup = LookupTable(
        rankings.select("ranking_id", "measure", "sign"), ["ranking_id"]
    )
    return _union(
        [
            _with_score(ranking_lookup.join(_from_cents(candidates.withColumns(sums)))),
            *hot_key_scores,
        ]
    )


def _plan_buckets(rows: DataFrame, key: Column) -> tuple[int, Column | None]:
    """Return the bucket count for ``rows`` and a predicate matching hot keys (``None`` if there are none)."""
    num_rows = rows.count()
    key_hash = F.xxhash64(key)
    hot_key_hashes = []
    if num_rows > _CROWDED_ROWS:
        min_share = max(_CROWDED_ROWS / num_rows, HOT_KEY_MIN_SHARE)
        hot_key_hashes = [
            row["item"]
            for row in frequent_items(
                rows, key_hash, min_share, min_share / 2
            ).collect()
        ]
    return estimate_task_count(rows.sparkSession, num_rows), (
        key_hash.isin(hot_key_hashes) if hot_key_hashes else None
    )


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))


def _rollup_aggregates() -> dict[str, Column]:
    """Return the expressions that roll partial aggregates up to longer periods or coarser groups."""
    sums = {name: F.sum(name) for name in ("row_count", *_SUMS, *_SUMS.values())}
    return {"first_date": F.min("first_date"), "last_date": F.max("last_date"), **sums}


def _to_cents(column: str) -> Column:
    return F.round(F.col(column) * 100).cast("bigint")


def _from_cents(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: F.expr(f"{name} * 0.01").cast(MONEY_TOTAL) for name in _MONEY_SUMS}
    )


def _required_dimensions(shapes: Sequence[dict]) -> list[str]:
    return sorted(
        {
            shape[name]
            for shape in shapes
            for name in ("dimension", "split", "filter_column")
        }
    )


def _shape_array(shapes: Sequence[dict]) -> Column:
    fields = ", ".join(f"{name}: string" for name in _SHAPE)
    return F.from_json(F.lit(json.dumps(shapes)), f"array<struct<{fields}>>")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
