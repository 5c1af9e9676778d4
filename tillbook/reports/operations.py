"""Operational metrics from the query service's run log. Runs logged more than once are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import safe_divide, row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.percentiles import exact_percentiles
from tillbook.workspace import materialize

TIMEOUT_MS = 300_000
# Hour of day when the processed table is refreshed, which would invalidate a result cache.
REFRESH_HOUR = 3

_SUCCEEDED = "state = 'SUCCEEDED'"


def query_run_health(runs: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Compute success rate, timeouts, exact p50 and p95 duration, and data volumes per day and database."""
    keys = ["run_date", "db"]
    columns = ["db", "state", "duration_ms", "scanned_bytes", "rows_returned"]
    deduped_runs = materialize(
        runs.select(
            "run_id", F.to_date("started_at").alias("run_date"), *columns
        ).distinct()
    )

    success_count = F.count_if(F.expr(_SUCCEEDED))
    count_aggs = {
        "runs": row_count(),
        "succeeded": success_count,
        "success_rate": safe_divide(success_count, row_count()),
        "timed_out": F.count_if(F.col("duration_ms") >= timeout_ms),
    }
    volume_aggs = {name: F.sum(name) for name in ("scanned_bytes", "rows_returned")}
    percentiles = {"p50_ms": 50, "p95_ms": 95}

    totals = aggregate(deduped_runs, keys, **count_aggs, **volume_aggs).alias("totals")
    durations = exact_percentiles(deduped_runs, keys, "duration_ms", percentiles).alias(
        "durations"
    )
    join_condition = [
        F.col(f"totals.{key}").eqNullSafe(F.col(f"durations.{key}")) for key in keys
    ]
    return totals.join(durations, join_condition, "left").select(
        *[f"totals.{key}" for key in keys], *count_aggs, *percentiles, *volume_aggs
    )


def request_outcomes(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each request's attempt count, outcome, first successful run and wait time."""
    attempts = runs.filter(F.col("request_id").isNotNull()).select(
        "request_id", "run_id", "started_at", "state", "duration_ms"
    )
    per_request = aggregate(
        attempts.distinct(),
        ["request_id"],
        attempts=row_count(),
        answer=F.min(
            F.when(F.expr(_SUCCEEDED), F.struct("started_at", "run_id", "duration_ms"))
        ),
    )
    outcome = (
        F.when(F.isnotnull("answer"), "answered")
        .when(F.isnull("attempts"), "never_run")
        .otherwise("failed")
    )
    seconds_to_start = (F.col("answer.started_at") - F.col("submitted_at")).cast(
        "decimal(20,6)"
    )
    return requests.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        outcome.alias("outcome"),
        F.col("answer.run_id").alias("answer_run_id"),
        (
            F.floor(seconds_to_start * 1000).cast("bigint")
            + F.col("answer.duration_ms")
        ).alias("wait_ms"),
    )


def result_cache_savings(
    runs: DataFrame, refresh_hour: int = REFRESH_HOUR
) -> DataFrame:
    """Compute the runs, bytes and time that a cache invalidated daily would have saved per repeated statement.

    Only the first run of each cache day is a cache miss. Subtracting it from the daily totals gives the savings
    without having to rank the runs of a frequently executed statement.
    """
    cache_key = ["db", "statement_hash"]
    cost_cols = {"saved_bytes": "scanned_bytes", "saved_ms": "duration_ms"}
    deduped_runs = (
        runs.filter(_SUCCEEDED)
        .dropna(subset=cache_key)
        .select("run_id", "started_at", *cache_key, *cost_cols.values())
        .fillna(0, list(cost_cols.values()))
        .distinct()
    )
    cache_day = F.to_date(
        F.col("started_at") - F.make_dt_interval(F.lit(0), F.lit(refresh_hour))
    )
    first_run = F.min(F.struct("started_at", "run_id", *cost_cols.values()))
    daily_savings = aggregate(
        deduped_runs,
        [*cache_key, cache_day.alias("cache_day")],
        runs=row_count(),
        **{
            savings_col: F.sum(cost_col) - first_run[cost_col]
            for savings_col, cost_col in cost_cols.items()
        },
    )
    savings = aggregate(
        daily_savings,
        cache_key,
        runs=F.sum("runs"),
        avoidable_runs=F.sum(F.col("runs") - 1),
        **{savings_col: F.sum(savings_col) for savings_col in cost_cols},
    )
    return savings.filter(F.col("avoidable_runs") > 0)
