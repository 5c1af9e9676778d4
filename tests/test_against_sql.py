"""Tests that each query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

import inspect

import pytest

from tests.comparison import assert_matches_sql
from tillbook.operators import queries as operators
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.questions import queries as questions
from tillbook.reports import queries as reports
from tillbook.sources import queries as sources

SQL_BY_QUERY = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (operators, plans, quality, questions, reports, sources)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
} | {
    plans.run_template: reports.DEMOGRAPHICS_OF_ALL_MONTHS_SQL,
    sources.write_partitioned: sources.ORDER_LINES_SQL,
    sources.register_table: sources.ORDER_LINES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
