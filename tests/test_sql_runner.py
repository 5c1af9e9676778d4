"""Tests for the SQL runner and result storage. The malicious statements are synthetic test data."""

import csv
import json
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    parse_timestamp,
    make_sale_row,
    make_sales_df,
    table,
    values,
)
from tests.comparison import assert_same_rows, fetch_rows
from tillbook.plans import queries
from tillbook.plans.sql_runner import (
    CANCELLED,
    FAILED,
    SUCCEEDED,
    QueryRejectedError,
    log_saved_queries,
    prepare_query,
    read_run_log,
    run_saved_queries,
    run_sql,
    run_template,
)
from tillbook.reports.operations import query_run_health
from tillbook.schema import SAVED_QUERIES_SCHEMA
from tillbook.sources.results import read_result, write_result
from tillbook.sources.tables import table_path


@pytest.fixture
def shop(spark, database) -> str:
    make_sales_df(
        spark, make_sale_row("A"), make_sale_row("B", "2024-02-01", gender=None)
    ).write.saveAsTable(f"{database}.sales")
    return database


def test_rejects_commands_without_executing_them(spark, shop, tmp_path):
    marker_path = tmp_path / "planted"
    statements = [
        "DROP TABLE sales",
        "/* SELECT */ TRUNCATE TABLE sales",
        "CREATE VIEW v AS SELECT 1",
        "INSERT INTO sales SELECT * FROM sales",
        "WITH s AS (SELECT * FROM sales) INSERT INTO sales SELECT * FROM s",
        "FROM sales INSERT INTO sales SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{marker_path}' USING csv SELECT 1",
        "SELECT 1; DROP TABLE sales",
        "BEGIN DROP TABLE sales; END",
        "EXECUTE IMMEDIATE 'DROP TABLE sales'",
        "USE default",
        "SET spark.sql.ansi.enabled = false",
        "RESET",
        "CACHE TABLE sales",
        "SHOW TABLES",
        "EXPLAIN SELECT 1",
        f"SELECT TRANSFORM(age) USING 'touch {marker_path}' AS x FROM sales",
        "SELECT * FROM sales WHERE gender = (SELECT reflect('java.lang.System', 'getProperty', 'user.dir'))",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.dir')",
        "-- only a comment",
        "",
        None,
    ]
    outcomes = {
        query: run_sql(spark, query, shop, str(tmp_path)) for query in statements
    }
    assert {
        query: outcome.state for query, outcome in outcomes.items()
    } == dict.fromkeys(statements, FAILED)
    assert all(outcome.error for outcome in outcomes.values())
    assert [table_info.name for table_info in spark.catalog.listTables(shop)] == [
        "sales"
    ]
    assert spark.table(f"{shop}.sales").count() == 2 and list(tmp_path.iterdir()) == []
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "hiding_place",
    [
        "VALUES ({})",
        "WITH c AS (SELECT {} AS x) SELECT * FROM c",
        "SELECT CASE WHEN age > 0 THEN {} END FROM sales",
        "SELECT * FROM explode(array({}))",
        "SELECT transform(array(1), n -> {})",
        "SELECT age FROM sales ORDER BY {}",
        "SELECT count(*) FROM sales GROUP BY ROLLUP ({})",
        "SELECT rank() OVER (ORDER BY {}) FROM sales",
        "SELECT * FROM sales, LATERAL (SELECT {})",
    ],
)
def test_rejects_java_calls_in_any_clause(spark, shop, hiding_place):
    with pytest.raises(QueryRejectedError):
        prepare_query(
            spark,
            hiding_place.format("java_method('java.util.UUID', 'randomUUID')"),
            shop,
        )
    assert prepare_query(spark, hiding_place.format("upper('x')"), shop).collect()


def test_one_failure_does_not_stop_the_other_queries(spark, shop, tmp_path):
    saved_queries = [
        (
            1,
            shop,
            "-- drop; nothing\nSELECT gender, 'a; DROP ${x} reflect(' AS note FROM sales;",
        ),
        (2, shop, "SELECT raise_error(transaction_id) FROM sales"),
        (3, shop, "SELECT * FROM sales WHERE year = 1999"),
        (4, None, "SELECT 1"),
        (5, "no_such_database", "SELECT 1"),
        (
            6,
            shop,
            "SELECT min(month) AS m, max(month) AS m, array(1, 2) AS list, NULL AS nothing FROM sales",
        ),
        (7, shop, "SELECT gender FROM sales WHERE gender IS NULL"),
    ]
    records_df = run_saved_queries(
        table(spark, SAVED_QUERIES_SCHEMA, saved_queries), str(tmp_path)
    )
    assert values(records_df.withColumn("error", F.isnotnull("error"))) == [
        (1, SUCCEEDED, '{"gender":"","note":"a; DROP ${x} reflect("}', False),
        (1, SUCCEEDED, '{"gender":"Female","note":"a; DROP ${x} reflect("}', False),
        (2, FAILED, None, True),
        (3, SUCCEEDED, None, False),
        (4, FAILED, None, True),
        (5, FAILED, None, True),
        (6, SUCCEEDED, '{"m":"2","list":"[1, 2]","nothing":""}', False),
        (7, SUCCEEDED, '{"gender":""}', False),
    ]
    assert (
        run_sql(spark, "SELECT 1", shop, str(tmp_path), query_id=2).state == SUCCEEDED
    )
    assert run_sql(spark, "SELECT 1", shop, str(tmp_path), query_id=1).state == FAILED


def test_cancels_query_on_timeout(spark, shop, tmp_path):
    spark.range(200_000, numPartitions=1).write.saveAsTable(f"{shop}.numbers")
    slow_query = "SELECT max(sha2(repeat(string(id), 10000), 512)) FROM numbers"
    assert (
        run_sql(spark, slow_query, shop, str(tmp_path), timeout_seconds=1).state
        == CANCELLED
    )
    assert (
        run_sql(spark, "SELECT 1", shop, str(tmp_path), timeout_seconds=60).state
        == SUCCEEDED
    )


def test_saved_query_results_match_duckdb(spark, data_dir):
    connection = duckdb.connect()
    for name in (
        "retail_sales_db.processed_zone",
        "retail_sales_db.raw_zone",
        "insights_db.sales_data",
    ):
        database, _, table_name = name.partition(".")
        connection.execute(f"CREATE SCHEMA IF NOT EXISTS {database}")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(data_dir, table_name)}'"
        )

    expected = []
    for query_id, database, query in fetch_rows(data_dir, "FROM saved_queries"):
        try:
            connection.execute(f"USE {database}")
            connection.execute(
                f"FROM ({(query or '').removesuffix(';')}\n) LIMIT 0"
            ).fetchall()
        except duckdb.Error:
            expected.append((query_id, FAILED, None))
            continue
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        rows = [
            dict(zip(columns, ["" if value is None else str(value) for value in row]))
            for row in result.fetchall()
        ]
        records = [
            json.dumps(row, ensure_ascii=False, separators=(",", ":")) for row in rows
        ]
        expected += [(query_id, SUCCEEDED, record) for record in records or [None]]

    assert Counter(state for _, state, _ in expected)[SUCCEEDED] > 100
    assert_same_rows(queries.run_sql(spark, data_dir).drop("error").collect(), expected)


def test_template_binding_prevents_sql_injection(spark, shop):
    template = f"SELECT transaction_id, :note FROM {shop}.sales"
    template += " WHERE month = ${month} AND customer_id = :customer"
    injection = "x' OR '1'='1' --\\"
    bindings = [
        {"month": 1, "customer": "C1", "note": injection},
        {"month": 2, "customer": "C1", "note": ":month ${month}"},
        {"month": 1, "customer": injection, "note": ""},
    ]
    assert values(run_template(spark, template, bindings)) == [
        ("A", injection),
        ("B", ":month ${month}"),
    ]
    with pytest.raises(QueryRejectedError, match="customer"):
        run_template(spark, template, [{"month": 1, "note": ""}])
    with pytest.raises(QueryRejectedError, match="plain values"):
        run_template(
            spark, template, [{"month": F.lit(1), "customer": "C1", "note": ""}]
        )


def test_quoted_placeholder_is_bound_or_named_in_error(spark):
    template = "SELECT '${g}', 'it''s', ${n} -- don't mind ${comment}"
    bindings = [{"g": f"O'Neil {number}", "n": number} for number in range(5)]
    assert values(run_template(spark, template, bindings, at_once=2)) == [
        (f"O'Neil {n}", "it's", n) for n in range(5)
    ]
    for query in ("SELECT '${gender}'", "SELECT 'a' LIKE '%${gender}%'"):
        with pytest.raises(QueryRejectedError, match="gender"):
            run_template(spark, query, [{"other": 1}])


def test_runs_saved_queries_in_batches(spark, shop, tmp_path):
    queries_df = table(
        spark, SAVED_QUERIES_SCHEMA, [(i, shop, f"SELECT {i} AS n") for i in range(5)]
    )
    records_df = run_saved_queries(queries_df, str(tmp_path), at_once=2)
    assert values(records_df, "query_id", "record") == [
        (i, f'{{"n":"{i}"}}') for i in range(5)
    ]


def test_logs_every_run_with_scanned_bytes(spark, shop, tmp_path):
    spark.table(f"{shop}.sales").write.partitionBy("month").saveAsTable(
        f"{shop}.monthly"
    )
    full_scan = "SELECT * FROM monthly"
    log_folder = str(tmp_path / "log")
    statements = [
        full_scan,
        full_scan,
        f"{full_scan} WHERE month = 1",
        "SELECT (SELECT max(age) FROM monthly)",
        "DROP TABLE t",
        None,
    ]
    queries_df = table(
        spark,
        SAVED_QUERIES_SCHEMA,
        [(i, shop, query) for i, query in enumerate(statements)],
    )
    run_sql(
        spark,
        "SELECT 1 WHERE false",
        shop,
        str(tmp_path),
        log_folder=log_folder,
        request_id=77,
    )

    runs = (
        log_saved_queries(queries_df, str(tmp_path), log_folder)
        .orderBy("query_id")
        .collect()
    )
    assert [run.rows_returned for run in runs] == [2, 2, 1, 1, None, None]
    assert [run.state for run in runs] == [SUCCEEDED] * 4 + [FAILED] * 2
    full_bytes, rerun_bytes, pruned_bytes, nested_bytes, rejected_bytes, null_bytes = (
        run.scanned_bytes for run in runs
    )
    assert (
        full_bytes
        == rerun_bytes
        == nested_bytes
        > pruned_bytes
        > rejected_bytes
        == null_bytes
        == 0
    )
    hashes = [run.statement_hash for run in runs]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 5 and hashes[-1] is None

    log_df = read_run_log(spark, log_folder)
    assert (
        len(set(values(log_df, "run_id"))) == 7
        and not query_run_health(log_df).isEmpty()
    )
    assert values(
        log_df.filter("request_id = 77"), "rows_returned", "scanned_bytes"
    ) == [(0, 0)]


def test_single_column_result_is_written_as_single_column_csv(spark, tmp_path):
    texts = [None, "", " ", 'a,"b"\r\nc', "\n", "NULL", None]
    result_df = table(spark, "`a, b` string", zip(texts)).coalesce(1)
    path = write_result(result_df, str(tmp_path), "texts")
    with next(Path(path).glob("*.csv")).open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["a, b"],
            *([] if text is None else [text] for text in texts),
        ]
    assert values(read_result(spark, path, result_df.schema)) == values(result_df)

    for num_rows in (0, 250_001):
        numbers_df = spark.range(num_rows, numPartitions=2)
        actual_df = read_result(
            spark, write_result(numbers_df, str(tmp_path), num_rows), numbers_df.schema
        )
        assert actual_df.count() == actual_df.intersect(numbers_df).count() == num_rows


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        None,
        "",
        " ",
        "NULL",
        "\\N",
        '""',
        "#",
        "\ufeff",
        "a\r\nb",
        "\r",
        "\x00",
        "x" * 100_000,
    ]
    texts += [
        "".join(rng.choices('a ,"\\\n\r\t#é\U0001f381', k=rng.randrange(1, 6)))
        for _ in range(1500)
    ]
    rows = [(text, rng.choice(texts)) for text in texts] + [
        (None, None),
        ("", ""),
        ("a", "b"),
    ]
    result_df = table(spark, "a string, b string", rows)

    path = write_result(result_df, str(tmp_path), "texts")
    assert_same_rows(read_result(spark, path, result_df.schema).collect(), rows)

    stdlib_rows = []
    for file in Path(path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            stdlib_rows += [
                (record["a"], record["b"]) for record in csv.DictReader(csv_file)
            ]
    assert_same_rows(stdlib_rows, [(a or "", b or "") for a, b in rows])


def test_csv_round_trip_preserves_types_and_all_null_rows(spark, tmp_path):
    schema = "a decimal(20,2), b date, c timestamp_ntz, d double, e boolean, f bigint"
    rows = [
        (
            Decimal("-0.10"),
            day("2024-02-29"),
            parse_timestamp("2024-03-10 02:30:00.123456"),
            0.1 + 0.2,
            True,
            2**62,
        )
    ]
    typed_df = table(spark, schema, [*rows, (None,) * 6])
    single_column_df = table(spark, "a string", zip([None, "", " ", None]))
    for query_id, result_df in enumerate([typed_df, single_column_df]):
        actual_df = read_result(
            spark, write_result(result_df, str(tmp_path), query_id), result_df.schema
        )
        assert actual_df.dtypes == result_df.dtypes and values(actual_df) == values(
            result_df
        )


def test_write_result_rejects_overwrite_and_path_traversal(spark, tmp_path):
    write_result(spark.range(0), str(tmp_path), "taken")
    with pytest.raises(FileExistsError):
        write_result(spark.range(1), str(tmp_path), "taken")
    with pytest.raises(ValueError, match="cannot name a folder"):
        write_result(spark.range(1), str(tmp_path), "../elsewhere")
