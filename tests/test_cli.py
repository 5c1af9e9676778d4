"""End-to-end CLI tests, from CSV ingestion to saved query results."""

import pytest

from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    make_raw_row,
    make_raw_df,
    make_sale_row,
    make_sales_df,
    values,
    write_files,
)
from tillbook.cli import COMMANDS, main
from tillbook.sources.parquet import write_partitioned
from tillbook.sources.tables import table_path


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_nightly_run_then_reload_then_query(spark, tmp_path, folder, database, capsys):
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "2024/01/a.csv": [
                CSV_HEADER,
                make_csv_line("A"),
                make_csv_line("B", total_amount="2.50"),
            ]
        },
    )
    main(
        ["nightly", "--raw-folder", raw_dir, "--folder", folder, "--database", database]
    )
    assert "2 rows loaded, 1 partitions added" in capsys.readouterr().out

    date_range_args = ["--first-day", "2024-01-01", "--last-day", "2024-01-31"]
    main(["reload", "--folder", folder, "--database", database, *date_range_args])
    assert "2 rows reloaded" in capsys.readouterr().out

    query_args = [
        "sql",
        "--database",
        database,
        "--output-folder",
        str(tmp_path / "results"),
        "--query",
    ]
    main(
        [
            "--table",
            f"{database}.again",
            folder,
            *query_args,
            "SELECT sum(total_amount) FROM again WHERE year = 2024",
        ]
    )
    assert "12.50" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="FAILED"):
        main([*query_args, "DROP TABLE again"])
    main(["sql-health", "--log-folder", str(tmp_path / "results/_log")])
    assert "0.5" in capsys.readouterr().out


def test_upsert_command_syncs_catalog_table(spark, folder, database):
    write_partitioned(make_sales_df(spark, make_sale_row("A", "2024-01-01")), folder)
    corrected_df = make_raw_df(spark, make_raw_row("A", date="2024-02-02")).selectExpr(
        "*", "'7' AS till"
    )
    corrected_df.write.saveAsTable(f"{database}.raw_zone")
    for command in ("crawl-processed", "upsert"):
        main([command, "--folder", folder, "--database", database])
    assert values(
        spark.table(f"{database}.processed_zone"), "transaction_id", "month", "till"
    ) == [("A", 2, "7")]


def test_remaining_commands_run_successfully(
    spark, tmp_path, folder, database, data_root, capsys
):
    lines = [CSV_HEADER, make_csv_line("A"), make_csv_line("B", date="n/a")]
    raw_args = [
        "--raw-folder",
        write_files(tmp_path / "raw", {"delivery_date=2024-01-16/a.csv": lines}),
    ]
    folder_args = ["--folder", folder]
    database_args = ["--database", database]
    requests_args = [
        "--requests",
        table_path(str(data_root / "sf0.001"), "stakeholder_requests"),
    ]
    vocabulary_args = [
        "--vocabulary",
        table_path(str(data_root / "sf0.001"), "category_vocabulary"),
    ]
    date_range_args = ["--first-day", "2024-01-15", "--last-day", "2024-01-15"]
    steps = [
        (["crawl-raw", *raw_args, *database_args], "raw_year"),
        (
            ["incremental", *raw_args, *folder_args, *database_args, "--bookmark"],
            "1 rows appended",
        ),
        (["load", *folder_args, *database_args], "1 rows loaded"),
        (["crawl-processed", *folder_args, *database_args], "year=2024/month=1/day=15"),
        (["deduplicate", *folder_args, "--new-folder"], "1 rows kept"),
        (["compact", *folder_args, "--new-folder"], "20.00"),
        (["repair-types", *folder_args, "--new-folder"], "found_type"),
        (["check-files", *folder_args], "problem"),
        (["check-headers", *raw_args], "change"),
        (["check-types", *raw_args], "decimal"),
        (["check-lines", *raw_args, "--output-folder"], "reason"),
        (["daily-sales", *raw_args, "--output-folder"], "10.00"),
        (["alerts", *raw_args, "--output-folder"], "a.csv"),
        (["report-pack", *database_args, "--output-folder"], "25-34"),
        (["answer", *requests_args, *database_args, "--output-folder"], "top_group"),
        (["train-router", *requests_args, "--model-folder"], "Stored in"),
        (
            [
                "custom-report",
                *date_range_args,
                "--by",
                "gender",
                *database_args,
                "--output-folder",
            ],
            "20.0",
        ),
        (
            ["standardize", *vocabulary_args, *database_args, "--output-folder"],
            "in_vocabulary",
        ),
        (["refile", *folder_args, *database_args], "moved_in"),
        (
            [
                "merge",
                *raw_args,
                *folder_args,
                *database_args,
                "--processed-date",
                "2025-01-13",
                "--bookmark",
            ],
            "1 replaced",
        ),
    ]
    for args, expected in steps:
        output_path_args = (
            [str(tmp_path / args[0])] if args[-1].startswith("--") else []
        )
        main(args + output_path_args)
        assert expected in capsys.readouterr().out, args[0]


def test_named_reports(spark, data_dir, capsys):
    main(
        [
            "--show",
            "1",
            "report",
            "--name",
            "category_performance",
            "--data-dir",
            data_dir,
        ]
    )
    assert "avg_price" in capsys.readouterr().out
    main(["report", "--name", "record_count", "--data-dir", data_dir, "--year", "1999"])
    assert " 0|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="set by: year"):
        main(
            ["report", "--name", "record_count", "--data-dir", data_dir, "--month", "3"]
        )
    with pytest.raises(SystemExit, match="choose from"):
        main(["report", "--name", "nonsense", "--data-dir", data_dir])
