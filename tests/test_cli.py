"""Tests for the command-line interface."""

import json

import pytest

from tests import shop
from tests.support import collect_sorted, write_table
from tillbook.cli import JOBS, main

JUNE_RUN_ARGS = [
    "--year",
    "2024",
    "--month",
    "6",
    "--as-of",
    "2024-06-30",
    "--run-id",
    "june-1",
]


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "average sale per receipt" in capsys.readouterr().out


def test_payroll_applies_rule_overrides(shop_dir, warehouse):
    path_args = ["--input", shop_dir, "--warehouse", warehouse.location]
    assert (
        main(["payroll", *path_args, *JUNE_RUN_ARGS, "--rule", "sales_share=0.01"]) == 0
    )
    june_df = warehouse.read("payroll").filter("month = 6 AND employee_id = 1")
    assert collect_sorted(june_df, "seniority_allowance", "gross_pay") == [(0, 512521)]


def test_prefer_option_reads_previous_job_output(shop_dir, warehouse):
    path_args = ["--input", shop_dir, "--warehouse", warehouse.location]
    assert main(["apply-changes", *path_args]) == 0
    assert main(["add-unlisted", *path_args, "--prefer", warehouse.location]) == 0
    descriptions = collect_sorted(warehouse.read("products"), "description")
    assert descriptions == [("UNLISTED",), ("nineteen",), ("thirty-three",)]


def test_query_accepts_as_of_date_and_writes_output(spark, shop_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--input", shop_dir, "--as-of", "2023-01-01", "--output", output_path]
    assert main(["query", "average_receipt", *options]) == 0
    assert collect_sorted(spark.read.parquet(output_path)) == [(2022, 90000, 1, 90000)]
    assert main(["query", "average_receipt", *options]) == 1


def test_query_rejects_unused_options(spark, shop_dir, capsys):
    assert main(["query", "monthly_sales", "--input", shop_dir, "--year", "2020"]) == 1
    assert "does not depend on year" in capsys.readouterr().err


def test_show_reads_earlier_table_version(spark, warehouse, capsys):
    for state in ("earlier", "later"):
        warehouse.store("notes", spark.sql(f"SELECT '{state}' AS state"))
    options = ["--warehouse", warehouse.location, "--table", "notes", "--version", "1"]
    assert main(["show", *options]) == 0
    assert "earlier" in capsys.readouterr().out


def test_stream_processes_available_files_and_exits(warehouse, tmp_path):
    write_table(tmp_path / "inbox" / "1.parquet", "receipts", shop.RECEIPTS * 2)
    options = ["--receipts", str(tmp_path / "inbox"), "--warehouse", warehouse.location]
    assert main(["stream-receipts", *options]) == 0
    assert warehouse.read("receipts").count() == len(shop.RECEIPTS)


def test_drained_stream_materializes_pending_updates(shop_dir, warehouse, tmp_path):
    write_table(
        tmp_path / "inbox" / "1.parquet", "product_changes", shop.PRODUCT_CHANGES
    )
    path_args = [
        "--changes",
        str(tmp_path / "inbox"),
        "--warehouse",
        warehouse.location,
    ]
    assert (
        main(
            [
                "stream-repricing",
                *path_args,
                "--input",
                shop_dir,
                "--as-of",
                "2024-06-30",
            ]
        )
        == 0
    )
    lines_df = warehouse.snapshot().read_files("receipt_lines")
    assert collect_sorted(lines_df, "sum(line_total)") == [(123500,)]


def test_blocked_statement_fails_fast_with_error_code(
    shop_dir, warehouse, tmp_path, capsys
):
    script = tmp_path / "statements.json"
    insert = {"op": "INSERT", "at": shop.MONDAY, "values": {"product_id": 33}}
    script.write_text(json.dumps([insert]))
    path_args = [
        "--input",
        shop_dir,
        "--warehouse",
        warehouse.location,
        "--statements",
        str(script),
    ]
    assert main(["statements", *path_args, "--run-id", "monday", "--fail-fast"]) == 1
    assert "-20501" in capsys.readouterr().err


def test_missing_input_fails_with_error_message(warehouse, tmp_path, capsys):
    path_args = [
        "--input",
        str(tmp_path / "nowhere"),
        "--warehouse",
        warehouse.location,
    ]
    assert main(["payroll", *path_args, *JUNE_RUN_ARGS]) == 1
    assert "nowhere" in capsys.readouterr().err


@pytest.mark.parametrize("rule", ["bonus=1", "sales_share=lots", "anchor_year=2024.5"])
def test_invalid_rule_is_usage_error(rule):
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "compute_payroll", "--input", "unused", "--rule", rule])
    assert exc_info.value.code == 2
