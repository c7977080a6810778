"""Command-line interface with subcommands for the batch jobs, streaming jobs and named queries.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs import (
    catalog,
    close,
    models,
    payroll,
    retry,
    staff,
    statements,
    tables,
)
from tillbook.queries.defaults import DEFAULT_RUN
from tillbook.queries.index import get_named_queries
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.session import build_session
from tillbook.sources.keyed import settle
from tillbook.sources.tables import Folder, Layered, TableSource
from tillbook.sources.warehouse import ConcurrentCommitError, Warehouse
from tillbook.streaming import changes as change_streams
from tillbook.streaming import payroll as payroll_streams
from tillbook.streaming import sales as sales_streams
from tillbook.streaming.feeds import read_file_stream
from tillbook.streaming.repricing import reprice_stream

JOBS: dict[str, Callable[..., Any]] = {
    "close": close.month_end_close,
    "payroll": payroll.run_payroll,
    "backfill": payroll.backfill,
    "retry-errors": retry.retry_logged_errors,
    "screen-payslips": payroll.screen_payslips,
    "apply-changes": catalog.apply_changes,
    "reprice": catalog.apply_changes_and_reprice,
    "reprice-screened": catalog.reprice_without_suspects,
    "revise-prices": catalog.revise_prices,
    "statements": statements.run_statements,
    "add-lines": catalog.add_lines,
    "price-history": catalog.build_price_history,
    "add-unlisted": catalog.add_unlisted_products,
    "load-entries": staff.load_entries,
    "merge-entries": staff.merge_entries,
    "promote-sellers": staff.promote_sellers,
    "purge-receipts": tables.purge_receipts,
    "export": tables.export_tables,
    "import": tables.import_tables,
    "show": tables.stored_table,
    "compact": tables.compact_table,
    "settle": settle,
    "list-expired": tables.expired_paths,
    "predict-eligibility": models.predict_eligibility,
    "forecast-sales": models.forecast_sales,
    "stream-changes": change_streams.guard_change_stream,
    "stream-repricing": reprice_stream,
    "stream-activity": change_streams.change_activity_stream,
    "stream-receipts": sales_streams.receipt_ingest_stream,
    "stream-employee-sales": sales_streams.employee_sales_stream,
    "stream-average": sales_streams.average_receipt_stream,
    "stream-draft": payroll_streams.payroll_refresh_stream,
    "payroll-on-snapshot": payroll_streams.run_payroll_on_snapshot,
}

# Maps each job parameter that takes a streaming DataFrame to its source table.
_FEED_TABLES = {
    "changes": "product_changes",
    "receipts": "receipts",
    "lines": "receipt_lines",
    "keyed": "employee_entries",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name:28} {_get_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    is_query = options.command == "query"
    function = get_named_queries()[options.name] if is_query else JOBS[options.command]
    spark = build_session(f"tillbook {options.command}")
    try:
        _handle_result(
            function(**_build_arguments(function, spark, options)), spark, options
        )
    except (AnalysisException, ConcurrentCommitError, ValueError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0


def _handle_result(
    result: DataFrame | StreamingQuery | None,
    spark: SparkSession,
    options: argparse.Namespace,
) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        if not options.defer_rewrite:
            settle(Warehouse(spark, options.warehouse))
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=40)


def _build_arguments(
    function: Callable[..., Any], spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    run_overrides = {
        field.name: provided[field.name]
        for field in fields(PayRun)
        if field.name in provided
    }
    builders: dict[str, Callable[[], Any]] = {
        "spark": lambda: spark,
        "location": lambda: options.input,
        "source": lambda: _build_source(spark, options),
        "warehouse": lambda: Warehouse(spark, options.warehouse),
        "repriced": lambda: Warehouse(spark, options.repriced),
        "run": lambda: replace(DEFAULT_RUN, **run_overrides),
        "rules": lambda: Rules(**dict(options.rule)),
    }
    parameters = inspect.signature(function).parameters
    if options.command == "query":
        for name, overrides in [("run", run_overrides), ("rules", options.rule)]:
            if overrides and name not in parameters:
                raise ValueError(
                    f"{options.name} does not depend on {', '.join(dict(overrides))}"
                )
    kwargs = {}
    for name in parameters:
        if name in builders:
            kwargs[name] = builders[name]()
        elif name in _FEED_TABLES:
            kwargs[name] = read_file_stream(spark, provided[name], _FEED_TABLES[name])
        elif name in provided:
            kwargs[name] = provided[name]
    return kwargs


def _build_source(spark: SparkSession, options: argparse.Namespace) -> TableSource:
    overlays = [Warehouse(spark, location).snapshot() for location in options.prefer]
    return Layered(*overlays, Folder(spark, options.input))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Payroll and catalog jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_summary(job), description=_get_description(job)
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_options(job_parser, parameter)
        if signature.return_annotation is DataFrame:
            _add_output_options(job_parser)
        elif signature.return_annotation is StreamingQuery:
            job_parser.add_argument(
                "--defer-rewrite",
                action="store_true",
                help="when the inbox is drained, leave amendments for a later rewrite",
            )

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    _add_run_options(query_parser, required=False)
    _add_rule_option(query_parser)
    _add_output_options(query_parser)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    if name == "source":
        parser.add_argument("--input", required=True, help="folder of input tables")
        parser.add_argument(
            "--prefer",
            action="append",
            default=[],
            metavar="WAREHOUSE",
            help="take the input tables that this warehouse has from there instead",
        )
    elif name == "run":
        _add_run_options(parser, required=True)
    elif name == "rules":
        _add_rule_option(parser)
    elif name in _FEED_TABLES:
        help_text = f"folder in which files of {_FEED_TABLES[name]} arrive"
        parser.add_argument(
            _to_flag(name), required=True, metavar="INBOX", help=help_text
        )
    elif name == "statements":
        help_text = "JSON list of objects with op, at, where and values"
        parser.add_argument(
            _to_flag(name), required=True, type=statement_file, help=help_text
        )
    elif annotation is bool:
        parser.add_argument(_to_flag(name), action="store_true")
    elif annotation == Sequence[str]:
        parser.add_argument(_to_flag(name), nargs="+")
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            _to_flag(name), type=_get_converter(annotation), required=required
        )


def _add_run_options(parser: argparse.ArgumentParser, required: bool) -> None:
    for field in fields(PayRun):
        parser.add_argument(
            _to_flag(field.name), type=_get_converter(field.type), required=required
        )


def _add_rule_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rule",
        action="append",
        default=[],
        type=rule,
        metavar="NAME=VALUE",
        help=f"override one of: {', '.join(field.name for field in fields(Rules))}",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def rule(text: str) -> tuple[str, Any]:
    """Parse a ``NAME=VALUE`` override of a :class:`Rules` field; day lists are comma-separated."""
    name, _, value = text.partition("=")
    if name not in vars(DEFAULT_RULES):
        raise ValueError(name)
    value_type = type(getattr(DEFAULT_RULES, name))
    if value_type is tuple:
        return name, tuple(int(day) for day in value.split(",") if day)
    return name, _get_converter(value_type)(value)


def statement_file(path: str) -> list[statements.Statement]:
    """Parse statements from a local JSON file."""
    try:
        return statements.parse_statements(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def number(text: str) -> Decimal:
    """Parse a finite number as an exact ``Decimal``."""
    if not text.removeprefix("-").replace(".", "", 1).isdecimal():
        raise ValueError(text)
    return Decimal(text)


def _get_converter(value_type: Any) -> Callable[[str], Any]:
    return {int: int, int | None: int, Decimal: number, date: date.fromisoformat}.get(
        value_type, str
    )


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_description(function: Callable[..., Any]) -> str:
    return re.sub(r":\w+:|`", "", inspect.getdoc(function))


def _get_summary(function: Callable[..., Any]) -> str:
    return _get_description(function).splitlines()[0]
