"""Streaming updates to the payroll draft, and payroll runs on snapshots of repriced lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.catalog import LAST_SEQ_KEY
from tillbook.jobs.payroll import LINES_VERSION_KEY, run_payroll, get_step_marker
from tillbook.operators.mutations import get_latest_per_key
from tillbook.plans import entries, payroll, sales
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.session import run_concurrently, materialize
from tillbook.sources.keyed import (
    MatchedRows,
    append_change_log,
    append_bucketed,
    overwrite_bucketed,
    unseen,
)
from tillbook.sources.tables import DataFrameSource, Layered, TableSource
from tillbook.sources.warehouse import Commit, Warehouse
from tillbook.streaming.feeds import drop_source_file_column
from tillbook.streaming.sink import start_transactional_stream

_AVERAGE_RECEIPT_KEY = "draft/average_receipt"


def payroll_refresh_stream(
    keyed: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    run: PayRun,
    rules: Rules = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``payroll_draft`` as employee entries arrive, quarantining invalid entries.

    The first start for a pay period creates a new draft, aggregates sales once, and reads the
    entries from the beginning. Each draft row stores the timestamp and ID of its source entry, so
    a late-arriving older entry cannot overwrite a newer one.
    """
    tables = payroll.PayrollTables.load(source)

    def build_draft(
        employees_df: DataFrame, yearly_df: DataFrame, average: Decimal | None
    ) -> DataFrame:
        sales_df = payroll.compute_employee_sales_from_totals(
            employees_df, yearly_df, [run], {run.average_year: average}
        )
        trace_df = payroll.apply_pay_rules(sales_df, tables, rules)
        return payroll.payroll_rows(trace_df, *entries.ENTRY_ORDER)

    def init_tables(commit: Commit) -> None:
        years = {run.sales_year, run.average_year}
        yearly_df = materialize(
            sales.compute_yearly_employee_sales(
                tables.receipts, tables.receipt_lines, years
            )
        )
        employees_df = tables.employees.selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS entered_at",
            "CAST(NULL AS BIGINT) AS entry_id",
        )
        average = sales.collect_averages(yearly_df, "sales_year")[run.average_year]
        draft_df = materialize(build_draft(employees_df, yearly_df, average))
        overwrite_bucketed(commit, "draft_sales", yearly_df, "employee_id")
        overwrite_bucketed(commit, "payroll_draft", draft_df, "employee_id")
        commit.mark(_AVERAGE_RECEIPT_KEY, None if average is None else str(average))
        parsed_df = entries.parse_entries(drop_source_file_column(keyed))
        commit.ensure("quarantined_entries", parsed_df.schema.toDDL())

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        snapshot = commit.base
        parsed_df = materialize(entries.parse_entries(batch_df))
        valid_df = entries.valid_entries(parsed_df)
        matched_draft, yearly_df, invalid_df = run_concurrently(
            snapshot.spark,
            lambda: MatchedRows(snapshot, "payroll_draft", valid_df, "employee_id"),
            lambda: MatchedRows(snapshot, "draft_sales", valid_df, "employee_id").rows,
            lambda: unseen(
                snapshot,
                "quarantined_entries",
                entries.get_invalid_entries(parsed_df),
                "entry_id",
            ),
        )
        average = snapshot.marks[_AVERAGE_RECEIPT_KEY] and Decimal(
            snapshot.marks[_AVERAGE_RECEIPT_KEY]
        )
        updates_df = build_draft(
            entries.get_latest_entries(valid_df), yearly_df, average
        )
        combined_df = matched_draft.rows.unionByName(updates_df)
        latest_df = get_latest_per_key(
            combined_df, ["employee_id"], entries.ENTRY_ORDER
        )
        append_change_log(
            commit,
            "payroll_draft",
            latest_df,
            ["employee_id"],
            matched_draft.batch_rows,
        )
        append_bucketed(commit, "quarantined_entries", invalid_df, "entry_id")

    stream_name = f"payroll_refresh_{run.year}_{run.month:02d}"
    return start_transactional_stream(
        keyed, warehouse, stream_name, init_tables, apply_batch, every
    )


def run_payroll_on_snapshot(
    repriced: Warehouse,
    source: TableSource,
    warehouse: Warehouse,
    run: PayRun,
    rules: Rules = DEFAULT_RULES,
    version: int | None = None,
) -> DataFrame:
    """Run payroll on a snapshot of the receipt lines while the repricing stream keeps running.

    Published versions are immutable, so the average and every employee's sales are computed from
    the same lines, and neither job blocks the other. The run first pins ``version`` (default:
    latest) in the payroll warehouse. A restart reuses the pinned version, so errors and payslips
    also stay consistent.

    Returns the run's stored payslips with two lineage columns: ``lines_version``, the snapshot
    version used, and ``through_seq``, the last change processed as of that snapshot.
    """
    payroll_snapshot = warehouse.snapshot()
    version_key, _ = get_step_marker(run, LINES_VERSION_KEY)
    pinned_snapshot = repriced.snapshot(
        payroll_snapshot.marks.get(version_key, version)
    )
    lines_source = DataFrameSource(receipt_lines=pinned_snapshot.read("receipt_lines"))
    if version_key not in payroll_snapshot.marks:
        with warehouse.commit(payroll_snapshot) as commit:
            commit.mark(version_key, pinned_snapshot.version)

    payroll_df = run_payroll(Layered(lines_source, source), warehouse, run, rules)
    lineage_columns = {
        "lines_version": F.lit(pinned_snapshot.version),
        "through_seq": F.lit(pinned_snapshot.marks[LAST_SEQ_KEY]).cast("bigint"),
    }
    current_run_df = payroll_df.filter(F.col("last_run_id") == run.run_id)
    return payroll.payroll_rows(current_run_df).withColumns(lineage_columns)
