"""Reprocess an earlier payroll run's errors after the source data has been corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs import payroll
from tillbook.plans import errors
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.session import materialize
from tillbook.sources.tables import (
    DataFrameSource,
    Layered,
    TableSource,
    load_validated_source,
)
from tillbook.sources.warehouse import Warehouse


def retry_logged_errors(
    source: TableSource,
    warehouse: Warehouse,
    earlier_run_id: str,
    run: PayRun,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rerun payroll for employees with errors in the earlier run and return their outcomes.

    Their payslips are upserted and new errors are logged as in a normal run. All other payslips
    are unchanged. ``outcome`` is ``NOT_EMPLOYED``, ``SKIPPED`` (the new payslip cannot be stored),
    ``STILL_FAILING`` or ``RESOLVED``. Restarting with the same run id returns the same result.
    """
    source = load_validated_source(source, *payroll.INPUTS)
    initial_tables = Layered(payroll.get_initial_snapshot(warehouse, run), source)
    affected_df = materialize(
        initial_tables.read("error_log")
        .filter((F.col("run_id") == earlier_run_id) & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.expr("count(*) AS old_errors"))
    )
    retry_source = DataFrameSource(
        employees=source.read("employees").join(affected_df, "employee_id", "left_semi")
    )
    trace_df = payroll.run_pending_steps(
        Layered(retry_source, source), warehouse, [run], rules
    )

    failures_df = (
        errors.get_run_errors(trace_df, rules)
        .groupBy("employee_id")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("bool_or(routine = 'payroll') AS skipped"),
        )
    )

    def read_gross_pay(tables: TableSource | Warehouse, alias: str) -> DataFrame:
        period_df = tables.read("payroll").filter(
            f"year = {run.year:d} AND month = {run.month:d}"
        )
        return period_df.selectExpr("employee_id", f"gross_pay AS {alias}")

    return (
        affected_df.join(
            trace_df.selectExpr("employee_id", "true AS employed"),
            "employee_id",
            "left",
        )
        .join(failures_df, "employee_id", "left")
        .join(read_gross_pay(initial_tables, "gross_before"), "employee_id", "left")
        .join(read_gross_pay(warehouse, "gross_after"), "employee_id", "left")
        .selectExpr(
            "employee_id",
            "old_errors",
            "coalesce(failures, 0) AS new_errors",
            """CASE WHEN employed IS NULL THEN 'NOT_EMPLOYED'
                    WHEN skipped THEN 'SKIPPED'
                    WHEN failures > 0 THEN 'STILL_FAILING'
                    ELSE 'RESOLVED' END AS outcome""",
            "gross_before",
            "gross_after",
        )
    )
