"""Month-end close job: run payroll, build the seller report, then apply product changes."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.jobs import catalog, payroll
from tillbook.jobs.ledger import CachedLedger
from tillbook.reports.payslips import seller_report
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import TOTAL_TYPE
from tillbook.sources.tables import TableSource, load_validated_source
from tillbook.sources.warehouse import Commit, Snapshot, Warehouse

INPUT_TABLES = (*payroll.INPUTS, "products", "product_changes")

# Maps each output table to the column summed for its control amount.
CONTROL_AMOUNT_COLUMNS = {
    "payroll": "gross_pay",
    "error_log": None,
    "seller_report": "gross_pay",
    "products": "unit_price",
    "rejected_changes": None,
    "receipt_lines": "line_total",
}


def month_end_close(
    source: TableSource,
    warehouse: Warehouse,
    run: PayRun,
    rules: Rules = DEFAULT_RULES,
    *,
    whole_feed: bool = False,
) -> DataFrame:
    """Run payroll, the seller report and the product changes, and return their control totals.

    Each close starts from the products and receipt lines written by previous closes. Payroll runs
    first, so it sees their repricing but not that of the current close. The change feed is read
    from where the previous close stopped up to the first change made after the month, or to the
    end if ``whole_feed`` is set.

    Each stage commits its own completion marker, so repeating the call after a failure resumes
    from the unfinished stage.
    """
    source = load_validated_source(source, *INPUT_TABLES)
    if payroll.has_pending_steps(warehouse.snapshot(), [run]):
        initial_snapshot = payroll.get_initial_snapshot(warehouse, run)
        payroll.run_pending_steps(
            catalog.overlay_warehouse_tables(initial_snapshot, source),
            warehouse,
            [run],
            rules,
        )

    if payroll.get_pending_runs(
        snapshot := warehouse.snapshot(), "seller_report", [run]
    ):
        with warehouse.commit(snapshot) as commit:
            report_df = seller_report(
                snapshot.read("payroll"), source.read("employees"), rules
            )
            commit.replace("seller_report", report_df)
            commit.mark(*payroll.get_step_marker(run, "seller_report"))

    if payroll.get_pending_runs(
        snapshot := warehouse.snapshot(), "product_changes", [run]
    ):
        ledger_cache = CachedLedger(source.read("receipts"), run.as_of)
        cutoff_run = None if whole_feed else run
        read_cached_ledger = partial(ledger_cache.read, snapshot)
        with warehouse.commit(snapshot) as commit:
            result = catalog.stage_feed_results(
                commit, source, run.as_of, rules, cutoff_run, read_cached_ledger
            )
            commit.mark(*payroll.get_step_marker(run, "product_changes"))
        if result:
            ledger_cache.store(warehouse, snapshot.version + 1, result.ledger_after())
    return compute_control_totals(warehouse.snapshot())


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each output table's row count and control amount, skipping a missing error log."""
    totals = [
        snapshot.read(table).agg(
            F.expr(f"'{table}' AS output_name"),
            F.expr("count(*) AS row_count"),
            (
                money.total(amount_col) if amount_col else F.lit(None).cast(TOTAL_TYPE)
            ).alias("amount"),
        )
        for table, amount_col in CONTROL_AMOUNT_COLUMNS.items()
        if snapshot.has(table) or table != "error_log"
    ]
    return reduce(DataFrame.union, totals)
