"""Queries that compute, run and explain payroll."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import close, drill, retry
from tillbook.jobs import payroll as job
from tillbook.operators import lookups
from tillbook.plans import errors, payroll
from tillbook.plans.sql_functions import register_sql_functions
from tillbook.queries.defaults import DEFAULT_RUN, create_warehouse, read
from tillbook.reports import audits, payslips, what_if
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import PAYSLIP_AMOUNT_COLUMNS, columns
from tillbook.sources.tables import Folder, load_validated_source

SCENARIO_SHARES = tuple(map(Decimal, ["0.10", "0.17", "0.25", "0.50"]))
SCENARIO_ANCHOR_YEARS = (2024, 2025, 2026)
BUDGET_PCTS = tuple(map(Decimal, ["0.25", "0.5", "1"]))
RETRY_RUN = PayRun(year=2024, month=5, as_of=DEFAULT_RUN.as_of, run_id="retry-1")
CLOSE_RUNS = tuple(
    PayRun(2024, month, date(2024, month, last_day), f"close-{month}")
    for month, last_day in [(5, 31), (6, 30), (7, 31)]
)


def compute_payroll(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each employee's monthly pay: base salary plus seniority and education allowances."""
    return payroll.compute_payroll(_tables(spark, location), run, rules)


def payroll_trace(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down each employee's pay into service years, sales, eligibility, rates and amounts."""
    return _build_trace(spark, location, run, rules).selectExpr(
        "employee_id",
        "service_years",
        "sales",
        "average_receipt",
        "eligible",
        "seniority_status",
        "seniority_pct",
        "education_status",
        "education_pct",
        *PAYSLIP_AMOUNT_COLUMNS,
    )


def payroll_quarantine(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return payslips that exceed the payroll table's limits, untruncated, with the reason."""
    return job.screen_payslips(
        Folder(spark, location), create_warehouse(spark), run, rules
    )


def lookup_errors(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the run's failed rate lookups and their lookup values."""
    errors_df = errors.get_lookup_errors(_build_trace(spark, location, run, rules))
    return errors_df.selectExpr("employee_id", "routine", "error_code", "lookup_value")


def numbered_lookup_errors(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign failed lookups consecutive, deterministic IDs following the last ID in the error log."""
    errors_df = lookup_errors(spark, location, run, rules)
    numbered_df = errors.assign_error_ids(
        errors_df, *read(spark, location, "error_log"), ["employee_id"]
    )
    return numbered_df.selectExpr("error_id", *errors_df.columns)


def payroll_merge_preview(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Preview which of the period's rows the run would insert, update, skip or leave unchanged."""
    trace_df = _build_trace(spark, location, run, rules)
    return payroll.preview_merge(
        trace_df, *read(spark, location, "payroll"), run, rules
    )


def run_payroll(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run payroll and return the full payroll table."""
    payroll_df = job.run_payroll(
        Folder(spark, location), create_warehouse(spark), run, rules
    )
    return payroll_df.selectExpr(*columns("payroll"))


def payroll_error_log(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run payroll and return the full error log."""
    warehouse = create_warehouse(spark)
    job.run_payroll(Folder(spark, location), warehouse, run, rules)
    return warehouse.read("error_log")


def payroll_restart(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rerun_id: str = "june-2",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored totals after an interrupted run, its restart and a subsequent rerun."""
    warehouse_path = create_warehouse(spark).location
    return drill.run_restart_drill(
        Folder(spark, location), warehouse_path, run, rerun_id, rules
    )


def payroll_backfill(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the runs in `payroll_calls` and return all payroll rows with their last run ID."""
    return job.backfill(Folder(spark, location), create_warehouse(spark), rules)


def payroll_back_pay(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the amount owed or overpaid on each payslip recomputed by the backfill."""
    recomputed_df = payroll_backfill(spark, location, rules).filter(
        "last_run_id IS NOT NULL"
    )
    paid_df, employees_df = read(spark, location, "payroll", "employees")
    return payslips.back_pay(paid_df, recomputed_df, employees_df)


def retry_logged_errors(
    spark: SparkSession,
    location: str,
    earlier_run_id: str = "2024-05-a",
    retry_run: PayRun = RETRY_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Retry employees with errors in an earlier run using current data and report each outcome."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    return retry.retry_logged_errors(
        source, warehouse, earlier_run_id, retry_run, rules
    )


def month_end_close(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run payroll, the seller report and product changes in order and return the control totals."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    return close.month_end_close(source, warehouse, run, rules, whole_feed=True)


def consecutive_closes(
    spark: SparkSession,
    location: str,
    closes: Sequence[PayRun] = CLOSE_RUNS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run month-end closes in order on one warehouse and return the control totals after each."""
    source = load_validated_source(Folder(spark, location), *close.INPUT_TABLES)
    warehouse = create_warehouse(spark)
    totals_dfs = [
        close.month_end_close(source, warehouse, run, rules).selectExpr(
            f"{run.month:d} AS close_month", "*"
        )
        for run in closes
    ]
    return reduce(DataFrame.union, totals_dfs)


def payroll_rule_scenarios(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    shares: Sequence[Decimal] = SCENARIO_SHARES,
    anchor_years: Sequence[int] = SCENARIO_ANCHOR_YEARS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the payroll cost for each combination of sales share and seniority anchor year."""
    return what_if.evaluate_rule_scenarios(
        _tables(spark, location), run, shares, anchor_years, rules
    )


def seniority_budget_share(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    budget_pcts: Sequence[Decimal] = BUDGET_PCTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the highest sales share that keeps total seniority allowances within each budget."""
    return what_if.find_max_shares_within_budget(
        _tables(spark, location), run, budget_pcts, rules
    )


def full_name(spark: SparkSession, location: str) -> DataFrame:
    """Return each employee's full name as printed on the payslip."""
    names_df = payroll.full_name(*read(spark, location, "employees"))
    return names_df.select("employee_id", "employee_name")


def service_years(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each employee's years of service."""
    service_years_df = payroll.service_years(
        *read(spark, location, "employees"), rules.anchor_year
    )
    return service_years_df.select("employee_id", "service_years")


def sales_eligibility(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each employee's sales eligibility with the sales and average receipt it is based on."""
    tables = read(spark, location, "receipts", "receipt_lines", "employees")
    eligibility_df = payroll.sales_eligibility(
        payroll.compute_employee_sales(*tables, [run]), rules.sales_share
    )
    return eligibility_df.select("employee_id", "sales", "average_receipt", "eligible")


def seniority_allowance(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each employee's seniority rate and allowance after the sales eligibility check."""
    trace_df = _build_trace(spark, location, run, rules)
    return trace_df.select(
        "employee_id", "eligible", "seniority_pct", "seniority_allowance"
    )


def education_allowance(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each employee's education rate and the allowance payable under their health plan."""
    employees_df, rates_df = read(spark, location, "employees", "education_rates")
    allowance_df = payroll.education_allowance(
        employees_df, rates_df, rules.public_health_code
    )
    return allowance_df.select(
        "employee_id", "health_code", "education_pct", "education_allowance"
    )


def gross_pay(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return gross pay by employee ID, without any personal data."""
    return _build_trace(spark, location, run, rules).select("employee_id", "gross_pay")


def band_lookup(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up each employee's seniority rate; exactly one band must match their service years."""
    employees_df, bands_df = read(spark, location, "employees", "seniority_bands")
    service_years_df = payroll.service_years(employees_df, rules.anchor_year)
    result_df = lookups.band_lookup(service_years_df, bands_df, "service_years")
    return result_df.selectExpr(
        "employee_id", "service_years", "match_count", "status", "pct"
    )


def key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up each employee's education rate; exactly one row must match their education code."""
    employees_df, rates_df = read(spark, location, "employees", "education_rates")
    result_df = lookups.key_lookup(employees_df, rates_df, "education_code")
    return result_df.selectExpr(
        "employee_id", "education_code", "match_count", "status", "pct"
    )


def rate_table_audit(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find rate table gaps, overlaps and null rates that affect employees before payroll runs."""
    tables = read(spark, location, "employees", "seniority_bands", "education_rates")
    return audits.audit_rate_tables(*tables, rules)


def sql_functions(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the average receipt and both rates per employee using the registered SQL functions."""
    receipts_df, lines_df, employees_df, bands_df, rates_df = read(
        spark, location, *payroll.INPUTS
    )
    register_sql_functions(receipts_df, lines_df, bands_df, rates_df)
    return spark.sql(
        """SELECT employee_id,
                  average_receipt(:as_of) AS average_receipt,
                  seniority_pct(:anchor_year - year(hire_date)) AS seniority_pct,
                  education_pct(education_code) AS education_pct
           FROM {employees}""",
        args={"as_of": run.as_of, "anchor_year": rules.anchor_year},
        employees=employees_df,
    )


def _tables(spark: SparkSession, location: str) -> payroll.PayrollTables:
    return payroll.PayrollTables.load(Folder(spark, location))


def _build_trace(
    spark: SparkSession, location: str, run: PayRun, rules: Rules
) -> DataFrame:
    return payroll.build_payroll_trace(_tables(spark, location), [run], rules)
