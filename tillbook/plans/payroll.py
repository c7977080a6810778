"""Compute monthly pay: base salary, a seniority allowance conditional on sales, and an education
allowance conditional on health plan.

:func:`build_payroll_trace` builds one wide row per employee and run, with every intermediate
value in the pay calculation. Payslips, errors and what-if reports are all derived from that trace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import literals, money, text
from tillbook.operators.lookups import band_lookup, key_lookup
from tillbook.plans import sales
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import MONEY_TYPE, PAYSLIP_AMOUNT_COLUMNS, RATE_TYPE, columns
from tillbook.session import materialize
from tillbook.sources.tables import TableSource, load_tables

INPUTS = (
    "receipts",
    "receipt_lines",
    "employees",
    "seniority_bands",
    "education_rates",
)

_RUN_FIELDS = (
    "run_no: int, run_id: string, year: int, month: int, "
    "sales_year: bigint, average_receipt: decimal(28,2)"
)


@dataclass(frozen=True)
class PayrollTables:
    """Input tables for the payroll calculation."""

    receipts: DataFrame
    receipt_lines: DataFrame
    employees: DataFrame
    seniority_bands: DataFrame
    education_rates: DataFrame

    @classmethod
    def load(cls, source: TableSource) -> "PayrollTables":
        """Load and validate all five input tables."""
        return cls(*load_tables(source, *INPUTS))


def compute_employee_sales(
    receipts: DataFrame, lines: DataFrame, employees: DataFrame, runs: Sequence[PayRun]
) -> DataFrame:
    """Return one row per employee and run, with the applicable ``sales`` and ``average_receipt``.

    The sales tables are read once, regardless of the number of runs.
    """
    years = {year for run in runs for year in (run.sales_year, run.average_year)}
    yearly_sales = materialize(
        sales.compute_yearly_employee_sales(receipts, lines, years)
    )
    averages = sales.collect_averages(yearly_sales, "sales_year")
    return compute_employee_sales_from_totals(employees, yearly_sales, runs, averages)


def compute_employee_sales_from_totals(
    employees: DataFrame,
    yearly_sales: DataFrame,
    runs: Sequence[PayRun],
    averages: Mapping[int, Decimal | None],
) -> DataFrame:
    """Build :func:`compute_employee_sales` rows from precomputed yearly sales and averages.

    ``run_no`` is the index into ``runs``.
    """
    run_params = [
        {
            "run_no": run_no,
            "run_id": run.run_id,
            "year": run.year,
            "month": run.month,
            "sales_year": run.sales_year,
            "average_receipt": averages[run.average_year],
        }
        for run_no, run in enumerate(runs)
    ]
    employee_runs_df = employees.select(
        "*", literals.explode_parameters(run_params, _RUN_FIELDS)
    )
    return sales.attach_sales(
        employee_runs_df, yearly_sales, on=["employee_id", "sales_year"]
    )


def service_years(employees: DataFrame, anchor_year: int | str) -> DataFrame:
    """Add ``service_years``: the anchor year minus the hire year, which may be negative.

    ``anchor_year`` is either a number or a column name.
    """
    return employees.selectExpr(
        "*", f"{anchor_year} - year(hire_date) AS service_years"
    )


def full_name(employees: DataFrame) -> DataFrame:
    """Add ``employee_name``: the three name parts as entered, always with both separator spaces."""
    name_col = text.join_name_parts("first_name", "paternal_name", "maternal_name")
    return employees.withColumn("employee_name", name_col)


def sales_eligibility(standing: DataFrame, share: Decimal | str) -> DataFrame:
    """Add ``eligible``: whether the employee passes the sales threshold for the given ``share``."""
    return standing.withColumn(
        "eligible", money.exceeds_average("sales", "average_receipt", share)
    )


def seniority_allowance(staff: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the seniority rate and allowance. The lookup is ``SKIPPED`` for ineligible employees."""
    eligibility_overrides = {
        "seniority_status": F.expr("IF(eligible, seniority_status, 'SKIPPED')"),
        "seniority_pct": F.expr(f"IF(eligible, seniority_pct, CAST(0 AS {RATE_TYPE}))"),
    }
    return (
        band_lookup(staff, bands, "service_years", prefix="seniority_")
        .withColumns(eligibility_overrides)
        .withColumn(
            "seniority_allowance", money.percent_of("base_salary", "seniority_pct")
        )
    )


def education_allowance(
    staff: DataFrame, rates: DataFrame, health_code: int
) -> DataFrame:
    """Add the education rate for all employees, and the allowance for those on ``health_code``."""
    is_eligible = F.expr(f"health_code = {health_code:d}")
    allowance = F.when(
        is_eligible, money.percent_of("base_salary", "education_pct")
    ).otherwise(0)
    with_rates_df = key_lookup(staff, rates, "education_code", prefix="education_")
    return with_rates_df.withColumn("education_allowance", allowance)


def gross_pay(staff: DataFrame) -> DataFrame:
    """Add ``gross_pay`` and cast the amounts to the payslip's money type.

    An amount that overflows the type becomes null instead of failing the run. ``exact_gross``
    keeps the exact sum, which :func:`split_quarantined_rows` uses to detect the row.
    """
    cast_columns = {
        "seniority_allowance": F.expr(f"try_cast(seniority_allowance AS {MONEY_TYPE})"),
        "education_allowance": F.expr(f"try_cast(education_allowance AS {MONEY_TYPE})"),
        "gross_pay": F.expr(f"try_cast(exact_gross AS {MONEY_TYPE})"),
    }
    return staff.selectExpr(
        "*", "base_salary + seniority_allowance + education_allowance AS exact_gross"
    ).withColumns(cast_columns)


def pay_amounts(staff: DataFrame, tables: PayrollTables, rules: Rules) -> DataFrame:
    """Add rates, allowances and gross pay to rows that have ``service_years`` and ``eligible``."""
    return (
        staff.transform(seniority_allowance, tables.seniority_bands)
        .transform(
            education_allowance, tables.education_rates, rules.public_health_code
        )
        .transform(gross_pay)
    )


def apply_pay_rules(
    standing: DataFrame, tables: PayrollTables, rules: Rules
) -> DataFrame:
    """Transform :func:`compute_employee_sales` rows into trace rows."""
    return (
        standing.transform(full_name)
        .transform(service_years, rules.anchor_year)
        .transform(sales_eligibility, rules.sales_share)
        .transform(pay_amounts, tables, rules)
    )


def build_payroll_trace(
    tables: PayrollTables, runs: Sequence[PayRun], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all pay calculation values per employee and run, regardless of employee type."""
    employee_sales_df = compute_employee_sales(
        tables.receipts, tables.receipt_lines, tables.employees, runs
    )
    return apply_pay_rules(employee_sales_df, tables, rules)


def payroll_rows(trace: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the payslip columns from the trace, followed by any extra SQL expressions."""
    return trace.selectExpr(*columns("payroll"), *extra_exprs)


def compute_payroll(
    tables: PayrollTables, run: PayRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one payslip per employee for the run's period."""
    return payroll_rows(build_payroll_trace(tables, [run], rules))


def quarantine_reason(rules: Rules) -> Column:
    """Return the reason a trace row cannot be written to the payroll table, or null if it can."""
    return F.expr(
        f"""CASE WHEN length(employee_name) > {rules.max_name_length:d} THEN 'NAME_TOO_LONG'
                 WHEN abs(exact_gross) >= {rules.gross_limit:f} THEN 'AMOUNT_TOO_LARGE' END"""
    )


def split_quarantined_rows(
    trace: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split the trace into valid rows and quarantined rows, adding a ``reason`` to the latter."""
    validated_df = trace.withColumn("reason", quarantine_reason(rules))
    return validated_df.filter("reason IS NULL").drop("reason"), validated_df.filter(
        "reason IS NOT NULL"
    )


def preview_merge(
    trace: DataFrame, payroll: DataFrame, run: PayRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview how merging the trace would change each employee's stored payslip for the period."""
    payslip_struct = f"struct(employee_name, {', '.join(PAYSLIP_AMOUNT_COLUMNS)})"
    computed_df = trace.withColumn("reason", quarantine_reason(rules)).selectExpr(
        "employee_id", "reason", f"{payslip_struct} AS computed"
    )
    stored_df = payroll.filter(
        f"year = {run.year:d} AND month = {run.month:d}"
    ).selectExpr("employee_id", f"{payslip_struct} AS stored")
    return computed_df.join(stored_df, "employee_id", "full").selectExpr(
        "employee_id",
        """CASE WHEN computed IS NULL THEN 'KEPT'
                WHEN reason IS NOT NULL THEN 'SKIPPED'
                WHEN stored IS NULL THEN 'INSERTED'
                WHEN computed <=> stored THEN 'UNCHANGED'
                ELSE 'UPDATED' END AS merge_action""",
        "stored.gross_pay AS stored_gross",
        "computed.gross_pay AS computed_gross",
        f"try_cast(computed.gross_pay - stored.gross_pay AS {MONEY_TYPE}) AS gross_change",
    )
