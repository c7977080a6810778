"""Queries on receipts and receipt lines."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import sales
from tillbook.queries.defaults import DEFAULT_RUN, read
from tillbook.reports import audits, estimates, gate
from tillbook.reports import sales as reports
from tillbook.rules import DEFAULT_RULES, PayRun, Rules

QUANTILE_LEVELS = tuple(map(Decimal, ["0.10", "0.25", "0.50", "0.75", "0.90", "0.99"]))

_SALES_TABLES = ("receipts", "receipt_lines")
_SALES_AND_EMPLOYEE_TABLES = (*_SALES_TABLES, "employees")


def prior_year_receipts(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Return the receipts issued in the year before the payroll year."""
    return sales.filter_prior_year_receipts(
        *read(spark, location, "receipts"), run.year
    )


def sales_lines(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Return the receipt lines underlying prior-year sales, with their seller and timestamp."""
    receipts, lines = read(spark, location, *_SALES_TABLES)
    return sales.join_lines_to_receipts(
        sales.filter_prior_year_receipts(receipts, run.year), lines
    )


def annual_sales(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Return total sales for the prior year."""
    return sales.compute_annual_sales(*read(spark, location, *_SALES_TABLES), run.as_of)


def receipt_count(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Count distinct prior-year receipts, including those with no lines."""
    return sales.receipt_count(*read(spark, location, "receipts"), run.as_of)


def average_receipt(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Last year's average sale per receipt, which sets the sales gate and the repricing rule."""
    return sales.average_receipt(*read(spark, location, *_SALES_TABLES), run.as_of)


def employee_sales(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Return each employee's receipt count and rounded sales for the year before the payroll year."""
    receipts, lines, employees = read(spark, location, *_SALES_AND_EMPLOYEE_TABLES)
    sales_by_employee = sales.employee_sales(receipts, lines, run.year)
    return sales.attach_sales(employees.select("employee_id"), sales_by_employee)


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales and average receipt, with the year-to-date average.

    The year-to-date average determines next year's eligibility threshold.
    """
    return reports.monthly_sales(*read(spark, location, *_SALES_TABLES))


def top_sellers_by_month(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten sellers for each month."""
    return reports.rank_top_sellers_by_month(
        *read(spark, location, *_SALES_AND_EMPLOYEE_TABLES), rules=rules
    )


def product_sales_share(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Rank products by prior-year sales to show where repricing would most affect the average."""
    return reports.compute_product_sales_share(
        *read(spark, location, *_SALES_TABLES), run.average_year
    )


def sales_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the duplicates, nulls and orphaned rows that silently distort sales figures."""
    return audits.audit_sales_integrity(
        *read(spark, location, *_SALES_AND_EMPLOYEE_TABLES, "products")
    )


def eligibility_crossing(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the prior-year receipt that first put each employee over the eligibility threshold."""
    return gate.eligibility_crossing(
        *read(spark, location, *_SALES_AND_EMPLOYEE_TABLES), run.as_of, rules
    )


def trailing_year_eligibility(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return trailing 12-month eligibility for each month from January through the run's month."""
    months = [date(run.year, month, 1) for month in range(1, run.month + 1)]
    return gate.compute_trailing_year_eligibility(
        *read(spark, location, *_SALES_AND_EMPLOYEE_TABLES), months, rules
    )


def gate_shortfall(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the sales each seller still needs this year to earn next year's seniority allowance."""
    return gate.gate_shortfall(
        *read(spark, location, *_SALES_AND_EMPLOYEE_TABLES), run.as_of, rules
    )


def approx_distinct_sales(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct receipts, selling employees and products per month and per year."""
    return estimates.estimate_distinct_counts(*read(spark, location, *_SALES_TABLES))


def receipt_total_quantiles(
    spark: SparkSession, location: str, levels: Sequence[Decimal] = QUANTILE_LEVELS
) -> DataFrame:
    """Return yearly quantiles of receipt totals, to compare the average with a typical receipt."""
    return estimates.receipt_total_quantiles(
        *read(spark, location, *_SALES_TABLES), levels
    )


def frequent_products(spark: SparkSession, location: str) -> DataFrame:
    """Find products on at least 0.2% of all lines, where a price change rewrites the most rows."""
    return estimates.frequent_products(*read(spark, location, "receipt_lines"))


def average_receipt_estimate(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each year's average receipt from a 10% sample of its receipts."""
    return estimates.average_receipt_estimate(*read(spark, location, *_SALES_TABLES))
