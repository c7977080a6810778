"""Queries on the stored payroll and error log."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.defaults import read
from tillbook.reports import audits, payslips
from tillbook.rules import DEFAULT_RULES, Rules


def payroll_for_type(
    spark: SparkSession, location: str, employee_type: int = DEFAULT_RULES.seller_type
) -> DataFrame:
    """Return stored payslips for employees currently of the given type (sellers by default)."""
    return payslips.filter_by_employee_type(
        *read(spark, location, "payroll", "employees"), employee_type
    )


def seller_report(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stored payslips for current sellers, numbered in order of period and employee."""
    return payslips.seller_report(*read(spark, location, "payroll", "employees"), rules)


def payroll_cost_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up payroll costs by period and employee type, with monthly, yearly and grand totals."""
    return payslips.roll_up_payroll_costs(
        *read(spark, location, "payroll", "employees")
    )


def payroll_year_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return every stored payslip with the employee's year-to-date totals."""
    return payslips.add_year_to_date_totals(*read(spark, location, "payroll"))


def payroll_variance(spark: SparkSession, location: str) -> DataFrame:
    """Find payslips with a null amount, a sum mismatch, or a month-over-month change above 10%."""
    return payslips.find_payslip_anomalies(*read(spark, location, "payroll"))


def payroll_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find ranges of consecutive months in which a current employee has no stored payslip."""
    return payslips.find_payslip_gaps(*read(spark, location, "payroll", "employees"))


def recurring_errors(spark: SparkSession, location: str) -> DataFrame:
    """Find employees with the same error logged in multiple runs."""
    return audits.recurring_errors(*read(spark, location, "error_log"))
