"""Sales eligibility reports: threshold crossings, trailing-year eligibility and shortfalls."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates, literals, money
from tillbook.operators.running import (
    row_number,
    add_running_aggregates,
    cumulative_sum,
)
from tillbook.plans import sales
from tillbook.plans.payroll import sales_eligibility
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import TOTAL_TYPE
from tillbook.session import materialize


def eligibility_crossing(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the receipt that first made each employee eligible in the year before ``as_of``.

    Product returns can reverse eligibility, so ``still_eligible`` gives the year-end status.
    """
    amounts = materialize(
        sales.compute_period_amounts(
            sales.filter_prior_year_receipts(receipts, as_of.year), lines
        ).selectExpr(
            "employee_id",
            "issued_at",
            "receipt_id",
            f"CAST(amount AS {TOTAL_TYPE}) AS amount",
        )
    )
    employee_amounts = amounts.filter("employee_id IS NOT NULL")
    running_eligibility = (
        add_running_aggregates(
            employee_amounts,
            key=["employee_id"],
            order=["issued_at", "receipt_id"],
            like=employee_amounts,
            place=row_number(),
            sales_so_far=cumulative_sum("amount"),
        )
        .withColumn("sales", money.round_to_pesos("sales_so_far"))
        .transform(
            sales.attach_average,
            sales.with_average_receipt(sales.aggregate_sales(amounts)),
        )
        .transform(sales_eligibility, rules.sales_share)
    )
    crossings = running_eligibility.groupBy("employee_id").agg(
        F.expr("min_by(receipt_id, place) FILTER (WHERE eligible) AS receipt_id"),
        F.expr("min(issued_at) FILTER (WHERE eligible) AS issued_at"),
        F.expr("min_by(sales, place) FILTER (WHERE eligible) AS running_sales"),
        F.expr("min(place) FILTER (WHERE eligible) AS receipts_needed"),
        F.expr("max_by(eligible, place) AS still_eligible"),
    )
    employee_ids = employees.select("employee_id")
    return crossings.filter("receipts_needed IS NOT NULL").join(
        employee_ids, "employee_id"
    )


def compute_trailing_year_eligibility(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    pay_months: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute sales eligibility over the twelve months before each of ``pay_months``.

    Each pay month is given as its first day. Sales are pre-aggregated by month once, and each
    window then sums the monthly rows.
    """
    windows = [
        {"pay_month": month, "opens": month.replace(year=month.year - 1)}
        for month in pay_months
    ]
    date_filter = dates.in_time_range(
        "issued_at", min(window["opens"] for window in windows), max(pay_months)
    )
    monthly_sales = sales.aggregate_sales(
        sales.compute_period_amounts(receipts.filter(date_filter), lines).withColumn(
            "sales_month", dates.month_start("issued_at")
        ),
        "employee_id",
        "sales_month",
    )
    windowed_sales = monthly_sales.select(
        "*", literals.explode_parameters(windows, "pay_month: date, opens: date")
    )
    trailing_sales = materialize(
        sales.roll_up(
            windowed_sales.filter("sales_month >= opens AND sales_month < pay_month"),
            "employee_id",
            "pay_month",
        )
    )
    averages = sales.collect_averages(trailing_sales, "pay_month")
    thresholds = [
        {"pay_month": month, "average_receipt": averages[month]} for month in pay_months
    ]
    return (
        employees.select(
            "employee_id",
            literals.explode_parameters(
                thresholds, f"pay_month: date, average_receipt: {TOTAL_TYPE}"
            ),
        )
        .transform(sales.attach_sales, trailing_sales, ["employee_id", "pay_month"])
        .selectExpr("employee_id", "pay_month", "sales", "average_receipt")
        .transform(sales_eligibility, rules.sales_share)
    )


def gate_shortfall(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute how much more each seller must sell this year to be eligible next year.

    Sales and the average receipt cover 1 January through ``as_of``. ``sales_needed`` is the
    smallest qualifying whole amount, or null if there is none. Eligible sellers are excluded.
    """
    ytd_filter = dates.in_time_range(
        "issued_at", date(as_of.year, 1, 1), as_of + timedelta(days=1)
    )
    employee_sales = materialize(
        sales.aggregate_sales(
            sales.compute_period_amounts(receipts.filter(ytd_filter), lines),
            "employee_id",
        )
    )
    sales_needed_sql = f"floor(try_divide(average_receipt, {rules.sales_share:f})) + 1"
    return (
        employees.filter(f"employee_type = {rules.seller_type:d}")
        .transform(sales.attach_sales, employee_sales)
        .transform(
            sales.attach_average,
            sales.with_average_receipt(sales.roll_up(employee_sales)),
        )
        .transform(sales_eligibility, rules.sales_share)
        .filter("NOT eligible")
        .selectExpr(
            "employee_id",
            "sales",
            "average_receipt",
            f"CAST({sales_needed_sql} AS {TOTAL_TYPE}) AS sales_needed",
            f"CAST(sales_needed - sales AS {TOTAL_TYPE}) AS shortfall",
        )
    )
