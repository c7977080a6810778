"""Reports on the stored payroll. Amounts are taken as stored; nothing is recomputed."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates, money
from tillbook.operators.joins import join_lookup
from tillbook.operators.mutations import union_by_name
from tillbook.operators.running import (
    last_preceding,
    row_number,
    add_running_aggregates,
    sort_with_row_number,
    cumulative_sum,
)
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import PAYSLIP_AMOUNT_COLUMNS, PAYSLIP_KEY, TOTAL_TYPE, columns

_AMOUNT_ALIASES = dict(
    zip(
        PAYSLIP_AMOUNT_COLUMNS, ["base", "seniority", "education", "gross"], strict=True
    )
)


def filter_by_employee_type(
    payroll: DataFrame, employees: DataFrame, employee_type: int
) -> DataFrame:
    """Return payslips from all periods for employees whose current type is ``employee_type``."""
    employee_ids = employees.filter(f"employee_type = {employee_type:d}").select(
        "employee_id"
    )
    return join_lookup(payroll, employee_ids, "employee_id").selectExpr(
        *payroll.columns
    )


def number_seller_payslips(
    payroll: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sort sellers' payslips by year, month and employee, and add a ``row_no`` column."""
    seller_payslips = filter_by_employee_type(payroll, employees, rules.seller_type)
    numbered = sort_with_row_number(seller_payslips, PAYSLIP_KEY, "row_no")
    return numbered.selectExpr("row_no", *columns("payroll"))


def seller_report(
    payroll: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sellers' payslips, numbered and sorted by year, month and employee."""
    return number_seller_payslips(payroll, employees, rules)


def roll_up_payroll_costs(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate payroll by period and current employee type, by month, by year and overall.

    Coarser grains are rolled up from the finest. An employee has at most one payslip per month,
    so only the yearly and grand totals need a distinct employee count.
    """
    employee_types = employees.select("employee_id", "employee_type")
    sum_exprs = [
        F.expr(f"sum({amount}) AS {amount}") for amount in PAYSLIP_AMOUNT_COLUMNS
    ]
    costs = (
        join_lookup(
            payroll.drop("employee_name"), employee_types, "employee_id", "left"
        )
        .groupBy("year", "month", "employee_type")
        .agg(F.expr("count(*) AS payslips"), *sum_exprs)
        .selectExpr(
            """stack(4,
                'TYPE', year, month, employee_type, payslips,
                'MONTH', year, month, NULL, payslips,
                'YEAR', year, NULL, NULL, NULL,
                'ALL', NULL, NULL, NULL, NULL
            ) AS (grain, year, month, employee_type, people)""",
            "payslips",
            *PAYSLIP_AMOUNT_COLUMNS,
        )
    )
    distinct_employees = (
        payroll.selectExpr(
            "employee_id", "stack(2, 'YEAR', year, 'ALL', NULL) AS (grain, year)"
        )
        .distinct()
        .selectExpr("grain", "year", "1L AS people")
    )
    # A placeholder row ensures a grand total for an empty payroll without affecting the sums.
    placeholder = payroll.sparkSession.sql("SELECT 'ALL' AS grain")
    return (
        union_by_name(costs, distinct_employees, placeholder)
        .groupBy("grain", "year", "month", "employee_type")
        .agg(
            F.expr("coalesce(sum(payslips), 0) AS payslips"),
            F.expr("coalesce(sum(people), 0) AS people"),
            *(
                money.total(name).alias(f"{alias}_total")
                for name, alias in _AMOUNT_ALIASES.items()
            ),
        )
    )


def add_year_to_date_totals(payroll: DataFrame) -> DataFrame:
    """Return each payslip with the employee's year-to-date totals."""
    ytd_sums = {
        f"{alias}_ytd": cumulative_sum(name) for name, alias in _AMOUNT_ALIASES.items()
    }
    totals = add_running_aggregates(
        payroll,
        key=["employee_id", "year"],
        order=["month"],
        like=payroll,
        months_paid=row_number(),
        **ytd_sums,
    )
    return totals.selectExpr(
        "employee_id",
        "year",
        "month",
        "gross_pay",
        "CAST(months_paid AS INT) AS months_paid",
        *(f"CAST({name} AS {TOTAL_TYPE}) AS {name}" for name in ytd_sums),
    )


def find_payslip_anomalies(
    payroll: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find payslips with a null amount, a sum mismatch or a large month-over-month change.

    A change in gross pay is large if it strictly exceeds ``tolerance`` times the previous amount.
    """
    with_period = payroll.withColumn(
        "period",
        F.when(F.expr("month BETWEEN 1 AND 12"), dates.month_index("year", "month")),
    )
    with_previous = add_running_aggregates(
        with_period,
        key=["employee_id"],
        order=["year", "month"],
        like=with_period,
        earlier=last_preceding("IF(period IS NULL, NULL, struct(period, gross_pay))"),
    )
    return with_previous.selectExpr(
        "employee_id",
        "year",
        "month",
        "gross_pay",
        "IF(earlier.period = period - 1, earlier.gross_pay, NULL) AS previous_gross",
        f"{' OR '.join(f'{amount} IS NULL' for amount in PAYSLIP_AMOUNT_COLUMNS)} AS missing_amount",
        "(gross_pay != base_salary + seniority_allowance + education_allowance) IS TRUE"
        " AS sum_mismatch",
        f"(abs(gross_pay - previous_gross) > {tolerance:f} * abs(previous_gross)) IS TRUE"
        " AS big_change",
    ).filter("missing_amount OR sum_mismatch OR big_change")


def find_payslip_gaps(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Find ranges of months in which a current employee was due a payslip but has none.

    Payslips are due from the hire month onward, within the date range of the stored payroll.
    Gaps are detected before each paid month and before a sentinel month just past that range,
    which avoids generating a calendar of expected months.
    """
    paid_periods = payroll.filter(
        "month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999"
    ).select("employee_id", dates.month_index("year", "month").alias("period"))
    min_period, max_period = paid_periods.selectExpr(
        "min(period)", "max(period)"
    ).first()
    sentinels = employees.select(
        "employee_id", (F.lit(max_period).cast("bigint") + 1).alias("period")
    )
    gap_ends = add_running_aggregates(
        paid_periods.unionByName(sentinels),
        key=["employee_id"],
        order=["period"],
        like=paid_periods,
        previous=last_preceding("period"),
    ).filter("previous IS NULL OR previous < period - 1")

    hire_period = dates.month_index("year(hire_date)", "month(hire_date)")
    first_due_periods = employees.select(
        "employee_id", F.greatest(hire_period, F.lit(min_period)).alias("due_from")
    )
    return (
        gap_ends.join(first_due_periods, "employee_id")
        .selectExpr(
            "employee_id", "greatest(previous + 1, due_from) AS start", "period AS stop"
        )
        .filter("start < stop")
        .select(
            "employee_id",
            dates.month_start_from_index("start").alias("first_month"),
            dates.month_start_from_index("stop - 1").alias("last_month"),
            F.expr("CAST(stop - start AS INT) AS missing_months"),
        )
    )


def back_pay(before: DataFrame, after: DataFrame, employees: DataFrame) -> DataFrame:
    """Return payslips whose gross pay differs between two payroll snapshots, with a ``status``.

    ``BEFORE_HIRE`` marks a period before the employee's hire month, and ``AMOUNT_UNKNOWN`` a
    payslip whose gross pay is now null. ``back_pay`` is null for both. Otherwise it is the amount
    due minus the amount paid, treating a missing payslip or amount as zero, and the status is
    ``OWED``, ``OVERPAID`` or ``EVEN``.
    """
    paid = before.selectExpr(*PAYSLIP_KEY, "gross_pay AS gross_paid")
    hire_period = dates.month_index("year(hire_date)", "month(hire_date)")
    owed_sql = "gross_due - coalesce(gross_paid, 0)"
    return (
        after.selectExpr(*PAYSLIP_KEY, "gross_pay AS gross_due")
        .join(paid, PAYSLIP_KEY, "left")
        .filter("NOT gross_due <=> gross_paid")
        .join(employees.select("employee_id", "hire_date"), "employee_id", "left")
        .withColumn("before_hire", dates.month_index("year", "month") < hire_period)
        .selectExpr(
            *PAYSLIP_KEY,
            "gross_due",
            "gross_paid",
            f"CAST(IF(before_hire, NULL, {owed_sql}) AS {TOTAL_TYPE}) AS back_pay",
            f"""CASE WHEN before_hire THEN 'BEFORE_HIRE'
                     WHEN gross_due IS NULL THEN 'AMOUNT_UNKNOWN'
                     WHEN {owed_sql} > 0 THEN 'OWED'
                     WHEN {owed_sql} < 0 THEN 'OVERPAID'
                     ELSE 'EVEN' END AS status""",
        )
    )
