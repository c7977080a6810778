"""What-if analysis of payroll costs under alternative rules or sales data."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import literals, money
from tillbook.operators.running import add_running_aggregates, cumulative_sum
from tillbook.plans import payroll
from tillbook.plans.payroll import PayrollTables
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE
from tillbook.session import run_concurrently

SHARE_STEPS = 10_000

_SCENARIO_FIELDS = "sales_share: decimal(5,4), anchor_year: int"


def evaluate_rule_scenarios(
    tables: PayrollTables,
    run: PayRun,
    shares: Sequence[Decimal],
    anchor_years: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the payroll cost for each combination of sales share and seniority anchor year.

    Sales are read once. All scenarios for an employee are evaluated in the same task, so only
    partial aggregates are shuffled.
    """
    param_grid = [
        {"sales_share": share, "anchor_year": year}
        for share, year in product(shares, anchor_years)
    ]
    scenarios = literals.explode_parameters(param_grid, _SCENARIO_FIELDS)
    scenario_pay = (
        _compute_sales_standing(tables, run)
        .select("*", scenarios)
        .transform(payroll.service_years, "anchor_year")
        .transform(payroll.sales_eligibility, "sales_share")
        .transform(payroll.pay_amounts, tables, rules)
    )
    # Placeholder rows keep every scenario, even with no employees, without affecting the totals.
    placeholders = tables.employees.sparkSession.range(1).select(scenarios)
    return (
        scenario_pay.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("sales_share", "anchor_year")
        .agg(
            F.expr("count_if(eligible) AS eligible_employees"),
            F.expr(
                "count_if(eligible AND seniority_status != 'OK') AS seniority_errors"
            ),
            money.total("seniority_allowance").alias("seniority_total"),
            money.total("exact_gross").alias("gross_total"),
        )
    )


def compute_costs_by_share(
    tables: PayrollTables, run: PayRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the seniority allowance cost at every sales share from 0 to 1, in steps of 0.0001.

    The eligibility check is linear in the share, so it changes at most once per employee: at the
    step where their share of sales crosses the average receipt. A cumulative sum of those changes
    gives the cost of every share in one pass. It does not assume that cost increases with the
    share, which may not hold with negative amounts.
    """
    potential_allowances = (
        _compute_sales_standing(tables, run)
        .transform(payroll.service_years, rules.anchor_year)
        .withColumn("eligible", F.lit(True))
        .transform(payroll.seniority_allowance, tables.seniority_bands)
        .withColumn(
            "at_none", money.exceeds_average("sales", "average_receipt", Decimal(0))
        )
        .withColumn(
            "at_all", money.exceeds_average("sales", "average_receipt", Decimal(1))
        )
    )
    # The comparison is strict: eligibility is gained one step after a tie, but lost at the tie.
    scaled_average_sql = f"abs(average_receipt) * {SHARE_STEPS}"
    eligibility_deltas = potential_allowances.selectExpr(
        "seniority_allowance",
        f"""stack(2,
            0L, IF(at_none, 1, 0),
            ({scaled_average_sql} - IF(at_all, 0, 1)) DIV nullif(abs(sales), 0) + 1, int(at_all) - int(at_none)
        ) AS (step, joins)""",
    ).filter("joins != 0")
    all_steps = tables.employees.sparkSession.range(SHARE_STEPS + 1).selectExpr(
        "id AS step"
    )
    step_deltas = (
        eligibility_deltas.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            F.expr("sum(joins) AS joins"),
            F.expr("sum(joins * seniority_allowance) AS cost"),
        )
    )
    costs = add_running_aggregates(
        step_deltas,
        key=[],
        order=["step"],
        spent=cumulative_sum("cost"),
        passing=cumulative_sum("joins"),
    )
    return costs.selectExpr(
        f"CAST(CAST(step AS DECIMAL(5,0)) / {SHARE_STEPS} AS DECIMAL(5,4)) AS sales_share",
        f"CAST(spent AS {TOTAL_TYPE}) AS seniority_total",
        "passing AS eligible_employees",
    )


def find_max_shares_within_budget(
    tables: PayrollTables,
    run: PayRun,
    budget_pcts: Sequence[Decimal],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the highest sales share within each budget, given as a percentage of total base pay."""
    budgets = literals.explode_parameters(
        [{"budget_pct": pct} for pct in budget_pcts], f"budget_pct: {RATE_TYPE}"
    )
    max_share_sql = """max(struct(sales_share, seniority_total, eligible_employees))
              FILTER (WHERE seniority_total <= budget) AS best"""
    return (
        compute_costs_by_share(tables, run, rules)
        .select("*", budgets)
        .withColumn(
            "salaries", tables.employees.agg(money.total("base_salary")).scalar()
        )
        .withColumn("budget", money.percent_of("salaries", "budget_pct"))
        .groupBy("budget_pct", "budget")
        .agg(F.expr(max_share_sql))
        .selectExpr("budget_pct", "budget", "best.*")
    )


def find_eligibility_changes(
    tables: PayrollTables,
    new_lines: DataFrame,
    run: PayRun,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find employees whose sales eligibility changes if payroll is rerun on ``new_lines``."""

    def compute_outcome(inputs: PayrollTables, suffix: str) -> DataFrame:
        return payroll.build_payroll_trace(inputs, [run], rules).selectExpr(
            "employee_id",
            f"sales AS sales_{suffix}",
            f"eligible AS eligible_{suffix}",
            f"gross_pay AS gross_{suffix}",
        )

    before, after = run_concurrently(
        new_lines.sparkSession,
        lambda: compute_outcome(tables, "before"),
        lambda: compute_outcome(replace(tables, receipt_lines=new_lines), "after"),
    )
    return (
        before.join(after, "employee_id")
        .filter("eligible_before != eligible_after")
        .selectExpr(
            "employee_id",
            "sales_before",
            "sales_after",
            "eligible_before",
            "eligible_after",
            "gross_before",
            "gross_after",
            f"CAST(gross_after - gross_before AS {MONEY_TYPE}) AS pay_change",
        )
    )


def _compute_sales_standing(tables: PayrollTables, run: PayRun) -> DataFrame:
    return payroll.compute_employee_sales(
        tables.receipts, tables.receipt_lines, tables.employees, [run]
    )
