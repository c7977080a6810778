"""Data quality checks for issues that silently affect payroll or sales figures."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.lookups import band_lookup, key_lookup
from tillbook.plans.payroll import service_years
from tillbook.rules import DEFAULT_RULES, Rules


def audit_rate_tables(
    employees: DataFrame,
    bands: DataFrame,
    rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find gaps, overlaps and null rates that affect employees, with headcount and total salary."""

    def aggregate_employees(df: DataFrame, lookup_column: str) -> DataFrame:
        return df.groupBy(lookup_column).agg(
            F.expr("count(*) AS employee_count"),
            money.total("base_salary").alias("salary_total"),
        )

    def find_failed_lookups(
        lookup_result: DataFrame, table: str, lookup_column: str
    ) -> DataFrame:
        return lookup_result.filter("matched_pct IS NULL").selectExpr(
            f"'{table}' AS rate_table",
            f"{lookup_column} AS lookup_value",
            "IF(status = 'OK', 'NULL_RATE', status) AS problem",
            "match_count",
            "employee_count",
            "salary_total",
        )

    by_service_years = aggregate_employees(
        service_years(employees, rules.anchor_year), "service_years"
    )
    seniority = band_lookup(by_service_years, bands, "service_years")
    education = key_lookup(
        aggregate_employees(employees, "education_code"), rates, "education_code"
    )
    return find_failed_lookups(
        seniority, "seniority_bands", "service_years"
    ).unionByName(find_failed_lookups(education, "education_rates", "education_code"))


def recurring_errors(error_log: DataFrame) -> DataFrame:
    """Return errors logged for the same employee in at least two distinct runs."""
    error_key = ["employee_id", "routine", "error_code"]
    per_run = (
        error_log.filter("employee_id IS NOT NULL AND run_id IS NOT NULL")
        .groupBy(*error_key, "run_id")
        .agg(
            F.expr("count(*) AS errors"),
            F.expr("min(error_id) AS first_id"),
            F.expr("max(error_id) AS last_id"),
        )
    )
    return (
        per_run.groupBy(*error_key)
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("sum(errors) AS error_count"),
            F.expr("min_by(run_id, first_id) AS first_run_id"),
            F.expr("max_by(run_id, last_id) AS last_run_id"),
        )
        .filter("run_count >= 2")
    )


def audit_sales_integrity(
    receipts: DataFrame, lines: DataFrame, employees: DataFrame, products: DataFrame
) -> DataFrame:
    """Return checked and failed row counts for eleven duplicate, value and referential checks.

    Rows are pre-aggregated by join key, so a hot or null key contributes a single row to each join.
    """
    by_receipt = _count_by(receipts, ["receipt_id"], "receipts").join(
        _count_by(lines, ["receipt_id"], "lines"), "receipt_id", "full"
    )
    by_employee = _count_by(receipts, ["employee_id"], "receipts").join(
        employees.selectExpr("employee_id", "true AS known"), "employee_id", "left"
    )
    by_product = _count_by(lines, ["product_id"], "lines").join(
        products.selectExpr("product_id", "true AS known"), "product_id", "left"
    )
    by_line = _count_by(lines, lines.columns, "lines")
    is_unknown_employee = "employee_id IS NOT NULL AND known IS NULL"
    check_results = [
        _summarize_checks(
            by_receipt,
            {
                "receipt_repeated": ("receipts", "receipts - 1"),
                "receipt_no_lines": ("receipts", "IF(lines IS NULL, receipts, 0)"),
                "line_no_receipt": ("lines", "IF(receipts IS NULL, lines, 0)"),
            },
        ),
        _summarize_checks(
            receipts, {"receipt_undated": ("1", "IF(issued_at IS NULL, 1, 0)")}
        ),
        _summarize_checks(
            by_employee,
            {
                "receipt_no_employee": (
                    "receipts",
                    "IF(employee_id IS NULL, receipts, 0)",
                ),
                "receipt_unknown_employee": (
                    "receipts",
                    f"IF({is_unknown_employee}, receipts, 0)",
                ),
            },
        ),
        _summarize_checks(
            by_product, {"line_no_product": ("lines", "IF(known IS NULL, lines, 0)")}
        ),
        _summarize_checks(
            by_line,
            {
                "line_repeated": ("lines", "lines - 1"),
                "line_null_quantity": ("lines", "IF(quantity IS NULL, lines, 0)"),
                "line_null_total": ("lines", "IF(line_total IS NULL, lines, 0)"),
                "line_negative_total": ("lines", "IF(line_total < 0, lines, 0)"),
            },
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def _count_by(df: DataFrame, key_columns: list[str], count_column: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.expr(f"count(*) AS {count_column}"))


def _summarize_checks(
    df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check with its total checked and failed row counts.

    ``checks`` maps each name to a pair of SQL expressions: the number of checked rows and the
    number of failed rows that each row of ``df`` represents.
    """
    stack_args = ", ".join(
        f"'{name}', coalesce(sum({checked_expr}), 0), coalesce(sum({failed_expr}), 0)"
        for name, (checked_expr, failed_expr) in checks.items()
    )
    return df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, rows_checked, rows_failed)"
    )
