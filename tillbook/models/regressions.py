"""Per-group least-squares regressions, fitted with aggregates so that no group is collected."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.joins import join_lookup
from tillbook.plans.payroll import service_years
from tillbook.rules import DEFAULT_RULES, Rules


def salary_equity(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each salary with the expected salary for the employee's type and years of service.

    Log salary is regressed on service years for each employee type, without removing outliers.
    A ratio far from 1 suggests pay inequity or a data entry error.
    """
    valid_employees = (
        service_years(employees, rules.anchor_year)
        .filter(
            "employee_type IS NOT NULL AND hire_date IS NOT NULL AND base_salary > 0"
        )
        .selectExpr("employee_id", "employee_type", "service_years", "base_salary")
    )
    coefficients = valid_employees.groupBy("employee_type").agg(
        F.expr("avg(service_years) AS mean_years"),
        F.expr("avg(ln(base_salary)) AS mean_log"),
        F.expr(f"{_slope_sql('ln(base_salary)', 'service_years')} AS slope"),
    )
    return join_lookup(valid_employees, coefficients, "employee_type").selectExpr(
        *valid_employees.columns,
        "exp(mean_log + slope * (service_years - mean_years)) AS expected_salary",
        "double(base_salary) / expected_salary AS salary_ratio",
    )


def price_sensitivity(
    lines: DataFrame,
    price_increase: float = 0.1,
    min_lines: int = 30,
    min_price_ratio: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Estimate, per product, the factor by which line quantity changes after a price increase.

    Price elasticity comes from a log-log regression of quantity on the price charged. A product
    needs at least ``min_lines`` lines and a max-to-min price ratio of at least ``min_price_ratio``.
    """
    valid_lines = (
        lines.filter("product_id IS NOT NULL AND quantity > 0 AND line_total > 0")
        .withColumn("cents", money.sold_price_cents("line_total", "quantity"))
        .filter("cents > 0")
        .selectExpr("*", "ln(cents / 100) AS log_price", "ln(quantity) AS log_units")
    )
    return (
        valid_lines.groupBy("product_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"max(cents) >= {min_price_ratio:f} * min(cents) AS varied"),
            F.expr("exp(avg(log_price)) AS typical_price"),
            F.expr(
                f"pow({1 + price_increase}, {_slope_sql('log_units', 'log_price')}) AS quantity_factor"
            ),
        )
        .filter(f"line_count >= {min_lines:d} AND varied")
        .drop("varied")
    )


def _slope_sql(y: str, x: str) -> str:
    """Build SQL for the slope, using exactly 0 if x or y is constant to avoid rounding noise."""
    return f"IF(min({x}) = max({x}) OR min({y}) = max({y}), 0D, regr_slope({y}, {x}))"
