"""DuckDB SQL for the model outputs expressible in SQL, run on views named after the tables."""

from tillbook.queries.catalog_sql import SOLD_PRICES
from tillbook.queries.payroll_sql import SALES_ELIGIBILITY
from tillbook.queries.sales_sql import SALES_LINES, sum_or_zero_sql

SALARY_EQUITY_MODEL = """
WITH staff AS (
    SELECT employee_id, employee_type, (2024 - year(hire_date))::INT AS service_years, base_salary
    FROM employees
    WHERE employee_type IS NOT NULL AND hire_date IS NOT NULL AND base_salary > 0
), fits AS (
    SELECT employee_type, count(DISTINCT service_years) = 1 AS flat,
           IF(flat, 0, regr_slope(ln(base_salary), service_years)) AS slope,
           IF(flat, avg(ln(base_salary)), regr_intercept(ln(base_salary), service_years))
               AS intercept
    FROM staff GROUP BY employee_type
)
SELECT staff.*, exp(intercept + slope * service_years) AS expected_salary,
       base_salary / expected_salary AS salary_ratio
FROM staff JOIN fits USING (employee_type)
"""

PRICE_SENSITIVITY = f"""
SELECT product_id, count(*) AS line_count, exp(avg(ln(price))) AS typical_price,
       pow(1.1, regr_slope(ln(quantity), ln(price))) AS quantity_factor
FROM ({SOLD_PRICES})
WHERE price > 0
GROUP BY product_id
HAVING count(*) >= 30 AND max(price) >= 1.05 * min(price)
"""

# For the trained models, these queries cover only the output columns that can be computed exactly.

ELIGIBILITY_OUTCOMES = f"""
SELECT employee_id, unnest([2023, 2024]) AS sales_year, unnest([eligible, NULL]) AS passed
FROM ({SALES_ELIGIBILITY})
"""

ACTUAL_SALES = f"""
SELECT employee_id, {sum_or_zero_sql("line_total")} AS actual_sales
FROM employees
LEFT JOIN (FROM receipts WHERE issued_at >= '2024-01-01' AND issued_at < '2024-07-01')
    USING (employee_id)
LEFT JOIN receipt_lines USING (receipt_id)
WHERE employee_type = 5
GROUP BY employee_id
"""

SELLER_COUNTS = f"""
SELECT employee_id, count(DISTINCT receipt_id) AS receipt_count, count(*) AS line_count, eligible
FROM ({SALES_LINES})
JOIN employees USING (employee_id)
JOIN ({SALES_ELIGIBILITY}) USING (employee_id)
WHERE employee_type = 5
GROUP BY employee_id, eligible
"""
