"""DuckDB reference SQL for the payroll and error log queries, over views named after the tables."""

from tillbook.queries.sales_sql import sum_or_zero_sql

PAYROLL_FOR_TYPE = """
SELECT payroll.* FROM payroll JOIN employees USING (employee_id) WHERE employee_type = 5
"""

SELLER_REPORT = f"""
SELECT row_number() OVER (ORDER BY year, month, employee_id) AS row_no, *
FROM ({PAYROLL_FOR_TYPE})
ORDER BY row_no
"""

PAYROLL_COST_ROLLUP = f"""
SELECT CASE grouping(year, month, employee_type)
           WHEN 0 THEN 'TYPE' WHEN 1 THEN 'MONTH' WHEN 3 THEN 'YEAR' ELSE 'ALL' END AS grain,
       year, month, employee_type, count(*) AS payslips, count(DISTINCT employee_id) AS people,
       {sum_or_zero_sql("payroll.base_salary")} AS base_total,
       {sum_or_zero_sql("seniority_allowance")} AS seniority_total,
       {sum_or_zero_sql("education_allowance")} AS education_total,
       {sum_or_zero_sql("gross_pay")} AS gross_total
FROM payroll LEFT JOIN employees USING (employee_id)
GROUP BY ROLLUP (year, month, employee_type)
"""

PAYROLL_YEAR_TO_DATE = f"""
SELECT employee_id, year, p.month, p.gross_pay, count(*)::INT AS months_paid,
       {sum_or_zero_sql("earlier.base_salary")} AS base_ytd,
       {sum_or_zero_sql("earlier.seniority_allowance")} AS seniority_ytd,
       {sum_or_zero_sql("earlier.education_allowance")} AS education_ytd,
       {sum_or_zero_sql("earlier.gross_pay")} AS gross_ytd
FROM payroll p JOIN payroll earlier USING (employee_id, year)
WHERE earlier.month <= p.month
GROUP BY ALL
"""

PAYROLL_VARIANCE = """
SELECT p.employee_id, p.year, p.month, p.gross_pay, earlier.gross_pay AS previous_gross,
       p.base_salary + p.seniority_allowance + p.education_allowance + p.gross_pay IS NULL
           AS missing_amount,
       coalesce(p.base_salary + p.seniority_allowance + p.education_allowance != p.gross_pay, false)
           AS sum_mismatch,
       coalesce(abs(p.gross_pay - earlier.gross_pay) * 10 > abs(earlier.gross_pay), false)
           AS big_change
FROM payroll p
LEFT JOIN payroll earlier
    ON earlier.employee_id = p.employee_id
    AND earlier.year::BIGINT * 12 + earlier.month + 1 = p.year::BIGINT * 12 + p.month
    AND earlier.month BETWEEN 1 AND 12 AND p.month BETWEEN 1 AND 12
WHERE missing_amount OR sum_mismatch OR big_change
"""

PAYROLL_GAPS = """
WITH paid AS MATERIALIZED (
    SELECT employee_id, make_date(year, month, 1) AS period
    FROM payroll WHERE month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999
), span AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM paid
), missing AS (
    SELECT employee_id, period,
           year(period) * 12 + month(period)
           - row_number() OVER (PARTITION BY employee_id ORDER BY period) AS stretch
    FROM (FROM employees, span WHERE hire_date IS NULL OR period >= date_trunc('month', hire_date))
    ANTI JOIN paid USING (employee_id, period)
)
SELECT employee_id, min(period) AS first_month, max(period) AS last_month,
       count(*)::INT AS missing_months
FROM missing
GROUP BY employee_id, stretch
"""

RECURRING_ERRORS = """
SELECT employee_id, routine, error_code, count(DISTINCT run_id) AS run_count,
       count(*) AS error_count, arg_min(run_id, error_id) AS first_run_id,
       arg_max(run_id, error_id) AS last_run_id
FROM error_log
WHERE employee_id IS NOT NULL AND run_id IS NOT NULL
GROUP BY ALL
HAVING run_count >= 2
"""
