"""DuckDB SQL versions of the payroll queries, run on views named after the tables."""

from tillbook.queries.sales_sql import (
    AVERAGE_RECEIPT_SUBQUERY,
    EMPLOYEE_SALES,
    average_sql,
    sum_or_zero_sql,
)

_PAYSLIP_COLUMNS = (
    "employee_name, base_salary, seniority_allowance, education_allowance, gross_pay"
)
_IS_STORABLE = (
    "length(employee_name) <= 80 AND (abs(gross_pay) >= 10000000) IS NOT TRUE"
)
_LOOKUP_RESULT_COLUMNS = """
count(found) AS match_count,
CASE count(found) WHEN 0 THEN 'NO_MATCH' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS' END AS status,
coalesce(CASE WHEN count(found) = 1 THEN max(rate.pct) END, 0)::DECIMAL(7,4) AS pct
"""


def _allowance_sql(pct_expr: str) -> str:
    return f"round(base_salary::DECIMAL(28,2) * ({pct_expr}) * 0.01)::DECIMAL(18,2)"


FULL_NAME = """
SELECT employee_id, concat(first_name, ' ', paternal_name, ' ', maternal_name) AS employee_name
FROM employees
"""

SERVICE_YEARS = (
    "SELECT employee_id, (2024 - year(hire_date))::INT AS service_years FROM employees"
)

BAND_LOOKUP = f"""
SELECT employee_id, service_years, {_LOOKUP_RESULT_COLUMNS}
FROM ({SERVICE_YEARS})
LEFT JOIN (SELECT *, true AS found FROM seniority_bands) rate
    ON service_years BETWEEN min_years AND max_years
GROUP BY employee_id, service_years
"""

KEY_LOOKUP = f"""
SELECT employee_id, education_code, {_LOOKUP_RESULT_COLUMNS}
FROM employees LEFT JOIN (SELECT *, true AS found FROM education_rates) rate USING (education_code)
GROUP BY employee_id, education_code
"""

SALES_ELIGIBILITY = f"""
SELECT *, coalesce(0.17 * sales > average_receipt, false) AS eligible
FROM (SELECT employee_id, sales, {AVERAGE_RECEIPT_SUBQUERY} AS average_receipt FROM ({EMPLOYEE_SALES}))
"""

EDUCATION_ALLOWANCE = f"""
SELECT employee_id, health_code, pct AS education_pct,
       IF(health_code = 1, {_allowance_sql("pct")}, 0)::DECIMAL(18,2) AS education_allowance
FROM employees JOIN ({KEY_LOOKUP}) USING (employee_id)
"""

PAYROLL_TRACE = f"""
SELECT employee_id, service_years, sales, average_receipt, eligible,
       IF(eligible, band.status, 'SKIPPED') AS seniority_status,
       IF(eligible, band.pct, 0)::DECIMAL(7,4) AS seniority_pct,
       code.status AS education_status, education_pct, base_salary,
       {_allowance_sql("seniority_pct")} AS seniority_allowance, education_allowance,
       (base_salary + seniority_allowance + education_allowance)::DECIMAL(18,2) AS gross_pay
FROM employees
JOIN ({SALES_ELIGIBILITY}) USING (employee_id)
JOIN ({BAND_LOOKUP}) band USING (employee_id)
JOIN ({KEY_LOOKUP}) code USING (employee_id)
JOIN ({EDUCATION_ALLOWANCE}) USING (employee_id)
"""

SENIORITY_ALLOWANCE = f"""
SELECT employee_id, eligible, seniority_pct, seniority_allowance FROM ({PAYROLL_TRACE})
"""

GROSS_PAY = f"SELECT employee_id, gross_pay FROM ({PAYROLL_TRACE})"

COMPUTE_PAYROLL = f"""
SELECT 6 AS month, 2024 AS year, employee_id, {_PAYSLIP_COLUMNS}
FROM ({PAYROLL_TRACE}) JOIN ({FULL_NAME}) USING (employee_id)
"""

PAYROLL_QUARANTINE = f"""
SELECT employee_id, employee_name, length(employee_name)::INT AS name_length, gross_pay,
       IF(name_length > 80, 'NAME_TOO_LONG', 'AMOUNT_TOO_LARGE') AS reason
FROM ({COMPUTE_PAYROLL})
WHERE NOT ({_IS_STORABLE})
"""

LOOKUP_ERRORS = f"""
WITH trace AS ({PAYROLL_TRACE})
SELECT * FROM (
    SELECT employee_id, 'seniority_lookup' AS routine, seniority_status AS error_code,
           service_years AS lookup_value
    FROM trace
    UNION ALL
    SELECT employee_id, 'education_lookup', education_status, education_code
    FROM trace JOIN employees USING (employee_id)
)
WHERE error_code IN ('NO_MATCH', 'AMBIGUOUS')
"""

NUMBERED_LOOKUP_ERRORS = f"""
SELECT (SELECT coalesce(max(error_id), 0) FROM error_log)
       + row_number() OVER (ORDER BY employee_id, routine DESC) AS error_id, *
FROM ({LOOKUP_ERRORS})
"""

PAYROLL_ERROR_LOG = f"""
SELECT * FROM error_log
UNION ALL
SELECT (SELECT coalesce(max(error_id), 0) FROM error_log)
       + row_number() OVER (ORDER BY employee_id, routine = 'payroll', routine DESC),
       routine, error_code, detail, employee_id, 'june-1'
FROM (
    SELECT employee_id, routine, error_code,
           IF(error_code = 'NO_MATCH', 'no rate for ', 'several rates for ')
           || IF(routine = 'seniority_lookup', 'service years ', 'education code ')
           || coalesce(lookup_value::VARCHAR, '(missing)') AS detail
    FROM ({LOOKUP_ERRORS})
    UNION ALL
    SELECT employee_id, 'payroll', 'INVALID_ROW', 'payslip not stored: ' || reason
    FROM ({PAYROLL_QUARANTINE})
)
"""

RUN_PAYROLL = f"""
WITH storable AS (FROM ({COMPUTE_PAYROLL}) WHERE {_IS_STORABLE})
SELECT * FROM storable
UNION ALL
SELECT * FROM payroll ANTI JOIN storable USING (month, year, employee_id)
"""

PAYROLL_MERGE_PREVIEW = f"""
SELECT employee_id,
       CASE WHEN computed.year IS NULL THEN 'KEPT'
            WHEN NOT storable THEN 'SKIPPED'
            WHEN stored.year IS NULL THEN 'INSERTED'
            WHEN computed.payslip IS NOT DISTINCT FROM stored.payslip THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS merge_action,
       stored.gross_pay AS stored_gross, computed.gross_pay AS computed_gross,
       (computed.gross_pay - stored.gross_pay)::DECIMAL(18,2) AS gross_change
FROM (SELECT *, ({_PAYSLIP_COLUMNS}) AS payslip, {_IS_STORABLE} AS storable FROM ({COMPUTE_PAYROLL})) computed
FULL JOIN (SELECT *, ({_PAYSLIP_COLUMNS}) AS payslip FROM payroll WHERE year = 2024 AND month = 6) stored
    USING (employee_id)
"""

PAYROLL_RESTART = f"""
WITH books AS (
    SELECT 1 AS attempt, count(*) AS payroll_rows, {sum_or_zero_sql("gross_pay")} AS gross_total
    FROM payroll
    UNION ALL
    SELECT unnest([2, 3]), count(*), {sum_or_zero_sql("gross_pay")} FROM ({RUN_PAYROLL})
), log AS (
    SELECT count(*) AS logged, count(*) - (SELECT count(*) FROM error_log) AS added
    FROM ({PAYROLL_ERROR_LOG})
)
SELECT books.*, logged + IF(attempt = 3, added, 0) AS log_rows, log_rows AS distinct_error_ids
FROM books, log
"""

PAYROLL_BACKFILL = f"""
WITH pairs AS (
    SELECT *, year(issued_at) AS sold_in FROM receipts LEFT JOIN receipt_lines USING (receipt_id)
), calls AS (
    SELECT run_id, called_at, year, month,
           {average_sql("sum(line_total)", "count(DISTINCT receipt_id)")} AS average
    FROM payroll_calls LEFT JOIN pairs ON sold_in = year(called_at) - 1
    GROUP BY run_id, called_at, year, month
), own_sales AS (
    SELECT employee_id, (sold_in + 1)::INT AS year, round(sum(line_total)) AS sales
    FROM pairs GROUP BY ALL
), computed AS (
    SELECT month, year, employee_id, employee_name, base_salary,
           {_allowance_sql("IF(0.17 * coalesce(sales, 0) > average, pct, 0)")} AS seniority_allowance,
           education_allowance,
           (base_salary + seniority_allowance + education_allowance)::DECIMAL(18,2) AS gross_pay,
           run_id AS last_run_id, called_at
    FROM (FROM employees, calls)
    JOIN ({FULL_NAME}) USING (employee_id)
    JOIN ({BAND_LOOKUP}) USING (employee_id)
    JOIN ({EDUCATION_ALLOWANCE}) USING (employee_id)
    LEFT JOIN own_sales USING (employee_id, year)
), winners AS (
    SELECT * EXCLUDE (called_at) FROM computed
    WHERE {_IS_STORABLE}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY year, month, employee_id ORDER BY called_at DESC, last_run_id DESC)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM payroll ANTI JOIN winners USING (month, year, employee_id)
"""

PAYROLL_BACK_PAY = f"""
SELECT year, month, employee_id, gross_due, gross_paid,
       IF(status = 'BEFORE_HIRE', NULL, gross_due - coalesce(gross_paid, 0))::DECIMAL(28,2)
           AS back_pay,
       status
FROM (
    SELECT year, month, employee_id, redone.gross_pay AS gross_due, payroll.gross_pay AS gross_paid,
           CASE WHEN year::BIGINT * 12 + month < year(hire_date) * 12 + month(hire_date)
                    THEN 'BEFORE_HIRE'
                WHEN gross_due IS NULL THEN 'AMOUNT_UNKNOWN'
                ELSE ['OVERPAID', 'EVEN', 'OWED'][2 + sign(gross_due - coalesce(gross_paid, 0))]
           END AS status
    FROM ({PAYROLL_BACKFILL}) redone
    LEFT JOIN payroll USING (year, month, employee_id)
    LEFT JOIN employees USING (employee_id)
)
WHERE gross_due IS DISTINCT FROM gross_paid
"""

RETRY_LOGGED_ERRORS = f"""
WITH affected AS (
    SELECT employee_id, count(*) AS old_errors FROM error_log
    WHERE run_id = '2024-05-a' AND employee_id IS NOT NULL GROUP BY employee_id
), redone AS (
    SELECT employee_id, gross_pay, {_IS_STORABLE} AS storable FROM ({COMPUTE_PAYROLL})
), failed AS (
    SELECT employee_id, count(*) AS lookups FROM ({LOOKUP_ERRORS}) GROUP BY employee_id
)
SELECT employee_id, old_errors, coalesce(lookups, 0) + IF(NOT storable, 1, 0) AS new_errors,
       CASE WHEN storable IS NULL THEN 'NOT_EMPLOYED' WHEN NOT storable THEN 'SKIPPED'
            WHEN new_errors > 0 THEN 'STILL_FAILING' ELSE 'RESOLVED' END AS outcome,
       may.gross_pay AS gross_before, IF(storable, redone.gross_pay, may.gross_pay) AS gross_after
FROM affected
LEFT JOIN redone USING (employee_id)
LEFT JOIN failed USING (employee_id)
LEFT JOIN (FROM payroll WHERE year = 2024 AND month = 5) may USING (employee_id)
"""

PAYROLL_RULE_SCENARIOS = f"""
WITH grid AS (
    SELECT share::DECIMAL(5,4) AS sales_share, anchor_year
    FROM (VALUES (0.10), (0.17), (0.25), (0.50)) s(share),
         (VALUES (2024), (2025), (2026)) a(anchor_year)
), looked_up AS (
    SELECT sales_share, anchor_year, employee_id, base_salary, education_allowance,
           coalesce(sales_share * sales > average_receipt, false) AS passes, {_LOOKUP_RESULT_COLUMNS}
    FROM (FROM ({PAYROLL_TRACE}), grid)
    LEFT JOIN (SELECT *, true AS found FROM seniority_bands) rate
        ON service_years + anchor_year - 2024 BETWEEN min_years AND max_years
    GROUP BY ALL
), costed AS (
    SELECT *, {_allowance_sql("IF(passes, pct, 0)")} AS seniority FROM looked_up
)
SELECT sales_share, anchor_year, count(*) FILTER (passes) AS eligible_employees,
       count(*) FILTER (passes AND match_count != 1) AS seniority_errors,
       {sum_or_zero_sql("seniority")} AS seniority_total,
       {sum_or_zero_sql("base_salary + seniority + education_allowance")} AS gross_total
FROM grid LEFT JOIN costed USING (sales_share, anchor_year)
GROUP BY sales_share, anchor_year
"""

SENIORITY_BUDGET_SHARE = f"""
WITH staff AS (
    SELECT sales, average_receipt, {_allowance_sql("pct")} AS allowance
    FROM employees
    JOIN ({SALES_ELIGIBILITY}) USING (employee_id)
    JOIN ({BAND_LOOKUP}) USING (employee_id)
), costs AS (
    SELECT sales_share, {sum_or_zero_sql("allowance")} AS seniority_total,
           count(sales) AS eligible_employees
    FROM (SELECT (step * 0.0001)::DECIMAL(5,4) AS sales_share FROM range(10001) t(step))
    LEFT JOIN staff ON sales_share * sales > average_receipt
    GROUP BY sales_share
), budgets AS (
    SELECT pct::DECIMAL(7,4) AS budget_pct,
           round((SELECT {sum_or_zero_sql("base_salary")} FROM employees) * pct * 0.01)::DECIMAL(28,2)
               AS budget
    FROM (VALUES (0.25), (0.50), (1.00)) t(pct)
)
SELECT * FROM budgets LEFT JOIN costs ON seniority_total <= budget
QUALIFY row_number() OVER (PARTITION BY budget_pct ORDER BY sales_share DESC) = 1
"""

RATE_TABLE_AUDIT = f"""
WITH looked_up AS (
    SELECT 'seniority_bands' AS rate_table, service_years AS lookup_value, employee_id, match_count,
           status, EXISTS (
               FROM seniority_bands b
               WHERE service_years BETWEEN min_years AND max_years AND b.pct IS NULL) AS unrated
    FROM ({BAND_LOOKUP})
    UNION ALL
    SELECT 'education_rates', education_code, employee_id, match_count, status, EXISTS (
               FROM education_rates r WHERE r.education_code = k.education_code AND r.pct IS NULL)
    FROM ({KEY_LOOKUP}) k
)
SELECT rate_table, lookup_value, IF(status = 'OK', 'NULL_RATE', status) AS problem, match_count,
       count(*) AS employee_count, {sum_or_zero_sql("base_salary")} AS salary_total
FROM looked_up JOIN employees USING (employee_id)
WHERE status != 'OK' OR unrated
GROUP BY ALL
"""

SQL_FUNCTIONS = f"""
SELECT employee_id, {AVERAGE_RECEIPT_SUBQUERY} AS average_receipt, band.pct AS seniority_pct,
       code.pct AS education_pct
FROM ({BAND_LOOKUP}) band JOIN ({KEY_LOOKUP}) code USING (employee_id)
"""
