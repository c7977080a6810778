"""DuckDB SQL for the final output of each stream, run against views named after the tables."""

from tillbook.queries.catalog_sql import (
    APPLY_PRODUCT_CHANGES,
    GUARDED_CHANGES,
    REPRICE_LINES,
)
from tillbook.queries.payroll_sql import COMPUTE_PAYROLL
from tillbook.queries.sales_sql import average_sql, sum_or_zero_sql
from tillbook.queries.tables_sql import UPSERT_EMPLOYEES

GUARD_CHANGE_STREAM = APPLY_PRODUCT_CHANGES

REPRICE_STREAM = REPRICE_LINES

LATE_CHANGE_STREAM = f"""
WITH arrived AS MATERIALIZED (
    SELECT DISTINCT *, (seq < (
        SELECT max(seq) FROM product_changes earlier WHERE earlier.batch_no < c.batch_no
    )) IS TRUE AS late
    FROM product_changes c
)
SELECT seq, batch_no, product_id, op, status, error_code
FROM (WITH product_changes AS (FROM arrived WHERE NOT late) FROM ({GUARDED_CHANGES}))
UNION ALL
SELECT seq, batch_no, product_id, op, 'OUT_OF_ORDER', NULL FROM arrived WHERE late
"""

CHANGE_ACTIVITY_STREAM = """
SELECT time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(6 * back) AS window_start,
       count(*) AS change_count,
       count(*) FILTER (op = 'INSERT' AND isodow(changed_at) <= 5) AS weekday_inserts,
       count(*) FILTER (op = 'DELETE' AND isodow(changed_at) <= 5) AS weekday_deletes,
       count(*) FILTER (op = 'UPDATE' AND sets_price) AS price_updates
FROM (SELECT DISTINCT * FROM product_changes), range(4) t(back)
GROUP BY window_start
"""

RECEIPT_INGEST_STREAM = "SELECT DISTINCT * FROM receipts"

EMPLOYEE_SALES_STREAM = f"""
SELECT employee_id, year(issued_at)::INT AS sales_year, count(*) AS line_count,
       round({sum_or_zero_sql("line_total")})::DECIMAL(28,2) AS sales
FROM receipts JOIN receipt_lines USING (receipt_id)
WHERE employee_id IS NOT NULL AND issued_at IS NOT NULL
GROUP BY ALL
"""

AVERAGE_RECEIPT_STREAM = f"""
SELECT year(issued_at)::INT AS sales_year, sum(line_total)::DECIMAL(28,2) AS total_sales,
       count(DISTINCT receipt_id) AS receipt_count,
       {average_sql("total_sales", "receipt_count")} AS average_receipt
FROM receipts LEFT JOIN receipt_lines USING (receipt_id)
WHERE issued_at IS NOT NULL
GROUP BY sales_year
"""

PAYROLL_REFRESH_STREAM = f"""
WITH merged AS MATERIALIZED ({UPSERT_EMPLOYEES})
SELECT * FROM (WITH employees AS (FROM merged) {COMPUTE_PAYROLL})
"""
