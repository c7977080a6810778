"""DuckDB SQL equivalents of the sales queries, run against views named after the tables."""


def average_sql(total: str, count: str) -> str:
    """Build SQL for an exactly rounded average.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    abs_average = (
        f"(abs(({total}) * 100)::HUGEINT + 50 * ({count})) // (100 * ({count}))"
    )
    return f"(CASE WHEN ({count}) = 0 THEN 0 ELSE sign({total}) * ({abs_average}) END)::DECIMAL(28,2)"


def sum_or_zero_sql(amount: str) -> str:
    """Build SQL that sums the non-null amounts, returning 0 if there are none."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,2)"


PRIOR_YEAR_RECEIPTS = "SELECT * FROM receipts WHERE year(issued_at) = 2023"

SALES_LINES = """
SELECT receipt_id, employee_id, issued_at, product_id, quantity, line_total
FROM receipts JOIN receipt_lines USING (receipt_id)
WHERE year(issued_at) = 2023
"""

ANNUAL_SALES = f"""
SELECT 2023 AS sales_year, sum(line_total)::DECIMAL(28,2) AS total_sales FROM ({SALES_LINES})
"""

RECEIPT_COUNT = f"""
SELECT 2023 AS sales_year, count(DISTINCT receipt_id) AS receipt_count FROM ({PRIOR_YEAR_RECEIPTS})
"""

AVERAGE_RECEIPT = f"""
SELECT sales_year, total_sales, receipt_count,
       {average_sql("total_sales", "receipt_count")} AS average_receipt
FROM ({ANNUAL_SALES}) JOIN ({RECEIPT_COUNT}) USING (sales_year)
"""

AVERAGE_RECEIPT_SUBQUERY = f"(SELECT average_receipt FROM ({AVERAGE_RECEIPT}))"

EMPLOYEE_SALES = f"""
SELECT employee_id, count(DISTINCT receipt_id) AS receipt_count,
       round({sum_or_zero_sql("line_total")})::DECIMAL(28,2) AS sales
FROM employees
LEFT JOIN ({PRIOR_YEAR_RECEIPTS}) USING (employee_id)
LEFT JOIN receipt_lines USING (receipt_id)
GROUP BY employee_id
"""

MONTHLY_SALES = f"""
WITH months AS (
    SELECT date_trunc('month', issued_at)::DATE AS sales_month,
           count(DISTINCT receipt_id) AS receipt_count,
           sum(line_total)::DECIMAL(28,2) AS total_sales
    FROM receipts LEFT JOIN receipt_lines USING (receipt_id)
    WHERE issued_at IS NOT NULL
    GROUP BY ALL
), so_far AS (
    SELECT *, sum(total_sales) OVER months AS sales_ytd, sum(receipt_count) OVER months AS count_ytd
    FROM months
    WINDOW months AS (PARTITION BY year(sales_month) ORDER BY sales_month)
)
SELECT m.sales_month, m.receipt_count, m.total_sales,
       {average_sql("m.total_sales", "m.receipt_count")} AS average_receipt,
       {average_sql("sales_ytd", "count_ytd")} AS average_ytd,
       earlier.total_sales AS prior_year_sales
FROM so_far m LEFT JOIN months earlier ON earlier.sales_month = m.sales_month - INTERVAL 1 YEAR
"""

TOP_SELLERS_BY_MONTH = """
SELECT *, (rank() OVER (PARTITION BY sales_month ORDER BY sales DESC))::INT AS sales_rank
FROM (
    SELECT date_trunc('month', issued_at)::DATE AS sales_month, employee_id,
           sum(line_total)::DECIMAL(28,2) AS sales
    FROM receipts JOIN receipt_lines USING (receipt_id) JOIN employees USING (employee_id)
    WHERE employee_type = 5 AND issued_at IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

PRODUCT_SALES_SHARE = f"""
SELECT *, row_number() OVER ranked AS sales_rank,
       (sum(sales) OVER ranked)::DECIMAL(28,2) AS running_sales,
       (sum(sales) OVER ranked)::DOUBLE / nullif(sum(sales) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT product_id, coalesce(sum(quantity), 0)::DECIMAL(22,0) AS units,
           {sum_or_zero_sql("line_total")} AS sales
    FROM ({SALES_LINES})
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW ranked AS (ORDER BY sales DESC, product_id)
"""

SALES_INTEGRITY_AUDIT = """
WITH on_receipts AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(DISTINCT receipt_id) AS receipt_repeated,
           count(*) - count(issued_at) AS receipt_undated,
           count(*) - count(employee_id) AS receipt_no_employee,
           count(employee_id) FILTER (NOT EXISTS (
               FROM employees e WHERE e.employee_id = r.employee_id)) AS receipt_unknown_employee,
           count(*) FILTER (NOT EXISTS (
               FROM receipt_lines l WHERE l.receipt_id = r.receipt_id)) AS receipt_no_lines
    FROM receipts r
), on_lines AS (
    SELECT count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_lines))
               AS line_repeated,
           count(*) FILTER (NOT EXISTS (
               FROM receipts r WHERE r.receipt_id = l.receipt_id)) AS line_no_receipt,
           count(*) FILTER (NOT EXISTS (
               FROM products p WHERE p.product_id = l.product_id)) AS line_no_product,
           count(*) - count(quantity) AS line_null_quantity,
           count(*) - count(line_total) AS line_null_total,
           count(*) FILTER (line_total < 0) AS line_negative_total
    FROM receipt_lines l
)
SELECT check_name, rows_checked, rows_failed
FROM (
    UNPIVOT (FROM on_receipts UNION ALL BY NAME FROM on_lines)
    ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE rows_failed
)
"""

ELIGIBILITY_CROSSING = f"""
WITH amounts AS (
    SELECT employee_id, receipt_id, issued_at, {sum_or_zero_sql("line_total")} AS amount
    FROM ({PRIOR_YEAR_RECEIPTS})
    JOIN employees USING (employee_id)
    LEFT JOIN receipt_lines USING (receipt_id)
    GROUP BY ALL
), progress AS (
    SELECT employee_id, receipt_id, issued_at,
           round(sum(amount) OVER in_order)::DECIMAL(28,2) AS running_sales,
           row_number() OVER in_order AS receipts_needed,
           0.17 * round(sum(amount) OVER (PARTITION BY employee_id)) > {AVERAGE_RECEIPT_SUBQUERY} AS still_eligible
    FROM amounts
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY issued_at, receipt_id)
)
SELECT * FROM progress
WHERE 0.17 * running_sales > {AVERAGE_RECEIPT_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY receipts_needed) = 1
"""

TRAILING_YEAR_ELIGIBILITY = f"""
WITH months AS (
    SELECT make_date(2024, month, 1) AS pay_month FROM range(1, 7) AS t(month)
), pairs AS (
    SELECT pay_month, employee_id, receipt_id, line_total
    FROM months
    LEFT JOIN receipts ON issued_at >= pay_month - INTERVAL 1 YEAR AND issued_at < pay_month
    LEFT JOIN receipt_lines USING (receipt_id)
), gates AS (
    SELECT pay_month,
           {average_sql("sum(line_total)", "count(DISTINCT receipt_id)")} AS average_receipt
    FROM pairs GROUP BY pay_month
)
SELECT employee_id, pay_month, round({sum_or_zero_sql("line_total")})::DECIMAL(28,2) AS sales,
       average_receipt, coalesce(0.17 * sales > average_receipt, false) AS eligible
FROM (SELECT employee_id, gates.* FROM employees, gates)
LEFT JOIN pairs USING (employee_id, pay_month)
GROUP BY employee_id, pay_month, average_receipt
"""

GATE_SHORTFALL = f"""
WITH pairs AS (
    FROM receipts LEFT JOIN receipt_lines USING (receipt_id)
    WHERE issued_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), standing AS (
    SELECT employee_id, round({sum_or_zero_sql("line_total")})::DECIMAL(28,2) AS sales,
           (SELECT {average_sql("sum(line_total)", "count(DISTINCT receipt_id)")} FROM pairs)
               AS average_receipt
    FROM employees LEFT JOIN pairs USING (employee_id)
    WHERE employee_type = 5
    GROUP BY employee_id
)
SELECT *, (floor(average_receipt * 100 / 17) + 1)::DECIMAL(28,2) AS sales_needed,
       (sales_needed - sales)::DECIMAL(28,2) AS shortfall
FROM standing
WHERE (0.17 * sales > average_receipt) IS NOT TRUE
"""

# Exact results used to validate the approximate queries.

EXACT_DISTINCT_SALES = """
SELECT sales_period, count(*), count(DISTINCT receipt_id), count(DISTINCT employee_id),
       count(DISTINCT product_id)
FROM (
    SELECT *, unnest([strftime(issued_at, '%Y-%m'), strftime(issued_at, '%Y')]) AS sales_period
    FROM receipts JOIN receipt_lines USING (receipt_id)
    WHERE issued_at IS NOT NULL
)
GROUP BY sales_period
"""

LINES_PER_PRODUCT = """
SELECT product_id, count(*) AS line_count FROM receipt_lines WHERE product_id IS NOT NULL
GROUP BY product_id
"""

RECEIPT_TOTALS = f"""
SELECT year(issued_at) AS sales_year, {sum_or_zero_sql("line_total")} AS receipt_total
FROM (SELECT DISTINCT * FROM receipts) LEFT JOIN receipt_lines USING (receipt_id)
WHERE issued_at IS NOT NULL
GROUP BY receipt_id, issued_at
"""

RECEIPT_AMOUNTS = f"""
SELECT year(issued_at) AS sales_year, {sum_or_zero_sql("line_total")} AS amount
FROM receipts LEFT JOIN receipt_lines USING (receipt_id)
WHERE issued_at IS NOT NULL
GROUP BY receipt_id, issued_at
"""
