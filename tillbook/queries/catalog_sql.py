"""DuckDB SQL versions of the catalog and repricing queries, run on views named after the tables."""

from tillbook.queries.payroll_sql import (
    COMPUTE_PAYROLL,
    PAYROLL_ERROR_LOG,
    PAYROLL_QUARANTINE,
    PAYROLL_TRACE,
    RUN_PAYROLL,
)
from tillbook.queries.sales_sql import (
    AVERAGE_RECEIPT_SUBQUERY,
    LINES_PER_PRODUCT,
    RECEIPT_COUNT,
    SALES_LINES,
    average_sql,
    sum_or_zero_sql,
)

FLAG_WEEKDAYS = """
SELECT DISTINCT seq, op, changed_at, isodow(changed_at) <= 5 AS is_weekday FROM product_changes
"""

GUARDED_CHANGES = """
WITH feed AS (
    SELECT DISTINCT *, isodow(changed_at) <= 5 AS is_weekday FROM product_changes
), met AS (
    SELECT feed.*,
           coalesce(turn.op = 'INSERT', feed.product_id IN (SELECT product_id FROM products))
               AS existed
    FROM feed
    ASOF LEFT JOIN (FROM feed WHERE NOT is_weekday AND op IN ('INSERT', 'DELETE')) turn
        ON turn.product_id = feed.product_id AND turn.seq < feed.seq
)
SELECT *,
       CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'INVALID'
            WHEN op IN ('UPDATE', 'DELETE') AND NOT existed THEN 'NO_ROW'
            WHEN op IN ('INSERT', 'DELETE') AND is_weekday THEN 'BLOCKED'
            WHEN op = 'INSERT' AND existed THEN 'DUPLICATE_KEY'
            ELSE 'APPLIED' END AS status,
       CASE WHEN status = 'BLOCKED' THEN IF(op = 'INSERT', -20501, -20500) END AS error_code
FROM met
"""

_FROM_APPLIED_CHANGES = f"FROM ({GUARDED_CHANGES}) WHERE status = 'APPLIED'"
_PRICE_UPDATES = f"SELECT seq, product_id, unit_price {_FROM_APPLIED_CHANGES} AND op = 'UPDATE' AND sets_price"
_PRICE_EVENTS = f"""
SELECT product_id, seq, changed_at, op, unit_price {_FROM_APPLIED_CHANGES} AND (op != 'UPDATE' OR sets_price)
"""


def _sequential_repricing_sql(updates_sql: str) -> str:
    """Build a recursive query that applies qualifying updates in order, tracking earlier prices."""
    average_expr = average_sql("IF(selling > 0, total, NULL)", "receipt_count")
    return f"""
WITH RECURSIVE sold AS MATERIALIZED (
    SELECT product_id, sum(quantity)::DECIMAL(20,0) AS units, sum(line_total) AS sales
    FROM ({SALES_LINES}) GROUP BY ALL
), updates AS MATERIALIZED (
    FROM ({updates_sql})
    LEFT JOIN sold USING (product_id)
    LEFT JOIN ({LINES_PER_PRODUCT}) USING (product_id)
), walk AS (
    SELECT NULL::BIGINT AS done, coalesce(sum(sales), 0)::DECIMAL(34,2) AS total,
           count(sales) AS selling, (SELECT receipt_count FROM ({RECEIPT_COUNT})) AS receipt_count,
           []::BIGINT[] AS repriced, []::DECIMAL(18,2)[] AS prices
    FROM sold
    UNION ALL
    SELECT seq, (total + coalesce(unit_price * units, 0) - coalesce(held, 0))::DECIMAL(34,2),
           selling + (units IS NOT NULL)::INT - (held IS NOT NULL)::INT, receipt_count,
           list_prepend(product_id, repriced), list_prepend(unit_price, prices)
    FROM (
        SELECT *, prices[list_position(repriced, product_id)] AS earlier_price,
               IF(earlier_price IS NULL, sales, earlier_price * units) AS held
        FROM walk JOIN updates ON (done IS NULL OR seq > done) AND unit_price > 1.1 * {average_expr}
        QUALIFY row_number() OVER (ORDER BY seq) = 1
    )
), states AS (
    SELECT done, {average_expr} AS average FROM walk
)
SELECT seq, product_id, unit_price,
       IF(met.done IS NULL, {AVERAGE_RECEIPT_SUBQUERY}, met.average) AS average_before,
       own.done IS NOT NULL AS qualifies,
       IF(own.done IS NULL, 0, coalesce(line_count, 0)) AS lines_repriced,
       IF(own.done IS NULL, IF(met.done IS NULL, {AVERAGE_RECEIPT_SUBQUERY}, met.average), own.average)
           AS average_after
FROM updates
ASOF LEFT JOIN (FROM states WHERE done IS NOT NULL) met ON met.done < seq
LEFT JOIN states own ON own.done = seq
"""


GUARD_CHANGES = f"""
SELECT seq, product_id, op, changed_at, is_weekday, status, error_code FROM ({GUARDED_CHANGES})
"""

APPLY_PRODUCT_CHANGES = f"""
SELECT product_id,
       last(description ORDER BY seq NULLS FIRST)
           FILTER (op = 'INSERT' OR description IS NOT NULL) AS description,
       last(unit_price ORDER BY seq NULLS FIRST) FILTER (op = 'INSERT' OR sets_price) AS unit_price
FROM (SELECT *, 'INSERT' AS op FROM products UNION ALL BY NAME SELECT * {_FROM_APPLIED_CHANGES})
GROUP BY product_id
HAVING last(op ORDER BY seq NULLS FIRST) != 'DELETE'
"""

PRODUCT_PRICE_HISTORY = f"""
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY seq NULLS FIRST))::INT AS version_no,
       unit_price, seq AS from_seq, changed_at AS valid_from, to_seq, valid_to
FROM (
    SELECT *, lead(seq) OVER in_order AS to_seq, lead(changed_at) OVER in_order AS valid_to
    FROM ({_PRICE_EVENTS} UNION ALL BY NAME SELECT product_id, unit_price FROM products)
    WINDOW in_order AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
)
WHERE op IS DISTINCT FROM 'DELETE'
"""

BLOCKED_CHANGE_FOLLOWUP = f"""
SELECT b.seq, b.product_id, b.op, b.changed_at,
       b.changed_at::DATE + (6 - isodow(b.changed_at))::INT AS next_allowed_date,
       later.seq AS resolved_seq,
       (epoch_us(later.changed_at) - epoch_us(b.changed_at)) // 1000000 AS wait_seconds
FROM (FROM ({GUARDED_CHANGES}) WHERE status = 'BLOCKED') b
ASOF LEFT JOIN ({_FROM_APPLIED_CHANGES}) later
    ON later.product_id = b.product_id AND later.op = b.op AND later.seq > b.seq
"""

CATALOG_NET_CHANGES = f"""
SELECT product_id,
       CASE WHEN was.product_id IS NULL THEN 'ADDED'
            WHEN now.product_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS net_change,
       was.description AS old_description, now.description AS new_description,
       was.unit_price AS old_price, now.unit_price AS new_price,
       coalesce(line_count, 0) AS line_count
FROM products was
FULL JOIN ({APPLY_PRODUCT_CHANGES}) now USING (product_id)
LEFT JOIN ({LINES_PER_PRODUCT}) USING (product_id)
WHERE net_change != 'CHANGED' OR old_description IS DISTINCT FROM new_description
   OR old_price IS DISTINCT FROM new_price
"""

LIST_PRICE_AUDIT = f"""
WITH sold AS (
    FROM receipts JOIN receipt_lines USING (receipt_id)
    WHERE year(issued_at) = 2024 AND product_id IS NOT NULL AND quantity > 0
      AND line_total IS NOT NULL
), events AS (
    FROM ({_PRICE_EVENTS})
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY seq DESC) = 1
), compared AS (
    SELECT sold.product_id,
           line_total - quantity::DECIMAL(20,0) * CASE WHEN op IS NULL THEN products.unit_price
               WHEN op != 'DELETE' THEN events.unit_price END AS gap
    FROM sold
    ASOF LEFT JOIN events ON events.product_id = sold.product_id AND changed_at <= issued_at
    LEFT JOIN products ON products.product_id = sold.product_id
)
SELECT product_id, count(*) - count(gap) AS unpriced_lines,
       count(*) FILTER (gap < 0) AS lines_below, count(*) FILTER (gap = 0) AS lines_at,
       count(*) FILTER (gap > 0) AS lines_above, {sum_or_zero_sql("gap")} AS total_gap
FROM compared
GROUP BY product_id
"""

SOLD_PRICES = """
SELECT product_id, quantity,
       (((line_total::DECIMAL(28,2) * 200)::HUGEINT + quantity::HUGEINT)
        // (2 * quantity::HUGEINT))::DECIMAL(20,0) * 0.01 AS price
FROM receipt_lines
WHERE product_id IS NOT NULL AND quantity > 0 AND line_total > 0
"""

SUSPECT_PRICE_CHANGES = f"""
SELECT DISTINCT seq, product_id, unit_price, usual_price, sold_lines,
       CASE WHEN unit_price >= 5 * usual_price THEN 'TOO_HIGH'
            WHEN 5 * unit_price <= usual_price THEN 'TOO_LOW' END AS verdict
FROM product_changes
JOIN (
    SELECT product_id, count(*) AS sold_lines,
           (list(price ORDER BY price)[(count(*) + 1) // 2])::DECIMAL(18,2) AS usual_price
    FROM ({SOLD_PRICES}) GROUP BY product_id
) USING (product_id)
WHERE op = 'UPDATE' AND sets_price AND verdict IS NOT NULL
"""

FLAG_PRICE_CHANGES = f"""
SELECT seq, product_id, unit_price, average_receipt,
       coalesce(unit_price > 1.1 * average_receipt, false) AS qualifies,
       IF(qualifies, coalesce(line_count, 0), 0) AS lines_repriced
FROM (SELECT *, {AVERAGE_RECEIPT_SUBQUERY} AS average_receipt FROM ({_PRICE_UPDATES}))
LEFT JOIN ({LINES_PER_PRODUCT}) USING (product_id)
"""

FLAG_PRICE_CHANGES_IN_ORDER = _sequential_repricing_sql(_PRICE_UPDATES)

REPRICED_LINE_COUNTS = f"""
SELECT seq, product_id, unit_price, lines_repriced, average_before, average_after
FROM ({FLAG_PRICE_CHANGES_IN_ORDER})
WHERE qualifies
"""

REPRICING_WITHOUT_SUSPECTS = f"""
WITH trusted AS MATERIALIZED (FROM product_changes ANTI JOIN ({SUSPECT_PRICE_CHANGES}) USING (seq))
SELECT * FROM (WITH product_changes AS (FROM trusted) {REPRICED_LINE_COUNTS})
"""

_OLD_AND_NEW_TOTALS = f"""
SELECT receipt_lines.*, new_price IS NOT NULL AS repriced,
       IF(repriced, quantity::DECIMAL(20,0) * new_price, line_total)::DECIMAL(18,2) AS new_total
FROM receipt_lines
LEFT JOIN (
    SELECT product_id, arg_max(unit_price, seq) AS new_price
    FROM ({REPRICED_LINE_COUNTS}) GROUP BY ALL
) USING (product_id)
"""

REPRICE_LINES = f"""
SELECT receipt_id, product_id, quantity, new_total AS line_total FROM ({_OLD_AND_NEW_TOTALS})
"""

REPRICING_IMPACT = f"""
SELECT date_trunc('month', issued_at)::DATE AS sales_month, count(*) AS line_count,
       count(*) FILTER (repriced) AS lines_repriced,
       count(*) FILTER (line_total IS DISTINCT FROM new_total) AS lines_changed,
       {sum_or_zero_sql("line_total")} AS sales_before, {sum_or_zero_sql("new_total")} AS sales_after,
       (sales_after - sales_before)::DECIMAL(28,2) AS sales_change
FROM receipts JOIN ({_OLD_AND_NEW_TOTALS}) USING (receipt_id)
WHERE issued_at IS NOT NULL
GROUP BY sales_month
"""

_RAISED_PRICES = """
SELECT product_id AS seq, product_id,
       round(unit_price::DECIMAL(28,2) * 1.05)::DECIMAL(18,2) AS unit_price
FROM products
"""

BULK_PRICE_REVISION = f"""
SELECT product_id, products.unit_price AS old_price, raised.unit_price AS new_price,
       average_before, qualifies, lines_repriced
FROM products JOIN ({_sequential_repricing_sql(_RAISED_PRICES)}) raised USING (product_id)
"""

PAYROLL_AFTER_REPRICING = f"""
WITH repriced_lines AS MATERIALIZED ({REPRICE_LINES})
SELECT employee_id, was.sales AS sales_before, now.sales AS sales_after,
       was.eligible AS eligible_before, now.eligible AS eligible_after,
       was.gross_pay AS gross_before, now.gross_pay AS gross_after,
       (now.gross_pay - was.gross_pay)::DECIMAL(18,2) AS pay_change
FROM ({PAYROLL_TRACE}) was
JOIN (WITH receipt_lines AS (FROM repriced_lines) {PAYROLL_TRACE}) now USING (employee_id)
WHERE was.eligible != now.eligible
"""

MONTH_END_CLOSE = f"""
WITH paid AS ({RUN_PAYROLL})
SELECT 'payroll' AS output_name, count(*) AS row_count, {sum_or_zero_sql("gross_pay")} AS amount FROM paid
UNION ALL
SELECT 'seller_report', count(*), {sum_or_zero_sql("gross_pay")}
FROM paid JOIN employees USING (employee_id) WHERE employee_type = 5
UNION ALL
SELECT 'error_log', count(*), NULL FROM ({PAYROLL_ERROR_LOG})
UNION ALL
SELECT 'products', count(*), {sum_or_zero_sql("unit_price")} FROM ({APPLY_PRODUCT_CHANGES})
UNION ALL
SELECT 'rejected_changes', count(*), NULL FROM ({GUARDED_CHANGES}) WHERE status != 'APPLIED'
UNION ALL
SELECT 'receipt_lines', count(*), {sum_or_zero_sql("line_total")} FROM ({REPRICE_LINES})
"""


def _close(month: int) -> str:
    """Build the CTEs for a 2024 month-end close from the prior month's CTEs and changes to date."""
    cutoff_seq_sql = f"SELECT min(seq) FROM product_changes WHERE changed_at >= '2024-{month + 1:02d}-01'"
    changes_cte = f"WITH product_changes AS (FROM feed_{month})"
    prior_lines_cte = f"WITH receipt_lines AS (FROM lines_{month - 1})"
    return f"""
feed_{month} AS MATERIALIZED (FROM product_changes WHERE (seq >= ({cutoff_seq_sql})) IS NOT TRUE),
lines_{month} AS MATERIALIZED ({changes_cte} FROM ({REPRICE_LINES})),
payslips_{month} AS MATERIALIZED (
    {prior_lines_cte} SELECT * REPLACE ({month} AS month)
    FROM ({COMPUTE_PAYROLL}) ANTI JOIN ({PAYROLL_QUARANTINE}) USING (employee_id)
), paid_{month} AS MATERIALIZED (
    FROM payslips_{month} UNION ALL
    FROM paid_{month - 1} ANTI JOIN payslips_{month} USING (month, year, employee_id)
), logged_{month} AS MATERIALIZED (
    {prior_lines_cte} SELECT count(*) - (SELECT count(*) FROM error_log) + (FROM logged_{month - 1})
    FROM ({PAYROLL_ERROR_LOG})
), totals_{month} (output_name, row_count, amount) AS (
    {changes_cte}
    SELECT 'payroll', count(*), {sum_or_zero_sql("gross_pay")} FROM paid_{month}
    UNION ALL
    SELECT 'seller_report', count(*), {sum_or_zero_sql("gross_pay")}
    FROM paid_{month} JOIN employees USING (employee_id) WHERE employee_type = 5
    UNION ALL
    SELECT 'error_log', *, NULL FROM logged_{month}
    UNION ALL
    SELECT 'products', count(*), {sum_or_zero_sql("unit_price")} FROM ({APPLY_PRODUCT_CHANGES})
    UNION ALL
    SELECT 'rejected_changes', count(*), NULL FROM ({GUARDED_CHANGES}) WHERE status != 'APPLIED'
    UNION ALL
    SELECT 'receipt_lines', count(*), {sum_or_zero_sql("line_total")} FROM lines_{month}
)"""


CONSECUTIVE_CLOSES = f"""
WITH lines_4 AS (FROM receipt_lines), paid_4 AS (FROM payroll),
logged_4 AS (SELECT count(*) FROM error_log), {_close(5)}, {_close(6)}, {_close(7)}
SELECT 5 AS close_month, * FROM totals_5
UNION ALL SELECT 6, * FROM totals_6
UNION ALL SELECT 7, * FROM totals_7
"""

RUN_PRODUCT_STATEMENTS = f"""
WITH unsold AS (FROM products ANTI JOIN receipt_lines USING (product_id)),
sold AS (FROM products SEMI JOIN receipt_lines USING (product_id)),
listed AS (FROM sold UNION ALL SELECT 33, NULL, 1000 WHERE 33 NOT IN (SELECT product_id FROM sold)),
floors AS (
    SELECT product_id AS seq, product_id, 1000::DECIMAL(18,2) AS unit_price
    FROM listed WHERE listed.unit_price <= 1000
), rises AS (
    SELECT product_id AS seq, product_id, unit_price + 1000 AS unit_price
    FROM listed WHERE listed.unit_price >= 10000
), floored AS MATERIALIZED ({_sequential_repricing_sql("FROM floors")}),
floored_lines AS MATERIALIZED (
    SELECT receipt_id, product_id, quantity,
           IF(qualifies, quantity::DECIMAL(20,0) * 1000, line_total)::DECIMAL(18,2) AS line_total
    FROM receipt_lines LEFT JOIN floored USING (product_id)
), raised AS (WITH receipt_lines AS (FROM floored_lines) FROM ({_sequential_repricing_sql("FROM rises")}))
SELECT statement_no, product_id, 'APPLIED' AS status, NULL::INT AS error_code,
       unit_price::DECIMAL(18,2) AS unit_price, average_before, qualifies, lines_repriced
FROM (SELECT 5 AS statement_no, * FROM floored UNION ALL SELECT 6, * FROM raised)
UNION ALL SELECT 1, product_id, 'BLOCKED', -20500, NULL, NULL, NULL, NULL FROM unsold
UNION ALL SELECT 2, 33, 'BLOCKED', -20501, 1000, NULL, NULL, NULL
UNION ALL SELECT 3, product_id, 'APPLIED', NULL, NULL, NULL, NULL, NULL FROM unsold
UNION ALL SELECT 4, 33, IF(33 IN (SELECT product_id FROM sold), 'DUPLICATE_KEY', 'APPLIED'),
                 NULL, 1000, NULL, NULL, NULL
"""
