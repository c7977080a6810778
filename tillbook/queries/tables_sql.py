"""DuckDB SQL equivalents of the load and DML queries, run against views named after the tables."""

from tillbook.jobs.tables import EXPORTED_TABLES
from tillbook.schemas import TABLE_SCHEMAS


def _control_counts_sql(table: str, column: str, data_type: str) -> str:
    value_sql = f"nullif({column}, '')" if data_type == "string" else column
    length_sql = (
        f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({value_sql}) AS null_count, count(DISTINCT {value_sql}) AS distinct_count,
       {length_sql}::BIGINT AS text_length
FROM {table}
"""


def _parse_column_sql(column: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {data_type}) END"


def _parse_failure_clause(column: str) -> str:
    return f"WHEN typed.{column} IS NULL AND trim(keyed.{column}, ' ') != '' THEN '{column}'"


LOAD_TABLES = "UNION ALL".join(
    _control_counts_sql(table, column, data_type)
    for table in EXPORTED_TABLES
    for column, data_type in TABLE_SCHEMAS[table].items()
)

_HIRE_DATE_SQL = _parse_column_sql("hire_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
_AMOUNT_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,2})?"
_CODE_PATTERN = "[0-9]{1,9}"

LOAD_EMPLOYEE_ENTRIES = f"""
WITH keyed AS (
    SELECT DISTINCT * FROM employee_entries
), typed AS (
    SELECT entry_id, entered_at, employee_id, nullif(first_name, '') AS first_name,
           nullif(paternal_name, '') AS paternal_name, nullif(maternal_name, '') AS maternal_name,
           CASE WHEN year({_HIRE_DATE_SQL}) >= 1900 THEN {_HIRE_DATE_SQL} END AS hire_date,
           {_parse_column_sql("base_salary", _AMOUNT_PATTERN, "DECIMAL(18,2)")} AS base_salary,
           {_parse_column_sql("education_code", _CODE_PATTERN, "INT")} AS education_code,
           {_parse_column_sql("health_code", _CODE_PATTERN, "INT")} AS health_code,
           {_parse_column_sql("employee_type", _CODE_PATTERN, "INT")} AS employee_type
    FROM keyed
)
SELECT typed.*,
       CASE WHEN typed.employee_id IS NULL THEN 'employee_id'
            {_parse_failure_clause("hire_date")} {_parse_failure_clause("base_salary")} {_parse_failure_clause("education_code")}
            {_parse_failure_clause("health_code")} {_parse_failure_clause("employee_type")} END AS bad_field
FROM typed JOIN keyed USING (entry_id)
"""

UPSERT_EMPLOYEES = f"""
WITH winners AS (
    SELECT * EXCLUDE (entry_id, entered_at, bad_field) FROM ({LOAD_EMPLOYEE_ENTRIES})
    WHERE bad_field IS NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY entered_at DESC, entry_id DESC) = 1
)
SELECT *, IF(employee_id IN (SELECT employee_id FROM employees), 'UPDATED', 'INSERTED')
           AS merge_action
FROM winners
UNION ALL
SELECT *, 'KEPT' FROM employees ANTI JOIN winners USING (employee_id)
"""

INSERT_ROWS = """
SELECT * FROM products
UNION ALL
SELECT DISTINCT product_id, 'UNLISTED', NULL
FROM receipt_lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
"""

DELETE_WHERE = (
    "SELECT * FROM receipts WHERE issued_at IS NULL OR year(issued_at) >= 2023"
)

UPDATE_WHERE = """
SELECT * EXCLUDE (promoted) REPLACE (
    IF(promoted, round(base_salary::DECIMAL(28,2) * 1.08), base_salary)::DECIMAL(18,2)
        AS base_salary,
    IF(promoted, 3, employee_type) AS employee_type
)
FROM (SELECT *, employee_type = 5 AND hire_date < DATE '2014-01-01' AS promoted FROM employees)
"""
