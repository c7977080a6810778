"""Schema definitions for all input tables."""

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(7,4)"

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "receipts": {
        "receipt_id": "bigint",
        "employee_id": "bigint",
        "issued_at": "timestamp_ntz",
    },
    "receipt_lines": {
        "receipt_id": "bigint",
        "product_id": "bigint",
        "quantity": "decimal(12,0)",
        "line_total": MONEY_TYPE,
    },
    "employees": {
        "employee_id": "bigint",
        "first_name": "string",
        "paternal_name": "string",
        "maternal_name": "string",
        "hire_date": "date",
        "base_salary": MONEY_TYPE,
        "education_code": "int",
        "health_code": "int",
        "employee_type": "int",
    },
    "products": {
        "product_id": "bigint",
        "description": "string",
        "unit_price": MONEY_TYPE,
    },
    "seniority_bands": {
        "min_years": "int",
        "max_years": "int",
        "pct": RATE_TYPE,
    },
    "education_rates": {
        "education_code": "int",
        "pct": RATE_TYPE,
    },
    "payroll": {
        "month": "int",
        "year": "int",
        "employee_id": "bigint",
        "employee_name": "string",
        "base_salary": MONEY_TYPE,
        "seniority_allowance": MONEY_TYPE,
        "education_allowance": MONEY_TYPE,
        "gross_pay": MONEY_TYPE,
    },
    "error_log": {
        "error_id": "bigint",
        "routine": "string",
        "error_code": "string",
        "detail": "string",
        "employee_id": "bigint",
        "run_id": "string",
    },
    "product_changes": {
        "seq": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        "product_id": "bigint",
        "sets_price": "boolean",
        "unit_price": MONEY_TYPE,
        "description": "string",
        "batch_no": "int",
    },
    "employee_entries": {
        "entry_id": "bigint",
        "entered_at": "timestamp_ntz",
        "employee_id": "bigint",
        "first_name": "string",
        "paternal_name": "string",
        "maternal_name": "string",
        "hire_date": "string",
        "base_salary": "string",
        "education_code": "string",
        "health_code": "string",
        "employee_type": "string",
    },
    "payroll_calls": {
        "run_id": "string",
        "called_at": "timestamp_ntz",
        "year": "int",
        "month": "int",
    },
}

PAYSLIP_KEY = ["year", "month", "employee_id"]
PAYSLIP_AMOUNT_COLUMNS = [
    "base_salary",
    "seniority_allowance",
    "education_allowance",
    "gross_pay",
]


class SchemaError(ValueError):
    """Raised when an input's columns do not match the table's declared schema."""


def columns(table: str) -> list[str]:
    """Return the table's column names in schema order."""
    return list(TABLE_SCHEMAS[table])


def get_table_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
