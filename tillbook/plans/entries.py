"""Parse manually entered employee records and upsert them into the employees table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.operators.mutations import get_latest_per_key, upsert
from tillbook.schemas import columns

ENTRY_ORDER = ["entered_at", "entry_id"]

_NAME_FIELDS = ("first_name", "paternal_name", "maternal_name")
_PARSERS = {
    "hire_date": text.parse_date,
    "base_salary": text.parse_amount,
    "education_code": text.parse_code,
    "health_code": text.parse_code,
    "employee_type": text.parse_code,
}


def parse_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate and parse entries, adding the first ``bad_field`` and the raw row as ``keyed``.

    A blank field is a valid null. A field that fails to parse becomes null and makes the entry
    invalid, as does a missing employee ID.
    """
    parsed_columns = {name: F.expr(f"nullif({name}, '')") for name in _NAME_FIELDS}
    parsed_columns |= {name: parse(name) for name, parse in _PARSERS.items()}
    failure_cases = " ".join(
        f"WHEN {name} IS NULL AND trim(keyed.{name}) != '' THEN '{name}'"
        for name in _PARSERS
    )
    return (
        entries.distinct()
        .selectExpr("*", "struct(*) AS keyed")
        .withColumns(parsed_columns)
        .selectExpr(
            *columns("employee_entries"),
            f"CASE WHEN employee_id IS NULL THEN 'employee_id' {failure_cases} END AS bad_field",
            "keyed",
        )
    )


def valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the entries that passed validation."""
    return parsed_df.filter("bad_field IS NULL").drop("bad_field", "keyed")


def get_invalid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the entries that must be re-entered, with their original text."""
    return parsed_df.filter("bad_field IS NOT NULL")


def get_latest_entries(valid_df: DataFrame) -> DataFrame:
    """Return the latest valid entry for each employee."""
    return get_latest_per_key(valid_df, ["employee_id"], ENTRY_ORDER)


def merge_entries(employees: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Upsert one entry per employee into ``employees``, replacing matched rows in full.

    ``merge_action`` indicates whether a row was ``UPDATED``, ``INSERTED`` or ``KEPT``.
    """
    existing_df = employees.selectExpr("employee_id", "'UPDATED' AS merge_action")
    incoming_df = latest_entries.join(existing_df, "employee_id", "left").selectExpr(
        *columns("employees"), "coalesce(merge_action, 'INSERTED') AS merge_action"
    )
    return upsert(
        employees.selectExpr("*", "'KEPT' AS merge_action"),
        incoming_df,
        ["employee_id"],
    )
