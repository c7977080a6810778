"""Jobs that maintain the employee table."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.mutations import update_where
from tillbook.plans import entries
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import materialize
from tillbook.sources.tables import TableSource, load_table, load_tables
from tillbook.sources.warehouse import Warehouse


def load_entries(source: TableSource, warehouse: Warehouse) -> DataFrame:
    """Write ``valid_entries`` and ``quarantined_entries``, and return the parsed rows of both."""
    parsed_df = materialize(
        entries.parse_entries(load_table(source, "employee_entries"))
    )
    with warehouse.commit() as commit:
        commit.replace("valid_entries", entries.valid_entries(parsed_df))
        commit.replace("quarantined_entries", entries.get_invalid_entries(parsed_df))
    snapshot = warehouse.snapshot()
    quarantined_df = snapshot.read("quarantined_entries").drop("keyed")
    return snapshot.read("valid_entries").unionByName(
        quarantined_df, allowMissingColumns=True
    )


def merge_entries(source: TableSource, warehouse: Warehouse) -> DataFrame:
    """Merge each employee's latest valid entry into ``employees``, then write and return it."""
    employees_df, raw_entries_df = load_tables(source, "employees", "employee_entries")
    latest_df = entries.get_latest_entries(
        entries.valid_entries(entries.parse_entries(raw_entries_df))
    )
    return warehouse.store(
        "employees", entries.merge_entries(employees_df, materialize(latest_df))
    )


def promote_sellers(
    source: TableSource,
    warehouse: Warehouse,
    hired_before: date,
    new_type: int,
    raise_pct: Decimal,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Promote sellers hired before the cutoff with a raise, then write and return ``employees``."""
    updated_df = update_where(
        load_table(source, "employees"),
        F.expr(
            f"employee_type = {rules.seller_type:d} AND hire_date < DATE '{hired_before}'"
        ),
        {
            "employee_type": F.lit(new_type),
            "base_salary": money.scale_amount("base_salary", 1 + raise_pct / 100),
        },
    )
    return warehouse.store("employees", updated_df)
