"""Queries that load or modify tables and return the stored result."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import catalog, staff, tables
from tillbook.queries.defaults import DEFAULT_RUN, create_warehouse
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.session import new_scratch_path
from tillbook.sources.tables import Folder


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Export the tables as text, reload them and return per-column control counts."""
    export_path = new_scratch_path(spark, "exports")
    tables.export_tables(Folder(spark, location), export_path)
    return tables.import_tables(export_path, create_warehouse(spark))


def load_employee_entries(spark: SparkSession, location: str) -> DataFrame:
    """Parse manually entered employee records, reporting the first invalid field of each."""
    return staff.load_entries(Folder(spark, location), create_warehouse(spark))


def upsert_employees(spark: SparkSession, location: str) -> DataFrame:
    """Upsert each employee's latest valid entry and return the employee table."""
    return staff.merge_entries(Folder(spark, location), create_warehouse(spark))


def insert_rows(spark: SparkSession, location: str) -> DataFrame:
    """Insert placeholders for sold products missing from the catalog and return the product table."""
    return catalog.add_unlisted_products(
        Folder(spark, location), create_warehouse(spark)
    )


def delete_where(
    spark: SparkSession, location: str, run: PayRun = DEFAULT_RUN
) -> DataFrame:
    """Purge receipts issued before the run's sales year and return the remaining receipts."""
    cutoff_date = date(min(run.sales_year, run.average_year), 1, 1)
    return tables.purge_receipts(
        Folder(spark, location), create_warehouse(spark), cutoff_date
    )


def update_where(
    spark: SparkSession,
    location: str,
    hired_before: date = date(2014, 1, 1),
    new_type: int = 3,
    raise_pct: Decimal = Decimal(8),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Promote sellers hired before ``hired_before`` with a raise and return the employee table."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    return staff.promote_sellers(
        source, warehouse, hired_before, new_type, raise_pct, rules
    )
