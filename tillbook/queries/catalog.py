"""Queries on product changes and the repricing rule."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import catalog as jobs
from tillbook.jobs.statements import Statement, run_statements
from tillbook.plans import catalog, payroll, repricing, sales
from tillbook.queries.defaults import DEFAULT_RUN, create_warehouse, read
from tillbook.reports import catalog as reports
from tillbook.reports import what_if
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.sources.tables import Folder, load_validated_source

_FEED_TABLES = ("products", "product_changes")
_NEVER_SOLD = """NOT EXISTS (
    SELECT * FROM (SELECT DISTINCT product_id AS sold FROM receipt_lines) WHERE sold = product_id
)"""

# A delete and an insert attempted on a Monday and retried on Saturday, then two price updates.
STATEMENTS = (
    Statement("DELETE", datetime(2024, 6, 17), _NEVER_SOLD),
    Statement(
        "INSERT",
        datetime(2024, 6, 17),
        values={"product_id": "33", "unit_price": "1000"},
    ),
    Statement("DELETE", datetime(2024, 6, 22), _NEVER_SOLD),
    Statement(
        "INSERT",
        datetime(2024, 6, 22),
        values={"product_id": "33", "unit_price": "1000"},
    ),
    Statement(
        "UPDATE", datetime(2024, 6, 24), "unit_price <= 1000", {"unit_price": "1000"}
    ),
    Statement(
        "UPDATE",
        datetime(2024, 6, 24),
        "unit_price >= 10000",
        {"unit_price": "unit_price + 1000"},
    ),
)


def flag_weekdays(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate changes and flag those made on a day when the catalog is protected."""
    (changes,) = read(spark, location, "product_changes")
    return catalog.flag_weekdays(
        changes.select("seq", "op", "changed_at").distinct(), rules
    )


def guard_changes(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the status of each change: applied, blocked, no matching product, or duplicate."""
    return catalog.guard_changes(
        *read(spark, location, *_FEED_TABLES), rules
    ).selectExpr(
        "seq", "product_id", "op", "changed_at", "is_weekday", "status", "error_code"
    )


def apply_product_changes(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the change feed, blocking weekday inserts and deletes, and return the product table."""
    return jobs.apply_changes(Folder(spark, location), create_warehouse(spark), rules)


def product_price_history(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's stored price versions, with the changes that start and end them."""
    return jobs.build_price_history(
        Folder(spark, location), create_warehouse(spark), rules
    )


def blocked_change_followup(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report which blocked inserts and deletes were applied later and which are still pending."""
    validated_changes = catalog.guard_changes(
        *read(spark, location, *_FEED_TABLES), rules
    )
    return reports.match_blocked_change_followups(validated_changes, rules)


def catalog_net_changes(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the feed's net changes to the catalog, with each affected product's receipt lines."""
    products, changes, lines = read(spark, location, *_FEED_TABLES, "receipt_lines")
    return reports.compute_net_changes(
        products, catalog.guard_changes(products, changes, rules), lines
    )


def list_price_audit(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare this year's receipt lines with the list price in effect at the time of sale."""
    receipts, lines, products, changes = read(spark, location, *repricing.INPUT_TABLES)
    validated_changes = catalog.guard_changes(products, changes, rules)
    return reports.list_price_audit(
        receipts, lines, products, validated_changes, run.as_of.year
    )


def suspect_price_changes(
    spark: SparkSession, location: str, factor: int = 5
) -> DataFrame:
    """Find new prices far from the product's typical selling price, likely data entry errors."""
    tables = read(spark, location, "product_changes", "receipt_lines")
    return reports.find_price_change_outliers(*tables, factor)


def flag_price_changes(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag applied price updates against a fixed average and count the lines they would reprice."""
    receipts, lines, products, changes = read(spark, location, *repricing.INPUT_TABLES)
    updates = catalog.price_updates(catalog.guard_changes(products, changes, rules))
    average = sales.average_receipt(receipts, lines, run.as_of)
    flagged_updates = repricing.flag_price_changes(updates, average, rules)
    return repricing.add_repriced_line_counts(lines, flagged_updates)


def flag_price_changes_in_order(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate applied price updates in order, recomputing the average after each repricing."""
    _, result = _run_repricing(spark, location, run, rules)
    return result.verdicts()


def repriced_line_counts(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return qualifying updates with their repriced line count and the average before and after."""
    _, result = _run_repricing(spark, location, run, rules)
    return result.qualifying.rows


def reprice_lines(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply all qualifying price updates and return the stored receipt lines."""
    source = Folder(spark, location)
    return jobs.apply_changes_and_reprice(
        source, create_warehouse(spark), run.as_of, rules
    )


def repricing_without_suspects(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the updates that still trigger repricing after price outliers are excluded."""
    source = Folder(spark, location)
    return jobs.reprice_without_suspects(
        source, create_warehouse(spark), run.as_of, rules=rules
    )


def repricing_impact(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute how much the repricing rule changes each month's recorded sales."""
    tables, result = _run_repricing(spark, location, run, rules)
    return reports.repricing_impact(
        tables.receipts, tables.receipt_lines, result.qualifying
    )


def bulk_price_revision(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rise_pct: Decimal = Decimal(5),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Increase all list prices by ``rise_pct`` and return the repricing result for each product."""
    source = Folder(spark, location)
    return jobs.revise_prices(
        source, create_warehouse(spark), run.as_of, rise_pct, rules
    )


def run_product_statements(
    spark: SparkSession,
    location: str,
    statements: Sequence[Statement] = STATEMENTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run conditional DML under the weekday and repricing rules and return per-product results."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    return run_statements(source, warehouse, statements, "statements-1", rules)


def payroll_after_repricing(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find employees whose sales eligibility and pay would change in a rerun after repricing."""
    source = load_validated_source(
        Folder(spark, location), *payroll.INPUTS, *_FEED_TABLES
    )
    _, result = repricing.evaluate_change_feed(
        repricing.PricingTables.load(source), run.as_of, rules
    )
    tables = payroll.PayrollTables.load(source)
    repriced_lines = repricing.reprice_lines(tables.receipt_lines, result.qualifying)
    return what_if.find_eligibility_changes(tables, repriced_lines, run, rules)


def _run_repricing(
    spark: SparkSession, location: str, run: PayRun, rules: Rules
) -> tuple[repricing.PricingTables, repricing.RepricingResult]:
    tables = repricing.PricingTables.load(Folder(spark, location))
    _, result = repricing.evaluate_change_feed(tables, run.as_of, rules)
    return tables, result
