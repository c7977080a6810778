"""Sales metrics computed from receipts and their lines.

Sales are aggregated over *pairs* of a line and a receipt row joined on receipt id, so a duplicated
receipt counts its lines twice. Rows with the same receipt id are identical, so most plans here
deduplicate them into one row with a ``copies`` count instead of running a many-to-many join.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates, money
from tillbook.operators.joins import KeyRange, join_lookup, join_many_to_many


def filter_receipts_by_years(receipts: DataFrame, years: Collection[int]) -> DataFrame:
    """Return the receipt rows issued in the given calendar years."""
    return receipts.filter(dates.in_years("issued_at", years))


def filter_prior_year_receipts(receipts: DataFrame, year: int) -> DataFrame:
    """Return the receipt rows issued in the calendar year before ``year``."""
    return filter_receipts_by_years(receipts, [year - 1])


def filter_dated_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipt rows with a non-null ``issued_at``."""
    return receipts.filter("issued_at IS NOT NULL")


def deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Return one row per ``receipt_id``, with its original row count as ``copies``."""
    # Group by the id alone so the output is already partitioned on the key for the join with lines.
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in receipts.columns
        if name != "receipt_id"
    ]
    return receipts.groupBy("receipt_id").agg(*agg_exprs, F.expr("count(*) AS copies"))


def join_lines_to_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each line to every matching receipt row, keeping the columns of both."""
    pairs = join_many_to_many(
        KeyRange.of(receipts, "receipt_id").prune(lines), receipts, "receipt_id"
    )
    return pairs.selectExpr(*receipts.columns, *lines.drop("receipt_id").columns)


def join_lines_to_deduplicated_receipts(
    receipts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Inner join lines to deduplicated receipts, adding the receipt columns and ``copies``."""
    id_range = KeyRange.of(receipts, "receipt_id")
    return join_lookup(
        id_range.prune(lines),
        deduplicate_receipts(receipts),
        "receipt_id",
        lookup_rows=id_range.rows,
    )


def aggregate_lines_by_receipt(lines: DataFrame) -> DataFrame:
    """Return each receipt's ``lines`` count and ``lines_total`` (null if all totals are null)."""
    return lines.groupBy("receipt_id").agg(
        F.expr("count(*) AS lines"), F.expr("sum(line_total) AS lines_total")
    )


def compute_receipt_amounts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per receipt, including empty ones, with its ``amount`` and ``pairs`` count.

    Both sides are aggregated to one row per receipt before the join, so receipts with many lines
    or many duplicates cannot cause skew.
    """
    # Almost no receipts are duplicated, so skip the expensive wide decimal multiplication.
    amount_sql = "IF(copies = 1, lines_total, lines_total * copies) AS amount"
    return (
        deduplicate_receipts(receipts)
        .join(aggregate_lines_by_receipt(lines), "receipt_id", "left")
        .selectExpr("*", amount_sql, "coalesce(lines, 0) * copies AS pairs")
    )


def compute_period_amounts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Run :func:`compute_receipt_amounts` on receipts already filtered to a period.

    Lines have no date column to filter on, so they are pruned by the period's receipt id range.
    To the extent that ids increase over time, this lets the scan skip lines from other years.
    """
    return compute_receipt_amounts(
        receipts, KeyRange.of(receipts, "receipt_id").prune(lines)
    )


def aggregate_sales(amounts: DataFrame, *groups: str) -> DataFrame:
    """Compute ``receipt_count`` and ``total_sales``, grouped by the SQL expressions in ``groups``.

    ``amounts`` is the output of :func:`compute_receipt_amounts`.
    """
    return amounts.groupBy(*map(F.expr, groups)).agg(
        F.expr("count(*) AS receipt_count"),
        money.sum_or_null("amount").alias("total_sales"),
    )


def roll_up(sales: DataFrame, *groups: str) -> DataFrame:
    """Roll up :func:`aggregate_sales` rows by ``groups``, or to a grand total if there are none."""
    return sales.groupBy(*groups).agg(
        F.expr("coalesce(sum(receipt_count), 0) AS receipt_count"),
        money.sum_or_null("total_sales").alias("total_sales"),
    )


def with_average_receipt(sales: DataFrame) -> DataFrame:
    """Add ``average_receipt`` to :func:`aggregate_sales` rows. Empty receipts lower the average."""
    average = money.average_per_receipt("total_sales", "receipt_count")
    return sales.withColumn("average_receipt", average)


def collect_averages(sales: DataFrame, period_col: str) -> Mapping[Any, Decimal | None]:
    """Collect the average receipt per period, defaulting to 0. Assumes few distinct periods."""
    period_averages = with_average_receipt(roll_up(sales, period_col)).selectExpr(
        period_col, "average_receipt"
    )
    return defaultdict(Decimal, period_averages.collect())


def average_receipt(receipts: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the sales, receipt count and average for the year before ``as_of``."""
    amounts = compute_period_amounts(
        filter_prior_year_receipts(receipts, as_of.year).select("receipt_id"), lines
    )
    return with_average_receipt(aggregate_sales(amounts)).selectExpr(
        f"{as_of.year - 1} AS sales_year",
        "total_sales",
        "receipt_count",
        "average_receipt",
    )


def compute_annual_sales(
    receipts: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return one row with total sales for the year before ``as_of``, null if there were none."""
    return average_receipt(receipts, lines, as_of).select("sales_year", "total_sales")


def receipt_count(receipts: DataFrame, as_of: date) -> DataFrame:
    """Count distinct receipts in the year before ``as_of`` as one row, without scanning lines."""
    return filter_prior_year_receipts(receipts, as_of.year).selectExpr(
        f"{as_of.year - 1} AS sales_year", "count(DISTINCT receipt_id) AS receipt_count"
    )


def compute_yearly_employee_sales(
    receipts: DataFrame, lines: DataFrame, years: Collection[int]
) -> DataFrame:
    """Compute unrounded sales per ``employee_id`` and ``sales_year``.

    Receipts with no employee are kept under a null id, so the rows sum to each year's total.
    """
    receipts = filter_receipts_by_years(receipts, years).selectExpr(
        "receipt_id", "employee_id", "year(issued_at) AS sales_year"
    )
    receipt_totals = (
        KeyRange.of(receipts, "receipt_id")
        .prune(lines)
        .selectExpr("receipt_id", f"{money.cents('line_total')} AS cents")
        .groupBy("receipt_id")
        .agg(*money.split_sums("cents", "cents"))
    )
    # Sum receipts with the same copy count as integers first to minimize wide decimal arithmetic.
    sum_exprs = [F.sum(name).alias(name) for name in receipt_totals.columns[1:]]
    return (
        deduplicate_receipts(receipts)
        .join(receipt_totals, "receipt_id", "left")
        .groupBy("employee_id", "sales_year", "copies")
        .agg(F.expr("count(*) AS receipt_count"), *sum_exprs)
        .selectExpr(
            "*",
            f"{money.combine_split_sums_sql('cents')} * copies * 0.01 AS total_sales",
        )
        .transform(roll_up, "employee_id", "sales_year")
    )


def employee_sales(receipts: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Compute unrounded sales per ``employee_id`` for the year before the payroll ``year``."""
    return compute_yearly_employee_sales(receipts, lines, [year - 1]).drop("sales_year")


def attach_sales(
    employees: DataFrame, sales: DataFrame, on: Sequence[str] = ("employee_id",)
) -> DataFrame:
    """Add ``receipt_count`` and ``sales`` in whole pesos to each employee, both defaulting to 0."""
    metric_cols = {
        "receipt_count": F.expr("coalesce(receipt_count, 0)"),
        "sales": money.round_to_pesos("coalesce(total_sales, 0)"),
    }
    return (
        employees.join(sales, list(on), "left")
        .withColumns(metric_cols)
        .drop("total_sales")
    )


def attach_average(df: DataFrame, average: DataFrame) -> DataFrame:
    """Add ``average_receipt`` from a single-row DataFrame to every row via a scalar subquery."""
    return df.withColumn("average_receipt", average.select("average_receipt").scalar())
