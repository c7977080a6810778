"""Sales reports by month, seller and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates, money
from tillbook.operators.running import (
    group_sum,
    row_number,
    add_running_aggregates,
    cumulative_sum,
)
from tillbook.plans import sales
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import TOTAL_TYPE


def monthly_sales(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly sales and average receipt, with year-to-date average and prior-year sales."""
    monthly_totals = sales.with_average_receipt(
        sales.aggregate_sales(
            _get_amounts_with_month(receipts.drop("employee_id"), lines), "sales_month"
        )
    )
    # Both windows run over one row per month.
    ytd_window = "OVER (PARTITION BY year(sales_month) ORDER BY sales_month)"
    prior_year_window = """OVER (PARTITION BY month(sales_month) ORDER BY year(sales_month)
                           RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        monthly_totals.selectExpr(
            "*",
            f"sum(total_sales) {ytd_window} AS sales_ytd",
            f"sum(receipt_count) {ytd_window} AS receipts_ytd",
        )
        .withColumn(
            "average_ytd", money.average_per_receipt("sales_ytd", "receipts_ytd")
        )
        .withColumn("prior_year_sales", F.expr(f"max(total_sales) {prior_year_window}"))
        .drop("sales_ytd", "receipts_ytd")
    )


def rank_top_sellers_by_month(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    top_n: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top sellers for each month. Ties share a rank.

    The rank filter directly follows the window, so Spark keeps only each task's top rows per
    month before the shuffle.
    """
    sellers = employees.filter(f"employee_type = {rules.seller_type:d}")
    rank_sql = (
        "rank() OVER (PARTITION BY sales_month ORDER BY total_sales DESC) AS sales_rank"
    )
    return (
        sales.aggregate_sales(
            _get_amounts_with_month(receipts, lines), "sales_month", "employee_id"
        )
        .filter("total_sales IS NOT NULL")
        .join(sellers.select("employee_id"), "employee_id")
        .selectExpr("sales_month", "employee_id", "total_sales AS sales", rank_sql)
        .filter(f"sales_rank <= {top_n:d}")
    )


def compute_product_sales_share(
    receipts: DataFrame, lines: DataFrame, year: int
) -> DataFrame:
    """Rank all products sold in ``year`` by sales, with their cumulative share of total sales."""
    product_lines = sales.join_lines_to_deduplicated_receipts(
        sales.filter_receipts_by_years(receipts, [year]).select("receipt_id"),
        lines.filter("product_id IS NOT NULL"),
    )
    product_totals = product_lines.groupBy("product_id").agg(
        F.expr("CAST(coalesce(sum(quantity * copies), 0) AS DECIMAL(22,0)) AS units"),
        money.total("line_total * copies").alias("sales"),
    )
    ranked = add_running_aggregates(
        product_totals,
        key=[],
        order=["-sales", "product_id"],
        sales_rank=row_number(),
        sales_so_far=cumulative_sum("sales"),
        all_sales=group_sum("sales"),
    )
    return ranked.selectExpr(
        "product_id",
        "units",
        "sales",
        "sales_rank",
        f"CAST(sales_so_far AS {TOTAL_TYPE}) AS running_sales",
        "try_divide(double(sales_so_far), double(all_sales)) AS running_share",
    )


def _get_amounts_with_month(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    amounts = sales.compute_receipt_amounts(
        sales.filter_dated_receipts(receipts), lines
    )
    return amounts.withColumn("sales_month", dates.month_start("issued_at"))
