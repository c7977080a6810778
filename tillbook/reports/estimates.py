"""Approximate sales aggregates based on sketches and samples with known error bounds."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates
from tillbook.operators.joins import join_lookup
from tillbook.plans import sales
from tillbook.schemas import TOTAL_TYPE
from tillbook.session import materialize

# 2^14 registers give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000
_SAMPLE_HASH_BUCKETS = 1_000_000
_CANDIDATE_GROUPS = 512

_DISTINCT_COUNT_COLUMNS = {
    "receipts": "receipt_id",
    "employees": "employee_id",
    "products": "product_id",
}


def estimate_distinct_counts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate distinct receipts, employees and products per month and per year.

    Builds monthly HyperLogLog sketches from the lines and unions them for the yearly estimates.
    """
    sales_lines = sales.join_lines_to_deduplicated_receipts(
        sales.filter_dated_receipts(receipts).withColumn(
            "issued_at", dates.month_start("issued_at")
        ),
        lines.select("receipt_id", "product_id"),
    )
    monthly_sketches = sales_lines.groupBy("issued_at").agg(
        F.expr("sum(copies) AS line_count"),
        *(
            F.expr(f"hll_sketch_agg({column}, {_HLL_LG_CONFIG_K}) AS {name}")
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    periods_expr = (
        "array(date_format(issued_at, 'yyyy-MM'), date_format(issued_at, 'yyyy'))"
    )
    return (
        monthly_sketches.selectExpr("*", f"explode({periods_expr}) AS sales_period")
        .groupBy("sales_period")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def receipt_total_quantiles(
    receipts: DataFrame, lines: DataFrame, levels: Sequence[Decimal]
) -> DataFrame:
    """Estimate yearly quantiles of receipt totals, with a rank error of at most 0.01%.

    Duplicate receipts are counted once. The sketch stores doubles, which lose precision for very
    large totals, so a second pass selects the exact decimal from the totals that round to each
    approximate quantile.
    """
    amounts = sales.compute_receipt_amounts(
        sales.filter_dated_receipts(receipts).drop("employee_id"), lines
    )
    totals = materialize(
        amounts.selectExpr(
            "year(issued_at) AS sales_year", "coalesce(lines_total, 0) AS total"
        )
    )
    levels_expr = f"array({', '.join(f'{level:f}' for level in levels)})"
    approx_quantiles = materialize(
        totals.groupBy("sales_year").agg(
            F.expr("count(*) AS receipt_count"),
            F.expr(
                f"percentile_approx(double(total), {levels_expr}, {_QUANTILE_ACCURACY}) AS found"
            ),
        )
    )
    # All totals below the approximate quantile collapse into one group with a null candidate.
    candidate = F.expr("IF(double(total) = found[place], total, NULL) AS candidate")
    cumulative_count_expr = (
        "sum(count) OVER (PARTITION BY sales_year, level ORDER BY candidate) AS reached"
    )
    quantile_expr = "min(candidate) FILTER (WHERE reached >= level * receipt_count)"
    return (
        join_lookup(
            totals, approx_quantiles, "sales_year", lookup_rows=approx_quantiles.count()
        )
        .selectExpr("*", f"posexplode({levels_expr}) AS (place, level)")
        .filter("double(total) <= found[place]")
        .groupBy("sales_year", "level", "receipt_count", candidate)
        .count()
        .selectExpr(
            "*", cumulative_count_expr, "CAST(level AS DECIMAL(3,2)) AS quantile_level"
        )
        .groupBy("sales_year", "quantile_level", "receipt_count")
        .agg(
            F.expr(
                f"CAST(coalesce({quantile_expr}, max(candidate)) AS {TOTAL_TYPE}) AS receipt_total"
            )
        )
    )


def frequent_products(
    lines: DataFrame, support: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find products on at least a ``support`` fraction of all lines using frequent-items sketches.

    Per-partition sketches are merged into a bounded number of top-k lists, whose counts are summed.
    Sketching and top-k truncation each add a frequency error below ``support / 8``, regardless of
    row order. A threshold of ``0.75 * support`` therefore keeps every frequent product and none
    below ``support / 2``.
    """
    top_k = int(8 / support)
    top_k_lists = materialize(
        lines.filter("product_id IS NOT NULL")
        .selectExpr(
            "product_id", f"spark_partition_id() % {_CANDIDATE_GROUPS} AS list_no"
        )
        .groupBy("list_no")
        .agg(
            F.expr(f"approx_top_k(product_id, {top_k}, {3 * top_k}) AS top"),
            F.expr("count(*) AS lines"),
        )
    )
    return (
        top_k_lists.selectExpr("inline(top) AS (product_id, lines)")
        .groupBy("product_id")
        .agg(F.expr("sum(lines) AS approx_lines"))
        .withColumn("total_lines", top_k_lists.selectExpr("sum(lines)").scalar())
        .filter(f"approx_lines >= 0.75 * {support:f} * total_lines")
    )


def average_receipt_estimate(
    receipts: DataFrame, lines: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Estimate each year's mean receipt and its standard error from a ``fraction`` of its receipts.

    Sampling by a hash of the receipt ID is deterministic and selects the same receipts from both
    tables at scan time, so only the sampled lines are aggregated and shuffled.
    """
    is_sampled = f"pmod(xxhash64(receipt_id), {_SAMPLE_HASH_BUCKETS}) < {round(fraction * _SAMPLE_HASH_BUCKETS)}"
    amounts = sales.compute_receipt_amounts(
        sales.filter_dated_receipts(receipts).drop("employee_id"),
        lines.filter(is_sampled),
    )
    return (
        amounts.selectExpr(
            "year(issued_at) AS sales_year",
            f"IF({is_sampled}, double(coalesce(amount, 0)), NULL) AS sampled",
        )
        .groupBy("sales_year")
        .agg(
            F.expr("count(*) AS receipt_count"),
            F.expr("count(sampled) AS sample_size"),
            F.expr("avg(sampled) AS estimate"),
            F.expr(
                "try_divide(stddev_samp(sampled), sqrt(count(sampled))) AS standard_error"
            ),
        )
    )
