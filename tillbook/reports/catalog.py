"""Reports on catalog changes and on how list prices compare with the prices charged.

``guarded_changes`` is the output of :func:`tillbook.plans.catalog.guard_changes`. Reverse
chronological scans order by ``~seq``, which sorts like ``-seq`` but cannot overflow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates, money
from tillbook.operators.joins import join_lookup, salt_hash
from tillbook.operators.mutations import union_by_name
from tillbook.operators.quantiles import lower_median
from tillbook.operators.running import (
    group_sum,
    last_preceding,
    add_running_aggregates,
    cumulative_sum,
)
from tillbook.plans import catalog, sales
from tillbook.plans.feedback import QualifyingUpdates
from tillbook.plans.repricing import line_counts, with_new_totals
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import MONEY_TYPE, TOTAL_TYPE


def price_history(products: DataFrame, guarded_changes: DataFrame) -> DataFrame:
    """Return each product's price versions with their validity ranges (SCD Type 2)."""
    initial_prices = products.selectExpr("product_id", "'LISTED' AS op", "unit_price")
    events = catalog.get_price_events(guarded_changes).unionByName(
        initial_prices, allowMissingColumns=True
    )
    events_with_next = add_running_aggregates(
        events,
        key=["product_id"],
        order=["seq IS NULL", "~seq"],
        next=last_preceding("struct(seq, changed_at)"),
        versions=group_sum("int(op != 'DELETE')"),
        versions_from_here=cumulative_sum("int(op != 'DELETE')"),
    )
    return events_with_next.filter("op != 'DELETE'").selectExpr(
        "product_id",
        "CAST(versions - versions_from_here + 1 AS INT) AS version_no",
        "unit_price",
        "seq AS from_seq",
        "changed_at AS valid_from",
        "next.seq AS to_seq",
        "next.changed_at AS valid_to",
    )


def match_blocked_change_followups(
    guarded_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each blocked change to the next applied change with the same product and op, if any."""
    attempts = guarded_changes.filter(
        "op != 'UPDATE' AND status IN ('APPLIED', 'BLOCKED')"
    ).selectExpr("seq", "product_id", "op", "changed_at", "status")
    with_next_applied = add_running_aggregates(
        attempts,
        key=["product_id", "op"],
        order=["~seq"],
        resolved=last_preceding(
            f"IF({catalog.IS_APPLIED}, struct(seq, changed_at), NULL)"
        ),
    )
    allowed_weekdays = set(range(7)) - set(rules.protected_days)
    return (
        with_next_applied.filter("status = 'BLOCKED'")
        .withColumn(
            "next_allowed_date",
            dates.next_matching_weekday("changed_at", allowed_weekdays),
        )
        .selectExpr(
            "seq",
            "product_id",
            "op",
            "changed_at",
            "next_allowed_date",
            "resolved.seq AS resolved_seq",
            "CAST(resolved.changed_at - changed_at AS BIGINT) AS wait_seconds",
        )
    )


def compute_net_changes(
    products: DataFrame, guarded_changes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the change feed's net additions, removals and updates, with line counts per product."""
    changed_products = catalog.get_old_and_new_values(products, guarded_changes).filter(
        "NOT old <=> new"
    )
    return changed_products.join(line_counts(lines), "product_id", "left").selectExpr(
        "product_id",
        "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
        " AS net_change",
        "old.description AS old_description",
        "new.description AS new_description",
        "old.unit_price AS old_price",
        "new.unit_price AS new_price",
        "coalesce(line_count, 0) AS line_count",
    )


def list_price_audit(
    receipts: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    guarded_changes: DataFrame,
    year: int,
) -> DataFrame:
    """Compare lines sold in ``year`` with the list price at the time of sale, per product.

    Performs an as-of join by unioning lines and price events into one timeline per product and
    forward-filling the latest price. This avoids joining each line to all of its product's prices.
    """
    sales_lines = sales.join_lines_to_deduplicated_receipts(
        sales.filter_receipts_by_years(receipts, [year]).drop("employee_id"),
        lines.filter(
            "product_id IS NOT NULL AND quantity > 0 AND line_total IS NOT NULL"
        ),
    )
    # Order is irrelevant within a timestamp, but salting lets tied lines split across partitions.
    sales_events = sales_lines.withColumn("turn", salt_hash()).selectExpr(
        "product_id", "issued_at AS at", "turn", "quantity", "line_total", "copies"
    )
    price_events = catalog.get_price_events(guarded_changes).selectExpr(
        "product_id", "changed_at AS at", "seq AS turn", "struct(unit_price) AS price"
    )
    initial_prices = products.selectExpr("product_id", "struct(unit_price) AS price")
    timeline = add_running_aggregates(
        union_by_name(sales_events, price_events, initial_prices),
        key=["product_id"],
        order=["at", "price IS NULL", "turn"],
        in_force=last_preceding("price"),
    )
    return (
        timeline.filter("price IS NULL")
        .selectExpr(
            "product_id", "copies", "line_total - quantity * in_force.unit_price AS gap"
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(IF(gap IS NULL, copies, 0)) AS unpriced_lines"),
            F.expr("sum(IF(gap < 0, copies, 0)) AS lines_below"),
            F.expr("sum(IF(gap = 0, copies, 0)) AS lines_at"),
            F.expr("sum(IF(gap > 0, copies, 0)) AS lines_above"),
            money.total("gap * copies").alias("total_gap"),
        )
    )


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Return each product's lower median selling price and its line count (``sold_lines``)."""
    selling_prices = lines.filter(
        "product_id IS NOT NULL AND quantity > 0 AND line_total > 0"
    ).select(
        "product_id", money.sold_price_cents("line_total", "quantity").alias("cents")
    )
    return lower_median(selling_prices, ["product_id"], "cents").selectExpr(
        "product_id",
        f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS usual_price",
        "row_count AS sold_lines",
    )


def find_price_change_outliers(
    changes: DataFrame, lines: DataFrame, factor: int = 5
) -> DataFrame:
    """Return price updates at least ``factor`` times above or below the product's median price."""
    updates = changes.filter(
        f"{catalog.IS_PRICE_UPDATE} AND unit_price IS NOT NULL"
    ).selectExpr("seq", "product_id", "unit_price")
    outlier_expr = f"""CASE WHEN unit_price >= {factor} * usual_price THEN 'TOO_HIGH'
                       WHEN {factor} * unit_price <= usual_price THEN 'TOO_LOW' END AS verdict"""
    return (
        join_lookup(updates, compute_median_prices(lines), "product_id")
        .selectExpr(
            "seq", "product_id", "unit_price", "usual_price", "sold_lines", outlier_expr
        )
        .filter("verdict IS NOT NULL")
        .distinct()
    )


def repricing_impact(
    receipts: DataFrame, lines: DataFrame, qualifying_updates: QualifyingUpdates
) -> DataFrame:
    """Return monthly counts of repriced and changed lines, with sales before and after repricing."""
    per_receipt = (
        with_new_totals(lines, qualifying_updates)
        .groupBy("receipt_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(repriced) AS repriced"),
            F.expr("count_if(NOT line_total <=> new_total) AS changed"),
            F.expr("sum(line_total) AS old_total"),
            F.expr("sum(new_total) AS new_total"),
        )
    )
    return (
        sales.deduplicate_receipts(
            sales.filter_dated_receipts(receipts).drop("employee_id")
        )
        .join(per_receipt, "receipt_id")
        .groupBy(dates.month_start("issued_at").alias("sales_month"))
        .agg(
            F.expr("sum(lines * copies) AS line_count"),
            F.expr("sum(repriced * copies) AS lines_repriced"),
            F.expr("sum(changed * copies) AS lines_changed"),
            money.total("old_total * copies").alias("sales_before"),
            money.total("new_total * copies").alias("sales_after"),
        )
        .selectExpr(
            "*", f"CAST(sales_after - sales_before AS {TOTAL_TYPE}) AS sales_change"
        )
    )
