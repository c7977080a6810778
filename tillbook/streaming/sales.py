"""Streaming jobs that ingest and aggregate receipts and receipt lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.operators.joins import KeyRange, join_lookup
from tillbook.plans import sales
from tillbook.schemas import TOTAL_TYPE, get_table_ddl
from tillbook.session import materialize
from tillbook.sources.keyed import MatchedRows, append_change_log, unseen
from tillbook.sources.tables import TableSource, load_table
from tillbook.sources.warehouse import Commit, Warehouse
from tillbook.streaming.sink import merge_increments, start_transactional_stream

# Out-of-range dates go to the same partition as null dates, to bound the number of partitions.
_QUARTER_PARTITION_EXPR = "IF(year(issued_at) BETWEEN 2000 AND 2099, year(issued_at) * 10 + quarter(issued_at), NULL)"
_EMPLOYEE_YEAR_KEY = ["employee_id", "sales_year"]
_EMPLOYEE_SALES_SCHEMA = f"employee_id bigint, sales_year int, line_count bigint, total_sales {TOTAL_TYPE}, sales {TOTAL_TYPE}"
_RECEIPT_PARTIALS_SCHEMA = (
    f"receipt_id bigint, sales_year int, copies bigint, lines_total {TOTAL_TYPE}"
)
_YEARLY_SALES_SCHEMA = f"sales_year int, total_sales {TOTAL_TYPE}, receipt_count bigint, average_receipt {TOTAL_TYPE}"


def receipt_ingest_stream(
    receipts: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated receipts to ``receipts``, however late or often they arrive.

    A duplicate has the same date as the original, so deduplication only scans the quarterly
    partitions present in the batch.
    """

    def init_tables(commit: Commit) -> None:
        commit.ensure("receipts", get_table_ddl("receipts"), _QUARTER_PARTITION_EXPR)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(
            "receipts", unseen(commit.base, "receipts", batch_df, "receipt_id")
        )

    return start_transactional_stream(
        receipts, warehouse, "receipt_ingest", init_tables, apply_batch, every
    )


def employee_sales_stream(
    lines: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Update the yearly totals in ``employee_sales`` as lines arrive for receipts in ``source``.

    Each batch adds to the unrounded ``total_sales`` and recomputes the rounded ``sales`` from it,
    so results do not depend on micro-batch boundaries.
    """
    receipts_df = sales.filter_dated_receipts(load_table(source, "receipts")).filter(
        "employee_id IS NOT NULL"
    )

    def init_tables(commit: Commit) -> None:
        commit.ensure("employee_sales", _EMPLOYEE_SALES_SCHEMA)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        id_range = KeyRange.of(batch_df, "receipt_id")
        pruned_df = id_range.prune_finely(batch_df, receipts_df)
        line_totals_df = sales.aggregate_lines_by_receipt(batch_df)
        increments_df = materialize(
            join_lookup(
                pruned_df, line_totals_df, "receipt_id", lookup_rows=id_range.rows
            )
            .groupBy("employee_id", F.expr("year(issued_at) AS sales_year"))
            .agg(
                F.expr("sum(lines) AS line_count"),
                money.total("lines_total").alias("total_sales"),
            )
        )
        matched = MatchedRows(
            commit.base, "employee_sales", increments_df, "employee_id"
        )
        totals_df = merge_increments(
            matched.rows.drop("sales"), increments_df, _EMPLOYEE_YEAR_KEY
        )
        rounded_df = totals_df.withColumn("sales", money.round_to_pesos("total_sales"))
        append_change_log(
            commit, "employee_sales", rounded_df, _EMPLOYEE_YEAR_KEY, matched.batch_rows
        )

    return start_transactional_stream(
        lines, warehouse, "employee_sales", init_tables, apply_batch, every
    )


def average_receipt_stream(
    receipts: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``yearly_sales`` from separate receipt and line streams, in any arrival order.

    ``receipt_parts`` stores one partial aggregate per receipt: the number of copies received and
    the sum of its lines so far. Each batch reads only the ID ranges of its own receipts and adds
    the resulting deltas to the yearly totals.
    """
    combined_df = receipts.unionByName(lines, allowMissingColumns=True)

    def init_tables(commit: Commit) -> None:
        commit.ensure("receipt_parts", _RECEIPT_PARTIALS_SCHEMA)
        commit.ensure("yearly_sales", _YEARLY_SALES_SCHEMA)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        partials_df = materialize(
            batch_df.filter("receipt_id IS NOT NULL")
            .groupBy("receipt_id")
            .agg(
                F.expr("max(year(issued_at)) AS sales_year"),
                F.expr("count(issued_at) AS copies"),
                F.expr("sum(line_total) AS lines_total"),
            )
        )
        matched = MatchedRows(commit.base, "receipt_parts", partials_df, "receipt_id")
        merged_df = materialize(_merge_receipt_partials(matched.rows, partials_df))
        existing_yearly_df = commit.base.read("yearly_sales").drop("average_receipt")
        yearly_df = merge_increments(
            existing_yearly_df, _compute_yearly_deltas(merged_df), ["sales_year"]
        )
        updated_partials_df = merged_df.drop("known_copies", "known_total")
        append_change_log(
            commit,
            "receipt_parts",
            updated_partials_df,
            ["receipt_id"],
            matched.batch_rows,
        )
        commit.replace("yearly_sales", sales.with_average_receipt(yearly_df))

    return start_transactional_stream(
        combined_df, warehouse, "average_receipt", init_tables, apply_batch, every
    )


def _merge_receipt_partials(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge partial aggregates by receipt, keeping the previous values in ``known_*`` columns."""
    return (
        existing_df.selectExpr("*", "true AS known")
        .unionByName(new_df.selectExpr("*", "false AS known"))
        .groupBy("receipt_id")
        .agg(
            F.expr("max(sales_year) AS sales_year"),
            F.expr("sum(copies) AS copies"),
            money.sum_or_null("lines_total").alias("lines_total"),
            F.expr("sum(copies) FILTER (WHERE known) AS known_copies"),
            F.expr("sum(lines_total) FILTER (WHERE known) AS known_total"),
        )
    )


def _compute_yearly_deltas(merged_df: DataFrame) -> DataFrame:
    """Compute each receipt's delta to the total sales and receipt count of its year."""
    return merged_df.filter("sales_year IS NOT NULL").selectExpr(
        "sales_year",
        "copies * lines_total - coalesce(known_copies * known_total, 0) AS total_sales",
        "IF(known_copies > 0, 0L, 1L) AS receipt_count",
    )
