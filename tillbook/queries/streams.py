"""Queries that replay a stored table through a streaming job and return the job's output.

The job is stopped after each batch and resumed from its checkpoint for the next. After the
last batch, its accumulated amendments are compacted into the output tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.queries.defaults import DEFAULT_RUN, create_warehouse, read
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import columns
from tillbook.session import run_concurrently, new_scratch_path
from tillbook.sources.keyed import settle
from tillbook.sources.tables import Folder
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import changes, payroll, repricing, sales
from tillbook.streaming.feeds import StreamReplay, split_by_range

NUM_REPLAY_BATCHES = 3


def guard_change_stream(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the change stream under the weekday rule and return the product table."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, product_changes="seq").drain(
        lambda stream_df: changes.guard_change_stream(
            stream_df, source, warehouse, rules
        )
    )
    return _read_result_table(warehouse, "products")


def late_change_stream(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the outcome of each change when processed in its original arrival batch."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, product_changes="batch_no").drain(
        lambda stream_df: changes.guard_change_stream(
            stream_df, source, warehouse, rules, by_delivery=True
        )
    )
    outcomes = _read_result_table(warehouse, "change_outcomes")
    return outcomes.selectExpr(
        "seq", "batch_no", "product_id", "op", "status", "error_code"
    )


def reprice_stream(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reprice receipt lines as price changes arrive and return the updated lines."""
    warehouse = create_warehouse(spark)
    start_repricing = _make_reprice_starter(
        Folder(spark, location), warehouse, run, rules
    )
    _build_replay(spark, location, product_changes="seq").drain(start_repricing)
    return _read_result_table(warehouse, "receipt_lines")


def payroll_during_repricing(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the run's payslips from a snapshot of the lines after the first batch of changes.

    The payslips are computed and stored while the stream concurrently applies the remaining
    batches to the same lines.
    """
    source = Folder(spark, location)
    repricing_warehouse = create_warehouse(spark)
    start_repricing = _make_reprice_starter(source, repricing_warehouse, run, rules)
    replay = _build_replay(spark, location, product_changes="seq")
    replay.step(start_repricing)
    payroll_warehouse = create_warehouse(spark)
    version = repricing_warehouse.snapshot().version
    payslips, _ = run_concurrently(
        spark,
        lambda: payroll.run_payroll_on_snapshot(
            repricing_warehouse, source, payroll_warehouse, run, rules, version
        ),
        lambda: replay.drain(start_repricing),
    )
    return payslips


def change_activity_stream(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count attempted weekday inserts, weekday deletes and price updates per sliding 24h window."""
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, product_changes="batch_no").drain(
        lambda stream_df: changes.change_activity_stream(stream_df, warehouse, rules)
    )
    return warehouse.read("change_activity")


def receipt_ingest_stream(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the receipt stream and return the deduplicated receipts."""
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, receipts="receipt_id").drain(
        lambda stream_df: sales.receipt_ingest_stream(stream_df, warehouse)
    )
    return warehouse.read("receipts")


def employee_sales_stream(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales per employee, updated incrementally as receipt lines arrive."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, receipt_lines="receipt_id").drain(
        lambda stream_df: sales.employee_sales_stream(stream_df, source, warehouse)
    )
    return _read_result_table(warehouse, "employee_sales").drop("total_sales")


def average_receipt_stream(spark: SparkSession, location: str) -> DataFrame:
    """Return each year's average receipt, updated from separate receipt and line streams."""
    warehouse = create_warehouse(spark)
    _build_replay(
        spark, location, receipts="employee_id", receipt_lines="receipt_id"
    ).drain(
        lambda receipts, lines: sales.average_receipt_stream(receipts, lines, warehouse)
    )
    return _read_result_table(warehouse, "yearly_sales")


def payroll_refresh_stream(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the open month's draft payroll, refreshed as employee records arrive."""
    source = Folder(spark, location)
    warehouse = create_warehouse(spark)
    _build_replay(spark, location, employee_entries="entry_id").drain(
        lambda stream_df: payroll.payroll_refresh_stream(
            stream_df, source, warehouse, run, rules
        )
    )
    return _read_result_table(warehouse, "payroll_draft").selectExpr(
        *columns("payroll")
    )


def _build_replay(
    spark: SparkSession, location: str, **arrival_order: str
) -> StreamReplay:
    """Stage each named table for replay, split into batches by ascending ranges of its column."""
    tables = zip(
        arrival_order.items(), read(spark, location, *arrival_order), strict=True
    )
    batches = {
        name: split_by_range(df, column, NUM_REPLAY_BATCHES)
        for (name, column), df in tables
    }
    return StreamReplay(spark, new_scratch_path(spark, "replay"), batches)


def _read_result_table(warehouse: Warehouse, table: str) -> DataFrame:
    settle(warehouse)
    return warehouse.read(table)


def _make_reprice_starter(
    source: Folder, warehouse: Warehouse, run: PayRun, rules: Rules
) -> Callable[[DataFrame], StreamingQuery]:
    return lambda stream_df: repricing.reprice_stream(
        stream_df, source, warehouse, run.as_of, rules
    )
