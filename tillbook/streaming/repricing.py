"""Apply the repricing rule to a stream of product changes.

Micro-batches never read or write receipt lines. The average is computed from stored totals and
the ``sales_ledger`` rows for the products in the batch. New prices are appended to the lines'
change log and merged on read, so they are immediately visible to warehouse readers.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans import repricing
from tillbook.plans.catalog import price_updates
from tillbook.plans.feedback import SalesTotals
from tillbook.plans.repricing import SalesLedger
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently, materialize
from tillbook.sources.keyed import (
    MatchedRows,
    append_change_log,
    append_bucketed,
    overwrite_bucketed,
)
from tillbook.sources.tables import TableSource, load_table, load_tables
from tillbook.sources.warehouse import Commit, Snapshot, Warehouse
from tillbook.streaming.changes import (
    validate_change_batch,
    init_catalog_state,
    write_outcomes,
)
from tillbook.streaming.sink import COMPACTION_INTERVAL, start_transactional_stream

_TOTALS_KEY = "repricing/totals"
_AS_OF_YEAR_KEY = "repricing/clock_year"


def reprice_stream(
    changes: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    *,
    rewrite_every: int = COMPACTION_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``products`` and ``receipt_lines``, recording each update that triggers repricing.

    ``receipt_lines`` is compacted once per ``rewrite_every`` batches that reprice. This setting
    trades write cost against read cost and does not affect query results.
    """

    def init_tables(commit: Commit) -> None:
        receipts_df, lines_df, products_df = load_tables(
            source, "receipts", "receipt_lines", "products"
        )
        run_concurrently(
            source.spark,
            lambda: _write_ledger(
                commit, SalesLedger.build(receipts_df, lines_df, as_of), as_of
            ),
            lambda: overwrite_bucketed(commit, "receipt_lines", lines_df, "product_id"),
            lambda: init_catalog_state(commit, products_df),
        )
        commit.ensure("repricings", repricing.REPRICINGS_SCHEMA)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        (matched_products, outcomes_df), ledger = run_concurrently(
            source.spark,
            lambda: validate_change_batch(commit, batch_df, rules, by_delivery=False),
            lambda: _load_batch_ledger(commit.base, batch_df),
        )
        result = repricing.evaluate_price_updates(
            price_updates(outcomes_df), ledger, rules
        )
        write_outcomes(commit, matched_products, result.with_overflows(outcomes_df))
        if count := result.qualifying.count:
            restated_df = materialize(result.restated())
            prices_df = repricing.get_final_prices(result.qualifying)
            derived_columns = {"line_total": repricing.NEW_TOTAL_SQL}
            append_change_log(
                commit,
                "receipt_lines",
                prices_df,
                ["product_id"],
                count,
                derived_columns,
            )
            append_change_log(
                commit,
                "sales_ledger",
                restated_df.drop("old_sales"),
                ["product_id"],
                count,
            )
            append_bucketed(commit, "repricings", result.qualifying.rows, "seq")
            _write_totals(commit, result.totals_after(restated_df))

    _rebuild_ledger_on_year_change(source, warehouse, as_of)
    return start_transactional_stream(
        changes, warehouse, "reprice", init_tables, apply_batch, every, rewrite_every
    )


def _load_batch_ledger(snapshot: Snapshot, batch_df: DataFrame) -> SalesLedger:
    """Load the ledger rows for the batch's products, along with the totals across all products."""
    matched = MatchedRows(snapshot, "sales_ledger", batch_df, "product_id")
    sales, selling, receipts = snapshot.marks[_TOTALS_KEY]
    return SalesLedger(
        matched.rows, matched.batch_rows, SalesTotals(Decimal(sales), selling, receipts)
    )


def _write_ledger(commit: Commit, ledger: SalesLedger, as_of: date) -> None:
    overwrite_bucketed(commit, "sales_ledger", ledger.products, "product_id")
    _write_totals(commit, ledger.totals)
    commit.mark(_AS_OF_YEAR_KEY, as_of.year)


def _write_totals(commit: Commit, totals: SalesTotals) -> None:
    commit.mark(_TOTALS_KEY, [str(totals.sales), totals.selling, totals.receipts])


def _rebuild_ledger_on_year_change(
    source: TableSource, warehouse: Warehouse, as_of: date
) -> None:
    """Rebuild the ledger if the stream restarts with an ``as_of`` date in a different year."""
    snapshot = warehouse.snapshot()
    if snapshot.marks.get(_AS_OF_YEAR_KEY, as_of.year) != as_of.year:
        receipts_df = load_table(source, "receipts")
        lines_df = snapshot.read("receipt_lines")
        with warehouse.commit(snapshot) as commit:
            _write_ledger(
                commit, SalesLedger.build(receipts_df, lines_df, as_of), as_of
            )
