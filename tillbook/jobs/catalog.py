"""Jobs that update the product catalog and reprice the affected receipt lines.

Once the warehouse has ``products`` or ``receipt_lines``, jobs read those tables instead of the
source's. The warehouse also stores the last processed ``seq`` as a watermark, so no change is
applied twice. Each job is a single atomic, idempotent commit: a rerun is a no-op, and a failure
leaves its tables unchanged.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import dates
from tillbook.operators.mutations import insert_rows, union_by_name
from tillbook.plans import catalog, repricing
from tillbook.plans.feedback import QualifyingUpdates
from tillbook.reports.catalog import price_history, find_price_change_outliers
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import columns
from tillbook.session import run_concurrently, materialize
from tillbook.sources.keyed import settle
from tillbook.sources.tables import (
    DataFrameSource,
    Layered,
    TableSource,
    load_validated_source,
    load_table,
    load_tables,
)
from tillbook.sources.warehouse import Commit, Snapshot, Warehouse

PLACEHOLDER_DESCRIPTION = "UNLISTED"

# Commit metadata key for the watermark: the highest seq processed so far.
LAST_SEQ_KEY = "changes/through_seq"


def apply_changes(
    source: TableSource, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply new changes to ``products``, store ``rejected_changes``, and return the products."""
    with warehouse.commit() as commit:
        tables = overlay_warehouse_tables(commit.base, source)
        products_df, feed_df = load_tables(tables, "products", "product_changes")
        changes_df, late_df = _split_new_and_late_changes(commit.base, feed_df)
        validated_df, _ = run_concurrently(
            source.spark,
            lambda: materialize(catalog.guard_changes(products_df, changes_df, rules)),
            lambda: _advance_watermark(commit, changes_df),
        )
        _stage_catalog(commit, products_df, validated_df, late_df)
    return warehouse.read("products")


def apply_changes_and_reprice(
    source: TableSource, warehouse: Warehouse, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate and apply new changes, then reprice, store and return the receipt lines."""
    with warehouse.commit() as commit:
        stage_feed_results(commit, source, as_of, rules)
    return warehouse.read("receipt_lines")


def reprice_without_suspects(
    source: TableSource,
    warehouse: Warehouse,
    as_of: date,
    factor: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the change feed, excluding price outliers, and return the resulting ``repricings``.

    A later correction cannot undo a repricing, so updates that are ``factor`` times above or below
    a product's usual price are treated as likely data entry errors. They are stored in
    ``held_changes`` for manual review and are not applied.
    """
    snapshot = warehouse.snapshot()
    source = load_validated_source(
        overlay_warehouse_tables(snapshot, source), *repricing.INPUT_TABLES
    )
    feed_df = source.read("product_changes")
    if snapshot.has("held_changes"):
        feed_df = feed_df.join(snapshot.read("held_changes"), "seq", "left_anti")
    changes_df, _ = _split_new_and_late_changes(snapshot, feed_df)
    outliers_df = materialize(
        find_price_change_outliers(changes_df, source.read("receipt_lines"), factor)
    )
    held_df = changes_df.distinct().join(
        outliers_df, ["seq", "product_id", "unit_price"]
    )
    filtered_df = materialize(feed_df.distinct().join(outliers_df, "seq", "left_anti"))
    with warehouse.commit(snapshot) as commit:
        stage_feed_results(
            commit,
            Layered(DataFrameSource(product_changes=filtered_df), source),
            as_of,
            rules,
        )
        _append_rows(commit, "held_changes", held_df)
    return warehouse.read("repricings")


def overlay_warehouse_tables(snapshot: Snapshot, source: TableSource) -> TableSource:
    """Override the source's products and receipt lines with the snapshot's, where they exist."""
    overrides = {
        name: snapshot.read(name)
        for name in ("products", "receipt_lines")
        if snapshot.has(name)
    }
    return Layered(DataFrameSource(**overrides), source) if overrides else source


def stage_feed_results(
    commit: Commit,
    source: TableSource,
    as_of: date,
    rules: Rules,
    until: PayRun | None = None,
    get_cached_ledger: Callable[[], repricing.SalesLedger | None] = lambda: None,
) -> repricing.RepricingResult | None:
    """Stage the results of all unprocessed changes in the commit.

    Writes ``products``, ``rejected_changes``, ``receipt_lines`` and ``repricings``, which has one
    row per qualifying update with its count of repriced lines. If ``until`` is set, processing
    stops before the first new change made after that pay run's month.

    If there are changes to process, calls ``get_cached_ledger`` before building a new ledger and
    returns the repricing result.
    """
    tables = repricing.PricingTables.load(overlay_warehouse_tables(commit.base, source))
    changes_df, late_df = _split_new_and_late_changes(
        commit.base, tables.product_changes
    )
    if until:
        change_month = dates.month_index("year(changed_at)", "month(changed_at)")
        is_after_cutoff = change_month > dates.month_index(
            f"{until.year:d}", f"{until.month:d}"
        )
        (cutoff_seq,) = changes_df.filter(is_after_cutoff).agg(F.min("seq")).first()
        changes_df = (
            changes_df
            if cutoff_seq is None
            else changes_df.filter(F.col("seq") < cutoff_seq)
        )

    if _advance_watermark(commit, changes_df) or not commit.base.has("receipt_lines"):
        batch_tables = replace(tables, product_changes=changes_df)
        validated_df, result = repricing.evaluate_change_feed(
            batch_tables, as_of, rules, get_cached_ledger()
        )
        _stage_catalog(commit, tables.products, validated_df, late_df)
        stage_repricing(commit, tables.receipt_lines, result.qualifying)
        return result
    empty_df = catalog.guard_changes(
        tables.products.limit(0), changes_df.limit(0), rules
    )
    _stage_catalog(commit, tables.products, empty_df, late_df)
    return None


def stage_repricing(
    commit: Commit, lines_df: DataFrame, qualifying: QualifyingUpdates
) -> None:
    """Stage ``repricings`` and the repriced lines; keep the stored lines if no update qualifies."""
    _append_rows(commit, "repricings", qualifying.rows)
    if qualifying.count or not commit.base.has("receipt_lines"):
        commit.replace("receipt_lines", repricing.reprice_lines(lines_df, qualifying))


def add_lines(source: TableSource, warehouse: Warehouse, delivery: str) -> DataFrame:
    """Append the source's new receipt lines to the warehouse's ``receipt_lines`` table.

    ``delivery`` is the idempotency key, so each delivery is appended once. Returns all stored lines.
    """
    settle(warehouse)
    snapshot = warehouse.snapshot()
    idempotency_key = f"lines/{delivery}"
    if idempotency_key not in snapshot.marks:
        with warehouse.commit(snapshot) as commit:
            _append_rows(commit, "receipt_lines", load_table(source, "receipt_lines"))
            commit.mark(idempotency_key, True)
    return warehouse.read("receipt_lines")


def revise_prices(
    source: TableSource,
    warehouse: Warehouse,
    as_of: date,
    rise_pct: Decimal,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Raise all list prices, store ``products`` and ``receipt_lines``, and return per-product results.

    Idempotent for a given ``as_of`` and ``rise_pct``. Fails without committing if a line total
    would overflow.
    """
    snapshot = warehouse.snapshot()
    idempotency_key = f"revision/{as_of}/{rise_pct.normalize():f}"
    if idempotency_key in snapshot.marks:
        return warehouse.snapshot(snapshot.marks[idempotency_key]).read(
            "price_revision"
        )
    tables = overlay_warehouse_tables(snapshot, source)
    receipts_df, lines_df, products_df = load_tables(
        tables, "receipts", "receipt_lines", "products"
    )
    ledger = repricing.SalesLedger.build(receipts_df, lines_df, as_of)
    result = repricing.revise_all_prices(products_df, ledger, 1 + rise_pct / 100, rules)
    if (overflow_df := result.qualifying.overflowing) is not None:
        raise ValueError(
            f"a line of product {overflow_df.first().seq} cannot hold its new total"
        )
    revision_df = result.verdicts().selectExpr(
        "product_id",
        "old_price",
        "unit_price AS new_price",
        "average_before",
        "qualifies",
        "lines_repriced",
    )
    with warehouse.commit(snapshot) as commit:
        commit.replace("products", result.updates.selectExpr(*columns("products")))
        stage_repricing(commit, lines_df, result.qualifying)
        commit.replace("price_revision", revision_df)
        commit.mark(idempotency_key, snapshot.version + 1)
    return warehouse.read("price_revision")


def build_price_history(
    source: TableSource, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store and return ``price_history``, with one row per product price version."""
    products_df, changes_df = load_tables(source, "products", "product_changes")
    history_df = price_history(
        products_df, catalog.guard_changes(products_df, changes_df, rules)
    )
    return warehouse.store("price_history", history_df)


def add_unlisted_products(source: TableSource, warehouse: Warehouse) -> DataFrame:
    """Store and return ``products`` with a placeholder row for each sold but unlisted product."""
    tables = overlay_warehouse_tables(warehouse.snapshot(), source)
    products_df, lines_df = load_tables(tables, "products", "receipt_lines")
    placeholders_df = catalog.find_unlisted_products(products_df, lines_df).withColumn(
        "description", F.lit(PLACEHOLDER_DESCRIPTION)
    )
    return warehouse.store("products", insert_rows(products_df, placeholders_df))


def _split_new_and_late_changes(
    snapshot: Snapshot, feed_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new changes above the watermark and the unprocessed late ones at or below it."""
    last_seq = snapshot.marks.get(LAST_SEQ_KEY)
    if last_seq is None:
        return feed_df, feed_df.limit(0)
    late_df = feed_df.filter(F.col("seq") <= last_seq)
    for processed_table in filter(snapshot.has, ("taken_changes", "change_outcomes")):
        late_df = late_df.join(snapshot.read(processed_table), "seq", "left_anti")
    return feed_df.filter(F.col("seq") > last_seq), late_df.distinct()


def _advance_watermark(commit: Commit, changes_df: DataFrame) -> bool:
    """Set the watermark to the highest ``seq`` in the changes, and return whether there was one."""
    (max_seq,) = changes_df.agg(F.max("seq")).first()
    if max_seq is not None:
        commit.mark(LAST_SEQ_KEY, max_seq)
    return max_seq is not None


def _stage_catalog(
    commit: Commit, products_df: DataFrame, validated_df: DataFrame, late_df: DataFrame
) -> None:
    if LAST_SEQ_KEY in commit.base.marks:
        late_df = materialize(late_df)
    processed_df = union_by_name(
        validated_df, late_df.selectExpr("*", "'OUT_OF_ORDER' AS status")
    )
    commit.replace("products", catalog.apply_product_changes(products_df, validated_df))
    _append_rows(commit, "rejected_changes", catalog.rejected_changes(processed_df))
    _append_rows(commit, "taken_changes", processed_df.select("seq"))


def _append_rows(commit: Commit, table: str, df: DataFrame) -> None:
    commit.ensure(table, df.schema.toNullable().toDDL())
    commit.append(table, df)
