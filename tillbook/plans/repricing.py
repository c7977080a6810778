"""The repricing rule: a high new price rewrites all receipt lines of its product.

A price update *qualifies* if it is strictly above a multiple of last year's average receipt.
Repricing changes that average, so updates are evaluated in order. To avoid rescanning the lines
for each update, they are pre-aggregated into a :class:`SalesLedger`. Updates are evaluated against
the ledger, and the lines are rewritten once, with each product's last qualifying price.

An update that would overflow the total column of any line is rejected as ``OVERFLOW``.
"""

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.joins import (
    KeyRange,
    fits_broadcast,
    prepare_shuffle_hash_join,
    join_lookup,
)
from tillbook.operators.running import last_preceding, add_running_aggregates
from tillbook.plans import catalog, sales
from tillbook.plans.feedback import (
    QualifyingUpdates,
    SalesTotals,
    evaluate_updates_in_order,
)
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import MONEY_TYPE, TOTAL_TYPE
from tillbook.session import run_concurrently, materialize
from tillbook.settings import SLICE_ROWS
from tillbook.sources.tables import TableSource, load_tables

INPUT_TABLES = ("receipts", "receipt_lines", "products", "product_changes")
NEW_TOTAL_SQL = f"CAST(quantity * new_price AS {MONEY_TYPE})"
REPRICINGS_SCHEMA = (
    f"seq bigint, product_id bigint, unit_price {MONEY_TYPE}, lines_repriced bigint, "
    f"average_before {TOTAL_TYPE}, average_after {TOTAL_TYPE}"
)

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class PricingTables:
    """The input tables of the repricing rule."""

    receipts: DataFrame
    receipt_lines: DataFrame
    products: DataFrame
    product_changes: DataFrame

    @classmethod
    def load(cls, source: TableSource) -> "PricingTables":
        """Load and validate the four input tables."""
        return cls(*load_tables(source, *INPUT_TABLES))


@dataclass(frozen=True)
class SalesLedger:
    """The receipt line aggregates needed to evaluate the repricing rule.

    Attributes:
        products: One row per ``product_id``, including null. ``line_count`` counts its lines across
            all years, and ``max_quantity`` is their largest absolute quantity. ``units`` and
            ``sales`` are summed over its line-receipt pairs in the sales year, and are null if
            there are no values to sum.
        size: An upper bound on the row count of ``products``.
        totals: The totals used to compute the average receipt.
    """

    products: DataFrame
    size: int
    totals: SalesTotals

    @classmethod
    def build(cls, receipts: DataFrame, lines: DataFrame, as_of: date) -> "SalesLedger":
        """Aggregate the lines in two passes, with the year before ``as_of`` as the sales year.

        One pass counts all lines. The other joins only that year's lines to their receipts.
        """
        year_receipts = sales.filter_prior_year_receipts(receipts, as_of.year).select(
            "receipt_id"
        )

        def aggregate_by_product() -> DataFrame:
            id_range = KeyRange.of(year_receipts, "receipt_id")
            counts = lines.selectExpr("product_id", "1L AS lines", "quantity")
            key_counts = None
            deduplicated = sales.deduplicate_receipts(year_receipts)
            if not fits_broadcast(year_receipts, id_range.rows):
                counts, key_counts = _count_lines(lines)
                deduplicated = prepare_shuffle_hash_join(
                    deduplicated, "receipt_id", id_range.rows
                )
            year_lines = join_lookup(
                id_range.prune(lines),
                deduplicated,
                "receipt_id",
                "inner",
                id_range.rows,
                key_counts,
            )
            return materialize(
                _aggregate_product_sales(year_lines)
                .unionByName(counts, allowMissingColumns=True)
                .groupBy("product_id")
                .agg(
                    F.expr("sum(lines) AS line_count"),
                    F.expr("max(abs(quantity)) AS max_quantity"),
                    F.expr("CAST(sum(units) AS DECIMAL(22,0)) AS units"),
                    money.sum_or_null("sales").alias("sales"),
                )
            )

        return cls.of(
            *run_concurrently(
                lines.sparkSession, aggregate_by_product, year_receipts.distinct().count
            )
        )

    @classmethod
    def of(cls, products: DataFrame, receipt_count: int) -> "SalesLedger":
        """Create a ledger from materialized per-product aggregates."""
        row_count, total_sales, products_with_sales = products.selectExpr(
            "count(*)", "sum(sales)", "count(sales)"
        ).first()
        return cls(
            products,
            row_count,
            SalesTotals(total_sales or Decimal(0), products_with_sales, receipt_count),
        )

    @property
    def average(self) -> Decimal | None:
        """The average receipt in whole pesos: 0 with no receipts, None if they have no sales."""
        total_sales = self.totals.sales
        receipt_count = self.totals.receipts
        if not receipt_count:
            return Decimal(0)
        pesos = (int(abs(total_sales) * 100) + 50 * receipt_count) // (
            100 * receipt_count
        )
        return (
            Decimal(pesos if total_sales >= 0 else -pesos)
            if self.totals.selling
            else None
        )


@dataclass(frozen=True)
class RepricingResult:
    """The result of evaluating price updates in order.

    Attributes:
        updates: All updates, with ``seq``, ``product_id`` and ``unit_price``.
        ledger: The ledger before the first update.
        qualifying: The updates that trigger repricing.
    """

    updates: DataFrame
    ledger: SalesLedger
    qualifying: QualifyingUpdates

    def restated(self) -> DataFrame:
        """Return the repriced products' ledger rows after the last update, with ``old_sales``."""
        return self.ledger.products.join(
            get_final_prices(self.qualifying), "product_id"
        ).selectExpr(
            *self.ledger.products.drop("sales").columns,
            f"CAST(units * new_price AS {TOTAL_TYPE}) AS sales",
            "sales AS old_sales",
        )

    def totals_after(self, restated: DataFrame) -> SalesTotals:
        """Compute the ledger totals after the last update from the :meth:`restated` rows."""
        before = self.ledger.totals
        sales_delta, product_count_delta = restated.agg(
            money.total("coalesce(sales, 0) - coalesce(old_sales, 0)"),
            F.expr("count(sales) - count(old_sales)"),
        ).first()
        return SalesTotals(
            before.sales + sales_delta,
            before.selling + product_count_delta,
            before.receipts,
        )

    def ledger_after(self) -> SalesLedger:
        """Return the full ledger after the last update."""
        unchanged = self.ledger.products.join(
            get_final_prices(self.qualifying), "product_id", "left_anti"
        )
        products = materialize(unchanged.unionByName(self.restated().drop("old_sales")))
        return SalesLedger.of(products, self.ledger.totals.receipts)

    def with_overflows(self, validated_changes: DataFrame) -> DataFrame:
        """Set the status to ``OVERFLOW`` for updates rejected for overflowing a line total."""
        if self.qualifying.overflowing is None:
            return validated_changes
        rejected = self.qualifying.overflowing.selectExpr("seq", "'OVERFLOW' AS reason")
        joined = validated_changes.join(rejected, "seq", "left")
        return joined.withColumn("status", F.coalesce("reason", "status")).select(
            *validated_changes.columns
        )

    def verdicts(self) -> DataFrame:
        """Return every update with a ``qualifies`` flag and the average before and after it."""
        effects = self.qualifying.rows.selectExpr(
            "seq", "struct(lines_repriced, average_after) AS effect"
        )
        with_previous_effect = add_running_aggregates(
            self.updates.join(effects, "seq", "left"),
            key=[],
            order=["seq"],
            latest=last_preceding("effect"),
        )
        return with_previous_effect.withColumn(
            "opening", _amount(self.ledger.average)
        ).selectExpr(
            *self.updates.columns,
            "IF(latest IS NULL, opening, latest.average_after) AS average_before",
            "effect IS NOT NULL AS qualifies",
            "coalesce(effect.lines_repriced, 0) AS lines_repriced",
            "IF(qualifies, effect.average_after, average_before) AS average_after",
        )


def evaluate_price_updates(
    updates: DataFrame, ledger: SalesLedger, rules: Rules = DEFAULT_RULES
) -> RepricingResult:
    """Evaluate price updates in ascending ``seq`` order. ``updates`` is read several times.

    Most prices are far below the threshold, so the first pass evaluates only those that could
    qualify if the average halved. The result is exact unless the average drops below that bound,
    in which case a second pass evaluates all prices.
    """
    priced_updates = updates.selectExpr("seq", "product_id", "unit_price").filter(
        "unit_price IS NOT NULL"
    )

    def evaluate(candidates: DataFrame) -> QualifyingUpdates:
        enriched = join_lookup(
            candidates, ledger.products, "product_id", "left", ledger.size
        )
        return evaluate_updates_in_order(enriched, ledger.totals, rules.price_factor)

    lower_bound = (
        None if ledger.average is None else ledger.average - abs(ledger.average) / 2
    )
    qualifying = evaluate(
        priced_updates.filter(_exceeds_threshold(_amount(lower_bound), rules))
    )
    if (
        qualifying.lowest_average is not None
        and qualifying.lowest_average < lower_bound
    ):
        qualifying = evaluate(priced_updates)
    line_counts = ledger.products.select("product_id", "line_count")
    return RepricingResult(
        updates, ledger, replace(qualifying, line_counts=line_counts)
    )


def evaluate_change_feed(
    tables: PricingTables,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    existing_ledger: SalesLedger | None = None,
) -> tuple[DataFrame, RepricingResult]:
    """Validate a change feed and return the validated changes and the repricing they trigger.

    The ledger is built from ``tables`` unless ``existing_ledger`` is provided.
    """
    validated_changes, ledger = run_concurrently(
        tables.products.sparkSession,
        lambda: materialize(
            catalog.guard_changes(tables.products, tables.product_changes, rules)
        ),
        lambda: existing_ledger
        or SalesLedger.build(tables.receipts, tables.receipt_lines, as_of),
    )
    result = evaluate_price_updates(
        catalog.price_updates(validated_changes), ledger, rules
    )
    return result.with_overflows(validated_changes), result


def revise_all_prices(
    products: DataFrame,
    ledger: SalesLedger,
    factor: Decimal,
    rules: Rules = DEFAULT_RULES,
) -> RepricingResult:
    """Multiply every list price by ``factor`` and evaluate the rule in ascending ``product_id``.

    The updates keep the product's columns, with the previous price as ``old_price``.
    """
    updates = products.selectExpr("product_id AS seq", "*", "unit_price AS old_price")
    revised = updates.withColumn("unit_price", money.scale_amount("old_price", factor))
    return evaluate_price_updates(revised, ledger, rules)


def with_new_totals(lines: DataFrame, qualifying: QualifyingUpdates) -> DataFrame:
    """Add a ``repriced`` flag and ``new_total``, which is ``line_total`` if not repriced."""
    prices = get_final_prices(qualifying)
    key_counts = qualifying.line_counts
    return join_lookup(
        lines, prices, "product_id", "left", qualifying.count, key_counts
    ).selectExpr(
        *lines.columns,
        "new_price IS NOT NULL AS repriced",
        f"IF(repriced, {NEW_TOTAL_SQL}, line_total) AS new_total",
    )


def reprice_lines(lines: DataFrame, qualifying: QualifyingUpdates) -> DataFrame:
    """Apply the qualifying updates to lines of all years. A null quantity gives a null total."""
    repriced = with_new_totals(lines, qualifying).withColumn(
        "line_total", F.col("new_total")
    )
    return repriced.drop("repriced", "new_total")


def flag_price_changes(
    updates: DataFrame, average: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``qualifies`` flag based on a fixed average, ignoring how repricing would change it."""
    with_average = sales.attach_average(updates, average)
    return with_average.withColumn(
        "qualifies", _exceeds_threshold(F.col("average_receipt"), rules)
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` per product across all years, including lines with no receipt."""
    return lines.groupBy("product_id").agg(F.expr("count(*) AS line_count"))


def add_repriced_line_counts(lines: DataFrame, flagged_updates: DataFrame) -> DataFrame:
    """Add ``lines_repriced``, the number of lines a qualifying update matches, changed or not."""
    with_counts = join_lookup(
        materialize(flagged_updates), line_counts(lines), "product_id", "left"
    )
    return with_counts.selectExpr(
        *flagged_updates.columns,
        "IF(qualifies, coalesce(line_count, 0), 0) AS lines_repriced",
    )


def get_final_prices(qualifying: QualifyingUpdates) -> DataFrame:
    """Return the price of the last qualifying update per ``product_id`` as ``new_price``."""
    return qualifying.rows.groupBy("product_id").agg(
        F.expr("max_by(unit_price, seq) AS new_price")
    )


def _count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``lines`` and max absolute ``quantity`` per product, and line counts per receipt.

    Both results come from one pass. The per-receipt counts are estimated from a sample, which is
    accurate enough to identify the skewed join keys that need salting.
    """
    sample_interval = max(SLICE_ROWS.of(lines.sparkSession) // _SAMPLES_PER_SLICE, 1)
    counts = materialize(
        lines.selectExpr("*", f"rand(0) < 1 / {sample_interval} AS drawn")
        .selectExpr(
            "*", "explode(IF(drawn, array(false, true), array(false))) AS is_sample"
        )
        .groupBy("is_sample", F.expr("IF(is_sample, receipt_id, product_id) AS id"))
        .agg(F.expr("count(*) AS lines"), F.expr("max(abs(quantity)) AS quantity"))
    )
    return (
        counts.filter("NOT is_sample").selectExpr(
            "id AS product_id", "lines", "quantity"
        ),
        counts.filter("is_sample").selectExpr("id", f"lines * {sample_interval}"),
    )


def _aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Sum ``units`` and ``sales`` by product and ``copies``, then multiply by ``copies``."""
    measures = [
        "CAST(quantity AS BIGINT) AS units",
        f"{money.cents('line_total')} AS cents",
    ]
    return (
        lines.selectExpr("product_id", "copies", *measures)
        .groupBy("product_id", "copies")
        .agg(*money.split_sums("units", "units"), *money.split_sums("cents", "cents"))
        .selectExpr(
            "product_id",
            f"{money.combine_split_sums_sql('units')} * copies AS units",
            f"{money.combine_split_sums_sql('cents')} * copies * 0.01 AS sales",
        )
    )


def _exceeds_threshold(average: Column, rules: Rules) -> Column:
    return F.coalesce(F.col("unit_price") > average * rules.price_factor, F.lit(False))


def _amount(value: Decimal | None) -> Column:
    return F.lit(value).cast(TOTAL_TYPE)
