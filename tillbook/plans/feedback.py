"""Evaluate sequentially dependent price updates in parallel, with exact results.

Updates are split into blocks of consecutive ``seq``. Given a prediction of the prices that each
block sets, Spark computes every block's initial state. Each iteration then scans the blocks in
parallel, and its results become the next prediction.

The first block of an iteration starts from the correct state, as does any block whose
predecessors set the predicted prices. Such a block has *converged*: its results match a single
sequential scan, and it is never scanned again. A misprediction usually affects only the few later
prices near the threshold, so thousands of blocks converge in a few iterations. When prediction
works poorly, such as when prices rise steadily, later iterations limit their lookahead so that no
input costs more than a logarithmic number of full scans.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.mutations import union_by_name
from tillbook.operators.slicing import plan_slices
from tillbook.schemas import MONEY_TYPE, TOTAL_TYPE
from tillbook.session import materialize
from tillbook.settings import REPRICING_BLOCK_ROWS

_UPDATE_COLUMNS = [
    *["block", "seq", "product_id", "unit_price", "line_count", "units", "sales"],
    "CAST(unit_price * 100 AS BIGINT) AS cents",
    f"try_cast(unit_price * coalesce(max_quantity, 0) AS {MONEY_TYPE}) IS NULL AS overflows",
]
_DECISION_SCHEMA = f"average_before {TOTAL_TYPE}, average_after {TOTAL_TYPE}"
_FULL_SWEEPS_PER_DOUBLING = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalesTotals:
    """Totals used to compute the average receipt.

    Attributes:
        sales: Total sales in the sales year, or 0 if there are none.
        selling: The number of products with non-null sales. If 0, the year's sales are null.
        receipts: The number of distinct receipts in the sales year.
    """

    sales: Decimal
    selling: int
    receipts: int


@dataclass(frozen=True)
class QualifyingUpdates:
    """Price updates that exceed the threshold.

    Attributes:
        rows: The updates, with ``lines_repriced``, ``average_before`` and ``average_after``.
        count: The number of updates in ``rows``.
        lowest_average: The minimum non-null ``average_after``.
        overflowing: The ``seq`` of updates skipped because a line total would overflow, if any.
            They are excluded from ``rows`` and do not affect the totals.
        line_counts: The number of lines per ``product_id``, if known.
    """

    rows: DataFrame
    count: int
    lowest_average: Decimal | None = None
    overflowing: DataFrame | None = None
    line_counts: DataFrame | None = None


def evaluate_updates_in_order(
    updates: DataFrame, initial_totals: SalesTotals, factor: Decimal
) -> QualifyingUpdates:
    """Find the updates whose price exceeds ``factor`` times the average receipt at that point.

    ``updates`` has a unique ``seq``, a ``product_id``, a non-null ``unit_price``, and the
    product's ``line_count``, ``max_quantity``, ``units`` and ``sales`` before the first update.
    """
    updates = materialize(updates.withColumn("feed", F.lit(0)))
    slice_plan = plan_slices(
        updates, key=["feed"], order=["seq"], slice_rows=REPRICING_BLOCK_ROWS
    )
    blocks_df = slice_plan.number_slices(updates, "block").selectExpr(*_UPDATE_COLUMNS)
    above_threshold_df = reduce(
        DataFrame.union,
        _iterate_until_converged(
            blocks_df, slice_plan.cut_count + 1, initial_totals, factor
        ),
    )
    qualifying_count, overflow_count, lowest_average = above_threshold_df.selectExpr(
        "count_if(NOT overflows)", "count_if(overflows)", "min(average_after)"
    ).first()
    qualifying_df = above_threshold_df.filter("NOT overflows").selectExpr(
        "seq",
        "product_id",
        "unit_price",
        "coalesce(line_count, 0) AS lines_repriced",
        "average_before",
        "average_after",
    )
    overflow_df = (
        above_threshold_df.filter("overflows").select("seq") if overflow_count else None
    )
    return QualifyingUpdates(
        qualifying_df, qualifying_count, lowest_average, overflow_df
    )


def _iterate_until_converged(
    updates: DataFrame, num_blocks: int, initial_totals: SalesTotals, factor: Decimal
) -> Iterator[DataFrame]:
    """Yield the above-threshold updates from the blocks that converge in each iteration."""
    # Initially predict that no update qualifies, so every block starts from the initial totals.
    block_range = range(num_blocks)
    predicted_df = None
    active_df = updates.selectExpr("*", "sales AS held")
    initial_states = dict.fromkeys(block_range, initial_totals)
    full_scans_left = _FULL_SWEEPS_PER_DOUBLING * num_blocks.bit_length()
    while True:
        above_threshold_df = materialize(
            _scan_blocks(active_df, initial_states, factor)
        )
        prices_df = _get_last_prices_per_block(above_threshold_df)
        num_converged = _count_converged_blocks(predicted_df, prices_df, block_range)
        log.info(
            "swept blocks %d to %d of %d, settled %d",
            block_range[0],
            block_range[-1],
            num_blocks,
            num_converged,
        )
        yield above_threshold_df.filter(f"block < {num_converged}")
        if num_converged == num_blocks:
            return

        if predicted_df is not None:
            prices_df = predicted_df.filter(
                f"block NOT BETWEEN {block_range[0]} AND {block_range[-1]}"
            ).union(prices_df)
        full_scans_left -= 1
        lookahead = (
            num_blocks if full_scans_left > 0 else 2 * (num_converged - block_range[0])
        )
        block_range = range(num_converged, min(num_converged + lookahead, num_blocks))
        predicted_df = _merge_converged_blocks(prices_df, num_converged)
        active_df, initial_states = _compute_initial_states(
            updates, predicted_df, block_range, initial_totals
        )


def _get_last_prices_per_block(above_threshold_df: DataFrame) -> DataFrame:
    """Return the last price set per product and block, which is all that later blocks depend on."""
    grouped = above_threshold_df.filter("NOT overflows").groupBy(
        "product_id", "block", "units", "sales"
    )
    return grouped.agg(F.expr("max_by(unit_price, seq) AS last_price"))


def _merge_converged_blocks(prices_df: DataFrame, num_converged: int) -> DataFrame:
    """Merge all converged blocks into block -1, keeping the last price for each product."""
    block_col = F.expr(f"IF(block < {num_converged}, -1, block) AS block")
    grouped = prices_df.groupBy("product_id", block_col, "units", "sales")
    return materialize(grouped.agg(F.expr("max_by(last_price, block) AS last_price")))


def _count_converged_blocks(
    predicted_df: DataFrame | None, prices_df: DataFrame, block_range: range
) -> int:
    """Count the blocks up to and including the first whose prices differ from the prediction."""
    if len(block_range) == 1:
        return block_range.stop
    combined_df = (
        prices_df
        if predicted_df is None
        else prices_df.union(predicted_df.filter(f"block >= {block_range[0]}"))
    )
    mismatches_df = (
        combined_df.groupBy("product_id", "block", "last_price")
        .count()
        .filter("count = 1")
    )
    return mismatches_df.selectExpr(
        f"least(min(block) + 1, {block_range.stop})"
    ).first()[0]


def _compute_initial_states(
    updates: DataFrame,
    predicted_df: DataFrame,
    block_range: range,
    initial_totals: SalesTotals,
) -> tuple[DataFrame, dict[int, SalesTotals]]:
    """Return the updates to scan and the initial totals for each block.

    Each update gains a ``held`` column with its product's sales at the start of the block.
    """
    active_df = updates.filter(f"block BETWEEN {block_range[0]} AND {block_range[-1]}")
    # Aggregate to one row per product and block so that hot products do not skew the window.
    product_blocks_df = (
        union_by_name(
            predicted_df, active_df.select("product_id", "block", "units", "sales")
        )
        .groupBy("product_id", "block", "units", "sales")
        .agg(F.expr("max(last_price) AS last_price"))
    )
    product_sales_df = materialize(
        product_blocks_df.selectExpr(
            "*",
            """last(last_price, true) OVER (
                   PARTITION BY product_id ORDER BY block
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_price""",
        ).selectExpr(
            "product_id",
            "block",
            f"IF(earlier_price IS NULL, sales, CAST(earlier_price * units AS {TOTAL_TYPE})) AS held",
            f"IF(last_price IS NULL, held, CAST(last_price * units AS {TOTAL_TYPE})) AS left_with",
        )
    )
    deltas_df = product_sales_df.groupBy("block").agg(
        F.expr("sum(coalesce(left_with, 0) - coalesce(held, 0))"),
        F.expr("count(left_with) - count(held)"),
    )
    initial_states, totals = {}, initial_totals
    for block, sales_delta, product_count_delta in sorted(deltas_df.collect()):
        initial_states[block] = totals
        totals = SalesTotals(
            totals.sales + sales_delta,
            totals.selling + product_count_delta,
            totals.receipts,
        )
    return (
        active_df.join(product_sales_df.drop("left_with"), ["product_id", "block"]),
        initial_states,
    )


def _scan_blocks(
    active_df: DataFrame, initial_states: Mapping[int, SalesTotals], factor: Decimal
) -> DataFrame:
    active_df = active_df.select(sorted(active_df.columns))
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in active_df.dtypes), _DECISION_SCHEMA]
    )
    sorted_df = active_df.repartition("block").sortWithinPartitions("block", "seq")
    return sorted_df.mapInArrow(_make_block_scanner(initial_states, factor), schema)


def _make_block_scanner(
    initial_states: Mapping[int, SalesTotals], factor: Decimal
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that scans sorted blocks for above-threshold prices.

    It works in integer cents. The closure captures only plain numbers, so executors do not need
    this package installed.
    """
    numerator, denominator = factor.as_integer_ratio()
    states_by_block = {
        block: (int(totals.sales * 100), totals.selling, totals.receipts)
        for block, totals in initial_states.items()
    }

    def compute_average(
        sales_cents: int, product_count: int, receipt_count: int
    ) -> int | None:
        if receipt_count == 0:
            return 0
        if product_count == 0:
            return None
        pesos = (abs(sales_cents) + 50 * receipt_count) // (100 * receipt_count)
        return pesos if sales_cents >= 0 else -pesos

    def find_next_above_threshold(
        prices: np.ndarray, start: int, average: int | None
    ) -> int | None:
        """Return the first above-threshold index from ``start``, searching in doubling chunks."""
        chunk_size = 64
        while average is not None and start < len(prices):
            is_above_threshold = (
                prices[start : start + chunk_size]
                > 100 * average * numerator // denominator
            )
            if is_above_threshold.any():
                return start + int(is_above_threshold.argmax())
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return None

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            prices = batch["cents"].to_numpy()
            indices = []
            averages_before = []
            averages_after = []
            detail_columns = [
                batch[name] for name in ("product_id", "units", "held", "overflows")
            ]
            block_spans = np.unique(
                batch["block"].to_numpy(), return_index=True, return_counts=True
            )
            for block, index, row_count in zip(*block_spans):
                if block != current_block:
                    current_block, repriced_sales = block, {}
                    sales_cents, product_count, receipt_count = states_by_block[block]
                    average = compute_average(sales_cents, product_count, receipt_count)
                prices_through_block = prices[: index + row_count]
                while (
                    index := find_next_above_threshold(
                        prices_through_block, index, average
                    )
                ) is not None:
                    product_id, units, initial_sales, overflows = (
                        column[index].as_py() for column in detail_columns
                    )
                    averages_before.append(average)
                    if not overflows:
                        old_sales = repriced_sales.get(
                            product_id,
                            None if initial_sales is None else int(initial_sales * 100),
                        )
                        new_sales = (
                            None
                            if units is None
                            else int(prices_through_block[index]) * int(units)
                        )
                        repriced_sales[product_id] = new_sales
                        sales_cents += (new_sales or 0) - (old_sales or 0)
                        product_count += (new_sales is not None) - (
                            old_sales is not None
                        )
                        average = compute_average(
                            sales_cents, product_count, receipt_count
                        )
                    averages_after.append(average)
                    indices.append(index)
                    index += 1
            yield (
                batch.take(pa.array(indices, pa.int64()))
                .append_column(
                    "average_before", pa.array(averages_before, pa.decimal128(28, 2))
                )
                .append_column(
                    "average_after", pa.array(averages_after, pa.decimal128(28, 2))
                )
            )

    return scan_partition
