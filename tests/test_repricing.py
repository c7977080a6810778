"""Test the product rules against hand-computed cases and a sequential replay of the changes."""

import re

import pytest

from tests import awkward, brute_force, shop
from tests.shop import JUNE_RUN, MONDAY
from tests.support import in_order, collect_sorted, table
from tillbook import Layered, Rules
from tillbook.jobs.catalog import apply_changes_and_reprice
from tillbook.plans import catalog, feedback, repricing
from tillbook.sources.tables import DataFrameSource


def apply_rules(spark, table_rows):
    tables = repricing.PricingTables(
        *(table(spark, name, table_rows[name]) for name in repricing.INPUT_TABLES)
    )
    return tables, *repricing.evaluate_change_feed(tables, JUNE_RUN.as_of)


def make_shop_with_price_updates(prices, **tables):
    """Return the shop tables with a change feed of one update per ``(product_id, price)`` pair."""
    changes = [
        (seq, MONDAY, "UPDATE", product_id, True, price, None, 1)
        for seq, (product_id, price) in enumerate(prices)
    ]
    return {**shop.TABLES, "product_changes": changes, **tables}


def assert_matches_replay(spark, table_rows):
    """Assert that all outputs match the reference replay and return whether each update qualified."""
    expected = brute_force.replay(table_rows)
    tables, guarded_df, outcome = apply_rules(spark, table_rows)
    assert dict(collect_sorted(guarded_df, "seq", "status")) == expected.statuses
    products_df = catalog.apply_product_changes(tables.products, guarded_df)
    assert collect_sorted(products_df) == in_order(expected.products.values())
    assert collect_sorted(outcome.verdicts()) == expected.verdicts
    lines_df = repricing.reprice_lines(tables.receipt_lines, outcome.qualifying)
    assert collect_sorted(lines_df) == in_order(expected.lines)
    return [verdict[4] for verdict in expected.verdicts]


def test_repricing_raises_threshold_and_is_not_reverted_by_lower_price(spark):
    _, _, outcome = apply_rules(spark, shop.TABLES)
    assert collect_sorted(outcome.verdicts()) == [
        (3, 19, 1000, 1700, False, 0, 1700),
        (4, 19, 10000, 1700, True, 3, 2088),
        (5, 1, 2000, 2088, False, 0, 2088),
        (6, 19, 900, 2088, False, 0, 2088),
    ]


def test_threshold_is_exclusive(spark):
    prices = [(19, 1870), (19, None), (19, "1870.01")]
    assert assert_matches_replay(spark, make_shop_with_price_updates(prices)) == [
        False,
        False,
        True,
    ]


def test_any_positive_price_qualifies_without_receipts(spark):
    table_rows = make_shop_with_price_updates(
        [(19, 0), (19, "0.01"), (1, 5)], receipts=[]
    )
    assert assert_matches_replay(spark, table_rows) == [False, True, True]


def test_null_quantities_can_make_average_permanently_null(spark):
    table_rows = make_shop_with_price_updates(
        [(19, 5000), (1, 10**9)], receipt_lines=[(1, 19, None, 400), (2, 1, 1, None)]
    )
    assert assert_matches_replay(spark, table_rows) == [True, False]


def test_low_prices_qualify_after_average_drops(spark):
    lines = [(1, 19, -1, 68000), (2, 1, 1, 0)]
    table_rows = make_shop_with_price_updates(
        [(1, 100), (19, 4000), (1, -111), (1, -109)], receipt_lines=lines
    )
    assert assert_matches_replay(spark, table_rows) == [False, True, False, True]


@pytest.mark.usefixtures("large_data_plans")
def test_blocks_converge_when_each_decision_depends_on_previous(spark, caplog):
    # With one receipt of one unit, a qualifying price becomes the new average.
    prices = [(19, round(1000 * 1.04**step)) for step in range(70)]
    table_rows = make_shop_with_price_updates(
        prices, receipts=shop.RECEIPTS[:1], receipt_lines=[(1, 19, 1, 1000)]
    )
    caplog.set_level("INFO", "tillbook.plans.feedback")
    assert assert_matches_replay(spark, table_rows) == [
        step > 0 and step % 3 == 0 for step in range(70)
    ]
    sweeps = re.findall(
        r"swept blocks (\d+) to (\d+) of (\d+), settled (\d+)", caplog.text
    )
    start_blocks, _, block_counts, converged_counts = zip(
        *([int(value) for value in sweep] for sweep in sweeps)
    )
    assert 1 < len(sweeps) <= block_counts[0]
    assert (*start_blocks, block_counts[0]) == (0, *converged_counts)


@pytest.mark.usefixtures("large_data_plans")
def test_sweeps_with_limited_lookahead_match_replay(spark, monkeypatch):
    monkeypatch.setattr(feedback, "_FULL_SWEEPS_PER_DOUBLING", 0)
    prices = [([1, 19, 19][step % 3], round(2000 * 1.05**step)) for step in range(90)]
    lines = [(1, 19, 1, 1000), (1, 1, 1, 1000)]
    table_rows = make_shop_with_price_updates(
        prices, receipts=shop.RECEIPTS[:2], receipt_lines=lines
    )
    assert 10 < sum(assert_matches_replay(spark, table_rows)) < 80


@pytest.mark.usefixtures("large_data_plans")
def test_repricing_without_broadcasts_scans_lines_three_times(
    spark, shop_source, warehouse
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    lines_df = shop_source.read("receipt_lines")
    source = Layered(
        DataFrameSource(
            receipt_lines=lines_df.mapInArrow(count_scans, lines_df.schema)
        ),
        shop_source,
    )
    apply_changes_and_reprice(source, warehouse, JUNE_RUN.as_of)
    assert scan_count.value == 3


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("seed", [2, 3, 4])
def test_parallel_blocks_match_replay_on_edge_case_feeds(spark, seed):
    assert sum(assert_matches_replay(spark, awkward.make_tables(seed))) > 1


def test_protected_days_are_configurable(shop_source):
    products_df = shop_source.read("products")
    changes_df = shop_source.read("product_changes")
    guarded_df = catalog.guard_changes(
        products_df, changes_df, Rules(protected_days=(5,))
    )
    assert collect_sorted(catalog.rejected_changes(guarded_df), "seq", "status") == [
        (5, "NO_ROW"),
        (7, "NO_ROW"),
        (8, "BLOCKED"),
        (9, "NO_ROW"),
    ]
