"""Test that DML statements on products trigger both the protected-day and repricing rules."""

from datetime import datetime

import pytest

from tests import shop
from tests.support import in_order, collect_sorted, table
from tillbook import Layered
from tillbook.jobs.statements import BlockedStatementError, Statement, run_statements
from tillbook.sources.tables import DataFrameSource

MONDAY, SATURDAY = map(datetime.fromisoformat, (shop.MONDAY, shop.SATURDAY))
NEW_PRODUCT = {
    "product_id": "33",
    "description": "'thirty-three'",
    "unit_price": "1000",
}


def make_price_update(price: str, where: str = "product_id = 19") -> Statement:
    return Statement("UPDATE", MONDAY, where, {"unit_price": price})


def test_weekday_inserts_and_deletes_are_blocked_and_high_price_triggers_repricing(
    shop_source, warehouse
):
    statements = [
        Statement("INSERT", MONDAY, values=NEW_PRODUCT),
        Statement("DELETE", MONDAY, "product_id = 1"),
        make_price_update("1000"),
        make_price_update("10000"),
        make_price_update(
            "unit_price * 4", where="description = 'one' OR description = '{x}'"
        ),
        Statement("UPDATE", MONDAY, "unit_price > 5000", {"description": "NULL"}),
    ]
    expected = [
        (1, 33, "BLOCKED", -20501, 1000, None, None, None),
        (2, 1, "BLOCKED", -20500, None, None, None, None),
        (3, 19, "APPLIED", None, 1000, 1700, False, 0),
        (4, 19, "APPLIED", None, 10000, 1700, True, 3),
        (5, 1, "APPLIED", None, 2000, 2088, False, 0),
        (6, 19, "APPLIED", None, 10000, None, None, None),
    ]
    for _ in range(2):
        assert (
            collect_sorted(run_statements(shop_source, warehouse, statements, "monday"))
            == expected
        )
        assert collect_sorted(warehouse.read("products")) == [
            (1, "one", 2000),
            (19, None, 10000),
        ]
    repriced_df = warehouse.read("receipt_lines").filter("product_id = 19")
    assert collect_sorted(repriced_df, "line_total") == [(10000,), (20000,), (30000,)]
    with pytest.raises(ValueError, match="already used"):
        run_statements(shop_source, warehouse, statements[1:], "monday")


def test_fail_fast_commits_earlier_statements_and_skips_later_ones(
    shop_source, warehouse
):
    statements = [
        Statement("DELETE", MONDAY, "product_id = 99"),
        Statement("INSERT", SATURDAY, values=NEW_PRODUCT),
        Statement(
            "DELETE", MONDAY, "product_id NOT IN (SELECT product_id FROM receipt_lines)"
        ),
        make_price_update("10000"),
    ]
    for _ in range(2):
        with pytest.raises(BlockedStatementError, match=r"statement 3 .*-20500"):
            run_statements(shop_source, warehouse, statements, "strict", fail_fast=True)
    assert collect_sorted(warehouse.read("products")) == [
        *shop.PRODUCTS,
        (33, "thirty-three", 1000),
    ]
    assert collect_sorted(warehouse.read("receipt_lines")) == in_order(shop.LINES)


def test_overflow_for_one_product_cancels_entire_statement(
    spark, shop_source, warehouse
):
    lines_df = table(spark, "receipt_lines", [*shop.LINES, (None, 19, 10**12 - 1, 1)])
    source = Layered(DataFrameSource(receipt_lines=lines_df), shop_source)
    outcomes_df = run_statements(
        source, warehouse, [make_price_update("20000", where="true")], "all"
    )
    assert collect_sorted(outcomes_df, "product_id", "status") == [
        (1, "CANCELLED"),
        (19, "OVERFLOW"),
    ]
    assert collect_sorted(warehouse.read("products")) == shop.PRODUCTS
    assert collect_sorted(warehouse.read("receipt_lines")) == collect_sorted(lines_df)


@pytest.mark.parametrize(
    ("op", "values"),
    [
        ("MERGE", {}),
        ("INSERT", {}),
        ("UPDATE", {"product_id": "2"}),
        ("DELETE", NEW_PRODUCT),
    ],
)
def test_malformed_statements_are_rejected(op, values):
    with pytest.raises(ValueError, match=op):
        Statement(op, MONDAY, values=values)
