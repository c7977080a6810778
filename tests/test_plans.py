"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.shop import JUNE_RUN
from tests.support import configured, frame, get_physical_plan, collect_sorted
from tillbook.operators.joins import KeyRange
from tillbook.plans import repricing
from tillbook.queries import books, payroll, sales


@pytest.mark.usefixtures("large_data_plans")
def test_average_receipt_pushes_down_filters_and_prunes_columns(
    spark, shop_dir, capsys
):
    plan = get_physical_plan(sales.average_receipt(spark, shop_dir), capsys)
    assert "GreaterThanOrEqual(issued_at,2023-01-01T00:00)" in plan
    assert "LessThan(issued_at,2024-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(receipt_id,1), LessThanOrEqual(receipt_id,135)" in plan
    assert "struct<receipt_id:bigint,line_total:decimal(18,2)>" in plan


@pytest.mark.usefixtures("large_data_plans")
def test_each_sales_table_is_shuffled_once(spark, shop_dir, capsys):
    plan = get_physical_plan(sales.employee_sales(spark, shop_dir), capsys)
    assert len(re.findall(r"hashpartitioning\(receipt_id", plan)) == 2


@pytest.mark.usefixtures("large_data_plans")
def test_seller_report_has_no_shuffle_or_sort_after_row_numbering(
    spark, awkward_dir, capsys
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = books.seller_report(spark, awkward_dir)
    assert not re.search("Exchange|Sort ", get_physical_plan(report_df, capsys))
    rows = report_df.select("year", "month", "employee_id", "row_no").collect()
    assert rows == sorted(rows)
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize(
    "query", [payroll.band_lookup, payroll.key_lookup, payroll.sql_functions]
)
def test_small_rate_tables_need_no_join_or_shuffle(spark, shop_dir, capsys, query):
    assert not re.search(
        "Join|Exchange|Python", get_physical_plan(query(spark, shop_dir), capsys)
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    "query",
    [
        payroll.compute_payroll,
        payroll.payroll_rule_scenarios,
        sales.trailing_year_eligibility,
    ],
)
def test_averages_and_parameters_are_attached_without_cross_join(
    spark, shop_dir, capsys, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, shop_dir), capsys)
    )


def test_repricing_uses_broadcast_join_for_few_price_changes(shop_source, capsys):
    tables = repricing.PricingTables.load(shop_source)
    _, outcome = repricing.evaluate_change_feed(tables, JUNE_RUN.as_of)
    repriced_df = repricing.reprice_lines(tables.receipt_lines, outcome.qualifying)
    assert "BroadcastHashJoin" in get_physical_plan(repriced_df, capsys)


def test_outlier_key_adds_only_its_own_range_to_scan(spark, shop_source, capsys):
    batch_df = frame(spark, [(2,), (None,), (131,), (133,)], receipt_id="bigint")
    pruned_df = KeyRange.of(batch_df, "receipt_id").prune_finely(
        batch_df, shop_source.read("receipts")
    )
    assert "LessThanOrEqual(receipt_id,2)" in get_physical_plan(pruned_df, capsys)
    assert collect_sorted(pruned_df, "receipt_id") == [(2,), (131,), (132,), (133,)]


def test_top_sellers_applies_rank_limit_before_shuffle(spark, shop_dir, capsys):
    plan = get_physical_plan(sales.top_sellers_by_month(spark, shop_dir), capsys)
    assert re.search(r"rank\(total_sales#\d+\), 10, Partial", plan)
