"""Tests for the payroll rules against hand-calculated results for the shop dataset."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests import shop
from tests.shop import JUNE_RUN
from tests.support import assert_matches_sql, collect_sorted, table, write_tables
from tillbook import Rules
from tillbook.plans import errors, payroll, sales
from tillbook.queries import books, payroll_sql
from tillbook.queries import payroll as queries
from tillbook.reports import what_if


@pytest.fixture
def tables(shop_source):
    return payroll.PayrollTables.load(shop_source)


def eligible(tables, run=JUNE_RUN, rules=Rules()):
    trace_df = payroll.build_payroll_trace(tables, [run], rules)
    return [
        employee_id
        for (employee_id,) in collect_sorted(trace_df.filter("eligible"), "employee_id")
    ]


def test_payslips_match_hand_calculated_values(tables):
    assert (
        collect_sorted(payroll.compute_payroll(tables, JUNE_RUN)) == shop.JUNE_PAYSLIPS
    )


def test_empty_receipts_lower_average_and_duplicates_raise_it(tables):
    receipts_df = tables.receipts
    lines_df = tables.receipt_lines
    assert collect_sorted(
        sales.average_receipt(receipts_df, lines_df, JUNE_RUN.as_of)
    ) == [(2023, 68000, 40, 1700)]
    duplicated_df = receipts_df.union(receipts_df.filter("receipt_id = 5"))
    assert collect_sorted(
        sales.average_receipt(duplicated_df, lines_df, JUNE_RUN.as_of)
    ) == [(2023, 78000, 40, 1950)]


def test_sales_share_equal_to_average_is_not_eligible(tables):
    assert eligible(tables) == [1, 2, 3, 4]
    assert eligible(tables, rules=Rules(sales_share=Decimal("0.1701"))) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_as_of_date_selects_average_and_pay_period_selects_sales(tables):
    assert eligible(tables, replace(JUNE_RUN, as_of=date(2030, 1, 1))) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert eligible(tables, replace(JUNE_RUN, year=2023)) == [6]


def test_no_employee_is_eligible_when_average_is_null(tables):
    assert eligible(replace(tables, receipt_lines=tables.receipt_lines.limit(0))) == []


def test_supports_string_employee_ids(tables):
    def cast_ids_to_string(df):
        return df.withColumn("employee_id", df["employee_id"].cast("string"))

    string_id_tables = replace(
        tables,
        receipts=cast_ids_to_string(tables.receipts),
        employees=cast_ids_to_string(tables.employees),
    )
    assert eligible(string_id_tables) == ["1", "2", "3", "4"]


def test_errors_are_reported_only_for_attempted_lookups(shop_source, tables):
    errors_df = errors.get_lookup_errors(
        payroll.build_payroll_trace(tables, [JUNE_RUN])
    )
    numbered_df = errors.assign_error_ids(errors_df, shop_source.read("error_log"))
    assert collect_sorted(
        numbered_df, "error_id", "employee_id", "routine", "error_code", "detail"
    ) == [
        (71, 2, "seniority_lookup", "AMBIGUOUS", "several rates for service years 10"),
        (72, 2, "education_lookup", "AMBIGUOUS", "several rates for education code 40"),
        (73, 3, "seniority_lookup", "NO_MATCH", "no rate for service years 20"),
        (74, 3, "education_lookup", "NO_MATCH", "no rate for education code 70"),
    ]


def test_quarantine_counts_code_points_and_handles_overflow(spark, tables):
    # Synthetic names of 80 and 81 code points, and pay at and far beyond the limit.
    employee_rows = [
        (1, "\U0001d518" * 78, None, None, None, "9999999.99", None, None, 5),
        (2, "\U0001d518" * 79, None, None, None, 10**7, None, None, 5),
        (3, "A", "B", "C", None, -(10**7), None, None, 5),
        (4, "A", "B", "C", None, 10**16 - 1, 60, 1, 5),
        (5, "A", "B", "C", None, None, None, None, 5),
    ]
    tables = replace(tables, employees=table(spark, "employees", employee_rows))
    valid_df, rejected_df = payroll.split_quarantined_rows(
        payroll.build_payroll_trace(tables, [JUNE_RUN])
    )
    assert collect_sorted(valid_df, "employee_id") == [(1,), (5,)]
    assert collect_sorted(rejected_df, "employee_id", "gross_pay", "reason") == [
        (2, 10**7, "NAME_TOO_LONG"),
        (3, -(10**7), "AMOUNT_TOO_LARGE"),
        (4, None, "AMOUNT_TOO_LARGE"),
    ]


def test_costs_by_share_change_at_eligibility_thresholds(tables):
    costs_df = what_if.compute_costs_by_share(tables, JUNE_RUN).filter(
        "sales_share IN (0.1172, 0.1173, 0.17, 0.1701)"
    )
    assert [row[1:] for row in collect_sorted(costs_df)] == [
        (0, 0),
        (20001, 4),
        (20001, 4),
        (20001, 5),
    ]


def test_budget_share_handles_negative_average(spark, tmp_path):
    refund_lines = [
        (1, 1, 1, -20000),
        (2, 1, 1, -1000),
        (3, 1, 1, -500),
        (5, 1, 1, -18500),
    ]
    location = write_tables(tmp_path, **{**shop.TABLES, "receipt_lines": refund_lines})
    shares_df = queries.seniority_budget_share(spark, location)
    assert_matches_sql(shares_df, location, payroll_sql.SENIORITY_BUDGET_SHARE)
    assert collect_sorted(shares_df, "eligible_employees") == [(4,)] * 3


@pytest.mark.usefixtures("large_data_plans")
def test_seller_report_is_sorted_and_numbered_sequentially(spark, awkward_dir):
    report = books.seller_report(spark, awkward_dir).collect()
    keys = [(row.year, row.month, row.employee_id) for row in report]
    assert keys == sorted(keys)
    assert [row.row_no for row in report] == list(range(1, len(report) + 1))
