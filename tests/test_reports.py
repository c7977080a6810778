"""Test reports against hand-computed results, using the sample shop data and variations of it."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import shop
from tests.shop import MONDAY, SATURDAY
from tests.support import collect_sorted, write_tables
from tillbook.queries.index import get_named_queries

MON, SAT = map(datetime.fromisoformat, (MONDAY, SATURDAY))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the shop data with optional table overrides."""

    def run_report(name: str, **tables: list[tuple]) -> list[tuple]:
        location = write_tables(tmp_path, **shop.TABLES | tables)
        return collect_sorted(get_named_queries()[name](spark, location))

    return run_report


def make_payslip(year: int, month: int, employee_id: int, gross) -> tuple:
    return month, year, employee_id, "A B C", gross, 0, 0, gross


def make_employee(
    employee_id: int, hire_date: str | None, salary, kind: int | None = 5
) -> tuple:
    return employee_id, "A", "B", "C", hire_date, salary, 10, 2, kind


def test_back_pay_distinguishes_arrears_unknown_amounts_and_pre_hire_months(report):
    salaries = {11: 500, 12: 500, 13: None, 14: 500, 15: 500, 16: 500, 17: None, 18: 0}
    employees = [
        make_employee(emp_id, "2024-05-31", salary)
        for emp_id, salary in salaries.items()
    ]
    gross_paid = {11: 400, 12: 650, 13: 700, 14: None, 16: 500, 17: None, 99: 1}
    assert report(
        "payroll_back_pay",
        employees=[*employees, make_employee(19, "2024-06-01", 500)],
        payroll=[
            make_payslip(2024, 5, emp_id, gross) for emp_id, gross in gross_paid.items()
        ],
        payroll_calls=[("redo", MONDAY, 2024, 5)],
    ) == [
        (2024, 5, 11, 500, 400, 100, "OWED"),
        (2024, 5, 12, 500, 650, -150, "OVERPAID"),
        (2024, 5, 13, None, 700, None, "AMOUNT_UNKNOWN"),
        (2024, 5, 14, 500, None, 500, "OWED"),
        (2024, 5, 15, 500, None, 500, "OWED"),
        (2024, 5, 18, 0, None, 0, "EVEN"),
        (2024, 5, 19, 500, None, None, "BEFORE_HIRE"),
    ]


def test_backfill_treats_out_of_range_years_as_having_no_sales(report):
    years = [-(2**31), 2024, 294_248, 20240601]
    calls = [(str(year), MONDAY, year, 6) for year in years]
    employees = shop.EMPLOYEES[:1]
    payslips = report(
        "payroll_backfill", employees=employees, payroll=[], payroll_calls=calls
    )
    assert [row[1] for row in payslips] == years
    assert [row[7] for row in payslips] == [512521, 532522, 512521, 512521]


def test_payroll_gaps_span_year_end_and_start_at_hire_month(report):
    hire_dates = [None, "2024-01-31", "2024-03-01"]
    assert report(
        "payroll_gaps",
        employees=[
            make_employee(n, day, 1) for n, day in enumerate(hire_dates, start=1)
        ],
        payroll=[
            make_payslip(2023, 11, 1, None),
            make_payslip(2024, 2, 1, 5),
            make_payslip(2023, 10, 99, 5),
        ]
        + [make_payslip(2024, 13, 2, 5)],
    ) == [
        (1, date(2023, 10, 1), date(2023, 10, 1), 1),
        (1, date(2023, 12, 1), date(2024, 1, 1), 2),
        (2, date(2024, 1, 1), date(2024, 2, 1), 2),
    ]


def test_variance_flags_month_over_month_change_strictly_above_ten_percent(report):
    payroll = [
        make_payslip(2023, 12, 1, 100),
        make_payslip(2024, 1, 1, 111),
        make_payslip(2024, 2, 1, "122.10"),
        make_payslip(2024, 4, 1, 900),
        make_payslip(2024, 5, 1, None),
        (5, 2024, 2, "A B C", 100, 1, 1, 103),
    ]
    assert report("payroll_variance", payroll=payroll) == [
        (1, 2024, 1, 111, 100, False, False, True),
        (1, 2024, 5, None, 900, True, False, False),
        (2, 2024, 5, 103, None, False, True, False),
    ]


def test_cost_rollup_counts_distinct_employees_and_gives_former_employees_null_type(
    report,
):
    assert report("payroll_cost_rollup") == [
        ("ALL", None, None, None, 3, 2, 780001, 0, 0, 780001),
        ("MONTH", 2024, 5, None, 1, 1, 480000, 0, 0, 480000),
        ("MONTH", 2024, 6, None, 2, 2, 300001, 0, 0, 300001),
        ("TYPE", 2024, 5, 5, 1, 1, 480000, 0, 0, 480000),
        ("TYPE", 2024, 6, 5, 1, 1, 1, 0, 0, 1),
        ("TYPE", 2024, 6, None, 1, 1, 300000, 0, 0, 300000),
        ("YEAR", 2024, None, None, 3, 2, 780001, 0, 0, 780001),
    ]


def test_running_totals_reset_each_year_and_skip_nulls(report):
    payroll = [
        make_payslip(2023, 12, 1, 100),
        make_payslip(2024, 1, 1, None),
        make_payslip(2024, 5, 1, 20),
    ]
    payroll.append((4, 2024, 1, "A", 10, 2, 3, 16))
    assert report("payroll_year_to_date", payroll=payroll) == [
        (1, 2023, 12, 100, 1, 100, 0, 0, 100),
        (1, 2024, 1, None, 1, 0, 0, 0, 0),
        (1, 2024, 4, 16, 2, 10, 2, 3, 16),
        (1, 2024, 5, 20, 3, 30, 2, 3, 36),
    ]


def test_merge_preview_distinguishes_all_five_actions(report):
    assert report(
        "payroll_merge_preview",
        employees=[
            *shop.EMPLOYEES[:3],
            shop.EMPLOYEES[5],
            make_employee(8, None, 10**7),
        ],
        payroll=[
            *shop.PAYROLL,
            make_payslip(2024, 6, 2, 600000),
            shop.JUNE_PAYSLIPS[5],
        ],
    ) == [
        (1, "UPDATED", 1, 532522, 532521),
        (2, "UPDATED", 600000, 600000, 0),
        (3, "INSERTED", None, 450000, None),
        (6, "UNCHANGED", None, None, None),
        (8, "SKIPPED", None, 10**7, None),
        (99, "KEPT", 300000, None, None),
    ]


def test_rate_audit_lists_only_lookup_values_used_by_employees(report):
    assert report("rate_table_audit") == [
        ("education_rates", 40, "AMBIGUOUS", 2, 1, 600000),
        ("education_rates", 50, "NULL_RATE", 1, 1, 700000),
        ("education_rates", 70, "NO_MATCH", 0, 1, 450000),
        ("seniority_bands", 10, "AMBIGUOUS", 2, 1, 600000),
        ("seniority_bands", 17, "NULL_RATE", 1, 1, 700000),
        ("seniority_bands", 20, "NO_MATCH", 0, 2, 850000),
        ("seniority_bands", None, "NO_MATCH", 0, 1, 350000),
    ]


def test_recurring_errors_require_two_distinct_run_ids(report):
    errors = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, None),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
    ]
    error_log = [
        (i, "payroll", "INVALID_ROW", "", *row) for i, row in enumerate(errors)
    ]
    error_log.append((9, "education_lookup", "NO_MATCH", "", 2, "b"))
    recurring = report("recurring_errors", error_log=error_log)
    assert recurring == [(1, "payroll", "INVALID_ROW", 2, 3, "b", "a")]


def test_salary_model_fits_log_salary_per_employee_type(report):
    employees = [
        make_employee(1, "2024-01-01", 50),
        make_employee(2, "2024-01-01", 200),
        make_employee(3, "2022-01-01", 400),
        make_employee(4, "2020-01-01", 70, kind=1),
        *[
            make_employee(5, None, 1),
            make_employee(6, "2020-01-01", 0),
            make_employee(7, "2020-01-01", 1, None),
        ],
    ]
    assert report("salary_equity_model", employees=employees) == [
        (1, 5, 0, 50, pytest.approx(100), pytest.approx(0.5)),
        (2, 5, 0, 200, pytest.approx(100), pytest.approx(2)),
        (3, 5, 2, 400, pytest.approx(400), pytest.approx(1)),
        (4, 1, 4, 70, pytest.approx(70), pytest.approx(1)),
    ]


def test_shortfall_is_minimum_amount_to_pass_eligibility_threshold(report):
    receipts = [(receipt_id, min(receipt_id, 7), MONDAY) for receipt_id in range(1, 21)]
    assert report(
        "gate_shortfall",
        receipts=[*receipts, (21, 3, "2024-07-01 00:00:00")],
        receipt_lines=[(1, 1, 1, 24000), (2, 1, 1, 10000), (21, 1, 1, 10**6)],
        employees=shop.EMPLOYEES[:4],
    ) == [(2, 10000, 1700, 10001, 1), (3, 0, 1700, 10001, 10001)]


def test_product_return_can_revoke_eligibility(report):
    lines = [
        *shop.LINES,
        (101, 1, 1, 6000),
        (102, 1, 1, "4000.50"),
        (103, 1, -1, "-10000.50"),
    ]
    employees = [shop.EMPLOYEES[i] for i in (0, 4, 6)]
    assert report("eligibility_crossing", receipt_lines=lines, employees=employees) == [
        (1, 1, datetime(2023, 1, 1), 14500, 1, True),
        (7, 102, datetime(2023, 3, 1, 12), 10001, 2, False),
    ]


def test_integrity_audit_counts_violations_per_check(report):
    assert report(
        "sales_integrity_audit",
        receipts=[(1, 1, MONDAY), *[(2, 99, None)] * 3, (3, None, MONDAY)],
        receipt_lines=[(1, 1, 1, 5), *[(None,) * 4] * 2, (8, 19, -1, -5), (3, 7, 1, 0)],
    ) == [
        ("line_negative_total", 5, 1),
        ("line_no_product", 5, 3),
        ("line_no_receipt", 5, 3),
        ("line_null_quantity", 5, 2),
        ("line_null_total", 5, 2),
        ("line_repeated", 5, 1),
        ("receipt_no_employee", 5, 1),
        ("receipt_no_lines", 5, 3),
        ("receipt_repeated", 5, 2),
        ("receipt_undated", 5, 3),
        ("receipt_unknown_employee", 5, 3),
    ]


def test_elasticity_is_minus_one_when_quantity_is_inversely_proportional_to_price(
    report,
):
    lines = [
        *[(1, 1, 4, 400), (1, 1, 1, 400)] * 15,
        *[(1, 2, 1, 100), (1, 2, 1, 105)] * 15,
        *[(1, 3, 1, 100), (1, 3, 1, 104)] * 15,
        *[(1, 4, 1, 100), (1, 4, 1, 200)] * 14,
    ]
    assert report("price_sensitivity", receipt_lines=lines) == [
        (1, 30, pytest.approx(200), pytest.approx(1 / 1.1)),
        (2, 30, pytest.approx(10500**0.5), pytest.approx(1)),
    ]


def test_list_price_audit_uses_price_as_of_sale_time(report):
    assert report(
        "list_price_audit",
        receipts=[(1, 1, "2024-06-03 09:59:59"), (2, 1, MONDAY), (3, 1, SATURDAY)],
        receipt_lines=[
            (1, 19, 2, 1600),
            (2, 19, 1, 800),
            (2, 1, 1, "2000.50"),
            (3, 1, 1, 5),
        ],
    ) == [(1, 1, 0, 0, 1, Decimal("0.50")), (19, 0, 1, 1, 0, -100)]


def test_price_history_validity_intervals_follow_applied_changes(report):
    assert report("product_price_history") == [
        (1, 1, 500, None, None, 5, MON),
        (1, 2, 2000, 5, MON, 9, SAT),
        (19, 1, 800, None, None, 3, MON),
        (19, 2, 1000, 3, MON, 4, MON),
        (19, 3, 10000, 4, MON, 6, MON),
        (19, 4, 900, 6, MON, None, None),
        (33, 1, 1000, 8, SAT, None, None),
    ]


def test_blocked_changes_are_resolved_by_later_change_or_stay_pending(report):
    pending = (10, "2024-06-14 23:00:00", "DELETE", 19, None, None, None, 1)
    assert report(
        "blocked_change_followup", product_changes=[*shop.PRODUCT_CHANGES, pending]
    ) == [
        (1, 33, "INSERT", MON, SAT.date(), 8, 5 * 86400),
        (2, 1, "DELETE", MON, SAT.date(), 9, 5 * 86400),
        (10, 19, "DELETE", datetime(2024, 6, 14, 23), date(2024, 6, 15), None, None),
    ]


def test_net_changes_exclude_reverted_updates(report):
    update_and_revert = [
        (seq, MONDAY, "UPDATE", 5, True, seq % 2, None, 1) for seq in (10, 11)
    ]
    assert report(
        "catalog_net_changes",
        products=[*shop.PRODUCTS, (5, "five", 1)],
        product_changes=[*shop.PRODUCT_CHANGES, *update_and_revert],
    ) == [
        (1, "REMOVED", "one", None, 500, None, 5),
        (19, "CHANGED", "nineteen", "nineteen", 800, 900, 3),
        (33, "ADDED", None, "thirty-three", None, 1000, 0),
    ]


def test_repricing_restates_every_month_with_product_sales(report):
    assert report(
        "repricing_impact", receipt_lines=[*shop.LINES, (7, 19, 1, 10000)]
    ) == [
        (date(2022, 12, 1), 1, 1, 1, 90000, 30000, -60000),
        (date(2023, 1, 1), 2, 1, 1, 14500, 30000, 15500),
        (date(2023, 6, 1), 3, 0, 0, 39000, 39000, 0),
        (date(2023, 12, 1), 1, 0, 0, 14500, 14500, 0),
        (date(2024, 1, 1), 2, 2, 1, 100000, 20000, -80000),
    ]


def test_quantiles_preserve_cents_beyond_double_precision(report):
    large_totals = [Decimal(10**15) + Decimal(cents) / 100 for cents in range(1, 101)]
    quantiles = report(
        "receipt_total_quantiles",
        receipts=[
            (-1, 1, "2023-01-01 00:00:00"),
            *((n, 1, MONDAY) for n in range(100)),
        ],
        receipt_lines=[
            (-1, 1, 1, "100000000000000.01"),
            *((n, 1, 1, large_totals[n]) for n in range(100)),
        ],
    )
    assert [row[3] for row in quantiles[:6]] == [Decimal("100000000000000.01")] * 6
    for _, level, _, total in quantiles[6:]:
        assert abs(large_totals.index(total) + 1 - 100 * level) <= 1
