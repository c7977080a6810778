"""Tests for batch job outputs, crash recovery and idempotency."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests import awkward, brute_force, shop
from tests.shop import JUNE_RUN
from tests.support import in_order, collect_sorted, table, to_typed_rows
from tillbook import Folder, Layered, Rules, Warehouse
from tillbook.jobs import catalog, close, payroll, retry, staff
from tillbook.jobs.drill import SimulatedCrash, FaultInjectingWarehouse
from tillbook.jobs.ledger import CachedLedger
from tillbook.plans.repricing import SalesLedger
from tillbook.schemas import SchemaError, columns
from tillbook.sources.tables import DataFrameSource

EXPECTED_PAYROLL = in_order([*shop.JUNE_PAYSLIPS, shop.PAYROLL[0], shop.PAYROLL[2]])
CONTROL_TOTALS = [
    ("error_log", 5, None),
    ("payroll", 9, 3816522),
    ("products", 2, 1900),
    ("receipt_lines", 8, 123500),
    ("rejected_changes", 3, None),
    ("seller_report", 6, 2466522),
]


def payslips(warehouse):
    return collect_sorted(warehouse.read("payroll"), *columns("payroll"))


def count_errors_by_run(warehouse):
    return dict(warehouse.read("error_log").groupBy("run_id").count().collect())


def test_payroll_upserts_period_and_retry_is_idempotent(shop_source, warehouse):
    payroll.run_payroll(shop_source, warehouse, JUNE_RUN)
    version = warehouse.snapshot().version
    payroll.run_payroll(shop_source, warehouse, JUNE_RUN)
    assert payslips(warehouse) == EXPECTED_PAYROLL
    assert warehouse.snapshot().version == version
    with pytest.raises(ValueError, match="already used"):
        payroll.run_payroll(shop_source, warehouse, replace(JUNE_RUN, month=7))


def test_rerun_appends_errors_and_preserves_former_employees_and_other_partitions(
    shop_source, warehouse
):
    payroll.run_payroll(shop_source, warehouse, JUNE_RUN)
    may_partition = warehouse.snapshot().tables["payroll"].folders["202405"]
    filtered_source = DataFrameSource(
        employees=shop_source.read("employees").filter("employee_id != 7")
    )
    payroll.run_payroll(
        Layered(filtered_source, shop_source),
        warehouse,
        replace(JUNE_RUN, run_id="june-2"),
    )
    assert payslips(warehouse) == EXPECTED_PAYROLL
    assert count_errors_by_run(warehouse) == {"may-1": 1, "june-1": 4, "june-2": 4}
    assert warehouse.snapshot().tables["payroll"].folders["202405"] == may_partition


def test_invalid_payslip_is_logged_and_existing_row_is_kept(shop_source, warehouse):
    payroll.run_payroll(
        shop_source, warehouse, JUNE_RUN, Rules(gross_limit=Decimal(532522))
    )
    assert shop.PAYROLL[1] in payslips(warehouse)
    invalid_df = warehouse.read("error_log").filter(
        "error_code = 'INVALID_ROW' AND error_id > 70"
    )
    assert collect_sorted(invalid_df, "employee_id") == [(1,), (2,), (4,)]


def test_validation_splits_payslips_into_valid_and_rejected(shop_source, warehouse):
    rejected_df = payroll.screen_payslips(
        shop_source, warehouse, JUNE_RUN, Rules(max_name_length=4)
    )
    assert collect_sorted(warehouse.read("valid_payslips")) == [shop.JUNE_PAYSLIPS[1]]
    assert collect_sorted(rejected_df, "employee_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_error_log_failure_warns_writes_payslips_and_recovers_on_retry(
    spark, shop_source, warehouse
):
    class FailingLogWarehouse(Warehouse):
        def publish(self, version, manifest):
            if "run/june-1/errors" in manifest:
                raise OSError("quota exceeded")
            super().publish(version, manifest)

    with pytest.warns(payroll.ErrorLogWarning, match="quota exceeded"):
        payroll.run_payroll(
            shop_source, FailingLogWarehouse(spark, warehouse.location), JUNE_RUN
        )
    assert payslips(warehouse) == EXPECTED_PAYROLL
    assert count_errors_by_run(warehouse) == {"may-1": 1}
    payroll.run_payroll(shop_source, warehouse, JUNE_RUN)
    assert count_errors_by_run(warehouse) == {"may-1": 1, "june-1": 4}


@pytest.mark.parametrize("job", [payroll.run_payroll, close.month_end_close])
def test_first_run_writes_payslips_when_error_log_dir_is_unwritable(
    shop_source, warehouse, job
):
    blocking_file = Path(warehouse.location, "error_log")
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.warns(payroll.ErrorLogWarning):
        job(shop_source, warehouse, JUNE_RUN).collect()
    assert payslips(warehouse) == EXPECTED_PAYROLL

    blocking_file.unlink()
    for _ in range(2):
        job(shop_source, warehouse, JUNE_RUN)
        assert count_errors_by_run(warehouse) == {"may-1": 1, "june-1": 4}


def test_retry_reprocesses_only_employees_with_logged_errors(
    spark, shop_source, warehouse
):
    failures = [
        (1, "may-1"),
        (1, "may-1"),
        (3, "may-1"),
        (4, "may-1"),
        (99, "may-1"),
        (5, "other"),
    ]
    failures.append((None, "may-1"))
    log_rows = [
        (error_id, "payroll", "INVALID_ROW", "", *row)
        for error_id, row in enumerate(failures)
    ]
    source = Layered(
        DataFrameSource(error_log=table(spark, "error_log", log_rows)), shop_source
    )
    run = replace(JUNE_RUN, month=5, run_id="retry")
    rules = Rules(gross_limit=Decimal(700000))
    for _ in range(2):
        assert collect_sorted(
            retry.retry_logged_errors(source, warehouse, "may-1", run, rules)
        ) == [
            (1, 2, 0, "RESOLVED", 480000, 532522),
            (3, 1, 2, "STILL_FAILING", None, 450000),
            (4, 1, 1, "SKIPPED", None, None),
            (99, 1, 0, "NOT_EMPLOYED", None, None),
        ]
    stored_keys = collect_sorted(warehouse.read("payroll"), "month", "employee_id")
    assert stored_keys == [(5, 1), (5, 3), (6, 1), (6, 99)]
    assert count_errors_by_run(warehouse) == {"may-1": 6, "other": 1, "retry": 3}


def test_consecutive_closes_apply_changes_incrementally(spark, shop_source, warehouse):
    def close_month(month: int, feed: list[tuple]) -> None:
        source = Layered(
            DataFrameSource(product_changes=table(spark, "product_changes", feed)),
            shop_source,
        )
        run = replace(
            JUNE_RUN, month=month, as_of=date(2024, month, 28), run_id=f"close-{month}"
        )
        close.month_end_close(source, warehouse, run)

    def assert_state_matches_replay(feed: list[tuple]) -> None:
        expected = brute_force.replay(shop.TABLES | {"product_changes": feed})
        assert collect_sorted(warehouse.read("products")) == in_order(
            expected.products.values()
        )
        assert collect_sorted(warehouse.read("receipt_lines")) == in_order(
            expected.lines
        )

    june_changes = [
        *shop.PRODUCT_CHANGES,
        (10, shop.MONDAY, "UPDATE", 19, True, 20_000, None, 1),
    ]
    july_changes = [
        (20, "2024-07-01 00:00:00", "UPDATE", 33, True, 5, None, 2),
        (21, shop.MONDAY, "UPDATE", 19, True, 4000, None, 2),
    ]
    close_month(6, june_changes + july_changes)
    assert_state_matches_replay(june_changes)
    close_month(7, june_changes + july_changes)
    assert_state_matches_replay(june_changes + july_changes)
    # June's repricing raised the average to 2,588, so July looks up only one seniority rate.
    assert count_errors_by_run(warehouse) == {"may-1": 1, "close-6": 4, "close-7": 2}

    lines_metadata = warehouse.snapshot().tables["receipt_lines"]
    close_month(8, [(15, shop.MONDAY, "UPDATE", 19, True, 99_000, None, 3)])
    assert_state_matches_replay(june_changes + july_changes)
    assert warehouse.snapshot().tables["receipt_lines"] == lines_metadata
    rejected = collect_sorted(warehouse.read("rejected_changes"), "seq", "status")
    assert rejected == [
        (1, "BLOCKED"),
        (2, "BLOCKED"),
        (7, "NO_ROW"),
        (15, "OUT_OF_ORDER"),
    ]


def test_close_reuses_cached_ledger_until_sales_change(
    spark, shop_source, warehouse, monkeypatch
):
    close.month_end_close(shop_source, warehouse, JUNE_RUN)
    feed_df = table(
        spark,
        "product_changes",
        [(10, shop.MONDAY, "UPDATE", 19, True, 20_000, None, 1)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            SalesLedger, "build", lambda *_: pytest.fail("the ledger was built again")
        )
        source = Layered(DataFrameSource(product_changes=feed_df), shop_source)
        close.month_end_close(
            source, warehouse, replace(JUNE_RUN, month=7, run_id="close-7")
        )

    receipts_df = shop_source.read("receipts")
    snapshot = warehouse.snapshot()
    cached = CachedLedger(receipts_df, JUNE_RUN.as_of).read(snapshot)
    rebuilt = SalesLedger.build(
        receipts_df, snapshot.read("receipt_lines"), JUNE_RUN.as_of
    )
    assert (collect_sorted(cached.products), cached.totals) == (
        collect_sorted(rebuilt.products),
        rebuilt.totals,
    )

    renumbered_df = receipts_df.withColumn("receipt_id", receipts_df.receipt_id + 1)
    for changed_df in (receipts_df.union(receipts_df), renumbered_df):
        assert CachedLedger(changed_df, JUNE_RUN.as_of).read(snapshot) is None
    assert CachedLedger(receipts_df, date(2025, 1, 31)).read(snapshot) is None
    catalog.add_lines(shop_source, warehouse, "late")
    assert CachedLedger(receipts_df, JUNE_RUN.as_of).read(warehouse.snapshot()) is None


def test_add_lines_appends_idempotently(spark, shop_source, warehouse):
    repriced = collect_sorted(
        catalog.apply_changes_and_reprice(shop_source, warehouse, JUNE_RUN.as_of)
    )
    source = DataFrameSource(
        receipt_lines=table(spark, "receipt_lines", [(8, 19, 1, 900)])
    )
    for _ in range(2):
        assert collect_sorted(catalog.add_lines(source, warehouse, "july")) == [
            *repriced,
            (8, 19, 1, 900),
        ]


@pytest.mark.parametrize("runs_per_pass", [1, 48])
def test_backfill_keeps_latest_valid_payslip(
    spark, shop_source, warehouse, monkeypatch, runs_per_pass
):
    # The first call's as-of date gives an average nobody exceeds, so employee 1's payslip is valid.
    calls = [
        ("b", "2023-07-01 00:00:00", 2024, 6),
        ("a", "2024-07-01 00:00:00", 2024, 6),
    ]
    source = Layered(
        DataFrameSource(payroll_calls=table(spark, "payroll_calls", calls)), shop_source
    )
    monkeypatch.setattr(payroll, "RUNS_PER_PASS", runs_per_pass)
    payroll_df = payroll.backfill(source, warehouse, Rules(gross_limit=Decimal(520000)))
    june_df = payroll_df.filter("month = 6 AND employee_id IN (1, 3, 99)")
    assert collect_sorted(june_df, "employee_id", "gross_pay", "last_run_id") == [
        (1, 512521, "b"),
        (3, 450000, "a"),
        (99, 300000, None),
    ]
    assert count_errors_by_run(warehouse) == {"may-1": 1, "b": 4, "a": 7}


@pytest.mark.parametrize(
    "step", ["errors", "payslips", "seller_report", "product_changes"]
)
def test_close_resumes_after_crash_at_any_step(spark, shop_source, warehouse, step):
    with pytest.raises(SimulatedCrash):
        faulty_warehouse = FaultInjectingWarehouse(
            spark, warehouse.location, JUNE_RUN, step
        )
        close.month_end_close(shop_source, faulty_warehouse, JUNE_RUN)
    assert not warehouse.snapshot().has("products")
    assert (
        collect_sorted(close.month_end_close(shop_source, warehouse, JUNE_RUN))
        == CONTROL_TOTALS
    )


def test_close_validates_input_schemas_before_writing(shop_source, warehouse):
    invalid_source = DataFrameSource(
        product_changes=shop_source.read("product_changes").drop("sets_price")
    )
    with pytest.raises(SchemaError, match="sets_price"):
        close.month_end_close(Layered(invalid_source, shop_source), warehouse, JUNE_RUN)
    assert warehouse.snapshot().version == 0


def test_change_feed_job_records_rejections_and_repricings(shop_source, warehouse):
    catalog.apply_changes_and_reprice(shop_source, warehouse, JUNE_RUN.as_of)
    products = collect_sorted(warehouse.read("products"))
    assert products == [(19, "nineteen", 900), (33, "thirty-three", 1000)]
    assert collect_sorted(
        warehouse.read("rejected_changes"), "seq", "status", "error_code"
    ) == [
        (1, "BLOCKED", -20501),
        (2, "BLOCKED", -20500),
        (7, "NO_ROW", None),
    ]
    assert collect_sorted(warehouse.read("repricings")) == [
        (4, 19, 10000, 3, 1700, 2088)
    ]


def test_quarantined_price_change_does_not_reprice_lines_or_raise_average(
    spark, shop_source, warehouse
):
    prices = {1: 1_450_000, 2: 15_000}
    feed = [
        (seq, shop.MONDAY, "UPDATE", 1, True, prices[seq], None, 1) for seq in (1, 1, 2)
    ]
    source = Layered(
        DataFrameSource(product_changes=table(spark, "product_changes", feed)),
        shop_source,
    )
    repricings_df = catalog.reprice_without_suspects(source, warehouse, JUNE_RUN.as_of)
    assert collect_sorted(repricings_df, "seq", "average_before") == [(2, 1700)]
    assert collect_sorted(warehouse.read("held_changes"), "seq", "verdict") == [
        (1, "TOO_HIGH")
    ]


def test_price_revision_writes_all_prices_and_repriced_lines(shop_source, warehouse):
    result_df = catalog.revise_prices(
        shop_source, warehouse, JUNE_RUN.as_of, Decimal(200)
    )
    assert collect_sorted(result_df) == [
        (1, 500, 1500, 1700, False, 0),
        (19, 800, 2400, 1700, True, 3),
    ]
    assert collect_sorted(warehouse.read("products"), "unit_price") == [
        (1500,),
        (2400,),
    ]
    repriced_df = warehouse.read("receipt_lines").filter("product_id = 19")
    assert collect_sorted(repriced_df, "line_total") == [(2400,), (4800,), (7200,)]


def test_invalid_entries_are_quarantined_with_raw_values(spark, awkward_dir, warehouse):
    staff.load_entries(Folder(spark, awkward_dir), warehouse)
    raw_entries = set(
        to_typed_rows("employee_entries", awkward.TABLES["employee_entries"])
    )
    quarantined = collect_sorted(warehouse.read("quarantined_entries"), "keyed.*")
    assert quarantined and set(quarantined) < raw_entries
    assert len(quarantined) + warehouse.read("valid_entries").count() == len(
        raw_entries
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(staff.merge_entries, "employees"), (catalog.add_unlisted_products, "products")],
)
def test_job_is_idempotent_on_its_own_output(spark, awkward_dir, warehouse, job, name):
    source = Folder(spark, awkward_dir)
    first_result = collect_sorted(job(source, warehouse), *columns(name))
    assert first_result != collect_sorted(source.read(name))
    assert (
        collect_sorted(
            job(Layered(warehouse.snapshot(), source), warehouse), *columns(name)
        )
        == first_result
    )
