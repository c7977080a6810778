"""Test that streaming results match batch results across batch splits, replays and crashes."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, brute_force, shop
from tests.shop import JUNE_RUN, MONDAY, SATURDAY
from tests.support import (
    assert_matches_sql,
    configured,
    in_order,
    collect_sorted,
    write_table,
    write_tables,
)
from tillbook import Folder, Layered, Warehouse
from tillbook.jobs.drill import SimulatedCrash, FaultInjectingWarehouse
from tillbook.queries import payroll_sql, streams, streams_sql
from tillbook.schemas import SchemaError, columns
from tillbook.settings import BUCKET_ROWS
from tillbook.sources.keyed import settle
from tillbook.streaming import changes, payroll, repricing, sales
from tillbook.streaming.feeds import read_file_stream


class CrashingWarehouse(Warehouse):
    """Fails on its first commit, either before publishing or after it but before Spark checkpoints."""

    def __init__(self, warehouse: Warehouse, after_publishing: bool) -> None:
        super().__init__(warehouse.spark, warehouse.location)
        self._after_publishing = after_publishing

    def publish(self, version, manifest):
        if self._after_publishing:
            super().publish(version, manifest)
        raise OSError("machine lost")


class StreamHarness:
    """Runs a streaming job against one input directory per table."""

    def __init__(self, warehouse: Warehouse, job: Callable, *tables: str) -> None:
        self._warehouse = warehouse
        self._job = job
        self._sent = 0
        self._folders = {
            name: Path(warehouse.location).with_name(name) for name in tables
        }

    def deliver(self, *batches: list[tuple]) -> None:
        self._sent += 1
        for (name, folder), rows in zip(self._folders.items(), batches, strict=True):
            write_table(folder / f"{self._sent}.parquet", name, rows)

    def catch_up(self, warehouse: Warehouse | None = None) -> None:
        spark = self._warehouse.spark
        stream_dfs = [
            read_file_stream(spark, str(folder), name)
            for name, folder in self._folders.items()
        ]
        self._job(
            *stream_dfs, warehouse=warehouse or self._warehouse
        ).awaitTermination()

    def run_with_crashes(self, *deliveries: tuple[list[tuple], ...]) -> None:
        """Process each delivery, crashing after publishing the second and before publishing the third."""
        for index, batches in enumerate(deliveries):
            self.deliver(*batches)
            if index in (1, 2):
                with pytest.raises(StreamingQueryException, match="machine lost"):
                    self.catch_up(
                        CrashingWarehouse(self._warehouse, after_publishing=index == 1)
                    )
            self.catch_up()


def split_into_three_batches(*table_names: str) -> list[tuple[list[tuple], ...]]:
    """Split the pre-shuffled edge-case tables round-robin into three batches."""
    return [
        tuple(awkward.TABLES[name][start::3] for name in table_names)
        for start in range(3)
    ]


@pytest.fixture(autouse=True)
def several_buckets(spark):
    with configured(spark, {BUCKET_ROWS.name: "40"}):
        yield


@pytest.fixture
def source(spark, awkward_dir):
    return Folder(spark, awkward_dir)


def test_repricing_matches_reference_with_duplicates_across_batches(source, warehouse):
    def job(stream_df, warehouse):
        return repricing.reprice_stream(stream_df, source, warehouse, JUNE_RUN.as_of)

    feed = sorted(awkward.TABLES["product_changes"], key=lambda change: change[0])
    batches = [feed[:40], feed[40:200][::-1] + feed[:5], feed[200:] + feed[150:160], []]
    StreamHarness(warehouse, job, "product_changes").run_with_crashes(*zip(batches))

    expected = brute_force.replay(awkward.TABLES)
    assert collect_sorted(warehouse.read("receipt_lines")) == in_order(expected.lines)
    assert collect_sorted(warehouse.read("products")) == in_order(
        expected.products.values()
    )
    outcomes = collect_sorted(warehouse.read("change_outcomes"), "seq", "status")
    assert outcomes == sorted(expected.statuses.items())
    repricings = collect_sorted(warehouse.read("repricings"), "seq", "lines_repriced")
    assert repricings == [
        (verdict[0], verdict[5]) for verdict in expected.verdicts if verdict[4]
    ]


def test_readers_see_current_lines_when_rewrites_are_deferred(shop_source, warehouse):
    def job(stream_df, warehouse):
        return repricing.reprice_stream(
            stream_df, shop_source, warehouse, JUNE_RUN.as_of, rewrite_every=2
        )

    harness = StreamHarness(warehouse, job, "product_changes")
    feed, rewritten = [], []
    for seq, (product_id, price) in enumerate(
        [(19, 10_000), (1, 50_000), (19, 90_000), (1, 5)]
    ):
        feed.append((seq, MONDAY, "UPDATE", product_id, True, price, None, seq))
        harness.deliver(feed[-1:])
        harness.catch_up()
        expected = in_order(
            brute_force.replay({**shop.TABLES, "product_changes": feed}).lines
        )
        assert collect_sorted(warehouse.read("receipt_lines")) == expected
        assert (
            collect_sorted(
                Layered(warehouse.snapshot(), shop_source).read("receipt_lines")
            )
            == expected
        )
        rewritten.append(
            collect_sorted(warehouse.snapshot().read_files("receipt_lines")) == expected
        )
    assert rewritten == [False, True, False, False]
    settle(warehouse)
    assert collect_sorted(warehouse.snapshot().read_files("receipt_lines")) == expected


def test_later_file_with_missing_column_fails_until_replaced(shop_source, warehouse):
    def job(stream_df, warehouse):
        return changes.guard_change_stream(stream_df, shop_source, warehouse)

    harness = StreamHarness(warehouse, job, "product_changes")
    harness.deliver([(1, MONDAY, "UPDATE", 19, True, None, None, 1)])
    harness.catch_up()
    version = warehouse.snapshot().version

    path = Path(warehouse.location).with_name("product_changes") / "second file.parquet"
    second_batch = [(2, MONDAY, "UPDATE", 1, True, 600, None, 2)]
    write_table(path, "product_changes", second_batch)
    pq.write_table(pq.read_table(path).drop_columns("unit_price"), path)
    with pytest.raises(
        StreamingQueryException, match="lacks the declared column unit_price"
    ):
        harness.catch_up()
    assert warehouse.snapshot().version == version

    write_table(path, "product_changes", second_batch)
    harness.catch_up()
    assert collect_sorted(warehouse.read("products")) == [
        (1, "one", 600),
        (19, "nineteen", None),
    ]


def test_repricing_overflow_is_recorded_and_later_changes_are_applied(
    spark, warehouse, tmp_path
):
    lines = [*shop.LINES, (None, 19, 999_999_999_999, 1)]
    source = Folder(
        spark, write_tables(tmp_path / "in", **shop.TABLES | {"receipt_lines": lines})
    )

    def job(stream_df, warehouse):
        return repricing.reprice_stream(stream_df, source, warehouse, JUNE_RUN.as_of)

    harness = StreamHarness(warehouse, job, "product_changes")
    feed = [
        (seq, MONDAY, "UPDATE", key, True, 20_000, None, 1)
        for seq, key in enumerate([19, 1])
    ]
    harness.deliver(feed)
    harness.catch_up()
    outcomes = collect_sorted(warehouse.read("change_outcomes"), "seq", "status")
    assert outcomes == [(0, "OVERFLOW"), (1, "APPLIED")]
    assert collect_sorted(warehouse.read("products"), "unit_price") == [
        (800,),
        (20_000,),
    ]
    assert collect_sorted(warehouse.read("repricings")) == [
        (1, 1, 20_000, 5, 1700, 2613)
    ]


@pytest.mark.parametrize("backlog", [False, True])
def test_late_insert_is_rejected_and_its_updates_match_no_row(
    shop_source, warehouse, backlog
):
    def job(stream_df, warehouse):
        return changes.guard_change_stream(
            stream_df, shop_source, warehouse, by_delivery=True
        )

    harness = StreamHarness(warehouse, job, "product_changes")
    for batch in [
        [(5, MONDAY, "DELETE", 99, None, None, None, 1)],
        [(4, SATURDAY, "INSERT", 33, None, 10, "late", 2)] * 2,
        [
            (6, MONDAY, "UPDATE", 33, True, 20, None, 3),
            (7, MONDAY, "UPDATE", 1, True, 9, None, 3),
        ],
    ]:
        harness.deliver(batch)
        if not backlog:
            harness.catch_up()
    harness.catch_up()
    assert collect_sorted(warehouse.read("change_outcomes"), "seq", "status") == [
        (4, "OUT_OF_ORDER"),
        (5, "NO_ROW"),
        (6, "NO_ROW"),
        (7, "APPLIED"),
    ]
    assert collect_sorted(warehouse.read("products")) == [
        (1, "one", 9),
        (19, "nineteen", 800),
    ]


def test_receipts_are_ingested_exactly_once_across_batches_and_crashes(
    awkward_dir, warehouse
):
    harness = StreamHarness(warehouse, sales.receipt_ingest_stream, "receipts")
    harness.run_with_crashes(*split_into_three_batches("receipts"))
    assert_matches_sql(
        warehouse.read("receipts"), awkward_dir, streams_sql.RECEIPT_INGEST_STREAM
    )


def test_employee_sales_are_rounded_only_after_aggregation(
    awkward_dir, source, warehouse
):
    def job(stream_df, warehouse):
        return sales.employee_sales_stream(stream_df, source, warehouse)

    StreamHarness(warehouse, job, "receipt_lines").run_with_crashes(
        *split_into_three_batches("receipt_lines")
    )
    actual_df = warehouse.read("employee_sales").drop("total_sales")
    assert_matches_sql(actual_df, awkward_dir, streams_sql.EMPLOYEE_SALES_STREAM)


def test_lines_and_receipts_join_regardless_of_arrival_order(awkward_dir, warehouse):
    tables = ("receipts", "receipt_lines")
    StreamHarness(warehouse, sales.average_receipt_stream, *tables).run_with_crashes(
        *split_into_three_batches(*tables)
    )
    actual_df = warehouse.read("yearly_sales")
    assert_matches_sql(actual_df, awkward_dir, streams_sql.AVERAGE_RECEIPT_STREAM)


def test_late_changes_update_earlier_windows(awkward_dir, warehouse):
    harness = StreamHarness(
        warehouse, changes.change_activity_stream, "product_changes"
    )
    harness.run_with_crashes(*split_into_three_batches("product_changes"))
    actual_df = warehouse.read("change_activity")
    assert_matches_sql(actual_df, awkward_dir, streams_sql.CHANGE_ACTIVITY_STREAM)


def test_payroll_draft_uses_latest_entry_and_quarantines_without_duplicates(
    awkward_dir, source, warehouse
):
    def job(stream_df, warehouse):
        return payroll.payroll_refresh_stream(stream_df, source, warehouse, JUNE_RUN)

    StreamHarness(warehouse, job, "employee_entries").run_with_crashes(
        *split_into_three_batches("employee_entries")
    )
    draft_df = warehouse.read("payroll_draft").select(columns("payroll"))
    assert_matches_sql(draft_df, awkward_dir, streams_sql.PAYROLL_REFRESH_STREAM)
    quarantined = collect_sorted(warehouse.read("quarantined_entries"), "entry_id")
    assert 0 < len(quarantined) == len(set(quarantined))


def test_missing_or_stale_checkpoint_fails_the_stream(warehouse):
    with warehouse.commit() as commit:
        commit.mark("stream/receipt_ingest", 5)
    harness = StreamHarness(warehouse, sales.receipt_ingest_stream, "receipts")
    harness.deliver(shop.RECEIPTS)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        harness.catch_up()
    warehouse.files.make_folder("_streams/receipt_ingest")
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        harness.catch_up()


def test_input_directory_with_wrong_schema_is_rejected(spark, tmp_path):
    write_table(tmp_path / "monday" / "1.parquet", "receipt_lines", shop.LINES)
    with pytest.raises(SchemaError, match="issued_at"):
        read_file_stream(spark, str(tmp_path), "receipts")


def test_processing_time_trigger_keeps_stream_running_between_files(
    spark, warehouse, tmp_path
):
    write_table(tmp_path / "inbox" / "1.parquet", "receipts", shop.RECEIPTS[:5])
    write_table(tmp_path / "2.parquet", "receipts", shop.RECEIPTS)
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "receipts")
    query = sales.receipt_ingest_stream(stream_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert warehouse.read("receipts").count() == 5
        (tmp_path / "2.parquet").rename(tmp_path / "inbox" / "2.parquet")
        query.processAllAvailable()
        assert warehouse.read("receipts").count() == len(shop.RECEIPTS)
    finally:
        query.stop()


def test_repricing_restarted_in_a_new_year_uses_that_years_average(
    shop_source, warehouse
):
    as_of_dates = iter([JUNE_RUN.as_of, date(2025, 1, 1)])

    def job(stream_df, warehouse):
        return repricing.reprice_stream(
            stream_df, shop_source, warehouse, next(as_of_dates)
        )

    harness = StreamHarness(warehouse, job, "product_changes")
    for prices in [{1: 10_000}, {2: 11_000, 3: 11_001}]:
        harness.deliver(
            [(seq, MONDAY, "UPDATE", 19, True, prices[seq], None, 1) for seq in prices]
        )
        harness.catch_up()
    repricings = collect_sorted(warehouse.read("repricings"), "seq", "average_before")
    assert repricings == [(1, 1700), (3, 10_000)]


def test_payroll_draft_is_rebuilt_from_all_entries_for_a_new_month(
    shop_source, warehouse
):
    pay_runs = iter([JUNE_RUN, replace(JUNE_RUN, month=7)])

    def job(stream_df, warehouse):
        return payroll.payroll_refresh_stream(
            stream_df, shop_source, warehouse, next(pay_runs)
        )

    harness = StreamHarness(warehouse, job, "employee_entries")
    harness.deliver(
        [(1, MONDAY, 8, "A", "B", "C", "2024-06-03", "1000", "60", "1", "5")]
    )
    harness.catch_up()
    harness.catch_up()
    draft_rows = collect_sorted(warehouse.read("payroll_draft"), "month", "employee_id")
    assert draft_rows == [(7, employee_id) for employee_id in range(1, 9)]


def test_payroll_during_repricing_reads_a_consistent_snapshot(
    spark, awkward_dir, tmp_path
):
    payslips_df = streams.payroll_during_repricing(spark, awkward_dir)
    [(through_seq,)] = collect_sorted(payslips_df.select("through_seq").distinct())

    processed_changes = [
        change
        for change in awkward.TABLES["product_changes"]
        if change[0] <= through_seq
    ]
    lines = brute_force.replay(
        {**awkward.TABLES, "product_changes": processed_changes}
    ).lines
    assert lines != brute_force.replay({**awkward.TABLES, "product_changes": []}).lines
    assert lines != brute_force.replay(awkward.TABLES).lines

    snapshot_dir = write_tables(tmp_path, **{**awkward.TABLES, "receipt_lines": lines})
    valid_payslips_sql = f"""FROM ({payroll_sql.COMPUTE_PAYROLL})
                   ANTI JOIN ({payroll_sql.PAYROLL_QUARANTINE}) USING (employee_id)"""
    assert_matches_sql(
        payslips_df.select(columns("payroll")), snapshot_dir, valid_payslips_sql
    )


def test_restarted_payroll_reuses_its_original_snapshot(
    spark, shop_source, warehouse, tmp_path
):
    def job(stream_df, warehouse):
        return repricing.reprice_stream(
            stream_df, shop_source, warehouse, JUNE_RUN.as_of
        )

    harness = StreamHarness(warehouse, job, "product_changes")
    harness.deliver(shop.PRODUCT_CHANGES[:3])
    harness.catch_up()
    payroll_dir = str(tmp_path / "books")
    with pytest.raises(SimulatedCrash):
        failing_warehouse = FaultInjectingWarehouse(
            spark, payroll_dir, JUNE_RUN, "payslips"
        )
        payroll.run_payroll_on_snapshot(
            warehouse, shop_source, failing_warehouse, JUNE_RUN
        )

    harness.deliver([(4, MONDAY, "UPDATE", 1, True, 2000, None, 2)])
    harness.catch_up()
    payslips_df = payroll.run_payroll_on_snapshot(
        warehouse, shop_source, Warehouse(spark, payroll_dir), JUNE_RUN
    )
    assert collect_sorted(payslips_df) == [
        (*payslip, 2, 3) for payslip in shop.JUNE_PAYSLIPS
    ]
