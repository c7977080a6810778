"""Test that micro-batch I/O scales with the size of the change, not the size of the stored tables."""

import shutil
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.shop import JUNE_RUN, MONDAY
from tests.support import configured, frame, collect_sorted, write_tables
from tests.test_streaming import StreamHarness
from tillbook import Folder, Warehouse
from tillbook.jobs.drill import SimulatedCrash, FaultInjectingWarehouse
from tillbook.jobs.tables import expired_paths
from tillbook.settings import BUCKET_ROWS
from tillbook.sources import keyed
from tillbook.sources.keyed import (
    append_change_log,
    append_bucketed,
    settle,
    overwrite_bucketed,
)
from tillbook.sources.warehouse import Snapshot
from tillbook.streaming import payroll, repricing, sales

SIZE, BUCKET = 3000, 100
IDS = [10**12 + 7 * i for i in range(SIZE)]
RECEIPTS = [(key, key, "2023-05-05 00:00:00") for key in IDS]
LINES = [(key, key, 1, 10) for key in IDS]


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with configured(spark, {BUCKET_ROWS.name: str(BUCKET)}):
        yield


@pytest.fixture(scope="module")
def large_shop(spark, tmp_path_factory) -> Folder:
    location = write_tables(
        tmp_path_factory.mktemp("large"),
        receipts=RECEIPTS,
        receipt_lines=LINES,
        products=[(key, "thing", 10) for key in IDS],
        employees=[(key, *shop.EMPLOYEES[0][1:]) for key in IDS],
    )
    return Folder(spark, location)


def count_parquet_rows(files) -> int:
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


@pytest.mark.parametrize("stream", ["repricing", "employee_sales", "average", "draft"])
def test_small_batch_reads_one_bucket_and_writes_few_rows(
    large_shop, warehouse, monkeypatch, stream
):
    key = IDS[SIZE // 2]
    entry = (MONDAY, key, "A", "B", "C", "2024-06-03", "1000", "60", "1", "5")
    job, tables, first_batch, second_batch = {
        "repricing": (
            partial(repricing.reprice_stream, source=large_shop, as_of=JUNE_RUN.as_of),
            ["product_changes"],
            [
                [
                    (seq, MONDAY, "UPDATE", IDS[seq], True, 20, None, 1)
                    for seq in range(SIZE)
                ]
            ],
            [[(SIZE, MONDAY, "UPDATE", key, True, 900, None, 2)]],
        ),
        "employee_sales": (
            partial(sales.employee_sales_stream, source=large_shop),
            ["receipt_lines"],
            [LINES],
            [[(key, key, 1, 5)]],
        ),
        "average": (
            sales.average_receipt_stream,
            ["receipts", "receipt_lines"],
            [RECEIPTS, LINES],
            [[(IDS[-1] + 1, 1, MONDAY)], LINES[:1]],
        ),
        "draft": (
            partial(payroll.payroll_refresh_stream, source=large_shop, run=JUNE_RUN),
            ["employee_entries"],
            [[(1, *entry)]],
            [[(2, *entry)]],
        ),
    }[stream]
    harness = StreamHarness(warehouse, job, *tables)
    harness.deliver(*first_batch)
    harness.catch_up()

    rows_read = Counter()
    original_read_files = Snapshot.read_files

    def spy_read_files(snapshot, table, partitions=None):
        df = original_read_files(snapshot, table, partitions)
        rows_read[table] += count_parquet_rows(df.inputFiles())
        return df

    monkeypatch.setattr(Snapshot, "read_files", spy_read_files)
    existing_files = set(Path(warehouse.location).rglob("*.parquet"))
    harness.deliver(*second_batch)
    harness.catch_up()
    assert (
        0
        < count_parquet_rows(
            set(Path(warehouse.location).rglob("*.parquet")) - existing_files
        )
        <= 5
    )
    assert 0 < max(rows_read.values()) <= 2 * BUCKET


def test_compaction_rewrites_only_changed_buckets_and_rebuckets_grown_table(
    spark, warehouse
):
    def upsert(keys, value):
        with warehouse.commit() as commit:
            changes_df = frame(
                spark, [(key, value) for key in keys], key="bigint", value="int"
            )
            append_change_log(commit, "a", changes_df, ["key"], len(keys))

    with warehouse.commit() as commit:
        initial_df = frame(
            spark, [(key, 0) for key in range(300)], key="bigint", value="int"
        )
        overwrite_bucketed(commit, "a", initial_df, "key")
    table_before = warehouse.snapshot().tables["a"]
    upsert([5], 1)
    upsert([5], 2)
    settle(warehouse, min_batches=3)
    assert warehouse.snapshot().tables["a"] == table_before
    settle(warehouse)
    folders_after = warehouse.snapshot().tables["a"].folders
    assert [
        bucket
        for bucket in folders_after
        if folders_after[bucket] != table_before.folders[bucket]
    ] == ["0"]

    upsert(range(1000, 2000), 0)
    settle(warehouse)
    snapshot = warehouse.snapshot()
    assert snapshot.tables["a"].partition_by != table_before.partition_by
    assert snapshot.read_files("a").selectExpr("count(*)", "sum(value)").first() == (
        1300,
        2,
    )


def test_log_folder_count_stays_bounded_across_appends(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_FOLDERS", 2)
    for seq in range(5):
        with warehouse.commit() as commit:
            commit.ensure("log", "seq bigint")
            append_bucketed(commit, "log", frame(spark, [(seq,)], seq="bigint"), "seq")
        assert len(warehouse.snapshot().tables["log"].folders["0"]) <= 2
    assert collect_sorted(warehouse.read("log")) == [(seq,) for seq in range(5)]


def test_deleting_expired_versions_does_not_break_pinned_payroll_run(
    spark, shop_source, warehouse, tmp_path
):
    job = partial(
        repricing.reprice_stream,
        source=shop_source,
        as_of=JUNE_RUN.as_of,
        rewrite_every=1,
    )
    harness = StreamHarness(warehouse, job, "product_changes")
    payroll_path = str(tmp_path / "books")
    harness.deliver(shop.PRODUCT_CHANGES[:3])
    harness.catch_up()
    with pytest.raises(SimulatedCrash):
        failing_warehouse = FaultInjectingWarehouse(
            spark, payroll_path, JUNE_RUN, "payslips"
        )
        payroll.run_payroll_on_snapshot(
            warehouse, shop_source, failing_warehouse, JUNE_RUN
        )
    harness.deliver(shop.PRODUCT_CHANGES[3:])
    harness.catch_up()
    current_lines = collect_sorted(warehouse.read("receipt_lines"))

    def delete_expired_paths() -> int:
        """Delete expired paths and return the number of remaining copies of ``receipt_lines``."""
        for (path,) in expired_paths(
            warehouse, keep_versions=1, paid_into=[payroll_path]
        ).collect():
            shutil.rmtree(path) if Path(path).is_dir() else Path(path).unlink()
        return len(list(Path(warehouse.location, "receipt_lines").iterdir()))

    assert delete_expired_paths() == 2
    payslips_df = payroll.run_payroll_on_snapshot(
        warehouse, shop_source, Warehouse(spark, payroll_path), JUNE_RUN
    )
    assert [row[:8] for row in collect_sorted(payslips_df)] == shop.JUNE_PAYSLIPS
    assert delete_expired_paths() == 1
    assert collect_sorted(warehouse.read("receipt_lines")) == current_lines
