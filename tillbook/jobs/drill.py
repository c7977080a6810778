"""Recovery drill: crash payroll just before it commits payslips, then report on the restart."""

import json
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.jobs.payroll import PAYSLIPS_STEP, run_payroll, get_step_marker
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.sources.tables import TableSource
from tillbook.sources.warehouse import Snapshot, Warehouse


class SimulatedCrash(BaseException):
    """Injected failure. Extends ``BaseException`` to bypass error handlers, like a process kill."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that crashes after a step's files are written but before they are published."""

    def __init__(
        self, spark: SparkSession, location: str, run: PayRun, step: str
    ) -> None:
        super().__init__(spark, location)
        self._fatal_mark, _ = get_step_marker(run, step)

    def publish(self, version: int, manifest: str) -> None:
        if self._fatal_mark in json.loads(manifest)["marks"]:
            raise SimulatedCrash(self._fatal_mark)
        super().publish(version, manifest)


def run_restart_drill(
    source: TableSource,
    location: str,
    run: PayRun,
    rerun_id: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run payroll three times on a new warehouse and return the stored totals after each attempt.

    The first attempt crashes during the payroll write, the second restarts it, and the third
    reruns the period as ``rerun_id``. The only state they share is the data at ``location``.
    """
    spark = source.spark
    attempts = [
        (FaultInjectingWarehouse(spark, location, run, PAYSLIPS_STEP), run),
        (Warehouse(spark, location), run),
        (Warehouse(spark, location), replace(run, run_id=rerun_id)),
    ]
    totals = []
    for attempt_no, (warehouse, attempt_run) in enumerate(attempts, start=1):
        with suppress(SimulatedCrash):
            run_payroll(source, warehouse, attempt_run, rules)
        totals.append(
            _read_stored_totals(warehouse.snapshot()).selectExpr(
                f"{attempt_no} AS attempt", "*"
            )
        )
    return reduce(DataFrame.union, totals)


def _read_stored_totals(snapshot: Snapshot) -> DataFrame:
    log_counts_df = snapshot.read("error_log").selectExpr(
        "struct(count(*) AS log_rows, count(DISTINCT error_id) AS distinct_error_ids)"
    )
    return (
        snapshot.read("payroll")
        .agg(
            F.expr("count(*) AS payroll_rows"),
            money.total("gross_pay").alias("gross_total"),
        )
        .withColumn("log", log_counts_df.scalar())
        .selectExpr("payroll_rows", "gross_total", "log.*")
    )
