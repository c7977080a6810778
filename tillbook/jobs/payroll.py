"""Payroll job: compute pay, log errors, and upsert valid payslips into the payroll table.

A run commits twice: errors first, so they survive any later failure, then payslips. Each commit
records a completion marker for its step, so restarting a run with the same id is idempotent.
A failure to write the error log never blocks the payslips.
"""

import warnings
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.mutations import get_latest_per_key
from tillbook.plans import errors, payroll
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.schemas import PAYSLIP_KEY, columns
from tillbook.session import run_concurrently, materialize
from tillbook.sources.tables import TableSource, load_validated_source
from tillbook.sources.warehouse import Snapshot, Warehouse

INPUTS = (*payroll.INPUTS, "payroll", "error_log")
RUNS_PER_PASS = 48

ERRORS_STEP = "errors"
PAYSLIPS_STEP = "payslips"
LINES_VERSION_KEY = "lines_version"
INITIAL_VERSION_KEY = "opening_version"

# Out-of-range periods share one partition so that bad keys cannot inflate the partition count.
_PLAUSIBLE_YEARS = range(2000, 2100)
_PERIOD_PARTITION_EXPR = (
    f"IF(year BETWEEN {_PLAUSIBLE_YEARS[0]} AND {_PLAUSIBLE_YEARS[-1]} AND month BETWEEN 1 AND 12,"
    " year * 100 + month, -1)"
)
_TRACE_COLUMNS = (
    "run_no",
    "run_id",
    "exact_gross",
    "service_years",
    "seniority_status",
    "education_code",
    "education_status",
)


class ErrorLogWarning(RuntimeWarning):
    """A run's errors could not be logged. Restart the run with the same id to append them."""


def run_payroll(
    source: TableSource, warehouse: Warehouse, run: PayRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run payroll for one period and return the payroll table with each row's ``last_run_id``.

    On first use, ``payroll`` and ``error_log`` are initialized from the source. After that, a run
    appends to the error log and rewrites only its own period's partition.
    """
    source = load_validated_source(source, *INPUTS)
    if has_pending_steps(warehouse.snapshot(), [run]):
        run_pending_steps(source, warehouse, [run], rules)
    return warehouse.read("payroll")


def backfill(
    source: TableSource, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the source's ``payroll_calls`` in order and return the payroll table.

    Each batch of up to ``RUNS_PER_PASS`` calls shares one scan of the sales tables and one upsert.
    """
    source = load_validated_source(source, *INPUTS, "payroll_calls")
    for runs in batched(_iter_pay_runs(source.read("payroll_calls")), RUNS_PER_PASS):
        if has_pending_steps(warehouse.snapshot(), runs):
            run_pending_steps(source, warehouse, runs, rules)
    _init_payroll_tables(source, warehouse)
    return warehouse.read("payroll")


def screen_payslips(
    source: TableSource, warehouse: Warehouse, run: PayRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run payroll: write ``valid_payslips`` and ``quarantined_payslips``; return the latter."""
    valid_df, quarantined_df = payroll.split_quarantined_rows(
        _materialize_trace(source, [run], rules), rules
    )
    reasons_df = quarantined_df.selectExpr(
        "employee_id",
        "employee_name",
        "length(employee_name) AS name_length",
        "gross_pay",
        "reason",
    )
    with warehouse.commit() as commit:
        commit.replace("valid_payslips", payroll.payroll_rows(valid_df))
        commit.replace("quarantined_payslips", reasons_df)
    return warehouse.read("quarantined_payslips")


def append_errors(
    warehouse: Warehouse, trace_df: DataFrame, runs: Sequence[PayRun], rules: Rules
) -> None:
    """Append errors to ``error_log`` for the runs that have not completed this step."""
    snapshot = warehouse.snapshot()
    pending_runs = get_pending_runs(snapshot, ERRORS_STEP, runs)
    if not pending_runs:
        return
    errors_df = errors.get_run_errors(_filter_by_runs(trace_df, pending_runs), rules)
    errors_with_ids_df = errors.assign_error_ids(errors_df, snapshot.read("error_log"))
    with warehouse.commit(snapshot) as commit:
        commit.append("error_log", errors_with_ids_df.selectExpr(*columns("error_log")))
        for run in pending_runs:
            commit.mark(*get_step_marker(run, ERRORS_STEP))


def upsert_payslips(
    warehouse: Warehouse, trace_df: DataFrame, runs: Sequence[PayRun], rules: Rules
) -> None:
    """Upsert valid payslips into ``payroll`` for the runs that have not completed this step."""
    snapshot = warehouse.snapshot()
    pending_runs = get_pending_runs(snapshot, PAYSLIPS_STEP, runs)
    if not pending_runs:
        return
    valid_df, _ = payroll.split_quarantined_rows(
        _filter_by_runs(trace_df, pending_runs), rules
    )
    payslips_df = payroll.payroll_rows(valid_df, "run_id AS last_run_id", "run_no")
    if len({(run.year, run.month) for run in pending_runs}) < len(pending_runs):
        payslips_df = materialize(
            get_latest_per_key(payslips_df, PAYSLIP_KEY, order=["run_no"])
        )
    partitions = {_get_partition_value(run) for run in pending_runs}
    with warehouse.commit(snapshot) as commit:
        commit.upsert(
            "payroll", payslips_df.drop("run_no"), PAYSLIP_KEY, unique_in=partitions
        )
        for run in pending_runs:
            commit.mark(*get_step_marker(run, PAYSLIPS_STEP))


def get_step_marker(run: PayRun, step: str) -> tuple[str, str]:
    """Return the key and value of the completion marker for a step of the run."""
    return f"run/{run.run_id}/{step}", f"{run.year}-{run.month:02d} as of {run.as_of}"


def get_pending_runs(
    snapshot: Snapshot, step: str, runs: Sequence[PayRun]
) -> list[PayRun]:
    """Return the runs with ``step`` pending. Raise if a run id is reused with other parameters."""
    pending_runs = []
    for run in runs:
        marker_key, run_params = get_step_marker(run, step)
        if marker_key not in snapshot.marks:
            pending_runs.append(run)
        elif snapshot.marks[marker_key] != run_params:
            raise ValueError(
                f"run id {run.run_id!r} was already used for {snapshot.marks[marker_key]}"
            )
    return pending_runs


def has_pending_steps(snapshot: Snapshot, runs: Sequence[PayRun]) -> bool:
    """Return whether any run still needs to log its errors or write its payslips."""
    return bool(
        get_pending_runs(snapshot, ERRORS_STEP, runs)
        + get_pending_runs(snapshot, PAYSLIPS_STEP, runs)
    )


def get_initial_snapshot(warehouse: Warehouse, run: PayRun) -> Snapshot:
    """Return the snapshot from when the run first started, pinning its version on first call."""
    snapshot = warehouse.snapshot()
    pin_key, _ = get_step_marker(run, INITIAL_VERSION_KEY)
    if pin_key in snapshot.marks:
        return warehouse.snapshot(snapshot.marks[pin_key])
    with warehouse.commit(snapshot) as commit:
        commit.mark(pin_key, snapshot.version)
    return snapshot


def get_pinned_versions(snapshot: Snapshot, version_key: str) -> set[int]:
    """Return the versions that unfinished runs have pinned under ``version_key``."""
    run_prefixes = (
        key.removesuffix(version_key)
        for key in snapshot.marks
        if key.endswith(f"/{version_key}")
    )
    return {
        snapshot.marks[prefix + version_key]
        for prefix in run_prefixes
        if not {prefix + ERRORS_STEP, prefix + PAYSLIPS_STEP} <= snapshot.marks.keys()
    }


def run_pending_steps(
    source: TableSource, warehouse: Warehouse, runs: Sequence[PayRun], rules: Rules
) -> DataFrame:
    """Execute the runs' pending steps and return their trace. ``source`` must be validated."""
    trace_df, _ = run_concurrently(
        source.spark,
        lambda: _materialize_trace(source, runs, rules),
        lambda: _init_payroll_tables(source, warehouse),
    )
    try:
        _init_error_log(source, warehouse)
        append_errors(warehouse, trace_df, runs, rules)
    except Exception as exc:
        # An error log failure must not block the payslips.
        warnings.warn(
            f"payroll errors were not logged: {exc}", ErrorLogWarning, stacklevel=2
        )
    upsert_payslips(warehouse, trace_df, runs, rules)
    return trace_df


def _materialize_trace(
    source: TableSource, runs: Sequence[PayRun], rules: Rules
) -> DataFrame:
    """Materialize the payroll trace so that downstream writes do not recompute it."""
    full_trace_df = payroll.build_payroll_trace(
        payroll.PayrollTables.load(source), runs, rules
    )
    return materialize(payroll.payroll_rows(full_trace_df, *_TRACE_COLUMNS))


def _init_payroll_tables(source: TableSource, warehouse: Warehouse) -> None:
    """Initialize ``payroll`` and ``error_log`` from the source, unless already initialized."""
    snapshot = warehouse.snapshot()
    if not snapshot.marks.get("books_opened"):
        history_df = source.read("payroll").selectExpr(
            "*", "CAST(NULL AS STRING) AS last_run_id"
        )
        with warehouse.commit(snapshot) as commit:
            commit.replace("payroll", history_df, partition_by=_PERIOD_PARTITION_EXPR)
            commit.mark("books_opened", True)
    # If this fails, it is retried, and any failure reported, when errors are appended.
    with suppress(Exception):
        _init_error_log(source, warehouse)


def _init_error_log(source: TableSource, warehouse: Warehouse) -> None:
    if not warehouse.snapshot().has("error_log"):
        with warehouse.commit() as commit:
            commit.replace("error_log", source.read("error_log"))


def _get_partition_value(run: PayRun) -> str:
    is_valid_period = run.year in _PLAUSIBLE_YEARS and 1 <= run.month <= 12
    return str(run.year * 100 + run.month if is_valid_period else -1)


def _iter_pay_runs(calls_df: DataFrame) -> Iterator[PayRun]:
    sorted_df = calls_df.orderBy("called_at", "run_id").selectExpr(
        "year", "month", "CAST(called_at AS DATE)", "run_id"
    )
    return (PayRun(*row) for row in sorted_df.toLocalIterator())


def _filter_by_runs(trace_df: DataFrame, runs: Sequence[PayRun]) -> DataFrame:
    return trace_df.filter(F.col("run_id").isin([run.run_id for run in runs]))
