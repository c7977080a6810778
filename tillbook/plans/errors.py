"""Non-fatal payroll errors, which are logged without stopping the run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import row_number, add_running_aggregates
from tillbook.plans.payroll import split_quarantined_rows
from tillbook.rules import DEFAULT_RULES, Rules

# The steps that can fail for an employee, in execution order.
ROUTINES = ("seniority_lookup", "education_lookup", "payroll")

_ERROR_KEY_COLUMNS = ("run_no", "run_id", "employee_id")


def get_lookup_errors(trace: DataFrame) -> DataFrame:
    """Return one row per failed rate lookup, with the ``lookup_value`` that failed.

    Seniority is looked up only for eligible employees. Education is looked up for everyone, so
    it can fail even for employees whose health plan does not qualify for the allowance.
    """
    unpivot_sql = """stack(2,
        'seniority_lookup', seniority_status, service_years, 'service years',
        'education_lookup', education_status, education_code, 'education code'
    ) AS (routine, error_code, lookup_value, subject)"""
    detail_sql = """concat_ws(' ',
        IF(error_code = 'NO_MATCH', 'no rate for', 'several rates for'),
        subject,
        coalesce(CAST(lookup_value AS STRING), '(missing)')
    ) AS detail"""
    return (
        trace.selectExpr(*_ERROR_KEY_COLUMNS, unpivot_sql)
        .filter("error_code IN ('NO_MATCH', 'AMBIGUOUS')")
        .selectExpr(
            *_ERROR_KEY_COLUMNS, "routine", "error_code", "lookup_value", detail_sql
        )
    )


def get_run_errors(trace: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the lookup errors plus one ``INVALID_ROW`` error per quarantined payslip."""
    _, quarantined_df = split_quarantined_rows(trace, rules)
    row_errors_df = quarantined_df.selectExpr(
        *_ERROR_KEY_COLUMNS,
        "'payroll' AS routine",
        "'INVALID_ROW' AS error_code",
        "concat('payslip not stored: ', reason) AS detail",
    )
    return get_lookup_errors(trace).unionByName(row_errors_df, allowMissingColumns=True)


def assign_error_ids(
    errors: DataFrame,
    error_log: DataFrame,
    order: Sequence[str] = ("run_no", "employee_id"),
) -> DataFrame:
    """Add a gapless ``error_id`` after the log's highest ID, sorted by ``order``, then routine."""
    routine_order = f"array_position(array{ROUTINES}, routine)"
    max_error_id = error_log.selectExpr("coalesce(max(error_id), 0)").scalar()
    numbered_df = add_running_aggregates(
        errors, key=[], order=[*order, routine_order], error_id=row_number()
    )
    return numbered_df.withColumn("error_id", F.col("error_id") + max_error_id)
