"""Running aggregates over ordered groups of any size, up to a whole table.

A plain window sorts each group in a single task. Here, large groups are split into slices, each
slice is its own window partition, and one summary row per slice carries the aggregates across
slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.slicing import SlicePlan, plan_slices
from tillbook.session import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates that define a running aggregate over ``value``.

    Attributes:
        window: The window function.
        frame: The window frame within a slice.
        summary: The aggregate that computes the value at the end of a slice.
        merge: Combines the value ``carried`` from other slices with the ``local`` one.
        carry_frame: The window frame over slice summaries that produces the carried value.
    """

    value: str
    window: str
    frame: str
    summary: str
    merge: str
    carry_frame: str = _FRAME_BEFORE_CURRENT_ROW


def cumulative_sum(value: str) -> RunningAggregate:
    """Return an aggregate for the sum through the current row, treating nulls as zero."""
    return RunningAggregate(
        value=f"coalesce({value}, 0)",
        window="sum({value})",
        frame=_FRAME_THROUGH_CURRENT_ROW,
        summary="sum({value})",
        merge="{local} + coalesce({carried}, 0)",
    )


def group_sum(value: str) -> RunningAggregate:
    """Return an aggregate for the sum over the whole group, treating nulls as zero."""
    return replace(
        cumulative_sum(value),
        frame=_FRAME_ALL_ROWS,
        merge="coalesce({carried}, {local})",
        carry_frame=_FRAME_ALL_ROWS,
    )


def row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within the group, as a bigint."""
    return cumulative_sum("1")


def last_preceding(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        value=value,
        window="last({value}, true)",
        frame=_FRAME_BEFORE_CURRENT_ROW,
        summary="max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)",
        merge="coalesce({local}, {carried})",
    )


def max_preceding(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum value before the current row."""
    return RunningAggregate(
        value=value,
        window="max({value})",
        frame=_FRAME_BEFORE_CURRENT_ROW,
        summary="max({value})",
        merge="greatest({local}, {carried})",
    )


def add_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``key`` and ordered by ``order``.

    Args:
        df: The input rows. Materialized and then sampled, unless ``like`` is given.
        key: Grouping columns; null is a valid key value. If empty, the whole table is one group
            and is always materialized.
        order: SQL expressions to sort by, ascending with nulls first. Ties stay in one slice.
        like: A DataFrame that is cheap to read and has the same distribution as ``df`` over
            ``key`` and ``order``. It is sampled instead, so ``df`` is materialized only if it
            needs slicing. If ``df`` is cheap to read, pass it here to skip materialization.
        aggregates: The aggregates to compute, keyed by output column name.
    """
    grouped_df = df.withColumn("_group", F.struct(*key) if key else F.lit(0))
    must_materialize = like is None or not key
    is_cheap_to_read = must_materialize or like is df
    if must_materialize:
        grouped_df = like = materialize(grouped_df)
    slice_plan = plan_slices(like, key or ["_group"], order)
    if not slice_plan.cut_count:
        return grouped_df.selectExpr(
            "*", *_build_window_expressions(aggregates, "_group", order)
        ).drop("_group")
    return _aggregate_across_slices(
        grouped_df if is_cheap_to_read else materialize(grouped_df),
        slice_plan,
        aggregates,
    )


def sort_with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Sort a whole table and add a global 1-based row number, using a single shuffle.

    The sorted range partitions are materialized, and each one's row numbers are offset by the
    row count of the preceding partitions.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id], next_row = next_row - min_id, next_row + row_count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.withColumn(
        output_col, F.expr(f"{output_col} + array({offsets_sql})[_range]")
    ).drop("_range")


def _aggregate_across_slices(
    grouped_df: DataFrame,
    slice_plan: SlicePlan,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    sliced_df = slice_plan.number_slices(grouped_df, "_slice")
    local_df = sliced_df.selectExpr(
        "*", *_build_window_expressions(aggregates, "_group, _slice", slice_plan.order)
    )
    large_groups_df = slice_plan.number_slices(grouped_df, "_slice", cut_only=True)
    # Safe to broadcast: there is one carry row per slice, and plan_slices bounds the slice count.
    carry_df = F.broadcast(
        _compute_carry_values(large_groups_df, slice_plan.order, aggregates)
    )
    merged_columns = {
        name: F.expr(aggregate.merge.format(local=name, carried=f"_carried.{name}"))
        for name, aggregate in aggregates.items()
    }
    return (
        local_df.join(carry_df, ["_group", "_slice"], "left")
        .withColumns(merged_columns)
        .drop("_group", "_slice", "_carried")
    )


def _compute_carry_values(
    sliced_df: DataFrame,
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of its group."""
    sort_key = f"struct({', '.join(order)})"
    summaries = [
        F.expr(
            f"{aggregate.summary.format(value=aggregate.value, position=sort_key)} AS {name}"
        )
        for name, aggregate in aggregates.items()
    ]
    carry_sql = ", ".join(
        f"{aggregate.window.format(value=name)}"
        f" OVER (PARTITION BY _group ORDER BY _slice {aggregate.carry_frame}) AS {name}"
        for name, aggregate in aggregates.items()
    )
    return (
        sliced_df.groupBy("_group", "_slice")
        .agg(*summaries)
        .selectExpr("_group", "_slice", f"struct({carry_sql}) AS _carried")
    )


def _build_window_expressions(
    aggregates: Mapping[str, RunningAggregate], partition_by: str, order: Sequence[str]
) -> list[str]:
    window_spec = f"PARTITION BY {partition_by} ORDER BY {', '.join(order)}"
    return [
        f"{aggregate.window.format(value=aggregate.value)} OVER ({window_spec} {aggregate.frame}) AS {name}"
        for name, aggregate in aggregates.items()
    ]
