"""Exact medians, computed without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import group_sum, add_running_aggregates, cumulative_sum


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``row_count`` n and its lower median, the value at rank ceil(n / 2).

    Rows are first counted per distinct value, then the median is found from the cumulative counts.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.expr("count(*) AS _rows"))
    cumulative_counts = add_running_aggregates(
        value_counts,
        group_cols,
        order=[value_col],
        _through=cumulative_sum("_rows"),
        row_count=group_sum("_rows"),
    )
    is_median = "(row_count + 1) DIV 2 BETWEEN _through - _rows + 1 AND _through"
    return cumulative_counts.filter(is_median).selectExpr(
        *group_cols, value_col, "row_count"
    )
