"""Handle data skew by splitting groups that are too large for one task into slices.

A single product, seller or receipt can account for a large share of a table. A bounded sample
identifies these groups and their cut points (slice boundaries). Cut points only affect how work
is distributed: results are the same for any sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.settings import SLICE_ROWS, Setting

MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_SEED = 17


@dataclass(frozen=True)
class SlicePlan:
    """Cut points that split large ``key`` groups along ``order``, both given as SQL expressions.

    Attributes:
        cut_count: The number of cut points: 0 if every group fits in one task, and always below
            twice ``MAX_SLICES``, which makes ``groups`` safe to broadcast.
        groups: One row per large group, with its ``_hash`` and the sorted array of its ``_cuts``.
    """

    key: Sequence[str]
    order: Sequence[str]
    cut_count: int = 0
    groups: DataFrame | None = None

    def count_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of slices in each row's group."""
        if not self.cut_count:
            return df.withColumn(output_col, F.lit(1))
        cut_counts_df = self.groups.selectExpr("_hash", "size(_cuts) AS _cut_count")
        return self._attach(df, cut_counts_df, "left").selectExpr(
            *df.columns, f"coalesce(_cut_count, 0) + 1 AS {output_col}"
        )

    def number_slices(
        self, df: DataFrame, output_col: str, *, cut_only: bool = False
    ) -> DataFrame:
        """Add each row's 0-based slice index within its group, following ``order``.

        With ``cut_only``, rows from groups that are not split are filtered out.
        """
        if not self.cut_count:
            return df.filter(F.lit(not cut_only)).withColumn(output_col, F.lit(0))
        # Binary search for the number of cut points at or before the row, unrolled for codegen.
        search_steps = [f"{_sort_key_sql(self.key, self.order)} AS _row"]
        index_sql = "0"
        for bit in reversed(range(self.cut_count.bit_length())):
            probe_sql = f"{index_sql} + {1 << bit}"
            search_steps.append(
                f"IF(try_element_at(_cuts, {probe_sql}) <= _row, {probe_sql}, {index_sql}) _bit{bit}"
            )
            index_sql = f"_bit{bit}"
        # Exploding a one-element array acts as an optimization barrier. Without it, the optimizer
        # inlines the steps, at exponential cost, in any join or filter on the slice index.
        return (
            self._attach(df, self.groups, "inner" if cut_only else "left")
            .selectExpr("*", *search_steps)
            .selectExpr(*df.columns, f"explode(array({index_sql})) AS {output_col}")
        )

    def _attach(self, df: DataFrame, groups_df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.selectExpr("*", f"{_group_hash_sql(self.key)} AS _hash")
        return hashed_df.join(F.broadcast(groups_df), "_hash", how)


def plan_slices(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    slice_rows: Setting = SLICE_ROWS,
) -> SlicePlan:
    """Compute cut points by sampling ``df``, which is scanned twice.

    Slices hold about ``slice_rows`` rows. On large inputs they grow to a fraction of the average
    shuffle partition size instead, so the slice count is bounded for any input.
    """
    spark = df.sparkSession
    row_count = df.count()
    num_slices = _slice_count(spark, row_count, slice_rows)
    if num_slices < 2:
        return SlicePlan(key, order)

    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    groups_df = (
        df.selectExpr(f"{_sort_key_sql(key, order)} AS cut")
        .sample(num_slices * stride / row_count, _SEED)
        .limit(2 * num_slices * stride)
        .selectExpr(
            "cut",
            "row_number() OVER (PARTITION BY cut.hash ORDER BY cut) - 1 AS before",
        )
        .filter(f"before > 0 AND before % {stride} = 0")
        .groupBy(F.expr("cut.hash AS _hash"))
        .agg(F.expr("sort_array(collect_list(cut)) AS _cuts"))
    )
    return _collect_slice_plan(groups_df, key, order)


def plan_slices_from_sizes(sizes_df: DataFrame, key: str) -> SlicePlan:
    """Build an unordered slice plan from a materialized DataFrame of row counts per ``key``."""
    spark = sizes_df.sparkSession
    sizes_df = sizes_df.toDF(key, "_rows")
    row_count = sizes_df.selectExpr("coalesce(sum(_rows), 0)").first()[0]
    num_slices = _slice_count(spark, row_count, SLICE_ROWS)
    if num_slices < 2:
        return SlicePlan([key], ())
    slice_size = -(-row_count // num_slices)
    groups_df = sizes_df.filter(f"_rows > {slice_size}").selectExpr(
        f"{_group_hash_sql([key])} AS _hash",
        f"sequence({slice_size}L, _rows - 1, {slice_size}L) AS _cuts",
    )
    return _collect_slice_plan(groups_df, [key], ())


def _slice_count(spark: SparkSession, row_count: int, slice_rows: Setting) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        row_count // slice_rows.of(spark),
        num_partitions * _SLICES_PER_PARTITION,
        MAX_SLICES,
    )


def _collect_slice_plan(
    groups_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SlicePlan:
    """Collect the cut points to the driver so that every later use sees the same values."""
    arrow_table = groups_df.toArrow()
    cut_count = len(arrow_table["_cuts"].combine_chunks().flatten())
    if not cut_count:
        return SlicePlan(key, order)
    return SlicePlan(
        key,
        order,
        cut_count,
        groups_df.sparkSession.createDataFrame(arrow_table, groups_df.schema),
    )


def _group_hash_sql(key: Sequence[str]) -> str:
    """Return SQL that hashes a row's group key, regardless of column types or nulls."""
    return f"xxhash64({', '.join(key)})"


def _sort_key_sql(key: Sequence[str], order: Sequence[str]) -> str:
    """Return SQL for a struct that sorts rows by group hash and then by ``order``."""
    order_fields = "".join(f", {expr} AS at{i}" for i, expr in enumerate(order))
    return f"struct({_group_hash_sql(key)} AS hash{order_fields})"
