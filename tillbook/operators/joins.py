"""Joins and shuffles that handle data skew by salting hot keys.

The rows of a hot key are distributed over one salt value per slice, and the matching rows on the
other side are replicated once per salt value. Other keys are not split. A DataFrame is sampled
before it is salted, so it should be a plain scan or already materialized.
"""

from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.slicing import SlicePlan, plan_slices, plan_slices_from_sizes
from tillbook.settings import BROADCAST_ROWS

_FINE_RANGES = 32
_HASH_JOIN_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class KeyRange:
    """The non-null count, minimum and maximum of a join key column."""

    key: str
    rows: int
    low: Any
    high: Any

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyRange":
        """Compute the statistics in a single scan of the ``key`` column."""
        return cls(
            key, *df.selectExpr(f"count({key})", f"min({key})", f"max({key})").first()
        )

    def prune(self, other: DataFrame) -> DataFrame:
        """Filter ``other`` to the key range, so that its scan can skip files outside it."""
        return other.filter(other[self.key].between(self.low, self.high))

    def prune_finely(self, source_df: DataFrame, other: DataFrame) -> DataFrame:
        """Filter ``other`` to the per-bucket key ranges of ``source_df``.

        Using several narrow ranges prevents a single outlier key from defeating the pruning.
        """
        if not self.rows:
            return self.prune(other)
        bucket_width = (self.high - self.low) // _FINE_RANGES + 1
        buckets = source_df.dropna(subset=self.key).groupBy(
            F.expr(f"{self.key} DIV {bucket_width}")
        )
        ranges = buckets.agg(F.min(self.key), F.max(self.key)).collect()
        return other.filter(
            " OR ".join(
                f"{self.key} BETWEEN {low} AND {high}" for _, low, high in ranges
            )
        )


def fits_broadcast(df: DataFrame, max_rows: int | None) -> bool:
    """Return whether a narrow DataFrame with at most ``max_rows`` rows can be broadcast."""
    return max_rows is not None and max_rows <= BROADCAST_ROWS.of(df.sparkSession)


def prepare_shuffle_hash_join(lookup: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Repartition and hint a narrow lookup table with a unique key for a shuffle hash join.

    This avoids sorting the other side of the join. The size of each task's hash table is bounded
    as long as the lookup has at most ``max_rows`` rows.
    """
    min_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lookup.repartition(
        max(max_rows // _HASH_JOIN_ROWS_PER_TASK + 1, min_partitions), key
    ).hint("shuffle_hash")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    lookup_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has few rows per key.

    If ``lookup_rows``, an upper bound on the lookup's row count, is within the broadcast limit,
    the lookup is broadcast and ``facts`` is not shuffled. Otherwise the join is salted. Pass
    ``sizes``, the precomputed approximate fact count per key, to avoid sampling ``facts``.
    """
    if fits_broadcast(lookup, lookup_rows):
        return facts.join(F.broadcast(lookup), key, how)
    slice_plan = (
        plan_slices(facts, [key])
        if sizes is None
        else plan_slices_from_sizes(sizes, key)
    )
    facts, lookup, salt_cols = _salt(facts, lookup, "_salt", slice_plan)
    return facts.join(lookup, [key, *salt_cols], how).drop(*salt_cols)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides."""
    left_plan = plan_slices(left, [key])
    right_plan = plan_slices(right, [key])
    left, right, left_salt_cols = _salt(left, right, "_left_salt", left_plan)
    right, left, right_salt_cols = _salt(right, left, "_right_salt", right_plan)
    salt_cols = left_salt_cols + right_salt_cols
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def salt_hash() -> Column:
    """Return a hash that distributes rows evenly, including duplicates across input partitions.

    The hash depends on a row's values and input partition ID but not on its position within the
    partition, so a retried task assigns every row the same salt.
    """
    return F.expr("xxhash64(*, spark_partition_id())")


def _salt(
    skewed_df: DataFrame, replicated_df: DataFrame, salt_col: str, slice_plan: SlicePlan
) -> tuple[DataFrame, DataFrame, list[str]]:
    [key] = slice_plan.key
    if skewed_df.schema[key].dataType != replicated_df.schema[key].dataType:
        raise TypeError(f"{key} must have the same type on both sides of the join")
    if not slice_plan.cut_count:
        return skewed_df, replicated_df, []
    exploded_salts = F.expr(f"explode(sequence(0, {salt_col} - 1))")
    replicated_df = slice_plan.count_slices(replicated_df, salt_col).withColumn(
        salt_col, exploded_salts
    )
    return _add_salt(skewed_df, slice_plan, salt_col), replicated_df, [salt_col]


def _add_salt(df: DataFrame, slice_plan: SlicePlan, salt_col: str) -> DataFrame:
    return slice_plan.count_slices(df, salt_col).withColumn(
        salt_col, F.pmod(salt_hash(), salt_col).cast("int")
    )
