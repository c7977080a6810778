"""Row selection helpers: key filters, hash-based folds, bounded samples and top-k by frequency."""

from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import compute_task_count, make_temp_column_name
from tillbook.operators.joins import fits_broadcast
from tillbook.session import materialize

_SAMPLING_BUCKETS = 1 << 40
_ROWS_PER_TASK = 10_000


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, is ``fold_index``.

    A null ID belongs to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold_index)


def materialize_by_row_count(df: DataFrame, estimated_rows: float) -> DataFrame:
    """Coalesce ``df`` to a partition count suited to ``estimated_rows`` narrow rows and materialise.

    Iterative jobs store many small results. Spread over all shuffle partitions, each would create
    thousands of empty tasks and files. This also resets the plan's size estimate, which a
    checkpoint retains: every join multiplies estimates, so in a loop they reach millions of digits.
    """
    spark = df.sparkSession
    materialized_jdf = materialize(
        df.coalesce(compute_task_count(spark, estimated_rows + 1, _ROWS_PER_TASK))
    )._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            materialized_jdf.javaRDD(), materialized_jdf.schema()
        ),
        spark,
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on the single-column DataFrame ``keys``.

    The keys are counted eagerly and broadcast if small enough, which avoids shuffling ``df``.
    """
    [join_key] = keys.columns
    temp_key = make_temp_column_name()
    keys = materialize(keys.toDF(temp_key).distinct())
    if fits_broadcast(keys, keys.count()):
        keys = F.broadcast(keys)
    return df.join(keys, F.col(join_key).eqNullSafe(F.col(temp_key)), how)


def hash_sample_condition(key: Column, fraction: float) -> Column:
    """Return a deterministic predicate that selects about ``fraction`` of the values of ``key``."""
    return (
        F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(_SAMPLING_BUCKETS))
        < fraction * _SAMPLING_BUCKETS
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, or all rows if they fit."""
    sampled = df.filter(hash_sample_condition(key, 1.2 * max_rows / max(df.count(), 1)))
    return sampled.orderBy(F.xxhash64(key)).limit(max_rows)


def collect_most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows with the highest ``count`` from a materialised DataFrame.

    Counts are grouped into log-scale buckets about 10% wide, each included or excluded as a whole,
    so a small histogram determines the cutoff and no global sort is needed.
    """
    bucket = F.floor(8 * F.log2("count"))
    cumulative_rows, min_bucket = 0, None
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            break
        min_bucket = bucket_id
    return counts.filter(
        F.lit(False) if min_bucket is None else bucket >= min_bucket
    ).toArrow()
