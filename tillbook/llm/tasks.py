"""Run NumPy code inside Spark tasks, on text batches sliced to keep memory use bounded."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import materialize

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_SUM_BLOCK_SIZE = 1 << 17
_SUM_FAN_IN = 32
_FETCH_CHUNK_SIZE = 1 << 19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with temporary columns."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())


def make_temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def compute_task_count(
    spark: SparkSession, workload: float = math.inf, per_task: float = 1
) -> int:
    """Return the task count for ``workload``, capped at ``spark.sql.shuffle.partitions``."""
    return math.ceil(
        min(workload / per_task, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches into slices of at most ``max_bytes`` of text, plus at most one extra row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until each chunk reaches ``target_size`` elements."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= target_size:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def add_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of text, one output row per input row.

    ``func`` receives one Arrow array for ``text`` and one for each of ``extra_cols``. New columns
    overwrite existing ones of the same name. Columns not passed to ``func`` stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=["text", *map(str, range(1, len(columns)))]
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema)
            for chunk in slice_text_batches([batch])
        ]
        return pa.concat_batches(results).to_struct_array()

    _add_package_to_worker_path(df.sparkSession)
    result_col = make_temp_column_name()
    return (
        df.withColumn(
            result_col, F.arrow_udf(compute_columns, spark_schema)(text, *extra_cols)
        )
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Python workers are reused and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function returning named columns. Groups must fit in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    _add_package_to_worker_path(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames. A side missing a key gets an empty table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(func(left_group, right_group), arrow_schema)]
        )

    _add_package_to_worker_path(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def sum_over_shards(
    df: DataFrame,
    row_hash: Column,
    num_shards: int,
    func: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Partition rows into shards, compute a float32 array of ``shape`` on each, and sum them.

    ``row_hash`` determines each row's shard and its sort order within it, so the sum is
    deterministic regardless of input partitioning or task retries. The arrays are tree-reduced
    block by block, and only the total is collected to the driver, a few blocks at a time.
    """

    def compute_blocks(batches: Batches) -> Iterator[Columns]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        values = func(
            batch for source in ([first_batch], batches) for batch in source
        ).ravel()
        for start in range(0, len(values), _SUM_BLOCK_SIZE):
            block = values[start : start + _SUM_BLOCK_SIZE].astype(np.float32).tobytes()
            yield {"shard": [shard], "start": [start], "block": [block]}

    def sum_blocks(group: pa.Table) -> Columns:
        data = group.sort_by("shard").to_pydict()
        total = sum(np.frombuffer(block, np.float32) for block in data["block"])
        return {
            "shard": data["parent"][:1],
            "start": data["start"][:1],
            "block": [total.tobytes()],
        }

    schema = "shard int, start bigint, block binary"
    sharded_df = (
        df.withColumns(
            {
                "place": row_hash,
                "shard": F.pmod(row_hash, F.lit(num_shards)).cast("int"),
            }
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("place")
    )
    with releasing_shuffles(df.sparkSession):
        partial_sums = map_partitions(sharded_df, compute_blocks, schema)
        while num_shards > 1:
            with_parent = partial_sums.withColumn(
                "parent", F.expr(f"shard DIV {_SUM_FAN_IN}")
            )
            partial_sums = map_groups(
                with_parent, ["parent", "start"], sum_blocks, schema
            )
            num_shards = -(-num_shards // _SUM_FAN_IN)
        chunk_id = F.expr(f"int(start DIV {_FETCH_CHUNK_SIZE})")
        num_chunks = math.prod(shape) // _FETCH_CHUNK_SIZE + 1
        summed_df = materialize(partial_sums.repartitionById(num_chunks, chunk_id))

    total = np.zeros(np.prod(shape), np.float32)
    for row in summed_df.toLocalIterator():
        total[row.start : row.start + _SUM_BLOCK_SIZE] = np.frombuffer(
            row.block, np.float32
        )
    return total.reshape(shape)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, so files don't accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add the driver's import root for this package to the workers' PYTHONPATH."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if spark.sparkContext.master.startswith("local") and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
