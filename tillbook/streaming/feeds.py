"""File-based streaming sources, and utilities for replaying stored tables through them."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.schemas import columns, get_table_ddl
from tillbook.session import run_concurrently
from tillbook.sources.files import HadoopFiles
from tillbook.sources.tables import require_columns

_SOURCE_FILE_COLUMN = "_origin"


def read_file_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir`` using the table's declared schema.

    A directory moved in atomically is processed in a single micro-batch. An input directory
    containing another table's files is rejected, since they would be read as rows of nulls. Each
    row also carries source file metadata for :func:`validate_file_schemas`.
    """
    try:
        require_columns(
            table, spark.read.parquet(input_dir, recursiveFileLookup=True).columns
        )
    except AnalysisException as error:
        is_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty:
            raise
    stream_df = spark.readStream.schema(get_table_ddl(table)).parquet(
        input_dir, recursiveFileLookup=True
    )
    null_bitmask = " + ".join(
        f"nvl2({name}, 0, {1 << bit})" for bit, name in enumerate(columns(table))
    )
    metadata_expr = f"struct('{table}' AS table, _metadata.file_path AS file, {null_bitmask} AS nulls)"
    return stream_df.withColumn(_SOURCE_FILE_COLUMN, F.expr(metadata_expr))


def validate_file_schemas(batch_df: DataFrame) -> None:
    """Raise :class:`SchemaError` if any file in the micro-batch is missing a declared column.

    A missing column is read as nulls, which would erase prices. Any file with an all-null column
    therefore has its schema checked, and the batch is rejected if the column is absent. Replace
    the file at the same path to let the stream resume.
    """
    if _SOURCE_FILE_COLUMN in batch_df.columns:
        files_df = (
            batch_df.select(f"{_SOURCE_FILE_COLUMN}.*")
            .groupBy("table", "file")
            .agg(F.bit_and("nulls"))
        )
        for table, file, all_null_mask in files_df.collect():
            if all_null_mask:
                actual_columns = batch_df.sparkSession.read.parquet(
                    unquote(file)
                ).columns
                require_columns(table, actual_columns, origin=file)


def drop_source_file_column(df: DataFrame) -> DataFrame:
    """Drop the source file metadata added by :func:`read_file_stream`."""
    return df.drop(_SOURCE_FILE_COLUMN)


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size by ascending ranges of an integer column.

    Rows with equal values go in the same batch, and nulls go in the first.
    """
    percentiles = ", ".join(
        f"{index} / {num_batches}" for index in range(1, num_batches)
    )
    (quantiles,) = df.selectExpr(
        f"percentile_approx({column}, array({percentiles}), 100)"
    ).first()
    if not quantiles:
        return [df]
    bounds = sorted(set(quantiles))
    return [
        df.filter(f"{column} IS NULL OR {column} <= {bounds[0]}"),
        *(
            df.filter(f"{column} > {low} AND {column} <= {high}")
            for low, high in pairwise(bounds)
        ),
        df.filter(f"{column} > {bounds[-1]}"),
    ]


class StreamReplay:
    """Replays stored tables through a streaming job in batches, e.g. to rebuild its output.

    ``tables`` maps each table name to its input batches. They are staged under ``location`` and
    then moved one at a time into the table's input directory. A job is a function that takes one
    streaming DataFrame per table and starts a query.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, Sequence[DataFrame]],
    ) -> None:
        self._files = HadoopFiles(spark, location)
        self._counts = {table: len(batches) for table, batches in tables.items()}
        self._delivered = 0
        writes = [
            partial(batch_df.write.parquet, f"{location}/staged/{table}/{index}")
            for table, batches in tables.items()
            for index, batch_df in enumerate(batches)
        ]
        run_concurrently(spark, *writes)
        for table in tables:
            self._files.make_folder(f"inbox/{table}")
        self._feeds = [
            read_file_stream(spark, f"{location}/inbox/{table}", table)
            for table in tables
        ]

    def step(self, job: Callable[..., StreamingQuery]) -> None:
        """Publish each table's next batch, if any, then run the job until it terminates."""
        for table, num_batches in self._counts.items():
            if self._delivered < num_batches:
                batch_path = f"{table}/{self._delivered}"
                self._files.publish(f"staged/{batch_path}", f"inbox/{batch_path}")
        self._delivered += 1
        job(*self._feeds).awaitTermination()

    def drain(self, job: Callable[..., StreamingQuery]) -> None:
        """Replay all remaining batches, one step at a time."""
        while self._delivered < max(self._counts.values()):
            self.step(job)
