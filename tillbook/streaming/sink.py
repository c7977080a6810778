"""Streaming sink that commits each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import run_concurrently
from tillbook.sources.keyed import settle
from tillbook.sources.warehouse import Commit, Warehouse
from tillbook.streaming.feeds import validate_file_schemas, drop_source_file_column

COMPACTION_INTERVAL = 32


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    open_tables: Callable[[Commit], None],
    apply_batch: Callable[[Commit, DataFrame], Any],
    every: str | None = None,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch as one atomic commit.

    Each commit records its batch ID, so a committed batch that Spark replays after a restart is
    skipped. The checkpoint is stored inside the warehouse so they are moved or restored together.

    Args:
        stream_df: A streaming DataFrame without stateful operators.
        warehouse: The warehouse that stores the output tables.
        name: Unique name of the stream within the warehouse.
        open_tables: Stages the initial state in a commit. Called only on the first start.
        apply_batch: Stages the changes from one micro-batch in a commit.
        every: A trigger interval such as ``"5 minutes"``. If omitted, the query processes all
            available data and stops.
        rewrite_every: The number of change log batches a table accumulates before compaction.
    """
    batch_id_key = f"stream/{name}"
    checkpoint_dir = f"_streams/{name}"
    snapshot = warehouse.snapshot()
    if batch_id_key not in snapshot.marks:
        with warehouse.commit(snapshot) as commit:
            open_tables(commit)
            commit.mark(batch_id_key, -1)
    elif snapshot.marks[batch_id_key] >= 0 and not warehouse.files.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"stream {name} has lost its checkpoint and would count rows again"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = warehouse.snapshot()
        if batch_id < base.marks[batch_id_key]:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than its tables"
            )
        if batch_id > base.marks[batch_id_key]:
            with warehouse.commit(base) as commit:
                run_concurrently(
                    base.spark,
                    lambda: validate_file_schemas(batch_df),
                    lambda: apply_batch(commit, drop_source_file_column(batch_df)),
                )
                commit.mark(batch_id_key, batch_id)
        settle(warehouse, rewrite_every)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.location}/{checkpoint_dir}")
        .trigger(**trigger)
        .start()
    )


def merge_increments(
    totals_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add increments to the existing totals by key, preserving the totals' column types."""
    sum_exprs = [
        F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in totals_df.dtypes
        if name not in keys
    ]
    return totals_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)
