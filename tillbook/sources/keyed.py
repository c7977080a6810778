"""Keyed warehouse tables whose update cost scales with the change rather than the table size.

Each table is bucketed by key range, with the bucket count derived from its size. An update reads
only the buckets that contain its keys and is appended to a change log, which is merged on read.
Periodic compaction rewrites the affected buckets, applying many changes at once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast
from tillbook.settings import BUCKET_ROWS
from tillbook.sources.amendments import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    ChangeLog,
    get_change_log_name,
)
from tillbook.sources.warehouse import Commit, Snapshot, Warehouse

_NUM_QUANTILES = 16
# Beyond this count, buckets grow in size instead of number to keep the manifest small.
_MAX_BUCKETS = 16_384
# Bucket ids wrap around at this multiple of the bucket count when the table was last sized.
_GROWTH_FACTOR = 64
_MAX_FOLDERS = 32


def overwrite_bucketed(commit: Commit, table: str, rows: DataFrame, key: str) -> None:
    """Overwrite a table, sizing its buckets from ``rows``, which are scanned twice.

    Bucket width is derived from the median gap between key quantiles, which makes it robust to
    outliers and large gaps in the ids.
    """
    percentiles = ", ".join(
        str(step / _NUM_QUANTILES) for step in range(_NUM_QUANTILES + 1)
    )
    quantiles_sql = f"percentile_approx({key}, array({percentiles}), 200)"
    row_count, quantiles = rows.selectExpr("count(*)", quantiles_sql).first()
    gaps = [high - low for low, high in pairwise(quantiles or []) if high > low]
    bucket_rows = max(BUCKET_ROWS.of(rows.sparkSession), row_count // _MAX_BUCKETS)
    keys_per_row = median_low(gaps) * len(gaps) / row_count if gaps else 1
    bucket_width = min(math.ceil(keys_per_row * bucket_rows), 2**62)
    num_buckets = min(_GROWTH_FACTOR * (row_count // bucket_rows + 1), 2 * _MAX_BUCKETS)
    commit.replace(table, rows, f"pmod({key} DIV {bucket_width}, {num_buckets})")
    commit.mark(_get_sizing_key(table), {"key": key, "rows": row_count})


def append_bucketed(commit: Commit, table: str, rows: DataFrame, key: str) -> None:
    """Append rows to a table. The first rows written determine the bucket width.

    Buckets fragmented by many appends are compacted in the same write to keep manifests small.
    """
    bucket_dirs = commit.base.tables[table].folders if commit.base.has(table) else {}
    fragmented_buckets = [
        bucket for bucket, paths in bucket_dirs.items() if len(paths) >= _MAX_FOLDERS
    ]
    if not bucket_dirs:
        overwrite_bucketed(commit, table, rows, key)
    elif fragmented_buckets:
        combined = commit.base.read(table, fragmented_buckets).unionByName(rows)
        commit.replace_partitions(table, combined.hint("rebalance"), fragmented_buckets)
    else:
        commit.append(table, rows)


def append_change_log(
    commit: Commit,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    assignments: Mapping[str, str] | None = None,
) -> None:
    """Append changes, one per key, to a table's change log without rewriting its data files.

    ``max_rows`` is an upper bound on the number of changes. The table must be empty or bucketed
    by the first of ``keys``. See :class:`ChangeLog`.
    """
    base = commit.base
    log_name = get_change_log_name(table)
    if not assignments and DELETED_COLUMN not in changes.columns:
        changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
    if not base.tables[table].folders:
        if not assignments:
            overwrite_bucketed(
                commit,
                table,
                changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN),
                keys[0],
            )
        return
    changes = changes.withColumn(VERSION_COLUMN, F.lit(base.version))
    commit.ensure(
        log_name, changes.schema.toNullable().toDDL(), base.tables[table].partition_by
    )
    commit.append(log_name, changes)
    previous_log = base.amendments(table) or ChangeLog(list(keys))
    updated_log = ChangeLog(
        list(keys), assignments, previous_log.rows + max_rows, previous_log.batches + 1
    )
    commit.mark(log_name, asdict(updated_log))


def settle(warehouse: Warehouse, min_batches: int = 1) -> None:
    """Compact pending changes into the affected buckets. Query results are unchanged.

    Only tables with pending changes from at least ``min_batches`` commits are rewritten. A table
    that may have doubled in size since its buckets were sized is rebucketed.
    """
    snapshot = warehouse.snapshot()
    change_logs = {table: snapshot.amendments(table) for table in snapshot.tables}
    tables_to_compact = [
        table
        for table, log in change_logs.items()
        if log and log.batches >= min_batches
    ]
    if not tables_to_compact:
        return
    with warehouse.commit(snapshot) as commit:
        for table in tables_to_compact:
            sizing = snapshot.marks[_get_sizing_key(table)]
            rebucket_threshold = 2 * max(
                sizing["rows"], BUCKET_ROWS.of(warehouse.spark)
            )
            may_grow = not change_logs[table].assignments
            if (
                may_grow
                and snapshot.read_files(table).count() + change_logs[table].rows
                > rebucket_threshold
            ):
                overwrite_bucketed(commit, table, snapshot.read(table), sizing["key"])
            else:
                buckets = list(snapshot.tables[get_change_log_name(table)].folders)
                commit.replace_partitions(table, snapshot.read(table, buckets), buckets)


class MatchedRows:
    """Existing rows whose key appears in a batch, read from a table bucketed by ``key``.

    Attributes:
        rows: The matching rows. Business rules only need to be applied to these.
        batch_rows: The number of rows in the batch.
    """

    def __init__(
        self, snapshot: Snapshot, table: str, batch: DataFrame, key: str
    ) -> None:
        bucket_counts = snapshot.partitions_of(table, batch)
        self.batch_rows = sum(bucket_counts.values())
        batch_keys = batch.select(key).dropna()
        batch_keys = (
            F.broadcast(batch_keys)
            if fits_broadcast(batch_keys, self.batch_rows)
            else batch_keys.distinct()
        )
        self.rows = snapshot.read(table, bucket_counts).join(
            batch_keys, key, "left_semi"
        )


def unseen(snapshot: Snapshot, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch's distinct rows whose key is not already in the table."""
    existing_keys = MatchedRows(snapshot, table, batch, key).rows.select(key)
    return batch.distinct().join(existing_keys, key, "left_anti")


def _get_sizing_key(table: str) -> str:
    return f"{table}.sizing"
