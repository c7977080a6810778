"""Table maintenance jobs: text exports, imports with control counts, compaction and purges."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.payroll import (
    LINES_VERSION_KEY,
    INITIAL_VERSION_KEY,
    get_pinned_versions,
)
from tillbook.operators.mutations import delete_where
from tillbook.session import run_concurrently
from tillbook.sources.delimited import read_export, write_export
from tillbook.sources.tables import TableSource, load_table, load_tables
from tillbook.sources.warehouse import Warehouse, get_manifest_path

EXPORTED_TABLES = ("receipts", "receipt_lines", "employees", "products")


def export_tables(
    source: TableSource, folder: str, tables: Sequence[str] = EXPORTED_TABLES
) -> None:
    """Write each table as delimited text to ``<folder>/<table>``, which must not exist yet."""
    export_tasks = [
        partial(write_export, df, f"{folder}/{table}")
        for table, df in zip(tables, load_tables(source, *tables), strict=True)
    ]
    run_concurrently(source.spark, *export_tasks)


def import_tables(
    folder: str, warehouse: Warehouse, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Atomically load the exports in ``folder`` as typed tables and return control counts."""
    spark = warehouse.spark
    read_tasks = [
        partial(read_export, spark, f"{folder}/{table}", table) for table in tables
    ]
    with warehouse.commit() as commit:
        for table, df in zip(tables, run_concurrently(spark, *read_tasks), strict=True):
            commit.replace(table, df)
    snapshot = warehouse.snapshot()
    return reduce(
        DataFrame.union,
        (profile_columns(snapshot.read(table), table) for table in tables),
    )


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Count each column's rows, nulls, exact distinct values and, for strings, code points."""
    metric_exprs = [
        f"'{name}', count(*), count(*) - count({name}), count(DISTINCT {name}), "
        + (
            f"coalesce(sum(length({name})), 0)"
            if dtype == "string"
            else "CAST(NULL AS BIGINT)"
        )
        for name, dtype in df.dtypes
    ]
    output_cols = "column_name, row_count, null_count, distinct_count, text_length"
    return df.selectExpr(
        f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS ({output_cols})"
    ).selectExpr(f"'{table}' AS table_name", "*")


def stored_table(
    warehouse: Warehouse, table: str, version: int | None = None
) -> DataFrame:
    """Read a warehouse table as of ``version``, defaulting to the latest."""
    return warehouse.snapshot(version).read(table)


def compact_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact a table fragmented by appends into one folder per partition."""
    with warehouse.commit() as commit:
        commit.replace(
            table, commit.base.read(table), commit.base.tables[table].partition_by
        )
    return warehouse.read(table)


def expired_paths(
    warehouse: Warehouse, keep_versions: int = 10, paid_into: Sequence[str] = ()
) -> DataFrame:
    """List the ``path`` of every folder and manifest that no retained version references.

    The last ``keep_versions`` versions are retained, along with any version pinned by an
    unfinished payroll run in this warehouse or one listed in ``paid_into``. Folders newer than the
    latest version are excluded, as they may belong to an in-flight commit. Nothing is deleted.
    """
    if keep_versions < 1:
        raise ValueError("keep_versions must be at least 1")
    fs = warehouse.files
    latest_version = warehouse.snapshot().version
    retained_versions = set(
        range(max(latest_version - keep_versions, 0) + 1, latest_version + 1)
    )
    retained_versions |= get_pinned_versions(
        warehouse.snapshot(latest_version), INITIAL_VERSION_KEY
    )
    for location in paid_into:
        retained_versions |= get_pinned_versions(
            Warehouse(warehouse.spark, location).snapshot(), LINES_VERSION_KEY
        )
    versions = [
        version
        for version in range(1, latest_version + 1)
        if fs.exists(get_manifest_path(version))
    ]
    referenced_folders = {
        "/".join(folder.split("/")[:2])
        for version in retained_versions.intersection(versions)
        for table in warehouse.snapshot(version).tables.values()
        for folders in table.folders.values()
        for folder in folders
    }
    published_at = (
        fs.modified_at(get_manifest_path(latest_version)) if latest_version else 0
    )
    paths = [
        get_manifest_path(version)
        for version in versions
        if version not in retained_versions
    ] + [
        folder
        for folder, modified_at in fs.folders("[!_]*/*")
        if folder not in referenced_folders and modified_at < published_at
    ]
    rows = [(f"{warehouse.location}/{path}",) for path in paths]
    return warehouse.spark.createDataFrame(rows, "path string")


def purge_receipts(
    source: TableSource, warehouse: Warehouse, before: date
) -> DataFrame:
    """Write and return ``receipts`` without rows issued before the cutoff. Null dates are kept."""
    is_expired = F.expr(f"issued_at < TIMESTAMP_NTZ '{before}'")
    return warehouse.store(
        "receipts", delete_where(load_table(source, "receipts"), is_expired)
    )
