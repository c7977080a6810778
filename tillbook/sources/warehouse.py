"""Versioned Parquet tables with atomic multi-table commits.

Spark writes new data to new directories; then a small manifest listing each table's directories
is published under the next version number. Nothing is overwritten or deleted, so a failed write
leaves existing tables intact and readers get snapshot isolation::

    LOCATION/_versions/00000003.json
    LOCATION/payroll/5f0c.../part=202406/*.parquet

A manifest also stores progress markers (``marks``) for jobs. Data and markers are committed
atomically, so a restarted job can tell exactly which work has already completed.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.mutations import upsert
from tillbook.schemas import SchemaError
from tillbook.session import run_concurrently
from tillbook.sources.amendments import ChangeLog, get_change_log_name
from tillbook.sources.files import HadoopFiles

_PARTITION_COLUMN = "part"

log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. None of this commit's changes are visible; rerun the job."""


@dataclass
class StoredTable:
    """Table metadata: schema, integer-valued SQL partition expression, and data directories."""

    schema: str
    partition_by: str | None
    folders: dict[str, list[str]] = field(default_factory=dict)

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        if self.partition_by is None:
            return rows.withColumn(_PARTITION_COLUMN, F.lit(""))
        return rows.withColumn(
            _PARTITION_COLUMN,
            F.expr(f"coalesce(CAST({self.partition_by} AS BIGINT), -1)"),
        )


@dataclass(frozen=True)
class Snapshot:
    """Immutable view of the tables and markers at one version."""

    spark: SparkSession
    location: str
    version: int
    tables: dict[str, StoredTable]
    marks: dict[str, Any]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self.tables

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, merging in any pending change log."""
        base_df = self.read_files(table, partitions)
        change_log = self.amendments(table)
        if change_log is None:
            return base_df
        return change_log.fold(
            base_df, self.read_files(get_change_log_name(table), partitions)
        )

    def amendments(self, table: str) -> ChangeLog | None:
        """Return the table's change log, or ``None`` if no changes are awaiting compaction."""
        log_metadata = self.marks.get(get_change_log_name(table))
        return log_metadata and ChangeLog(**log_metadata)

    def read_files(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table's base files without applying its change log."""
        if not self.has(table):
            raise ValueError(
                f"{self.location} has no table {table} at version {self.version}"
            )
        metadata = self.tables[table]
        paths = [
            f"{self.location}/{folder}"
            for partition, folders in metadata.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self.spark.read.schema(metadata.schema).parquet(*paths)

    def partitions_of(self, table: str, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by the table partition they belong to."""
        counts = (
            self.tables[table]
            .labelled(rows)
            .groupBy(_PARTITION_COLUMN)
            .count()
            .collect()
        )
        return {str(partition): count for partition, count in counts}


class Commit:
    """Changes staged against the ``base`` snapshot, to be written and published atomically."""

    def __init__(self, base: Snapshot, files: HadoopFiles) -> None:
        self.base = base
        self._files = files
        self._tables = copy.deepcopy(base.tables)
        self._marks = dict(base.marks)
        self._writes: dict[str, Callable[[], None]] = {}

    def ensure(self, table: str, schema: str, partition_by: str | None = None) -> None:
        """Create an empty table from a DDL ``schema`` if it does not exist."""
        self._tables.setdefault(table, StoredTable(schema, partition_by))

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or overwrite the table with ``rows``."""
        self._tables[table] = StoredTable(
            rows.schema.toNullable().toDDL(), partition_by
        )
        self._forget_amendments(table)
        self.append(table, rows)

    def append(self, table: str, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append rows without reading or rewriting existing data.

        Rows are shuffled by partition first. Set ``clustered`` to skip the shuffle when each
        task already holds rows for only a few partitions.
        """
        if table in self._writes:
            raise ValueError(f"a commit can write {table} only once")
        schema = StructType.fromDDL(self._tables[table].schema)
        if {column.name: column.dataType.simpleString() for column in schema} != dict(
            rows.dtypes
        ):
            raise SchemaError(
                f"{table} has the columns {schema.toDDL()}, not {rows.dtypes}"
            )
        self._writes[table] = partial(self._write, table, rows, clustered)

    def replace_partitions(
        self, table: str, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others unchanged."""
        log_table = self._tables.get(get_change_log_name(table), StoredTable("", None))
        for partition in partitions:
            self._tables[table].folders.pop(partition, None)
            log_table.folders.pop(partition, None)
        if not log_table.folders:
            self._forget_amendments(table)
        self.append(table, rows, clustered=len(partitions) == 1)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        unique_in: Collection[str] | None = None,
    ) -> None:
        """Upsert into a table partitioned by its key. ``rows`` is evaluated several times.

        If the keys are known to be unique and their partitions are known, pass those partitions
        as ``unique_in`` to save two passes over ``rows``.
        """
        if unique_in is not None:
            unchanged_df = self.base.read(table, unique_in).join(
                rows, list(keys), "left_anti"
            )
            self.replace_partitions(table, unchanged_df.unionByName(rows), unique_in)
        elif affected_partitions := self.base.partitions_of(table, rows):
            merged_df = upsert(self.base.read(table, affected_partitions), rows, keys)
            self.replace_partitions(table, merged_df, affected_partitions)

    def mark(self, name: str, value: Any) -> None:
        """Set a progress marker to any JSON-serializable value."""
        self._marks[name] = value

    def write(self) -> str:
        """Write the data files and return the manifest JSON, without publishing it."""
        run_concurrently(self.base.spark, *self._writes.values())
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        return json.dumps({"tables": tables, "marks": self._marks}, indent=1)

    def _forget_amendments(self, table: str) -> None:
        self._tables.pop(get_change_log_name(table), None)
        self._marks.pop(get_change_log_name(table), None)

    def _write(self, table: str, rows: DataFrame, clustered: bool) -> None:
        metadata = self._tables[table]
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.base.location}/{folder}"
        if metadata.partition_by is None:
            rows.write.parquet(path)
            metadata.folders.setdefault("", []).append(folder)
            return
        rows = metadata.labelled(rows)
        if not clustered:
            # Rebalance to coalesce each small partition into one file and split large ones.
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        for partition in self._files.partitions_in(folder, _PARTITION_COLUMN):
            metadata.folders.setdefault(partition, []).append(
                f"{folder}/{_PARTITION_COLUMN}={partition}"
            )


class Warehouse:
    """Versioned table store rooted at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = HadoopFiles(spark, location)
        self.location = self.files.root

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is always empty."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self.spark, self.location, 0, {}, {})
        if not self.files.exists(get_manifest_path(version)):
            raise ValueError(f"{self.location} has no version {version}")
        manifest = json.loads(self.files.read_text(get_manifest_path(version)))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.location, version, tables, manifest["marks"])

    def read(self, table: str) -> DataFrame:
        """Read the latest version of the table. Later commits do not affect the DataFrame."""
        return self.snapshot().read(table)

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in a single commit and read it back."""
        with self.commit() as commit:
            commit.replace(table, rows)
        return self.read(table)

    @contextmanager
    def commit(self, base: Snapshot | None = None) -> Iterator[Commit]:
        """Stage changes and publish them as one version if the block exits without error.

        Pass the snapshot the changes were derived from as ``base``: the commit fails if a newer
        version has been published since (optimistic concurrency control).
        """
        commit = Commit(base or self.snapshot(), self.files)
        yield commit
        self.publish(commit.base.version + 1, commit.write())

    def publish(self, version: int, manifest: str) -> None:
        """Publish a commit's manifest, making its data visible to readers."""
        try:
            self.files.publish_text(get_manifest_path(version), manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} already has version {version}"
            ) from error
        log.info("published version %d of %s", version, self.location)

    def _latest_version(self) -> int:
        latest_manifest = self.files.last_name("_versions/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0


def get_manifest_path(version: int) -> str:
    """Return the path of a version's manifest, relative to the warehouse root."""
    return f"_versions/{version:08d}.json"
