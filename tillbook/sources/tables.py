"""Read input tables and enforce their declared schemas."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLE_SCHEMAS, SchemaError
from tillbook.session import run_concurrently
from tillbook.sources.files import HadoopFiles


class TableSource(Protocol):
    """Interface for reading tables by name from a directory, database or warehouse snapshot."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table with its stored schema."""


@dataclass(frozen=True)
class Folder:
    """Table source backed by one Parquet file or directory, ``NAME.parquet``, per table."""

    spark: SparkSession
    location: str

    def has(self, table: str) -> bool:
        return HadoopFiles(self.spark, self.location).exists(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{table}.parquet")


@dataclass(frozen=True)
class DatabaseSource:
    """Table source backed by a catalog database, so Spark can use bucketing and statistics."""

    spark: SparkSession
    name: str

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")


class DataFrameSource:
    """Table source backed by existing DataFrames."""

    def __init__(self, **tables: DataFrame) -> None:
        self.spark = next(iter(tables.values())).sparkSession
        self._tables = tables

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        return self._tables[table]


class Layered:
    """Composite source that reads each table from the first source that contains it."""

    def __init__(self, *layers: TableSource) -> None:
        self.spark = layers[0].spark
        self._layers = layers

    def has(self, table: str) -> bool:
        return any(layer.has(table) for layer in self._layers)

    def read(self, table: str) -> DataFrame:
        *overrides, fallback = self._layers
        return next((layer for layer in overrides if layer.has(table)), fallback).read(
            table
        )


def load_table(source: TableSource, table: str) -> DataFrame:
    """Read a table, selecting its declared columns and casting them to their declared types.

    A missing table or column fails here rather than being read as nulls, which would silently
    change payroll results. A value that cannot be cast fails the job that reads it.
    """
    df = source.read(table)
    require_columns(table, df.columns)
    expected_dtypes = list(TABLE_SCHEMAS[table].items())
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_dtypes)
    )


def load_tables(source: TableSource, *tables: str) -> list[DataFrame]:
    """Load and validate several tables concurrently."""
    return run_concurrently(
        source.spark, *(partial(load_table, source, table) for table in tables)
    )


def load_validated_source(source: TableSource, *tables: str) -> DataFrameSource:
    """Load and validate all of a job's inputs up front, so it fails before writing anything."""
    return DataFrameSource(
        **dict(zip(tables, load_tables(source, *tables), strict=True))
    )


def require_columns(
    table: str, actual_columns: list[str], origin: str | None = None
) -> None:
    """Raise :class:`SchemaError` if any declared column is missing (case-insensitive)."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in TABLE_SCHEMAS[table] if name not in present]
    if missing:
        raise SchemaError(
            f"{origin or table} lacks the declared column {', '.join(missing)}"
        )
