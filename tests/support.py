"""Test helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLE_SCHEMAS
from tillbook.settings import BROADCAST_ROWS, REPRICING_BLOCK_ROWS, SLICE_ROWS

# Lower the thresholds so that a few hundred rows exercise the code paths meant for billions.
LARGE_DATA_CONF = {
    SLICE_ROWS.name: "8",
    REPRICING_BLOCK_ROWS.name: "12",
    BROADCAST_ROWS.name: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(
    column_types: Mapping[str, str], rows: Sequence[tuple]
) -> pa.Table:
    """Build a typed Arrow table. Values, including dates and decimals, may be given as strings."""
    columns = {}
    for index, (name, sql_type) in enumerate(column_types.items()):
        arrow_type = _ARROW_TYPES.get(sql_type) or pa.decimal128(
            *map(int, re.findall(r"\d+", sql_type))
        )
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(arrow_type)
    return pa.table(columns)


def frame(spark: SparkSession, rows: Sequence[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame with the given column types."""
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return spark.createDataFrame(build_arrow_table(column_types, rows), schema)


def table(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of an input table."""
    return frame(spark, rows, **TABLE_SCHEMAS[table_name])


def to_typed_rows(table_name: str, rows: Sequence[tuple]) -> list[tuple]:
    """Convert the rows of an input table to the Python types that Spark returns."""
    return [
        tuple(row.values())
        for row in build_arrow_table(TABLE_SCHEMAS[table_name], rows).to_pylist()
    ]


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def write_tables(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(output_dir)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last. The sort key ignores floats, whose last digits may differ."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (x is None, 0 if x is None or isinstance(x, float) else x) for x in row
        ],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the DataFrame's rows, optionally selecting only the given columns."""
    return in_order((df.selectExpr(*columns) if columns else df).collect())


def run_sql(location: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on a directory of tables and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{location}/{table_name}.parquet'"
            )
        result = conn.sql(sql)
        return list(result.columns), in_order(result.fetchall())


def assert_matches_sql(df: DataFrame, location: str | Path, sql: str) -> None:
    """Assert that the DataFrame's columns and rows equal the SQL result, within float tolerance."""
    columns, expected = run_sql(location, sql)
    actual = collect_sorted(df)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan printed by `explain`."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
