"""Insert, delete, update and upsert operations. Each returns the result as a new DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import SchemaError


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` by column name, cast to the table's schema. Missing columns become null."""
    cast_columns = _cast_to_table_types(
        table, {name: rows[name] for name in rows.columns}
    )
    return union_by_name(table, rows.withColumns(cast_columns))


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return table.filter(~condition.eqNullSafe(True))


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All expressions see the pre-update values."""
    return table.withColumns(
        {
            name: F.when(condition, value).otherwise(table[name])
            for name, value in _cast_to_table_types(table, assignments).items()
        }
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the target rows whose key is in ``source`` and insert the remaining source rows.

    Unmatched target rows are kept, and null keys never match. A duplicate key in ``source`` is
    ambiguous and fails the query; deduplicate with :func:`get_latest_per_key` first.
    """
    duplicate_key_error = F.raise_error(
        F.concat(F.lit("duplicate key in upsert: "), F.to_json(F.struct(*keys)))
    )
    key_counts = (
        source.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    uniqueness_check_df = key_counts.filter(
        F.when(F.col("_rows") > 1, duplicate_key_error).otherwise(False)
    )
    unmatched_df = target.join(source.select(*keys), list(keys), "left_anti")
    return union_by_name(unmatched_df.unionByName(source), uniqueness_check_df).select(
        *target.columns
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, using map-side partial aggregation."""
    latest = F.expr(f"max_by(struct(*), struct({', '.join(order)})) AS _latest")
    return df.groupBy(*keys).agg(latest).select("_latest.*")


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _cast_to_table_types(
    table: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    column_types = dict(table.dtypes)
    unknown_columns = [name for name in values if name not in column_types]
    if unknown_columns:
        raise SchemaError(f"the table has no column {', '.join(unknown_columns)}")
    return {name: value.cast(column_types[name]) for name, value in values.items()}
