"""Delimited text exports that round-trip losslessly, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLE_SCHEMAS, columns
from tillbook.sources.tables import require_columns

# Values may contain line breaks, so files are not splittable across tasks. Cap their size instead.
ROWS_PER_FILE = 250_000

# Escape quotes as in RFC 4180, preserve whitespace, and keep microsecond timestamp precision.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # With the default value, the reader drops NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_export(rows: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write the rows to a new directory of delimited files, each with a header."""
    rows.write.options(
        **_CSV_OPTIONS, sep=delimiter, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_export(
    spark: SparkSession, path: str, table: str, delimiter: str = ","
) -> DataFrame:
    """Read an export of ``table`` using its declared schema.

    Columns are matched by name, and undeclared ones are ignored. A missing column, a mismatched
    header or a malformed value raises an error instead of producing nulls.
    """
    options = {**_CSV_OPTIONS, "sep": delimiter, "multiLine": "true"}
    header = spark.read.options(**options).csv(path).columns
    require_columns(table, header)
    schema = ", ".join(
        f"`{name}` {TABLE_SCHEMAS[table].get(name.lower(), 'string')}"
        for name in header
    )
    strict_reader = spark.read.options(
        **options, mode="FAILFAST", enforceSchema="false"
    )
    return strict_reader.schema(schema).csv(path).selectExpr(*columns(table))
