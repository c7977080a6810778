"""SQL UDFs for the average receipt and the seniority and education rate lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import InlineBands, band_lookup
from tillbook.plans import sales
from tillbook.schemas import RATE_TYPE, TOTAL_TYPE
from tillbook.session import materialize

_CELL_BITS = (0, 8, 16, 24)


def register_sql_functions(
    receipts: DataFrame, lines: DataFrame, bands: DataFrame, rates: DataFrame
) -> None:
    """Register ``average_receipt(as_of)``, ``seniority_pct(years)`` and ``education_pct(code)``.

    These are temporary SQL functions, which Spark inlines into the calling query. They use a
    snapshot taken at registration, regardless of rate table size, so calls never scan the sales
    data. Register them again after the tables change. A failed lookup returns 0 and is not logged.
    """
    amounts = sales.compute_receipt_amounts(
        sales.filter_dated_receipts(receipts).drop("employee_id"), lines
    )
    averages = sales.collect_averages(
        sales.aggregate_sales(amounts, "year(issued_at) AS year"), "year"
    )
    when_clauses = "".join(
        f" WHEN year(as_of) - 1 = {year} THEN {'NULL' if average is None else average}"
        for year, average in averages.items()
    )
    definitions = [
        f"average_receipt(as_of DATE) RETURNS {TOTAL_TYPE}"
        f" RETURN CASE WHEN as_of IS NULL THEN 0{when_clauses} ELSE 0 END",
        f"seniority_pct(years INT) RETURNS {RATE_TYPE} RETURN coalesce({_band_rate_sql(bands)}, 0)",
        f"education_pct(code INT) RETURNS {RATE_TYPE} RETURN coalesce({_code_rate_sql(rates)}, 0)",
    ]
    for definition in definitions:
        receipts.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _code_rate_sql(rates: DataFrame) -> str:
    """Build SQL for the rate of ``code``: an inline expression or a subquery on per-code rates."""
    if inline_bands := InlineBands.of(rates, "education_code", "education_code"):
        return _unique_rate_sql(inline_bands.match("code"))
    code_rates = rates.groupBy("education_code").agg(
        F.expr("IF(count(*) = 1, max(pct), 0) AS pct")
    )
    materialize(code_rates).createOrReplaceTempView("tillbook_code_rates")
    return "(SELECT max(pct) FROM tillbook_code_rates WHERE education_code = code)"


def _band_rate_sql(bands: DataFrame) -> str:
    """Build SQL for the rate of ``years``: an inline expression or subqueries on bucketed rates.

    The integer range is split into 256 buckets (``cell``), and any bucket containing a band
    boundary is split into 256 more, down to single years. The rate is constant within the smallest
    bucket containing a value, so each level can be looked up with an equality predicate.
    """
    if inline_bands := InlineBands.of(bands, "min_years", "max_years"):
        return _unique_rate_sql(inline_bands.match("years"))
    valid_bands = materialize(bands.filter("min_years <= max_years"))
    buckets = (
        valid_bands.selectExpr(
            "explode(array(min_years, least(max_years + 1L, 2147483647))) AS edge"
        )
        .selectExpr("edge", f"explode(array{_CELL_BITS}) AS bits")
        .selectExpr(
            "bits", f"IF(bits = {_CELL_BITS[-1]}, -128, (edge >> bits) & -256) AS first"
        )
        .distinct()
        .selectExpr("bits", "explode(sequence(first, first + 255)) AS cell")
        .selectExpr("bits", "int(cell) AS cell", "int(cell << bits) AS start")
    )
    bucket_rates = band_lookup(buckets, valid_bands, "start").select(
        "bits", "cell", "pct"
    )
    materialize(bucket_rates).createOrReplaceTempView("tillbook_band_rates")
    subqueries = (
        f"(SELECT max(pct) FROM tillbook_band_rates WHERE bits = {bits} AND cell = years >> {bits})"
        for bits in _CELL_BITS
    )
    return f"coalesce({', '.join(subqueries)})"


def _unique_rate_sql(match_sql: str) -> str:
    return f"IF({match_sql}.count = 1, {match_sql}.pct, NULL)"
