"""Exact money arithmetic. All rounding is half away from zero (HALF_UP).

String arguments are column names or SQL expressions.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY_TYPE, TOTAL_TYPE

_SPLIT_BASE = 10**9


def total(amount: str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def sum_or_null(amount: str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.expr(f"CAST(sum({amount}) AS {TOTAL_TYPE})")


def cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"CAST({amount} * 100 AS BIGINT)"


def split_sums(value: str, prefix: str) -> list[Column]:
    """Sum the high and low halves of an 18-digit integer as ``{prefix}_high`` and ``{prefix}_low``.

    Spark sums integers much faster than decimals with precision above 18. Nine billion maximum
    values can be summed without overflow.
    """
    return [
        F.expr(f"sum({value} DIV {_SPLIT_BASE}) AS {prefix}_high"),
        F.expr(f"sum({value} % {_SPLIT_BASE}) AS {prefix}_low"),
    ]


def combine_split_sums_sql(prefix: str) -> str:
    """Return SQL that combines :func:`split_sums` into the exact sum, or null if nothing was summed."""
    return f"(CAST({prefix}_high AS DECIMAL(19,0)) * {_SPLIT_BASE} + {prefix}_low)"


def round_to_pesos(amount: str) -> Column:
    """Round the amount to whole pesos."""
    return F.expr(f"CAST(round({amount}) AS {TOTAL_TYPE})")


def percent_of(amount: str, pct: str) -> Column:
    """Return ``pct`` percent of the amount, rounded to whole pesos."""
    return round_to_pesos(f"({amount}) * ({pct}) * 0.01")


def scale_amount(amount: str, factor: Decimal) -> Column:
    """Multiply a price or salary by ``factor`` and round to whole pesos."""
    return F.expr(f"CAST(round(({amount}) * {factor:f}) AS {MONEY_TYPE})")


def average_per_receipt(sales: str, receipt_count: str) -> Column:
    """Return sales per receipt in whole pesos: 0 if there are no receipts, else null for null sales.

    Decimal division rounds its last digit, so with billions of receipts a fraction just below
    0.5 can become 0.5. Subtracting the remainder first makes the division exact and avoids
    double rounding.
    """
    dividend = f"(2 * abs({sales}) + ({receipt_count}))"
    divisor = f"(2 * ({receipt_count}))"
    quotient = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS {TOTAL_TYPE})"
    )
    return F.expr(
        f"CASE WHEN ({receipt_count}) = 0 THEN 0 WHEN ({sales}) < 0 THEN -{quotient} ELSE {quotient} END"
    )


def exceeds_average(sales: str, average: str, share: Decimal | str) -> Column:
    """Check whether ``sales * share`` strictly exceeds the average; false if the average is null."""
    factor = f"{share:f}" if isinstance(share, Decimal) else share
    return F.expr(f"coalesce(({sales}) * ({factor}) > ({average}), false)")


def sold_price_cents(line_total: str, quantity: str) -> Column:
    """Return the unit price in whole cents for a line with a positive total and quantity.

    All intermediate values fit in 64 bits, which avoids the cost of a decimal division per row.
    """
    units = f"CAST({quantity} AS BIGINT)"
    return F.expr(f"(2 * {cents(line_total)} + {units}) DIV nullif(2 * {units}, 0)")
