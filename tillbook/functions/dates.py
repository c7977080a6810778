"""Date expressions in local business time, independent of the session time zone and locale.

String arguments are column names or SQL expressions.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years whose start and exclusive end are both representable as timestamps.
_SUPPORTED_YEARS = range(-290_307, 294_247)


def in_time_range(timestamp: str, start: date, end: date) -> Column:
    """Check whether the timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return F.expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} < TIMESTAMP_NTZ '{end}'"
    )


def in_years(timestamp: str, years: Collection[int]) -> Column:
    """Check whether the timestamp is in any of ``years``, using ranges for predicate pushdown.

    Years entirely outside the timestamp range match no rows.
    """

    def build_year_predicate(year: int) -> str:
        if year in _SUPPORTED_YEARS:
            start, end = (
                f"make_timestamp_ntz({y}, 1, 1, 0, 0, 0)" for y in (year, year + 1)
            )
            return f"({timestamp} >= {start} AND {timestamp} < {end})"
        is_partially_supported = year in (
            _SUPPORTED_YEARS.start - 1,
            _SUPPORTED_YEARS.stop,
        )
        return f"year({timestamp}) = {year}" if is_partially_supported else "false"

    return F.expr(" OR ".join(map(build_year_predicate, sorted(set(years)))))


def is_on_weekdays(timestamp: str, weekdays: Collection[int]) -> Column:
    """Check whether the timestamp falls on any of ``weekdays`` (Monday is 0)."""
    if not weekdays:
        return F.lit(False)
    return F.expr(f"weekday({timestamp}) IN ({', '.join(map(str, weekdays))})")


def next_matching_weekday(timestamp: str, weekdays: Collection[int]) -> Column:
    """Return the first date strictly after the timestamp's date that falls on any of ``weekdays``."""
    day_offsets = [
        min((day - current_day - 1) % 7 + 1 for day in weekdays)
        for current_day in range(7)
    ]
    return F.expr(
        f"date_add(CAST({timestamp} AS DATE), array{tuple(day_offsets)}[weekday({timestamp})])"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def month_index(year: str, month: str) -> Column:
    """Return the months since year 0, so consecutive months differ by one even across years."""
    return F.expr(f"CAST({year} AS BIGINT) * 12 + {month} - 1")


def month_start_from_index(index: str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.expr(
        f"make_date(CAST(({index}) DIV 12 AS INT), CAST(({index}) % 12 + 1 AS INT), 1)"
    )
