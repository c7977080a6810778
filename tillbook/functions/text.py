"""Name formatting and strict parsing of manually entered fields. Invalid text parses to null.

String arguments are column names. Patterns end in ``\\z`` because ``$`` would also accept a
trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY_TYPE

# Accepted formats: an ISO date from 1900 onward, a plain decimal amount, and an unsigned code.
DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
CODE_PATTERN = r"\A[0-9]{1,9}\z"


def join_name_parts(*parts: str) -> Column:
    """Join the parts with single spaces; a null part becomes empty but keeps its separator."""
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return F.expr(f"concat_ws(' ', {coalesced_parts})")


def parse_date(text: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _parse(text, DATE_PATTERN, "date")


def parse_amount(text: str) -> Column:
    """Parse an amount with at most two decimal places and no currency symbols or separators."""
    return _parse(text, AMOUNT_PATTERN, MONEY_TYPE)


def parse_code(text: str) -> Column:
    """Parse a code of ASCII digits as an integer."""
    return _parse(text, CODE_PATTERN, "int")


def _parse(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"IF(trim({text}) RLIKE r'{pattern}', try_cast(trim({text}) AS {data_type}), NULL)"
    )
