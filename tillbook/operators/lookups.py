"""Rate lookups on integer values that require exactly one matching row.

Both lookups return one row per input row and add four columns, each prefixed with ``prefix``:

- ``match_count``: the number of matching rate rows, including duplicates. Nulls never match.
- ``status``: ``NO_MATCH``, ``OK`` or ``AMBIGUOUS`` for zero, one or multiple matches.
- ``matched_pct``: the matched rate, or null if that rate is null or the status is not ``OK``.
- ``pct``: the rate to pay, which is ``matched_pct`` with nulls replaced by 0.

A small rate table is inlined as a SQL expression, which avoids a join and a shuffle. A larger
one is aggregated to one row per value and joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookup
from tillbook.operators.running import add_running_aggregates, cumulative_sum
from tillbook.schemas import RATE_TYPE
from tillbook.session import materialize
from tillbook.settings import INLINE_RATE_ROWS


@dataclass(frozen=True)
class InlineBands:
    """A small table of ``(low, high, pct)`` bands that can be inlined as a SQL expression."""

    bands: Sequence[tuple[int, int, Decimal | None]]

    @classmethod
    def of(cls, bands: DataFrame, low_col: str, high_col: str) -> "InlineBands | None":
        """Collect the valid bands, or return None if there are too many to inline."""
        limit = INLINE_RATE_ROWS.of(bands.sparkSession)
        rows = (
            bands.filter(f"{low_col} <= {high_col}")
            .selectExpr(low_col, high_col, "pct")
            .take(limit + 1)
        )
        return cls(rows) if len(rows) <= limit else None

    def match(self, value_col: str) -> str:
        """Build SQL for a struct with the ``count`` of matching bands and the ``pct`` of one.

        The result only changes at band boundaries, so it is precomputed on the driver for each
        interval between boundaries, and each row only needs to find its interval.
        """
        boundaries = sorted(
            {bound for low, high, _ in self.bands for bound in (low, high + 1)}
        )
        results_sql = ", ".join(
            [
                _match_struct_sql([]),
                *(_match_struct_sql(self._rates_at(bound)) for bound in boundaries),
            ]
        )
        when_clauses = "".join(
            f" WHEN {value_col} < {bound} THEN {i}"
            for i, bound in enumerate(boundaries)
        )
        return f"array({results_sql})[CASE WHEN {value_col} IS NULL THEN 0{when_clauses} ELSE 0 END]"

    def _rates_at(self, value: int) -> list[Decimal | None]:
        return [pct for low, high, pct in self.bands if low <= value <= high]


def key_lookup(
    df: DataFrame, rates: DataFrame, key: str, prefix: str = ""
) -> DataFrame:
    """Look up ``pct`` in ``rates`` by exact match on ``key``, a column of both DataFrames."""
    inline_bands = InlineBands.of(rates, key, key)
    if inline_bands:
        return _add_lookup_result(df, inline_bands.match(key), prefix)
    matches = rates.groupBy(key).agg(
        F.count("*").alias("_matches"), F.max("pct").alias("_rate")
    )
    return _join_matches(materialize(df), matches, key, prefix)


def band_lookup(
    df: DataFrame, bands: DataFrame, value_col: str, prefix: str = ""
) -> DataFrame:
    """Look up ``value_col`` in ``bands`` by the inclusive range ``min_years`` to ``max_years``."""
    inline_bands = InlineBands.of(bands, "min_years", "max_years")
    if inline_bands:
        return _add_lookup_result(df, inline_bands.match(value_col), prefix)
    df = materialize(df)
    return _join_matches(
        df, _count_matching_bands(df, bands, value_col), value_col, prefix
    )


def _count_matching_bands(df: DataFrame, bands: DataFrame, value_col: str) -> DataFrame:
    """Count the bands that contain each distinct value, using a sweep line over band boundaries.

    This avoids a range join, so heavily overlapping bands add no cost. Where exactly one band is
    active, the running sum of rates equals that band's rate.
    """
    boundary_events = bands.filter("min_years <= max_years").selectExpr(
        f"stack(2, min_years, 0, 1, pct, max_years, 2, -1, -pct) AS ({value_col}, turn, opened, pct)"
    )
    query_events = df.select(value_col).distinct().withColumn("turn", F.lit(1))
    running_totals = add_running_aggregates(
        boundary_events.unionByName(query_events, allowMissingColumns=True),
        key=[],
        order=[value_col, "turn"],
        _matches=cumulative_sum("opened"),
        _rate=cumulative_sum("pct"),
        rated=cumulative_sum("IF(pct IS NULL, 0, opened)"),
    )
    return running_totals.filter("turn = 1").selectExpr(
        value_col, "_matches", "IF(rated > 0, _rate, NULL) AS _rate"
    )


def _join_matches(
    df: DataFrame, matches: DataFrame, join_key: str, prefix: str
) -> DataFrame:
    joined_df = join_lookup(df, matches, join_key, "left").select(
        *df.columns, "_matches", "_rate"
    )
    match_sql = "struct(coalesce(_matches, 0) AS count, _rate AS pct)"
    return _add_lookup_result(joined_df, match_sql, prefix).drop("_matches", "_rate")


def _match_struct_sql(rates: Sequence[Decimal | None]) -> str:
    pct = next((f"{rate:f}" for rate in rates if rate is not None), "NULL")
    return f"struct({len(rates)}L AS count, CAST({pct} AS {RATE_TYPE}) AS pct)"


def _add_lookup_result(df: DataFrame, match_sql: str, prefix: str) -> DataFrame:
    status_sql = (
        "CASE _match.count WHEN 0 THEN 'NO_MATCH' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS' END"
    )
    matched_pct_sql = f"CAST(IF(_match.count = 1, _match.pct, NULL) AS {RATE_TYPE})"
    return df.selectExpr("*", f"{match_sql} AS _match").selectExpr(
        "* EXCEPT (_match)",
        f"_match.count AS {prefix}match_count",
        f"{status_sql} AS {prefix}status",
        f"{matched_pct_sql} AS {prefix}matched_pct",
        f"coalesce({matched_pct_sql}, CAST(0 AS {RATE_TYPE})) AS {prefix}pct",
    )
