"""Tests for rate lookups, using inline expressions for small tables and joins for large ones."""

import re
from decimal import Decimal

import pytest

from tests import shop
from tests.support import (
    configured,
    frame,
    get_physical_plan,
    collect_sorted,
    table,
    write_tables,
)
from tillbook import Folder, settings
from tillbook.operators.lookups import band_lookup, key_lookup
from tillbook.plans.sql_functions import register_sql_functions

BANDS = [
    *shop.SENIORITY_BANDS,
    (40, 2**31 - 1, 12),
    (None, 3, 9),
    (35, None, 9),
    (9, 2, 9),
]
RATES = [*shop.EDUCATION_RATES, (None, 9)]


@pytest.fixture(autouse=True, params=["expression", "join"])
def strategy(request, spark):
    max_inline_rows = {"expression": "100", "join": "2"}[request.param]
    with configured(spark, {settings.INLINE_RATE_ROWS.name: max_inline_rows}):
        yield


def test_band_lookup_requires_exactly_one_match(spark):
    expected = [
        (-1, 0, "NO_MATCH", None, 0),
        (1, 1, "OK", 4, 4),
        (5, 1, "OK", 4, 4),
        (5, 1, "OK", 4, 4),
        (10, 2, "AMBIGUOUS", None, 0),
        (11, 1, "OK", 7, 7),
        (17, 1, "OK", None, 0),
        (20, 0, "NO_MATCH", None, 0),
        (36, 0, "NO_MATCH", None, 0),
        (2**31 - 1, 1, "OK", 12, 12),
        (None, 0, "NO_MATCH", None, 0),
    ]
    years_df = frame(spark, expected, years="int")
    assert (
        collect_sorted(
            band_lookup(years_df, table(spark, "seniority_bands", BANDS), "years")
        )
        == expected
    )


def test_key_lookup_counts_duplicate_rows_and_never_matches_null(spark):
    expected = [
        (20, 1, "OK", Decimal("2.5"), Decimal("2.5")),
        (40, 2, "AMBIGUOUS", None, 0),
        (50, 1, "OK", None, 0),
        (70, 0, "NO_MATCH", None, 0),
        (None, 0, "NO_MATCH", None, 0),
    ]
    codes_df = frame(spark, expected, education_code="int")
    rates_df = table(spark, "education_rates", RATES)
    assert collect_sorted(key_lookup(codes_df, rates_df, "education_code")) == expected


def test_sql_functions_accept_column_arguments(spark):
    register_sql_functions(
        table(spark, "receipts", [*shop.RECEIPTS, (900, 1, "2019-05-05 00:00:00")]),
        table(spark, "receipt_lines", shop.LINES),
        table(spark, "seniority_bands", BANDS),
        table(spark, "education_rates", RATES),
    )
    result_df = spark.sql(
        """SELECT n, average_receipt(day), seniority_pct(years), education_pct(code)
           FROM VALUES (1, DATE '2024-06-30', 5, 20), (2, DATE '2023-01-01', 10, 40),
                       (3, DATE '2020-01-01', 17, 50), (4, DATE '2030-01-01', 21, 70),
                       (5, NULL, NULL, NULL) AS t(n, day, years, code)"""
    )
    assert collect_sorted(result_df) == [
        (1, 1700, 4, Decimal("2.5")),
        (2, 90000, 0, 0),
        (3, None, 0, 0),
        (4, 0, 10, 0),
        (5, 0, 0, 0),
    ]


def test_sql_functions_snapshot_rates_at_registration(spark, tmp_path, capsys):
    bands = [*BANDS, (-200_000, -70_000, 3)]
    source = Folder(
        spark, write_tables(tmp_path, seniority_bands=bands, education_rates=RATES)
    )
    table_names = ("receipts", "receipt_lines", "seniority_bands", "education_rates")
    register_sql_functions(*map(source.read, table_names))
    write_tables(tmp_path, seniority_bands=[(0, 9, 9)], education_rates=[(10, 9)])

    expected = [
        (-200_001, 0, 0),
        (-70_000, 3, 0),
        (3, 4, 0),
        (10, 0, 1),
        (2**31 - 1, 12, 0),
    ]
    input_df = frame(spark, expected, n="int")
    result_df = spark.sql(
        "SELECT n, seniority_pct(n), education_pct(n) FROM {values}", values=input_df
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(result_df, capsys))
    assert collect_sorted(result_df) == expected
