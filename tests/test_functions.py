"""Edge-case tests for the money, date and parsing column expressions."""

from datetime import date
from decimal import Decimal

import pytest

from tests import awkward
from tests.support import frame
from tillbook import Rules
from tillbook.functions import dates, literals, money, text


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_average_rounds_halves_away_from_zero(spark):
    cases = [(5, 2), (-5, 2), ("4.99", 2), ("-0.49", 1), (None, 3), (None, 0), (7, 0)]
    df = frame(spark, cases, sales="decimal(28,2)", n="bigint")
    assert values(df, money.average_per_receipt("sales", "n")) == [
        3,
        -3,
        2,
        0,
        None,
        0,
        0,
    ]


def test_average_is_exact_for_one_trillion_receipts(spark):
    cases = [("2499999999999.99", 10**12), ("2500000000000.00", 10**12)]
    df = frame(spark, cases, sales="decimal(28,2)", n="bigint")
    assert values(df, money.average_per_receipt("sales", "n")) == [2, 3]


def test_exceeds_average_is_strict_and_avoids_float_error(spark):
    df = frame(
        spark, [(300, 51), (301, 51), (300, None)], s="decimal(28,2)", a="decimal(28,2)"
    )
    assert values(df, money.exceeds_average("s", "a", Decimal("0.17"))) == [
        False,
        True,
        False,
    ]


def test_sold_price_rounds_half_cents_up_without_overflow(spark):
    cases = [("0.01", 2), ("0.01", 3), ("10", 3), ("9999999999999999.99", 1)]
    df = frame(spark, cases, total="decimal(18,2)", units="decimal(12,0)")
    assert values(df, money.sold_price_cents("total", "units")) == [
        1,
        0,
        333,
        10**18 - 1,
    ]


def test_next_matching_weekday_is_strictly_later(spark):
    df = frame(
        spark,
        [(f"2024-06-0{day} 23:00:00",) for day in (3, 7, 8, 9)],
        t="timestamp_ntz",
    )
    assert [d.day for d in values(df, dates.next_matching_weekday("t", {5, 6}))] == [
        8,
        8,
        9,
        15,
    ]


def test_month_index_is_continuous_across_years(spark):
    df = frame(spark, [(2023, 12)], y="int", m="int").withColumn(
        "n", dates.month_index("y", "m")
    )
    assert values(df, dates.month_start_from_index("n + 1")) == [date(2024, 1, 1)]


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            text.parse_date,
            {" 1900-01-01 ": date(1900, 1, 1)},
            awkward.INVALID_DATE_STRINGS,
        ),
        (
            text.parse_amount,
            {"-0.5": Decimal("-0.5"), "9" * 16: 10**16 - 1},
            awkward.INVALID_AMOUNT_STRINGS,
        ),
        (
            text.parse_code,
            {"030 ": 30, "999999999": 999999999},
            awkward.INVALID_CODE_STRINGS,
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parse, good, bad):
    df = frame(spark, [(raw_value,) for raw_value in [*good, *bad]], keyed="string")
    assert values(df, parse("keyed")) == [*good.values(), *[None] * len(bad)]


def test_explode_parameters_preserves_values(spark):
    params = {
        "name": "o'clock \"\\ \U0001d518",
        "big": Decimal("1" * 25),
        "day": date(2024, 2, 29),
    }
    fields = "name: string, big: decimal(28,2), day: date"
    assert (
        spark.range(1)
        .select(literals.explode_parameters([params], fields))
        .first()
        .asDict()
        == params
    )


@pytest.mark.parametrize(
    "bad",
    [{"sales_share": 0.17}, {"price_factor": Decimal(0)}, {"protected_days": (1, 7)}],
)
def test_rules_reject_invalid_values(bad):
    with pytest.raises((TypeError, ValueError)):
        Rules(**bad)


def test_split_sums_are_exact_beyond_64_bits(spark):
    amounts = [Decimal("9999999999999999.99")] * 20 + [
        Decimal("-10000000.01"),
        Decimal("0.03"),
    ]
    rows = [*((1, amount) for amount in amounts), (1, None), (2, None)]
    grouped = frame(spark, rows, key="int", amount="decimal(18,2)").groupBy("key")
    sums_df = grouped.agg(*money.split_sums(money.cents("amount"), "cents"))
    actual = dict(
        sums_df.selectExpr("key", money.combine_split_sums_sql("cents")).collect()
    )
    assert actual == {1: 100 * sum(amounts), 2: None}
