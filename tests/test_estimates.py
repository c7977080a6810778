"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest

from tests.support import collect_sorted, run_sql
from tillbook.queries import sales, sales_sql
from tillbook.queries.defaults import read
from tillbook.reports import estimates


@pytest.fixture(params=["ordinary", "awkward"])
def location(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def get_values_by_year(location, statement):
    """Run the SQL statement and map each year to its values in ascending order."""
    _, rows = run_sql(location, statement)
    return {
        year: [row[1] for row in group]
        for year, group in groupby(rows, lambda row: row[0])
    }


def test_distinct_counts_are_within_five_percent(spark, location):
    _, exact_rows = run_sql(location, sales_sql.EXACT_DISTINCT_SALES)
    approx_rows = collect_sorted(sales.approx_distinct_sales(spark, location))
    for estimate, expected in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_totals_within_rank_error(spark, location):
    totals = get_values_by_year(location, sales_sql.RECEIPT_TOTALS)
    quantiles = collect_sorted(sales.receipt_total_quantiles(spark, location))
    assert [row[:2] for row in quantiles] == [
        (y, q) for y in totals for q in sales.QUANTILE_LEVELS
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[3]))
    for year, level, count, total in quantiles:
        min_rank = bisect_left(totals[year], total) + 1
        max_rank = bisect_right(totals[year], total)
        tolerance = 1 + count / 1000
        assert count == len(totals[year])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= level * count <= max_rank + tolerance


def test_frequent_products_includes_all_frequent_and_excludes_rare(spark, location):
    _, rows = run_sql(location, sales_sql.LINES_PER_PRODUCT)
    exact = dict(rows)
    total = sum(exact.values())
    actual = collect_sorted(sales.frequent_products(spark, location))
    assert {row[0] for row in actual} >= {
        key for key in exact if exact[key] >= 0.002 * total
    }
    for product_id, estimate, line_count in actual:
        assert line_count == total
        assert exact[product_id] >= 0.001 * total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def test_frequent_products_detects_threshold_product_in_high_cardinality_data(spark):
    lines_df = spark.range(1_000_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1009 = 1 THEN -2 ELSE id END AS product_id"
    )
    [(product_id, estimate, _)] = estimates.frequent_products(lines_df).collect()
    assert product_id == -1
    assert estimate == pytest.approx(2000, abs=500)


def test_sampled_average_is_deterministic_and_near_true_mean(spark, location):
    amounts = get_values_by_year(location, sales_sql.RECEIPT_AMOUNTS)
    first_run = collect_sorted(sales.average_receipt_estimate(spark, location))
    second_run = collect_sorted(sales.average_receipt_estimate(spark, location))
    assert [row[:2] for row in first_run] == [
        (year, len(amounts[year])) for year in amounts
    ]
    for row, rerun_row in zip(first_run, second_run, strict=True):
        year, count, sample_size, estimate, std_error = row
        values = list(map(float, amounts[year]))
        assert row == pytest.approx(rerun_row)
        assert abs(sample_size - count / 10) <= 1 + 1.5 * math.sqrt(count)
        assert (estimate is None, std_error is None) == (
            sample_size < 1,
            sample_size < 2,
        )
        if sample_size:
            tolerance = 6 * statistics.pstdev(values) / math.sqrt(sample_size)
            assert abs(estimate - statistics.fmean(values)) <= tolerance


def test_full_sample_returns_exact_mean_and_standard_error(spark, awkward_dir):
    tables = read(spark, awkward_dir, "receipts", "receipt_lines")
    amounts = get_values_by_year(awkward_dir, sales_sql.RECEIPT_AMOUNTS)
    for year, _, sample_size, estimate, std_error in estimates.average_receipt_estimate(
        *tables, 1
    ).collect():
        values = list(map(float, amounts[year]))
        assert estimate == pytest.approx(statistics.fmean(values))
        assert std_error == pytest.approx(
            statistics.stdev(values) / math.sqrt(sample_size)
        )
