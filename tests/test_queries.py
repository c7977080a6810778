"""Compare each query with its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, configured
from tillbook.queries.index import QUERY_MODULES, get_named_queries

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in QUERY_MODULES
    for name, statement in vars(import_module(f"{module.__name__}_sql")).items()
    if name.lower() in QUERIES
}
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(SQL_STATEMENTS))


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def comparisons(request, spark, data_dir, awkward_dir, empty_dir) -> dict[str, Future]:
    """Run the selected comparisons on one dataset, concurrently to use all cores.

    The edge-case ("awkward") dataset runs with the config that forces large-data query plans.
    """
    location, spark_conf = {
        "ordinary": (str(data_dir / "sf0.001"), {}),
        "awkward": (awkward_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }[request.param]
    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
        and test.callspec.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, location), location, SQL_STATEMENTS[name]
        )

    with configured(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in reversed(selected_names)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_only_approximate_ml_and_concurrent_queries_lack_reference_sql():
    assert QUERIES_WITHOUT_SQL == [
        "approx_distinct_sales",
        "average_receipt_estimate",
        "eligibility_prediction",
        "frequent_products",
        "payroll_during_repricing",
        "receipt_total_quantiles",
        "seller_sales_forecast",
        "seller_segments",
    ]
