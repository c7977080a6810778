"""Predict at mid-year which employees will meet the full-year sales eligibility threshold."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import literals, money
from tillbook.plans import sales
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import TOTAL_TYPE
from tillbook.session import run_concurrently, materialize

_YEAR_FIELDS = (
    f"sales_year: int, average_receipt: {TOTAL_TYPE}, half_average: {TOTAL_TYPE}"
)


def predict_eligibility(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    train_year: int,
    years: Sequence[int],
    open_year: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each employee's eligibility ``probability`` in ``years`` from January-June sales.

    A logistic regression is trained on ``train_year`` only. ``passed`` is the actual outcome. It
    is null for ``open_year`` and later years, whose sales are still incomplete.
    """
    examples = materialize(
        _build_examples(receipts, lines, employees, {train_year, *years}, rules)
    )
    train_df = examples.filter(f"sales_year = {train_year:d}").selectExpr(
        "features", "double(passed) AS label"
    )
    scored_df = examples.filter(F.col("sales_year").isin(list(years)))

    pass_rate = train_df.selectExpr("coalesce(avg(label), 0D)").first()[0]
    if 0 < pass_rate < 1:
        model = LogisticRegression(regParam=1e-4, tol=1e-4, probabilityCol="odds").fit(
            train_df
        )
        scored_df = model.transform(scored_df).withColumn(
            "probability", vector_to_array("odds")[1]
        )
    else:
        scored_df = scored_df.withColumn("probability", F.lit(pass_rate))
    return scored_df.selectExpr(
        "employee_id",
        "sales_year",
        "probability",
        f"IF(sales_year < {open_year:d}, passed, NULL) AS passed",
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute the Brier scores of the model and the best constant baseline per labeled year."""
    return (
        predictions.filter("passed IS NOT NULL")
        .groupBy("sales_year")
        .agg(
            F.expr("count(*) AS employees"),
            F.expr("avg(pow(probability - double(passed), 2)) AS brier_score"),
            F.expr("var_pop(double(passed)) AS constant_score"),
        )
    )


def _build_examples(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    years: set[int],
    rules: Rules,
) -> DataFrame:
    """Build one row per employee and year, with ``features`` as of June 30 and the label."""
    quarterly_sales = materialize(
        sales.aggregate_sales(
            sales.compute_period_amounts(
                sales.filter_receipts_by_years(receipts, years), lines
            ),
            "employee_id",
            "year(issued_at) AS sales_year",
            "quarter(issued_at) AS quarter",
        )
    )
    full_year_averages, first_half_averages = run_concurrently(
        employees.sparkSession,
        lambda: sales.collect_averages(quarterly_sales, "sales_year"),
        lambda: sales.collect_averages(
            quarterly_sales.filter("quarter <= 2"), "sales_year"
        ),
    )
    year_params = [
        {
            "sales_year": year,
            "average_receipt": full_year_averages[year],
            "half_average": first_half_averages[year],
        }
        for year in sorted(years)
    ]
    yearly_sales = quarterly_sales.groupBy("employee_id", "sales_year").agg(
        F.expr("sum(total_sales) AS year_sales"),
        F.expr("sum(total_sales) FILTER (WHERE quarter <= 2) AS half_sales"),
        F.expr("sum(receipt_count) FILTER (WHERE quarter <= 2) AS half_receipts"),
        F.expr("sum(receipt_count) FILTER (WHERE quarter = 2) AS recent_receipts"),
    )
    # Normalize sales by the average receipt so the model generalizes to years with higher prices.
    normalized_sales_sql = (
        "coalesce(try_divide(double(half_sales), abs(double(half_average))), 0)"
    )
    features_sql = f"""array(
        asinh({normalized_sales_sql} * {rules.sales_share:f}),
        asinh({normalized_sales_sql}),
        log1p(coalesce(half_receipts, 0)),
        log1p(coalesce(recent_receipts, 0)),
        double(employee_type <=> {rules.seller_type:d}),
        double(year(hire_date) <=> sales_year),
        double((year(hire_date) > sales_year) IS TRUE)
    )"""
    is_eligible = money.exceeds_average(
        "round(coalesce(year_sales, 0))", "average_receipt", rules.sales_share
    )
    return (
        employees.select("*", literals.explode_parameters(year_params, _YEAR_FIELDS))
        .join(yearly_sales, ["employee_id", "sales_year"], "left")
        .select(
            "employee_id",
            "sales_year",
            array_to_vector(F.expr(features_sql)).alias("features"),
            is_eligible.alias("passed"),
        )
    )
