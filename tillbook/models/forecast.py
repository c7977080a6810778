"""Forecast each seller's January-June sales from the previous year's data.

Sales are modeled as receipt count times amount per receipt. The two are estimated separately
because a single outlier receipt can dominate a seller's annual total. A Poisson regression,
trained on the same forecasting task one year earlier, predicts the count. The amount is the
seller's winsorized mean, shrunk towards the global mean when the seller has little history.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import literals
from tillbook.plans import sales
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.schemas import TOTAL_TYPE
from tillbook.session import materialize

OUTLIER_STDDEVS = 4

# Shrinkage strength: the global mean has the same weight as this many of a seller's own receipts.
_PRIOR_RECEIPTS = 15


def forecast_seller_sales(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    year: int,
    rules: Rules = DEFAULT_RULES,
    outlier_stddevs: int = OUTLIER_STDDEVS,
) -> DataFrame:
    """Return each seller's ``forecast_sales`` and ``actual_sales`` for the first half of ``year``.

    Receipts from ``year`` or later never leak into the forecast. When computing a seller's mean,
    historical amounts are capped at ``outlier_stddevs`` standard deviations above the mean on a
    log scale. Pass 0 to disable capping. Actual sales are never capped.
    """
    sellers = employees.filter(f"employee_type = {rules.seller_type:d}")
    history = _aggregate_sales_history(receipts, lines, year, outlier_stddevs)
    examples = materialize(_build_examples(history, sellers, year))
    train_df = examples.filter(f"target_year = {year - 1} AND exposure > 0").selectExpr(
        "features", "ln(exposure) AS offset", "double(actual_receipts) AS label"
    )
    inference_df = examples.filter(f"target_year = {year}").withColumn(
        "offset", F.lit(0.0)
    )

    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        poisson = GeneralizedLinearRegression(
            family="poisson", offsetCol="offset", regParam=1e-4, tol=1e-3
        )
        predictions = poisson.fit(train_df).transform(inference_df)
    else:
        predictions = inference_df.withColumn("prediction", F.expr("past_receipts / 2"))

    global_mean = inference_df.selectExpr(
        "try_divide(sum(past_sales), sum(past_receipts))"
    ).scalar()
    smoothed_mean_sql = (
        f"(past_sales + {_PRIOR_RECEIPTS} * coalesce(overall, 0))"
        f" / (past_receipts + {_PRIOR_RECEIPTS})"
    )
    return predictions.withColumn("overall", global_mean).selectExpr(
        "employee_id",
        f"greatest(prediction * exposure * {smoothed_mean_sql}, 0D) AS forecast_sales",
        "actual_sales",
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MAE, forecast-to-actual total ratio and log-scale correlation."""
    log_forecast = "asinh(forecast_sales)"
    log_actual = "asinh(double(actual_sales))"
    return forecasts.selectExpr(
        "count(*) AS sellers",
        "avg(abs(forecast_sales - actual_sales)) AS mean_absolute_error",
        "try_divide(sum(forecast_sales), sum(actual_sales)) AS total_ratio",
        f"try_divide(covar_pop({log_forecast}, {log_actual}),"
        f" stddev_pop({log_forecast}) * stddev_pop({log_actual})) AS log_correlation",
    )


def _build_examples(history: DataFrame, sellers: DataFrame, year: int) -> DataFrame:
    """Build prior-year features and first-half actuals for each seller and ``target_year``.

    ``exposure`` is the fraction of that half-year during which the seller is employed.
    """
    target_years = [{"target_year": year - 1}, {"target_year": year}]
    tenure_sql = "coalesce(datediff(make_date(target_year, 1, 1), hire_date) / 365, 1)"
    past_exposure_sql = f"least(greatest({tenure_sql}, 0), 1)"
    features_sql = f"""array(
        ln((past_receipts + 1) / ({past_exposure_sql} + 0.1)),
        (recent_receipts + 1) / (past_receipts + 2),
        1 / (past_receipts + 1),
        {past_exposure_sql}
    )"""
    return (
        sellers.select(
            "employee_id",
            "hire_date",
            literals.explode_parameters(target_years, "target_year: int"),
        )
        .join(history, ["employee_id", "target_year"], "left")
        .fillna(
            0, ["past_receipts", "recent_receipts", "past_sales", "actual_receipts"]
        )
        .withColumns(
            {
                "features": array_to_vector(F.expr(features_sql)),
                "exposure": F.expr(f"least(greatest(1 + 2 * {tenure_sql}, 0), 1)"),
                "actual_sales": F.expr(
                    f"CAST(coalesce(actual_sales, 0) AS {TOTAL_TYPE})"
                ),
            }
        )
    )


def _aggregate_sales_history(
    receipts: DataFrame, lines: DataFrame, year: int, outlier_stddevs: int
) -> DataFrame:
    attributed_receipts = receipts.filter("employee_id IS NOT NULL")
    amounts = materialize(
        sales.compute_period_amounts(
            sales.filter_receipts_by_years(
                attributed_receipts, range(year - 2, year + 1)
            ),
            lines,
        ).selectExpr("employee_id", "issued_at", "amount")
    )
    amount_sql = "double(coalesce(amount, 0))"
    log_amount_sql = "ln(abs(amount))"
    if outlier_stddevs:
        (cap,) = (
            amounts.filter(f"year(issued_at) = {year - 1} AND amount != 0")
            .selectExpr(
                f"least(exp(avg({log_amount_sql}) + {outlier_stddevs} * stddev_pop({log_amount_sql})), 1e300)"
            )
            .first()
        )
        amount_sql = f"least(greatest({amount_sql}, {-cap}), {cap})"
    is_past = "year(issued_at) < target_year"
    is_first_half = "month(issued_at) <= 6"
    return (
        amounts.selectExpr(
            "*", "explode(array(year(issued_at), year(issued_at) + 1)) target_year"
        )
        .filter(f"target_year IN ({year - 1}, {year})")
        .groupBy("employee_id", "target_year")
        .agg(
            F.expr(f"count_if({is_past}) AS past_receipts"),
            F.expr(f"count_if({is_past} AND NOT {is_first_half}) AS recent_receipts"),
            F.expr(f"sum({amount_sql}) FILTER (WHERE {is_past}) AS past_sales"),
            F.expr(f"count_if(NOT {is_past} AND {is_first_half}) AS actual_receipts"),
            F.expr(
                f"sum(amount) FILTER (WHERE NOT {is_past} AND {is_first_half}) AS actual_sales"
            ),
        )
    )
