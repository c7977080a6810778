"""Cluster sellers by receipt volume and average number of lines per receipt."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.plans import sales
from tillbook.plans.payroll import sales_eligibility
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently, materialize

_FEATURE_EXPRESSIONS = {
    "volume": "ln(receipt_count)",
    "length": "ln(line_count / receipt_count)",
}
_SEEDS = (1, 2, 3)


def segment_sellers(
    receipts: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    year: int,
    num_segments: int = 4,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the k-means segment and sales eligibility of each seller with lines in ``year``.

    Sellers with identical counts are collapsed into one weighted point, so the clustering input
    grows very slowly with the number of sellers. Segments are numbered from 1 in ascending order
    of receipt count.
    """
    sellers = materialize(
        _aggregate_seller_counts(receipts, lines, employees, year, rules)
    )
    scaled_df = sellers.withColumns(_standardize_features(sellers))
    points = materialize(
        scaled_df.groupBy(*_FEATURE_EXPRESSIONS).agg(
            F.expr("double(count(*)) AS sellers")
        )
    )
    distances_sql = ", ".join(
        f"hypot(volume - {volume}D, length - {length}D)"
        for volume, length in sorted(_fit_centroids(points, num_segments))
    )
    return scaled_df.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *sellers.columns,
        "int(array_position(distances, array_min(distances))) AS segment",
    )


def _aggregate_seller_counts(
    receipts: DataFrame, lines: DataFrame, employees: DataFrame, year: int, rules: Rules
) -> DataFrame:
    employee_sales = materialize(
        sales.compute_period_amounts(
            sales.filter_receipts_by_years(receipts, [year]), lines
        )
        .groupBy("employee_id")
        .agg(
            F.expr("count(*) AS receipt_count"),
            F.expr("count_if(pairs > 0) AS filled_receipts"),
            F.expr("sum(pairs) AS line_count"),
            money.sum_or_null("amount").alias("total_sales"),
        )
    )
    return (
        employees.filter(f"employee_type = {rules.seller_type:d}")
        .transform(sales.attach_sales, employee_sales)
        .filter("line_count > 0")
        .transform(
            sales.attach_average,
            sales.with_average_receipt(sales.roll_up(employee_sales)),
        )
        .transform(sales_eligibility, rules.sales_share)
        .selectExpr(
            "employee_id", "filled_receipts AS receipt_count", "line_count", "eligible"
        )
    )


def _standardize_features(sellers: DataFrame) -> dict[str, Column]:
    """Return a z-score column for each feature. Constant features are set to 0."""
    feature_stats = sellers.selectExpr(
        *(
            f"IF(min({expr}) < max({expr}), struct(avg({expr}) mean, stddev_pop({expr}) spread), NULL) {name}"
            for name, expr in _FEATURE_EXPRESSIONS.items()
        )
    ).first()
    return {
        name: (F.expr(expr) - stats.mean) / stats.spread if stats else F.lit(0.0)
        for (name, expr), stats in zip(
            _FEATURE_EXPRESSIONS.items(), feature_stats, strict=True
        )
    }


def _fit_centroids(points: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Return the centroids of the best k-means run: most non-empty clusters, then lowest cost."""
    first_points = points.select(*_FEATURE_EXPRESSIONS).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return first_points or [(0.0, 0.0)]

    train_df = points.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_EXPRESSIONS))
    )
    fit_tasks = [
        partial(
            KMeans(
                k=num_segments, weightCol="sellers", maxIter=100, tol=5e-3, seed=seed
            ).fit,
            train_df,
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
