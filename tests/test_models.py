"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import numpy as np
import pytest

from tests.support import assert_matches_sql, collect_sorted, table
from tillbook import Folder, Layered
from tillbook.jobs import models
from tillbook.models.segments import segment_sellers
from tillbook.queries import models as queries
from tillbook.queries.models_sql import (
    ACTUAL_SALES,
    ELIGIBILITY_OUTCOMES,
    SELLER_COUNTS,
)
from tillbook.sources.tables import DataFrameSource


@pytest.fixture
def ordinary(spark, data_dir):
    return Folder(spark, str(data_dir / "sf0.01"))


def filter_source_before(source, cutoff_date):
    """Return the source with only the receipts issued before the cutoff date."""
    receipts_df = source.read("receipts").where(
        f"issued_at < TIMESTAMP_NTZ '{cutoff_date}'"
    )
    return Layered(DataFrameSource(receipts=receipts_df), source)


def test_eligibility_model_beats_constant_baseline_without_leakage(ordinary, warehouse):
    holdout_df = models.predict_eligibility(ordinary, warehouse, 2024).where(
        "sales_year = 2023"
    )
    _, probs, labels = np.array(
        collect_sorted(holdout_df, "employee_id", "probability", "passed")
    ).T
    brier_score = np.mean((probs - labels) ** 2)
    assert brier_score <= 0.7 * labels.var()
    metrics = warehouse.read("eligibility_predictions_error").first()
    assert metrics.brier_score == pytest.approx(brier_score)

    cutoff_df = models.predict_eligibility(
        filter_source_before(ordinary, "2023-07-01"), warehouse, 2024
    )
    _, cutoff_probs = np.array(
        collect_sorted(
            cutoff_df.where("sales_year = 2023"), "employee_id", "probability"
        )
    ).T
    assert cutoff_probs == pytest.approx(probs, abs=1e-6)


def test_eligibility_model_scores_every_employee_on_edge_case_data(spark, awkward_dir):
    predictions_df = queries.eligibility_prediction(spark, awkward_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(predictions_df, "probability")
    )
    assert_matches_sql(
        predictions_df.drop("probability"), awkward_dir, ELIGIBILITY_OUTCOMES
    )


def test_forecast_ranks_sellers_without_holdout_leakage(ordinary, warehouse):
    forecasts_pdf = (
        models.forecast_sales(ordinary, warehouse, 2024)
        .orderBy("employee_id")
        .toPandas()
    )
    predicted = forecasts_pdf.forecast_sales
    actual = forecasts_pdf.actual_sales.astype(float)
    ratio = predicted.sum() / actual.sum()
    assert predicted.rank().corr(actual.rank()) >= 0.5
    assert 0.7 <= ratio <= 1.4
    assert warehouse.read("sales_forecasts_error").first().total_ratio == pytest.approx(
        ratio
    )

    cutoff_df = models.forecast_sales(
        filter_source_before(ordinary, "2024-01-01"), warehouse, 2024
    )
    assert [row[1] for row in collect_sorted(cutoff_df)] == pytest.approx(
        list(predicted), rel=1e-6
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "shop_dir"])
def test_every_seller_gets_a_finite_forecast(spark, request, tables):
    location = request.getfixturevalue(tables)
    forecasts_df = queries.seller_sales_forecast(spark, location)
    assert all(
        0 <= amount < np.inf
        for (amount,) in collect_sorted(forecasts_df, "forecast_sales")
    )
    assert_matches_sql(forecasts_df.drop("forecast_sales"), location, ACTUAL_SALES)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", None])
def test_segment_clusters_are_compact_and_converged(
    spark, data_dir, awkward_dir, scale
):
    location = str(data_dir / scale) if scale else awkward_dir
    segments_df = queries.seller_segments(spark, location)
    assert_matches_sql(segments_df.drop("segment"), location, SELLER_COUNTS)

    sellers = collect_sorted(segments_df, "receipt_count", "line_count", "segment")
    receipt_counts, line_counts, labels = np.array(sellers).T
    features = np.log(np.column_stack([receipt_counts, line_counts / receipt_counts]))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels - 1]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("lengths", [[3], [2, 2, 2], [1, 1, 5], [1] * 30 + [2, 3, 4]])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, lengths):
    seller_ids = range(len(lengths))
    lines = [
        (seller_id, 1, 1, 1)
        for seller_id in seller_ids
        for _ in range(lengths[seller_id])
    ]
    segments_df = segment_sellers(
        table(
            spark,
            "receipts",
            [(seller_id, seller_id, "2023-05-05 00:00:00") for seller_id in seller_ids],
        ),
        table(spark, "receipt_lines", lines),
        table(
            spark,
            "employees",
            [(seller_id, *[None] * 7, 5) for seller_id in seller_ids],
        ),
        2023,
    )
    assignments = collect_sorted(segments_df.select("line_count", "segment").distinct())
    assert assignments == [
        (length, segment) for segment, length in enumerate(sorted(set(lengths)), 1)
    ]
