"""Jobs that train a model, write its predictions, and report its error on held-out sales."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.models import eligibility, forecast
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import materialize
from tillbook.sources.tables import TableSource, load_tables
from tillbook.sources.warehouse import Warehouse

INPUT_TABLES = ("receipts", "receipt_lines", "employees")

log = logging.getLogger(__name__)


def predict_eligibility(
    source: TableSource, warehouse: Warehouse, year: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return ``eligibility_predictions`` for the open ``year`` and the previous year.

    The model is trained on ``year - 2``, leaving ``year - 1`` as the holdout set for evaluation.
    """
    predictions_df = eligibility.predict_eligibility(
        *load_tables(source, *INPUT_TABLES),
        train_year=year - 2,
        years=[year - 1, year],
        open_year=year,
        rules=rules,
    )
    return _write_with_error_metric(
        warehouse,
        "eligibility_predictions",
        predictions_df,
        eligibility.prediction_error,
    )


def forecast_sales(
    source: TableSource,
    warehouse: Warehouse,
    year: int,
    rules: Rules = DEFAULT_RULES,
    outlier_deviations: int = forecast.OUTLIER_STDDEVS,
) -> DataFrame:
    """Write and return ``sales_forecasts`` for the first half of ``year``.

    Historical receipt amounts are capped at ``outlier_deviations`` standard deviations above the
    mean on a log scale. Pass 0 to disable capping.
    """
    tables = load_tables(source, *INPUT_TABLES)
    forecasts_df = forecast.forecast_seller_sales(
        *tables, year, rules, outlier_deviations
    )
    return _write_with_error_metric(
        warehouse, "sales_forecasts", forecasts_df, forecast.forecast_error
    )


def _write_with_error_metric(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    metric_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``df`` to ``table`` and its error metric to ``<table>_error``, and log the metric."""
    df = materialize(df)
    with warehouse.commit() as commit:
        commit.replace(table, df)
        commit.replace(f"{table}_error", metric_fn(df))
    snapshot = warehouse.snapshot()
    log.info("held-out error of %s: %s", table, snapshot.read(f"{table}_error").first())
    return snapshot.read(table)
