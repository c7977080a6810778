"""Queries that fit a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import models as jobs
from tillbook.models import regressions, segments
from tillbook.queries.defaults import DEFAULT_RUN, create_warehouse, read
from tillbook.rules import DEFAULT_RULES, PayRun, Rules
from tillbook.sources.tables import Folder


def eligibility_prediction(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each employee's sales eligibility probability at mid-year, for this year and last."""
    return jobs.predict_eligibility(
        Folder(spark, location), create_warehouse(spark), run.year, rules
    )


def seller_sales_forecast(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each seller's forecast and actual sales for the first half of the year."""
    return jobs.forecast_sales(
        Folder(spark, location), create_warehouse(spark), run.year, rules
    )


def salary_equity_model(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each salary with the expected salary for the employee's type and years of service."""
    return regressions.salary_equity(*read(spark, location, "employees"), rules)


def price_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the effect of a 10% price increase on each product's quantity per receipt line."""
    return regressions.price_sensitivity(*read(spark, location, "receipt_lines"))


def seller_segments(
    spark: SparkSession,
    location: str,
    run: PayRun = DEFAULT_RUN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster last year's sellers into four segments to show which the eligibility rule favours."""
    tables = read(spark, location, *jobs.INPUT_TABLES)
    return segments.segment_sellers(*tables, run.sales_year, rules=rules)
