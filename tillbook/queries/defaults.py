"""Default pay run and storage helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.rules import PayRun
from tillbook.session import new_scratch_path
from tillbook.sources.tables import Folder, load_tables
from tillbook.sources.warehouse import Warehouse

DEFAULT_RUN = PayRun(year=2024, month=6, as_of=date(2024, 6, 30), run_id="june-1")


def read(spark: SparkSession, location: str, *table_names: str) -> list[DataFrame]:
    """Load the named tables from a folder and validate them against their declared schemas."""
    return load_tables(Folder(spark, location), *table_names)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
