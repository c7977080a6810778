"""Sales-linked payroll and catalog pricing rules for a retailer, on Apache Spark."""

from tillbook.rules import PayRun, Rules
from tillbook.sources.tables import Folder, Layered
from tillbook.sources.warehouse import Warehouse

__all__ = ["Folder", "Layered", "PayRun", "Rules", "Warehouse"]
__version__ = "0.1.0"
