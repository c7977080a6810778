"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import books, catalog, models, payroll, sales, streams, tables

QUERY_MODULES = (payroll, books, sales, catalog, tables, streams, models)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
