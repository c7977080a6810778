"""Job parameters as literal columns."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_parameters(
    parameters: Iterable[Mapping[str, Any]], schema_ddl: str
) -> Column:
    """Explode each row into one row per parameter set, adding the columns in ``schema_ddl``.

    The parameters are embedded in the query plan as a literal, so no shuffle is needed.
    """
    parameters_json = json.dumps(list(parameters), default=str)
    return F.inline(
        F.from_json(
            F.lit(parameters_json), f"array<struct<{schema_ddl}>>", {"mode": "FAILFAST"}
        )
    )
