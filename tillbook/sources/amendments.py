"""Merge-on-read support: apply a table's change log to its base rows at read time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, join_lookup
from tillbook.operators.mutations import get_latest_per_key

# Change log metadata columns: the commit version of a change, and its tombstone flag.
VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"


def get_change_log_name(table: str) -> str:
    """Return the name used for both a table's change log and the log's metadata entry."""
    return f"{table}.amendments"


@dataclass(frozen=True)
class ChangeLog:
    """Changes not yet compacted into a table's files. The latest change per key takes precedence.

    Attributes:
        keys: The non-null key columns that match a change to its rows.
        assignments: SQL update expressions by column, evaluated over a base row and its change.
            If there are none, each change is a full-row upsert or delete.
        rows: An upper bound on the number of changes.
        batches: The number of commits that wrote the changes.
    """

    keys: list[str]
    assignments: dict[str, str] | None = None
    rows: int = 0
    batches: int = 0

    def fold(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``base`` and return the table's current rows."""
        latest_changes = get_latest_per_key(changes, self.keys, [VERSION_COLUMN])
        if self.assignments:
            [key] = self.keys
            updated_columns = {
                name: F.expr(f"IF({VERSION_COLUMN} IS NULL, {name}, {value})")
                for name, value in self.assignments.items()
            }
            joined = join_lookup(base, latest_changes, key, "left", self.rows)
            return joined.withColumns(updated_columns).select(*base.columns)
        changed_keys = changes.select(*self.keys)
        changed_keys = (
            F.broadcast(changed_keys)
            if fits_broadcast(changed_keys, self.rows)
            else changed_keys
        )
        unchanged = base.join(changed_keys, self.keys, "left_anti").select(
            *base.columns
        )
        return unchanged.union(
            latest_changes.filter(f"NOT {DELETED_COLUMN}").select(*base.columns)
        )
