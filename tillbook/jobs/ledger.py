"""Cache the sales ledger between month-end closes to avoid rebuilding it."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tillbook.plans.repricing import SalesLedger
from tillbook.plans.sales import filter_prior_year_receipts
from tillbook.sources.warehouse import Snapshot, Warehouse

_LEDGER_TABLE = "closing_ledger"
_LEDGER_MARKER_KEY = "close/ledger"


@dataclass(frozen=True)
class CachedLedger:
    """Cached ledger of ``receipts`` and a warehouse's receipt lines for the year before ``as_of``.

    The cache is valid only while the receipt lines are in the same files with no amendments and
    the year's receipts are unchanged. Receipts are compared by row count and a 64-bit checksum
    of their ids.
    """

    receipts: DataFrame
    as_of: date

    def read(self, snapshot: Snapshot) -> SalesLedger | None:
        """Return the cached ledger, or ``None`` if it is missing or stale."""
        marker = snapshot.marks.get(_LEDGER_MARKER_KEY)
        if (
            not marker
            or snapshot.amendments("receipt_lines")
            or marker["basis"] != self._basis(snapshot)
        ):
            return None
        return SalesLedger.of(snapshot.read(_LEDGER_TABLE), marker["receipts"])

    def store(self, warehouse: Warehouse, version: int, ledger: SalesLedger) -> None:
        """Cache the ledger for the receipt lines at ``version``, which must be the latest."""
        with warehouse.commit(warehouse.snapshot(version)) as commit:
            commit.replace(_LEDGER_TABLE, ledger.products)
            fingerprint = self._basis(commit.base)
            commit.mark(
                _LEDGER_MARKER_KEY,
                {"basis": fingerprint, "receipts": ledger.totals.receipts},
            )

    def _basis(self, snapshot: Snapshot) -> list:
        return [snapshot.tables["receipt_lines"].folders, *self._checksum]

    @cached_property
    def _checksum(self) -> tuple:
        prior_year_df = filter_prior_year_receipts(self.receipts, self.as_of.year)
        checksum_exprs = ["sum(hash(receipt_id))", "sum(xxhash64(receipt_id) >> 32)"]
        return prior_year_df.selectExpr("count(*)", *checksum_exprs).first()
