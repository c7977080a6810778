"""Size thresholds read from the session config. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the setting's value in the given session."""
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum rows per slice when splitting a large group.
SLICE_ROWS = Setting("spark.tillbook.sliceRows", 25_000)

# Minimum rows per block of price updates that a single task processes sequentially.
REPRICING_BLOCK_ROWS = Setting("spark.tillbook.repricingBlockRows", 200_000)

# Maximum rows to broadcast, assuming a few fixed-width columns.
BROADCAST_ROWS = Setting("spark.tillbook.broadcastRows", 300_000)

# Maximum rows for a rate table to be inlined as an expression instead of joined.
INLINE_RATE_ROWS = Setting("spark.tillbook.inlineRateRows", 50)

# Target rows per key bucket in tables maintained by a streaming job.
BUCKET_ROWS = Setting("spark.tillbook.bucketRows", 10_000_000)
