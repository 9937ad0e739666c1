"""Checksums for detecting input changes in incremental jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows that match on these columns are duplicates, so checksums can skip the other columns.
DELIVERY_KEY = ("event_id", "published_at")


def checksum(*columns: str, where: str = "true") -> Column:
    """Return an order-independent, duplicate-sensitive ``count:hash_sum`` aggregate, null if no rows match."""
    row_hash = f"CAST(xxhash64({', '.join(columns)}) >> 8 AS DECIMAL(18, 0))"
    return F.expr(
        f"concat(count_if({where}), ':', sum({row_hash}) FILTER (WHERE {where}))"
    )
