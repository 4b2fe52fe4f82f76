"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Side tables (topic catalogs, per-partition bounds) broadcast up to this many rows.
SMALL_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on the side table itself (a catalog, a bounds table), so
    it is cheap. A larger side is left to the planner, which shuffles both
    sides and lets adaptive execution split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
