"""Join helpers: broadcast a lookup only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The count is a job over the lookup alone.  Beyond the bound the plain
    DataFrame is returned and Spark falls back to a shuffled join (with
    adaptive skew splitting), so a lookup that grows cannot exhaust memory.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
