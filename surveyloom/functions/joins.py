"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (surveys, files, price levels) below this many rows are
# broadcast; above it the join falls back to a shuffle join chosen by Spark.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are returned
    unchanged, so Spark plans a shuffle join (and adaptive execution may still
    broadcast them if their measured size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
