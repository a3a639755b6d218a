"""Broadcast only with a size check; otherwise let the planner shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count this library broadcasts after counting a side at run time.
BROADCAST_ROW_LIMIT = 200_000


def maybe_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``row_limit`` rows.

    The count is an action, so callers use this only on sides that are small by
    construction (parameters, requests, hubs) but not proven small.
    """
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df
