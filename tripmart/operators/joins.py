"""Join helpers that keep the large side in place.

A dimension is shipped to every task only when its size has a bound: the time dimension is
bounded by the hours of the period, and lookup-derived tables are counted (a small job over the
lookups alone) before they are broadcast. Past the bound the join is left to Spark, which then
shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.settings import Period

# Lookup-derived tables with at most this many rows are broadcast.
BROADCAST_ROWS_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_times(times: DataFrame, period: Period) -> DataFrame:
    """The time dimension, broadcast when the period's hour count allows it."""
    return F.broadcast(times) if period.broadcastable else times


def time_keys(times: DataFrame, period: Period) -> DataFrame:
    """Just the ``time_id`` column of the dimension, ready for a semi join."""
    return broadcast_times(times.select("time_id"), period)
