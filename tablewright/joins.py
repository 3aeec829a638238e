"""Joins that suit the measured size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``rows`` rows (of a few short columns);
    otherwise left to a shuffled join.  ``df`` should be a stored table, as it is counted first."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
