"""Aggregate and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a DOUBLE: the exact sum divided by the count.

    Summing in the column's own exact type (integers widen to BIGINT, decimals keep their
    scale) and dividing once avoids the rounding drift of a running double average."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def name_key(c: Column | str) -> Column:
    """Case-insensitive matching key: Unicode lower case, no trimming."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
