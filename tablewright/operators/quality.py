"""Data-quality checks that return the offending rows instead of failing a load.

Key, reference and length constraints that a relational table would enforce on insert are
checked here before a write, as plain aggregates and anti-joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of occurrences.

    Grouping treats NULL as equal to NULL, so rows that differ only in where NULLs sit are
    told apart and identical rows with NULLs are counted together."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(
        F.col(count_col) > 1
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys carried by more than one row: ``rows`` and ``distinct_rows`` (1 = exact repeats only).

    Two aggregates, both combined map-side: first per distinct row, then per key, so a key that
    holds a large share of the rows is pre-aggregated before it is shuffled."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def missing_references(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row (a foreign-key check)."""
    return child.where(F.col(key).isNotNull()).join(
        parent.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )


def overlong_text(
    df: DataFrame, table_name: str, row_key: str, limits: Mapping[str, int]
) -> DataFrame:
    """One row per (row, column) whose non-NULL text is longer than its limit in characters.

    Columns: table_name, the row key (as ``row_key``), column_name, length.  All columns are checked in
    one pass over ``df``; rows with no text too long go no further."""
    too_long = [F.when(F.char_length(c) > n, F.char_length(c)).cast("int").alias(c) for c, n in limits.items()]
    lengths = df.select(F.col(row_key).alias("_row_key"), *too_long).dropna("all", subset=[*limits])
    return (
        lengths.unpivot("_row_key", [*limits], "column_name", "length")
        .where(F.col("length").isNotNull())
        .select(F.lit(table_name).alias("table_name"), F.col("_row_key").alias(row_key), "column_name", "length")
    )


def unique_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined) under a primary key on ``key``.

    Exact repeats count once.  A key still carried by more than one distinct row is not stored:
    all its rows go to the quarantine with a reason.  One aggregate per key (with map-side
    combining) finds the single row of each clean key, so no hot key is joined or sorted."""
    others = [c for c in columns if c != key]
    distinct_rows = df.select(*columns).distinct()
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_variants"), F.min(F.struct(*others)).alias("_row")
    )
    kept = per_key.where(F.col("_variants") == 1).select(key, "_row.*")
    clashing = per_key.where(F.col("_variants") > 1).select(key)
    quarantined = df.select(*columns).join(clashing, key, "left_semi").withColumn(
        "reason", F.lit(f"{key} carried by rows that differ")
    )
    return kept, quarantined
