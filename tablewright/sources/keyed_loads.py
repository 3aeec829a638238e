"""Appending deliveries to a stored table with a primary key.

A relational table refuses a row whose key it already holds.  Here each delivery is checked against the
stored keys before it is appended.  Every commit notes the range of keys it added, so the check opens only
the folders whose range meets the delivery's, and of those only the key column.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.snapshots import APPEND, SnapshotStore

STORED, ALREADY_STORED, REPEATED_ID, MISSING_ID = "stored", "already_stored", "repeated_id", "missing_id"


def folders_with_keys(store: SnapshotStore, table: str, low: int | str, high: int | str) -> list[str]:
    """The folders of ``table`` that may hold keys from ``low`` to ``high``.

    Folders written without a noted range, such as compacted ones, may hold any key."""
    ranges = {path: json.loads(meta or "{}").get("key_range") for _, name, _, path, meta in store.records() if name == table}
    return [path for path in store.paths(table) if not (r := ranges[path]) or (r[0] <= high and r[1] >= low)]


def append_new_keys(store: SnapshotStore, table: str, rows: DataFrame, key: str, delivery: str) -> None:
    """Append a delivery to ``table``, whose primary key is ``key`` (an integer or text column).

    Rows that repeat each other exactly count once.  The others are refused, into ``<table>_refused`` with
    their ``outcome``, if their key is stored already, if rows that differ share it, or if it is NULL.
    Both tables change in one commit, which also notes the delivery's name: a delivery loaded again under
    its name changes nothing, and one that stopped midway left nothing visible and can be loaded anew."""
    if any(json.loads(meta or "{}").get("delivery") == delivery for *_, meta in store.records()):
        return
    span = rows.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    distinct = rows.distinct()
    repeated = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    folders = folders_with_keys(store, table, *span) if span["low"] is not None else []
    known = store.spark.read.schema(rows.schema).parquet(*folders) if folders else rows.limit(0)
    known = known.where(F.col(key).between(*span)).select(key, F.lit(True).alias("_known"))
    ensure_checkpoint_dir(store.spark)
    judged = distinct.join(known, key, "left").join(repeated, key, "left").select(
        *rows.columns,
        F.when(F.col(key).isNull(), MISSING_ID).when(F.col("_known"), ALREADY_STORED)
        .when(F.col("_rows") > 1, REPEATED_ID).otherwise(STORED).alias("outcome"),
    ).checkpoint()
    staged = store.stage_all({
        table: judged.where(F.col("outcome") == STORED).drop("outcome"),
        f"{table}_refused": judged.where(F.col("outcome") != STORED),
    })
    key_range = list(span) if span["low"] is not None else None
    store.commit(
        {name: (APPEND, path) for name, path in staged.items()}, {"delivery": delivery, "key_range": key_range}
    )
