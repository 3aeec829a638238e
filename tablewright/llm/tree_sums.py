"""Sums over all subtrees of a forest, by parallel tree contraction.

Every round rakes and compresses.  Raking removes the leaves and adds their sums to their parents.
Compressing removes inner nodes with one child: a node goes if its coin shows heads and its parent's
tails, so two neighbours never go at once, and its child takes its place and carries its sum upward.
A chain thus shrinks by a fraction each round, and a tree of any shape is gone after about log(nodes)
rounds.  Afterwards removed inner nodes are put back, the latest first: each has its own sum and that
of the child which took its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_run_dir

ROWS_PER_FILE = 500_000


def _heads(node: str, turn: int) -> Column:
    return F.xxhash64(node, F.lit(turn)) % 2 == 0


def subtree_sums(tree: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``node`` and, for each of ``measures``, its sum over the node and all nodes below it.

    ``tree`` has one row per ``node`` with its ``parent`` (NULL at a root), the number of its
    ``children`` and the measures, which are BIGINT and not NULL."""
    spark, folder = tree.sparkSession, new_run_dir(tree.sparkSession, "subtree-sums")

    def stored(df: DataFrame, name: str, rows: int) -> DataFrame:
        df.coalesce(1 + rows // ROWS_PER_FILE).write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    carried = [F.lit(0).cast("bigint").alias(f"carried_{m}") for m in measures]
    live = tree.select("node", "parent", "children", *measures, *carried)
    rows, turn = live.count(), 0
    finished, replaced = [], []
    while rows:
        # Rake: a leaf's sums are complete; what it carries belongs to removed nodes above it.
        leaves = live.where("children = 0")
        finished.append(leaves.select("node", *measures))
        gained = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("raked"),
            *[F.sum(F.col(m) + F.col(f"carried_{m}")).alias(f"gained_{m}") for m in measures],
        )
        more = lambda c: F.coalesce(c, F.lit(0))
        inner = live.where("children > 0").join(gained, "node", "left").select(
            "node", "parent", (F.col("children") - more("raked")).alias("children"),
            *[(F.col(m) + more(f"gained_{m}")).alias(m) for m in measures],
            *[f"carried_{m}" for m in measures],
        )
        # Compress: the only child of a removed node moves up.
        goes = (F.col("children") == 1) & F.col("parent").isNotNull() & _heads("node", turn) & ~_heads("parent", turn)
        goes = F.coalesce(goes, F.lit(False))
        marked = stored(inner.withColumn("goes", goes), f"raked-{turn}", rows)
        gone = marked.where("goes").select(
            F.col("node").alias("parent"), F.col("parent").alias("above"),
            *[F.col(m).alias(f"gone_{m}") for m in measures],
            *[F.col(f"carried_{m}").alias(f"above_{m}") for m in measures],
        )
        # What the child carried so far lies below the removed node and counts for it.
        moved = stored(marked.where("NOT goes").join(gone, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "children", *measures,
            *[(F.col(f"carried_{m}") + more(f"gone_{m}") + more(f"above_{m}")).alias(f"carried_{m}") for m in measures],
            F.when(F.col("above").isNotNull(), F.col("parent")).alias("replaces"),
            *[(F.col(f"carried_{m}") + more(f"gone_{m}")).alias(f"replaced_{m}") for m in measures],
        ), f"compressed-{turn}", rows)
        replaced.append(moved.where("replaces IS NOT NULL").select(
            F.col("replaces"), "node", *[f"replaced_{m}" for m in measures]
        ))
        live = moved.select("node", "parent", "children", *measures, *[f"carried_{m}" for m in measures])
        rows, turn = moved.count(), turn + 1

    sums = finished[0] if finished else live.select("node", *measures)
    for table in finished[1:]:
        sums = sums.unionByName(table)
    for turn, table in reversed(list(enumerate(replaced))):
        if rows := table.count():
            back = table.join(sums, "node").select(
                F.col("replaces").alias("node"), *[(F.col(m) + F.col(f"replaced_{m}")).alias(m) for m in measures]
            )
            sums = sums.unionByName(stored(back, f"back-{turn}", rows))
    return sums
