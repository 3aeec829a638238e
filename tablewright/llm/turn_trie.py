"""The tree of all beginnings that conversations share.

A node stands for the first turns of at least one conversation.  Its key adds up hashes of each turn
together with its place, so equal beginnings meet in one grouping, and taking off the last turn gives the
parent's key.  Figures over whole subtrees come from ``tree_sums``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tree_sums import subtree_sums
from tablewright.session import new_run_dir

WORDS = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "key_a", "key_b"]
ENDS_SCHEMA = "depth INT, key_a BIGINT, key_b BIGINT, ends_sha256 STRING"
NO_ENDS = hashlib.sha256().hexdigest()


def _steps(turns: DataFrame) -> DataFrame:
    """A row per turn: the node it leads to, the node it comes from, and whether it is the last."""
    small = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "conv_id", "turn", "role", F.xxhash64("role", "text").alias("hash_a"),
        F.xxhash64(F.lit(1), "text", "role").alias("hash_b"),
        F.regexp_count("text", F.lit(WORDS)).cast("bigint").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "hash_a", "hash_b")
    placed = small.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "turn", "role", "hash_a", "hash_b", "words", "depth",
        F.lead(F.lit(1)).over(order).isNull().alias("is_last"),
        F.xxhash64("hash_a", "depth").alias("own_a"), F.xxhash64("hash_b", "depth").alias("own_b"),
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumn("key_a", F.bit_xor("own_a").over(so_far)).withColumn(
        "key_b", F.bit_xor("own_b").over(so_far)
    )
    return keyed.select(
        "conv_id", *KEY, F.col("key_a").bitwiseXOR(F.col("own_a")).alias("from_a"),
        F.col("key_b").bitwiseXOR(F.col("own_b")).alias("from_b"), "words", "is_last",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, joined by commas, from rows sorted by node and id."""
    schema = pa.schema([("depth", pa.int32()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.column_stack([batch[c].to_numpy().astype(np.int64) for c in KEY])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        ids, done = batch["conv_id"].to_pylist(), []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
            joined = ",".join(map(str, ids[start:end]))
            if node != (key := tuple(keys[start].tolist())):
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                joined = "," + joined
            digest.update(joined.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest()), strict=True))], schema)


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``conv_id`` is its smallest member, ``depth`` its number of turns, ``parent_conv_id`` the smallest
    member of the beginning one turn shorter.  ``n_convs`` counts the members, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those at or below it that nothing continues.
    ``saved_tokens`` adds up, at and below it, the words of the last turn for every member but one: what
    storing shared turns once saves.  ``ends_sha256`` digests the ids of the members that end here.

    Turns go by number, those without one first; turns of one number by role and then by a hash.  A NULL
    role or text counts as empty.  Rows without ``conv_id`` are left out.  ``conversations`` may list
    ids that take part even without a turn.  Without any conversation there is no row."""
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "beginnings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    steps = stored(_steps(turns), "steps")
    ids = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"))
        ids = ids.unionByName(named).distinct()
    ids = stored(ids, "ids")
    zero = F.lit(0).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), zero.alias("key_a"), zero.alias("key_b"), "conv_id", "n_convs", zero.alias("words"),
        F.lit(None).cast("bigint").alias("from_a"), F.lit(None).cast("bigint").alias("from_b"),
    )
    nodes = steps.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max("from_a").alias("from_a"), F.max("from_b").alias("from_b"),
    )
    nodes = stored(nodes.unionByName(root), "nodes")
    up = [(F.col("depth") - 1).alias("depth"), F.col("from_a").alias("key_a"), F.col("from_b").alias("key_b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("children"))
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("from_a"), F.col("key_b").alias("from_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    tree = nodes.join(children, KEY, "left").join(above, ["depth", "from_a", "from_b"], "left").select(
        *KEY, "conv_id", "parent_conv_id", "n_convs", F.coalesce("children", zero).alias("children"),
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
        .alias("parent"),
        F.when(F.col("children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    tree = stored(tree, "tree")
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])

    turnless = ids.join(steps.where("depth = 1"), "conv_id", "left_anti").select(
        F.lit(0).alias("depth"), zero.alias("key_a"), zero.alias("key_b"), "conv_id"
    )
    ends = steps.where("is_last").select(*KEY, "conv_id").unionByName(turnless)
    digests = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_digests, ENDS_SCHEMA)
    return tree.drop("n_leaves", "saved_tokens").join(sums, "node").join(digests, KEY, "left").select(
        "conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs",
        F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
