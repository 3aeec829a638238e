"""Exact copies of texts, through an extendible-hash index on shared files.

The index holds one entry per distinct text.  Its directory starts with one bucket for all hash
values; while a bucket holds too many entries, the directory doubles and the bucket splits by the
next leading bit of the hash.  Each bucket belongs to one task, which owns its range of hash values:
it merges the copies of a text into one entry and chains texts whose hashes collide, told apart by
the bytes of their SHA-256.  Every document then looks up its entry in its bucket.  Texts are read
once and never shuffled, and copies are counted before they are, so the size of a group does not matter.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.joins import broadcast_if_small
from tablewright.session import new_run_dir

BUCKET_ENTRIES = 1_000_000
MAX_DEPTH = 12
# So many rows at most stand for the copies of one text when its bucket's owner merges them.
COMBINED_ROWS = 64


def folded(text: Column) -> Column:
    """The text as compared: A-Z lower-cased, NULL as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)  # lower() is much faster there
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``prefix`` (the first MAX_DEPTH bits of a key), ``depth`` and ``bucket`` (its first ``depth``
    bits): the least depth at which the bucket holds at most ``bucket_entries`` entries.

    At most 2**MAX_DEPTH rows, whatever the data; buckets at the last depth may be larger."""
    held = entries.groupBy(_leading_bits(F.col("key"), F.lit(MAX_DEPTH)).alias("prefix")).count()
    levels = held.select(
        "prefix", "count", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")
    ).withColumn("bucket", F.expr(f"shiftright(prefix, {MAX_DEPTH} - depth)"))
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("count").alias("held")).where(
        (F.col("held") <= bucket_entries) | (F.col("depth") == MAX_DEPTH)
    )
    found = levels.join(F.broadcast(fitting), ["depth", "bucket"])
    return found.groupBy("prefix").agg(F.min(F.struct("depth", "bucket")).alias("b")).select(
        "prefix", "b.depth", "b.bucket"
    )


def _leading_bits(key: Column, depth: Column) -> Column:
    return F.call_function("shiftrightunsigned", key, (F.lit(64) - depth).cast("int"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (which places a text in the index) and ``text_sha256`` of every row."""
    texts = docs.select("doc_id", folded(F.col("text")).alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))


def in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Rows with a ``key``, and the ``depth`` and ``bucket`` that the directory assigns to it."""
    prefixed = rows.withColumn("prefix", _leading_bits(F.col("key"), F.lit(MAX_DEPTH)))
    return prefixed.join(F.broadcast(buckets), "prefix").drop("prefix")


def build_index(rows: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Write the index of stored ``fingerprints`` to ``folder``; returns its directory and its entries:
    ``depth``, ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (the largest ``doc_id``), ``group_size``.

    The copies of a text are first combined into at most COMBINED_ROWS rows, then each bucket goes to the
    one task that owns it, which chains different texts of the same key."""
    spark = rows.sparkSession
    directory(rows.select("key").distinct(), bucket_entries).write.parquet(f"{folder}/directory")
    buckets = spark.read.parquet(f"{folder}/directory")
    entry = ["depth", "bucket", "key", "text_sha256"]
    combined = (
        in_buckets(rows, buckets)
        .groupBy(*entry, F.pmod(F.xxhash64("doc_id"), F.lit(COMBINED_ROWS)).alias("part"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    (
        combined.repartition("depth", "bucket")
        .groupBy(*entry)
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .sortWithinPartitions(*entry)
        .write.parquet(f"{folder}/index")
    )
    return buckets, spark.read.parquet(f"{folder}/index")


def mark_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the largest ``doc_id`` stays.  Rows that repeat that id are one document: all of
    them say ``kept``.  Texts whose every ``doc_id`` is NULL have no ``keep_id`` and are kept."""
    folder = new_run_dir(docs.sparkSession, "exact-dedup")
    fingerprints(docs).write.parquet(f"{folder}/fingerprints")
    rows = docs.sparkSession.read.parquet(f"{folder}/fingerprints")
    buckets, index = build_index(rows, folder, bucket_entries)
    # Each row looks its text up in its own bucket.  Both sides are shuffled for this join alone, so a
    # hot text's rows can be split.
    return in_buckets(rows, buckets).join(index, ["depth", "bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns.

    Only the ids of dropped rows are joined with the texts: broadcast while they are few."""
    folder = new_run_dir(docs.sparkSession, "exact-dedup-marks")
    mark_copies(docs).select("doc_id", "text_sha256", "kept").groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")
    ).where("NOT kept OR rows > 1").write.parquet(folder)
    marks = docs.sparkSession.read.parquet(folder).select(
        F.col("doc_id").alias("marked_id"), F.col("text_sha256").alias("marked_sha256"), "kept"
    )
    # The row travels as one column, so its names cannot clash with those of the join.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(folded(F.col("text")), 256).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_sha256") == F.col("marked_sha256"))
    single = rows.join(broadcast_if_small(marks), same, "left_anti")
    # Of rows that repeat both id and text, one stays.
    repeated = rows.join(broadcast_if_small(marks.where("kept")), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text_sha256"])).select("row.*")
