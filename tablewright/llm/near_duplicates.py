"""Documents that share most of their word shingles, joined through partition signatures.

Sets are sorted into bands of sizes, so that similar sets lie in the same or in neighbouring
bands.  Two similar sets of a band pair differ in at most k shingles.  Cut the domain of all
shingles into n > k partitions: the two then agree in at least n - k of them.  Each partition's
content becomes a signature, and sets that share one are candidates.  A partition may be empty in
both sets and then says nothing; n leaves room for the usual number of those, and a set with more
is signed again under another cut of the domain.

Candidates are compared by their whole shingle sets.  Equal sets count as one from the start.
First all candidates of a signature meet one pivot, and those still apart another one, for as long as
that joins many.  This gathers near copies without pairing them.  Then sets are compared that share a
signature but no component yet: pair by pair where few share it, else in blocks of sets.  Two blocks
give no more links than it takes to join their components, so links grow with the sets, and none
between components is lost.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.joins import broadcast_if_small
from tablewright.llm.kept import keeps_nothing
from tablewright.llm.word_hashes import WordHasher, mixed
from tablewright.operators import connected_components
from tablewright.session import ensure_checkpoint_dir, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Up to so many sets with one signature are paired one by one; more are compared in blocks.
PAIRED_SETS = 8
BLOCK_SETS = 256
BLOCK_BYTES = 2 << 20
# So many cells count the shingles of a block at most; each takes eight bytes for a moment.
COUNTED_CELLS = 1 << 20
# Pivots go on while they join at least this share of the sets.
PIVOTS_JOIN = 0.02
CUTS = 6
SIGNATURES_AT_ONCE = 500_000
SHINGLE_BYTES = 6

SET_SCHEMA = "doc_id BIGINT, _text_key BIGINT, n_shingles BIGINT, node BIGINT"
SIGNATURE_SCHEMA = "signature BIGINT, node BIGINT"


def shingle_set(hasher: WordHasher, text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes = hasher.hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    rolled = np.full(len(hashes) - words + 1, words, np.uint64)
    for i in range(words):
        rolled = mixed(rolled + hashes[i : len(hashes) - words + 1 + i])
    rolled.sort()
    new = np.ones(len(rolled), bool)
    np.not_equal(rolled[1:], rolled[:-1], out=new[1:])
    return rolled[new]


def node_of(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    whole = mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(whole.view(np.int64)[0])


def _with_sums(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles, and the sum of the mixed ones before each."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mixed(shingles), out=sums[1:])
    return shingles, sums


@dataclass
class Signer:
    """Signatures of shingle sets for a least similarity in per cent."""

    percent: int
    starts: list[int] = field(default_factory=lambda: [1])

    def band(self, size: int) -> int:
        """The band of a set size; sets of sizes a <= b <= 100 a / percent are at most one apart."""
        while self.starts[-1] <= size:
            self.starts.append(100 * self.starts[-1] // self.percent + 1)
        return bisect_right(self.starts, size) - 1

    def partitions(self, band: int) -> tuple[int, int]:
        """How many partitions sets of ``band`` and the one below are cut into, and in how many of
        them two similar sets agree at least; (0, 0) if only equal sets are similar enough."""
        while len(self.starts) < band + 2:
            self.band(self.starts[-1])
        largest, smallest = self.starts[band + 1] - 1, self.starts[max(0, band - 1)]
        apart = 2 * largest * (100 - self.percent) // (100 + self.percent)
        if not apart:
            return 0, 0
        agree = 1 + int(1.5 * (apart + 1) * exp(-smallest / (apart + 1)))
        return apart + agree, agree

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """All signatures of a set: for its own band and for pairs with the next one."""
        own, out, moved = self.band(len(shingles)), [], []
        for band in (own, own + 1):
            n, agree = self.partitions(band)
            if not n:
                continue
            # The first 32 bits with which each partition but the first begins.
            starts = ((np.arange(1, n, dtype=np.uint64) << np.uint64(32)) + np.uint64(n - 1)) // np.uint64(n)
            for cut in range(CUTS):
                if cut == len(moved):  # both bands cut the same shingles
                    moved.append(_with_sums(shingles if not cut else np.sort(mixed(shingles + np.uint64(cut)))))
                places, sums = moved[cut]
                edges = np.zeros(n + 1, np.int64)
                edges[1:-1], edges[-1] = np.searchsorted(places, starts << np.uint64(32)), len(places)
                key = np.arange(n, dtype=np.uint64) + np.uint64((band * CUTS + cut) << 32)
                at_edges = sums[edges]
                signed = mixed(at_edges[1:] - at_edges[:-1] + mixed(key))
                filled = edges[1:] > edges[:-1]
                last = cut == CUTS - 1
                out.append(signed if last else signed[filled])
                if n - np.count_nonzero(filled) < agree:
                    break  # similar sets agree in a partition that holds something
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


@lru_cache(maxsize=4)
def _signer(percent: int) -> Signer:
    return Signer(percent)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``_text_key``, which tells apart rows that repeat an id or have none."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("_text_key"))


def _first_row() -> list[Column]:
    """``_first_id`` and ``_first_key`` of a group's row with the smallest id, or of one without id."""
    first_key = F.coalesce(F.min_by("_text_key", "doc_id"), F.min("_text_key"))
    return [F.min("doc_id").alias("_first_id"), first_key.alias("_first_key")]


def _is_first() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_text_key") == F.col("_first_key"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``_text_key``, set size and node (NULL for an empty set) of each document."""

    @keeps_nothing
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, nodes = [], []
            for text in batch["text"]:
                shingles = shingle_set(hasher, text.as_py(), words)
                sizes.append(len(shingles))
                nodes.append(node_of(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "_text_key", "n_shingles", "node"],
            )

    return _keyed(docs).mapInArrow(sized, SET_SCHEMA)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row per signature and set; a task signs equal sets once."""

    @keeps_nothing
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, signer = WordHasher(), _signer(percent)
        seen, held, nodes, size = set(), [], [], 0

        def rows() -> pa.RecordBatch:
            repeated = np.repeat(np.array(nodes, np.int64), [len(s) for s in held])
            found = np.concatenate(held).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(repeated)], ["signature", "node"])

        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(hasher, text.as_py(), words)
                if not len(shingles) or (node := node_of(shingles)) in seen:
                    continue
                seen.add(node)
                held.append(signer.signatures(shingles))
                nodes.append(node)
                size += len(held[-1])
                if size >= SIGNATURES_AT_ONCE:
                    yield rows()
                    held, nodes, size = [], [], 0
        if held:
            yield rows()

    return docs.select("text").mapInArrow(signed, SIGNATURE_SCHEMA)


@keeps_nothing
def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature, those whose signature has several nodes.

    Signatures of the same nodes say the same, so each is replaced by a number for its nodes.  The last
    row of a batch is looked at again with the next one, so a signature may run over any number of
    them; such a one stays as it is, and its rows may come out more than once."""
    last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        signatures = np.concatenate([last[0], batch["signature"].to_numpy()])
        nodes = np.concatenate([last[1], batch["node"].to_numpy()])
        first, last = signatures[:1], (signatures[-1:], nodes[-1:])
        several = _in_runs(signatures[1:] == signatures[:-1])
        signatures, nodes = signatures[several], nodes[several]
        order = np.lexsort((nodes, signatures))
        signatures, nodes = signatures[order], nodes[order]
        new = np.ones(len(nodes), bool)
        new[1:] = (signatures[1:] != signatures[:-1]) | (nodes[1:] != nodes[:-1])
        signatures, nodes = signatures[new], nodes[new]
        keep = _in_runs(signatures[1:] == signatures[:-1])
        signatures, nodes = signatures[keep], nodes[keep]
        if len(nodes):
            starts = np.flatnonzero(np.concatenate([[True], signatures[1:] != signatures[:-1]]))
            sizes = np.diff(starts, append=len(nodes))
            alike = np.add.reduceat(mixed(nodes.view(np.uint64)), starts) + sizes.astype(np.uint64)
            whole = (signatures != first) & (signatures != last[0])
            signatures = np.where(whole, np.repeat(mixed(alike).view(np.int64), sizes), signatures)
        yield pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(nodes)], ["signature", "node"])


def _in_runs(same: np.ndarray) -> np.ndarray:
    """Positions of rows that equal a neighbour; ``same`` compares each row but the first with the one before."""
    near = np.zeros(len(same) + 1, bool)
    near[1:] = same
    near[:-1] |= same
    return np.flatnonzero(near)


def _whole_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The shingles (48 bits each) of the ``chosen`` documents, by ``node``."""

    @keeps_nothing
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            nodes, packed = [], []
            for node, text in zip(batch["node"], batch["text"], strict=True):
                if node in seen:  # rows may repeat both id and text
                    continue
                seen.add(node)
                shingles = shingle_set(hasher, text, words)
                cut = (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)
                nodes.append(node)
                packed.append(cut[:, :SHINGLE_BYTES].tobytes())
            yield pd.DataFrame({"node": np.array(nodes, np.int64), "shingles": packed})

    texts = _keyed(docs).join(chosen, _is_first()).select("node", "text")
    return texts.mapInPandas(listed, "node BIGINT, shingles BINARY")


def _unpacked(shingles: bytes | pa.Buffer) -> np.ndarray:
    wide = np.zeros((memoryview(shingles).nbytes // SHINGLE_BYTES, 8), np.uint8)
    wide[:, :SHINGLE_BYTES] = np.frombuffer(shingles, np.uint8).reshape(-1, SHINGLE_BYTES)
    return wide.view("<u8").ravel()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _linked(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, each with its component, those whose sets are similar enough."""
    columns = ["a", "b", "component_a", "component_b"]

    @keeps_nothing
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [
                _similar(_unpacked(a.as_buffer()), _unpacked(b.as_buffer()), percent)
                for a, b in zip(batch["of_a"], batch["of_b"], strict=True)
            ]
            yield batch.select(columns).filter(pa.array(similar, pa.bool_()))

    of = lambda side: whole.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    met = pairs.select(*columns).join(of("b"), "b").join(of("a"), "a")
    return met.select(*columns, "of_a", "of_b").mapInArrow(
        compared, "a BIGINT, b BIGINT, component_a BIGINT, component_b BIGINT"
    )


def _as_edges(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Pairs as edges to a value named like ``a``, which ``a`` carries too."""
    return pairs.select(F.col(b).alias("node"), F.col(a).alias("value")).unionByName(
        pairs.select(F.col(a).alias("node"), F.col(a).alias("value"))
    )


def _joined(links: DataFrame) -> DataFrame:
    """What the components of ``links`` become: ``component`` and ``whole``, the smallest it is linked with."""
    edges = _as_edges(links, "component_a", "component_b")
    found = connected_components(edges.select("node").distinct(), edges)
    return found.select(F.col("node").alias("component"), F.col("component").alias("whole"))


def _linked_in_blocks(rest: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links between different components of sets that share signatures with many others.

    Sets connected through such signatures form a region.  It is dealt into blocks - a component
    that fills blocks of its own never meets itself - and every two blocks meet in one row."""
    spots = rest.select("node", "component").distinct()
    least = rest.groupBy("signature").agg(F.min("node").alias("a"))
    pairs = rest.join(least, "signature").select("a", F.col("node").alias("b")).distinct().checkpoint()
    # Each set joins the smallest it met; only those few are then joined further.
    tops = pairs.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("top")).checkpoint()
    top_of = lambda side: tops.select(F.col("node").alias(side), F.col("top").alias(f"top_{side}"))
    across = pairs.join(top_of("a"), "a").join(top_of("b"), "b").where("top_a != top_b")
    across = across.select(F.col("top_a").alias("a"), F.col("top_b").alias("b")).distinct()
    joined = connected_components(tops.select(F.col("top").alias("node")).distinct(), _as_edges(across))
    regions = tops.join(joined.withColumnRenamed("node", "top"), "top").select("node", "component")
    spots = spots.join(regions.withColumnRenamed("component", "region"), "node")
    # A set fills part of a block by its number and by its bytes.  0 stands for all components that
    # share blocks.
    spots = spots.join(whole.select("node", F.length("shingles").alias("bytes")), "node")
    filled = F.sum(F.greatest(F.lit(1 / BLOCK_SETS), F.col("bytes") / BLOCK_BYTES))
    large = F.when(F.col("filled") > 1, F.col("component")).otherwise(F.lit(0))
    sizes = spots.groupBy("region", "component").agg(filled.alias("filled")).withColumn("large", large)
    totals = sizes.groupBy("region", "large").agg(F.ceil(F.sum("filled")).alias("blocks"))
    dealt = sizes.join(totals, ["region", "large"]).drop("filled")
    number = F.pmod(F.xxhash64(F.when(F.col("large") == 0, F.col("component")).otherwise(F.col("node"))), "blocks")
    blocks = (
        spots.join(dealt, ["region", "component"])
        .join(whole, "node")
        .groupBy("region", "large", number.alias("number"))
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("component").alias("components"),
             F.collect_list("shingles").alias("sets"))
        .withColumn("block", F.xxhash64("large", "number"))
    )
    one = blocks.select("region", *[F.col(c).alias(f"{c}_a") for c in ("block", "large", "nodes", "components", "sets")])
    other = blocks.select("region", *[F.col(c).alias(f"{c}_b") for c in ("block", "large", "nodes", "components", "sets")])
    met = one.join(other, "region").where("block_a <= block_b AND (large_a = 0 OR large_a != large_b)")

    @keeps_nothing
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            for row in range(len(batch)):  # one pair of blocks is unpacked at a time
                a, b = ([_unpacked(s.as_buffer()) for s in column[c][row].values] for c in ("sets_a", "sets_b"))
                of_a, of_b, nodes_a, nodes_b = (
                    np.array(column[c][row].values) for c in ("components_a", "components_b", "nodes_a", "nodes_b")
                )
                found = []
                for i, j in np.argwhere((of_a[:, None] != of_b) & _may_link(a, b, percent)):
                    if of_a[i] != of_b[j] and _similar(a[i], b[j], percent):
                        found.append((nodes_a[i], nodes_b[j]))
                        old, new = of_b[j], of_a[i]  # one component from now on
                        of_a[of_a == old] = of_b[of_b == old] = new
                links = np.array(found, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return met.select("nodes_a", "components_a", "sets_a", "nodes_b", "components_b", "sets_b").mapInArrow(
        compared, "a BIGINT, b BIGINT"
    )


def _may_link(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """False where two sets surely share too little.

    Shingles are counted in a few thousand cells; the product of two sets' counts is at least the
    number of shingles they share."""
    size_a, size_b = np.array([len(s) for s in a]), np.array([len(s) for s in b])
    most = (COUNTED_CELLS // max(len(a), len(b))).bit_length() - 1
    cells = 1 << min(15, max(12, (8 * int(np.median(size_a))).bit_length()), max(10, most))

    def counts(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), sizes) * cells
        at = rows + (np.concatenate(sets) & np.uint64(cells - 1)).astype(np.int64)
        return np.bincount(at, minlength=len(sets) * cells).reshape(len(sets), cells).astype(np.float32)

    common = counts(a, size_a) @ counts(b, size_b).T
    return common * (100 + percent) >= percent * (size_a[:, None] + size_b) - 1


def _grouped(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each document with its ``component`` (NULL without shingles), and each component's first row."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    ensure_checkpoint_dir(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sets = stored(_sets(docs, words), "sets")
    sorted_rows = _signatures(docs, words, percent).repartition("signature").sortWithinPartitions("signature")
    shared = sorted_rows.mapInArrow(_shared, SIGNATURE_SCHEMA)
    members = stored(shared.groupBy("signature", "node").agg(F.count(F.lit(1)).alias("times")), "members")
    nodes = stored(members.select("node").distinct(), "nodes")
    one_each = sets.join(broadcast_if_small(nodes), "node").groupBy("node").agg(*_first_row())
    whole = stored(_whole_sets(docs, broadcast_if_small(stored(one_each, "chosen")), words), "whole")

    rest, links, joins = members.withColumn("component", F.col("node")), [], True
    least_joined = PIVOTS_JOIN * nodes.count()
    while joins:
        turn = len(links)
        # Sets of a signature are compared with one of them, another one each time.
        drawn = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn)))
        pivots = rest.groupBy("signature").agg(drawn.alias("pivot"))
        met = rest.join(pivots, "signature").where("component != pivot.component").groupBy(
            "pivot", F.col("node").alias("b"), F.col("component").alias("component_b")
        ).agg(F.sum("times").alias("count"))
        # Of several pivots a set takes the one it shares most signatures with.
        best = met.groupBy("b", "component_b").agg(F.max(F.struct("count", "pivot")).alias("best"))
        pairs = best.select(
            F.col("best.pivot.node").alias("a"), F.col("best.pivot.component").alias("component_a"), "b", "component_b"
        )
        links.append(stored(_linked(pairs, whole, percent), f"links-{turn}"))
        joins = links[-1].count() > least_joined
        placed = rest.join(_joined(links[-1]), "component", "left").select(
            "signature", "node", "times", F.coalesce("whole", "component").alias("component")
        )
        sizes = placed.groupBy("signature").agg(
            F.count(F.lit(1)).alias("size"), F.min("component").alias("least"), F.max("component").alias("most")
        )
        apart = sizes.where("least < most").select("signature", "size")
        rest = stored(placed.join(apart, "signature"), f"rest-{turn}")
    few = rest.where(F.col("size") <= PAIRED_SETS)
    one = few.select("signature", F.col("node").alias("a"), F.col("component").alias("component_a"))
    other = few.select("signature", F.col("node").alias("b"), F.col("component").alias("component_b"))
    pairs = one.join(other, "signature").where("a < b AND component_a != component_b").drop("signature").distinct()
    links.append(stored(_linked(pairs, whole, percent), "pair-links"))
    in_blocks = _linked_in_blocks(rest.where(F.col("size") > PAIRED_SETS), whole, percent)
    links.append(stored(in_blocks, "block-links"))
    found = links[0].select("a", "b")
    for more in links[1:]:
        found = found.unionByName(more.select("a", "b"))
    labels = connected_components(nodes, _as_edges(found))

    grouped = sets.join(labels, "node", "left").select(
        "doc_id", "_text_key", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    grouped = stored(grouped, "grouped")
    first_rows = grouped.where("component IS NOT NULL").groupBy("component").agg(*_first_row())
    return grouped, stored(first_rows, "first-rows")


def components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is linked with.

    Two documents link when their sets of ``words``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` per cent.  A text without words, or NULL, has no shingle
    and links with nothing.  Rows that repeat a ``doc_id`` are documents of their own."""
    grouped, first_rows = _grouped(docs, words, percent)
    return grouped.join(first_rows, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("_first_id", "doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest ``doc_id``.

    Texts without words all stay."""
    folder = new_run_dir(docs.sparkSession, "near-duplicates-dropped")
    grouped, first_rows = _grouped(docs, words, percent)
    grouped.join(first_rows, "component").groupBy("doc_id", "_text_key").agg(
        F.max(_is_first()).alias("kept"), F.count(F.lit(1)).alias("rows")
    ).where("NOT kept OR rows > 1").write.parquet(folder)
    marks = docs.sparkSession.read.parquet(folder).select(
        F.col("doc_id").alias("_first_id"), F.col("_text_key").alias("_first_key"), "kept"
    )
    # The row travels as one column, so its names cannot clash with those of the join.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("_text_key"))
    single = rows.join(broadcast_if_small(marks), _is_first(), "left_anti")
    repeated = marks.where("kept")
    if repeated.isEmpty():
        return single.select("row.*")
    # Of rows that repeat both id and text, one stays.
    again = rows.join(broadcast_if_small(repeated), _is_first(), "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id", "_text_key"])).select("row.*")
