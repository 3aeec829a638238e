"""Exact search for the highest inner products, with two cover trees searched together.

Vectors are packed into blocks of bounded size, each with its cover tree.  Every block of queries
meets every block of candidates in a task of its own.  There the two trees are walked together: a
pair of nodes is left out when even the best pair of vectors under it - bounded by the product of
the centres and both covering radii - scores less than the worst kth score of its queries.
Each meeting returns at most k rows a query, and those are ranked once more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import new_run_dir

BLOCK_VECTORS = 16_384
LEAF = 128
SCALE = 256

BLOCK_SCHEMA = "dims INT, block BIGINT, ids BINARY, vectors BINARY"
FOUND_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


class CoverTree:
    """Nodes over a reordered array of vectors: each covers a slice of it within its radius.

    Children of a node have centres from its own vectors, more than half its radius apart, and
    take the vectors within half the radius.  Where that would make too many small children, as
    with vectors that all lie far apart, a node has two instead: balls with half its vectors each,
    whose centres keep no such distance.  Nodes of at most LEAF vectors are leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.centres, self.radii, self.slices, self.children = [], [], [], []
        stack = [(0, len(ids), 0, None)]
        while stack:
            first, last, centre, parent = stack.pop()
            own = order[first:last]
            apart = np.linalg.norm(vectors[own] - vectors[centre], axis=1)
            node, radius = len(self.radii), float(apart.max())
            self.centres.append(vectors[centre])
            self.radii.append(radius)
            self.slices.append((first, last))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if last - first <= LEAF or radius == 0:
                continue
            groups, left = [], own
            while len(left):
                near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radius / 2
                groups.append(left[near])
                left = left[~near]
                if len(groups) * LEAF > 2 * len(own):
                    break  # too spread out for balls of half the radius
            if len(left):
                groups = self._halves(own, vectors)
            at = first
            for group in groups:
                order[at : at + len(group)] = group
                stack.append((at, at + len(group), group[0], node))
                at += len(group)
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.array(self.centres)
        self.radii = np.array(self.radii)
        self.norms = np.linalg.norm(self.centres, axis=1)

    @staticmethod
    def _halves(own: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        """Two balls round far apart vectors, each with the half that lies nearer to it."""
        a = np.linalg.norm(vectors[own] - vectors[own[0]], axis=1).argmax()
        to_a = np.linalg.norm(vectors[own] - vectors[own[a]], axis=1)
        to_b = np.linalg.norm(vectors[own] - vectors[own[to_a.argmax()]], axis=1)
        by_side = np.argsort(to_a - to_b, kind="stable")
        return [own[by_side[: len(own) // 2]], own[by_side[len(own) // 2 :]]]


def search_trees(queries: CoverTree, data: CoverTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query (in tree order) its k best scores and their ids, ties to the smaller id.

    Scores are -inf where there are fewer than k candidates; a query's own id is no candidate."""
    scores = np.full((len(queries.ids), k), -np.inf)
    found = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def bound(q: int, d: np.ndarray | int) -> np.ndarray:
        return (
            data.centres[d] @ queries.centres[q] + queries.radii[q] * data.norms[d]
            + data.radii[d] * (queries.norms[q] + queries.radii[q]) + 1e-3
        )

    ahead = [(-float(bound(0, 0)), 0, 0)]
    while ahead:
        best, q, d = heapq.heappop(ahead)
        first, last = queries.slices[q]
        if -best < scores[first:last, -1].min():
            continue
        if queries.children[q] and (not data.children[d] or queries.radii[q] >= data.radii[d]):
            for child in queries.children[q]:
                heapq.heappush(ahead, (-float(bound(child, d)), child, d))
        elif data.children[d]:
            worst = scores[first:last, -1].min()
            nodes = np.array(data.children[d])
            for node, most in zip(nodes.tolist(), bound(q, nodes).tolist(), strict=True):
                if most >= worst:
                    heapq.heappush(ahead, (-most, q, node))
        else:
            start, stop = data.slices[d]
            new = queries.vectors[first:last] @ data.vectors[start:stop].T
            ids = np.broadcast_to(data.ids[start:stop], new.shape)
            new[ids == queries.ids[first:last, None]] = -np.inf
            both = np.hstack([scores[first:last], new])
            names = np.hstack([found[first:last], ids])
            top = np.lexsort((names, -both), axis=1)[:, :k]
            scores[first:last] = np.take_along_axis(both, top, axis=1)
            found[first:last] = np.take_along_axis(names, top, axis=1)
    return scores, found


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(256 * x).

    Rows with a NULL id, a NULL or empty vector, or a NULL or non-finite component are left out; of
    rows that repeat an id, the one with the smallest vector stays."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite)
    scaled = F.transform(x, lambda v: F.floor(F.lit(SCALE) * v.cast("double")))
    return usable.select(F.col(id_col).alias("vec_id"), scaled.alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to BLOCK_VECTORS vectors of one length, packed within the tasks that read them."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}
        numbers: dict[int, int] = {}

        def block(dims: int) -> pd.DataFrame:
            rows = held.pop(dims)
            numbers[dims] = number = numbers.get(dims, -1) + 1
            ids = np.array([i for i, _ in rows], "<i8").tobytes()
            values = np.array([v for _, v in rows], "<i8").tobytes()
            return pd.DataFrame({
                "dims": [dims], "block": [(part << 32) + number], "ids": [ids], "vectors": [values]
            })

        part = 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for vec_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                rows = held.setdefault(len(vector), [])
                rows.append((vec_id, vector))
                if len(rows) >= BLOCK_VECTORS:
                    yield block(len(vector))
        for dims in list(held):
            yield block(dims)

    return vectors.withColumn("part", F.spark_partition_id()).mapInPandas(packed, BLOCK_SCHEMA)


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k highest integer inner products of each
    query with all other vectors of its length.  Both inputs have ``vec_id`` and ``vector``."""
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-blocks")
    _blocks(vectors).write.parquet(f"{folder}/data")
    _blocks(queries).write.parquet(f"{folder}/queries")
    data = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/data")
    asked = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/queries").select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")
    )

    def tree(ids: bytes, values: bytes, dims: int) -> CoverTree:
        return CoverTree(np.frombuffer(ids, "<i8"), np.frombuffer(values, "<i8").reshape(-1, dims).astype(float))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q = tree(row.query_ids, row.query_vectors, row.dims)
                scores, ids = search_trees(q, tree(row.ids, row.vectors, row.dims), k)
                real = np.isfinite(scores)
                yield pd.DataFrame({
                    "query_id": np.repeat(q.ids, k)[real.ravel()],
                    "vec_id": ids[real], "score": scores[real].astype(np.int64),
                })

    met = data.join(asked, "dims").repartition(F.col("block"), F.xxhash64("query_ids"))
    found = met.mapInPandas(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
