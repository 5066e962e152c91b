"""Exact search for the largest inner products, by ball trees over shards of the vectors.

Each shard's vectors stand in a ball tree. The product of a query with any vector of a ball is at
most ``q . centre + |q| * radius``; balls are visited from the highest such bound and skipped once
the bound is below the query's current k-th score. That score starts from the k-th score which the
query has reached in its first shard, so the other shards share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import is_usable, matrix
from tidemark.session import cut_lineage, ship_package

FOUND = "query_id long, vec_id long, score double"


class Ball:
    """A node of the tree: rows ``start`` to ``end`` of the reordered vectors, and what encloses them."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray, start: int, end: int, leaf: int):
        self.start, self.end = start, end
        own = vectors[order[start:end]]
        self.centre = own.mean(0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max()))
        self.children: list[Ball] = []
        if end - start > leaf and self.radius > 0:
            widest, half = int(np.ptp(own, axis=0).argmax()), (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own[:, widest], half)]
            self.children = [Ball(vectors, order, start, start + half, leaf), Ball(vectors, order, start + half, end, leaf)]


class BallTree:
    """Vectors of one shard; ids settle ties (the smaller wins). An id may have several vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        order = np.arange(len(ids))
        self.root = Ball(vectors, order, 0, len(ids), leaf)
        self.ids, self.vectors = ids[order], vectors[order]
        self.repeated = len(np.unique(ids)) < len(ids)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best ``k`` ids that reach its ``floor``, its own id left out.

        Places without such an id have score ``-inf``.
        """
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        norms = np.sqrt((queries**2).sum(1))

        def bound(ball: Ball, rows: np.ndarray) -> np.ndarray:
            top = queries[rows] @ ball.centre + norms[rows] * ball.radius
            return top + 1e-9 * (1 + np.abs(top) + norms[rows] * np.abs(ball.centre).max())  # above rounding errors

        def visit(ball: Ball, rows: np.ndarray, top: np.ndarray) -> None:
            rows = rows[top >= np.maximum(best[rows, -1], floor[rows])]
            if not len(rows):
                return
            if ball.children:
                tops = [(bound(child, rows), child) for child in ball.children]
                for top, child in sorted(tops, key=lambda x: -x[0].mean()):
                    visit(child, rows, top)
                return
            scores = queries[rows] @ self.vectors[ball.start : ball.end].T
            own = np.broadcast_to(self.ids[ball.start : ball.end], scores.shape)
            scores = np.where((own == ids[rows, None]) | (scores < floor[rows, None]), -np.inf, scores)
            better = scores.max(1) >= best[rows, -1]
            rows, scores, own = rows[better], scores[better], own[better]
            scores, own = np.concatenate([best[rows], scores], 1), np.concatenate([found[rows], own], 1)
            if self.repeated:  # only an id's best score stays
                order = np.lexsort((-scores, own))
                scores, own = np.take_along_axis(scores, order, 1), np.take_along_axis(own, order, 1)
                scores[:, 1:][own[:, 1:] == own[:, :-1]] = -np.inf
            order = np.lexsort((own, -scores))[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(own, order, 1)

        rows = np.arange(len(ids))
        visit(self.root, rows, bound(self.root, rows))
        return found, best


def _search_shards(k: int, block: int = 512):
    """Read partitions in which each shard's vectors stand before the queries sent to it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                rows = batch.slice(a, b - a)
                if not len(rows):
                    continue
                if shards[a] != shard:
                    shard, parts, tree = shards[a], [], None
                ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"))
                if not is_query[a]:
                    parts.append((ids, vectors))
                    continue
                if not parts:
                    continue
                tree = tree or BallTree(*(np.concatenate(x) for x in zip(*parts)))
                floor = rows.column("floor").to_numpy()
                for at in range(0, len(ids), block):
                    now = slice(at, at + block)
                    found, scores = tree.search(ids[now], vectors[now], floor[now], k)
                    hit = np.isfinite(scores)
                    queries = np.broadcast_to(ids[now, None], hit.shape)
                    yield pa.record_batch([queries[hit], found[hit], scores[hit]], ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 8192) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``id`` and ``vector`` (numbers whose products doubles hold
    exactly, such as small integers). A query is not compared with the vector of its own id, nor
    with vectors of another length. Ties go to the smaller id; with fewer than ``k`` vectors all are
    returned. An id that stands in several rows is searched and found once; if its vectors differ, the
    highest product of any of them counts. Vectors that are null, empty or hold a null or non-finite component take no part, nor do
    rows without an id.
    Every query meets every shard; what crosses the network is the vectors once and the queries once
    per shard.
    """
    ship_package(vectors.sparkSession)
    prepared = [df.select("id", F.col("vector").cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & is_usable(F.col("vector"))) for df in (vectors, queries)]
    rows, asked = (df.withColumn("length", F.size("vector")) for df in (prepared[0], prepared[1].distinct()))
    shards = rows.count() // shard_rows + 1
    number = lambda part: F.col("length").cast("long") * shards + part
    stored = rows.select(number(F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"), F.lit(False).alias("is_query"), "id", "vector", F.lit(0.0).alias("floor"))
    first = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards))

    def search(sent: DataFrame) -> DataFrame:
        met = stored.union(sent.select("shard", F.lit(True), "id", "vector", "floor"))
        return met.repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(_search_shards(k), FOUND)

    start = cut_lineage(search(asked.select(number(first).alias("shard"), "id", "vector", F.lit(float("-inf")).alias("floor"))))
    pairs = lambda hits: hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    reached = pairs(start).groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("reached"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda x: x != first)
    sent = asked.join(reached, "id", "left").select("id", "vector", F.coalesce("reached", F.lit(float("-inf"))).alias("floor"), "length", F.explode(others).alias("part"))
    found = pairs(start.union(search(sent.withColumn("shard", number(F.col("part"))))))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
