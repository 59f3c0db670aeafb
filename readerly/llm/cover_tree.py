"""Exact search for the largest inner products with two cover trees.

Queries and data are both indexed by a cover tree. A pair of nodes bounds every
score between them by the product of their centres and their covering radii; the
pair is passed over when that bound is below the worst kth score of all queries
in the query node. Data that could tie with a kth score is always visited, so
results do not depend on the shape of the trees.

Spark deals the data out; each task searches its own rows and passes on no more
than k rows for each query, and the final ranking reduces those. Queries come in
blocks of bounded size, one pass over the data for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Points of a leaf. Few queries share one, so that its worst kth score says something about each.
QUERY_LEAF = 16
DATA_LEAF = 64
FANOUT = 16
COMPARED_AT_ONCE = 512
# Components of the queries broadcast at once: 32 MB.
VALUES_AT_ONCE = 1 << 22
ROWS_AT_ONCE = 1 << 14
# Products of 64-bit floats are exact up to here; longer vectors are multiplied as Python integers.
EXACT_BELOW = 2.0**52
NONE_YET = -(2**63)


class CoverTree:
    """Balls in breadth-first order, so that all balls of a frontier are bounded at once.

    Ball i has centre ``centres[i]`` and radius ``radii[i]``, covers the points
    ``rows[starts[i]:ends[i]]`` and holds the balls ``first[i]`` to ``last[i]``. The
    centres of one level lie at least half the parent's radius apart, and go on
    until they cover its points or number ``FANOUT``.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        points = points.astype(float)
        self.rows = np.arange(len(points))
        centres, radii, first, last = [], [], [], []
        spans = [(0, len(points))]
        for start, end in spans:
            rows = self.rows[start:end]
            inside = points[rows]
            nearest = np.linalg.norm(inside - inside[0], axis=1)
            centres.append(inside[0])
            radii.append(nearest.max())
            first.append(len(spans))
            if end - start > leaf and radii[-1] > 0:
                owner, count = np.zeros(len(rows), np.int64), 1
                while nearest.max() > radii[-1] / 2 and count < FANOUT:
                    distances = np.linalg.norm(inside - inside[nearest.argmax()], axis=1)
                    closer = distances < nearest
                    nearest, owner, count = np.where(closer, distances, nearest), np.where(closer, count, owner), count + 1
                self.rows[start:end] = rows[np.argsort(owner, kind="stable")]
                bounds = start + np.concatenate([[0], np.bincount(owner).cumsum()])
                spans += [(int(a), int(b)) for a, b in zip(bounds, bounds[1:]) if a < b]
            last.append(len(spans))
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.lengths = np.linalg.norm(self.centres, axis=1)
        self.first, self.last = np.array(first), np.array(last)
        self.starts, self.ends = np.array(spans).T

    def rows_of(self, balls: np.ndarray) -> np.ndarray:
        return np.concatenate([self.rows[s:e] for s, e in zip(self.starts[balls], self.ends[balls])])


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; those beyond 64 bits become the nearest 64-bit integer."""
    longest = np.linalg.norm(left.astype(float), axis=1).max() * np.linalg.norm(right.astype(float), axis=1).max()
    if longest < EXACT_BELOW:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return np.clip(products, -(2**63), 2**63 - 1).astype(np.int64)


class Search:
    """The k best data rows so far for each query, by score and then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.tree = CoverTree(vectors, QUERY_LEAF)
        self.best = np.full((len(ids), k), NONE_YET)
        self.best_ids = np.full((len(ids), k), 2**63 - 1)

    def visit(self, data_ids: np.ndarray, data: np.ndarray) -> None:
        """Search one block of data."""
        tree = CoverTree(data, DATA_LEAF)
        pairs = [(0, np.array([0]))]
        while pairs:
            query, balls = pairs.pop()
            balls = self._promising(query, tree, balls)
            inner = tree.first[balls] < tree.last[balls]
            inside = [np.arange(tree.first[b], tree.last[b]) for b in balls[inner]]
            balls = np.concatenate([balls[~inner], *inside])
            own = range(self.tree.first[query], self.tree.last[query])
            if len(balls) and (own or inside):
                pairs += [(q, balls) for q in own or (query,)]
            elif len(balls):
                self._leaves(query, tree, balls, data_ids, data)

    def _promising(self, query: int, tree: CoverTree, balls: np.ndarray) -> np.ndarray:
        """The balls that may hold a score as good as the worst kth score of the query ball, best first."""
        own, reach = self.tree, tree.lengths[balls] + tree.radii[balls]
        bounds = tree.centres[balls] @ own.centres[query] + own.lengths[query] * tree.radii[balls] + own.radii[query] * reach
        bounds += 1 + 1e-9 * (own.lengths[query] + own.radii[query]) * reach
        worst = self.best[own.rows[own.starts[query] : own.ends[query]], -1].min()
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] >= worst]
        return balls[order]

    def _leaves(self, query: int, tree: CoverTree, balls: np.ndarray, data_ids: np.ndarray, data: np.ndarray) -> None:
        """Compare the points of leaves, a few hundred at a time, while they can still matter."""
        queries = self.tree.rows[self.tree.starts[query] : self.tree.ends[query]]
        while len(balls := self._promising(query, tree, balls)):
            sizes = tree.ends[balls] - tree.starts[balls]
            upto = max(1, int(np.searchsorted(sizes.cumsum(), COMPARED_AT_ONCE)))
            rows = tree.rows_of(balls[:upto])
            self._compare(queries, data_ids[rows], data[rows])
            balls = balls[upto:]

    def _compare(self, rows: np.ndarray, data_ids: np.ndarray, data: np.ndarray) -> None:
        found = scores(self.vectors[rows], data)
        found[self.ids[rows][:, None] == data_ids[None, :]] = NONE_YET
        useful = (found >= self.best[rows, -1:]).any(axis=0)
        found, data_ids = found[:, useful], data_ids[useful]
        values = np.hstack([self.best[rows], found])
        ids = np.hstack([self.best_ids[rows], np.broadcast_to(data_ids, found.shape)])
        order = np.lexsort((ids, -1 - values))[:, : self.k]
        self.best[rows] = np.take_along_axis(values, order, axis=1)
        self.best_ids[rows] = np.take_along_axis(ids, order, axis=1)

    def results(self) -> Iterator[pa.RecordBatch]:
        query, at = np.nonzero(self.best > NONE_YET)
        columns = [self.ids[query], self.best_ids[query, at], self.best[query, at]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])


def scaled_vectors(frame: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``(id, v)`` with whole components ``floor(scale * x)``; rows with a missing or non-finite part are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return frame.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), scaled.alias("v")
    )


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    return ids, batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score)``: the k data rows with the largest inner product for each query.

    Both frames have ``id`` and an integer array ``v``; vectors of different lengths are
    not compared, nor is a query with data rows of its own id. Equal scores go to the
    smaller id. Fewer than k rows are returned where there are no more. Ids are
    taken to be unique; empty vectors and empty frames give no rows.
    """
    session = data.sparkSession
    data = data.where(F.size("v") > 0)
    found = session.createDataFrame([], "query_id long, id long, score long")
    for block in _blocks(queries.where(F.size("v") > 0)):
        shared = session.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = Search(*shared.value, k)
            for batch in batches:
                batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), search.vectors.shape[1]))
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    search.visit(*_arrays(batch.slice(at, ROWS_AT_ONCE)))
            yield from search.results()

        found = found.unionByName(data.select("id", "v").mapInArrow(searched, found.schema).checkpoint())
        shared.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of queries of one length, about ``VALUES_AT_ONCE`` components at a time."""
    held: dict[int, list] = {}
    values = 0
    for row in queries.toLocalIterator():
        held.setdefault(len(row.v), []).append(row)
        values += len(row.v)
        if values >= VALUES_AT_ONCE:
            yield from map(_block, held.values())
            held, values = {}, 0
    yield from map(_block, held.values())


def _block(rows: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r.id for r in rows]), np.array([r.v for r in rows], np.int64)
