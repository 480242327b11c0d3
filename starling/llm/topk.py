"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are split into blocks. Each block keeps, per dimension, its vectors in order of that
component. A query reads these lists from the end that its own component favours, scores each
vector when it first appears, and stops once the best score that an unseen vector could have
is below its k-th result. The best of all blocks together are the exact answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 4096


class SortedLists:
    """The vectors of one block, and for each dimension their order by that component.

    Components are whole numbers. They are kept in the smallest float type that adds their
    products exactly."""

    def __init__(self, vectors: np.ndarray, largest_query: float = 0):
        largest = max(np.abs(vectors).max(initial=0), largest_query)
        exact = np.float32 if largest * largest * vectors.shape[1] < 2**24 else np.float64
        self.vectors = vectors.astype(exact)
        rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.orders = rising, rising[::-1]
        self.depths = np.unique(np.minimum(len(vectors), 64 * 2 ** np.arange(0, 40, 0.25)).astype(int))
        self.values = tuple(np.take_along_axis(self.vectors, o[self.depths - 1], axis=0) for o in self.orders)

    def search(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best vectors, without row ``skip``; ties go to lower rows.

        ``bounds`` has, for each depth, the best score of a vector that no list shows up to
        there. After the first read, the k-th score tells how deep the lists must be read; it
        can only rise, so one more read ends the search."""
        query = query.astype(self.vectors.dtype)
        up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        bounds = self.values[0][:, up] @ query[up] + self.values[1][:, down] @ query[down]
        rows, scores = self._read(self.depths[0], up, down, query, k, skip)
        if len(rows) < k or scores[-1] <= bounds[0]:
            enough = np.flatnonzero(bounds < scores[-1]) if len(rows) == k else []
            depth = self.depths[enough[0]] if len(enough) else len(self.vectors)
            rows, scores = self._read(depth, up, down, query, k, skip)
        return rows, scores

    def _read(self, depth: int, up, down, query, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Score the vectors that the lists show up to a depth, and keep the k best."""
        if depth * (len(up) + len(down)) < 2 * len(self.vectors) and depth < len(self.vectors):
            seen = np.zeros(len(self.vectors), bool)
            seen[self.orders[0][:depth, up]] = True
            seen[self.orders[1][:depth, down]] = True
            rows = np.flatnonzero(seen)
            scores = self.vectors[rows] @ query
        else:  # so deep, the lists show nearly every vector
            rows, scores = np.arange(len(self.vectors)), self.vectors @ query
        if skip >= 0:
            rows, scores = rows[rows != skip], scores[rows != skip]
        if len(rows) > k:
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            rows, scores = rows[near], scores[near]
        order = np.lexsort((rows, -scores))[:k]
        return rows[order], scores[order]


def scaled(column: str, scale: int = 64):
    """Components as whole numbers, floor(scale * x); NULL for a vector that is NULL or has a
    NULL, infinite or NaN component."""
    numbers = F.transform(F.col(column), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale).cast("double")))


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each query row the k other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows without a vector
    take no part, and a shorter vector counts as if filled with zeros. Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller vec_id. Every block of queries meets every
    block of vectors in a task of its own, so no task or broadcast grows with the table."""
    rows = vectors.where("vector is not null").select("vec_id", "vector")
    count, asked, width = rows.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    blocks, groups = -(-count // CANDIDATES_PER_BLOCK) or 1, -(-asked // QUERIES_PER_BLOCK) or 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    listed = rows.withColumns({"block": spread(blocks), "part": every(groups)})
    queries = rows.where(is_query).withColumns({"part": spread(groups), "block": every(blocks)})

    def matrix(frame: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(frame), width or 0))
        for i, v in enumerate(frame["vector"]):
            out[i, :len(v)] = v
        return out

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, found = left.sort_values("vec_id", kind="stable"), []
        if len(left) and len(right):
            ids, wanted = left["vec_id"].to_numpy(), matrix(right)
            lists = SortedLists(matrix(left), np.abs(wanted).max(initial=0))
            for query_id, query in zip(right["vec_id"], wanted):
                at = np.searchsorted(ids, query_id)
                own = at if at < len(ids) and ids[at] == query_id else -1
                best, scores = lists.search(query, k, own)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (listed.groupBy("part", "block").cogroup(queries.groupBy("part", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
