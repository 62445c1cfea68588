"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected onto a few random Gaussian directions and indexed there by a
kd-tree.  The square of a projected distance is the square of the true distance times a
chi-square variable, so it says how likely a vector is to be nearer than those already
found.  A query first looks at the leaf nearest to it, which bounds the distance of its
neighbours and rules out leaves that lie too far away.  The vectors of the others are
verified in order of projected distance, until a chi-square test finds that one nearer than
the last of the best would have come already with the wanted confidence.

Nearness is the inner product.  With one more component, which brings all candidates to
the same length, the largest inner product is the smallest distance.

Candidates are dealt into blocks of bounded size, each with a tree of its own, and the
queries into chunks; each pair of a block and a chunk is one unit of work.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.tables import read_table
from barcast.llm.vectors import matrix, usable

NEIGHBOURS = 20
DIRECTIONS = 24  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.9
BLOCK_ROWS = 16384
CHUNK_QUERIES = 1024
LEAF_ROWS = 64
QUERIES_AT_ONCE = 128
VERIFIED_AT_ONCE = 256
# Inner products this close to the last place are computed again before they are ranked.
MARGIN = 1e-9


def chi_square_at_most(x: np.ndarray, freedom: int = DIRECTIONS) -> np.ndarray:
    """Probability that a chi-square variable of even ``freedom`` is at most ``x``."""
    half = np.minimum(np.asarray(x) / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` by leaf: halved at the median of the widest direction until a
    leaf holds at most ``LEAF_ROWS``."""
    leaves, unsplit = [], [np.arange(len(points))]
    while unsplit:
        rows = unsplit.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        middle = len(rows) // 2
        rows = rows[np.argpartition(points[rows, widest], middle)]
        unsplit += [rows[:middle], rows[middle:]]
    return leaves


class ProjectedIndex:
    """A kd-tree over the projections of a block of vectors.  ``verified`` counts the inner
    products that searches have computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, confidence: float = CONFIDENCE):
        self.confidence, self.verified = confidence, 0
        norms = (vectors**2).sum(axis=1)
        self.length = norms.max()
        self.directions = np.random.default_rng(7).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
        level = np.sqrt(np.maximum(0, self.length - norms))  # brings all to one length
        points = vectors @ self.directions[:-1] + level[:, None] * self.directions[-1]
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        self.sizes = np.array([len(leaf) for leaf in leaves])
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in leaves])

    def _may_be_nearer(self, projected: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether a vector within ``distance`` is still likely at a projected distance (both
        squared) or beyond it."""
        return chi_square_at_most(projected / np.maximum(distance, 1e-300)) < self.confidence

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries and of their nearest vectors, with the inner products; a
        query does not find its own id.  Every row tied for the last place is returned."""
        points = queries @ self.directions[:-1]
        lengths = (queries**2).sum(axis=1) + self.length
        own = self.ids == ids[:, None]
        products = np.full(own.shape, -np.inf)
        best = np.full((len(queries), k), -np.inf)

        def verify(rows: np.ndarray, found: np.ndarray) -> None:
            """Compute the products of the queries ``rows`` with the vectors ``found`` of each."""
            self.verified += found.size
            new = np.einsum("qd,qvd->qv", queries[rows], self.vectors[found])
            new[own[rows[:, None], found]] = -np.inf
            known = products[rows[:, None], found] > -np.inf
            products[rows[:, None], found] = new
            new[known] = -np.inf  # each vector takes one place only
            best[rows] = np.partition(np.hstack([best[rows], new]), -k, axis=1)[:, -k:]

        gaps = np.zeros((len(queries), len(self.sizes)))  # squared projected distance to each leaf
        for d in range(DIRECTIONS):
            p = points[:, [d]]
            gaps += np.maximum(np.maximum(self.low[:, d] - p, p - self.high[:, d]), 0) ** 2
        starts, nearest = np.cumsum(self.sizes) - self.sizes, gaps.argmin(axis=1)
        for leaf in np.unique(nearest):
            rows = np.flatnonzero(nearest == leaf)
            verify(rows, np.tile(np.arange(starts[leaf], starts[leaf] + self.sizes[leaf]), (len(rows), 1)))

        # Infinite while fewer than k are found, so that nothing is ruled out.
        reach = lengths - 2 * best.min(axis=1)
        opened = self._may_be_nearer(gaps, reach[:, None])
        opened[np.arange(len(queries)), nearest] = False
        projected = (points**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * points @ self.points.T
        projected[~np.repeat(opened, self.sizes, axis=1)] = np.inf
        order = projected.argsort(axis=1)
        searching = np.arange(len(queries))
        for done in range(0, len(self.ids), VERIFIED_AT_ONCE):
            searching = searching[np.isfinite(projected[searching, order[searching, done]])]
            following = np.maximum(projected[searching, order[searching, done]], 0)
            distance = lengths[searching] - 2 * best[searching].min(axis=1)
            searching = searching[self._may_be_nearer(following, distance)]
            if not searching.size:
                break
            verify(searching, order[searching, done : done + VERIFIED_AT_ONCE])
        last = best.min(axis=1)
        q, v = np.nonzero((products >= last[:, None] - MARGIN) & (products > -np.inf))
        return q, v, (queries[q] * self.vectors[v]).sum(axis=1)


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, ties to the smaller vec_id."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not block.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
    index = ProjectedIndex(block["vec_id"].to_numpy(), matrix(block["embedding"]))
    ids, vectors, found = queries["vec_id"].to_numpy(), matrix(queries["embedding"]), []
    for start in range(0, len(ids), QUERIES_AT_ONCE):
        own = ids[start : start + QUERIES_AT_ONCE]
        q, v, score = index.search(own, vectors[start : start + QUERIES_AT_ONCE], k)
        order = np.lexsort((index.ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < k
        found.append((own[q[best]], index.ids[v[best]], score[best]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``embeddings`` has vec_id and embedding; only ``is_query`` may use other columns.
    Candidates are all rows of as many dimensions but the query itself.  Vectors that are null, zero or
    not finite take no part.  Rows that repeat a vec_id count once.  Returns query_id,
    rank (from 1), vec_id and score, in double precision.
    """
    vectors = embeddings.where(usable(F.col("embedding"))).select(
        "vec_id", F.size("embedding").alias("size"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")
    )
    n, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    queries, vectors = vectors.where("asks").drop("asks"), vectors.drop("asks")
    blocks, chunks = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(n_queries / CHUNK_QUERIES))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return rows.select("*", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["size", "block", "chunk"]
    asked = dealt(queries, "chunk", chunks, "block", blocks).groupBy(*keys)
    given = dealt(vectors, "block", blocks, "chunk", chunks).groupBy(*keys)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(queries, block, k)

    found = asked.cogroup(given).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
    return found.where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the ``embeddings`` table."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
