"""Nearest neighbours by cosine through low-dimensional projections and a kd-tree.

Vectors are scaled to length one and projected on a few Gaussian directions. For
two vectors, the squared distance of their projections over that of the vectors
follows a chi-squared distribution, whatever the data. A kd-tree over the
projections hands out neighbours of a query from near to far, and each is
verified on the original vectors. The search stops as soon as the next
projection is so far off that a vector nearer than the ones found would, by
chi-squared, be projected there with a probability of 1 - `confidence` at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
CONFIDENCE = 0.97
LEAF = 32
#: Vectors in one kd-tree, and queries searched by one task, at most on average.
TREE_ROWS = 50_000
QUERY_ROWS = 20_000


def chi_squared_quantile(share: float, free: int) -> float:
    """By Wilson and Hilferty's normal approximation of the cube root."""
    return free * (1 - 2 / (9 * free) + NormalDist().inv_cdf(share) * (2 / (9 * free)) ** 0.5) ** 3


class ProjectedTree:
    """A kd-tree over projected unit vectors, kept as leaves with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(0).standard_normal((vectors.shape[1], DIRECTIONS))
        points = (vectors / self.norms[:, None]) @ self.directions
        self.leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= LEAF or not spread.any():
                self.leaves.append(rows)
                continue
            rows = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest, nearest first; ties go to the smaller id."""
        norm = np.sqrt((query * query).sum())
        point = (query / norm) @ self.directions
        gaps = np.maximum(0, np.maximum(self.low - point, point - self.high))
        bounds = (gaps * gaps).sum(axis=1)
        order = np.argsort(bounds, kind="stable")
        ids, scores = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 4
        while at < len(order):
            rows = np.concatenate([self.leaves[i] for i in order[at : at + step]])
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, step * 2 if step < 32 else step
            if at < len(order) and len(ids) == k and bounds[order[at]] > limit * max(0.0, 2 - 2 * scores[-1]) + 1e-12:
                break
        return ids, scores


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = CONFIDENCE, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The k nearest vectors to each query: query_id, rank from 1, vec_id and the cosine as score.

    Every vector is in an index and every query meets every index: both are
    dealt into blocks, and one task searches one block of queries in one block of
    vectors. Null or zero vectors, and those that hold nulls or other than finite
    numbers, take no part. Vectors of different lengths have no cosine, so each query
    finds those of its own length. Repeated rows count once; rows with the query's id are
    never its neighbours. Of equal vectors only the k + 1 smallest ids can be
    among the nearest, so a vector that fills much of the table is cut to those
    first without changing the result.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct().withColumn("length", F.size("v"))

    equal = Window.partitionBy("v").orderBy("id")
    kept = usable(vectors).withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth")
    asked = usable(queries)
    trees = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // TREE_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = kept.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).withColumn("part", every(groups))
    sought = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("tree", every(trees))
    limit = chi_squared_quantile(confidence, DIRECTIONS)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: np.array(t.column("v").combine_chunks().flatten().to_numpy(), dtype=np.float64).reshape(t.num_rows, -1)
        found: Iterator = ()
        if left.num_rows and right.num_rows:
            tree = ProjectedTree(left.column("id").to_numpy(), matrix(left))
            found = ((q, *tree.nearest(q, v, k, limit)) for q, v in zip(right.column("id").to_numpy(), matrix(right), strict=True))
        rows = [(int(q), int(i), float(s)) for q, ids, scores in found for i, s in zip(ids, scores, strict=True)]
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "vec_id": pa.array([r[1] for r in rows], pa.int64()), "score": pa.array([r[2] for r in rows], pa.float64())})

    found = indexed.groupBy("tree", "part", "length").cogroup(sought.groupBy("tree", "part", "length")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
