import os

import numpy as np

from flatreg.llm import neighbours


def exact(ids, vectors, asked, k=5):
    """Brute force: the k nearest of each asked id."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    out = {}
    for q in asked:
        at = int(np.flatnonzero(ids == q)[0])
        scores = (vectors * vectors[at]).sum(axis=1) / (norms * norms[at])
        scores[ids == q] = -np.inf
        out[q] = [(int(ids[i]), float(scores[i])) for i in np.lexsort((ids, -scores))[:k]]
    return out


def test_recall_and_scores_against_brute_force(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    want = exact(ids, vectors, [i for i in ids.tolist() if i % 50 == 0])
    assert {r.query_id for r in found} == set(want)
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in found)
    assert hits >= 0.9 * 5 * len(want)
    scores = {(q, i): s for q, near in want.items() for i, s in near}
    assert all(abs(r.score - scores.get((r.query_id, r.vec_id), r.score)) < 1e-12 for r in found)


def test_unusable_vectors_ties_and_copies(spark):
    rows = [(0, [1.0, 0.0]), (50, None), (100, [0.0, 0.0]), (150, [None, 1.0]), (200, [float("nan"), 1.0]), (250, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    rows += [(i, [2.0, 0.0]) for i in range(9, 0, -1)] + [(5, [2.0, 0.0]), (11, [0.0, 3.0])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<double>, score double")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, i, i, 1.0) for i in range(1, 6)]


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 0.0), (2, 2, -1.0)]
    assert neighbours.nearest_neighbours(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0
    assert neighbours.nearest_neighbours(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


def test_vectors_of_different_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 2.0, 0.0]), (4, [5.0]), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (1, 0), (2, 3), (3, 2)}
