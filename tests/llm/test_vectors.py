"""Vector search and near-duplicate vectors against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchscope.llm import vector_duplicates, vector_search

NAN, INF = float("nan"), float("inf")


def made_vectors(n=1500, size=16, seed=0):
    pick = np.random.default_rng(seed)
    points = pick.standard_normal((n, size))
    points[n // 2:n // 2 + 200] = points[0] + 0.05 * pick.standard_normal((200, size))
    points[-40:] = points[1]  # equal vectors
    points[-5:] = 3 * points[2]
    return points.astype("f4")


def table(spark, points):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(points)]
    rows += [(9001, None, 1), (9002, [0.0] * points.shape[1], 1), (None, points[0].tolist(), 1),
             (9003, [NAN] + [1.0] * (points.shape[1] - 1), 1), (9004, [1.0, 2.0], 1),
             (9100, [INF] + [1.0] * (points.shape[1] - 1), 1), (9101, [None, 1.0], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket int")


def recall(found, ids, points, queries, k=10):
    hits = total = 0
    for q in queries:
        exact = np.sqrt(((points.astype("f8") - points[ids == q][0].astype("f8")) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, exact)) if ids[j] != q][:k]
        mine = found[q]
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        for r in mine:
            assert r.score == pytest.approx(exact[ids == r.vec_id][0], abs=1e-12)
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(ids[order].tolist()))
        total += len(order)
    return hits / total


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    return found


def test_nearest_of_made_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 100)
    points = made_vectors()
    rows = vector_search.nearest(table(spark, points), F.col("vec_id") % 50 == 0).collect()
    found = by_query(rows)
    assert set(found) == set(range(0, len(points), 50))
    assert recall(found, np.arange(len(points)), points, found) > 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_tables(spark, scale):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale,
                                              "embeddings.parquet"))
    found = by_query(vector_search.nearest(vectors, F.col("vec_id") % 100 == 0).collect())
    rows = vectors.collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    assert len(found) == (ids % 100 == 0).sum()
    assert recall(found, ids, points, found) > 0.93


def test_isolated_vectors_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 300)
    pick = np.random.default_rng(4)
    points = np.repeat(pick.standard_normal((40, 16)), 50, axis=0)
    points += 0.01 * pick.standard_normal(points.shape)
    points[::100] = 3 * pick.standard_normal((20, 16))  # far from all clusters
    points[100] *= 50
    points = points.astype("f4")
    found = by_query(vector_search.nearest(table(spark, points), F.col("vec_id") % 50 == 0
                                           ).collect())
    assert {q: len(rows) for q, rows in found.items()} == dict.fromkeys(range(0, 2000, 50), 10)
    assert recall(found, np.arange(len(points)), points, found) > 0.98
    assert recall(found, np.arange(len(points)), points, [100]) == 1


def test_few_vectors(spark):
    few = table(spark, np.eye(3, dtype="f4"))
    found = by_query(vector_search.nearest(few, F.col("vec_id") == 0).collect())
    assert [r.vec_id for r in found[0]] == [1, 2]
    assert vector_search.nearest(few.limit(0), F.lit(True)).count() == 0


def test_near_duplicates(spark):
    points = made_vectors(size=64)
    rows = {r.vec_id: r for r in vector_duplicates.near_duplicates(table(spark, points)).collect()}
    unit = points / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(points))
    for _ in range(10):
        group = np.where(linked, group[None], len(points)).min(axis=1)
    wrong = sum(rows[i].n_links != linked[i].sum() - 1 for i in range(len(points)))
    assert wrong <= 3
    assert [rows[i].component_id for i in range(len(points))] == group.tolist()
    assert all(rows[i].kept == (rows[i].component_id == i) for i in range(len(points)))
    for odd in (9001, 9002, 9003, 9004, 9100, 9101):
        assert (rows[odd].n_links, rows[odd].component_id, rows[odd].kept) == (0, odd, True)
    assert rows[None].component_id is None
    assert vector_duplicates.near_duplicates(table(spark, points).limit(0)).count() == 0
