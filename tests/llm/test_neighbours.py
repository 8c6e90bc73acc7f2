"""Recall and exact scores of the neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seiscat.llm.neighbours import nearest_neighbours


def brute_force(rows, is_query, nearest=20):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    best = {}
    for i, vector in zip(ids, vectors):
        if is_query(i):
            scores = (vectors * vector).sum(axis=1)
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:nearest]
            best[int(i)] = [(int(ids[k]), float(scores[k])) for k in order]
    return best


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    # Lengths differ, so the largest inner product isn't the smallest angle.
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    want = brute_force(rows, lambda i: i % 20 == 0)
    pairs = {(r.query_id, r.vec_id) for r in got}
    assert np.mean([(q, i) in pairs for q, best in want.items() for i, _ in best]) >= 0.9
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id], rtol=1e-12)
    assert all(len(own) == 20 and own == sorted(own) for own in by_query.values()) and by_query.keys() == want.keys()


@pytest.mark.parametrize("length", [1e-7, 1.0, 1e6])
def test_neighbours_do_not_depend_on_scale(spark, monkeypatch, length):
    # Cells that are never good enough send every query to all rows.
    monkeypatch.setattr("seiscat.llm.neighbours.SAMPLE_RECALL", 1.1)
    monkeypatch.setattr("seiscat.llm.neighbours.MOST_PROBES", 8)
    vectors = np.random.default_rng(2).normal(size=(400, 16)) * length
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q in sorted(want) for i, _ in want[q]]


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 0.0]) for i in range(30)] + [(40, [0.5, 0.0, 1.0])]
    odd = [(60, None), (80, []), (100, [0.0, 0.0, 0.0]), (120, [nan, 1.0, 1.0]), (140, [inf, 1.0, 1.0]), (160, [None, 1.0, 1.0]), (180, [1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    got = nearest_neighbours(docs, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(q, *best) for q in sorted(want) for best in want[q]]
    assert nearest_neighbours(docs.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert len(nearest_neighbours(docs.filter("vec_id in (0, 1, 2)"), F.col("vec_id") % 20 == 0).collect()) == 2
