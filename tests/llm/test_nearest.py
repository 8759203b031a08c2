"""Nearest vectors against brute force: recall, scores, ties and vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from membership_analytics.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 32))
    v = np.concatenate([centres[rng.integers(0, 20, 2000)] + 0.6 * rng.standard_normal((2000, 32)), rng.standard_normal((1000, 32))]).astype(np.float32).astype(float)
    v[100:140] = v[100]
    rows = [(i, x.tolist(), None) for i, x in enumerate(v)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cos = unit @ unit[q]
        cos[q] = -9
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - cos[i]) < 1e-12 for _, i, s in own)
        hits += sum(s >= np.sort(cos)[-5] - 1e-12 for _, _, s in own)
    assert hits >= 0.95 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100] == [101, 102, 103, 104, 105]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, [1e30, 1e30]), (10, [-1.0, 0.0]), (None, [1.0, 1.0])]
    found = nearest_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), F.lit(True)).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [1, 9, 10]
    assert {r.query_id for r in found} == {0, 1, 9, 10}
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
