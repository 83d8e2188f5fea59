"""Nearest vectors along space-filling curves: the curve itself, recall, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import curve_search


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[range(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = curve_search.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_most_true_neighbours_are_found(spark, monkeypatch):
    """Vectors in loose groups, split over several ranges and blocks."""
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 150)
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    vectors = {i: centres[i % 40] + random.normal(size=16) / 4 for i in range(3000)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()],
                                  "vec_id long, embedding array<double>")
    rows = curve_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10).collect()
    points, found = np.array(list(vectors.values())), {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
        assert r.score == pytest.approx(points[r.query_id] @ points[r.vec_id])
    right = 0
    for q in range(0, 3000, 20):
        assert [rank for rank, _ in sorted(found[q])] == list(range(1, 11))
        scores = points @ points[q]
        scores[q] = -np.inf
        right += len({i for _, i in found[q]} & set(np.argsort(-scores)[:10].tolist()))
    assert right >= 0.9 * len(rows)


def test_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(100)] + [(3, [1.0, 2.0]), (200, [5.0, 5.0]), (201, [0.0, 0.0]),
            (202, None), (203, [1.0, None]), (204, [float("nan"), 1.0]), (None, [1.0, 1.0]), (220, [1.0] * 3)]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows],
                                  "vec_id long, embedding array<double>, id string")
    got = {}
    for r in curve_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 3).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    want = {q: [(1, 200, 15.0), (2, 1 if q == 0 else 0, 5.0), (3, 2 if q == 0 else 1, 5.0)]
            for q in range(0, 100, 20)}
    assert {q: sorted(m) for q, m in got.items()} == want | {200: [(1, 0, 15.0), (2, 1, 15.0), (3, 2, 15.0)]}
    assert curve_search.nearest_vectors(frame.where("false"), F.col("vec_id") % 20 == 0).isEmpty()
