"""Top-k search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlake.llm import top_k as module
from revlake.llm.top_k import SortedLists, top_k


@pytest.mark.parametrize("blocks", [False, True])
def test_same_as_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(module, "CANDIDATES", 90)
        monkeypatch.setattr(module, "QUERIES", 7)
    rng = np.random.default_rng(3)
    vectors = {k: rng.normal(size=6).round(1 + k % 2).tolist() for k in range(400)}
    for k in range(300, 340):
        vectors[k] = vectors[k - 300]
    vectors |= {400: None, 410: [1.0, None, 0.0, 0.0, 0.0, 0.0], 420: [math.nan] * 6, 430: [math.inf] * 6, 440: [],
                450: [0.0] * 6, 460: [1.0, 2.0], 470: [2.0, 1.0], 480: [1.0]}
    frame = spark.createDataFrame([(k, v, 1) for k, v in vectors.items()], "vec_id long, embedding array<double>, block int")
    found = {}
    for r in top_k(frame.repartition(3), F.col("vec_id") % 10 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    real = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    for q in (k for k in real if k % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(real[q], v)), k) for k, v in real.items() if k != q and len(v) == len(real[q]))
        assert found.pop(q, {}) == {n: (k, -s) for n, (s, k) in enumerate(scores[:5], 1)}
    assert not found


def test_stops_early():
    vectors = np.zeros((5000, 2), np.int64)
    vectors[:, 0] = np.arange(5000)
    lists = SortedLists(np.arange(5000), vectors)
    lists.vectors[:4000] = 10**6  # never looked at: the bound rules these rows out
    ids, scores = lists.best(-1, np.array([1, 0]), 3)
    assert ids.tolist() == [4999, 4998, 4997] and scores.tolist() == [4999, 4998, 4997]


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
