"""Hard negatives against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlake.llm import hard_negatives as module
from revlake.llm.hard_negatives import Block, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


def brute_force(rows, positives=5, negatives=3):
    real = {k: ([math.floor(256 * x) for x in v], label) for k, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (query, own) in real.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), k, label) for k, (v, label) in real.items()
                        if k != anchor and len(v) == len(query))
        for positive, liked, _ in [x for x in scored if x[2] == own][:positives]:
            near = [x for x in scored if x[2] != own and 50 * -positive <= 100 * -x[0] <= 95 * -positive][:negatives]
            found |= {(anchor, liked, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_same_as_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(module, "ROWS", 60)
        monkeypatch.setattr(module, "ANCHORS", 9)
        monkeypatch.setattr(module, "FIRST", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 6))
    rows = [(k, (centres[k % 4] + rng.normal(size=6) * rng.choice([0.3, 1, 3])).round(1).tolist(), int(k % 4 if rng.random() < .7 else 0))
            for k in range(400)]
    rows += [(400 + k, rows[k][1], rows[k + 1][2]) for k in range(30)]
    rows += [(500, None, 1), (510, [1.0] * 6, None), (520, [1.0, None] * 3, 1), (530, [math.nan] * 6, 1), (540, [math.inf] * 6, 2),
             (550, [], 2), (560, [0.0] * 6, 2), (561, [0.0] * 6, 1), (562, [0.0] * 6, 2), (570, [3.0, 4.0], 1), (571, [3.0, 4.0], 1),
             (572, [2.0, 3.0], 2), (580, [5.0], 3)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == brute_force(rows)


def test_scores_few_rows_in_full():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 8)) * 200).astype(np.int64)
    block = Block(np.arange(5000), np.zeros(5000, np.int64), vectors)
    query = vectors[17]
    scores = vectors @ query
    seen = sum(len(b.feasible(query, float(np.sqrt(query @ query)), int(np.sort(scores)[-5]))) for b in block.buckets)
    assert 5 <= seen < 2500
    (ids, best), = block.best(17, 0, True, query, [(module.LOWEST, module.HIGHEST)], 4)
    order = [k for k in np.lexsort((np.arange(5000), -scores)) if k != 17][:4]
    assert ids.tolist() == order and best.tolist() == scores[order].tolist()


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
