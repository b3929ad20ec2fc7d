"""Best threshold of early usage against a search over all values."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from revlake.plans.engagement.kpis import best_splits


def search(rows):
    best = None
    for t in sorted({x for x, _ in rows}):
        below, above = [c for x, c in rows if x < t], [c for x, c in rows if x >= t]
        if below and Fraction(sum(below), len(below)) > Fraction(sum(above), len(above)):
            apart = Fraction(sum(below), len(below)) - Fraction(sum(above), len(above))
            found = (len(below) * len(above) * apart**2, -t, len(below), sum(below) / len(below), len(above), sum(above) / len(above))
            best = max(best or found, found)
    return (-best[1], *best[2:]) if best else (None,) * 5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_search_over_all_values(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([0, 0, rng.randrange(30), rng.randrange(10**rng.randrange(1, 9))]), rng.randrange(4), rng.random() < 0.4)
            for _ in range(200)]
    found = {r.measure: tuple(r)[1:] for r in best_splits(spark.createDataFrame(rows, "a long, b long, churned boolean"), ["a", "b"]).collect()}
    assert found == {"a": search([(a, c) for a, _, c in rows]), "b": search([(b, c) for _, b, c in rows])}


def test_ties_take_the_lowest_and_no_split_gives_nulls(spark):
    # Thresholds 1 and 3 of "a" part the accounts equally well; churn never falls with "b".
    rows = [(0, 0, True), (1, 0, True), (1, 0, False), (3, 5, False), (0, 5, True), (3, 5, True)]
    found = {r.measure: tuple(r)[1:] for r in best_splits(spark.createDataFrame(rows, "a long, b long, churned boolean"), ["a", "b"]).collect()}
    assert found == {"a": search([(a, c) for a, _, c in rows]), "b": search([(b, c) for _, b, c in rows])}
    same = spark.createDataFrame([(7, True), (7, False)], "a long, churned boolean")
    assert [tuple(r) for r in best_splits(same, ["a"]).collect()] == [("a", *(None,) * 5)]
    assert [tuple(r) for r in best_splits(same.limit(0), ["a"]).collect()] == [("a", *(None,) * 5)]
