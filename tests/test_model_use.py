"""Phrase completions and fitted interpolation weights against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from lexigram.operators.interpolation import estimate_triples, fit_weights

MODEL = "w1 string, w2 string, w3 string, probability double"


def by_expectation_maximisation(triples, rounds=20000):
    estimates, n = np.array([row[:3] for row in triples], float), np.array([row[3] for row in triples], float)
    weights = np.ones(3) / 3
    for _ in range(rounds):
        parts = estimates * weights
        weights = (n[:, None] * parts / parts.sum(1, keepdims=True)).sum(0) / n.sum()
    return weights, (n * np.log(estimates @ weights)).sum() / n.sum()


@pytest.mark.parametrize("start", [(1 / 3, 1 / 3, 1 / 3), (0.98, 0.01, 0.01)])
def test_weights_equal_expectation_maximisation(spark, start):
    draw = np.random.default_rng(4)
    mixed = [(*(draw.random(3) * (draw.random(3) < [0.3, 0.6, 1]) + [0, 0, 1e-6]), int(draw.integers(1, 50))) for _ in range(200)]
    # Here the bigram estimate never helps, so its weight is 0.
    useless = [(a, 0.1 * min(a, c), c, n) for a, _, c, n in mixed]
    for triples in (mixed, useless, [(0.0, 0.0, 0.5, 3)], [(3.0, 0.2, 0.5, 1)]):
        df = spark.createDataFrame([tuple(map(float, row[:3])) + (row[3],) for row in triples], "p3 double, p2 double, p1 double, occurrences bigint")
        row = fit_weights(df, start).first()
        weights, mean_log = by_expectation_maximisation(triples)
        assert row.occurrences == sum(t[3] for t in triples)
        assert np.allclose([row.l3, row.l2, row.l1], weights, rtol=1e-4, atol=1e-4 if weights.min() < 1e-3 else 0)
        assert math.isclose(row.mean_log, mean_log, rel_tol=1e-7) or row.mean_log > mean_log
    assert tuple(fit_weights(df.where("false"), start).first()) == (0, None, None, None, None)


def test_missing_counts_give_estimates_of_zero(spark):
    uni = spark.createDataFrame([("a", 4), ("b", 6), ("z", 0)], "w1 string, cnt bigint")
    bi = spark.createDataFrame([("a", "b", 2), ("b", "b", 0)], "w1 string, w2 string, cnt bigint")
    tri = spark.createDataFrame([("a", "b", "b", 4), ("a", "a", "b", 1)], "w1 string, w2 string, w3 string, cnt bigint")
    seen = [("a", "b", "b", 1), ("a", "a", "b", 2), ("z", "a", "b", 3), ("b", "y", "a", 4), ("a", "b", "z", 5), ("a", "b", "y", 6)]
    occurrences = spark.createDataFrame(seen, "w1 string, w2 string, w3 string, occurrences bigint")
    found = {(r.p3, r.p2, r.p1): r.occurrences for r in estimate_triples(occurrences, uni, bi, tri).collect()}
    assert found == {(2.0, 0.0, 0.6): 1, (0.0, 0.5, 0.6): 5, (0.0, 0.0, 0.4): 4}
