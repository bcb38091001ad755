"""How much weight trigram, bigram and unigram estimates deserve on given text.

The weights maximise the mean log of the blended estimate over all occurrences.
Equal triples of estimates are counted first, so that each pass of the fit reads one
row per distinct triple; a pass returns a handful of sums.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigram.operators.counts import corpus_total

ESTIMATES = ["p3", "p2", "p1"]
# Parts of a step that are tried in one pass, longest first.
STEPS = [4.0**-k for k in range(12)]


def _positive(counts: DataFrame, **names: str) -> DataFrame:
    """Counts above 0 with their columns renamed."""
    return counts.where("cnt > 0").select(*(F.col(old).alias(new) for old, new in names.items()))


def estimate_triples(occurrences: DataFrame, unigrams: DataFrame, bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """p3, p2, p1 and ``occurrences``: how often each triple of estimates applies.

    ``occurrences`` has w1, w2, w3 and their number.  Only those whose last word has a
    count are kept.  An estimate is 0 where a count is missing.  Word counts are added
    to pairs of words, of which there are far fewer than trigrams.
    """
    suffixes = (
        occurrences.select("w2", "w3").distinct()
        .join(_positive(unigrams, w1="w3", cnt="n1"), "w3")
        .join(_positive(unigrams, w1="w2", cnt="c1"), "w2", "left")
        .join(_positive(bigrams, w1="w2", w2="w3", cnt="n2"), ["w2", "w3"], "left")
        .withColumn("c0", corpus_total(unigrams).select("c0").scalar())
        .selectExpr("w2", "w3", "coalesce(n2 / c1, 0D) AS p2", "n1 / c0 AS p1")
    )
    seen = (
        occurrences.join(suffixes, ["w2", "w3"])
        .join(_positive(bigrams, w1="w1", w2="w2", cnt="c2"), ["w1", "w2"], "left")
        .join(_positive(trigrams, w1="w1", w2="w2", w3="w3", cnt="n3"), ["w1", "w2", "w3"], "left")
    )
    return seen.groupBy(F.expr("coalesce(n3 / c2, 0D)").alias("p3"), "p2", "p1").agg(F.sum("occurrences").alias("occurrences"))


def _blend(weights: np.ndarray) -> Column:
    return sum(F.lit(float(weight)) * F.col(name) for weight, name in zip(weights, ESTIMATES))


def _best_on_simplex(at: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """The weights, none negative and with sum 1, that maximise a concave quadratic model around ``at``, and the gain."""
    best, best_gain = at, 0.0
    for size in (1, 2, 3):
        for free in map(list, combinations(range(3), size)):
            # Stationary on the face where only the free weights are positive.
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = curve[np.ix_(free, free)], 0
            target = np.append((curve @ at - slope)[free], 1)
            found = np.zeros(3)
            found[free] = np.linalg.lstsq(system, target, rcond=None)[0][:size]
            step = found - at
            gain = slope @ step + step @ curve @ step / 2
            if found.min() >= 0 and abs(found.sum() - 1) < 1e-9 and gain > best_gain:
                best, best_gain = found, gain
    return best, best_gain


def fit_weights(triples: DataFrame, start: tuple[float, float, float] = (1 / 3, 1 / 3, 1 / 3), passes: int = 100) -> DataFrame:
    """One row: occurrences, the weights l3, l2, l1, and the mean log at these weights.

    ``triples`` is read twice per step, so it should be a stored table.  Each step solves
    a quadratic model of the mean log within the allowed weights and goes as far
    towards its solution as the mean log keeps rising.  The mean log is concave,
    so any positive ``start`` leads to the same weights.  Without occurrences the
    other columns are null.
    """
    spark, weights, names = triples.sparkSession, np.array(start), "occurrences bigint, l3 double, l2 double, l1 double, mean_log double"
    total = triples.agg(F.sum("occurrences")).first()[0]
    if not total:
        return spark.createDataFrame([(0, None, None, None, None)], names)
    share = F.col("occurrences") / F.lit(float(total))
    pairs = [(i, k) for i in range(3) for k in range(i, 3)]
    mean_log = triples.agg(F.sum(share * F.log(_blend(weights)))).first()[0]
    for _ in range(passes):
        scaled = [F.col(name) / _blend(weights) for name in ESTIMATES]
        sums = triples.agg(*(F.sum(share * s) for s in scaled), *(F.sum(share * scaled[i] * scaled[k]) for i, k in pairs)).first()
        curve = np.zeros((3, 3))
        for (i, k), value in zip(pairs, sums[3:]):
            curve[i, k] = curve[k, i] = -value
        aim, gain = _best_on_simplex(weights, np.array(sums[:3]), curve)
        if gain < 1e-14:
            break
        tried = [weights + part * (aim - weights) for part in STEPS]
        # The log of 0 is null in Spark: such weights rule out words that do occur.
        logs = triples.agg(*(F.sum(share * F.coalesce(F.log(_blend(w)), F.lit(float("-inf")))) for w in tried)).first()
        best = int(np.argmax(logs))
        if logs[best] <= mean_log:
            break
        weights, mean_log = tried[best], logs[best]
    return spark.createDataFrame([(total, *map(float, weights), mean_log)], names)
