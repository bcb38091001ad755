"""The small golden corpus: every filter of the model and decade flows fires.

The counts are inconsistent on purpose (lower orders are separate inputs), so
lookups miss, counts are 0 and one score exceeds 1.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexigram.functions.parsing import word_count
from lexigram.operators import decades as D
from lexigram.operators import model as M
from lexigram.operators.counts import corpus_total, ngram_counts

GOLDEN = [
    ("a", 1990, 6), ("a", 2001, 4), ("b", 1990, 8), ("c", 1990, 5), ("d", 1990, 2),
    ("e", 1990, 2), ("z", 1990, 0),
    ("a b", 1990, 4), ("a b", 1999, 1), ("a b", 2001, 1), ("b c", 1990, 3), ("b d", 1990, 1),
    ("b e", 2001, 1), ("c a", 1990, 1), ("d b", 1995, 2), ("b z", 1990, 0),
    ("a b c", 1990, 2), ("a b c", 2001, 1), ("a b d", 1990, 1), ("a b e", 2001, 1),
    ("b c a", 1990, 1), ("c a b", 1990, 5), ("a b x", 1990, 1), ("a b z", 1990, 1),
    ("d b c", 1990, 0),
]


@pytest.fixture()
def records(spark):
    df = spark.createDataFrame(GOLDEN, "ngram string, year int, match_count bigint")
    return df.withColumn("gram_order", word_count(F.col("ngram")))


def counts(records):
    return ngram_counts(records, 1), ngram_counts(records, 2), ngram_counts(records, 3)


def as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_corpus_total(records):
    uni, _, _ = counts(records)
    assert corpus_total(uni).collect()[0]["c0"] == 27


@pytest.mark.parametrize(
    "c1_word, expected",
    [
        ("w2", {("a", "b", "c"): (0.446533342, 1), ("a", "b", "d"): (0.144173980, 2),
                ("a", "b", "e"): (0.144173980, 3), ("b", "c", "a"): (0.307314467, 1),
                ("d", "b", "c"): (0.159473078, 1)}),
        ("w3", {("a", "b", "c"): (0.493356113, 1), ("a", "b", "d"): (0.231713831, 2),
                ("a", "b", "e"): (0.231713831, 3), ("b", "c", "a"): (0.283970507, 1),
                ("d", "b", "c"): (0.238750922, 1)}),
    ],
)
def test_model_both_lookups(records, c1_word, expected):
    uni, bi, tri = counts(records)
    rows = M.trigram_model(uni, bi, tri, c1_word=c1_word).collect()
    got = {(r.w1, r.w2, r.w3): (round(r.probability, 9), r.rank) for r in rows}
    assert got == expected


def test_collapse_ties_keeps_smallest_word(records):
    uni, bi, tri = counts(records)
    rows = M.trigram_model(uni, bi, tri, c1_word="w3", keep_ties=False).collect()
    got = {(r.w1, r.w2, r.w3): r.rank for r in rows}
    assert got == {("a", "b", "c"): 1, ("a", "b", "d"): 2, ("b", "c", "a"): 1, ("d", "b", "c"): 1}


def test_dropped_trigrams_reasons(records):
    uni, bi, tri = counts(records)
    got = as_dict(M.dropped_trigrams(uni, bi, tri), ["w1", "w2", "w3"], "reason")
    assert got == {
        ("a", "b", "x"): "no_suffix",
        ("a", "b", "z"): "no_suffix",
        ("c", "a", "b"): "out_of_range",
    }


def test_weights_are_in_range(records):
    uni, bi, tri = counts(records)
    feats = M.trigram_features(tri, bi, uni, corpus_total(uni))
    for r in M.trigram_probabilities(feats).collect():
        assert 0.5 <= r.k3 < 1 and 0.5 <= r.k2 < 1


def test_decade_statistics(records):
    stats = D.decade_bigram_stats(D.decade_pair_counts(records))
    got = {(r.decade, r.w1, r.w2): (r.pair_count, r.left_count, r.right_count, r.decade_total)
           for r in stats.collect()}
    assert got == {
        (199, "a", "b"): (5, 5, 7, 12), (199, "b", "c"): (3, 4, 3, 12), (199, "b", "d"): (1, 4, 1, 12),
        (199, "b", "z"): (0, 4, 0, 12), (199, "c", "a"): (1, 1, 1, 12), (199, "d", "b"): (2, 2, 7, 12),
        (200, "a", "b"): (1, 1, 1, 2), (200, "b", "e"): (1, 1, 1, 2),
    }
    pairs = D.decade_pair_counts(records)
    assert D.word_bigram_index(pairs).count() == 16
    assert D.decade_stats_long(stats, D.decade_totals(pairs)).count() == 26
    assert D.decades(pairs).count() == 2


def test_decade_cube_levels_match_separate_aggregates(records):
    pairs = D.decade_pair_counts(records)
    cube = D.decade_cube(pairs)
    left = {(r.decade, r.w1): r.left_count for r in D.left_counts(pairs).collect()}
    right = {(r.decade, r.w2): r.right_count for r in D.right_counts(pairs).collect()}
    totals = {r.decade: r.decade_total for r in D.decade_totals(pairs).collect()}
    got = cube.collect()
    assert {(r.decade, r.w1): r.cnt for r in got if r.level == "left"} == left
    assert {(r.decade, r.w2): r.cnt for r in got if r.level == "right"} == right
    assert {r.decade: r.cnt for r in got if r.level == "decade"} == totals
    assert sum(1 for r in got if r.level == "pair") == pairs.count()


def test_pmi_formula(records):
    import math

    stats = D.decade_bigram_stats(D.decade_pair_counts(records))
    got = {(r.decade, r.w1, r.w2): (r.pmi, r.npmi) for r in D.decade_pmi(stats).collect()}
    assert (199, "b", "z") not in got
    pmi, npmi = got[(199, "a", "b")]
    assert math.isclose(pmi, math.log(5 * 12 / (5 * 7)))
    assert math.isclose(npmi, pmi / -math.log(5 / 12))
    assert got[(200, "a", "b")][0] == pytest.approx(math.log(1 * 2 / (1 * 1)))


def test_collocation_selection_matches_brute_force(spark):
    import math

    rows = [
        # decade, w1, w2, pair_count, left_count, right_count, decade_total
        (199, "a", "b", 40, 50, 45, 100),
        (199, "b", "c", 5, 30, 40, 100),
        (199, "c", "d", 1, 1, 1, 100),
        (199, "d", "e", 0, 3, 3, 100),
        (200, "x", "y", 7, 7, 7, 7),
        (200, "y", "z", 3, 10, 9, 20),
    ]
    stats = spark.createDataFrame(
        rows, "decade int, w1 string, w2 string, pair_count bigint, left_count bigint, "
              "right_count bigint, decade_total bigint")
    got = {(r.decade, r.w1, r.w2): (r.by_absolute, r.by_relative) for r in D.collocations(stats, 0.5, 0.2).collect()}
    scored = {}
    for d, w1, w2, p, left, right, total in rows:
        if p <= 0:
            continue
        pmi = math.log(p * total / (left * right))
        npmi = None if p == total else pmi / -math.log(p / total)
        scored[(d, w1, w2)] = npmi
    sums = {}
    for (d, _, _), v in scored.items():
        if v is not None:
            sums[d] = sums.get(d, 0.0) + v
    expected = {}
    for key, v in scored.items():
        if v is None:
            continue
        absolute = v >= 0.5
        relative = sums[key[0]] != 0 and v / sums[key[0]] >= 0.2
        if absolute or relative:
            expected[key] = (absolute, relative)
    assert got == expected


def test_flow_entry_points_from_records(records):
    from lexigram.plans.decade_flow import decade_stats_from_records
    from lexigram.plans.model_flow import trigram_model_from_records

    model = trigram_model_from_records(records, records, records)
    assert model.count() == 5
    assert decade_stats_from_records(records).count() == 8
