"""Smoothed probabilities, spellings and lookup corrections on made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lexigram.operators.comparisons import usage_drift
from lexigram.operators.smoothing import backoff_model, smoothed_occurrences
from lexigram.operators.spelling import spelling_variants

TRIGRAMS = [("a", "b", "c", 4), ("a", "b", "b", 1), ("b", "b", "c", 2), ("", "b", "a", 7), ("c", "a", "", 3), ("x", "y", "z", 0)]


def test_probabilities_after_any_history_sum_to_one(spark):
    model = backoff_model(spark.createDataFrame(TRIGRAMS, "w1 string, w2 string, w3 string, cnt bigint"))
    words = [r.w1 for r in model.where("gram_order = 1").collect()]
    assert sorted(words) == ["", "a", "b", "c"]
    histories = [(v, w) for v in [*words, "never seen"] for w in [*words, "never seen"]]
    asked = spark.createDataFrame([(*h, w) for h in histories for w in [*words, "new"]], "w1 string, w2 string, w3 string")
    sums = defaultdict(float)
    for r in smoothed_occurrences(asked, model).collect():
        assert (r.probability is None) == (r.w3 == "new")
        sums[r.w1, r.w2] += r.probability or 0
    assert len(sums) == len(histories)
    assert list(sums.values()) == pytest.approx([1.0] * len(sums))


def test_an_empty_corpus_gives_an_empty_model(spark):
    assert backoff_model(spark.createDataFrame([], "w1 string, w2 string, w3 string, cnt bigint")).count() == 0


def test_spellings_share_a_plain_form(spark):
    rows = [
        (190, "café", 3), (190, "cafe\u0301", 1), (191, "CAFE", 5), (190, "שָׁלוֹם", 2), (190, "שלום", 6), (191, "שלום", 1),
        (190, "ﬁn", 1), (190, "fin", 1), (190, "alone", 9), (191, "alone", 9), (190, "\u0301", 4), (190, "\u200d", 4),
        (190, "ΟΣ", 1), (190, "οσ", 3), (190, "ος", 5), (190, "", 2),
    ]
    found = spelling_variants(spark.createDataFrame(rows, "decade int, word string, match_count bigint")).collect()
    assert {(r.decade, r.word): (r.base_form, r.share) for r in found} == {
        (190, "café"): ("cafe", 0.75), (190, "cafe\u0301"): ("cafe", 0.25), (191, "CAFE"): ("cafe", 1.0),
        (190, "שָׁלוֹם"): ("שלום", 0.25), (190, "שלום"): ("שלום", 0.75), (191, "שלום"): ("שלום", 1.0),
        (190, "ﬁn"): ("fin", 0.5), (190, "fin"): ("fin", 0.5), (190, "ΟΣ"): ("οσ", 0.25), (190, "οσ"): ("οσ", 0.75),
    }


def test_drift_runs_from_no_change_to_nothing_in_common(spark):
    pairs = [(190, "a", "b", 2), (191, "a", "b", 6), (192, "a", "c", 1), (193, "d", "d", 1), (194, "d", "d", 0)]
    found = usage_drift(spark.createDataFrame(pairs, "decade int, w1 string, w2 string, pair_count bigint")).collect()
    assert {(r.word, r.decade): (r.weight, r.earlier_weight, r.drift) for r in found} == {
        ("a", 191): (6, 2, 0.0), ("b", 191): (6, 2, 0.0), ("a", 192): (1, 8, 1.0),
    }
