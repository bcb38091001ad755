"""Sketch-based summaries against exact answers computed by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexigram.operators import approx
from lexigram.plans import summaries
from lexigram.plans.corpus_jobs_sql import VOCABULARY_BY_DECADE_SQL
from lexigram.plans.model_flow_sql import TRIGRAM_COUNTS_SQL, UNIGRAM_COUNTS_SQL
from oracle import duckdb_frame


def test_misra_gries_bounds_on_skewed_weights(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]
    weights = rng.zipf(1.3, size=20000).clip(max=10**6)
    pdf = pd.DataFrame({"word": rng.choice(words, size=20000, p=None), "weight": weights})
    pdf.loc[:4000, "word"] = "hot"  # one word holds a large share of all rows
    df = spark.createDataFrame(pdf).repartition(6)
    c0 = int(pdf.weight.sum())
    truth = pdf.groupby("word").weight.sum()
    got = approx.heavy_hitters(df, support=0.01, error=0.002).toPandas().set_index("word").est_count
    must = set(truth[truth >= 0.01 * c0].index)
    assert must <= set(got.index)
    assert all(truth[w] >= (0.01 - 0.002) * c0 for w in got.index)
    assert all(abs(truth[w] - got[w]) <= 0.002 * c0 for w in got.index)
    assert got.index.is_unique


def test_top_words_bounds(spark, small_tables):
    uni = duckdb_frame(small_tables, UNIGRAM_COUNTS_SQL)
    c0 = uni.cnt.sum()
    truth = dict(zip(uni.w1, uni.cnt))
    got = summaries.approx_top_words_job(spark, small_tables).toPandas()
    assert set(uni[uni.cnt >= 0.001 * c0].w1) <= set(got.word)
    for word, est in zip(got.word, got.est_count):
        assert truth[word] >= 0.0009 * c0
        assert abs(truth[word] - est) <= 0.0001 * c0


def test_vocabulary_estimate_within_five_percent(spark, small_tables):
    exact = duckdb_frame(small_tables, VOCABULARY_BY_DECADE_SQL).set_index("decade")
    got = summaries.approx_vocabulary_by_decade_job(spark, small_tables).toPandas().set_index("decade")
    assert sorted(got.index) == sorted(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined.tokens == joined.tokens_exact).all()
    rel = (joined.words_estimate - joined.words).abs() / joined.words.clip(lower=1)
    assert (rel <= 0.05).all()


def test_quantile_ranks(spark, small_tables):
    values = np.sort(duckdb_frame(small_tables, TRIGRAM_COUNTS_SQL).cnt.to_numpy())
    n = len(values)
    got = summaries.approx_count_quantiles_job(spark, small_tables).toPandas()
    assert sorted(got.q) == [0.5, 0.9, 0.99, 0.999]
    for q, v in zip(got.q, got.value):
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        assert lo - 0.001 * n <= q * n <= hi + 0.001 * n


@pytest.mark.parametrize("rows", [[("a", 1990, 5), ("a", 1991, -5), ("b", 1990, 1)]])
def test_vocabulary_skips_words_whose_total_is_not_positive(spark, rows):
    df = spark.createDataFrame(rows, "ngram string, year int, match_count bigint").withColumn("gram_order", F.lit(1))
    got = approx.approx_vocabulary_by_decade(df).collect()
    assert [(r.decade, r.words_estimate, r.tokens) for r in got] == [(199, 1, 1)]
