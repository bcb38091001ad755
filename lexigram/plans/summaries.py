"""Sketch-based summaries of the corpus: cheap vocabulary sizes, frequent
words and count quantiles for corpora too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.operators import approx
from lexigram.operators.counts import ngram_counts
from lexigram.operators.records import ngram_records

# Frequent words: at least 0.1% of all tokens, estimates within 0.005%.
TOP_WORD_SUPPORT = 0.001
TOP_WORD_ERROR = 0.00005

# Trigram frequency quantiles of interest.
COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_vocabulary_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size and exact token volume per decade."""
    return approx.approx_vocabulary_by_decade(ngram_records(spark, tables_dir, orders=(1,)))


def approx_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of the 1-gram corpus from bounded-size summaries."""
    recs = ngram_records(spark, tables_dir, orders=(1,))
    obs = recs.select(F.col("ngram").alias("word"), F.col("match_count").alias("weight"))
    return approx.heavy_hitters(obs, TOP_WORD_SUPPORT, TOP_WORD_ERROR)


def approx_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of trigram frequency."""
    tri = ngram_counts(ngram_records(spark, tables_dir, orders=(3,)), 3)
    return approx.approx_quantiles(tri, "cnt", COUNT_QUANTILES)
