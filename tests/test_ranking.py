"""Ranks within contexts, also when one context dwarfs the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexigram.operators.model import rank_continuations


def test_large_context_with_an_extra_column(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=7).select(
        F.lit("a").alias("w1"),
        F.lit("b").alias("w2"),
        F.format_string("w%06d", "id").alias("w3"),
        ((F.col("id") % 97) / 100).alias("probability"),
        F.col("id").alias("extra"),
    )
    ranked = rank_continuations(rows).toPandas()
    expected = ranked.sort_values(["probability", "w3"], ascending=[False, True])
    assert list(expected["rank"]) == list(range(1, n + 1))
    assert (ranked["w3"].str[1:].astype(int) == ranked["extra"]).all()


def test_contexts_are_ranked_apart(spark):
    rows = [("a", "b", "x", 0.1), ("a", "b", "y", 0.2), ("c", "b", "x", 0.1), ("a", "b", "w", 0.1)]
    ranked = rank_continuations(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double"))
    assert {(r.w1, r.w3): r["rank"] for r in ranked.collect()} == {
        ("a", "y"): 1, ("a", "w"): 2, ("a", "x"): 3, ("c", "x"): 1
    }
