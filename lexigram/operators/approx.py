"""Approximate summaries in bounded memory: distinct counts, heavy hitters,
quantiles.

- Vocabulary size per decade uses Spark's HyperLogLog++ sketch
  (``approx_count_distinct``), merged across partitions.
- Frequent words use mergeable Misra-Gries summaries: every partition keeps
  at most ``k`` weighted counters, and summing the per-partition counters
  under-counts each word by at most W / (k + 1), W being the total weight.
  Only ``k`` rows per partition are shuffled, whatever the vocabulary size.
- Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigram.operators.counts import decade_records
from lexigram.session import ship_by_value

ship_by_value(__name__)

COUNTER_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("counter", T.LongType()),
])


def approx_vocabulary_by_decade(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """decade, words_estimate, tokens from 1-gram records with a year.

    The default relative standard deviation (0.5%) gives 2^16 registers per
    decade (about 50 KB of sketch per decade and task).  At small
    cardinalities the sketch is exact unless two words share a register;
    with that many registers such a collision is unlikely even for decades
    with only a few words, where a single collision would cost several
    percent.

    words_estimate estimates the number of words whose counts in the decade
    sum to more than 0; tokens is exact.  Counts are summed by word first, which
    reads the records once and leaves the sketch one row per word.
    """
    words = (
        decade_records(records.where(F.col("gram_order") == 1))
        .groupBy("decade", "ngram")
        .agg(F.sum("match_count").alias("m"))
    )
    present = F.when(F.col("m") > 0, F.col("ngram"))
    return words.groupBy("decade").agg(
        F.approx_count_distinct(present, rsd).alias("words_estimate"),
        F.sum("m").cast("bigint").alias("tokens"),
    )


def misra_gries(k: int):
    """A mapInPandas function keeping at most ``k`` weighted counters.

    Input batches have columns word, weight (weights > 0).  Whenever more
    than ``k`` counters exist, the (k+1)-th largest value is subtracted from
    every counter and counters that reach 0 are dropped.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            sums = batch.groupby("word", sort=False)["weight"].sum()
            counters = counters.add(sums, fill_value=0).astype("int64")
            if len(counters) > k:
                values = counters.to_numpy()
                cut = np.partition(values, len(values) - (k + 1))[len(values) - (k + 1)]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"word": counters.index.astype(object), "counter": counters.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(counts: DataFrame, support: float = 0.001, error: float = 0.00005) -> DataFrame:
    """word, est_count for every word holding at least ``support`` of the total.

    ``counts`` has one row per observation: word, weight.  Guarantees, with
    C0 the sum of all weights: every word with count >= support * C0 is
    returned; every returned word has count >= (support - error) * C0; every
    estimate is within error * C0 below the true count.  The per-partition
    counter budget k follows from the positive weight W and C0.
    """
    spark = counts.sparkSession
    totals = counts.agg(
        F.sum("weight").alias("c0"),
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("positive"),
    ).first()
    c0, positive = totals["c0"], totals["positive"]
    if not c0 or c0 <= 0 or not positive:
        return spark.createDataFrame([], "word string, est_count bigint")
    k = max(1, math.ceil(positive / (error * c0)))
    summaries = counts.where(F.col("weight") > 0).select("word", "weight").mapInPandas(
        misra_gries(k), COUNTER_SCHEMA
    )
    negatives = counts.where(F.col("weight") < 0).select("word", F.col("weight").alias("counter"))
    estimate = summaries.unionByName(negatives).groupBy("word").agg(F.sum("counter").alias("est_count"))
    threshold = (support - error) * c0
    return estimate.where(F.col("est_count") >= F.lit(threshold)).select(
        "word", F.col("est_count").cast("bigint").alias("est_count")
    )


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99, 0.999),
                     accuracy: int = 10000) -> DataFrame:
    """q, value for each requested probability (rank error at most n / accuracy)."""
    qs = [float(q) for q in probabilities]
    sketch = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    return sketch.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )
