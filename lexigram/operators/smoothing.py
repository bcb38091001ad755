"""A language model that can score any text.

Each estimate is mixed with that of the next shorter n-gram; the more different
words have followed a history, the more weight the shorter one gets (Witten-Bell
smoothing).  For every history, the probabilities of all words sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ["w1", "w2", "w3"]


def _with_history(counts: DataFrame, history: list[str]) -> DataFrame:
    """``counts`` with its history's total and the weight of the shorter n-gram.

    The totals are summed up before they are joined, so a history with very many
    continuations is never gathered in one task.
    """
    totals = counts.groupBy(*history).agg(F.sum("match_count").alias("total"), F.count(F.lit(1)).alias("followers"))
    weight = F.col("followers") / (F.col("total") + F.col("followers"))
    return counts.join(totals, history).withColumn("backoff", weight)


def _interpolated() -> Column:
    return ((F.col("match_count") + F.col("followers") * F.col("shorter")) / (F.col("total") + F.col("followers"))).alias("probability")


def backoff_model(trigrams: DataFrame, stage=lambda df: df) -> DataFrame:
    """Smoothed probabilities of all n-grams of one to three words in ``trigrams`` (w1, w2, w3, cnt).

    Columns: gram_order; w1, w2, w3, null beyond the order; match_count; probability
    of the last word after the others; backoff, the weight that those give to shorter
    n-grams, 0 for single words.  An unseen word after a history has ``backoff`` times
    its probability after the shorter history.  Shorter n-grams are counted where
    trigrams end in them; trigrams without a positive count are ignored.  ``stage``
    may store the three orders' estimates, each of which the next one reads.
    """
    tri = trigrams.where("cnt > 0").select(*WORDS, F.col("cnt").alias("match_count"))
    bi = stage(tri.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.sum("match_count").alias("match_count")))
    uni = bi.groupBy(F.col("w2").alias("w1")).agg(F.sum("match_count").alias("match_count"))
    total = bi.agg(F.sum("match_count").alias("total"))
    one = stage(uni.select("w1", "match_count", (F.col("match_count") / total.scalar()).alias("probability")))

    shorter = one.select(F.col("w1").alias("w2"), F.col("probability").alias("shorter"))
    two = _with_history(bi, ["w1"]).join(shorter, "w2")
    two = stage(two.select("w1", "w2", "match_count", _interpolated(), "backoff"))

    shorter = two.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("probability").alias("shorter"))
    three = _with_history(tri, ["w1", "w2"]).join(shorter, ["w2", "w3"])
    three = three.select(*WORDS, "match_count", _interpolated(), "backoff")

    orders = [one.withColumn("backoff", F.lit(0.0)), two, three]
    absent = F.lit(None).cast("string")
    one, two, three = (
        df.select(
            F.lit(n).alias("gram_order"),
            *(F.col(w) if w in WORDS[:n] else absent.alias(w) for w in WORDS),
            F.col("match_count").cast("bigint").alias("match_count"),
            "probability",
            "backoff",
        )
        for n, df in enumerate(orders, 1)
    )
    return one.unionByName(two).unionByName(three)


def smoothed_occurrences(occurrences: DataFrame, model: DataFrame) -> DataFrame:
    """``occurrences`` (w1, w2, w3 and others) with each trigram's probability under a ``backoff_model``.

    An unseen trigram falls back to its last two words and then to its last one.  The
    probability is null only if the last word itself is not in the model.
    """
    def order(n: int, names: list[str], *values: str) -> DataFrame:
        rows = model.where(F.col("gram_order") == n)
        return rows.select(*(F.col(w).alias(name) for w, name in zip(WORDS, names)), *(F.col(v).alias(f"{v}{n}") for v in values))

    pair_weight = order(3, WORDS, "backoff").groupBy("w1", "w2").agg(F.first("backoff3").alias("after_pair"))
    word_weight = order(2, ["w2", "_"], "backoff").groupBy("w2").agg(F.first("backoff2").alias("after_word"))
    scored = (
        occurrences.join(order(3, WORDS, "probability"), WORDS, "left")
        .join(order(2, ["w2", "w3"], "probability"), ["w2", "w3"], "left")
        .join(order(1, ["w3"], "probability"), "w3", "left")
        .join(pair_weight, ["w1", "w2"], "left")
        .join(word_weight, "w2", "left")
    )
    # A history that was never seen says nothing and passes the shorter estimate on.
    pair = F.coalesce("probability2", F.coalesce("after_word", F.lit(1.0)) * F.col("probability1"))
    probability = F.coalesce("probability3", F.coalesce("after_pair", F.lit(1.0)) * pair)
    return scored.select(*occurrences.columns, probability.alias("probability"))
