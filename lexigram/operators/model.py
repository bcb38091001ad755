"""The interpolated trigram language model, step by step.

Inputs are the three count tables (``w1[, w2[, w3]], cnt``).  Each lookup is
an inner equi-join against a table that holds one row per key, so a trigram
either finds its count or is dropped; a looked-up count of 0 counts as
missing, so no denominator is 0.  Unseen trigrams are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigram.functions.scoring import in_unit_range, probability, rank_key, weight
from lexigram.operators.counts import corpus_total

TRIGRAM_KEY = ["w1", "w2", "w3"]
CONTEXT = ["w1", "w2"]

# Reasons a trigram of the count table has no model row, in test order.
NO_SUFFIX = "no_suffix"
NO_WORD = "no_word"
NO_CONTEXT = "no_context"
NO_MIDDLE = "no_middle"
OUT_OF_RANGE = "out_of_range"


def _nonzero(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("cnt") != 0)


def trigram_base(trigrams: DataFrame, by=()) -> DataFrame:
    """Trigram counts as the start of the feature row: [by], w1, w2, w3, n3.

    ``by`` names extra grouping columns (for example ``("decade",)``) that
    every count table carries and every lookup must also match.
    """
    return trigrams.select(*by, *TRIGRAM_KEY, F.col("cnt").alias("n3"))


def with_suffix_count(tri: DataFrame, bigrams: DataFrame, by=()) -> DataFrame:
    """Add n2, the count of bigram (w2, w3)."""
    look = _nonzero(bigrams).select(
        *by, F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("cnt").alias("n2")
    )
    return tri.join(look, [*by, "w2", "w3"]).select(*by, *TRIGRAM_KEY, "n3", "n2")


def with_word_count(df: DataFrame, unigrams: DataFrame, by=()) -> DataFrame:
    """Add n1, the count of unigram w3."""
    look = _nonzero(unigrams).select(*by, F.col("w1").alias("w3"), F.col("cnt").alias("n1"))
    return df.join(look, [*by, "w3"]).select(*by, *TRIGRAM_KEY, "n3", "n2", "n1")


def with_context_count(df: DataFrame, bigrams: DataFrame, by=()) -> DataFrame:
    """Add c2, the count of bigram (w1, w2)."""
    look = _nonzero(bigrams).select(*by, "w1", "w2", F.col("cnt").alias("c2"))
    return df.join(look, [*by, *CONTEXT]).select(*by, *TRIGRAM_KEY, "n3", "n2", "n1", "c2")


def with_backoff_count(df: DataFrame, unigrams: DataFrame, c1_word: str = "w2", by=()) -> DataFrame:
    """Add c1, the bigram term's denominator: the count of ``c1_word``.

    ``"w2"`` gives c(w2), the denominator that makes N2/C1 an estimate of
    P(w3 | w2).  ``"w3"`` gives the variant that looks C1 up by the third word, where C1
    always equals N1.
    """
    if c1_word not in ("w2", "w3"):
        raise ValueError("c1_word must be 'w2' or 'w3'")
    look = _nonzero(unigrams).select(*by, F.col("w1").alias(c1_word), F.col("cnt").alias("c1"))
    return df.join(look, [*by, c1_word]).select(*by, *TRIGRAM_KEY, "n3", "n2", "n1", "c2", "c1")


def with_corpus_total(df: DataFrame, total: DataFrame, by=()) -> DataFrame:
    """Add c0, the corpus total (per ``by`` group when grouping).

    Without grouping the one-row total is a scalar subquery: evaluated once
    and inlined as a constant, so no join and no all-rows-to-one-task step.
    No total row gives an empty result.  With grouping, the totals hold one
    row per group and are joined on the group key.
    """
    if not by:
        return df.withColumn("c0", total.select("c0").scalar()).where(F.col("c0").isNotNull())
    return df.join(total.select(*by, "c0"), list(by))


def trigram_features(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame,
                     total: DataFrame, c1_word: str = "w2", by=()) -> DataFrame:
    """The full feature row [by], w1, w2, w3, n3, n2, n1, c2, c1, c0.

    Word counts are added to the much smaller bigram tables first, so trigrams
    are shuffled only on (w2, w3) and (w1, w2), never on a single frequent word.
    """
    suffix, context = bigram_lookups(bigrams, unigrams, c1_word, by, "inner")
    df = trigram_base(trigrams, by).join(suffix, [*by, "w2", "w3"]).join(context, [*by, *CONTEXT])
    df = df.select(*by, *TRIGRAM_KEY, "n3", "n2", "n1", "c2", _c1(c1_word).alias("c1"))
    return with_corpus_total(df, total, by)


def _c1(c1_word: str) -> Column:
    return F.col("n1") if c1_word == "w3" else F.col("middle")


def bigram_lookups(bigrams: DataFrame, unigrams: DataFrame, c1_word: str, by, how: str) -> tuple[DataFrame, DataFrame]:
    """What trigrams look up by (w2, w3), n2 and n1, and by (w1, w2), c2 and w2's count ``middle``.

    ``how`` is the join of bigrams with word counts: ``inner`` drops bigrams
    whose word has no count, ``left`` keeps them.
    """
    if c1_word not in ("w2", "w3"):
        raise ValueError("c1_word must be 'w2' or 'w3'")
    # Both lookups need the count of a bigram's second word, so that one shuffle serves both.
    last = _nonzero(unigrams).select(*by, F.col("w1").alias("w2"), F.col("cnt").alias("middle"))
    pairs = _nonzero(bigrams).select(*by, "w1", "w2", F.col("cnt").alias("c2"))
    counted = pairs.join(last, [*by, "w2"], how).select(*by, "w1", "w2", "c2", "middle")
    suffix = counted.select(
        *by, F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("c2").alias("n2"), F.col("middle").alias("n1")
    )
    return suffix, counted if c1_word == "w2" else pairs


def with_weights(features: DataFrame) -> DataFrame:
    """Add the interpolation weights k3 and k2."""
    return features.withColumn("k3", weight(F.col("n3"))).withColumn("k2", weight(F.col("n2")))


def with_probability(weighted: DataFrame) -> DataFrame:
    """Add the blended probability."""
    c = F.col
    return weighted.withColumn(
        "probability",
        probability(c("k3"), c("k2"), c("n3"), c("n2"), c("n1"), c("c2"), c("c1"), c("c0")),
    )


def keep_valid_probabilities(df: DataFrame) -> DataFrame:
    """Keep 0 <= probability <= 1; NaN, NULL and out-of-range rows are dropped."""
    return df.where(in_unit_range(F.col("probability")))


def trigram_probabilities(features: DataFrame, by=()) -> DataFrame:
    """[by], w1, w2, w3, k3, k2, probability for every in-range trigram."""
    scored = keep_valid_probabilities(with_probability(with_weights(features)))
    return scored.select(*by, *TRIGRAM_KEY, "k3", "k2", "probability")


def rank_continuations(model: DataFrame, context=CONTEXT) -> DataFrame:
    """Add rank: position within the context by rounded probability
    descending, then w3 ascending (code point order), from 1.

    One context is ranked in one task; it has at most as many rows as there
    are distinct words.
    """
    order = Window.partitionBy(*context).orderBy(F.desc(rank_key(F.col("probability"))), "w3")
    return model.withColumn("rank", F.row_number().over(order).cast("int"))


def collapse_ties(model: DataFrame, context=CONTEXT) -> DataFrame:
    """Keep one row per context and rounded probability: the smallest w3.

    An aggregation rather than a window, so equal scores are combined
    map-side.
    """
    key = rank_key(F.col("probability")).alias("_p9")
    keep = F.min(F.struct("w3", "probability")).alias("_keep")
    return (
        model.groupBy(*context, key)
        .agg(keep)
        .select(*context, F.col("_keep.w3").alias("w3"), F.col("_keep.probability").alias("probability"))
    )


def trigram_model(unigrams: DataFrame, bigrams: DataFrame, trigrams: DataFrame,
                  c1_word: str = "w2", keep_ties: bool = True, by=(), stage=None) -> DataFrame:
    """The ranked model: [by], w1, w2, w3, probability, rank.

    ``keep_ties=False`` keeps only the smallest w3 among continuations of one
    context with equal rounded probability, before ranking.  ``stage``, if
    given, is applied to the scored trigrams before ranking (for example to
    store them, so that later readers need not repeat the joins).  Without it,
    ranking follows the join on contexts directly and shuffles nothing again.
    """
    total = corpus_total_of(unigrams, by)
    probs = trigram_probabilities(trigram_features(trigrams, bigrams, unigrams, total, c1_word, by), by)
    scored = probs.select(*by, *TRIGRAM_KEY, "probability")
    if stage is not None:
        scored = stage(scored)
    return rank_model(scored, keep_ties, by)


def rank_model(scored: DataFrame, keep_ties: bool = True, by=()) -> DataFrame:
    """Rank scored trigrams ([by], w1, w2, w3, probability) within contexts."""
    context = [*by, *CONTEXT]
    model = scored if keep_ties else collapse_ties(scored, context)
    return rank_continuations(model, context).select(
        *by, *TRIGRAM_KEY, "probability", F.col("rank").cast("int")
    )


def corpus_total_of(unigrams: DataFrame, by=()) -> DataFrame:
    """C0: one row (no grouping) or one row per group of the unigram counts."""
    if not by:
        return corpus_total(unigrams)
    return unigrams.groupBy(*by).agg(F.sum("cnt").cast("bigint").alias("c0"))


def dropped_trigrams(unigrams: DataFrame, bigrams: DataFrame, trigrams: DataFrame,
                     c1_word: str = "w2") -> DataFrame:
    """Trigrams of the count table without a model row, and why.

    Columns: w1, w2, w3, n3, reason.  Uses left joins so that every trigram is
    kept until its first failing test is known.
    """
    tri = trigram_base(trigrams)
    suffix, context = bigram_lookups(bigrams, unigrams, c1_word, (), "left")
    total = corpus_total_of(unigrams)
    df = (
        tri.join(suffix, ["w2", "w3"], "left")
        .join(context, CONTEXT, "left")
        .withColumn("c1", _c1(c1_word))
        .withColumn("c0", total.select("c0").scalar())
    )
    scored = with_probability(with_weights(df))
    reason = (
        F.when(F.col("n2").isNull(), F.lit(NO_SUFFIX))
        .when(F.col("n1").isNull(), F.lit(NO_WORD))
        .when(F.col("c2").isNull(), F.lit(NO_CONTEXT))
        .when(F.col("c1").isNull(), F.lit(NO_MIDDLE))
        .when(~in_unit_range(F.col("probability")), F.lit(OUT_OF_RANGE))
    )
    return (
        scored.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*TRIGRAM_KEY, "n3", "reason")
    )


def context_score_sums(model: DataFrame) -> DataFrame:
    """Per context: continuations, score sum and the rank-1 next word."""
    return model.groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).alias("continuations"),
        F.sum("probability").alias("score_sum"),
        F.min_by("w3", "rank").alias("top_w3"),
        F.min_by("probability", "rank").alias("top_probability"),
    )
