"""Per-decade bigram statistics: the inputs of a collocation score.

For every decade and bigram: the pair count, the first word's total over the
decade's pairs (left count), the second word's total (right count) and the
decade total.  Totals are plain aggregations joined back on their keys, never
windows over a whole decade: a window partitioned by decade would put every
pair of that decade in one task, while an aggregation is combined map-side
and adaptive execution splits the join partitions of very frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.operators.counts import decade_records, split_words

PAIR = ["decade", "w1", "w2"]

# Labels of the cube levels and of the long statistics layout.
LEVEL_PAIR, LEVEL_LEFT, LEVEL_RIGHT, LEVEL_DECADE = "pair", "left", "right", "decade"
STAT_PAIR, STAT_LEFT, STAT_RIGHT, STAT_TOTAL = "pair", "left", "right", "total"


def decade_pair_counts(records: DataFrame) -> DataFrame:
    """decade, w1, w2, pair_count from the dated two-word records."""
    sums = (
        decade_records(records.where(F.col("gram_order") == 2))
        .groupBy("decade", "ngram")
        .agg(F.sum("match_count").cast("bigint").alias("pair_count"))
    )
    return split_words(sums, 2).select(*PAIR, "pair_count")


def left_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("decade", "w1").agg(F.sum("pair_count").cast("bigint").alias("left_count"))


def right_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("decade", "w2").agg(F.sum("pair_count").cast("bigint").alias("right_count"))


def decade_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("decade").agg(F.sum("pair_count").cast("bigint").alias("decade_total"))


def decades(pairs: DataFrame) -> DataFrame:
    """The distinct decades that have at least one pair."""
    return pairs.select("decade").distinct()


def decade_bigram_stats(pairs: DataFrame) -> DataFrame:
    """One wide row per decade and bigram with all four statistics.

    The decade totals are joined to the first words' counts, a much smaller table,
    so that pairs are never shuffled by decade alone.
    """
    left = left_counts(pairs).join(decade_totals(pairs), "decade")
    return (
        pairs.join(left, ["decade", "w1"])
        .join(right_counts(pairs), ["decade", "w2"])
        .select(*PAIR, "pair_count", "left_count", "right_count", "decade_total")
    )


def decade_cube(pairs: DataFrame) -> DataFrame:
    """Pair, left, right and decade sums in one aggregation (grouping sets).

    Columns: decade, w1, w2, level, cnt; w1 and/or w2 are NULL above the pair
    level.
    """
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, F.lit(LEVEL_PAIR))
        .when(gid == 1, F.lit(LEVEL_LEFT))
        .when(gid == 2, F.lit(LEVEL_RIGHT))
        .otherwise(F.lit(LEVEL_DECADE))
    )
    return (
        pairs.groupingSets(
            [["decade", "w1", "w2"], ["decade", "w1"], ["decade", "w2"], ["decade"]],
            "decade", "w1", "w2",
        )
        .agg(F.sum("pair_count").cast("bigint").alias("cnt"), F.grouping_id().alias("_gid"))
        .select("decade", "w1", "w2", level.alias("level"), "cnt")
    )


def decade_stats_long(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Three rows per bigram (pair, left, right) and one total row per decade.

    ``stats`` and ``totals`` are what :func:`decade_bigram_stats` and
    :func:`decade_totals` return for the same pairs.
    """
    per_pair = stats.select(
        *PAIR,
        F.col("pair_count").alias(STAT_PAIR),
        F.col("left_count").alias(STAT_LEFT),
        F.col("right_count").alias(STAT_RIGHT),
    ).unpivot(PAIR, [STAT_PAIR, STAT_LEFT, STAT_RIGHT], "stat", "value")
    per_decade = totals.select(
        "decade",
        F.lit(None).cast("string").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        F.lit(STAT_TOTAL).alias("stat"),
        F.col("decade_total").alias("value"),
    )
    return per_pair.unionByName(per_decade)


def word_bigram_index(pairs: DataFrame) -> DataFrame:
    """Each bigram listed under its first word (position 1) and second (2)."""
    entries = F.array(
        F.struct(F.col("w1").alias("word"), F.lit(1).alias("position")),
        F.struct(F.col("w2").alias("word"), F.lit(2).alias("position")),
    )
    return pairs.select("decade", "w1", "w2", F.explode(entries).alias("e")).select(
        "decade", F.col("e.word").alias("word"), F.col("e.position").alias("position"), "w1", "w2"
    )


def decade_pmi(stats: DataFrame) -> DataFrame:
    """Pointwise mutual information of each observed pair, and its normalised form.

    pmi = ln(pair * total / (left * right)); npmi = pmi / -ln(pair / total),
    NULL when the pair is the whole decade.  Computed in double precision so
    products of large counts cannot overflow.
    """
    def d(name: str):
        return F.col(name).cast("double")

    pmi = F.log(F.try_divide(d("pair_count") * d("decade_total"), d("left_count") * d("right_count")))
    denominator = -F.log(F.try_divide(d("pair_count"), d("decade_total")))
    npmi = F.when(F.col("pair_count") != F.col("decade_total"), F.try_divide(pmi, denominator))
    return stats.where(F.col("pair_count") > 0).select(
        *PAIR, "pair_count", pmi.alias("pmi"), npmi.alias("npmi")
    )


def collocations(stats: DataFrame, min_pmi: float = 0.5, rel_min_pmi: float = 0.2) -> DataFrame:
    """Select each decade's collocations by absolute and relative thresholds.

    A pair is a collocation when its normalised PMI is at least ``min_pmi``,
    or when its share of the decade's summed normalised PMI is at least
    ``rel_min_pmi``.  Columns: decade, w1, w2, pair_count, pmi, npmi,
    relative_npmi, by_absolute, by_relative.
    """
    scored = decade_pmi(stats)
    sums = scored.groupBy("decade").agg(F.sum("npmi").alias("_npmi_sum"))
    rel = F.try_divide(F.col("npmi"), F.col("_npmi_sum"))
    return (
        scored.join(sums, "decade")
        .withColumn("relative_npmi", rel)
        .withColumn("by_absolute", F.coalesce(F.col("npmi") >= min_pmi, F.lit(False)))
        .withColumn("by_relative", F.coalesce(F.col("relative_npmi") >= rel_min_pmi, F.lit(False)))
        .where(F.col("by_absolute") | F.col("by_relative"))
        .select(*PAIR, "pair_count", "pmi", "npmi", "relative_npmi", "by_absolute", "by_relative")
    )


def top_collocations(stats: DataFrame, k: int = 10, min_pair_count: int = 5) -> DataFrame:
    """The k best-scoring pairs of each decade by normalised PMI.

    Pairs seen fewer than ``min_pair_count`` times are left out (rare pairs
    reach the maximum score by chance).  Order: npmi rounded to 9 decimals
    (so that last-bit differences cannot reorder equal scores) descending, then
    pair_count descending, then w1 and w2.  The rank filter lets Spark keep
    only the best k rows per decade in every task before the shuffle, so a
    decade with most of the pairs still sends at most k rows per task.
    Columns: decade, rank, w1, w2, pair_count, pmi, npmi.
    """
    from pyspark.sql import Window

    scored = decade_pmi(stats).where((F.col("pair_count") >= min_pair_count) & F.col("npmi").isNotNull())
    order = Window.partitionBy("decade").orderBy(
        F.desc(F.round("npmi", 9)), F.desc("pair_count"), F.col("w1"), F.col("w2")
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("decade", F.col("rank").cast("int"), "w1", "w2", "pair_count", "pmi", "npmi")
    )

