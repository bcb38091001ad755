"""What differs: between two deliveries of a shard, and between decades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigram.operators.records import explode_records, is_valid
from lexigram.sources.corpus import distinct_lines, read_corpus_files, read_lines


def compared_deliveries(corpus_files: DataFrame) -> DataFrame:
    """The current delivery of each redelivered shard and the one just before it.

    Columns: uri, file_id, is_current.
    """
    newest_first = Window.partitionBy("uri").orderBy(F.desc("loaded_at"), F.desc("file_id"))
    pairs = corpus_files.select("uri", "loaded_at", "file_id").distinct().select(
        "uri",
        "file_id",
        F.lead("file_id").over(newest_first).alias("previous_id"),
        F.row_number().over(newest_first).alias("age"),
    ).where("age = 1 and previous_id is not null")
    sides = F.create_map("file_id", F.lit(True), "previous_id", F.lit(False))
    return pairs.select("uri", F.explode(sides).alias("file_id", "is_current"))


def delivery_changes(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    """N-gram counts that a shard's current delivery changed.

    Columns: uri, gram_order, ngram, year, previous_count, current_count; a count
    is NULL where that delivery has no such record.
    """
    compared = compared_deliveries(read_corpus_files(spark, tables_dir))
    lines = [
        distinct_lines(read_lines(spark, tables_dir, n).join(compared, "file_id", "left_semi")).withColumn(
            "gram_order", F.lit(n)
        )
        for n in orders
    ]
    parsed = explode_records(reduce(DataFrame.unionByName, lines))
    counted = parsed.where(is_valid(parsed)).join(compared, "file_id").groupBy("uri", "gram_order", "ngram", "year").agg(
        F.sum(F.when(~F.col("is_current"), F.col("match_count"))).alias("previous_count"),
        F.sum(F.when(F.col("is_current"), F.col("match_count"))).alias("current_count"),
    )
    return counted.where(~F.col("previous_count").eqNullSafe(F.col("current_count")))


def decade_keywords(decade_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words most characteristic of each decade, by log-likelihood.

    ``decade_words`` (decade, word, match_count) holds one row per decade and word
    with a positive count and is read three times, so pass a stored table.  A word
    qualifies when its share of the decade exceeds its share of all other decades.
    Every task keeps only ``k`` rows per decade before the ranking's shuffle.
    """
    totals = decade_words.groupBy("decade").agg(F.sum("match_count").alias("c"))
    everything = decade_words.agg(F.sum("match_count").alias("total"))
    words = decade_words.groupBy("word").agg(F.sum("match_count").alias("word_total"))
    a, b = F.col("match_count").cast("double"), F.col("other_count").cast("double")
    c, d = F.col("c").cast("double"), F.col("d").cast("double")
    expected_a, expected_b = c * (a + b) / (c + d), d * (a + b) / (c + d)
    rest = F.when(b > 0, b * F.ln(b / expected_b)).otherwise(0.0)
    scored = (
        decade_words.join(words, "word")
        .join(totals, "decade")
        .withColumn("d", everything.scalar() - F.col("c"))
        .withColumn("other_count", F.col("word_total") - F.col("match_count"))
        .where((F.col("d") > 0) & (a * d > b * c))
        .withColumn("keyness", 2 * (a * F.ln(a / expected_a) + rest))
    )
    best_first = Window.partitionBy("decade").orderBy(F.desc("keyness"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("decade", "rank", "word", "match_count", "other_count", "keyness")


def usage_drift(pairs: DataFrame) -> DataFrame:
    """How far each word's neighbours in a decade have moved from those it had before.

    ``pairs`` (decade, w1, w2, pair_count) holds one row per decade and pair.  A word's
    neighbours are the words before and after it, kept apart.  Columns: word, decade,
    weight, earlier_weight, drift, which is the Jensen-Shannon divergence of the two
    distributions: 0 for the same shares, 1 for no common neighbour.  A word's first
    decade has no row.

    New neighbours add their whole share and lost ones too, so only neighbours found in
    both need a term of their own.  Those with equal counts are first put together,
    which leaves few rows even for a word with millions of neighbours.
    """
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.lit(True).alias("after"), F.col("w2").alias("neighbour")),
        F.struct(F.col("w2").alias("word"), F.lit(False).alias("after"), F.col("w1").alias("neighbour")),
    )
    neighbours = pairs.where("pair_count > 0").select("decade", F.col("pair_count").alias("now"), F.inline(sides))
    before = Window.partitionBy("word", "after", "neighbour").orderBy("decade").rowsBetween(Window.unboundedPreceding, -1)
    alike = (
        neighbours.withColumn("earlier", F.coalesce(F.sum("now").over(before), F.lit(0)))
        .groupBy("word", "decade", "now", "earlier")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    before = Window.partitionBy("word").orderBy("decade").rowsBetween(Window.unboundedPreceding, -1)
    weights = neighbours.groupBy("word", "decade").agg(F.sum("now").alias("weight"))
    weights = weights.withColumn("earlier_weight", F.sum("weight").over(before)).where("earlier_weight is not null")
    p, q = F.col("earlier") / F.col("earlier_weight"), F.col("now") / F.col("weight")
    kept = p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q)) - p
    terms = alike.join(weights, ["word", "decade"]).withColumn("term", F.col("times") * F.when(F.col("earlier") > 0, kept).otherwise(q))
    drift = F.greatest(F.lit(0.0), (1 + F.sum("term")) / 2)
    return terms.groupBy("word", "decade").agg(
        F.first("weight").cast("bigint").alias("weight"),
        F.first("earlier_weight").cast("bigint").alias("earlier_weight"),
        drift.alias("drift"),
    )
