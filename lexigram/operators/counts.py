"""N-gram count tables and corpus-wide summaries.

All of these are sums, so Spark combines them map-side before the shuffle: a
very frequent word reaches its reducer as one partial sum per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.functions.parsing import WORD_SEPARATOR, decade_of
from lexigram.functions.tokens import tokens

WORD_COLUMNS = {1: ["w1"], 2: ["w1", "w2"], 3: ["w1", "w2", "w3"]}


def split_words(df: DataFrame, order: int, ngram_col: str = "ngram") -> DataFrame:
    """Replace the n-gram column by one column per word (w1..wn)."""
    words = F.split(F.col(ngram_col), WORD_SEPARATOR)
    others = [c for c in df.columns if c != ngram_col]
    return df.select(
        *[F.get(words, i).alias(name) for i, name in enumerate(WORD_COLUMNS[order])], *others
    )


def ngram_counts(records: DataFrame, order: int, by=()) -> DataFrame:
    """Total count of every n-gram of one order over all years.

    Columns: [by], w1..wn, cnt.  Summing by the n-gram string and splitting
    after the aggregation splits each distinct n-gram once instead of every
    record.  ``by`` adds grouping columns of the records, such as decade.
    """
    sums = (
        records.where(F.col("gram_order") == order)
        .groupBy(*by, "ngram")
        .agg(F.sum("match_count").cast("bigint").alias("cnt"))
    )
    return split_words(sums, order).select(*by, *WORD_COLUMNS[order], "cnt")


def corpus_total(unigrams: DataFrame) -> DataFrame:
    """One row with c0, the sum of all unigram counts; no row for no unigrams."""
    return unigrams.agg(F.sum("cnt").cast("bigint").alias("c0")).where(F.col("c0").isNotNull())


def decade_records(records: DataFrame) -> DataFrame:
    """Records with a year, keyed by decade (the year divided by 10, truncated)."""
    return records.where(F.col("year").isNotNull()).withColumn("decade", decade_of(F.col("year")))


def decade_counts(records: DataFrame) -> DataFrame:
    """Total count of every n-gram, of any order, per decade.

    Columns: decade, ngram, cnt.  The same text from two corpora is one row.
    """
    return (
        decade_records(records)
        .groupBy("decade", "ngram")
        .agg(F.sum("match_count").cast("bigint").alias("cnt"))
    )


def token_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Token frequencies of a text column (the word-count flow).

    Columns: word, cnt.  NULL and blank texts contribute nothing.
    """
    return (
        texts.select(F.explode(tokens(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def yearly_token_totals(records: DataFrame) -> DataFrame:
    """Per order and year: records, distinct n-grams and the total count."""
    dated = records.where(F.col("year").isNotNull())
    per_ngram = dated.groupBy("gram_order", "year", "ngram").agg(
        F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("match_total")
    )
    return per_ngram.groupBy("gram_order", "year").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("ngrams"),
        F.sum("match_total").cast("bigint").alias("match_total"),
    )


def ngram_year_span(records: DataFrame) -> DataFrame:
    """First and last attested year, number of years and total per n-gram.

    Only records with a year and a positive count attest an n-gram.
    """
    attested = records.where(F.col("year").isNotNull() & (F.col("match_count") > 0))
    per_year = attested.groupBy("gram_order", "ngram", "year").agg(F.sum("match_count").alias("m"))
    return per_year.groupBy("gram_order", "ngram").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("m").cast("bigint").alias("match_total"),
    )


def word_frequency_by_year(records: DataFrame) -> DataFrame:
    """Relative frequency of every word in every year.

    Columns: word, year, match_count, year_total, frequency.  The per-year
    totals are one row per year; Spark broadcasts them once their measured
    size is known to be small.
    """
    dated = records.where((F.col("gram_order") == 1) & F.col("year").isNotNull())
    per_word = dated.groupBy(F.col("ngram").alias("word"), "year").agg(
        F.sum("match_count").cast("bigint").alias("match_count")
    )
    totals = per_word.groupBy("year").agg(F.sum("match_count").cast("bigint").alias("year_total"))
    return per_word.join(totals, "year").select(
        "word", "year", "match_count", "year_total",
        F.when(F.col("year_total") != 0, F.col("match_count") / F.col("year_total")).alias("frequency"),
    )


def vocabulary_by_decade(records: DataFrame) -> DataFrame:
    """Vocabulary size (words with a positive decade total) and tokens per decade."""
    per_word = (
        decade_records(records.where(F.col("gram_order") == 1))
        .groupBy("decade", "ngram")
        .agg(F.sum("match_count").alias("m"))
    )
    return per_word.groupBy("decade").agg(
        F.count(F.when(F.col("m") > 0, F.lit(1))).alias("words"),
        F.sum("m").cast("bigint").alias("tokens"),
    )
