"""Estimating when a book was published from the words it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a word's weight that doesn't depend on the decade, so that one absent word rules nothing out.
FLOOR = 0.1
SCORE_DECIMALS = 9


def date_books(books: DataFrame, book_words: DataFrame, decade_words: DataFrame) -> DataFrame:
    """The decade whose vocabulary fits each book best.

    ``book_words`` (book_id, word, n) counts the words of each book, ``decade_words``
    (decade, word, match_count) those of each decade, all above zero.  A decade's score
    is the mean over the book's words of how much more common they are in it than
    overall, on a log scale; words that no decade has are ignored.  Columns: book_id,
    pub_year, tokens, decade, score; the last two are null for books without such words.

    Only decades that have a word are joined to it.  All others share one value, which
    is added afterwards.
    """
    decades = decade_words.groupBy("decade").agg(F.sum("match_count").alias("decade_total"))
    total = decade_words.agg(F.sum("match_count").alias("total"))
    words = decade_words.groupBy("word").agg(F.sum("match_count").alias("word_total"))
    ratio = (F.col("match_count") / F.col("decade_total")) / (F.col("word_total") / total.scalar())
    gain = F.ln((1 - FLOOR) * ratio + FLOOR) - F.ln(F.lit(FLOOR))
    gains = decade_words.join(words, "word").join(decades, "decade").select("word", "decade", gain.alias("gain"))

    sizes = book_words.join(words, "word").groupBy("book_id").agg(F.sum("n").alias("tokens"))
    scored = book_words.join(gains, "word").groupBy("book_id", "decade").agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
    scored = scored.join(sizes, "book_id").withColumn("score", F.col("gain") / F.col("tokens") + F.ln(F.lit(FLOOR)))
    best_first = F.struct(F.round("score", SCORE_DECIMALS), -F.col("decade"))
    best = scored.groupBy("book_id").agg(
        F.first("tokens").alias("tokens"), F.max_by(F.struct("decade", "score"), best_first).alias("best")
    )
    return books.select("book_id", "pub_year").join(best, "book_id", "left").select(
        "book_id", "pub_year", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"), "best.decade", "best.score"
    )
