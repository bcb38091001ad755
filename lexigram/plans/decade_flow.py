"""The decade flow: per-decade bigram statistics for collocation analysis.

1. decade counts of every n-gram; 2. per decade, pair, first-word,
second-word and decade sums (one pass as grouping sets, or as separate
aggregates); 3. the joined statistics, wide or long.  On top, PMI and
collocation selection with absolute and relative thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.operators import decades as D
from lexigram.operators.comparisons import usage_drift
from lexigram.operators.records import ngram_records, records_from_lines
from lexigram.plans.common import write_table
from lexigram.sources.text_tables import read_record_text

# Default collocation thresholds: normalised PMI at least 0.5, or at least
# a fifth of the decade's summed normalised PMI.
MIN_PMI = 0.5
REL_MIN_PMI = 0.2


def corpus_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """decade, w1, w2, pair_count of the 2-gram corpus (records with a year)."""
    return D.decade_pair_counts(ngram_records(spark, tables_dir, orders=(2,)))


def decade_stats_from_records(records: DataFrame) -> DataFrame:
    """The wide decade statistics of a record table (lazy): the two-word
    records with a year, summed per decade and pair, with their left, right
    and decade totals."""
    return D.decade_bigram_stats(D.decade_pair_counts(records))


def stored_stats(pairs: DataFrame) -> DataFrame:
    """Decade statistics computed from stored pair counts.

    The statistics read the pairs four times (pairs, left, right and decade
    sums); storing them first means the corpus is parsed once and each read
    is a scan of the much smaller pair table.
    """
    return D.decade_bigram_stats(write_table(pairs, "pairs"))


def run_decade_flow(records: DataFrame) -> DataFrame:
    """Stores the decade statistics of two-word records.

    Records whose year is not a number cannot be placed in a decade; they are set
    aside in their own table.  Both outputs read the stored records, so the corpus
    is parsed once.
    """
    records = write_table(records, "bigram_records")
    write_table(records.where(F.col("year").isNull()), "undated_bigrams")
    return write_table(stored_stats(D.decade_pair_counts(records)), "decade_stats")


def decade_stats_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The decade flow over a 2-gram corpus of plain text records.

    ``path`` holds UTF-8 files of ``ngram TAB year TAB count`` lines ended by LF;
    equal lines all count.
    """
    return run_decade_flow(records_from_lines(read_record_text(spark, path), 2))


def decade_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigram count per decade: the pair term of the statistics."""
    return corpus_pairs(spark, tables_dir)


def left_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and first word, the total of its bigrams."""
    return D.left_counts(corpus_pairs(spark, tables_dir))


def right_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and second word, the total of its bigrams."""
    return D.right_counts(corpus_pairs(spark, tables_dir))


def decade_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bigram occurrences per decade."""
    return D.decade_totals(corpus_pairs(spark, tables_dir))


def decades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decades present in the bigram corpus."""
    return D.decades(corpus_pairs(spark, tables_dir))


def decade_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair, left, right and decade sums in one aggregation and one table."""
    return D.decade_cube(corpus_pairs(spark, tables_dir))


def word_bigram_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decade's bigrams indexed under both of their words."""
    return D.word_bigram_index(corpus_pairs(spark, tables_dir))


def decade_bigram_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole decade flow: one wide statistics row per decade and bigram,
    written as a table."""
    return run_decade_flow(ngram_records(spark, tables_dir, orders=(2,)))


def decade_stats_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics in the long layout (one row per statistic), written."""
    pairs = write_table(corpus_pairs(spark, tables_dir), "pairs")
    long = D.decade_stats_long(D.decade_bigram_stats(pairs), D.decade_totals(pairs))
    return write_table(long, "decade_stats_long")


def decade_pmi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PMI and normalised PMI of every observed pair per decade."""
    return D.decade_pmi(stored_stats(corpus_pairs(spark, tables_dir)))


def collocation_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decade's collocations under the default PMI thresholds."""
    stats = stored_stats(corpus_pairs(spark, tables_dir))
    return D.collocations(stats, MIN_PMI, REL_MIN_PMI)


# Collocation report: the ten best pairs per decade seen at least five times.
TOP_COLLOCATIONS = 10
TOP_MIN_PAIR_COUNT = 5


def top_collocations_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each decade by normalised PMI."""
    stats = stored_stats(corpus_pairs(spark, tables_dir))
    return D.top_collocations(stats, TOP_COLLOCATIONS, TOP_MIN_PAIR_COUNT)


def word_usage_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade, how far each word's neighbours have moved from those it had before."""
    return usage_drift(write_table(corpus_pairs(spark, tables_dir), "pairs"))
