"""Jobs over the delivered corpus shards: parsing, auditing and profiling.

Every job takes a Spark session and the folder that holds the corpus tables
(``corpus_files``, ``unigram_lines``, ``bigram_lines``, ``trigram_lines``)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigram.operators import comparisons, counts, records
from lexigram.operators.spelling import spelling_variants
from lexigram.plans.common import write_table
from lexigram.sources.corpus import current_deliveries, read_corpus_files


def ngram_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records (gram_order, ngram, year, match_count) of the current
    deliveries of all three corpora: the input every counting job shares."""
    return records.ngram_records(spark, tables_dir)


def malformed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records the counting jobs cannot use, with the reason, to a
    quarantine table so bad shards can be sent back."""
    return write_table(records.malformed_records(spark, tables_dir), "quarantine")


def current_shard_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard uri: the current delivery and the delivery history."""
    return current_deliveries(read_corpus_files(spark, tables_dir))


def shard_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines, copies, records, usable records and their total."""
    return records.shard_load_audit(spark, tables_dir)


def ngram_order_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per corpus and number of words, to spot wrong-order n-grams."""
    return records.order_profile(spark, tables_dir)


def yearly_token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order and year: records, distinct n-grams and the total count."""
    return counts.yearly_token_totals(records.ngram_records(spark, tables_dir))


def ngram_year_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last attested year of every n-gram and its number of years."""
    return counts.ngram_year_span(records.ngram_records(spark, tables_dir))


def word_frequency_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequency of every word in every year of the 1-gram corpus."""
    return counts.word_frequency_by_year(records.ngram_records(spark, tables_dir, orders=(1,)))


def vocabulary_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size and token volume per decade of the 1-gram corpus."""
    return counts.vocabulary_by_decade(records.ngram_records(spark, tables_dir, orders=(1,)))


def decade_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First step of the decade flow: every n-gram's total per decade."""
    return write_table(counts.decade_counts(records.ngram_records(spark, tables_dir)), "decade_counts")


def delivery_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that each redelivered shard changed, to check a correction before use."""
    return comparisons.delivery_changes(spark, tables_dir)


def decade_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """decade, word, match_count of the 1-gram corpus, from records with a positive count."""
    valid = records.ngram_records(spark, tables_dir, orders=(1,)).where("match_count > 0")
    return counts.decade_counts(valid).selectExpr("decade", "ngram as word", "cnt as match_count")


def decade_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most characteristic of each decade of the 1-gram corpus."""
    return comparisons.decade_keywords(write_table(decade_words(spark, tables_dir), "decade-words"))


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the printed spellings of each word replace each other over the decades."""
    words = write_table(decade_words(spark, tables_dir), "decade-words")
    return spelling_variants(words, stage=lambda forms: write_table(forms, "spellings"))
