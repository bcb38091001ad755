"""The trigram model flow, from corpus shards to a ranked next-word model.

Steps, each a DataFrame transformation of the previous one:

1-3. unigram, bigram and trigram counts over all years (three corpora);
4-7. attach N2, N1, C2 and C1 by equi-joins against the count tables;
8-9. attach the corpus size C0;
10.  compute the interpolation weights and the probability, keep [0, 1];
11.  rank the next words of each two-word context and write ranked files.

The whole flow is one lazy plan; :func:`run_model_flow` runs it once, writes
the model table, then writes the ranked text files from the stored table, so
a failure stops the flow at the step that failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.operators import model as M
from lexigram.operators.counts import WORD_COLUMNS, corpus_total, decade_records, ngram_counts
from lexigram.operators.records import ngram_records, records_from_lines
from lexigram.operators.smoothing import backoff_model
from lexigram.plans.common import write_table
from lexigram.session import run_dir
from lexigram.sources.sequencefile import read_sequencefile
from lexigram.sources.text_tables import read_mixed_counts, read_ranked_model, write_ranked_model


def count_tables(records: DataFrame, by=()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(unigrams, bigrams, trigrams) count tables of a record table (lazy)."""
    return ngram_counts(records, 1, by), ngram_counts(records, 2, by), ngram_counts(records, 3, by)


def stored_count_tables(records: DataFrame, by=(), out_dir: str | None = None, orders=(1, 2, 3),
                        summed: bool = False):
    """The count tables of the given orders, written once and read back.

    ``records`` has gram_order, ngram and match_count (plus any ``by``
    columns).  All orders are summed in one aggregation and written as one
    table partitioned by gram_order, with the words already split (w2 and w3
    NULL beyond the order); each order's table is then a partition-pruned,
    column-pruned scan.  The model reads the bigram counts twice and the
    unigram counts three times, so storing them means the input is parsed
    or tokenised once and every lookup reads a table far smaller than it.
    ``summed`` says that records hold each n-gram once, so that nothing is left to sum.
    """
    spark = records.sparkSession
    out = out_dir or run_dir(spark, "counts")
    wanted = records.where(F.col("gram_order").isin(list(orders)))
    if summed:
        sums = wanted.withColumnRenamed("match_count", "cnt")
    else:
        sums = wanted.groupBy(*by, "gram_order", "ngram").agg(F.sum("match_count").cast("bigint").alias("cnt"))
    words = F.split(F.col("ngram"), " ")
    table = sums.select(
        *by,
        "gram_order",
        F.get(words, 0).alias("w1"),
        F.when(F.col("gram_order") >= 2, F.get(words, 1)).alias("w2"),
        F.when(F.col("gram_order") >= 3, F.get(words, 2)).alias("w3"),
        "cnt",
    )
    stored = write_table(table, "counts", out, partition_by=["gram_order"])
    return tuple(
        stored.where(F.col("gram_order") == n).select(*by, *WORD_COLUMNS[n], "cnt") for n in orders
    )


def corpus_count_tables(spark: SparkSession, tables_dir: str):
    return stored_count_tables(ngram_records(spark, tables_dir))


def trigram_model_from_records(unigram_records: DataFrame, bigram_records: DataFrame,
                               trigram_records: DataFrame, c1_word: str = "w2",
                               keep_ties: bool = True) -> DataFrame:
    """The ranked model from three separate record tables, one per order
    (rows of another order in a table are ignored).  Lazy: nothing is
    stored; see :func:`run_model_flow` for the stored, file-writing flow."""
    uni = ngram_counts(unigram_records, 1)
    bi = ngram_counts(bigram_records, 2)
    tri = ngram_counts(trigram_records, 3)
    return M.trigram_model(uni, bi, tri, c1_word=c1_word, keep_ties=keep_ties)


def run_model_flow(records: DataFrame, out_dir: str | None = None, c1_word: str = "w2",
                   keep_ties: bool = True, num_files: int | None = None) -> DataFrame:
    """Build the ranked model from records, store it, and write ranked files.

    Returns the stored model (w1, w2, w3, probability, rank).  The ranked
    text files, compressed with gzip, are under ``<out_dir>/ranked``.
    """
    spark = records.sparkSession
    out = out_dir or run_dir(spark, "trigram_model")
    uni, bi, tri = stored_count_tables(records, out_dir=f"{out}/counts")
    stored = write_table(M.trigram_model(uni, bi, tri, c1_word=c1_word, keep_ties=keep_ties), "model", f"{out}/model")
    write_ranked_model(stored, f"{out}/ranked", num_files, compress=True)
    return stored


def model_from_sequencefiles(spark: SparkSession, unigrams: str, bigrams: str, trigrams: str) -> DataFrame:
    """The model flow over three folders of <LongWritable, Text> SequenceFiles.

    Every record read counts: keys start anew in each file and identify nothing.
    """
    folders = enumerate((unigrams, bigrams, trigrams), start=1)
    records = [records_from_lines(read_sequencefile(spark, path), order) for order, path in folders]
    return run_model_flow(reduce(DataFrame.unionByName, records))


def model_from_saved_counts(spark: SparkSession, *tables: str) -> DataFrame:
    """The model flow over count tables saved from several corpora, as if these were one.

    Each table is a folder of ``ngram TAB count`` lines of all orders; an n-gram's counts
    add up over all tables.  Nothing is counted again.
    """
    return run_model_flow(read_mixed_counts(spark, *tables))


# ---- steps 1-3 and 8: count tables -------------------------------------------

def trigram_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 1: total count of every trigram of the 3-gram corpus."""
    return write_table(ngram_counts(ngram_records(spark, tables_dir, orders=(3,)), 3), "trigram_counts")


def bigram_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 2: total count of every bigram of the 2-gram corpus."""
    return write_table(ngram_counts(ngram_records(spark, tables_dir, orders=(2,)), 2), "bigram_counts")


def unigram_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 3: total count of every word of the 1-gram corpus."""
    return write_table(ngram_counts(ngram_records(spark, tables_dir, orders=(1,)), 1), "unigram_counts")


def corpus_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 8: the corpus size C0, the sum of all unigram counts."""
    uni = ngram_counts(ngram_records(spark, tables_dir, orders=(1,)), 1)
    return write_table(corpus_total(uni), "corpus_total")


# ---- steps 4-7 and 9: feature joins ------------------------------------------

def _counts(spark, tables_dir, orders):
    recs = ngram_records(spark, tables_dir, orders=orders)
    return dict(zip(orders, stored_count_tables(recs, orders=orders)))


def with_suffix_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 4: each trigram with N2, the count of its last two words."""
    c = _counts(spark, tables_dir, (2, 3))
    return write_table(M.with_suffix_count(M.trigram_base(c[3]), c[2]), "with_suffix_count")


def with_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 5: add N1, the count of the last word."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    df = M.with_word_count(M.with_suffix_count(M.trigram_base(c[3]), c[2]), c[1])
    return write_table(df, "with_word_count")


def with_context_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 6: add C2, the count of the first two words."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    df = M.with_word_count(M.with_suffix_count(M.trigram_base(c[3]), c[2]), c[1])
    return write_table(M.with_context_count(df, c[2]), "with_context_count")


def with_backoff_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 7: add C1, the count of the middle word."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    df = M.with_word_count(M.with_suffix_count(M.trigram_base(c[3]), c[2]), c[1])
    df = M.with_backoff_count(M.with_context_count(df, c[2]), c[1], "w2")
    return write_table(df, "with_backoff_count")


def with_corpus_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 9: the full feature row with the corpus size C0."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    feats = M.trigram_features(c[3], c[2], c[1], corpus_total(c[1]), "w2")
    return write_table(feats, "features")


def trigram_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 10: weights and smoothed probability, kept in [0, 1]."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    feats = M.trigram_features(c[3], c[2], c[1], corpus_total(c[1]), "w2")
    return write_table(M.trigram_probabilities(feats), "probabilities")


# ---- step 11 and the whole flow ----------------------------------------------

def trigram_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow: the ranked model, stored and written as ranked files."""
    return run_model_flow(ngram_records(spark, tables_dir), c1_word="w2")


def trigram_model_as_coded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow with C1 looked up by the third word (so C1 equals N1), for
    comparing with outputs built that way."""
    return run_model_flow(ngram_records(spark, tables_dir), c1_word="w3")


def trigram_model_one_per_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-coded scores with one continuation per context and equal score."""
    return run_model_flow(ngram_records(spark, tables_dir), c1_word="w3", keep_ties=False)


def ranked_text_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model as its ranked text files hold it: read back and ranked anew."""
    out = run_dir(spark, "trigram_model")
    run_model_flow(ngram_records(spark, tables_dir), out)
    return M.rank_model(read_ranked_model(spark, f"{out}/ranked"))


def ranked_model_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 11: write the scored trigrams as ranked text files and read the
    written lines back with their file and line numbers."""
    c = _counts(spark, tables_dir, (1, 2, 3))
    feats = M.trigram_features(c[3], c[2], c[1], corpus_total(c[1]), "w2")
    probs = write_table(M.trigram_probabilities(feats), "probabilities")
    path = run_dir(spark, "ranked_model")
    write_ranked_model(probs, path)
    return read_ranked_model(spark, path)


def dropped_trigrams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which observed trigrams the model loses, and the first reason why."""
    uni, bi, tri = corpus_count_tables(spark, tables_dir)
    return M.dropped_trigrams(uni, bi, tri, "w2")


def context_score_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per two-word context: continuations, score sum and the top next word."""
    return M.context_score_sums(corpus_model(spark, tables_dir))


def trigram_model_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model computed separately for each decade (all counts per decade)."""
    dated = decade_records(ngram_records(spark, tables_dir))
    uni, bi, tri = stored_count_tables(dated, by=("decade",))
    return M.trigram_model(uni, bi, tri, by=("decade",), stage=store_scored)


def store_scored(scored: DataFrame) -> DataFrame:
    """Store scored trigrams before ranking them."""
    return write_table(scored, "scored")


def corpus_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked model over stored counts and scores (for evaluation jobs)."""
    uni, bi, tri = corpus_count_tables(spark, tables_dir)
    return M.trigram_model(uni, bi, tri, stage=store_scored)


def backoff_language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A language model of the 3-gram corpus that can score any text."""
    return backoff_model(trigram_counts_job(spark, tables_dir), stage=lambda df: write_table(df, "backoff"))
