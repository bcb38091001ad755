"""Jobs over prose: scanned book pages and the shared documents table.

Pages and documents are tokenised on whitespace (space, tab, LF, CR, form
feed) and turned into the same n-gram records the corpus flows use, so the
model and decade flows run on them unchanged.  The evaluation jobs score
page text against the model trained on the delivered corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.functions.scoring import RANK_DECIMALS
from lexigram.functions.tokens import tokens
from lexigram.operators import decades as D
from lexigram.operators import evaluation as E
from lexigram.operators import model as M
from lexigram.operators.counts import token_counts
from lexigram.operators.dating import date_books
from lexigram.operators.interpolation import estimate_triples, fit_weights
from lexigram.operators.smoothing import smoothed_occurrences
from lexigram.operators.text import (
    dated_pages,
    documents_records,
    page_records,
    spread,
    synthetic_year,
    text_ngram_counts,
    text_ngram_records,
    text_parts,
)
from lexigram.plans.common import read_table, write_table
from lexigram.plans.corpus_jobs import decade_words
from lexigram.plans.decade_flow import stored_stats
from lexigram.plans.model_flow import backoff_language_model_job, corpus_count_tables, corpus_model, stored_count_tables
from lexigram.session import run_dir
from lexigram.sources.text_tables import write_record_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_pages")


def _page_records(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    return page_records(_pages(spark, tables_dir), read_table(spark, tables_dir, "books"), orders)


def _documents_records(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    return documents_records(read_table(spark, tables_dir, "documents"), orders)


# ---- word count flow ---------------------------------------------------------

def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies of the scanned page text, written as a table."""
    pages = spread(_pages(spark, tables_dir).select("page_id", "text"), "page_id")
    return write_table(token_counts(pages), "word_count")


def documents_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies of the shared documents table."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id")
    return token_counts(docs)


# ---- records from prose ------------------------------------------------------

def page_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page n-gram records dated by publication year, stored as a table and
    also written in the corpus text layout ``ngram TAB year TAB count``."""
    stored = write_table(_page_records(spark, tables_dir), "page_records")
    write_record_table(stored, run_dir(spark, "page_records_text"))
    return stored


def documents_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document n-gram records dated by the synthetic year."""
    return _documents_records(spark, tables_dir).select("ngram", "year", "match_count")


# ---- models and statistics from prose ---------------------------------------

def _model_from_texts(texts: DataFrame, parts: int | None = None) -> DataFrame:
    """The ranked model of a text table: each order's n-grams are generated,
    counted over all texts and stored once, then scored and ranked."""
    uni, bi, tri = stored_count_tables(text_ngram_counts(texts, F.col("text"), parts=parts), summed=True)
    return write_table(M.trigram_model(uni, bi, tri), "model")


def trigram_model_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked model built directly from scanned (dated) pages."""
    pages = _pages(spark, tables_dir)
    parts = text_parts(pages)
    return _model_from_texts(dated_pages(pages, read_table(spark, tables_dir, "books"), parts), parts)


def documents_trigram_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked model of the documents table, probabilities to 9 decimals."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    parts = text_parts(docs)
    model = _model_from_texts(spread(docs, "doc_id", parts), parts)
    return model.withColumn("probability", F.round("probability", RANK_DECIMALS))


def decade_stats_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade bigram statistics of the scanned pages."""
    pages = dated_pages(_pages(spark, tables_dir), read_table(spark, tables_dir, "books"))
    return stored_stats(D.decade_pair_counts(text_ngram_records(pages, F.col("text"), (2,), F.col("pub_year"))))


def documents_decade_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade bigram statistics of the documents table."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id")
    bigrams = text_ngram_records(docs, F.col("text"), (2,), synthetic_year(F.col("doc_id")))
    return stored_stats(D.decade_pair_counts(bigrams))


# ---- evaluation against the corpus model -------------------------------------

def _page_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.text_trigram_occurrences(spread(_pages(spark, tables_dir).select("page_id", "text"), "page_id"))


def model_perplexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and perplexity of page trigrams under the corpus model."""
    return E.perplexity(_page_occurrences(spark, tables_dir), corpus_model(spark, tables_dir))


def next_word_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the model's top next words match the page's next word."""
    return E.next_word_accuracy(_page_occurrences(spark, tables_dir), corpus_model(spark, tables_dir))


def next_word_topk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most likely next words for every logged lookup."""
    probes = read_table(spark, tables_dir, "next_word_probes")
    return E.answer_probes(probes, corpus_model(spark, tables_dir), k=3)


def phrase_completions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely next three words, taken together, for every logged lookup."""
    probes = read_table(spark, tables_dir, "next_word_probes")
    return E.complete_phrases(probes, corpus_model(spark, tables_dir))


def interpolation_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed weights of trigram, bigram and unigram estimates that suit the page text best."""
    triples = estimate_triples(_page_occurrences(spark, tables_dir), *corpus_count_tables(spark, tables_dir))
    return fit_weights(write_table(triples, "estimate_triples"))


def book_dating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decade that each scanned book's words point to."""
    pages = _pages(spark, tables_dir).select("page_id", "book_id", "text")
    # Each task counts the words of a bounded amount of text.
    pages = spread(pages, "page_id", text_parts(pages))
    words = pages.select("book_id", F.explode(tokens(F.col("text"))).alias("word")).groupBy("book_id", "word")
    book_words = write_table(words.agg(F.count(F.lit(1)).alias("n")), "book-words")
    known = write_table(decade_words(spark, tables_dir), "decade-words")
    return date_books(read_table(spark, tables_dir, "books"), book_words, known)


def backoff_perplexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and perplexity of page trigrams under the back-off model, which also scores unseen ones."""
    model = write_table(backoff_language_model_job(spark, tables_dir), "backoff-model")
    scored = smoothed_occurrences(write_table(_page_occurrences(spark, tables_dir), "occurrences"), model)
    return E.scored_perplexity(scored)


def lookup_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A known context for each logged lookup that the model can't answer because of a typing slip."""
    probes = read_table(spark, tables_dir, "next_word_probes")
    uni, bi, tri = corpus_count_tables(spark, tables_dir)
    model = write_table(M.trigram_model(uni, bi, tri).where("rank = 1"), "best-next-words")
    return E.correct_lookups(probes, model, bi)
