"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes (spark, tables_dir) and returns identifiers, counts and digests
of what the operator produced, so that runs can be compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.llm.byte_bpe import decode_ids, encode_texts
from lexigram.llm.filter_audit import audit_filters
from lexigram.llm.line_dedup import drop_repeated_lines
from lexigram.llm.lm_scoring import score_documents
from lexigram.llm.ngram_jaccard import similar_documents
from lexigram.llm.packing import pack_documents
from lexigram.llm.piece_bpe import decode_pieces, encode_pieces
from lexigram.llm.quality_rules import MEASURES, judge_quality
from lexigram.llm.substring_dedup import drop_repeated_passages
from lexigram.llm.vector_topk import nearest
from lexigram.llm.warc import read_archives, write_archives
from lexigram.plans.common import read_table
from lexigram.session import run_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _sha256(text: str | Column) -> Column:
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages as WARC files and lists the records read back from them."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    records = read_archives(spark, path, payloads=False).where("not gap")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the passage."""
    kept = drop_repeated_passages(_documents(spark, tables_dir))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict on each document."""
    return judge_quality(_documents(spark, tables_dir)).select("doc_id", *MEASURES, "base_failed", "kept")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return similar_documents(_documents(spark, tables_dir))


def target_likeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good and not toxic."""
    labels = read_table(spark, tables_dir, "labels")
    return score_documents(_documents(spark, tables_dir), labels.where("quality = 1 and toxic = 0"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_documents(spark, tables_dir), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one holds them."""
    kept = drop_repeated_lines(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every 50th embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def _token_digests(decoded: DataFrame, *others: Column) -> DataFrame:
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, _sha256("ids").alias("ids_sha256"), _sha256("text").alias("decoded_sha256"), *others)


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(_documents(spark, tables_dir), tokenizer).select("doc_id", "ids")
    return _token_digests(decode_ids(encoded, tokenizer))


def tokenize_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests of all documents, encoded and decoded again, with a digest of the pieces' spans."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_documents(spark, tables_dir), model)
    encoded = encoded.select("doc_id", "ids", _sha256("bounds").alias("bounds_sha256"))
    return _token_digests(decode_pieces(encoded, model), F.col("bounds_sha256"))
