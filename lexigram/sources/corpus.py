"""Corpus shard tables: the delivery manifest and the raw 1-, 2- and 3-gram lines.

A shard (identified by its uri) may be delivered several times; the current
delivery is the one with the latest ``loaded_at`` (ties: larger ``file_id``).
Line tables hold one row per stored SequenceFile record, ``(file_id, row_key,
line)``; rows repeated with the same ``(file_id, row_key)`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigram.session import table_path

# Line table of each n-gram order, and the manifest's corpus label for it.
LINE_TABLES = {1: "unigram_lines", 2: "bigram_lines", 3: "trigram_lines"}
CORPUS_LABELS = {1: "1gram", 2: "2gram", 3: "3gram"}
ORDER_OF_CORPUS = {label: order for order, label in CORPUS_LABELS.items()}

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("shard_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("checksum", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard delivery manifest."""
    return spark.read.schema(CORPUS_FILES_SCHEMA).parquet(table_path(tables_dir, "corpus_files"))


def read_lines(spark: SparkSession, tables_dir: str, order: int) -> DataFrame:
    """Raw lines of one corpus order, as stored (copies included)."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables_dir, LINE_TABLES[order]))


def current_deliveries(corpus_files: DataFrame) -> DataFrame:
    """One row per uri: its current delivery and delivery history.

    Columns: uri, corpus, shard_no, file_id, loaded_at, deliveries,
    first_loaded_at.  A plain aggregation (``max`` of a struct ordered by
    loaded_at then file_id), so a uri with many deliveries is combined
    map-side rather than sorted in one task.
    """
    latest = F.max(F.struct("loaded_at", "file_id", "corpus", "shard_no")).alias("latest")
    return (
        corpus_files.groupBy("uri")
        .agg(latest, F.count(F.lit(1)).alias("deliveries"), F.min("loaded_at").alias("first_loaded_at"))
        .select(
            "uri",
            F.col("latest.corpus").alias("corpus"),
            F.col("latest.shard_no").alias("shard_no"),
            F.col("latest.file_id").alias("file_id"),
            F.col("latest.loaded_at").alias("loaded_at"),
            "deliveries",
            "first_loaded_at",
        )
    )


def current_file_ids(corpus_files: DataFrame) -> DataFrame:
    """The ``file_id`` of every current delivery (one column)."""
    return current_deliveries(corpus_files).select("file_id")


def first_file_ids(corpus_files: DataFrame) -> DataFrame:
    """The ``file_id`` of the first delivery of every uri (one column)."""
    first = F.min(F.struct("loaded_at", "file_id")).alias("first")
    return corpus_files.groupBy("uri").agg(first).select("first.file_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with copies removed: one row per ``(file_id, row_key)``.

    Rows sharing ``(file_id, row_key)`` are identical copies, so a distinct
    over the whole row removes exactly them.  Grouping by all columns (rather
    than keeping the first line per key) lets Spark use a hash aggregate:
    a per-key "first line" buffer is variable-width and would force a sort
    of every raw line.  The partial aggregate drops copies within an input
    split before the shuffle, which is keyed by the line's identity and so
    is not skewed.
    """
    return lines.select("file_id", "row_key", "line").distinct()


def current_lines(spark: SparkSession, tables_dir: str, order: int,
                  corpus_files: DataFrame | None = None) -> DataFrame:
    """Distinct lines of the current deliveries of one corpus order.

    The manifest side of the semi-join has one row per shard; Spark broadcasts
    it when its measured size is below the broadcast threshold and falls back
    to a shuffled join otherwise.
    """
    files = corpus_files if corpus_files is not None else read_corpus_files(spark, tables_dir)
    lines = read_lines(spark, tables_dir, order)
    return distinct_lines(lines.join(current_file_ids(files), "file_id", "left_semi"))
