"""Tab-separated text layouts of the count, record and model tables.

Layouts (``TAB`` is a tab character, words are joined by single spaces):

- count table:   ``w1[ w2[ w3]] TAB count``, of one order or of all together
- record table:  ``ngram TAB year TAB count``
- ranked model:  ``w1 w2 w3 p``, one context wholly in one file, each file
  sorted by context, then probability descending, then w3.

Lines are written with ``DataFrameWriter.text`` (no quoting, so words holding
``"`` survive) and read with ``spark.read.text`` and explicit splitting.
Writers refuse an existing target folder.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigram.session import ship_by_value

ship_by_value(__name__)

ORDER_WORDS = {1: ["w1"], 2: ["w1", "w2"], 3: ["w1", "w2", "w3"]}

# Everything up to the last tab, then the rest; (?s) lets words hold any
# character, and \z anchors at the true end of the line.
LAST_TAB = r"(?s)^(.*)\t([^\t]*)\z"

TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


@F.pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double.

    Python's float repr has exactly this property; the JVM's double-to-string
    on Java 17 sometimes prints one digit more.
    """
    return pd.Series([None if pd.isna(v) else repr(float(v)) for v in values.tolist()], dtype=object)


def _write_gzip(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").option("zlib.compress.level", "BEST_SPEED").text(path, compression="gzip")


def write_count_table(counts: DataFrame, order: int, path: str) -> None:
    """Save a count table as ``words TAB count`` lines; fails if ``path`` exists."""
    words = F.concat_ws(" ", *[F.col(c) for c in ORDER_WORDS[order]])
    line = F.concat(words, F.lit("\t"), F.col("cnt").cast("string"))
    counts.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_count_table(spark: SparkSession, path: str, order: int) -> DataFrame:
    """Load ``words TAB count`` lines: split at the last tab, then at single spaces.

    Lines with fewer words than ``order`` are left out.  Columns: gram_order, w1,
    w2, w3 (NULL beyond the order), cnt.
    """
    raw = spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(path)
    ngram = F.regexp_extract(F.col("value"), LAST_TAB, 1)
    count = F.regexp_extract(F.col("value"), LAST_TAB, 2)
    words = F.split(ngram, " ")
    cols = [F.get(words, i) if i < order else F.lit(None).cast("string") for i in range(3)]
    return raw.where(F.size(words) >= order).select(
        F.lit(order).alias("gram_order"),
        cols[0].alias("w1"), cols[1].alias("w2"), cols[2].alias("w3"),
        count.cast("bigint").alias("cnt"),
    )


def write_mixed_counts(counts: DataFrame, path: str) -> None:
    """Save counts of all orders (ngram, match_count) as ``ngram TAB count`` lines, as gzip files; fails if ``path`` exists."""
    line = F.concat_ws("\t", "ngram", F.col("match_count").cast("string"))
    _write_gzip(counts.select(line.alias("value")), path)


def read_mixed_counts(spark: SparkSession, *paths: str) -> DataFrame:
    """gram_order, ngram and match_count of ``ngram TAB count`` lines of several tables.

    The order of an n-gram is its number of words, split at every single space; the
    empty n-gram is one empty word.  An n-gram has one row per line that holds it.
    """
    raw = spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(list(paths))
    ngram = F.regexp_extract("value", LAST_TAB, 1)
    return raw.select(
        F.size(F.split(ngram, " ")).alias("gram_order"),
        ngram.alias("ngram"),
        F.regexp_extract("value", LAST_TAB, 2).cast("bigint").alias("match_count"),
    )


def read_record_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text corpus files as (file_id, row_key, line).

    Every text line is its own value: repeated lines in text files are
    separate records, so row_key numbers lines uniquely (it is not a line
    position) and nothing is removed as a copy.  file_id is NULL.
    """
    raw = spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(path)
    return raw.select(
        F.lit(None).cast("bigint").alias("file_id"),
        F.monotonically_increasing_id().alias("row_key"),
        F.col("value").alias("line"),
    )


def write_record_table(records: DataFrame, path: str) -> None:
    """Save records in the corpus layout ``ngram TAB year TAB count``, as gzip files."""
    line = F.concat_ws("\t", F.col("ngram"), F.col("year").cast("string"), F.col("match_count").cast("string"))
    _write_gzip(records.select(line.alias("value")), path)


def write_ranked_model(model: DataFrame, path: str, num_files: int | None = None, compress: bool = False) -> None:
    """Write ``w1 w2 w3 p`` lines, each context in one file, each file sorted.

    Hash partitioning on (w1, w2) keeps every context in one file; the sort
    inside each partition orders the file, by full probability.  There is no
    order across files.  Without ``num_files`` their number follows the data.
    ``compress`` makes them gzip files.
    """
    by_context = [] if num_files is None else [num_files]
    line = F.concat_ws(" ", "w1", "w2", "w3", shortest_decimal(F.col("probability")))
    lines = (
        model.repartition(*by_context, "w1", "w2")
        .sortWithinPartitions("w1", "w2", F.desc("probability"), "w3")
        .select(line.alias("value"))
    )
    if compress:
        _write_gzip(lines, path)
    else:
        lines.write.mode("errorifexists").text(path)


def read_ranked_model(spark: SparkSession, path: str) -> DataFrame:
    """Read ranked model files back with their file and line numbers.

    Columns: w1, w2, w3, probability, file_no (from the part number, from 0),
    line_no (position in the file, from 0).  A file may be read as several
    splits; each split's lines are numbered in read order and offset by the
    line counts of the earlier splits of the same file.
    """
    raw = spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_base"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    parts = F.split(F.col("value"), " ")
    return raw.join(blocks, ["_file", "_block"]).select(
        F.get(parts, 0).alias("w1"),
        F.get(parts, 1).alias("w2"),
        F.get(parts, 2).alias("w3"),
        F.get(parts, 3).cast("double").alias("probability"),
        F.regexp_extract(F.col("_file"), r"^part-(\d+)", 1).cast("int").alias("file_no"),
        (F.col("_id") - F.col("_base") + F.col("_offset")).alias("line_no"),
    )
