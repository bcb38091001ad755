"""From raw corpus lines to typed n-gram records.

A stored value holds one or more LF-separated records; empty records vanish.
Each record is ``ngram TAB year TAB count`` (later fields ignored).  A record
is *valid* for a table of order n when its n-gram has exactly n words and its
count is an optional sign and ASCII digits fitting 64 bits.  A year that is
not such an integer (fitting 32 bits) becomes NULL but does not invalidate the
record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigram.functions.parsing import (
    record_fields,
    split_records,
    strict_integer,
    trimmed_ngram,
    word_count,
)
from lexigram.sources.corpus import (
    CORPUS_LABELS,
    current_lines,
    read_corpus_files,
    read_lines,
)

RECORD_COLUMNS = ["gram_order", "ngram", "year", "match_count"]

# Quarantine reasons, in the order they are tested.
WRONG_ORDER = "wrong_order"
BAD_COUNT = "bad_count"
BAD_YEAR = "bad_year"


def explode_records(lines: DataFrame, order: int | None = None) -> DataFrame:
    """One row per non-empty record of each line, with its parsed fields.

    ``order`` is the n-gram order of the line table; when None, the lines
    carry it in a ``gram_order`` column.  Columns: file_id and row_key (where the
    lines have them), record, gram_order, words, ngram (trimmed), year_text, year,
    count_text, match_count.
    """
    origin = [name for name in ("file_id", "row_key") if name in lines.columns]
    order_col = F.col("gram_order") if order is None else F.lit(order)
    rec = lines.select(
        *origin, order_col.alias("gram_order"),
        F.explode(split_records(F.col("line"))).alias("record"),
    ).where(F.col("record") != "")
    ngram, year_text, count_text = record_fields(F.col("record"))
    return rec.select(
        *origin,
        "record",
        F.col("gram_order").cast("int").alias("gram_order"),
        word_count(ngram).alias("words"),
        trimmed_ngram(ngram).alias("ngram"),
        year_text.alias("year_text"),
        strict_integer(year_text, "int").alias("year"),
        count_text.alias("count_text"),
        strict_integer(count_text, "bigint").alias("match_count"),
    )


def is_valid(parsed: DataFrame):
    """Predicate of a record the counting jobs can use."""
    return (parsed["words"] == parsed["gram_order"]) & parsed["match_count"].isNotNull()


def records_from_lines(lines: DataFrame, order: int, on_malformed: str = "drop") -> DataFrame:
    """Valid records of already de-duplicated lines of one order.

    ``on_malformed="drop"`` leaves out records of the wrong order or with a
    bad count (see :func:`quarantine` for keeping them); ``"fail"`` stops the
    job at the first record of the right order whose count is not a number,
    as a strict loader would.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    parsed = explode_records(lines, order)
    if on_malformed == "fail":
        bad = (parsed["words"] == parsed["gram_order"]) & parsed["match_count"].isNull()
        check = F.when(bad, F.raise_error(F.concat(F.lit("bad count in record: "), parsed["record"])))
        parsed = parsed.withColumn("_check", check).where(F.col("_check").isNull())
    return parsed.where(is_valid(parsed)).select(*RECORD_COLUMNS)


def ngram_records(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    """Typed records of the current deliveries of the given corpus orders.

    Columns: gram_order int, ngram string (trimmed), year int (NULL when not a
    number), match_count bigint.
    """
    files = read_corpus_files(spark, tables_dir)
    parts = [records_from_lines(current_lines(spark, tables_dir, n, files), n) for n in orders]
    return reduce(DataFrame.unionByName, parts)


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that are not fully valid, with the first reason that applies.

    Columns: file_id, row_key, record, reason, then any ``keep`` columns.
    """
    reason = (
        F.when(parsed["words"] != parsed["gram_order"], F.lit(WRONG_ORDER))
        .when(parsed["match_count"].isNull(), F.lit(BAD_COUNT))
        .when(parsed["year"].isNull(), F.lit(BAD_YEAR))
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_id", "row_key", "record", "reason", *keep)
    )


def malformed_records(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    """Quarantined records of the current deliveries, with their reason."""
    files = read_corpus_files(spark, tables_dir)
    parts = [quarantine(explode_records(current_lines(spark, tables_dir, n, files), n)) for n in orders]
    return reduce(DataFrame.unionByName, parts)


def order_profile(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    """Records and valid count totals per corpus and number of words.

    Columns: corpus, words, records, valid_total.  Count validity is ignored
    for ``records``; ``valid_total`` sums only counts that parse.
    """
    files = read_corpus_files(spark, tables_dir)
    parts = []
    for n in orders:
        parsed = explode_records(current_lines(spark, tables_dir, n, files), n)
        parts.append(
            parsed.groupBy("words").agg(
                F.count(F.lit(1)).alias("records"),
                F.coalesce(F.sum("match_count"), F.lit(0)).cast("bigint").alias("valid_total"),
            ).select(F.lit(CORPUS_LABELS[n]).alias("corpus"), F.col("words").cast("int"), "records", "valid_total")
        )
    return reduce(DataFrame.unionByName, parts)


def shard_load_audit(spark: SparkSession, tables_dir: str, orders=(1, 2, 3)) -> DataFrame:
    """Per delivery: lines, copies, records, usable records and their total.

    One row per manifest row, including deliveries that brought no lines.
    ``is_current`` tells whether the delivery is its uri's current one.
    """
    from lexigram.sources.corpus import current_file_ids

    files = read_corpus_files(spark, tables_dir)
    per_file = []
    for n in orders:
        # One aggregation keyed by the whole row gives both the distinct lines
        # and how many copies each had.
        distinct = read_lines(spark, tables_dir, n).groupBy("file_id", "row_key", "line").agg(
            F.count(F.lit(1)).alias("copies")
        )
        line_stats = distinct.groupBy("file_id").agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
        )
        parsed = explode_records(distinct, n)
        rec_stats = parsed.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(is_valid(parsed), F.lit(1))).alias("valid_records"),
            F.sum(F.when(is_valid(parsed), parsed["match_count"])).alias("match_total"),
        )
        per_file.append(
            line_stats.join(rec_stats, "file_id", "left").select(
                "file_id", F.lit(CORPUS_LABELS[n]).alias("line_corpus"), "rows",
                (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows"),
                "records", "valid_records", "match_total",
            )
        )
    stats = reduce(DataFrame.unionByName, per_file)
    current = current_file_ids(files).withColumn("is_current", F.lit(True))
    joined = (
        files.select("file_id", "corpus")
        .join(current, "file_id", "left")
        .join(stats, (files["file_id"] == stats["file_id"]) & (files["corpus"] == stats["line_corpus"]), "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        files["file_id"],
        files["corpus"],
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
        F.coalesce(F.col("rows"), zero).alias("rows"),
        F.coalesce(F.col("repeated_rows"), zero).alias("repeated_rows"),
        F.coalesce(F.col("records"), zero).alias("records"),
        F.coalesce(F.col("valid_records"), zero).alias("valid_records"),
        F.coalesce(F.col("match_total"), zero).alias("match_total"),
    )
