"""Record parsing, the word rule and tokenising on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexigram.functions.tokens import context_words, ngrams, order_of, tokens
from lexigram.operators.counts import corpus_total, ngram_counts, token_counts
from lexigram.operators.records import explode_records, quarantine, records_from_lines

LINES = "file_id bigint, row_key bigint, line string"


def lines(spark, values):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], LINES)


def kept(spark, values, order):
    return [(r.ngram, r.year, r.match_count) for r in records_from_lines(lines(spark, values), order).collect()]


def test_hebrew_bigram_and_extra_fields(spark):
    assert kept(spark, ["שלום עולם\t1990\t3\t2\t1"], 2) == [("שלום עולם", 1990, 3)]


def test_two_records_in_one_value_and_empty_record(spark):
    got = kept(spark, ["a b\t1990\t1\n\nc d\t1991\t2"], 2)
    assert sorted(got) == [("a b", 1990, 1), ("c d", 1991, 2)]


def test_case_and_quote_marks_are_kept(spark):
    assert sorted(kept(spark, ["A b\t1990\t1", "a b\t1990\t1"], 2)) == [("A b", 1990, 1), ("a b", 1990, 1)]
    assert kept(spark, ['" a\t1990\t1'], 2) == [('" a', 1990, 1)]


def test_trailing_space_is_trimmed_and_inner_empty_word_kept(spark):
    assert kept(spark, ["a b \t1990\t1"], 2) == [("a b", 1990, 1)]
    assert kept(spark, ["a  b\t1990\t1"], 3) == [("a  b", 1990, 1)]
    tri = ngram_counts(records_from_lines(lines(spark, ["a  b\t1990\t1"]), 3), 3).collect()
    assert [(r.w1, r.w2, r.w3) for r in tri] == [("a", "", "b")]


def test_empty_and_blank_unigrams(spark):
    assert kept(spark, ["\t1990\t1"], 1) == [("", 1990, 1)]
    assert kept(spark, [" \t1990\t1"], 1) == []


def test_bad_counts_are_dropped_and_bad_years_become_null(spark):
    assert kept(spark, ["a b\t1990\tx", "a b\t1990", "a b\t1990\t3.0", "a b\t1990\t1,204", "a b\t1990\t12\r"], 2) == []
    assert kept(spark, ["a b\tyear\t1"], 2) == [("a b", None, 1)]
    assert kept(spark, ["a b\t+1990\t+7"], 2) == [("a b", 1990, 7)]


def test_wrong_order_is_checked_before_the_count(spark):
    parsed = explode_records(lines(spark, ["a b\t1990\tx", "a b c\t1990\tx", "a b c\t19x0\t2"]), 3)
    reasons = sorted((r.record, r.reason) for r in quarantine(parsed).collect())
    assert reasons == sorted(
        [("a b c\t1990\tx", "bad_count"), ("a b c\t19x0\t2", "bad_year"), ("a b\t1990\tx", "wrong_order")]
    )


def test_counts_add_in_64_bits(spark):
    recs = records_from_lines(lines(spark, ["a\t1990\t2000000000", "a\t1991\t2000000000"]), 1)
    assert ngram_counts(recs, 1).collect()[0]["cnt"] == 4000000000


def test_empty_input_has_no_total(spark):
    recs = records_from_lines(lines(spark, []), 1)
    assert corpus_total(ngram_counts(recs, 1)).count() == 0


def test_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("  a\tb\n\nc\r\fd  ",), (None,), ("",), ("x",)], "text string")
    got = [r.t for r in df.select(tokens(F.col("text")).alias("t")).collect()]
    assert got == [["a", "b", "c", "d"], [], [], ["x"]]
    grams = df.select(ngrams(F.col("text"), (1, 2, 3)).alias("g")).collect()[0].g
    assert sorted(grams) == sorted(["a", "b", "c", "d", "a b", "b c", "c d", "a b c", "b c d"])
    orders = df.select(F.explode(ngrams(F.col("text"))).alias("g")).select(order_of(F.col("g")).alias("n"))
    assert sorted(r.n for r in orders.collect()) == [1, 1, 1, 1, 1, 2, 2, 2, 3, 3]


def test_token_counts_sum_to_all_tokens(spark):
    df = spark.createDataFrame([("a a b",), ("b\tc",), (None,), ("   ",)], "text string")
    got = {r.word: r.cnt for r in token_counts(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_context_words(spark):
    df = spark.createDataFrame([(" \ta  b\t",), ("a",), ("",), ("a b c",)], "c string")
    got = [r.w for r in df.select(context_words(F.col("c")).alias("w")).collect()]
    assert got == [["a", "b"], ["a"], [""], ["a", "b", "c"]]


def test_fail_mode_stops_on_a_bad_count(spark):
    import pytest

    ok = records_from_lines(lines(spark, ["a b\t1990\t1", "a b c\t1990\tx"]), 2, on_malformed="fail")
    assert ok.count() == 1
    with pytest.raises(Exception, match="bad count"):
        records_from_lines(lines(spark, ["a b\t1990\tx"]), 2, on_malformed="fail").collect()


def test_plain_text_records_keep_repeated_lines(spark, scratch):
    import os

    from lexigram.sources.text_tables import read_record_text

    path = os.path.join(scratch, "corpus.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a b\t1990\t2\na b\t1990\t2\nc\t1990\t1\n")
    recs = records_from_lines(read_record_text(spark, path), 2)
    assert sorted((r.ngram, r.match_count) for r in recs.collect()) == [("a b", 2), ("a b", 2)]
