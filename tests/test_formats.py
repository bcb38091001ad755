"""Native file layouts: SequenceFiles, text count tables and ranked model files.

The lines below are made up for the test; they mix LF, CR, tabs, quotes and
characters outside the Basic Multilingual Plane.
"""

from __future__ import annotations

import os

import pytest

from lexigram.plans.model_flow import run_model_flow
from lexigram.sources.sequencefile import hadoop_vint, read_deliveries, read_sequencefile, write_deliveries
from lexigram.sources.text_tables import (
    read_count_table,
    read_mixed_counts,
    read_ranked_model,
    read_record_text,
    write_count_table,
    write_mixed_counts,
    write_ranked_model,
    write_record_table,
)

ODD_LINES = [
    (7, 0, "a b\t1990\t3\t2\t1"),
    (7, 1, "x\t1990\t1\r"),
    (7, 2, "two\t1990\t1\n\nrecords\t1991\t2"),
    (7, 5, ""),
    (9, 0, '"q" 😀 ｗ\t2001\t4'),
    (9, 3, "\ttab-first"),
]


def test_hadoop_vint_matches_known_encodings():
    assert hadoop_vint(0) == b"\x00"
    assert hadoop_vint(127) == b"\x7f"
    assert hadoop_vint(128) == b"\x8f\x80"
    assert hadoop_vint(-112) == b"\x90"
    assert hadoop_vint(-113) == b"\x87\x70"
    assert hadoop_vint(300) == b"\x8e\x01\x2c"


def test_sequencefile_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_LINES, "file_id bigint, row_key bigint, line string")
    path = os.path.join(scratch, "seq")
    assert write_deliveries(df, path) == [7, 9]
    assert sorted(n for n in os.listdir(path) if n.endswith(".seq")) == ["7.seq", "9.seq"]
    with open(os.path.join(path, "7.seq"), "rb") as f:
        header = f.read(100)
    assert header.startswith(b"SEQ") and b"org.apache.hadoop.io.LongWritable" in header
    back = sorted(tuple(r) for r in read_deliveries(spark, path).collect())
    assert back == sorted(ODD_LINES)
    one = sorted(tuple(r) for r in read_sequencefile(spark, os.path.join(path, "9.seq")).collect())
    assert one == sorted((k, v) for f, k, v in ODD_LINES if f == 9)


def test_count_table_round_trip(spark, scratch):
    rows = [('"a', "", "c", 3), ("x", "y", "z", 2**40)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, cnt bigint")
    path = os.path.join(scratch, "tri")
    write_count_table(df, 3, path)
    with pytest.raises(Exception):
        write_count_table(df, 3, path)
    back = sorted((r.w1, r.w2, r.w3, r.cnt) for r in read_count_table(spark, path, 3).collect())
    assert back == sorted(rows)


def test_count_lines_with_too_few_words_are_left_out(spark, scratch):
    path = os.path.join(scratch, "mixed")
    spark.createDataFrame([("a\t1",), ("a b\t2",), ("a b c\t3",)], "value string").write.text(path)
    assert [(r.w1, r.w2, r.w3, r.cnt) for r in read_count_table(spark, path, 3).collect()] == [("a", "b", "c", 3)]


def test_ranked_files_keep_contexts_whole_and_sorted(spark, scratch):
    rows = [("a", "b", w, p) for w, p in [("c", 0.5), ("d", 0.25), ("e", 0.25), ("f", 0.1 + 0.2)]]
    rows += [("b", "c", "a", 1.0), ("ｗ", "😀", "z", 2.82879384806159e17 / 1e18), ("", "x", "y", 1e-05)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    path = os.path.join(scratch, "ranked")
    write_ranked_model(df, path, num_files=3)
    text = [line for name in sorted(os.listdir(path)) if name.startswith("part-")
            for line in open(os.path.join(path, name), encoding="utf-8").read().splitlines()]
    assert "a b f 0.30000000000000004" in text
    assert " x y 1e-05" in text
    back = read_ranked_model(spark, path).toPandas()
    assert sorted(zip(back.w1, back.w2, back.w3, back.probability)) == sorted(rows)
    assert (back.groupby(["w1", "w2"]).file_no.nunique() == 1).all()
    ab = back[(back.w1 == "a") & (back.w2 == "b")].sort_values("line_no")
    assert list(ab.w3) == ["c", "f", "d", "e"]
    for _, g in back.groupby("file_no"):
        assert sorted(g.line_no) == list(range(len(g)))


def test_ranked_files_read_back_when_split_into_many_reads(spark, scratch):
    rows = [(f"a{i % 7}", "b", f"w{i:05d}", (i % 101) / 100.0) for i in range(6000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    path = os.path.join(scratch, "ranked")
    write_ranked_model(df, path, num_files=2)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_ranked_model(spark, path).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(back) == len(rows)
    for _, g in back.groupby("file_no"):
        g = g.sort_values("line_no")
        assert list(g.line_no) == list(range(len(g)))
        keys = list(zip(g.w1, g.w2, -g.probability, g.w3))
        assert keys == sorted(keys)


def test_saved_records_are_compressed(spark, tmp_path):
    records = spark.createDataFrame([("a b", 1990, 3), ('"c', 1991, 1)], "ngram string, year int, match_count long")
    write_record_table(records, f"{tmp_path}/records")
    names = [name for name in os.listdir(f"{tmp_path}/records") if name.startswith("part-")]
    assert names and all(name.endswith(".gz") for name in names)
    lines = read_record_text(spark, f"{tmp_path}/records").select("line").collect()
    assert sorted(r.line for r in lines) == ['"c\t1991\t1', "a b\t1990\t3"]


def test_saved_counts_of_all_orders_are_compressed(spark, tmp_path):
    rows = [("a b", 3), ("", 1), ('"c d e', 2)]
    write_mixed_counts(spark.createDataFrame(rows, "ngram string, match_count long"), f"{tmp_path}/counts")
    names = [name for name in os.listdir(f"{tmp_path}/counts") if name.startswith("part-")]
    assert names and all(name.endswith(".gz") for name in names)
    back = read_mixed_counts(spark, f"{tmp_path}/counts").collect()
    assert sorted((r.ngram, r.match_count) for r in back) == sorted(rows)


def test_the_model_flow_compresses_its_ranked_files(spark, tmp_path):
    grams = [(1, "a", 4), (1, "b", 6), (2, "a b", 3), (2, "b b", 2), (3, "a b b", 2)]
    model = run_model_flow(spark.createDataFrame(grams, "gram_order int, ngram string, match_count long"), f"{tmp_path}/run")
    names = [name for name in os.listdir(f"{tmp_path}/run/ranked") if name.startswith("part-")]
    assert names and all(name.endswith(".gz") for name in names)
    back = read_ranked_model(spark, f"{tmp_path}/run/ranked").drop("file_no", "line_no").collect()
    assert back == model.drop("rank").collect() and len(back) == 1
