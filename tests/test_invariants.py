"""Laws the decade statistics and word counts obey on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexigram.plans import decade_flow, text_flows
from oracle import duckdb_frame


def test_decade_sums_equal_the_decade_total(spark, small_tables):
    stats = decade_flow.decade_bigram_stats_job(spark, small_tables)
    per_decade = stats.groupBy("decade").agg(
        F.sum("pair_count").alias("pairs"), F.max("decade_total").alias("total"),
        F.countDistinct("decade_total").alias("totals"),
    ).collect()
    assert per_decade and all(r.pairs == r.total and r.totals == 1 for r in per_decade)
    left = stats.select("decade", "w1", "left_count").distinct().groupBy("decade").agg(
        F.sum("left_count").alias("s")
    )
    right = stats.select("decade", "w2", "right_count").distinct().groupBy("decade").agg(
        F.sum("right_count").alias("s")
    )
    totals = {r.decade: r.total for r in per_decade}
    assert all(totals[r.decade] == r.s for r in left.collect())
    assert all(totals[r.decade] == r.s for r in right.collect())


def test_long_layout_totals_only_for_total_rows(spark, small_tables):
    long = decade_flow.decade_stats_long_job(spark, small_tables)
    assert long.where((F.col("stat") == "total") & F.col("w1").isNotNull()).count() == 0
    assert long.where((F.col("stat") != "total") & F.col("w1").isNull()).count() == 0


def test_word_count_sums_to_all_page_tokens(spark, small_tables):
    total = duckdb_frame(
        small_tables,
        r"SELECT count(*) AS n FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), "
        r"'[^ \t\n\r\f]+')) FROM book_pages)",
    ).n[0]
    counted = text_flows.word_count_job(spark, small_tables).agg(F.sum("cnt")).first()[0]
    assert counted == total
