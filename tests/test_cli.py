"""The command line runs a job over a folder of tables and saves the result."""

from __future__ import annotations

import os

from lexigram import cli
from lexigram.session import list_dir, shared_dir, temporary_tables
from lexigram.sources.stored import write_table


def test_run_writes_the_result(spark, small_tables, scratch):
    out, runs = os.path.join(scratch, "totals"), f"{shared_dir(spark)}/lexigram-runs"
    before = list_dir(spark, runs)
    assert cli.main(["trigram_model", small_tables, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert list_dir(spark, runs) == before


def test_only_tables_made_inside_the_block_are_removed(spark, scratch):
    kept, named = write_table(spark.range(3), "kept"), os.path.join(scratch, "named")
    with temporary_tables(spark):
        write_table(spark.range(3), "named", named)
        with temporary_tables(spark):
            gone = write_table(spark.range(3), "gone").inputFiles()[0]
        assert not os.path.exists(gone.removeprefix("file://"))
    assert kept.count() == spark.read.parquet(named).count() == 3
