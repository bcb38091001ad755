"""Intermediate tables written to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexigram.session import run_dir


def write_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table.

    With no ``path``, the table goes to a new folder under the shared
    folder.  Reading the stored table back cuts the lineage: later steps and
    retries start from the written files, not from the raw input, and every
    later reader sees exactly the same rows.
    """
    spark = df.sparkSession
    target = path or run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
