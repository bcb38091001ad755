"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.sources.stored import write_table


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b).

    Every round takes the smallest label among a node's neighbours and then
    follows that label to its own, so the number of rounds grows with the
    logarithm of the longest path.  Each round's labels are stored, which keeps
    plans short and lets lost tasks restart from files.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(both.where("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    labels = write_table(labels, "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        tops = lower.select(F.col("node").alias("label"), F.col("label").alias("component"))
        labels = write_table(lower.join(tops, "label").select("node", "old", "component"), "labels")
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")
