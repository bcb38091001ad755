"""A Merkle tree over a table, with a witness for every row.

Whoever holds the root hash can check any single row against it with the row's
witness: the hashes beside its path to the root.

Rows are appended to a tree one after another.  A node that arrives finds its
earlier siblings complete and starts its witness with them; every later sibling
extends that witness as soon as its own subtree is complete.  Tasks do this for
aligned blocks of rows.  The roots of the blocks are then appended in the same way,
and so on until one node is left.  On the way back, each block hands the witness of
its root down to its rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigram.llm.columns import row_order, unwrapped
from lexigram.plans.common import write_table

ARITY = 8
# Levels of the tree that one task builds at a time, and the nodes these take in.
BLOCK_LEVELS = 4
BLOCK = ARITY**BLOCK_LEVELS

WITNESS = "array<struct<left: string, right: string>>"


def row_hash(*values: Column) -> Column:
    """The SHA-256 of a row: each value after its UTF-8 length and a colon, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in sized)), 256)


def folded_root(leaf: Column) -> Column:
    """The root that follows from a row's hash and its ``witness``: the manifest's, if the row is unaltered."""
    return F.aggregate("witness", leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_hash() -> Column:
    """The SHA-256 of all hashes in ``witness``, in order."""
    return F.sha2(F.concat_ws("", F.transform("witness", lambda step: F.concat(step["left"], step["right"]))), 256)


class Node:
    """A subtree's root with its witness so far: the hashes to its left and right, then its parent's."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str) -> None:
        self.digest, self.left, self.right, self.parent = digest, "", "", None


class Tree:
    """An append-only tree that remembers its incomplete runs of siblings, lowest level first."""

    def __init__(self) -> None:
        self.open: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        run = self.open[level]
        node.left = "".join(sibling.digest for sibling in run)
        for sibling in run:
            sibling.right += node.digest
        run.append(node)
        if len(run) == ARITY:
            self.close(level)

    def close(self, level: int) -> None:
        """Completes the subtree of a level's open run and appends it to the next level."""
        run, self.open[level] = self.open[level], []
        parent = Node(sha256("".join(node.digest for node in run).encode()).hexdigest())
        for node in run:
            node.parent = parent
        if level + 1 == len(self.open):
            self.open.append([])
        self.append(parent, level + 1)

    def finish(self, levels: int | None = None) -> Node:
        """Completes all runs and returns the root: the only node left, or that after ``levels`` levels."""
        level = 0
        while level != levels and (levels or len(self.open[level]) != 1 or any(self.open[level + 1 :])):
            if self.open[level]:
                self.close(level)
            level += 1
        return self.open[level][0]


def grow(digests: Iterable[str], whole: bool) -> tuple[list[Node], Node]:
    """The leaves and the root of one block; a whole tree ends as soon as one node is left."""
    tree, leaves = Tree(), [Node(digest) for digest in digests]
    for leaf in leaves:
        tree.append(leaf)
    return leaves, tree.finish(None if whole else BLOCK_LEVELS)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stores ``rows``, adding their ``ordinal`` in ``order`` within each ``tree`` and its ``size``.

    The table is sorted over all tasks; a row's place follows from that in its file
    and from the number of rows in the files before it.
    """
    keys = ["tree", *order]
    stored = write_table(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "merkle-nodes")
    placed = stored.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = placed.groupBy("tree", "file").agg(
        F.min(F.struct(*order)).alias("first"), F.min("at").alias("start"), F.count(F.lit(1)).alias("rows")
    )
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("tree", "file", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return placed.join(files, ["tree", "file"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("ordinal"), "size")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every block of ``nodes`` as the nodes of the next table up."""

    def run(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1)
        size, ordinal = first["size"][0].as_py(), first["ordinal"][0].as_py()
        order = pc.sort_indices(block["ordinal"])
        _, root = grow(block["digest"].take(order).to_pylist(), size <= BLOCK)
        return pa.table({
            "tree": first["tree"], "ordinal": [ordinal // BLOCK], "size": [-(-size // BLOCK)], "digest": [root.digest]
        })

    narrow = nodes.select("tree", "ordinal", "size", "digest")
    blocks = narrow.groupBy("tree", F.expr(f"ordinal div {BLOCK}"))
    return write_table(blocks.applyInArrow(run, "tree string, ordinal long, size long, digest string"), "merkle-roots")


def levels_of(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of these in turn and so on, up to one root per tree."""
    levels = [nodes, block_roots(nodes)]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(block_roots(levels[-1]))
    return levels


def handed_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Passes witnesses from the roots of all trees down to the lowest of ``levels``.

    ``above`` has each tree's witness and other columns, which reach all its nodes.
    """
    passed = [name for name in above.columns if name not in ("tree", "witness")]
    above = above.withColumn("ordinal", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):

        def run(block: pa.Table, root: pa.Table) -> pa.Table:
            block = block.take(pc.sort_indices(block["ordinal"]))
            leaves, _ = grow(block["digest"].to_pylist(), block["size"][0].as_py() <= BLOCK)
            shared = root["witness"][0].as_py()
            shared_left, shared_right = [s["left"] for s in shared], [s["right"] for s in shared]
            left, right, ends = [], [], [0]
            for node in leaves:
                while node.parent:
                    left.append(node.left)
                    right.append(node.right)
                    node = node.parent
                left += shared_left
                right += shared_right
                ends.append(len(left))
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
            repeated = {name: root[name].take(pa.array(np.zeros(len(leaves), np.int64))) for name in passed}
            return pa.table({**{name: block[name] for name in block.column_names}, "witness": witness, **repeated})

        roots = above.select("tree", "ordinal", "witness", *passed)
        schema = T.StructType([*nodes.schema, *roots.schema[2:]])
        blocks = nodes.groupBy("tree", F.expr(f"ordinal div {BLOCK}"))
        above = blocks.cogroup(roots.groupBy("tree", "ordinal")).applyInArrow(run, schema)
    return above


def build_manifest(leaves: DataFrame, group: str = "lang") -> DataFrame:
    """``leaves`` (doc_id, leaf, the column ``group`` and any others) with subroot, root and witness.

    ``leaf`` is a row's hash (see ``row_hash``).  Each group has a tree of its own over
    its rows by doc_id, with root ``subroot``; the subroots, by group with null first,
    are the leaves of the tree of ``root``.  Every eight neighbouring nodes have a
    parent, the last ones of a level also if there are fewer.  ``witness`` lists, from
    the leaf to the root, the joined hashes of the siblings on both sides
    (see ``folded_root``).  New columns replace those of the same names.

    Rows without an id come last; rows with the same id lie side by side in the order
    of their hashes.  No rows give an empty result.
    """
    others = (F.col(f"`{name}`") for name in leaves.columns if name.lower() != "leaf")
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*others).alias("doc"), tree.alias("tree"), row_order().alias("doc_order"), F.col("leaf").alias("digest"))
    groups = levels_of(numbered(rows, ["doc_order", "digest"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    whole = levels_of(numbered(subroots, ["group"]))
    top = whole[-1].select("tree", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("root"))
    found = handed_down(whole, top).select(F.col("group").alias("tree"), "witness", F.col("digest").alias("subroot"), "root")
    found = handed_down(groups, found).select("doc", F.col("digest").alias("leaf"), "subroot", "root", "witness")
    return unwrapped(found, leaves.columns)
