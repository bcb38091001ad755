"""Exact near-duplicate groups: documents whose word shingles overlap enough.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join never lists all pairs of a group of copies:

1. Equal sets are one node from the start.
2. Shingles are ordered, those known to be frequent last.  Two similar sets
   must share several of their first shingles, so a set that shares too few of
   them with all others together has no partner and leaves the join here.
3. The remaining sets are sorted by min-hash and cut into groups of similar
   sets.  Within a group all overlaps are counted exactly.
4. Each group stores the union of its members' shingles.  Counting a set's
   shingles in that union bounds its overlap with every member; only groups that
   reach the bound, and hold sets of other components, are opened and compared.

Steps 3 and 4 together test every pair that could link two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import flagged, id_masks
from lexigram.llm.components import components
from lexigram.llm.shards import SLICE_BYTES, packed, schema_of, shard_count, unpacked
from lexigram.llm.words import Words, mix, slices, window_hashes, windows_inside
from lexigram.sources.stored import write_table

# At most this many frequent shingles are sent to all tasks (8 bytes each).
MAX_FREQUENT = 1 << 18
# Text whose sets a task makes at a time where it looks at each set on its own, and
# text per shard of shingles, in bytes.
SET_BYTES = 1 << 20
SHARD_BYTES = 8 << 20
GROUP_SETS = 256
GROUP_SHINGLES = 1 << 18
# Shingles that one step of counting overlaps looks at.
OVERLAP_COLUMNS = 1 << 13
# Between groups, similar sets are asked to share one in so many of their shingles
# among their first.  Fewer make shorter lists of first shingles, but open more groups.
JOIN_PART = 40
ARRANGEMENTS = 2

_FREQUENT = np.uint64(1 << 63)


class ShingleSets:
    """The distinct shingles of every text, in the join's order.

    ``keys`` holds the sets one after another, each sorted; ``rows`` has their
    borders.  A text with fewer words than a shingle has its whole word sequence as
    its only one; a text without words has none.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int, frequent: np.ndarray) -> None:
        words = Words(texts, lower=True)
        hashes, count = words.hashes(), np.diff(words.rows)
        word_row = words.row_of_word()
        at = windows_inside(words.rows, width)
        keys, rows = [window_hashes(hashes, width)[at]], [word_row[at]]
        for short in range(1, width):
            row = np.flatnonzero(count == short)
            keys.append(mix(window_hashes(hashes, short)[words.rows[row]] + np.uint64(short)))
            rows.append(row)
        key, row = np.concatenate(keys) & ~_FREQUENT, np.concatenate(rows)
        if len(frequent):
            near = np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)
            key = np.where(frequent[near] == key, key | _FREQUENT, key)
        order = np.argsort(key)
        order = order[np.argsort(row[order].astype(np.min_scalar_type(len(count))), kind="stable")]
        key, row = key[order], row[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        self.keys = key[new]
        self.sizes = np.bincount(row[new], minlength=len(count))
        self.rows = np.concatenate([[0], np.cumsum(self.sizes)])

    def digests(self, seed: int) -> np.ndarray:
        """A hash of each whole set; 0 for empty ones."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.keys + np.uint64(seed)))])
        return (sums[self.rows[1:]] - sums[self.rows[:-1]]).view(np.int64)


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles a set of ``size`` shares with a similar one."""
    return -(-size * percent // 100)


def _margin(size: np.ndarray) -> np.ndarray:
    """How many of their first shingles two sets of ``size`` are asked to share."""
    return 1 + size // 10


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, of which similar sets share at least the margin."""
    return np.minimum(size, size - _least_overlap(size, percent) + _margin(size))


def _enough(size: Column, percent: int, part: int = 10) -> Column:
    """The margin of the smallest set that can be similar to one of ``size``."""
    return 1 + F.floor(F.ceil(size * percent / 100) / part)


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted keys of the most frequent shingles, as far as tasks see them repeat.

    They only decide the order of shingles, so that common passages don't make
    candidates; the links found are the same for any choice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            keys, counts = np.unique(ShingleSets(part["text"], width, np.zeros(0, np.uint64)).keys, return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_pydict({"key": keys[often].view(np.int64), "docs": counts[often]})

    counted = docs.select("text").mapInArrow(count, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))
    top = counted.where("docs >= 16").orderBy(F.desc("docs"), "key").limit(MAX_FREQUENT)
    return np.sort(np.array([row.key for row in top.select("key").toLocalIterator()], np.int64).view(np.uint64))


def _shared_counts(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """How many of each set's first shingles any different set has among its own."""
    shards = shard_count(docs, shard_bytes=SHARD_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sets = ShingleSets(part["text"], width, frequent)
            digest, one = np.unique(sets.digests(0), return_index=True)
            one = one[sets.sizes[one] > 0]
            if not len(one):
                continue
            first = _prefix(sets.sizes[one], percent)
            row = np.repeat(np.arange(len(one)), first)
            at = np.arange(len(row)) + np.repeat(sets.rows[one] - np.cumsum(first) + first, first)
            key, digest = sets.keys[at], sets.digests(0)[one]
            # A shingle that several sets here share needs no answer, only a witness.
            order = np.argsort(key)
            starts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
            times = np.diff(np.append(starts, len(key)))
            settled = np.empty(len(key), bool)
            settled[order] = np.repeat(times > 1, times)
            witness = order[starts[times > 1]]
            known = np.bincount(row[settled], minlength=len(one))
            ask = np.flatnonzero(~settled)
            keys = np.concatenate([key[ask], key[witness], np.zeros(len(one), np.uint64)])
            kind = np.repeat(np.array([0, 1, 2], np.uint8), [len(ask), len(witness), len(one)])
            route = np.concatenate([mix(keys[: len(ask) + len(witness)]), np.arange(len(one), dtype=np.uint64)])
            yield packed((route % np.uint64(shards)).astype(np.int64), {
                "keys": keys,
                "kinds": kind,
                "sets": np.concatenate([digest[row[ask]], np.zeros(len(witness), np.int64), digest]),
                "counts": np.concatenate([np.zeros(len(ask) + len(witness), np.int32), known.astype(np.int32)]),
            })

    def count(block: pa.Table) -> pa.Table:
        kind, sets = unpacked(block, "kinds", np.uint8), unpacked(block, "sets", np.int64)
        known, counts = sets[kind == 2], unpacked(block, "counts", np.int32)[kind == 2]
        key, owner = unpacked(block, "keys", np.uint64)[kind < 2], sets[kind < 2]
        asked = kind[kind < 2] == 0
        order = np.argsort(key)
        key, owner, asked = key[order], owner[order], asked[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        if len(starts):
            times = np.diff(np.append(starts, len(key)))
            differ = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
            witnessed = np.logical_or.reduceat(~asked, starts)
            owner = owner[np.repeat(differ | witnessed, times) & asked]
        found, times = np.unique(np.concatenate([owner, np.repeat(known, counts)]), return_counts=True)
        return pa.Table.from_batches([packed(found % shards, {"sets": found, "counts": times.astype(np.int32)})])

    def add(block: pa.Table) -> pa.Table:
        found, place = np.unique(unpacked(block, "sets", np.int64), return_inverse=True)
        shared = np.bincount(place, unpacked(block, "counts", np.int32), len(found)).astype(np.int64)
        return pa.table({"digest": found, "shared": shared})

    sent = docs.select("text").mapInArrow(send, schema_of("keys", "kinds", "sets", "counts"))
    counts = sent.groupBy("shard").applyInArrow(count, schema_of("sets", "counts"))
    return counts.groupBy("shard").applyInArrow(add, "digest long, shared long")


def _set_table(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """One row per document: its node id, set size, sorted shingles and min-hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SET_BYTES):
            sets = ShingleSets(part["text"], width, frequent)
            filled = sets.sizes > 0
            columns = {"node": part["node"].filter(pa.array(filled)), "size": sets.sizes[filled]}
            starts = sets.rows[:-1][filled]
            if not len(starts):
                continue
            for k in range(2 * ARRANGEMENTS):
                least = np.minimum.reduceat(mix(sets.keys + np.uint64(k + 1)), starts)
                columns[f"min_{k}"] = least.view(np.int64)
            offsets = pa.py_buffer((np.append(starts, len(sets.keys)) * 8).astype(np.int32))
            columns["shingles"] = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(sets.keys)])
            yield from pa.table(columns).combine_chunks().to_batches()

    minima = ", ".join(f"min_{k} long" for k in range(2 * ARRANGEMENTS))
    return docs.mapInArrow(run, f"node long, size long, {minima}, shingles binary")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles for every pair of a left and a right set.

    Both sides may be the same list; a set's overlap with itself is then too low.
    """
    sets, split = (left, 0) if right is left else ([*left, *right], len(left))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = times > 1
    place = np.cumsum(useful) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[useful[column]]
    column = place[column[useful[column]]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for first in range(0, int(useful.sum()), OVERLAP_COLUMNS):
        a, b = np.searchsorted(column, [first, first + OVERLAP_COLUMNS])
        has = np.zeros((len(sets), OVERLAP_COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has[: len(left)] @ has[split:].T
    return common.astype(np.int64)


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    common = _overlaps(left, right)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return 100 * common >= percent * (sizes - common)


def _grouped(sets: DataFrame, arrangement: int, percent: int) -> DataFrame:
    """Groups of sets that are neighbours when sorted by min-hash, linked inside.

    Returns each node with its ``group`` and the smallest node that links within
    the group lead to, as ``label``.
    """

    def link(group: int, nodes: list[int], shingles: list[np.ndarray]) -> pa.RecordBatch:
        similar = _similar(shingles, shingles, percent)
        node = np.array(nodes, np.int64)
        label = node
        while True:
            lower = np.where(similar, label[None, :], label[:, None]).min(axis=1)
            if (lower == label).all():
                return pa.RecordBatch.from_pydict({"node": node, "group": np.full(len(node), group), "label": label})
            label = lower

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        nodes, shingles, total = [], [], 0
        for batch in batches:
            for node, value in zip(batch["node"].to_pylist(), batch["shingles"]):
                keys = np.frombuffer(value.as_buffer(), np.uint64)
                if nodes and (len(nodes) == GROUP_SETS or total + len(keys) > GROUP_SHINGLES):
                    yield link(group, nodes, shingles)
                    group, nodes, shingles, total = group + 1, [], [], 0
                nodes.append(node)
                shingles.append(keys)
                total += len(keys)
        if nodes:
            yield link(group, nodes, shingles)

    order = [f"min_{2 * arrangement}", f"min_{2 * arrangement + 1}", "node"]
    arranged = sets.select(*order, "shingles").repartitionByRange(*order).sortWithinPartitions(*order)
    return arranged.mapInArrow(run, "node long, group long, label long")


def _links_between(sets: DataFrame, groups: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between components, found through the shingle unions of ``groups``."""
    first = F.least(F.col("size"), F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 + F.floor(F.col("size") / JOIN_PART))
    own = ("node", "size", "component", "group")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["first"].to_numpy()
            found = [np.frombuffer(v.as_buffer(), np.int64, n) for v, n in zip(batch["shingles"], count)]
            row = pa.array(np.repeat(np.arange(len(count)), count))
            key = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            place = np.arange(len(key)) - np.repeat(np.cumsum(count) - count, count)
            # The larger a similar set, the more is shared, and the earlier that starts.
            size = np.repeat(batch["size"].to_numpy(), count)
            reach = pa.array((size + size // JOIN_PART - place) * (100 + percent) // percent - size)
            yield pa.RecordBatch.from_arrays([*(batch[name].take(row) for name in own), key, reach], [*own, "key", "reach"])

    # Larger components get larger numbers.  Of two sets, that of the smaller component
    # asks for the other's group, so a large group of copies asks for next to nothing.
    placed = groups.select("node", "group").join(labels, "node", "left")
    placed = placed.select("node", "group", F.coalesce("component", "node").alias("label"))
    ranked = placed.groupBy("label").agg(F.count("*").alias("members")).orderBy("members", "label")
    ranked = write_table(ranked.select("label", F.monotonically_increasing_id().alias("component")), "ranked-components")
    nodes = write_table(placed.join(ranked, "label").select("node", "group", "component"), "nodes")
    listed = sets.select("node", "size", "shingles").join(nodes, "node").withColumn("first", first.cast("long"))
    listed = listed.mapInArrow(keys, "node long, size long, component long, group long, key long, reach long")
    listed = write_table(listed, "node-shingles")
    contested = listed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    listed = listed.join(contested.where("low < high").select("key"), "key", "left_semi")
    union = listed.groupBy("key", F.col("group").alias("other")).agg(
        F.max("component").alias("high"), F.min("size").alias("least"), F.max("reach").alias("other_reach")
    )
    # Pairs within a group are settled.  A shingle counts between sets of sizes that
    # have it among the first they share, seen from either side.
    met = (F.col("group") != F.col("other")) & (F.col("component") < F.col("high"))
    met &= (F.col("least") <= F.col("reach")) & (F.col("size") <= F.col("other_reach"))
    bounded = listed.join(union, "key").where(met).groupBy("node", "size", "other").agg(F.count("*").alias("common"))
    opened = bounded.where(F.col("common") >= _enough(F.col("size"), percent, JOIN_PART)).select("node", "size", "other")
    opened = write_table(opened, "open-groups")

    def compare(asking: pa.Table, group: pa.Table) -> pa.Table:
        left = [np.frombuffer(v.as_buffer(), np.uint64) for v in asking["shingles"]]
        right = [np.frombuffer(v.as_buffer(), np.uint64) for v in group["shingles"]]
        pairs = [np.zeros((2, 0), np.int64)]
        if right:
            a, b = asking["node"].to_numpy(), group["node"].to_numpy()
            apart = asking["component"].to_numpy()[:, None] != group["component"].to_numpy()[None, :]
            for at in range(0, len(left), GROUP_SETS):
                linked = _similar(left[at : at + GROUP_SETS], right, percent) & apart[at : at + GROUP_SETS]
                x, y = np.nonzero(linked)
                pairs.append(np.stack([a[at + x], b[y]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})

    # Questions to one group are dealt over as many copies of it as they need.
    share = F.count("*") / (4 * GROUP_SETS) + F.sum("size") / (4 * GROUP_SHINGLES)
    copies = opened.groupBy("other").agg(F.ceil(share).cast("int").alias("copies"))
    members = nodes.join(sets.select("node", "shingles"), "node")
    asking = (
        opened.select("node", "other")
        .join(copies, "other")
        .withColumn("copy", F.pmod(F.hash("node"), F.col("copies")))
        .join(members.drop("group"), "node")
        .select("other", "copy", "node", "component", "shingles")
    )
    held = (
        members.withColumnRenamed("group", "other")
        .join(copies, "other")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select("other", "copy", "node", "component", "shingles")
    )
    # Both sides come from the same tables; new names for one keep their columns apart.
    held = held.toDF(*(f"held_{name}" for name in held.columns)).toDF(*held.columns)
    return asking.groupBy("other", "copy").cogroup(held.groupBy("other", "copy")).applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    A document's set holds its distinct shingles of ``width`` lower-cased words.
    Two documents link when their sets' Jaccard similarity is at least ``percent``
    percent.  Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links lead to, for every row.  Texts without words (null ones too) link
    with nothing.  Rows that share a doc_id count as one document.
    """
    texts = docs.select("doc_id", "text")
    frequent = frequent_shingles(texts, width)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SET_BYTES):
            sets = ShingleSets(part["text"], width, frequent)
            yield from pa.table({
                "doc_id": part["doc_id"],
                "n_shingles": sets.sizes,
                "digest": sets.digests(0),
                "check": sets.digests(1 << 32),
            }).combine_chunks().to_batches()

    members = texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_shingles long, digest long, check long"
    )
    members = write_table(members, "shingle-digests")
    filled = members.where("n_shingles > 0 and doc_id is not null")
    same = ["digest", "check", "n_shingles"]
    classes = write_table(filled.groupBy(*same).agg(F.min("doc_id").alias("node")), "shingle-classes")
    shared = _shared_counts(texts, width, percent, frequent)
    candidates = classes.join(shared, "digest").where(F.col("shared") >= _enough(F.col("n_shingles"), percent))
    candidates = write_table(id_masks(candidates.select("node")), "candidates")
    chosen = flagged(texts.select(F.col("doc_id").cast("long").alias("node"), "text"), candidates, "node", "chosen").where("chosen")
    sets = write_table(_set_table(chosen.select("node", "text"), width, percent, frequent), "shingle-sets")

    groups = [write_table(_grouped(sets, k, percent), "groups") for k in range(ARRANGEMENTS)]
    links = reduce(DataFrame.union, groups).where("node <> label").select(F.col("node").alias("a"), F.col("label").alias("b"))
    labels = components(links)
    more = write_table(_links_between(sets, groups[0], labels, percent), "links-between")
    labels = components(links.union(more))

    found = classes.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    result = members.join(found, same, "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return result.select("doc_id", "n_shingles", F.coalesce(alone, "doc_id").alias("component_id"))
