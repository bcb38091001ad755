"""Removing lines that repeat across documents.

Two lines are the same when they are equal after stripping white space at
both ends and lower-casing A to Z.  A line of at least ``min_chars`` characters
that occurs in two or more documents stays only in the document with the
smallest id.

The distinct lines are indexed in shards: a minimal perfect hash numbers a
shard's line hashes, and flat arrays hold a fingerprint, a document count (1,
or 2 for more) and the first document under that number.  Documents look
their lines up in these arrays; line texts are never joined or shuffled.

A task first settles what its own documents show: if a line occurs in several
of them, only the first can keep it, and only that one has to ask the index.  So
a line held by a third of all documents costs one lookup per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import carrying, identified, row_order, text_array, unwrapped
from lexigram.llm.perfect_hash import PerfectHash
from lexigram.llm.shards import SLICE_BYTES, packed, schema_of, shard_count, unpacked
from lexigram.llm.words import Words, hash_spans, mix, ranges, slices
from lexigram.sources.stored import write_table

INDEX_SCHEMA = (
    "shard int, level_sizes array<long>, occupied binary, fingerprints binary, counts binary, first_docs binary"
)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the number of the first line of each row."""
    breaks = np.flatnonzero(data == 10)
    rows = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    total = int(rows[-1])
    starts, ends = np.empty(total, np.int64), np.empty(total, np.int64)
    inner = np.ones(total, bool)
    inner[rows[:-1]] = False
    starts[~inner], starts[inner] = offsets[:-1], breaks + 1
    inner[:] = True
    inner[rows[1:] - 1] = False
    ends[~inner], ends[inner] = offsets[1:], breaks
    return starts, ends, rows


class LineKeys:
    """Hashes of the lines that are long enough to count as repeated."""

    def __init__(self, texts: pa.ChunkedArray, min_chars: int) -> None:
        words = Words(texts, lower=True)
        starts, ends, rows = line_bounds(words.data, words.offsets)
        first = np.searchsorted(words.starts, starts)
        last = np.searchsorted(words.starts, ends) - 1
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
        line = np.flatnonzero(last >= first)
        start, end = words.starts[first[line]], words.ends[last[line]]
        long_enough = chars[end] - chars[start] >= min_chars
        line, start, end = line[long_enough], start[long_enough], end[long_enough]
        self.row = np.searchsorted(rows, line, "right") - 1
        self.number = (line - rows[self.row]).astype(np.uint32)
        self.key = hash_spans(words.data, start, end)
        self.route = hash_spans(words.data, start, end, seed=1)


def _shard_of(route: np.ndarray, shards: int) -> np.ndarray:
    return (route % np.uint64(shards)).astype(np.int64)


def _groups(keys: np.ndarray) -> np.ndarray:
    """First positions of equal keys in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def line_index(docs: DataFrame, shards: int, min_chars: int = 10) -> DataFrame:
    """One row of arrays per shard over the distinct lines of ``docs`` (doc_id, text)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            lines = LineKeys(part["text"], min_chars)
            doc = part["doc_order"].to_numpy()[lines.row]
            order = np.argsort(lines.key)
            key, doc, route = lines.key[order], doc[order], lines.route[order]
            at = _groups(key)
            if len(at):
                yield packed(_shard_of(route[at], shards), {
                    "keys": key[at],
                    "firsts": np.minimum.reduceat(doc, at),
                    "lasts": np.maximum.reduceat(doc, at),
                })

    def build(table: pa.Table) -> pa.Table:
        key = unpacked(table, "keys", np.uint64)
        order = np.argsort(key)
        key = key[order]
        at = _groups(key)
        first = np.minimum.reduceat(unpacked(table, "firsts", np.int64)[order], at)
        last = np.maximum.reduceat(unpacked(table, "lasts", np.int64)[order], at)
        key = key[at]
        numbering = PerfectHash.build(key)
        order = np.argsort(numbering.numbers(key))
        return pa.table({
            "shard": table["shard"][:1],
            "level_sizes": pa.array([numbering.sizes], pa.list_(pa.int64())),
            "occupied": pa.array([numbering.dump()], pa.binary()),
            "fingerprints": pa.array([key[order].astype(np.uint32).tobytes()], pa.binary()),
            "counts": pa.array([(1 + (last > first)[order]).astype(np.uint8).tobytes()], pa.binary()),
            "first_docs": pa.array([np.where(last > first, first, 0)[order].tobytes()], pa.binary()),
        })

    texts = docs.select(row_order().alias("doc_order"), "text")
    distinct = texts.mapInArrow(collect, schema_of("keys", "firsts", "lasts"))
    return distinct.groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def repeated_lines(docs: DataFrame, index: DataFrame, shards: int, min_chars: int = 10) -> DataFrame:
    """The lines to drop: one row per document that has any.

    Returns doc_order and text_key, which identify the document, and
    ``lines``, the numbers (from 0) of its lines that an earlier document holds.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            lines = LineKeys(part["text"], min_chars)
            doc = part["doc_order"].to_numpy()[lines.row]
            order = np.lexsort((doc, lines.key))
            at = _groups(lines.key[order])
            if not len(at):
                continue
            first = np.empty(len(order), np.int64)
            first[order] = np.repeat(doc[order[at]], np.diff(np.append(at, len(order))))
            settled = doc > first
            # Lines already known to repeat need no lookup and go to any shard.
            shard = np.where(settled, lines.row % shards, _shard_of(lines.route, shards))
            yield packed(shard, {
                "keys": np.where(settled, np.uint64(0), lines.key),
                "settled": settled,
                "docs": doc,
                "texts": part["text_key"].to_numpy()[lines.row],
                "numbers": lines.number,
            })

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        key, doc = unpacked(asked, "keys", np.uint64), unpacked(asked, "docs", np.int64)
        drop = unpacked(asked, "settled", bool).copy()
        if shard.num_rows and len(key):
            row = shard.slice(0, 1).to_pylist()[0]
            number = PerfectHash.load(row["level_sizes"], row["occupied"]).numbers(key)
            fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
            counts = np.frombuffer(row["counts"], np.uint8)
            first_docs = np.frombuffer(row["first_docs"], np.int64)
            known = (number >= 0) & (fingerprints[number] == key.astype(np.uint32))
            drop |= known & (counts[number] > 1) & (first_docs[number] < doc)
        text, number = unpacked(asked, "texts", np.int32)[drop], unpacked(asked, "numbers", np.uint32)[drop]
        doc = doc[drop]
        order = np.lexsort((number, text, doc))
        doc, text, number = doc[order], text[order], number[order]
        at = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(text.astype(np.int64), prepend=2**40) != 0))
        return pa.table({
            "doc_order": doc[at],
            "text_key": text[at],
            "lines": pa.ListArray.from_arrays(np.append(at, len(doc)).astype(np.int32), number.astype(np.int32)),
        })

    asked = identified(docs).drop("doc").mapInArrow(ask, schema_of("keys", "settled", "docs", "texts", "numbers"))
    found = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        probe, "doc_order long, text_key int, lines array<int>"
    )
    # Repeated rows name the same lines.
    return found.groupBy("doc_order", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        texts = Words(part["text"])
        starts, ends, rows = line_bounds(texts.data, texts.offsets)
        dropped = part["lines"].combine_chunks()
        counts = pc.fill_null(pc.list_value_length(dropped), 0).to_numpy(zero_copy_only=False)
        drop = np.zeros(len(starts), bool)
        drop[np.repeat(rows[:-1], counts) + dropped.flatten().to_numpy()] = True
        # A kept line takes the line break before it along, unless it is its row's first.
        kept = np.flatnonzero(~drop)
        row = np.searchsorted(rows, kept, "right") - 1
        leads = np.diff(row, prepend=-1) != 0
        start = starts[kept] - ~leads
        sizes = np.bincount(row, ends[kept] - start, minlength=part.num_rows).astype(np.int64)
        data = texts.data[ranges(start, ends[kept] - start)]
        yield from pa.table({
            "doc": part["doc"],
            "text": text_array(data, sizes),
            "n_lines": np.diff(rows),
            "n_dropped": counts.astype(np.int64),
        }).combine_chunks().to_batches()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated lines.

    ``text`` holds the remaining lines, joined by line breaks; ``n_lines`` and
    ``n_dropped`` count the lines before and those dropped, and replace columns of
    the same names.  A null or empty text is one empty line.  A text whose
    lines are all dropped becomes empty.  Rows without an id come last, so they
    keep only lines that no other document holds; rows that share an id count
    as one document.
    """
    texts = docs.select("doc_id", "text")
    shards = shard_count(texts)
    index = write_table(line_index(texts, shards, min_chars), "line-index")
    drops = repeated_lines(texts, index, shards, min_chars)
    rows = identified(docs)
    rows = rows.join(drops, ["doc_order", "text_key"], "left").select("doc", "text", "lines")
    result = rows.mapInArrow(_without_lines, carrying(rows, "n_lines long, n_dropped long"))
    return unwrapped(result, docs.columns)
