"""Removing passages that an earlier document already holds.

Documents are factored against the rest of the corpus in the manner of
relative Lempel-Ziv parsing: a factor is the longest run of words, from where
the last one ended, that also stands in a document with a smaller id.  Factors
of at least ``min_words`` words are duplicate spans.

The corpus is indexed in reference blocks.  Every window of ``min_words``
words belongs to the block that the smallest hash of a few words in it names, so
all copies of a passage meet in one block, and neighbouring windows mostly stay
together.  Each block indexes the passages sent to it and parses them greedily:
it takes the longest match, then goes on at its end.  The windows that reach over
a factor's end may be copies from another source and are looked up as well.

A task first parses its documents against each other in the same way and asks the
blocks only for what is left.  A passage held by a third of all documents thus
costs one copy per task.

Some word sequences stand in a fixed share of all text, so their blocks would
outgrow any task.  A sample of the documents shows which ones; their windows are
dealt out one by one.  The sample decides where a window is looked up, not whether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import carrying, identified, text_array, unwrapped
from lexigram.llm.shards import SLICE_BYTES, packed, schema_of, shard_count, unpacked
from lexigram.llm.words import Words, mix, ranges, slices, window_hashes, windows_inside

ANCHOR_WORDS = 4
# Documents sampled to find common anchors, and the number of windows in a sample that
# makes one common: about a tenth of a shard's.
SAMPLE_SHARE = 1 / 256
COMMON_WINDOWS = 800


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(*breaks_on: np.ndarray) -> np.ndarray:
    """First positions of the runs over which every given array stays equal."""
    new = np.ones(len(breaks_on[0]), bool)
    new[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in breaks_on])
    return np.flatnonzero(new)


class PassageIndex:
    """A suffix index of the windows that several documents of a block hold.

    ``window`` lists the window hashes of all passages one after another; ``doc`` and
    ``passage`` say where each belongs.  Windows of a single document can't take part in
    a match and are left out, so most of a block's text costs nothing beyond one sort.
    """

    def __init__(self, window: np.ndarray, doc: np.ndarray, passage: np.ndarray) -> None:
        order = np.argsort(window)
        ordered = window[order]
        again = np.zeros(len(window) + 1, bool)
        again[1:-1] = ordered[1:] == ordered[:-1]
        again = again[1:] | again[:-1]
        order, ordered = order[again], ordered[again]
        first = _runs(ordered) if len(ordered) else np.zeros(0, np.int64)
        del ordered
        times = np.diff(np.append(first, len(order)))
        holder = doc[order]
        shared = np.minimum.reduceat(holder, first) < np.maximum.reduceat(holder, first) if len(first) else first > 0
        del holder
        symbol = np.zeros(len(window), np.int32)
        symbol[order] = np.repeat(np.where(shared, np.cumsum(shared), 0), times)
        self.at = np.flatnonzero(symbol)
        self.ids, self.doc = np.unique(doc[self.at], return_inverse=True)
        if not len(self.at):
            return
        # Stretches of shared windows that follow each other in one passage.
        self.stretches = _runs(passage[self.at], self.at - np.arange(len(self.at)))
        ends = np.append(self.stretches[1:], len(self.at))
        self.left = np.repeat(ends, ends - self.stretches) - np.arange(len(self.at))
        self._sort(symbol[self.at])

    def _sort(self, symbol: np.ndarray) -> None:
        """Sorts all suffixes; ``ranks[k]`` compares them by their first 2**k windows."""
        self.ranks, width = [symbol], 1
        while width < self.left.max():
            more = np.flatnonzero(self.left > width)
            key = self.ranks[-1].astype(np.int64) * (len(symbol) + 1)
            key[more] += self.ranks[-1][more + width]
            order = np.argsort(key)
            key = key[order]
            rank = np.ones(len(symbol), np.int32)
            rank[order[1:]] += np.cumsum(key[1:] != key[:-1], dtype=np.int32)
            self.ranks.append(rank)
            width *= 2
        self.suffixes = np.argsort(self.ranks[-1])

    def _common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many windows each pair of suffixes has in common at the start."""
        most = np.minimum(self.left[one], self.left[other])
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            open_ = np.flatnonzero(length < most)
            at = length[open_]
            equal = self.ranks[k][one[open_] + at] == self.ranks[k][other[open_] + at]
            length[open_[equal]] += 1 << k
        return np.minimum(length, most)

    def _longest(self) -> tuple[np.ndarray, np.ndarray]:
        """The longest match of every suffix with a smaller document, and where it stands.

        Among sorted suffixes it is the nearest one of a smaller document, on either side.
        """
        doc = self.doc[self.suffixes].astype(np.int32)
        first = _runs(self.ranks[0][self.suffixes])
        times = np.diff(np.append(first, len(doc)))
        asking = np.flatnonzero(doc > np.repeat(np.minimum.reduceat(doc, first), times))
        low, high = np.repeat(first, times)[asking], np.repeat(first + times, times)[asking]
        # lowest[k][i] is the smallest document among the 2**k suffixes from i on.
        lowest = [doc]
        while 2 << len(lowest) - 1 <= times.max():
            step = 1 << len(lowest) - 1
            lowest.append(np.minimum(lowest[-1][:-step], lowest[-1][step:]))
        before, after = asking.copy(), asking + 1
        for k in reversed(range(len(lowest))):
            step = 1 << k
            fits = np.flatnonzero(before - step >= low)
            before[fits[lowest[k][before[fits] - step] >= doc[asking[fits]]]] -= step
            fits = np.flatnonzero(after + step <= high)
            after[fits[lowest[k][after[fits]] >= doc[asking[fits]]]] += step
        length, source = np.zeros((2, len(doc)), np.int64)
        for found, there in ((before - 1, before > low), (after, after < high)):
            suffix, match = self.suffixes[asking[there]], self.suffixes[found[there]]
            common = self._common(suffix, match)
            longer = common > length[suffix]
            length[suffix[longer]] = common[longer]
            source[suffix[longer]] = match[longer]
        return length, source

    def factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parses all passages greedily: first window, number of windows and source document of each factor.

        After a factor, parsing goes on at the first window that reaches over its end, as
        that one may be a copy from elsewhere; windows without a match are passed over.
        """
        if not len(self.at):
            return self.at, self.at, self.ids
        length, source = self._longest()
        matched = np.where(length > 0, np.arange(len(length)), len(length))
        following = np.append(np.minimum.accumulate(matched[::-1])[::-1], len(length))
        end = self.stretches + self.left[self.stretches]
        now, found = following[self.stretches], []
        while len(now):
            inside = now < end
            now, end = now[inside], end[inside]
            found.append(now)
            now = following[now + length[now]]
        found = np.concatenate(found)
        return self.at[found], length[found], self.ids[self.doc[source[found]]]


def _anchors(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """The smallest hash of a few words within each window; equal windows have equal anchors."""
    width = min(ANCHOR_WORDS, min_words)
    return _sliding_min(window_hashes(hashes, width), min_words - width + 1)


def _common_anchors(docs: DataFrame, min_words: int) -> np.ndarray:
    """Anchors, in order, of so many windows that one task should not get them all.

    A shard's worth of text can hold ten of them at most, and hardly any in practice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part["text"])
            anchors = _anchors(words.hashes(), min_words)[windows_inside(words.rows, min_words)]
            anchor, windows = np.unique(anchors.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchor, "windows": windows})

    counts = docs.select("text").sample(SAMPLE_SHARE, seed=1).mapInArrow(count, "anchor long, windows long")
    common = counts.groupBy("anchor").agg(F.sum("windows").alias("windows")).where(F.col("windows") >= COMMON_WINDOWS)
    return np.sort(common.select("anchor").toPandas()["anchor"].to_numpy(np.int64).view(np.uint64))


def duplicate_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """The factors of ``docs`` (doc_id, text) that repeat an earlier document.

    One row per factor: doc_order and text_key identify the document,
    ``start`` and ``words`` give the span in words (from 0), and ``source`` is a
    smaller document id that holds the same words.  Spans of a document may
    touch or overlap.
    """
    shards = shard_count(docs)
    common = _common_anchors(docs, min_words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part["text"])
            at = windows_inside(words.rows, min_words)
            if not len(at):
                continue
            hashes = words.hashes()
            window = window_hashes(hashes, min_words)[at]
            anchor = _anchors(hashes, min_words)[at]
            anchor = np.where(np.isin(anchor, common), window, anchor)
            row = words.row_of_word()[at]
            doc, text = part["doc_order"].to_numpy()[row], part["text_key"].to_numpy()[row]
            start = (at - words.rows[row]).astype(np.uint32)
            # The slice is a reference block itself: what it explains needs no lookup elsewhere.
            first, length, source = PassageIndex(window, doc, row).factors()
            if len(first):
                spans = {"docs": doc[first], "texts": text[first], "starts": start[first]}
                spans |= {"counts": length.astype(np.uint32), "sources": source}
                found = packed(row[first] % shards, spans)
                yield found.append_column("windows", pa.nulls(found.num_rows, pa.binary()))
            rest = np.ones(len(at), bool)
            rest[ranges(first, length)] = False
            rest = np.flatnonzero(rest)
            if len(rest):
                first = _runs(row[rest], rest - np.arange(len(rest)), anchor[rest])
                count = np.diff(np.append(first, len(rest)))
                shard = (mix(anchor[rest[first]]) % np.uint64(shards)).astype(np.int64)
                first = rest[first]
                asked = packed(shard, {"docs": doc[first], "texts": text[first], "starts": start[first], "counts": count.astype(np.uint32)})
                asked = asked.append_column("sources", pa.nulls(asked.num_rows, pa.binary()))
                yield asked.append_column("windows", packed(np.repeat(shard, count), {"windows": window[rest]})["windows"])

    def unpacked_runs(rows: pa.Table) -> tuple[np.ndarray, ...]:
        types = {"docs": np.int64, "texts": np.int32, "starts": np.uint32, "counts": np.uint32}
        return tuple(unpacked(rows, name, dtype) for name, dtype in types.items())

    def parse(block: pa.Table) -> pa.Table:
        asks = pc.is_valid(block["windows"])
        known, asked = block.filter(pc.invert(asks)), block.filter(asks)
        doc, text, start, count = unpacked_runs(asked)
        run = np.repeat(np.arange(len(doc), dtype=np.int32), count)
        first, length, source = PassageIndex(unpacked(asked, "windows", np.uint64), doc[run], run).factors()
        run = run[first]
        at = first - (np.cumsum(count, dtype=np.int64) - count)[run] + start[run]
        factors = (doc[run], text[run], at, length, source)
        known = (*unpacked_runs(known), unpacked(known, "sources", np.int64))
        doc, text, start, length, source = (np.concatenate(values) for values in zip(factors, known))
        return pa.table({
            "doc_order": doc,
            "text_key": text,
            "start": start.astype(np.int32),
            "words": (length + min_words - 1).astype(np.int32),
            "source": source,
        })

    sent = identified(docs).drop("doc").mapInArrow(
        send, schema_of("docs", "texts", "starts", "counts", "sources", "windows")
    )
    return sent.groupBy("shard").applyInArrow(
        parse, "doc_order long, text_key int, start int, words int, source long"
    )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        words = Words(part["text"])
        spans = part["spans"].combine_chunks()
        row = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
        spans = spans.flatten()
        start = words.rows[row] + pc.struct_field(spans, "start").to_numpy(zero_copy_only=False)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + pc.struct_field(spans, "words").to_numpy(zero_copy_only=False), -1)
        removed = np.cumsum(change[:-1]) > 0
        # A removed word takes the white space after it along.
        until = np.append(words.starts[1:], len(words.data))
        last = words.rows[1:][np.diff(words.rows) > 0] - 1
        until[last] = words.offsets[1:][np.diff(words.rows) > 0]
        cut = np.zeros(len(words.data), bool)
        cut[ranges(words.starts[removed], (until - words.starts)[removed])] = True
        kept = np.concatenate([[0], np.cumsum(~cut)])[words.offsets]
        counts = np.concatenate([[0], np.cumsum(removed)])[words.rows]
        yield from pa.table({
            "doc": part["doc"],
            "text": text_array(words.data[~cut], np.diff(kept)),
            "n_words": np.diff(words.rows),
            "n_removed": np.diff(counts),
        }).combine_chunks().to_batches()


def drop_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without duplicate spans.

    Every word covered by a window of ``min_words`` words that also stands in a
    document with a smaller id goes, together with the white space after it; all
    windows are judged on the given texts.  ``n_words`` and ``n_removed`` count the
    words before and those removed, and replace columns of the same names.  A
    null text counts as empty.  Rows without an id come last; rows that share an
    id count as one document and are not compared with each other.
    """
    spans = duplicate_spans(docs.select("doc_id", "text"), min_words)
    by_doc = spans.groupBy("doc_order", "text_key").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    rows = identified(docs)
    rows = rows.join(by_doc, ["doc_order", "text_key"], "left").select("doc", "text", "spans")
    result = rows.mapInArrow(_without_spans, carrying(rows, "n_words long, n_removed long"))
    return unwrapped(result, docs.columns)
