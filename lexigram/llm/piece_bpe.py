"""SentencePiece BPE encoding that keeps track of the original text.

A text is normalised first: at every position, the longest entry of the model's
compiled character map replaces what it matches, and each normalised byte records
where it comes from.  Every piece therefore has an exact byte span in the original,
whatever normalisation did to it.

No piece of a usual model goes on past the start of a word, so each distinct word is
encoded once per Python worker and whole texts are put together from them.
"""

from __future__ import annotations

import codecs
import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import carrying, identified, unwrapped
from lexigram.llm.token_cache import TokenCache, kept_by_worker
from lexigram.llm.words import hash_spans, ranges, slices, text_bytes

# Text that a task normalises at a time; every byte takes some 50 bytes of arrays meanwhile.
SLICE_BYTES = 1 << 20

SPACE_MARK = "▁"
_MARK_BYTES = np.frombuffer(SPACE_MARK.encode(), np.uint8)
# Kinds of pieces in model files.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NO_PIECE = float("inf")
# Characters from which on a queue finds the next merge faster than a search.
QUEUE_FROM = 100


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, then their replacements.

    A trie unit holds the byte that leads to it, whether an entry ends there, and
    what to combine with the next byte to find the next unit.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.replacements = compiled[4 + size :]

    def _next(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and replacement of the longest entry at each start that ends by its limit; length 0 for none."""
        lengths, found = np.zeros((2, len(starts)), np.int64)
        if not len(self.units):
            return lengths, found
        which = np.arange(len(starts))
        node = np.full(len(starts), self._next(self.units[0]))
        depth = 0
        while len(which):
            inside = starts[which] + depth < limits[which]
            which, node = which[inside], node[inside]
            byte = data[starts[which] + depth].astype(np.int64)
            node = node ^ byte
            unit = self.units[node]
            same = unit & 0x800000FF == byte
            which, node, unit = which[same], node[same] ^ self._next(unit[same]), unit[same]
            depth += 1
            ends = (unit >> 8) & 1 == 1
            lengths[which[ends]] = depth
            found[which[ends]] = self.units[node[ends]] & 0x7FFFFFFF
        return lengths, found

    def replacement(self, at: int) -> bytes:
        return self.replacements[at : self.replacements.index(b"\0", at)]


class Normalizer:
    """Normalises many texts at once, with the source position of every byte it returns."""

    def __init__(self, spec: bytes) -> None:
        fields = dict(message_fields(spec))
        self.map = CharacterMap(fields.get(2, b""))
        self.dummy_prefix, self.remove_extra = bool(fields.get(3, 1)), bool(fields.get(4, 1))
        if not fields.get(5, 1):
            raise ValueError("models that keep spaces as they are can't be used")

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes, their source positions, the row offsets, and where each row's source ends.

        All bytes of a character come from its start.  Spaces become U+2581.
        """
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        source = np.repeat(starts, np.diff(np.append(starts, len(data))))
        copies, replaced = np.ones(len(data), np.int64), []
        lengths, found = self.map.longest(data, starts, offsets[np.searchsorted(offsets, starts, "right")])
        done = 0
        for k in np.flatnonzero(lengths).tolist():
            start, length = int(starts[k]), int(lengths[k])
            if start >= done:
                done = start + length
                new = self.map.replacement(int(found[k]))
                copies[start:done] = 0
                copies[start] = len(new)
                replaced.append((start, new))
        before = np.concatenate([[0], np.cumsum(copies)])
        text, source, rows = np.repeat(data, copies), np.repeat(source, copies), before[offsets]
        for start, new in replaced:
            text[before[start] : before[start] + len(new)] = np.frombuffer(new, np.uint8)

        ends = offsets[1:].copy()
        if self.remove_extra:
            space = text == 0x20
            after = np.concatenate([[True], space])[: len(text)]
            after[rows[:-1][np.diff(rows) > 0]] = True
            text, source, rows = kept_bytes(~(space & after), text, source, rows)
        if self.dummy_prefix:
            filled = rows[:-1][np.diff(rows) > 0]
            text, source = np.insert(text, filled, 0x20), np.insert(source, filled, source[filled])
            rows = rows + np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
        space = text == 0x20
        widths = np.where(space, len(_MARK_BYTES), 1)
        before = np.concatenate([[0], np.cumsum(widths)])
        text, source, rows = np.repeat(text, widths), np.repeat(source, widths), before[rows]
        for k, byte in enumerate(_MARK_BYTES):
            text[before[:-1][space] + k] = byte
        if self.remove_extra:
            mark, last = is_mark(text), rows[1:].copy()
            keep = np.ones(len(text), bool)
            while len(at := np.flatnonzero((last > rows[:-1]) & mark[last - 3])):
                last[at] -= 3
                ends[at] = source[last[at]]
                for k in range(3):
                    keep[last[at] + k] = False
            text, source, rows = kept_bytes(keep, text, source, rows)
        return text, source, rows, ends


def kept_bytes(keep: np.ndarray, text: np.ndarray, source: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return text[keep], source[keep], np.concatenate([[0], np.cumsum(keep)])[rows]


def is_mark(text: np.ndarray) -> np.ndarray:
    """Whether a space mark starts at each byte, followed by three times False."""
    found = np.zeros(len(text) + 3, bool)
    found[: max(0, len(text) - 2)] = (text[:-2] == _MARK_BYTES[0]) & (text[1:-1] == _MARK_BYTES[1]) & (text[2:] == _MARK_BYTES[2])
    return found


class PieceBpe:
    """Encoder and decoder for a SentencePiece model file of the BPE kind with byte pieces."""

    def __init__(self, model: bytes) -> None:
        fields = list(message_fields(model))
        pieces = [dict(message_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = ({k: v for number, value in fields if number == n for k, v in message_fields(value)} for n in (2, 3))
        self.texts = [piece[1].decode() for piece in pieces]
        self.kinds = np.array([piece.get(3, NORMAL) for piece in pieces])
        if trainer.get(3) != 2 or not set(self.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE} or (self.kinds == BYTE).sum() != 256:
            raise ValueError("only BPE models with byte pieces and without user-defined ones can be used")
        self.normalize = Normalizer(next((value for number, value in fields if number == 3), b""))
        # The best piece costs least.
        self.costs = {
            text: -struct.unpack("<f", piece.get(2, b"\0" * 4))[0]
            for text, piece, kind in zip(self.texts, pieces, self.kinds) if kind == NORMAL
        }
        self.ids = {text: number for number, text in enumerate(self.texts) if self.kinds[number] == NORMAL}
        self.byte_ids = {int(text[3:5], 16): number for number, text in enumerate(self.texts) if self.kinds[number] == BYTE}
        self.begin, self.end = (self.texts.index(trainer.get(n, name).decode()) for n, name in ((46, b"<s>"), (47, b"</s>")))
        self.word_starts = all(SPACE_MARK not in text.lstrip(SPACE_MARK) for text in self.ids)
        # What a piece covers of the normalised text, and what it is decoded to.
        self.widths = np.array([1 if kind == BYTE else len(text.encode()) if kind == NORMAL else 0 for text, kind in zip(self.texts, self.kinds)])
        unknown = trainer.get(44, " ⁇ ".encode())
        self.decoded = [
            {NORMAL: text.replace(SPACE_MARK, " ").encode(), UNKNOWN: unknown, CONTROL: b""}.get(kind, b"")
            for text, kind in zip(self.texts, self.kinds.tolist())
        ]
        for byte, number in self.byte_ids.items():
            self.decoded[number] = bytes([byte])

    def encode(self, text: str) -> list[int]:
        """The ids of normalised text: the neighbours that form the best piece merge first, the leftmost of equals."""
        parts = self._merged(list(text)) if len(text) < QUEUE_FROM else self._merged_by_queue(list(text))
        ids: list[int] = []
        for part in parts:
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.byte_ids[byte] for byte in part.encode()]
        return ids

    def _merged(self, parts: list[str]) -> list[str]:
        """Merges the parts of a short text, looking through all neighbours each time."""
        cost = self.costs.get
        costs = [cost(left + right, NO_PIECE) for left, right in zip(parts, parts[1:])]
        while costs and (least := min(costs)) != NO_PIECE:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def _merged_by_queue(self, parts: list[str]) -> list[str]:
        """The same for texts of any length, with the neighbours in a priority queue."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, int, int]] = []

        def consider(left: int, right: int) -> None:
            merged = parts[left] + parts[right]
            if merged in self.costs:
                heapq.heappush(waiting, (self.costs[merged], left, right, len(merged)))

        for left in range(len(parts) - 1):
            consider(left, left + 1)
        while waiting:
            _, left, right, size = heapq.heappop(waiting)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                consider(left, after[left])
            if before[left] >= 0:
                consider(before[left], left)
        return [part for part in parts if part]


def word_bounds(text: np.ndarray, rows: np.ndarray, cut: bool) -> np.ndarray:
    """Where the separately encoded parts of normalised rows start: each row, and each word if ``cut``."""
    firsts = rows[:-1][np.diff(rows) > 0]
    if not cut:
        return firsts
    mark = is_mark(text)
    at = np.flatnonzero(mark)
    return np.union1d(at[(at < 3) | ~mark[at - 3]], firsts)


def encode_pieces(docs: DataFrame, model_file: str, begin: bool = True, end: bool = True) -> DataFrame:
    """Adds ``ids`` and ``bounds`` to ``docs`` (doc_id, text and any other columns).

    Both hold little-endian unsigned 32-bit integers.  Piece k covers the bytes of the
    original text from ``bounds[k]`` to ``bounds[k + 1]``; of the byte pieces that spell
    a character, the last one covers it.  ``begin`` and ``end`` add the model's ids for
    the start and end of a text, which cover nothing.  A null text counts as empty.
    New columns replace those of the same names.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = str(hash(shared.value))
        bpe = kept_by_worker(f"pieces {name}", lambda: PieceBpe(shared.value))
        known = kept_by_worker(f"piece ids {name}", TokenCache)
        for part in slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(part["text"])
            text, source, rows, row_ends = bpe.normalize(data, offsets)
            starts = word_bounds(text, rows, bpe.word_starts)
            ends, joined = np.append(starts[1:], len(text))[: len(starts)], text.tobytes()

            def encode(example: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                spans = zip(starts[example].tolist(), ends[example].tolist())
                encoded = [bpe.encode(joined[a:b].decode()) for a, b in spans]
                return np.array([number for ids in encoded for number in ids], np.uint32), np.array([*map(len, encoded)])

            word = known.entries(hash_spans(text, starts, ends), encode)
            sizes = known.sizes[word]
            ids = known.ids[ranges(known.firsts[word], sizes)]
            firsts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, rows)]
            begins = source[np.cumsum(bpe.widths[ids]) - bpe.widths[ids]] - np.repeat(offsets[:-1], np.diff(firsts))
            row_ends = row_ends - offsets[:-1]
            # One bound more than pieces: the end of the last one.
            bounds = np.insert(begins, firsts[1:], row_ends)
            bound_rows = firsts + np.arange(len(firsts))
            if begin:
                ids, bounds = np.insert(ids, firsts[:-1], bpe.begin), np.insert(bounds, bound_rows[:-1], 0)
                firsts, bound_rows = firsts + np.arange(len(firsts)), bound_rows + np.arange(len(firsts))
            if end:
                ids, bounds = np.insert(ids, firsts[1:], bpe.end), np.insert(bounds, bound_rows[1:], row_ends)
                firsts, bound_rows = firsts + np.arange(len(firsts)), bound_rows + np.arange(len(firsts))
            columns = {"doc": part["doc"], "text": part["text"]}
            for column, values, at in (("ids", ids, firsts), ("bounds", bounds, bound_rows)):
                buffers = [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(values.astype(np.uint32))]
                columns[column] = pa.Array.from_buffers(pa.binary(), len(rows) - 1, buffers)
            yield from pa.table(columns).combine_chunks().to_batches()

    rows = identified(docs).select("doc", "text")
    return unwrapped(rows.mapInArrow(run, carrying(rows, "ids binary, bounds binary")), docs.columns)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids and any other columns) with ``text`` read from the ids.

    Ids for the start and end of a text leave nothing; null ids give an empty text.
    Each byte that is not part of a UTF-8 character becomes U+FFFD.
    """
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))
        bpe = kept_by_worker(f"pieces {hash(shared.value)}", lambda: PieceBpe(shared.value))
        widths = np.array([*map(len, bpe.decoded)])
        table, at = np.frombuffer(b"".join(bpe.decoded), np.uint8), np.cumsum(widths) - widths
        # Pieces whose leading space is not part of a text that they start.
        spaced = np.array([kind == NORMAL and text[0] == SPACE_MARK for text, kind in zip(bpe.texts, bpe.kinds)])
        for part in slices(batches, "ids", SLICE_BYTES):
            data, offsets = text_bytes(part["ids"])
            ids = np.frombuffer(data.tobytes(), np.uint32)
            sizes = widths[ids]
            text = table[ranges(at[ids], sizes)].tobytes()
            bounds = np.concatenate([[0], np.cumsum(sizes)])[offsets // 4]
            shown = np.append(np.flatnonzero(sizes), 0)
            first = shown[np.searchsorted(shown[:-1], offsets[:-1] // 4)]
            cut = (np.diff(bounds) > 0) & (spaced[ids[first]] if len(ids) else False) & bpe.normalize.dummy_prefix
            texts = [text[a:b].decode("utf-8", "each byte") for a, b in zip((bounds[:-1] + cut).tolist(), bounds[1:].tolist())]
            yield from pa.table({"doc": part["doc"], "text": pa.array(texts, pa.string()), "ids": part["ids"]}).combine_chunks().to_batches()

    names = encoded.columns if "text" in encoded.columns else [*encoded.columns, "text"]
    others = (F.col(f"`{name}`") for name in encoded.columns if name.lower() not in ("text", "ids"))
    rows = encoded.select(F.struct(*others).alias("doc"), "ids")
    return unwrapped(rows.mapInArrow(run, carrying(rows, "ids binary")), names)
