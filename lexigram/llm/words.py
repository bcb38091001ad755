"""Vectorised words, hashes and word windows over Arrow columns of text.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  All separators are ASCII, so words are found on the
UTF-8 bytes without decoding, a whole column at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    left = ends - starts
    h = (left.astype(np.uint64) + np.uint64(seed << 48)) * _STEP
    at, which = starts, None
    while len(at):
        block = loads[at] & _KEEP[np.minimum(left, 8)]
        if which is None:
            h = mix(h + block)
        else:
            h[which] = mix(h[which] * _STEP + block)
        more = np.flatnonzero(left > 8)
        which = more if which is None else which[more]
        at, left = at[more] + 8, left[more] - 8
    return h


class Words:
    """The words of every row of a text column.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row
    ``r`` are those numbered ``rows[r]`` to ``rows[r + 1]``.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        self.data, self.offsets = text_bytes(column)
        if lower:
            self.data = LOWER[self.data]
        inside = ~IS_SPACE[self.data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        firsts = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[firsts] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[np.append(firsts[1:], len(inside))[: len(firsts)] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive word hashes, row borders ignored."""
    count = max(0, len(words) - width + 1)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    h = np.zeros(count, np.uint64)
    for k in range(width):
        h += words[k : k + count] * factors[k]
    return mix(h)


def windows_inside(rows: np.ndarray, width: int) -> np.ndarray:
    """First words of the windows of ``width`` words that lie within one row."""
    counts = np.maximum(np.diff(rows) - width + 1, 0)
    return ranges(rows[:-1], counts)


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[i] .. firsts[i] + counts[i] - 1`` for every i, joined."""
    total = int(counts.sum())
    shift = np.repeat(firsts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) if total else np.zeros(0, np.int64)
    return shift + np.arange(total)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """Regroups batches into tables of about ``size`` bytes of text, at least one row each."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            upto = max(int(np.searchsorted(ends, done + size - total, "right")), at + (not held))
            if upto > at:
                held.append(batch.slice(at, upto - at))
                total += int(ends[upto - 1]) - done
            if upto < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, total = [], 0
            at = upto
    if held:
        yield pa.Table.from_batches(held)
    held = []
    release_memory()


def release_memory() -> None:
    """Gives freed memory back to the system.

    Python workers outlive their tasks, and several share an executor's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
