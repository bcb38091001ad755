"""Exact top-k search over vectors with a bit-sliced index.

Vector components are quantised to integers.  A block of vectors is stored by bit:
for every component and bit position one bitmap says which vectors have that
bit.  A query adds up the bitmaps of all components, weighted by its own bits, with
full adders that work on 64 vectors at a time.  The sums are again bitmaps by
bit, and walking them from the most significant one down keeps the best k
vectors.  Rows that tie at the border are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 1 << 15


class BitSlices:
    """Integer vectors as bitmaps: ``slices[component][bit]`` over all rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.low = values.min(axis=0)
        above = (values - self.low)[order]
        self.bits = [int(column.max()).bit_length() for column in above.T]
        self.slices = [
            [self._bitmap((column >> bit) & 1) for bit in range(bits)] for column, bits in zip(above.T, self.bits)
        ]
        self.all_rows = self._bitmap(np.ones(len(ids), np.int64))

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-len(flags) // 64) * 64, np.uint8)
        padded[: len(flags)] = flags
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def rows_of(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The inner products as bitmaps by bit, less a constant that is returned too.

        A negative weight takes the complement of a component's bits, so that only
        non-negative terms are added.
        """
        by_weight: dict[int, list[np.ndarray]] = {}
        constant = int(query @ self.low)
        for weight, bits, slices in zip(query.tolist(), self.bits, self.slices):
            if weight < 0:
                constant += weight * ((1 << bits) - 1)
                slices = [~bitmap for bitmap in slices]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for bit, bitmap in enumerate(slices):
                        by_weight.setdefault(bit + shift, []).append(bitmap)
        total = []
        weight = 0
        while weight <= max(by_weight, default=-1):
            terms = by_weight.setdefault(weight, [])
            carries = by_weight.setdefault(weight + 1, []) if len(terms) > 1 else []
            while len(terms) > 2:
                a, b, c = terms.pop(), terms.pop(), terms.pop()
                either = a ^ b
                terms.append(either ^ c)
                carries.append((a & b) | (either & c))
            if len(terms) == 2:
                a, b = terms
                terms[:] = [a ^ b]
                carries.append(a & b)
            total.append(terms[0] if terms else np.zeros_like(self.all_rows))
            weight += 1
        return total, constant

    def top(self, query: np.ndarray, k: int, without: int) -> list[tuple[int, int]]:
        """Ids and scores of the k best rows other than ``without``, ties to smaller ids."""
        total, constant = self.sums(query)
        open_rows = self.all_rows.copy()
        for row in range(*(int(np.searchsorted(self.ids, without, side)) for side in ("left", "right"))):
            open_rows[row >> 6] &= ~np.uint64(1 << (row & 63))
        sure = np.zeros_like(open_rows)
        need = k
        for bitmap in reversed(total):
            high = open_rows & bitmap
            count = int(np.bitwise_count(high).sum())
            if count > need:
                open_rows = high
            else:
                sure |= high
                need -= count
                open_rows = open_rows & ~bitmap
                if not need:
                    break
        rows = np.concatenate([self.rows_of(sure), self.rows_of(open_rows)[:need]])
        scores = np.zeros(len(rows), np.int64)
        for bit, bitmap in enumerate(total):
            scores |= ((bitmap[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << bit
        return list(zip(self.ids[rows].tolist(), (scores + constant).tolist()))


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and integer ``values`` of the vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.size("embedding").alias("size"), values.alias("values"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    ``vectors`` and ``queries`` have vec_id and embedding.  Components are quantised
    to floor(256 x); vectors that are null, empty or hold null or non-finite
    components take no part, and only vectors of equal length are compared.
    Returns query_id, ``rank`` from 1, vec_id and ``score``; ties go to the smaller
    vec_id.  Vectors are dealt over lanes and every lane gets all queries, so the work
    grows with queries times vectors.  A task keeps only the bitmaps of its lane's
    vectors; queries stream past them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, blocks = None, [], []

        def index_held() -> None:
            if held:
                blocks.append(BitSlices(*(np.concatenate(part) for part in zip(*held))))
                held.clear()

        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            keys = np.column_stack([batch[name].to_numpy() for name in ("lane", "size", "asked")])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                if start == end:
                    continue
                lane, size, asked = keys[start].tolist()
                if group != (lane, size):
                    group, held, blocks = (lane, size), [], []
                values = batch["values"].slice(start, end - start).flatten().to_numpy().reshape(-1, size)
                if not asked:
                    held.append((ids[start:end], values))
                    if sum(len(part[0]) for part in held) >= BLOCK_ROWS:
                        index_held()
                    continue
                index_held()
                found = [
                    (query_id, vec_id, score)
                    for query_id, query in zip(ids[start:end].tolist(), values)
                    for block in blocks
                    for vec_id, score in block.top(query, k, query_id)
                ]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    lanes = vectors.count() // BLOCK_ROWS + 8
    lane = F.pmod(F.hash("vec_id", "values"), F.lit(lanes)).cast("int")
    dealt = quantised(vectors).select(lane.alias("lane"), F.lit(0).alias("asked"), "size", "vec_id", "values")
    every_lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    asked = quantised(queries).select(every_lane.alias("lane"), F.lit(1).alias("asked"), "size", "vec_id", "values")
    rows = dealt.unionByName(asked).repartitionById(lanes, "lane").sortWithinPartitions("lane", "size", "asked")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(run, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
